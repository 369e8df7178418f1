"""Cut a corpus into shards that each have the corpus's mixture of sources, by proportional stratified interleaving.

Rows are shuffled by a seeded hash and ranked within their source. The r-th of n rows stands at the fraction
(r + phase) / n of the way through the corpus, so sorting by that fraction spreads every source evenly, and any
stretch of the order, such as a shard or a training batch, holds its share of each. Only built-in functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latecast.concurrency import get_shuffle_partitions
from latecast.functions.hashing import DEFAULT_SEED, key_fraction, key_hash
from latecast.llm.documents import column
from latecast.sources.tables import write_table

_BUCKETS_PER_PARTITION = 8


def assign_shards(
    docs: DataFrame,
    shards: int,
    key: Sequence[str] = ("doc_id",),
    source_col: str = "source",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` in it, both gapless from 0. Row counts differ by at most one.

    A null source is a source of its own, and null is a key like any other. Rows with equal keys get different
    places, in the order of a hash of all their columns; they are ranked by one task and stay close together, so
    ``key`` should be nearly unique. With fewer rows than shards, some shards stay empty. All columns are shuffled
    twice; the counting passes read only source and key.
    """
    if shards < 1:
        raise ValueError(f"shards must be at least 1, not {shards}")
    kept = [name for name in docs.columns if name.lower() not in ("shard", "slot")]
    keys = [column(name) for name in key]
    row = F.struct(*map(column, kept))
    drawn = docs.select(
        row.alias("row"),
        # Were ties left to the order of arrival, a task that is run again could swap two rows and so lose one.
        F.struct(F.struct(*keys), F.xxhash64(F.to_json(row))).alias("tie"),
        key_hash([column(source_col)], "source", seed).alias("source"),
        key_fraction(keys, "shuffle", seed).alias("fraction"),
    )
    # Without a phase of their own, all sources of one row would meet in the middle of the order.
    phase = key_fraction(["source"], "phase", seed)
    interleaved = _with_rank(drawn, ["source"]).select(
        "row",
        F.col("source").alias("tie"),
        ((F.col("rank") + phase) / F.col("total")).alias("fraction"),
    )
    return _with_rank(interleaved, []).select(
        *(F.col("row")[name].alias(name) for name in kept),
        *_shard_and_slot_columns(shards),
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Store the result of ``assign_shards`` with a folder per shard and each file in slot order; no further shuffle."""
    return write_table(sharded.sortWithinPartitions("shard", "slot"), path, ["shard"])


def _shard_and_slot_columns(shards: int) -> list[Column]:
    shard = f"(rank * {shards}) DIV total"
    first_rank = f"({shard} * total + {shards - 1}) DIV {shards}"
    return [F.expr(f"int({shard}) AS shard"), F.expr(f"rank - {first_rank} AS slot")]


def _with_rank(rows: DataFrame, group: list[str]) -> DataFrame:
    """Add the zero-based ``rank`` by ``fraction`` and ``tie`` within the group, and the group's ``total`` of rows.

    Fractions are uniform on [0, 1), so equal intervals cut any group into even buckets. Rows are numbered within
    their bucket, and only the buckets' counts are summed up in one place.
    """
    buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    cell = ["bucket", *group]
    bucketed = rows.withColumn("bucket", F.floor(F.col("fraction") * buckets))
    whole = Window.partitionBy(*group)
    offsets = (
        bucketed.groupBy(*cell)
        .count()
        .select(
            *cell,
            (F.sum("count").over(whole.orderBy("bucket")) - F.col("count")).alias(
                "before"
            ),
            F.sum("count").over(whole).alias("total"),
        )
    )
    numbered = bucketed.withColumn(
        "number",
        F.row_number().over(Window.partitionBy(*cell).orderBy("fraction", "tie")),
    )
    return numbered.join(offsets, cell).withColumn(
        "rank", F.col("before") + F.col("number") - 1
    )
