"""Skew-tolerant running totals per group.

A plain window sorts each group in a single task, which fails when one seller or model accounts for much of the
data. This module uses a small sample to detect large groups and pick boundaries that range-partition them into
evenly sized slices. The window runs per slice, and each slice is then offset by the totals of the preceding ones.

Sampling only affects load balancing. The result is exact for any boundaries, and because the boundaries are
literals in the query plan, a recomputed partition gets the same rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from latecast.concurrency import get_shuffle_partitions
from latecast.functions.literals import sql_name

MIN_SLICE_ROWS_SETTING = "spark.latecast.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 25_000

# Slicing has a fixed overhead, so only split groups that would fill at least this many minimum-size slices.
_MIN_SLICES = 8

_MAX_SLICES = 20_000
_SLICES_PER_PARTITION = 8
_SAMPLES_PER_SLICE = 25
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    measures: Sequence[str],
    row_count: int | None = None,
) -> DataFrame:
    """Add ``<measure>_before`` and ``<measure>_total`` columns for each measure.

    These hold the sum over the group's preceding rows and over the whole group. Rows are sorted ascending with
    nulls first; ``order_cols`` should be unique within a group. A null group key is treated as a regular group.

    ``df`` is scanned several times, so it should be a stored or materialized table. Passing its ``row_count``,
    or an estimate, saves one pass.
    """
    boundaries = _find_slice_boundaries(
        df, group_cols, order_cols, df.count() if row_count is None else row_count
    )
    if not boundaries:
        return _with_window_totals(df, group_cols, order_cols, measures)

    group_hashes = ", ".join(
        f"{value}L" for value in {boundary.group_hash for boundary in boundaries}
    )
    is_large_group = F.expr(f"xxhash64({', '.join(group_cols)}) IN ({group_hashes})")
    sliced_df = _with_slice_id(
        df,
        is_large_group,
        [*group_cols, *order_cols],
        [boundary.sort_key for boundary in boundaries],
    )

    slice_sums_df = (
        sliced_df.filter(is_large_group)
        .groupBy(*group_cols, "_slice")
        .agg(*(F.sum(m).alias(m) for m in measures))
    )
    offsets_df = _with_window_totals(slice_sums_df, group_cols, ["_slice"], measures)
    offsets_df = offsets_df.toDF(*(f"_carried_{name}" for name in offsets_df.columns))
    join_condition = F.expr(
        " AND ".join(f"{name} <=> _carried_{name}" for name in [*group_cols, "_slice"])
    )

    total_exprs = {}
    for m in measures:
        total_exprs[f"{m}_before"] = F.expr(
            f"{m}_before + coalesce(_carried_{m}_before, 0)"
        )
        total_exprs[f"{m}_total"] = F.expr(f"coalesce(_carried_{m}_total, {m}_total)")
    # Safe to broadcast: there are at most two offset rows per boundary, and _MAX_SLICES limits the boundary count.
    return (
        _with_window_totals(sliced_df, ["_slice", *group_cols], order_cols, measures)
        .join(F.broadcast(offsets_df), join_condition, "left")
        .withColumns(total_exprs)
        .drop("_slice", *offsets_df.columns)
    )


def _with_window_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    window_sql = f"PARTITION BY {', '.join(group_cols)} ORDER BY {', '.join(order_cols)} ROWS BETWEEN UNBOUNDED PRECEDING"
    return df.selectExpr(
        "*",
        *(
            f"coalesce(sum({m}) OVER ({window_sql} AND 1 PRECEDING), 0) AS {m}_before"
            for m in measures
        ),
        *(
            f"sum({m}) OVER ({window_sql} AND UNBOUNDED FOLLOWING) AS {m}_total"
            for m in measures
        ),
    )


def _find_slice_boundaries(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], row_count: int
) -> list[Row]:
    """Return ascending, JSON-encoded sort keys spaced about one slice apart within the large groups."""
    spark = df.sparkSession
    min_slice_rows = int(
        spark.conf.get(MIN_SLICE_ROWS_SETTING, str(_DEFAULT_MIN_SLICE_ROWS))
    )
    large_group_threshold = _MIN_SLICES * min_slice_rows
    if row_count < large_group_threshold:
        return []

    num_slices = min(_MAX_SLICES, _SLICES_PER_PARTITION * get_shuffle_partitions(spark))
    rows_per_slice = max(min_slice_rows, row_count // num_slices)
    samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
    group_window = Window.partitionBy(*group_cols)
    return (
        df.select(*group_cols, *order_cols)
        .sample(fraction=samples_per_slice / rows_per_slice, seed=0)
        .withColumns(
            {
                "_rank": F.row_number().over(group_window.orderBy(*order_cols)),
                "_size": F.count("*").over(group_window),
            }
        )
        .filter(
            f"_rank % {samples_per_slice} = 0 AND _size >= {large_group_threshold * samples_per_slice // rows_per_slice}"
        )
        .orderBy(*group_cols, *order_cols)
        .limit(2 * _MAX_SLICES)
        .select(
            F.xxhash64(*group_cols).alias("group_hash"),
            F.to_json(F.struct(*group_cols, *order_cols), _JSON_OPTIONS).alias(
                "sort_key"
            ),
        )
        .collect()
    )


def _with_slice_id(
    df: DataFrame,
    is_large_group: Column,
    key_cols: Sequence[str],
    boundaries: Sequence[str],
) -> DataFrame:
    """Add ``_slice``, the number of boundaries below the row's key. Unsliced groups each get one arbitrary ID.

    The binary search is unrolled into one projection per step, which keeps it in generated code. The branches
    taken so far, read as a binary number, index the next boundary to compare against in that step's pivots.
    """
    pivots_type = ArrayType(df.select(*key_cols).schema)
    num_steps = len(boundaries).bit_length()
    initial_cols = {"_key": F.struct(*key_cols), "_turns0": F.when(is_large_group, 0)}
    search_exprs = []
    for step in range(num_steps):
        stride = 1 << (num_steps - 1 - step)
        pivots_json = f"[{','.join(boundaries[stride - 1 :: 2 * stride])}]"
        initial_cols[f"_pivots{step}"] = F.from_json(
            F.lit(pivots_json), pivots_type, _JSON_OPTIONS
        )
        search_exprs.append(
            f"2 * _turns{step} + IF(get(_pivots{step}, _turns{step}) < _key, 1, 0) AS _turns{step + 1}"
        )
    # Spark sorts fastest when the leading sort column is numeric and has high cardinality.
    slice_id_sql = f"coalesce(_turns{num_steps}, hash({key_cols[0]})) AS _slice"
    return (
        df.withColumns(initial_cols)
        .selectExpr("*", *search_exprs)
        .selectExpr(*map(sql_name, df.columns), slice_id_sql)
    )
