"""Spark helpers shared by the operators: document keys, checkpointing and joining results back to the input."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latecast.functions.hashing import key_fraction
from latecast.functions.literals import sql_name
from latecast.sources.scratch import create_scratch_folder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Small row groups let Spark split a checkpoint into many partitions and keep the writer's buffers small.
_CHECKPOINT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 16 << 20,
}


def column(name: str) -> Column:
    """Return the column with this exact name, even if the name contains dots."""
    return F.col(sql_name(name))


def text_bytes(name: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(column(name).cast("binary"), F.lit(b""))


def document_key(id_col: str, *content_cols: str) -> Column:
    """Build a composite key of id and content hash, which distinguishes rows with duplicate or null ids."""
    return F.struct(
        column(id_col).cast("long").alias("id"),
        F.xxhash64(*map(column, content_cols)).alias("variant"),
    )


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}{suffix}") not in existing_names
    )


def with_derived_columns(
    docs: DataFrame, value: Column, build_columns: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Compute ``value`` once per row and add the columns that ``build_columns`` derives from it."""
    temp_col = unique_column_name(docs, "value")
    return (
        docs.withColumn(temp_col, value)
        .withColumns(build_columns(F.col(temp_col)))
        .drop(temp_col)
    )


def with_lookup_columns(
    docs: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``key`` to the unique ``key`` column of ``lookup_df`` and add the columns from ``build_columns``.

    ``build_columns`` receives the matched row as a struct, which is null if there is no match.
    """
    left_key, right_key, match_col = (
        unique_column_name(docs, prefix) for prefix in ("wanted", "present", "found")
    )
    lookup_structs = lookup_df.select(
        F.col("key").alias(right_key),
        F.struct(*lookup_df.drop("key").columns).alias(match_col),
    )
    joined = docs.withColumn(left_key, key).join(
        lookup_structs, F.col(left_key) == F.col(right_key), "left"
    )
    return joined.withColumns(build_columns(F.col(match_col))).drop(
        left_key, right_key, match_col
    )


def bounded_sample(df: DataFrame, key: str, limit: int, seed: int) -> DataFrame:
    """Sample up to ``limit`` distinct rows, taking those with the lowest ``key`` hashes regardless of partitioning.

    Rows whose hash is far too high are filtered out during the scan, so the final top-k task receives about twice
    ``limit`` rows in total instead of ``limit`` rows from every partition.
    """
    hash_fraction = key_fraction([key], "sample", seed)
    return (
        df.filter(hash_fraction * df.count() < 2 * limit + 100)
        .distinct()
        .orderBy(hash_fraction)
        .limit(limit)
    )


def checkpoint_to_parquet(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared checkpoint folder and read it back.

    This truncates the lineage, so the upstream shuffle files are never needed again. Shuffle cleanup is enabled to
    delete them immediately, so a job's peak disk usage is that of its largest step rather than the sum of all steps.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        df.write.options(**_CHECKPOINT_WRITE_OPTIONS).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
