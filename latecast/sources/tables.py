"""Read and write stage outputs: Parquet tables for downstream jobs and CSV exports for dashboards."""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from latecast.functions.literals import create_empty_df
from latecast.sources.folders import list_folder, exists
from latecast.sources.schemas import to_ddl

# RFC 4180 quoting, untrimmed text and full-precision timestamps, so that exports round-trip unchanged.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Fields may contain line breaks, so export files are not splittable and each is read by a single task.
_EXPORT_FILE_ROWS = 100_000

# Always overwrite the whole table and write a _SUCCESS marker, regardless of cluster defaults.
_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
}


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Check whether ``path`` has a ``_SUCCESS`` marker, which Spark writes only after committing all files."""
    return exists(spark, f"{path}/_SUCCESS")


def _require_safe_to_overwrite(
    spark: SparkSession, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Raise if ``path`` holds anything but complete or partial Spark output, since an overwrite would delete it."""
    names = list_folder(spark, path)
    spark_prefixes = (
        "part-",
        "_",
        ".part-",
        "._",
        ".spark-staging-",
        *(f"{name}=" for name in partition_by),
    )
    unexpected = [name for name in names if not name.startswith(spark_prefixes)]
    if "_SUCCESS" in names:
        # The existing table may have been partitioned by different columns.
        unexpected = [name for name in unexpected if "=" not in name]
    if unexpected:
        raise FileExistsError(
            f"Not replacing {path}: it holds {unexpected[0]}, which is no part of a stored table"
        )


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    _require_safe_to_overwrite(rows.sparkSession, path, partition_by)
    rows.write.options(**_OVERWRITE_OPTIONS).parquet(
        path, mode="overwrite", partitionBy=list(partition_by) or None
    )
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(*rows.columns) if partition_by else stored_df


def read_table(
    spark: SparkSession, path: str, columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a table written by an upstream job. Raise ``FileNotFoundError`` if it is missing or incomplete."""
    if not is_write_complete(spark, path):
        raise FileNotFoundError(f"No completely written table at {path}")
    return (spark.read.schema(to_ddl(columns)) if columns else spark.read).parquet(path)


def read_incremental_table(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read a table that may gain partitions, such as one per batch. The result is empty before the first write."""
    if not exists(spark, path):
        return create_empty_df(spark, to_ddl(columns))
    return spark.read.schema(to_ddl(columns)).parquet(path).selectExpr(*columns)


def write_export(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV export at ``path`` and return a DataFrame that reads it back.

    Nulls are written as empty fields and empty strings as ``""``. Each file holds at most 100,000 rows,
    unless the session sets ``spark.sql.files.maxRecordsPerFile``.
    """
    _require_safe_to_overwrite(rows.sparkSession, path)
    max_records = (
        int(rows.sparkSession.conf.get("spark.sql.files.maxRecordsPerFile"))
        or _EXPORT_FILE_ROWS
    )
    rows.write.mode("overwrite").options(
        **_CSV_DIALECT, **_OVERWRITE_OPTIONS, maxRecordsPerFile=max_records
    ).csv(path)
    return read_export(rows.sparkSession, path, rows.schema)


def read_export(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export written by ``write_export``."""
    # Spark distinguishes an empty field from "" only if nullValue is a string that never occurs in the data.
    null_sentinel = uuid.uuid4().hex
    return (
        spark.read.schema(schema)
        .options(**_CSV_DIALECT, multiLine=True, nullValue=null_sentinel)
        .csv(path)
    )
