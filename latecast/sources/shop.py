"""Catalog of the source tables for one marketplace."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from latecast.sources.folders import read_parquet_column_names
from latecast.sources.schemas import (
    DATASET_SCHEMAS,
    ORDERED_DATASETS,
    RECORD_KEY,
    TABLE_SCHEMAS,
    to_ddl,
)

log = logging.getLogger(__name__)


def table_path(folder: str, name: str) -> str:
    """Return the path of a table in ``folder``, which may be a single Parquet file or a folder of files."""
    return f"{folder}/{name}.parquet"


def quarantine_path(folder: str) -> str:
    """Return the path in ``folder`` that holds the records rejected during CSV ingestion."""
    return f"{folder}/quarantine"


class Shop:
    """Look up tables by name, as in ``shop["order_items"]``. Each table is opened lazily on first access."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = cache(open_table)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Shop:
        """Create a catalog that reads the Parquet tables in ``folder`` with their declared schemas.

        Missing columns are read as null, with a warning. For tables ingested from CSV, ``src_seq`` is derived from
        the file ID and record number. Opening an ordered dataset without ordering columns raises ``ValueError``.
        """
        return cls(
            lambda name: _read_ingested_table(spark, table_path(folder, name), name)
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def replacing(self, **tables: DataFrame) -> Shop:
        """Return a new catalog with the given tables overridden, for example by a streaming micro-batch."""
        return Shop(lambda name: tables[name] if name in tables else self[name])


def _read_ingested_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    stored_columns = {
        column.lower()
        for column in read_parquet_column_names(spark, path) or TABLE_SCHEMAS[name]
    }
    is_from_csv = (
        name in DATASET_SCHEMAS
        and "src_seq" not in stored_columns
        and stored_columns >= RECORD_KEY.keys()
    )
    if name in ORDERED_DATASETS and "src_seq" not in stored_columns and not is_from_csv:
        raise ValueError(
            f"{path} has no file order: it needs src_seq, or else file_id and record_no"
        )
    schema = RECORD_KEY | DATASET_SCHEMAS[name] if is_from_csv else TABLE_SCHEMAS[name]
    if missing_columns := [column for column in schema if column not in stored_columns]:
        log.warning(
            "Expected columns are absent from %s and are read as null: %s",
            name,
            ", ".join(missing_columns),
        )

    df = spark.read.schema(to_ddl(schema)).parquet(path)
    if not is_from_csv:
        return df
    seq_exprs = (
        ["struct(file_id, record_no) AS src_seq"] if name in ORDERED_DATASETS else []
    )
    return df.selectExpr(*seq_exprs, *DATASET_SCHEMAS[name])
