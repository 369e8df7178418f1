"""Ingest a batch of CSV files into one typed Parquet table per dataset."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from latecast.concurrency import run_concurrently
from latecast.functions.literals import to_sql_string_literals
from latecast.operators.counting import get_observed_metrics
from latecast.sources import csv_records
from latecast.sources.csv_files import read_csv_blocks
from latecast.sources.csv_records import REJECTED_COLUMNS
from latecast.sources.schemas import DATASET_SCHEMAS, RECORD_KEY
from latecast.sources.scratch import cached
from latecast.sources.shop import quarantine_path, table_path
from latecast.sources.tables import (
    is_write_complete,
    read_incremental_table,
    write_table,
)

log = logging.getLogger(__name__)

_DECLARED_COLUMNS = [
    (dataset, name) for dataset, columns in DATASET_SCHEMAS.items() for name in columns
]
_VALUE_COLUMN_BY_TYPE = {
    data_type: f"as_{data_type}"
    for columns in DATASET_SCHEMAS.values()
    for data_type in columns.values()
}


@dataclass(frozen=True)
class Staging:
    """A folder of typed tables and quarantined records. All downstream jobs read their source tables from it."""

    spark: SparkSession
    folder: str

    def ingest(self, input_folder: str) -> list[str]:
        """Load the datasets that are not fully loaded yet and return their names.

        Partially written tables are overwritten, so an interrupted run is safe to retry.
        """
        pending = [
            name
            for name in DATASET_SCHEMAS
            if not is_write_complete(self.spark, table_path(self.folder, name))
        ]
        log.info(
            "Loading %s; %d datasets are loaded already",
            pending,
            len(DATASET_SCHEMAS) - len(pending),
        )
        if pending:
            self.write(
                read_csv_blocks(self.spark, input_folder, datasets=pending), pending
            )
        return pending

    def write(
        self, blocks_df: DataFrame, datasets: Sequence[str], part: str = ""
    ) -> None:
        """Parse the blocks once and overwrite each dataset's table, or only its ``part`` subfolder if given.

        Rejected records are written first, so a complete table implies that its quarantine is complete too.
        """
        header_observation = Observation()
        missing_cols = F.when(
            F.col("first_record_no") == 1,
            F.nullif(csv_records.missing_columns(), F.lit("")),
        )
        missing_cols_agg = F.collect_set(F.concat("dataset", F.lit(": "), missing_cols))
        selected_df = blocks_df.filter(F.col("dataset").isin(*datasets)).observe(
            header_observation, missing_cols_agg.alias("gaps")
        )

        with cached(csv_records.parse_blocks(selected_df)) as parsed_df:
            quarantine_writer = csv_records.get_rejected_records(
                parsed_df
            ).write.option("partitionOverwriteMode", "dynamic")
            quarantine_writer.parquet(
                f"{quarantine_path(self.folder)}/{part}",
                mode="overwrite",
                partitionBy="dataset",
            )

            def write_dataset(name: str) -> None:
                write_table(
                    csv_records.get_valid_records(parsed_df, name),
                    f"{table_path(self.folder, name)}/{part}",
                )

            run_concurrently(parsed_df.sparkSession, write_dataset, datasets)
        for message in sorted(get_observed_metrics(header_observation).get("gaps", [])):
            log.warning(
                "Some files lack expected columns, which are loaded as null: %s",
                message,
            )

    def records(self, dataset: str) -> DataFrame:
        """Read a dataset's typed table, including each record's ``file_id`` and ``record_no``."""
        return read_incremental_table(
            self.spark,
            table_path(self.folder, dataset),
            RECORD_KEY | DATASET_SCHEMAS[dataset],
        )

    def rejected(self) -> DataFrame:
        """Read the records that failed parsing, with their source location, rejection reason and raw text."""
        return read_incremental_table(
            self.spark, quarantine_path(self.folder), REJECTED_COLUMNS
        )

    def column_summary(self) -> DataFrame:
        """Count loaded rows, rejected rows, nulls and distinct values per dataset and column."""
        is_null_sql = " AND ".join(
            f"{value_col} IS NULL" for value_col in _VALUE_COLUMN_BY_TYPE.values()
        )
        column_stats_df = (
            reduce(
                DataFrame.unionByName,
                (
                    _unpivot_records(self.records(name), name)
                    for name in DATASET_SCHEMAS
                ),
            )
            .groupBy("column_no", *_VALUE_COLUMN_BY_TYPE.values())
            .agg(F.expr("count(*) AS n"))
            .groupBy("column_no")
            .agg(
                F.expr("sum(n) AS rows_loaded"),
                F.expr(f"sum(IF({is_null_sql}, n, 0)) AS null_count"),
                F.expr(f"count_if(NOT ({is_null_sql})) AS distinct_count"),
            )
        )
        rejected_counts_df = (
            self.rejected().groupBy("dataset").agg(F.expr("count(*) AS rows_rejected"))
        )
        declared_sql = ", ".join(
            f"({index}, {to_sql_string_literals(column)})"
            for index, column in enumerate(_DECLARED_COLUMNS)
        )
        # Safe to broadcast: both aggregates have at most one row per declared column.
        return (
            self.spark.sql(
                f"VALUES {declared_sql} AS declared(column_no, dataset, column_name)"
            )
            .join(F.broadcast(column_stats_df), "column_no", "left")
            .join(F.broadcast(rejected_counts_df), "dataset", "left")
            .select(
                "dataset",
                "column_name",
                "rows_loaded",
                "rows_rejected",
                "null_count",
                "distinct_count",
            )
            .fillna(0)
        )

    def file_summary(self, files_df: DataFrame) -> DataFrame:
        """Count loaded and rejected records for each file in ``files_df`` that belongs to a known dataset."""
        loaded_dfs = (
            self.records(name).selectExpr("file_id", "true AS loaded")
            for name in DATASET_SCHEMAS
        )
        counts_df = (
            reduce(
                DataFrame.unionByName,
                loaded_dfs,
                self.rejected().selectExpr("file_id", "false AS loaded"),
            )
            .groupBy("file_id")
            .agg(
                F.expr("count_if(loaded) AS rows_loaded"),
                F.expr("count_if(NOT loaded) AS rows_rejected"),
            )
        )
        known_files_df = files_df.filter(
            F.col("dataset").isin(*DATASET_SCHEMAS)
        ).select("file_id", "dataset")
        return known_files_df.join(counts_df, "file_id", "left").fillna(0)


def _unpivot_records(df: DataFrame, dataset: str) -> DataFrame:
    """Unpivot to one row per value, with one value column per data type, so that all tables share one aggregation."""
    stack_args = []
    for name, data_type in DATASET_SCHEMAS[dataset].items():
        value_exprs = (
            name if value_type == data_type else f"CAST(NULL AS {value_type})"
            for value_type in _VALUE_COLUMN_BY_TYPE
        )
        stack_args.append(
            f"{_DECLARED_COLUMNS.index((dataset, name))}, {', '.join(value_exprs)}"
        )
    return df.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_no, {', '.join(_VALUE_COLUMN_BY_TYPE.values())})"
    )
