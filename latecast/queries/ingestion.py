"""Queries over raw CSV files, read from the folder's ``source_files`` table if present, otherwise from the folder."""

from pyspark.sql import DataFrame, SparkSession

from latecast.plans.etl import run_etl
from latecast.plans.ingest import Staging
from latecast.queries.stages import resolve_work_folder
from latecast.sources import csv_records
from latecast.sources.csv_files import read_csv_blocks, read_headers
from latecast.sources.tables import write_table


def ingest_source_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the eight datasets into typed staging tables, skipping those already loaded, and return a column summary."""
    staging = Staging(spark, resolve_work_folder(spark, output))
    staging.ingest(folder)
    return staging.column_summary()


def etl_files_to_consolidated(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the ETL from raw files to the stored table of delivered, labelled items. Duplicate join keys fan out rows."""
    return run_etl(spark, folder, f"{resolve_work_folder(spark, output)}/consolidated")


def csv_scan_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return typed reviews with their file position. Comments retain line breaks, quotes and surrounding spaces."""
    blocks_df = read_csv_blocks(spark, folder, datasets=["order_reviews"])
    return csv_records.get_valid_records(
        csv_records.parse_blocks(blocks_df), "order_reviews"
    )


def csv_rejected_records(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each malformed record's position and rejection reason. The raw text is written to a quarantine folder."""
    rejected_df = csv_records.get_rejected_records(
        csv_records.parse_blocks(read_csv_blocks(spark, folder))
    )
    return write_table(
        rejected_df, f"{resolve_work_folder(spark, output)}/rejected"
    ).drop("text")


def csv_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report the missing and unexpected columns in each file's header."""
    return csv_records.check_headers(read_headers(spark, folder))
