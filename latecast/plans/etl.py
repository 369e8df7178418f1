"""Build and write the master and consolidated tables from source tables or raw CSV files."""

import logging

from pyspark.sql import DataFrame, SparkSession

from latecast.operators.counting import RowCounter
from latecast.operators.joins import consolidate, build_master_items
from latecast.plans.ingest import Staging
from latecast.sources.shop import Shop
from latecast.sources.tables import write_table

log = logging.getLogger(__name__)


def write_master(catalog: Shop, path: str) -> DataFrame:
    """Write one row per order item, logging row counts per source, per join and per label."""
    counter = RowCounter()
    master_df = write_table(build_master_items(catalog, count=counter), path)
    counter.report()
    return master_df


def write_consolidated(catalog: Shop, path: str) -> DataFrame:
    """Write one row per delivered item, logging row counts per source, per join, and before and after the label filter."""
    counter = RowCounter()
    consolidated_df = write_table(
        counter(consolidate(build_master_items(catalog, count=counter)), "labelled"),
        path,
    )
    counts = counter.report()
    log.info(
        "Removed %s items without a label; %s remain in %s",
        counts["unlabelled"],
        counts["labelled"],
        path,
    )
    return consolidated_df


def run_etl(
    spark: SparkSession,
    input_folder: str,
    output_path: str,
    staging_folder: str | None = None,
) -> DataFrame:
    """Ingest a batch of CSV files, skipping datasets that are already loaded, and write the consolidated table.

    Typed tables and quarantined records go to ``staging_folder``, which defaults to a sibling of the output path.
    """
    staging = Staging(spark, staging_folder or f"{output_path.rstrip('/')}_staging")
    staging.ingest(input_folder)
    return write_consolidated(Shop.from_folder(spark, staging.folder), output_path)
