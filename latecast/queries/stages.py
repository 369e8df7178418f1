"""Intermediate tables used by several queries, rebuilt for each query."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from latecast.functions.delivery import DELIVERY_TIME_COL
from latecast.models.examples import (
    EXPLORATORY_INPUTS,
    ModelDataset,
    build_exploratory_dataset,
    build_final_dataset,
)
from latecast.operators.features import clean_features
from latecast.operators.joins import (
    Lookup,
    consolidate,
    build_master_items,
    select_existing_columns,
)
from latecast.plans.processing import Processed, write_processed
from latecast.sources.scratch import (
    create_scratch_folder,
    write_scratch_table,
    temporary_table,
)
from latecast.sources.shop import Shop

# Consolidated columns that the final features neither include nor derive from.
_FINAL_EXCLUDED_COLUMNS = (
    DELIVERY_TIME_COL,
    "delay_days",
    "seller_geo_city",
    "seller_geo_state",
    "customer_geo_city",
    "customer_geo_state",
)


def resolve_work_folder(spark: SparkSession, output: str | None) -> str:
    """Return the query's working folder: ``output`` if given, otherwise a new scratch folder."""
    return output or create_scratch_folder(spark, "query")


def build_consolidated(spark: SparkSession, folder: str, wanted: Lookup) -> DataFrame:
    """Build the consolidated table with the requested lookups as a lazy plan, for single-pass queries."""
    return consolidate(build_master_items(Shop.from_folder(spark, folder), wanted))


def materialize_consolidated(
    spark: SparkSession, folder: str, wanted: Lookup = Lookup.ALL
) -> DataFrame:
    """Materialize the result of ``build_consolidated`` as a scratch table, for multi-pass queries."""
    return write_scratch_table(
        build_consolidated(spark, folder, wanted), "consolidated"
    )


def materialize_exploratory_examples(
    spark: SparkSession, folder: str, wanted: Lookup = Lookup.ALL
) -> ModelDataset:
    """Encode and split the consolidated items. Columns that no exploratory model uses are pruned from the joins."""
    inputs_df = select_existing_columns(
        build_consolidated(spark, folder, wanted), EXPLORATORY_INPUTS
    )
    with temporary_table(inputs_df, "consolidated") as consolidated_df:
        return build_exploratory_dataset(consolidated_df)


def materialize_processed(
    spark: SparkSession,
    folder: str,
    wanted: Lookup = Lookup.ALL,
    output: str | None = None,
    without: Collection[str] = (),
) -> Processed:
    """Write and return the processed table. The intermediate consolidated table is deleted afterwards."""
    with temporary_table(
        build_consolidated(spark, folder, wanted).drop(*without), "consolidated"
    ) as consolidated_df:
        return write_processed(
            consolidated_df, f"{resolve_work_folder(spark, output)}/processed"
        )


def materialize_final_features(
    spark: SparkSession, folder: str, wanted: Lookup = Lookup.KNOWN_AT_PURCHASE
) -> Processed:
    """Materialize the processed table without the columns that no final model uses."""
    return materialize_processed(spark, folder, wanted, without=_FINAL_EXCLUDED_COLUMNS)


def materialize_final_examples(spark: SparkSession, folder: str) -> ModelDataset:
    """Split and encode the processed items for the final models."""
    return build_final_dataset(materialize_final_features(spark, folder).rows)


def build_cleaned_items(spark: SparkSession, folder: str, wanted: Lookup) -> DataFrame:
    """Build the rows of the processed table, skipping the expensive seller history computation."""
    consolidated_df = build_consolidated(spark, folder, wanted).drop(
        *_FINAL_EXCLUDED_COLUMNS, "seller_id"
    )
    return clean_features(write_scratch_table(consolidated_df, "consolidated"))[0]
