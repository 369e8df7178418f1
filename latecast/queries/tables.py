"""Queries that build the joined tables, lookup tables and features."""

from pyspark.sql import DataFrame, SparkSession

from latecast.operators import lookups
from latecast.operators.features import DEADLINE_FEATURES, with_deadline_features
from latecast.operators.history import DEFAULT_PRIOR, point_in_time_rates
from latecast.operators.joins import Lookup, build_delivered_items, build_master_items
from latecast.plans.etl import write_consolidated, write_master
from latecast.queries.stages import (
    build_consolidated,
    materialize_processed,
    resolve_work_folder,
)
from latecast.sources.schemas import ITEM_KEY
from latecast.sources.shop import Shop


def dominant_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's most frequent payment type."""
    return lookups.get_most_frequent_payment_type(
        Shop.from_folder(spark, folder)["order_payments"]
    )


def zip_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Return one centroid, city and state per zip prefix."""
    return lookups.compute_zip_centroids(Shop.from_folder(spark, folder)["geolocation"])


def last_review_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's last review in file order."""
    return lookups.get_last_review(Shop.from_folder(spark, folder)["order_reviews"])


def product_size_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's English category, weight, volume, and heavy and bulky flags."""
    catalog = Shop.from_folder(spark, folder)
    products_df = lookups.with_english_category(
        lookups.compute_product_sizes(catalog["products"]),
        catalog["category_translation"],
    )
    id_and_category_cols = (
        "product_id",
        "product_category_name",
        "product_category_name_english",
    )
    return lookups.with_size_flags(
        products_df.select(
            *id_and_category_cols, "product_weight_g", "product_volume_cm3"
        )
    )


def seller_customer_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the geodesic distance from seller to customer for every item, including undelivered ones."""
    items_df = build_master_items(Shop.from_folder(spark, folder), Lookup.ROUTE)
    return items_df.select(*ITEM_KEY, "seller_customer_distance_km")


def master_base(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Join all eight sources and write the master table: one row per item, with distance, size and the late label."""
    return write_master(
        Shop.from_folder(spark, folder), f"{resolve_work_folder(spark, output)}/master"
    )


def consolidated_base(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return the consolidated table of delivered items, the input to exploration and modelling."""
    return write_consolidated(
        Shop.from_folder(spark, folder),
        f"{resolve_work_folder(spark, output)}/consolidated",
    )


def consolidated_preview(spark: SparkSession, folder: str, rows: int = 10) -> DataFrame:
    """Return a deterministic preview of the consolidated table: the first ``rows`` rows ordered by item key."""
    return build_consolidated(spark, folder, Lookup.ALL).orderBy(*ITEM_KEY).limit(rows)


def deadline_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute purchase calendar and deadline features for every delivered item, before outlier handling."""
    items_df = build_delivered_items(Shop.from_folder(spark, folder), Lookup.ROUTE)
    return with_deadline_features(items_df).select(*ITEM_KEY, *DEADLINE_FEATURES)


def processed_features(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return the training table: consolidated items with cleaned deadline features and seller history."""
    return materialize_processed(spark, folder, output=output).rows


def seller_history_point_in_time(
    spark: SparkSession, folder: str, prior: float = DEFAULT_PRIOR
) -> DataFrame:
    """Compute each item's point-in-time seller late rate, using only deliveries known at purchase time."""
    return point_in_time_rates(
        build_master_items(Shop.from_folder(spark, folder), Lookup.NONE), prior
    )
