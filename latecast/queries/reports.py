"""Late-rate reports. ``total_orders`` and ``late_orders`` count delivered items, not orders."""

from pyspark.sql import DataFrame, SparkSession

from latecast.functions.delivery import PURCHASE_TIME_COL
from latecast.functions.times import month_start
from latecast.operators import late_rates
from latecast.operators.chronic import find_chronic_late_sellers
from latecast.operators.joins import (
    Lookup,
    consolidate,
    build_delivered_items,
    build_delivered_orders,
    build_master_items,
    with_materialized_centroids,
)
from latecast.operators.late_rates import RATE_COLUMNS, late_rate_by, rank_by_rate
from latecast.operators.lookups import with_english_category
from latecast.plans.exploration import run_exploration
from latecast.queries.stages import build_consolidated, resolve_work_folder
from latecast.sources.scratch import temporary_table
from latecast.sources.shop import Shop


def late_by_customer_state(spark: SparkSession, folder: str) -> DataFrame:
    """Rank customer states by late rate."""
    orders_df = build_delivered_orders(Shop.from_folder(spark, folder))
    return rank_by_rate(
        late_rate_by(orders_df, "customer_state", weight="items"), "customer_state"
    )


def late_by_seller_state(spark: SparkSession, folder: str) -> DataFrame:
    """Rank seller states by late rate."""
    items_df = build_delivered_items(
        Shop.from_folder(spark, folder), Lookup.SELLER_PLACE
    )
    return rank_by_rate(late_rate_by(items_df, "seller_geo_state"), "seller_geo_state")


def late_by_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the late rate per seller-to-customer distance bucket."""
    items_df = build_delivered_items(Shop.from_folder(spark, folder), Lookup.ROUTE)
    report_df = late_rates.late_rate_by_buckets(
        items_df, {"distance": late_rates.DISTANCE_BUCKETS}
    )
    return report_df.selectExpr(
        "bucket_idx", "low_edge AS low_km", "high_edge AS high_km", *RATE_COLUMNS
    )


def late_by_product_size(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the late rate by product volume and weight, using four bucketing schemes."""
    items_df = build_delivered_items(Shop.from_folder(spark, folder), Lookup.PRODUCT)
    return late_rates.late_rate_by_buckets(items_df, late_rates.SIZE_BUCKETS).drop(
        "high_edge"
    )


def late_by_category(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """Return the product categories with the highest late rates, including their English names."""
    catalog = Shop.from_folder(spark, folder)
    category_col = "product_category_name"
    ranked_df = rank_by_rate(
        late_rate_by(build_delivered_items(catalog, Lookup.PRODUCT), category_col),
        category_col,
        top,
    )
    translated_df = with_english_category(ranked_df, catalog["category_translation"])
    return translated_df.select(
        category_col, "product_category_name_english", *RATE_COLUMNS, "rate_rank"
    )


def late_by_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Rank main payment types by late rate."""
    orders_df = build_delivered_orders(Shop.from_folder(spark, folder), Lookup.PAYMENT)
    return rank_by_rate(
        late_rate_by(orders_df, "payment_type_main", weight="items"),
        "payment_type_main",
    )


def worst_sellers(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """Return the sellers with the highest late rates among those with at least ``MIN_SELLER_ITEMS`` delivered items."""
    items_df = build_delivered_items(Shop.from_folder(spark, folder))
    return rank_by_rate(
        late_rate_by(items_df, "seller_id", min_items=late_rates.MIN_SELLER_ITEMS),
        "seller_id",
        top,
    )


def chronic_late_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Flag chronically late sellers and compute each seller's share of all late shipments.

    A seller is flagged if their late rate is significantly above the overall rate and also exceeds it
    in both the earlier and later half of their shipments.
    """
    return find_chronic_late_sellers(
        build_delivered_items(Shop.from_folder(spark, folder))
    )


def late_by_review_score(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the late rate per review score, using each order's last review."""
    orders_df = build_delivered_orders(Shop.from_folder(spark, folder), Lookup.REVIEW)
    return late_rate_by(orders_df, "review_score", weight="items")


def late_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the late rate per purchase month, to identify periods with elevated delays."""
    orders_df = build_delivered_orders(Shop.from_folder(spark, folder)).withColumn(
        "month_start", month_start(PURCHASE_TIME_COL)
    )
    return late_rate_by(orders_df, "month_start", weight="items")


def late_by_price_decile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the late rate per item price decile and per freight cost decile."""
    return late_rates.late_rate_by_decile(
        build_delivered_items(Shop.from_folder(spark, folder)),
        ["price", "freight_value"],
    )


def late_by_route_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate late rate, distance and delay per state-to-state route, with subtotals for a dashboard."""
    # The seller and customer joins select different centroid columns, so Spark would otherwise aggregate geolocation twice.
    catalog = with_materialized_centroids(Shop.from_folder(spark, folder))
    return late_rates.late_rate_by_route(
        consolidate(build_master_items(catalog, Lookup.ROUTE))
    )


def exploration_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the profiles and all eleven late-rate reports of the consolidated table; return the reports."""
    with temporary_table(
        build_consolidated(spark, folder, Lookup.ALL), "consolidated"
    ) as consolidated_df:
        return run_exploration(consolidated_df, resolve_work_folder(spark, output))[
            "late_rates"
        ]
