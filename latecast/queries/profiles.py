"""Data quality audits of the source tables and profiles of the joined tables, including chart data."""

from pyspark.sql import DataFrame, SparkSession

from latecast.functions.delivery import (
    DELIVERY_TIME_COL,
    ESTIMATED_DELIVERY_COL,
    PURCHASE_TIME_COL,
)
from latecast.functions.times import elapsed_days
from latecast.operators import audits, distributions, profiling
from latecast.operators.distributions import unpivot_measures, value_counts
from latecast.operators.features import describe_outliers, with_deadline_features
from latecast.operators.joins import (
    Lookup,
    build_orders_with_item_counts,
    build_delivered_items,
    build_delivered_orders,
    build_master_items,
)
from latecast.operators.late_rates import MIN_SELLER_ITEMS, late_rate_by
from latecast.queries.stages import build_consolidated, materialize_final_features
from latecast.sources.shop import Shop

DISTANCE_COLUMN = "seller_customer_distance_km"
SIZE_COLUMNS = ("product_weight_g", "product_volume_cm3")
DEADLINE_PRESSURE_COLUMNS = ("seller_dispatch_window", "km_per_estimated_day")
ID_AND_CATEGORY_COLUMNS = (
    "order_id",
    "customer_id",
    "customer_unique_id",
    "product_id",
    "seller_id",
    "customer_city",
    "customer_state",
    "seller_geo_city",
    "seller_geo_state",
    "customer_geo_city",
    "customer_geo_state",
    "product_category_name",
    "payment_type_main",
)
_COMPARED_STATISTICS = (
    "value_count",
    "mean",
    "median",
    "std",
    "min_value",
    "max_value",
)


def row_count_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows per source, after each join and by label presence, to detect row loss or join fan-out."""
    return audits.audit_row_counts(Shop.from_folder(spark, folder))


def unmatched_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count null, matched and unmatched join keys for each relationship between the source tables."""
    return audits.unmatched_keys(Shop.from_folder(spark, folder))


def label_flag_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the master table's labels, size flags and missing distances and volumes in one row."""
    return profiling.summarize_labels_and_flags(
        build_master_items(
            Shop.from_folder(spark, folder), Lookup.ROUTE | Lookup.PRODUCT
        )
    )


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the class distribution of the late label, with and without undelivered items."""
    return profiling.class_balance(
        build_orders_with_item_counts(Shop.from_folder(spark, folder)), weight="items"
    )


def schema_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data type, null count and null ratio of each consolidated column."""
    return profiling.null_profile(build_consolidated(spark, folder, Lookup.ALL))


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact summary statistics for the numeric consolidated columns and the raw deadline features."""
    features_df = with_deadline_features(build_consolidated(spark, folder, Lookup.ALL))
    return profiling.describe_numeric(features_df.drop("order_item_id"))


def describe_cleaned_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact summary statistics for the cleaned dispatch window, speed and seller history features."""
    processed_df = materialize_final_features(spark, folder, Lookup.ROUTE).rows
    return distributions.describe_measures(
        processed_df, [*DEADLINE_PRESSURE_COLUMNS, "seller_late_rate"], "column_name"
    )


def describe_text_and_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cardinality, mode and time range of the consolidated string and timestamp columns."""
    return profiling.describe_text_and_time(
        build_consolidated(spark, folder, Lookup.KNOWN_AT_PURCHASE)
    )


def state_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often a customer's state matches their zip prefix's state, to check if one is redundant."""
    orders_df = build_delivered_orders(
        Shop.from_folder(spark, folder), Lookup.CUSTOMER_PLACE
    )
    return profiling.count_column_matches(
        orders_df, "customer_state", "customer_geo_state", weight="items"
    )


def outlier_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize dispatch window outliers, speed outliers and zero-day delivery estimates before cleaning."""
    return describe_outliers(
        with_deadline_features(build_consolidated(spark, folder, Lookup.ROUTE))
    )


def size_stats_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Compare product weight and volume statistics between late and on-time items."""
    group_cols = ["feature", "is_late"]
    values_df = unpivot_measures(
        build_consolidated(spark, folder, Lookup.PRODUCT),
        SIZE_COLUMNS,
        "feature",
        ["is_late"],
    )
    return distributions.summarize_value_counts(
        value_counts(values_df, group_cols), group_cols
    ).select(*group_cols, *_COMPARED_STATISTICS)


def delivery_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Compare days to delivery and signed delay from the estimated date between late and on-time items."""
    duration_exprs = {
        "actual_delivery_days": elapsed_days(PURCHASE_TIME_COL, DELIVERY_TIME_COL),
        "delay_vs_estimated_days": elapsed_days(
            ESTIMATED_DELIVERY_COL, DELIVERY_TIME_COL
        ),
    }
    orders_df = build_delivered_orders(Shop.from_folder(spark, folder)).withColumns(
        duration_exprs
    )
    group_cols = ["measure", "is_late"]
    counts_df = value_counts(
        unpivot_measures(
            orders_df, list(duration_exprs), "measure", ["is_late", "items"]
        ),
        group_cols,
        weight="items",
    )
    return distributions.summarize_value_counts(counts_df, group_cols).select(
        *group_cols, *_COMPARED_STATISTICS
    )


def box_stats_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics of distance, weight and volume for late and on-time items."""
    items_df = build_consolidated(spark, folder, Lookup.ROUTE | Lookup.PRODUCT)
    group_cols = ["feature", "is_late"]
    values_df = unpivot_measures(
        items_df, [DISTANCE_COLUMN, *SIZE_COLUMNS], "feature", ["is_late"]
    )
    return distributions.box_stats(value_counts(values_df, group_cols), group_cols)


def _load_distances(spark: SparkSession, folder: str) -> DataFrame:
    return unpivot_measures(
        build_consolidated(spark, folder, Lookup.ROUTE), [DISTANCE_COLUMN], "feature"
    )


def distance_histogram(spark: SparkSession, folder: str, bins: int = 100) -> DataFrame:
    """Count delivered items in equal-width distance bins."""
    return distributions.histogram(
        _load_distances(spark, folder), ["feature"], bins, "item_count"
    ).drop("feature")


def distance_density(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a kernel density estimate of distance, plus a version scaled to overlay ``distance_histogram``."""
    return distributions.kernel_density(
        _load_distances(spark, folder)
    ).withColumnRenamed("position", "distance_km")


def seller_rate_histogram(
    spark: SparkSession, folder: str, bins: int = 30
) -> DataFrame:
    """Compute a histogram of late rates for sellers with at least ``MIN_SELLER_ITEMS`` delivered items."""
    sellers_df = late_rate_by(
        build_delivered_items(Shop.from_folder(spark, folder)),
        "seller_id",
        min_items=MIN_SELLER_ITEMS,
    )
    rates_df = unpivot_measures(sellers_df, ["late_rate"], "measure")
    return distributions.histogram(rates_df, ["measure"], bins, "seller_count").drop(
        "measure"
    )


def comment_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return item counts, comment lengths and late rates for items with and without a review comment."""
    orders_df = build_delivered_orders(Shop.from_folder(spark, folder), Lookup.REVIEW)
    return profiling.profile_review_comments(orders_df, weight="items")


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the quartiles and 99th percentile of the continuous features without computing value counts."""
    features_df = with_deadline_features(
        build_consolidated(spark, folder, Lookup.ROUTE | Lookup.PRODUCT)
    )
    values_df = unpivot_measures(
        features_df,
        [DISTANCE_COLUMN, *SIZE_COLUMNS, *DEADLINE_PRESSURE_COLUMNS],
        "feature",
    )
    return distributions.approximate_quantiles(values_df, ["feature"], [25, 50, 75, 99])


def approx_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the distinct count of each ID and categorical column, to help choose its encoding."""
    items_df = build_master_items(
        Shop.from_folder(spark, folder), Lookup.KNOWN_AT_PURCHASE
    )
    return profiling.approximate_cardinality(items_df, ID_AND_CATEGORY_COLUMNS)
