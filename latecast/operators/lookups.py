"""Reduce lookup tables to one row per join key, so that joins never fan out item rows.

All are plain aggregates that Spark partially aggregates before the shuffle, so a hot key shuffles one row per task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latecast.functions.numeric import finite_or_null

HEAVY_THRESHOLD_G = 10_000
BULKY_THRESHOLD_CM3 = 50_000


def prepare_for_skew_join(aggregated: DataFrame, *keys: str) -> DataFrame:
    """Repartition a DataFrame aggregated by ``keys`` ahead of a join in which those keys may be skewed.

    By default Spark runs the final aggregation in the join stage, where it has no size statistics for the result
    and cannot split a hot key. A shuffle that the join cannot reuse forces the result to be measured first, so
    adaptive query execution broadcasts it if it is small and otherwise splits the skewed partitions.
    """
    return aggregated.repartition(F.xxhash64(*keys))


def get_most_frequent_payment_type(payments: DataFrame) -> DataFrame:
    """Return each order's most frequent payment type by row count, breaking ties by first occurrence."""
    sort_key = "struct(payment_type IS NULL, -uses, first_seen)"
    return (
        payments.filter("order_id IS NOT NULL")
        .groupBy("order_id", "payment_type")
        .agg(F.expr("count(*) AS uses"), F.expr("min(src_seq) AS first_seen"))
        .groupBy("order_id")
        .agg(F.expr(f"min_by(payment_type, {sort_key}) AS payment_type_main"))
    )


def get_last_review(reviews: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each order's last review in file order, even if its fields are null, along with any extra aggregates."""
    return (
        reviews.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.expr("max(src_seq) AS src_seq"),
            F.expr("max_by(review_score, src_seq) AS review_score"),
            F.expr("max_by(review_comment_message, src_seq) AS review_comment_message"),
            *extra_aggs,
        )
    )


def compute_zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Average the finite coordinates per zip prefix and take the first non-null city and state in file order."""
    mean_exprs = [
        F.avg(finite_or_null(name)).alias(name)
        for name in ("geolocation_lat", "geolocation_lng")
    ]
    first_non_null_exprs = [
        F.expr(f"min_by({name}, IF({name} IS NULL, NULL, src_seq)) AS {name}")
        for name in ("geolocation_city", "geolocation_state")
    ]
    return (
        geolocation.filter("geolocation_zip_code_prefix IS NOT NULL")
        .groupBy("geolocation_zip_code_prefix")
        .agg(*mean_exprs, *first_non_null_exprs)
    )


def compute_product_sizes(products: DataFrame) -> DataFrame:
    """Return the category, weight and volume of each distinct product row. Non-finite measurements become null."""
    volume = (
        finite_or_null("product_length_cm")
        * finite_or_null("product_height_cm")
        * finite_or_null("product_width_cm")
    )
    return products.distinct().select(
        "product_id",
        "product_category_name",
        finite_or_null("product_weight_g").alias("product_weight_g"),
        volume.alias("product_volume_cm3"),
    )


def with_size_flags(df: DataFrame) -> DataFrame:
    """Flag heavy and bulky products. A null weight or volume sets the corresponding flag to 0."""
    return df.selectExpr(
        "*",
        f"IF(product_weight_g > {HEAVY_THRESHOLD_G}, 1, 0) AS is_heavy_product",
        f"IF(product_volume_cm3 > {BULKY_THRESHOLD_CM3}, 1, 0) AS is_bulky_product",
    )


def with_english_category(df: DataFrame, translations: DataFrame) -> DataFrame:
    """Add ``product_category_name_english``, null for a category without a translation."""
    return df.join(translations, "product_category_name", "left")
