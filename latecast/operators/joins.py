"""Join the source tables into one row per order or per order item.

No broadcast hints are used, since every table grows with the business; Spark broadcasts tables it measures as
small. Wherever a join key can be skewed (a seller, product, customer, zip prefix or very large order), both
sides read directly from a shuffle, the only plan shape that adaptive query execution (AQE) can split for skew.
"""

from collections.abc import Iterable
from enum import Flag, auto

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latecast.functions.delivery import (
    ESTIMATED_DELIVERY_COL,
    delay_days,
    is_delivered,
    is_late,
)
from latecast.functions.times import weekday
from latecast.operators import lookups
from latecast.operators.counting import BaseRowCounter, uncounted
from latecast.operators.geodesy import with_distance_km, with_unit_vector
from latecast.sources.schemas import CONSOLIDATED_COLUMNS, MASTER_COLUMNS
from latecast.sources.scratch import write_scratch_table
from latecast.sources.shop import Shop


class Lookup(Flag):
    """Optional lookup joins. Tables for lookups that a job does not request are never read."""

    NONE = 0
    REVIEW = auto()
    PAYMENT = auto()
    PRODUCT = auto()
    SELLER_PLACE = auto()
    CUSTOMER_PLACE = auto()
    ROUTE = SELLER_PLACE | CUSTOMER_PLACE
    KNOWN_AT_PURCHASE = PAYMENT | PRODUCT | ROUTE
    ALL = KNOWN_AT_PURCHASE | REVIEW


def with_materialized_centroids(shop: Shop) -> Shop:
    """Replace the geolocation points with one materialized centroid per zip prefix, for jobs with repeated lookups."""
    centroids = lookups.compute_zip_centroids(shop["geolocation"]).selectExpr(
        "0L AS src_seq", "*"
    )
    return shop.replacing(geolocation=write_scratch_table(centroids, "centroids"))


def _build_location_lookup(geolocation: DataFrame) -> DataFrame:
    centroids = lookups.prepare_for_skew_join(
        lookups.compute_zip_centroids(geolocation), "geolocation_zip_code_prefix"
    )
    return with_unit_vector(
        centroids, "geolocation_lat", "geolocation_lng", "geolocation"
    )


def _join_location(df: DataFrame, role: str, locations: DataFrame) -> DataFrame:
    """Add location columns to sellers or customers before they are joined to the much larger items table."""
    join_key = f"{role}_zip_code_prefix"
    location_exprs = (
        f"geolocation_{suffix} AS {role}_geo_{suffix}"
        for suffix in ("city", "state", "x", "y", "z")
    )
    return df.join(
        locations.selectExpr(
            f"geolocation_zip_code_prefix AS {join_key}", *location_exprs
        ),
        join_key,
        "left",
    )


def _build_labelled_orders(
    shop: Shop, wanted: Lookup, count: BaseRowCounter
) -> DataFrame:
    """Label orders and join reviews and payments if requested.

    All join inputs have one row per order and are co-partitioned.
    """
    orders = count(shop["shop_orders"], "shop_orders").withColumn("is_late", is_late())
    if Lookup.REVIEW in wanted:
        reviews = lookups.get_last_review(
            count(shop["order_reviews"], "order_reviews")
        ).drop("src_seq")
        orders = count(orders.join(reviews, "order_id", "left"), "orders_join_reviews")
    if Lookup.PAYMENT in wanted:
        payments = lookups.get_most_frequent_payment_type(
            count(shop["order_payments"], "order_payments")
        )
        orders = count(
            orders.join(payments, "order_id", "left"), "orders_join_payments"
        )
    return orders


def select_existing_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select ``columns`` in the given order, skipping any that are missing from ``df``."""
    existing_columns = set(df.columns)
    return df.selectExpr(*(name for name in columns if name in existing_columns))


def build_master_items(
    shop: Shop, wanted: Lookup = Lookup.ALL, count: BaseRowCounter = uncounted
) -> DataFrame:
    """Return one row per item with a matching order and customer, including the label and the requested lookups.

    Unmatched lookups produce nulls, and null keys never match. Exact duplicate seller and product rows are
    dropped. Pass a ``RowCounter`` as ``count`` to record row counts for every source and join.
    """
    items = count(shop["order_items"], "order_items")
    customers = count(shop["customers"], "customers")
    if Lookup.PRODUCT in wanted:
        products = lookups.compute_product_sizes(count(shop["products"], "products"))
        items = lookups.with_size_flags(
            count(items.join(products, "product_id", "left"), "items_join_products")
        )
    if wanted & Lookup.ROUTE:
        locations = _build_location_lookup(count(shop["geolocation"], "geolocation"))
        if Lookup.CUSTOMER_PLACE in wanted:
            customers = count(
                _join_location(customers, "customer", locations),
                "customers_join_geolocation",
            )
        if Lookup.SELLER_PLACE in wanted:
            sellers = count(shop["sellers"], "sellers").distinct()
            sellers = count(
                _join_location(sellers, "seller", locations), "sellers_join_geolocation"
            )
            items = count(
                items.join(sellers, "seller_id", "left"), "items_join_sellers"
            )

    orders = count(
        _build_labelled_orders(shop, wanted, count).join(customers, "customer_id"),
        "orders_join_customers",
    )
    items = count(
        items.join(orders, "order_id"),
        "items_join_orders",
        late="is_late = 1",
        on_time="is_late = 0",
        unlabelled="is_late IS NULL",
    )
    if Lookup.ROUTE in wanted:
        items = with_distance_km(
            items, "seller_geo", "customer_geo", "seller_customer_distance_km"
        )
    return select_existing_columns(items, MASTER_COLUMNS)


def with_estimated_delivery_weekday(items: DataFrame) -> DataFrame:
    """Add the day of the week of the estimated delivery date."""
    return items.withColumn("estimated_delivery_dow", weekday(ESTIMATED_DELIVERY_COL))


def consolidate(master: DataFrame) -> DataFrame:
    """Filter to delivered items, add the estimated delivery weekday and delay in days, and drop unneeded columns."""
    delivered = with_estimated_delivery_weekday(
        master.filter(is_delivered())
    ).withColumn("delay_days", delay_days())
    return select_existing_columns(delivered, CONSOLIDATED_COLUMNS)


def build_delivered_items(shop: Shop, wanted: Lookup = Lookup.NONE) -> DataFrame:
    """Return the delivered (labelled) rows of ``build_master_items``. The filter is pushed down to the orders scan."""
    return build_master_items(shop, wanted).filter(is_delivered())


def build_orders_with_item_counts(
    shop: Shop, wanted: Lookup = Lookup.NONE
) -> DataFrame:
    """Return the order-level equivalent of ``build_master_items``, with each order's item count in ``items``.

    Intended for reports that need no item attributes. Items are pre-aggregated before the shuffle, and all
    joins on ``order_id`` then share one partitioning. Only order and customer lookups apply.
    """
    item_counts = (
        shop["order_items"].groupBy("order_id").agg(F.expr("count(*) AS items"))
    )
    customers = shop["customers"]
    if Lookup.CUSTOMER_PLACE in wanted:
        customers = _join_location(
            customers, "customer", _build_location_lookup(shop["geolocation"])
        )
    return (
        _build_labelled_orders(shop, wanted, uncounted)
        .join(item_counts, "order_id")
        .join(customers, "customer_id")
    )


def build_delivered_orders(shop: Shop, wanted: Lookup = Lookup.NONE) -> DataFrame:
    """Return the delivered (labelled) rows of ``build_orders_with_item_counts``."""
    return build_orders_with_item_counts(shop, wanted).filter(is_delivered())
