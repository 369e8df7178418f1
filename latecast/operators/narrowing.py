"""Pre-filter the source tables so that joining a small batch of orders or items does not shuffle them in full."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latecast.operators.sieve import apply_bloom_filter
from latecast.sources.scratch import materialize
from latecast.sources.shop import Shop

# This many keys take about 10 MB, which matches Spark's default auto-broadcast threshold.
MAX_BROADCAST_KEYS = 250_000

_ORDER_KEYED_TABLES = ("shop_orders", "order_items", "order_payments", "order_reviews")


def filter_to_batch(
    shop: Shop, table: str, batch: DataFrame, max_keys: int = MAX_BROADCAST_KEYS
) -> Shop:
    """Return the catalog with its orders or items table replaced by ``batch``.

    For a small batch, broadcast semi-joins drop unrelated rows from the other tables as they are scanned.
    A larger batch falls back to regular joins. The join results are the same either way.
    """
    shop = shop.replacing(**{table: batch})
    if batch.count() > max_keys:
        return shop

    def broadcast_semi_join(name: str, keys_df: DataFrame, key: str) -> DataFrame:
        return shop[name].join(F.broadcast(keys_df.select(key)), key, "left_semi")

    def load_table(name: str) -> DataFrame:
        if name == "customers":
            # Order IDs are unique, so the matching orders cannot outnumber the batch rows and are safe to broadcast.
            return broadcast_semi_join(name, load_table("shop_orders"), "customer_id")
        return (
            broadcast_semi_join(name, batch, "order_id")
            if name in _ORDER_KEYED_TABLES and name != table
            else shop[name]
        )

    return Shop(load_table)


def bloom_filter_to_orders(shop: Shop, orders: DataFrame) -> Shop:
    """Restrict the catalog to any number of ``orders``, using Bloom filters to drop most unrelated rows.

    The join results are the same as with the unfiltered tables. ``orders`` is scanned several times.
    """
    filtered_tables = {
        name: apply_bloom_filter(shop[name], orders, "order_id")
        for name in _ORDER_KEYED_TABLES
        if name != "shop_orders"
    }
    return shop.replacing(
        shop_orders=orders,
        customers=apply_bloom_filter(shop["customers"], orders, "customer_id"),
        **filtered_tables,
    )


def prune_dimension_tables(shop: Shop, max_keys: int = MAX_BROADCAST_KEYS) -> Shop:
    """Keep only the products and sellers referenced by the order items, if there are at most ``max_keys`` items.

    Apply after ``filter_to_batch`` to avoid deduplicating the full dimension tables for a small batch.
    """
    items = materialize(shop["order_items"])
    if items.count() > max_keys:
        return shop.replacing(order_items=items)
    pruned_tables = {
        table: shop[table].join(F.broadcast(items.select(key)), key, "left_semi")
        for table, key in (("products", "product_id"), ("sellers", "seller_id"))
    }
    return shop.replacing(order_items=items, **pruned_tables)
