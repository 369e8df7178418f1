"""Incrementally update the stored consolidated table by merging changes instead of rebuilding it."""

from pyspark.sql import DataFrame, SparkSession

from latecast.functions.delivery import (
    DELIVERY_TIME_COL,
    ESTIMATED_DELIVERY_COL,
    PURCHASE_TIME_COL,
    is_delivered,
)
from latecast.operators.joins import consolidate, build_master_items
from latecast.operators.narrowing import filter_to_batch, bloom_filter_to_orders
from latecast.operators.sieve import apply_bloom_filter
from latecast.sources.keyed_table import KeyedTable
from latecast.sources.schemas import CONSOLIDATED_COLUMNS, ITEM_KEY
from latecast.sources.scratch import temporary_table
from latecast.sources.shop import Shop

# Columns that a delivery or review update can change. The label and the delay in days are derived from these.
_MUTABLE_COLUMNS_STRUCT = f"struct({PURCHASE_TIME_COL}, {ESTIMATED_DELIVERY_COL}, {DELIVERY_TIME_COL}, review_score)"


def _rebuild_consolidated_rows(shop: Shop, orders_df: DataFrame) -> DataFrame:
    return consolidate(
        build_master_items(
            filter_to_batch(
                bloom_filter_to_orders(shop, orders_df), "shop_orders", orders_df
            )
        )
    )


class ConsolidatedStore:
    """Keyed table of consolidated rows, each tagged with the ``change_kind`` of the last merge that wrote it."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(
            spark, folder, ITEM_KEY, {**CONSOLIDATED_COLUMNS, "change_kind": "string"}
        )

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._table.read()

    def create(self, shop: Shop) -> None:
        """Run the initial load with ``change_kind`` set to 'kept', unless the table already exists."""
        delivered_shop = bloom_filter_to_orders(
            shop, shop["shop_orders"].filter(is_delivered())
        )
        self._table.upsert(
            consolidate(build_master_items(delivered_shop)).selectExpr(
                "*", "'kept' AS change_kind"
            ),
            version=0,
        )

    def merge(
        self, shop: Shop, deliveries_df: DataFrame, reviews_df: DataFrame
    ) -> None:
        """Upsert only the new and changed rows so that the table matches a full rebuild.

        ``deliveries_df`` holds orders with a new or corrected delivery time, and ``reviews_df`` holds new reviews.
        ``shop`` must contain all previously merged data and may already include this batch. Only the orders
        referenced by the batch are rebuilt. The merge is idempotent.
        """
        candidate_orders_df = apply_bloom_filter(
            shop["shop_orders"], reviews_df, "order_id"
        )
        reviewed_orders_df = candidate_orders_df.join(
            reviews_df.select("order_id").distinct(), "order_id", "left_semi"
        )
        affected_orders_df = reviewed_orders_df.join(
            deliveries_df, "order_id", "left_anti"
        ).unionByName(deliveries_df)
        updated_shop = shop.replacing(
            order_reviews=shop["order_reviews"].unionByName(reviews_df)
        )
        with (
            temporary_table(affected_orders_df, "orders") as orders_df,
            temporary_table(
                _rebuild_consolidated_rows(updated_shop, orders_df), "items"
            ) as rebuilt_df,
        ):
            existing_df = self._table.rows_for(rebuilt_df).selectExpr(
                *ITEM_KEY, f"{_MUTABLE_COLUMNS_STRUCT} AS stored"
            )
            changes_df = (
                rebuilt_df.join(existing_df, list(ITEM_KEY), "left")
                .filter(f"NOT stored <=> {_MUTABLE_COLUMNS_STRUCT}")
                .selectExpr(
                    "*", "IF(stored IS NULL, 'inserted', 'updated') AS change_kind"
                )
            )
            self._table.upsert(changes_df, self._table.next_version())
