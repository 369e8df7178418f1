"""Incrementally update late rates from streams of orders and order items.

Joins run inside each micro-batch using the batch operators, and running totals are kept in a stored table.
This lets adaptive query execution handle skewed keys, which it cannot do in a stateful streaming plan.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latecast.functions.delivery import (
    DELIVERY_TIME_COL,
    PURCHASE_TIME_COL,
    delay_days,
    is_delivered,
    is_late,
)
from latecast.operators.joins import build_delivered_items, build_delivered_orders
from latecast.operators.late_rates import (
    merge_rate_reports,
    late_count_exprs,
    late_rate_by,
    with_late_rate,
)
from latecast.operators.narrowing import filter_to_batch
from latecast.sources.keyed_table import KeyedTable
from latecast.sources.scratch import cached
from latecast.sources.shop import Shop
from latecast.streaming.runner import AVAILABLE_NOW, RunningJob, Trigger, start

RATE_COLUMN_TYPES = {
    "total_orders": "bigint",
    "late_orders": "bigint",
    "late_rate": "double",
}


def track_state_rates(
    orders: DataFrame, shop: Shop, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> RunningJob:
    """Maintain the late rate per customer state from a stream of orders."""
    key = "customer_state"
    table = KeyedTable(
        orders.sparkSession,
        f"{folder}/rates",
        [key],
        {key: "string", **RATE_COLUMN_TYPES},
        buckets=1,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_rates = late_rate_by(
            build_delivered_orders(filter_to_batch(shop, "shop_orders", batch_df)),
            key,
            weight="items",
        )
        table.accumulate(
            batch_rates, lambda rates: merge_rate_reports(rates, key), batch_id
        )

    return RunningJob(start(orders, process_batch, folder, trigger), table.read)


def track_seller_stats(
    items: DataFrame, shop: Shop, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> RunningJob:
    """Maintain each seller's late rate and first and last purchase times from a stream of order items."""
    columns = {
        "seller_id": "string",
        **RATE_COLUMN_TYPES,
        "first_purchase": "timestamp_ntz",
        "last_purchase": "timestamp_ntz",
    }
    table = KeyedTable(items.sparkSession, f"{folder}/sellers", ["seller_id"], columns)

    def merge_stats(df: DataFrame) -> DataFrame:
        purchase_range_exprs = F.min("first_purchase").alias("first_purchase"), F.max(
            "last_purchase"
        ).alias("last_purchase")
        return merge_rate_reports(df, "seller_id", *purchase_range_exprs)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_stats = (
            build_delivered_items(filter_to_batch(shop, "order_items", batch_df))
            .filter("seller_id IS NOT NULL")
            .groupBy("seller_id")
            .agg(
                *late_count_exprs(),
                F.min(PURCHASE_TIME_COL).alias("first_purchase"),
                F.max(PURCHASE_TIME_COL).alias("last_purchase"),
            )
        )
        table.accumulate(with_late_rate(batch_stats), merge_stats, batch_id)

    return RunningJob(start(items, process_batch, folder, trigger), table.read)


def track_daily_deliveries(
    orders: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> RunningJob:
    """Aggregate orders and delays by delivery date and upsert changed days. Streaming state is one row per day."""
    daily_stats = (
        orders.filter(is_delivered())
        .groupBy(F.to_date(DELIVERY_TIME_COL).alias("delivery_day"))
        .agg(
            F.count("*").alias("delivered_orders"),
            F.sum(is_late()).alias("late_orders"),
            F.avg(is_late()).alias("late_rate"),
            F.max(delay_days()).alias("max_delay_days"),
        )
    )
    table = KeyedTable(
        orders.sparkSession,
        f"{folder}/days",
        ["delivery_day"],
        dict(daily_stats.dtypes),
        buckets=1,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # The state store only advances when the batch is evaluated, so force that even if the write is skipped.
            batch_df.count()
            table.upsert(batch_df, batch_id)

    return RunningJob(
        start(daily_stats, process_batch, folder, trigger, mode="update"), table.read
    )
