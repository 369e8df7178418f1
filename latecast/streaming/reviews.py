"""Streaming jobs for reviews, where the latest review of an order supersedes earlier ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latecast.operators.joins import build_delivered_orders
from latecast.operators.late_rates import (
    merge_rate_reports,
    late_count_exprs,
    with_late_rate,
)
from latecast.operators.lookups import get_last_review
from latecast.operators.narrowing import filter_to_batch
from latecast.sources.keyed_table import KeyedTable
from latecast.sources.scratch import cached, temporary_table
from latecast.sources.shop import Shop
from latecast.streaming.rates import RATE_COLUMN_TYPES
from latecast.streaming.runner import AVAILABLE_NOW, RunningJob, Trigger, start

LATEST_REVIEW_COLUMNS = {
    "order_id": "string",
    "src_seq": "bigint",
    "review_score": "int",
    "review_comment_message": "string",
    "review_count": "bigint",
}

# Per-order state: the item count and label from the order stream, and the latest review from the review stream.
_ORDER_FACT_COLUMNS = {
    "order_id": "string",
    "items": "bigint",
    "is_late": "int",
    "src_seq": "bigint",
    "review_score": "int",
}


def track_latest_reviews(
    reviews: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> RunningJob:
    """Upsert the latest review per order by ``src_seq``. Late-arriving older reviews only add to ``review_count``."""
    table = KeyedTable(
        reviews.sparkSession, f"{folder}/reviews", ["order_id"], LATEST_REVIEW_COLUMNS
    )

    def merge_reviews(df: DataFrame) -> DataFrame:
        return get_last_review(df, F.expr("sum(review_count) AS review_count"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.accumulate(
            get_last_review(batch_df, F.expr("count(*) AS review_count")),
            merge_reviews,
            batch_id,
        )

    return RunningJob(start(reviews, process_batch, folder, trigger), table.read)


def _aggregate_order_facts(facts: DataFrame) -> DataFrame:
    return facts.groupBy("order_id").agg(
        *(F.max(name).alias(name) for name in ("items", "is_late", "src_seq")),
        F.max_by("review_score", "src_seq").alias("review_score"),
    )


def track_review_score_rates(
    orders: DataFrame,
    reviews: DataFrame,
    shop: Shop,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> RunningJob:
    """Maintain the late rate per review score, whether a review arrives before or after its order.

    A state table merges both streams into one row per order. For each order in a micro-batch, its previous
    contribution is retracted from the totals and its updated contribution is added.
    """
    spark = orders.sparkSession
    score_col = "review_score"
    order_columns = orders.columns
    facts_table = KeyedTable(
        spark, f"{folder}/orders", ["order_id"], _ORDER_FACT_COLUMNS
    )
    rates_table = KeyedTable(
        spark,
        f"{folder}/rates",
        [score_col],
        {score_col: "int", **RATE_COLUMN_TYPES},
        buckets=1,
    )

    def extract_updates(batch_df: DataFrame) -> DataFrame:
        batch_shop = filter_to_batch(
            shop,
            "shop_orders",
            batch_df.filter("src_seq IS NULL").select(order_columns),
        )
        delivered_df = build_delivered_orders(batch_shop).select(
            "order_id", "items", "is_late"
        )
        reviewed_df = batch_df.filter(
            "src_seq IS NOT NULL AND order_id IS NOT NULL"
        ).select("order_id", "src_seq", score_col)
        return _aggregate_order_facts(
            delivered_df.unionByName(reviewed_df, allowMissingColumns=True)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_table(extract_updates(batch_df), "batch") as updates, cached(
            facts_table.rows_for(updates, batch_id)
        ) as old_facts:
            new_facts = _aggregate_order_facts(old_facts.unionByName(updates))
            facts_table.upsert(new_facts, batch_id)
            deltas = new_facts.unionByName(
                old_facts.withColumn("items", -F.col("items"))
            ).dropna(subset=[score_col, "items"])
            net_deltas = with_late_rate(
                deltas.groupBy(score_col).agg(*late_count_exprs("items"))
            )
            rates_table.accumulate(
                net_deltas, lambda rates: merge_rate_reports(rates, score_col), batch_id
            )

    query = start(
        orders.unionByName(reviews, allowMissingColumns=True),
        process_batch,
        folder,
        trigger,
    )
    return RunningJob(query, lambda: rates_table.read().filter("total_orders > 0"))
