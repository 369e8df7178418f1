"""Historical seller late-rate features. All variants use ``with_running_totals`` to split skewed sellers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latecast.functions.delivery import DELIVERY_TIME_COL, PURCHASE_TIME_COL
from latecast.functions.literals import sql_double
from latecast.operators.lookups import prepare_for_skew_join
from latecast.operators.running import with_running_totals
from latecast.sources.schemas import ITEM_KEY
from latecast.sources.scratch import materialize, write_scratch_table
from latecast.sources.tables import read_table, write_table

# Fallback late rate for sellers with no history.
DEFAULT_PRIOR = 0.079


def _with_seller_late_rate(
    df: DataFrame, late_count_col: str, item_count_col: str, prior: float | None
) -> DataFrame:
    rate = (
        f"IF(seller_id IS NULL, NULL, try_divide({late_count_col}, {item_count_col}))"
    )
    return df.selectExpr(
        "*", f"coalesce({rate}, {sql_double(prior)}) AS seller_late_rate"
    )


def with_purchase_ordered_rate(
    delivered: DataFrame, prior: float | None, row_count: int | None = None
) -> DataFrame:
    """Add ``seller_late_rate``: the mean label of the seller's preceding rows in purchase order.

    Rows are ordered by purchase time, nulls last, then by key. This variant leaks labels from items in the same
    order and from shipments still in transit, which inflates model metrics; ``point_in_time_rates`` does not.
    """
    items = delivered.selectExpr(
        "*", f"{PURCHASE_TIME_COL} IS NULL AS _undated", "1 AS _items"
    )
    totals = with_running_totals(
        items,
        ["seller_id"],
        ["_undated", PURCHASE_TIME_COL, *ITEM_KEY],
        ["_items", "is_late"],
        row_count,
    )
    items_with_rate = _with_seller_late_rate(
        totals, "is_late_before", "_items_before", prior
    )
    return items_with_rate.selectExpr(*delivered.columns, "seller_late_rate")


def _build_event_timeline(items: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Union purchase and outcome events. Each outcome has ``items`` and ``late`` counts at event time ``moment``."""
    purchase_events = items.selectExpr(
        "*", f"{PURCHASE_TIME_COL} AS moment", "false AS is_outcome"
    )
    outcome_events = outcomes.filter(
        "seller_id IS NOT NULL AND moment IS NOT NULL"
    ).selectExpr("*", "true AS is_outcome")
    return purchase_events.unionByName(outcome_events, allowMissingColumns=True)


def _running_totals_as_of_purchase(timeline: DataFrame) -> DataFrame:
    """Return the purchase events with running totals of their seller's strictly earlier outcomes.

    This implements an as-of join without generating row pairs. Purchases sort before outcomes with the same
    timestamp, and purchases with a null timestamp sort first.
    """
    totals = with_running_totals(
        timeline, ["seller_id"], ["moment", "is_outcome", *ITEM_KEY], ["items", "late"]
    )
    return totals.filter("NOT is_outcome")


def point_in_time_rates(
    master: DataFrame, prior: float = DEFAULT_PRIOR, item_filter: Column | str = "true"
) -> DataFrame:
    """Compute each item's seller late rate as of its purchase time, using only other orders already delivered.

    ``item_filter`` selects the output items by key, seller or purchase time. All items still contribute outcomes.
    """
    items = write_scratch_table(
        master.select(
            *ITEM_KEY, "seller_id", PURCHASE_TIME_COL, DELIVERY_TIME_COL, "is_late"
        ),
        "items",
    )
    deliveries = items.selectExpr(
        *ITEM_KEY,
        "seller_id",
        f"{DELIVERY_TIME_COL} AS moment",
        "1 AS items",
        "is_late AS late",
    )
    as_of_totals = _running_totals_as_of_purchase(
        _build_event_timeline(
            items.filter(item_filter).drop(DELIVERY_TIME_COL, "is_late"), deliveries
        )
    )

    # An order recorded as delivered before its purchase time is included in its own totals, so subtract it.
    join_keys = ["order_id", "seller_id"]
    own_order_counts = (
        items.filter(f"{DELIVERY_TIME_COL} < {PURCHASE_TIME_COL}")
        .groupBy(*join_keys)
        .agg(F.expr("count(*) AS own_items"), F.expr("sum(is_late) AS own_late"))
    )
    other_order_counts = as_of_totals.join(
        write_scratch_table(own_order_counts, "own-orders"), join_keys, "left"
    ).selectExpr(
        *ITEM_KEY,
        "seller_id",
        "items_before - coalesce(own_items, 0) AS known_items",
        "late_before - coalesce(own_late, 0) AS known_late",
    )
    return _with_seller_late_rate(
        other_order_counts, "known_late", "known_items", prior
    )


@dataclass(frozen=True)
class SellerHistory:
    """Delivered item counts by seller and purchase time, used to compute late rates for new items.

    The as-of counts are the seller's ``totals`` minus the ``outcomes`` at or after the new item's purchase time.
    New items are usually more recent than the entire history, so very few outcomes need to be read.
    """

    outcomes: DataFrame
    totals: DataFrame

    @classmethod
    def of(cls, delivered: DataFrame) -> SellerHistory:
        """Build the history from items with a non-null seller and purchase time."""
        valid_items = delivered.filter(
            f"seller_id IS NOT NULL AND {PURCHASE_TIME_COL} IS NOT NULL"
        )
        outcomes = valid_items.selectExpr(
            "seller_id", f"{PURCHASE_TIME_COL} AS moment", "is_late"
        )
        return cls(
            outcomes.groupBy("seller_id", "moment").agg(
                F.expr("count(*) AS items"), F.expr("sum(is_late) AS late")
            ),
            outcomes.groupBy("seller_id").agg(
                F.expr("count(*) AS all_items"), F.expr("sum(is_late) AS all_late")
            ),
        )

    def save(self, path: str) -> None:
        """Write both tables, sorting outcomes by time so that Parquet reads can skip older data."""
        write_table(self.outcomes.sortWithinPartitions("moment"), f"{path}/outcomes")
        write_table(self.totals, f"{path}/totals")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SellerHistory:
        return cls(
            read_table(spark, f"{path}/outcomes"), read_table(spark, f"{path}/totals")
        )

    def with_rate(self, items: DataFrame, prior: float | None) -> DataFrame:
        """Add ``seller_late_rate``: the mean label of the seller's historical items purchased strictly earlier."""
        items = materialize(items)
        min_purchase_time = items.selectExpr(
            f"string(min({PURCHASE_TIME_COL}))"
        ).first()[0]
        recent_outcomes = self.outcomes.filter(
            F.col("moment") >= F.lit(min_purchase_time).cast("timestamp_ntz")
        )
        items_with_totals = items.join(
            prepare_for_skew_join(self.totals, "seller_id"), "seller_id", "left"
        )
        as_of_totals = _running_totals_as_of_purchase(
            materialize(_build_event_timeline(items_with_totals, recent_outcomes))
        ).selectExpr(
            *items.columns,
            "IF(moment IS NULL, 0, all_items - coalesce(items_total, 0) + items_before) AS known_items",
            "all_late - coalesce(late_total, 0) + late_before AS known_late",
        )
        return _with_seller_late_rate(
            as_of_totals, "known_late", "known_items", prior
        ).drop("known_items", "known_late")
