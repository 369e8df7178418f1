"""Identify chronically late sellers, as opposed to those with random or temporary delays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latecast.functions.delivery import PURCHASE_TIME_COL
from latecast.functions.literals import sql_double
from latecast.operators.late_rates import MIN_SELLER_ITEMS
from latecast.operators.running import with_running_totals
from latecast.sources.scratch import materialize

# Critical value for a one-sided z-test at the 2.5% significance level.
Z_SCORE_THRESHOLD = 1.96


def find_chronic_late_sellers(
    delivered_df: DataFrame, min_items: int = MIN_SELLER_ITEMS
) -> DataFrame:
    """Compare the late shipment rate of each seller with at least ``min_items`` items against the overall rate.

    A shipment is a seller's items in one order, which share the same outcome. A seller ``is_chronic`` if its late rate
    is significantly above the overall rate and exceeds it in both the earlier and the later half of its shipments.
    """
    shipments_df = materialize(
        delivered_df.filter("seller_id IS NOT NULL")
        .groupBy("seller_id", "order_id")
        .agg(
            F.expr("count(*) AS items"),
            F.max("is_late").alias("is_late"),
            F.max(PURCHASE_TIME_COL).alias(PURCHASE_TIME_COL),
        )
        .selectExpr("*", f"{PURCHASE_TIME_COL} IS NULL AS undated", "1 AS shipment")
    )
    row_count, late_count, overall_rate = shipments_df.selectExpr(
        "count(*)", "count_if(is_late = 1)", "avg(is_late)"
    ).first()
    is_first_half = "shipment_before < shipment_total DIV 2"
    return (
        with_running_totals(
            shipments_df,
            ["seller_id"],
            ["undated", PURCHASE_TIME_COL, "order_id"],
            ["shipment"],
            row_count,
        )
        .groupBy("seller_id")
        .agg(
            F.expr("sum(items) AS items"),
            F.expr("count(*) AS shipments"),
            F.expr("sum(is_late) AS late_shipments"),
            F.expr(f"avg(is_late) FILTER (WHERE {is_first_half}) AS earlier_rate"),
            F.expr(f"avg(is_late) FILTER (WHERE NOT {is_first_half}) AS later_rate"),
        )
        .filter(f"items >= {min_items}")
        .selectExpr(
            "seller_id",
            "shipments",
            "late_shipments",
            f"{sql_double(overall_rate)} AS overall_rate",
            f"late_shipments / {max(late_count, 1)} AS delay_share",
            "try_divide(late_shipments - shipments * overall_rate, sqrt(shipments * overall_rate * (1 - overall_rate)))"
            " AS z_score",
            "earlier_rate",
            "later_rate",
            f"(z_score > {Z_SCORE_THRESHOLD} AND earlier_rate > overall_rate AND later_rate > overall_rate) IS TRUE"
            " AS is_chronic",
        )
    )
