"""Aggregate late rates by any dimension.

The grain is the delivered item: ``total_orders`` counts items, so an order of three items counts three times.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latecast.functions.numeric import bucket_index
from latecast.operators.distributions import (
    unpivot_measures,
    value_counts,
    with_cumulative_counts,
)
from latecast.operators.ranking import with_rank

RATE_COLUMNS = ("total_orders", "late_orders", "late_rate")

# Below this many deliveries a seller's rate is mostly noise.
MIN_SELLER_ITEMS = 30


@dataclass(frozen=True)
class Buckets:
    """Right-closed intervals for bucketing one column; see ``bucket_index``."""

    column: str
    lower_edges: tuple[int, ...]
    top: int | None = None

    def index(self) -> Column:
        """Return the row's bucket index, or null if the value falls in no bucket."""
        return bucket_index(self.column, self.lower_edges, self.top)


# Bucket edges in kilometres, cubic centimetres and grams.
DISTANCE_BUCKETS = Buckets(
    "seller_customer_distance_km", (0, 50, 200, 500, 1000, 2000, 5000), top=10_000
)
SIZE_BUCKETS = {
    "volume": Buckets("product_volume_cm3", (0, 1000, 5000, 10_000, 50_000, 100_000)),
    "volume_fine": Buckets(
        "product_volume_cm3",
        (0, 500, 1000, 2000, 5000, 10_000, 20_000, 50_000, 100_000),
    ),
    "bulky": Buckets("product_volume_cm3", (0, 50_000)),
    "weight": Buckets("product_weight_g", (0, 10_000)),
}


def late_count_exprs(weight: str = "1") -> list[Column]:
    """Return the ``total_orders`` and ``late_orders`` aggregate expressions, counting each row as ``weight`` items."""
    return [
        F.expr(f"sum({weight}) AS total_orders"),
        F.expr(f"sum({weight} * is_late) AS late_orders"),
    ]


def with_late_rate(totals: DataFrame) -> DataFrame:
    """Add ``late_rate`` to a DataFrame aggregated with ``late_count_exprs``."""
    return totals.selectExpr("*", "try_divide(late_orders, total_orders) AS late_rate")


def merge_rate_reports(rates: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    """Re-aggregate reports over disjoint sets of items by ``key``, along with any extra aggregates."""
    sum_exprs = (
        F.expr(f"sum({name}) AS {name}") for name in ("total_orders", "late_orders")
    )
    return with_late_rate(rates.groupBy(key).agg(*sum_exprs, *extra_aggs))


def late_rate_by(
    delivered: DataFrame, *keys: str, weight: str = "1", min_items: int = 1
) -> DataFrame:
    """Compute item count, late count and late rate per group of at least ``min_items`` items, excluding null keys."""
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    totals = (
        delivered.filter(keys_not_null).groupBy(*keys).agg(*late_count_exprs(weight))
    )
    return with_late_rate(totals.filter(f"total_orders >= {min_items}"))


def late_rate_by_dimensions(
    delivered: DataFrame,
    dimensions: Mapping[str, Column],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Compute late rates for several dimensions in one pass, by dimension (``name_col``) and value (``value_col``)."""
    wide_df = delivered.select(
        "is_late", *(expr.alias(name) for name, expr in dimensions.items())
    )
    return late_rate_by(
        wide_df.unpivot("is_late", list(dimensions), name_col, value_col),
        name_col,
        value_col,
    )


def rank_by_rate(report: DataFrame, key: str, top: int | None = None) -> DataFrame:
    """Add ``rate_rank``, ordering by descending late rate and breaking ties by ``key``."""
    return with_rank(report, "rate_rank", F.desc("late_rate"), key, top=top)


def late_rate_by_buckets(
    delivered: DataFrame, schemes: Mapping[str, Buckets]
) -> DataFrame:
    """Compute the late rate per ``scheme`` and non-empty bucket, with the bucket's ``low_edge`` and ``high_edge``."""
    bucket_indexes = {name: buckets.index() for name, buckets in schemes.items()}
    edges = ", ".join(
        f"'{name}', array({', '.join(map(str, buckets.lower_edges))}, {buckets.top or 'NULL'})"
        for name, buckets in schemes.items()
    )
    return late_rate_by_dimensions(
        delivered, bucket_indexes, "scheme", "bucket_idx"
    ).selectExpr(
        "scheme",
        "bucket_idx",
        f"map({edges})[scheme][bucket_idx] AS low_edge",
        f"map({edges})[scheme][bucket_idx + 1] AS high_edge",
        *RATE_COLUMNS,
    )


def late_rate_by_decile(delivered: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the late rate per exact decile of each measure. Ties share a decile, so decile sizes may differ.

    Edge k is at sorted position k * (n - 1) / 10 and is less than a value if and only if that position precedes
    the value's first occurrence. Deciles can therefore be derived from cumulative counts without computing the edges.
    """
    long_df = unpivot_measures(delivered, measures, "measure", keep=["is_late"])
    counts = value_counts(long_df, ["measure"], F.expr("sum(is_late) AS late"))
    decile = "int(IF(n_before = 0, 1, 1 + (10 * n_before - 1) DIV (n_total - 1)))"
    totals = (
        with_cumulative_counts(counts, ["measure"])
        .groupBy("measure", F.expr(f"{decile} AS decile"))
        .agg(
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            F.expr("sum(n) AS total_orders"),
            F.expr("sum(late) AS late_orders"),
        )
    )
    return with_late_rate(totals)


def late_rate_by_route(consolidated: DataFrame) -> DataFrame:
    """Compute late rate, mean distance and mean delay per route (seller state to customer state).

    Includes origin and destination subtotals and a grand total. Items are pre-aggregated per route, so the cube
    expands only a small number of rows.
    """
    route_keys = ["seller_geo_state", "customer_state"]
    route_totals = (
        consolidated.filter(
            "seller_geo_state IS NOT NULL AND customer_state IS NOT NULL"
        )
        .groupBy(*route_keys)
        .agg(
            F.expr("count(*) AS items"),
            F.expr("sum(is_late) AS late"),
            F.expr("sum(seller_customer_distance_km) AS km"),
            F.expr("count(seller_customer_distance_km) AS measured"),
            F.expr("sum(delay_days) AS days"),
        )
    )
    return (
        route_totals.cube(*route_keys)
        .agg(
            F.expr(
                "array('route', 'origin', 'destination', 'all')[int(grouping_id())] AS level"
            ),
            F.expr("sum(items) AS total_orders"),
            F.expr("sum(late) AS late_orders"),
            F.expr("sum(late) / sum(items) AS late_rate"),
            F.expr("try_divide(sum(km), sum(measured)) AS mean_distance_km"),
            F.expr("try_divide(sum(days), sum(late)) AS mean_delay_days"),
        )
        .select(
            "level", *route_keys, *RATE_COLUMNS, "mean_distance_km", "mean_delay_days"
        )
    )
