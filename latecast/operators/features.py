"""Calendar and deadline features, with outlier handling."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latecast.functions.delivery import ESTIMATED_DELIVERY_COL, PURCHASE_TIME_COL
from latecast.functions.times import elapsed_days, is_weekend, weekday
from latecast.operators.distributions import describe_measures
from latecast.operators.selection import exact_quantiles

DEADLINE_FEATURES = (
    "purchase_month",
    "purchase_dayofweek",
    "purchase_hour",
    "purchase_is_weekend",
    "estimated_delivery_days",
    "seller_dispatch_window",
    "km_per_estimated_day",
)

DISPATCH_CAP_QUANTILE = 0.99
SUSPECT_DISPATCH_DAYS = 30
MAX_PLAUSIBLE_KM_PER_DAY = 200


def with_deadline_features(items: DataFrame) -> DataFrame:
    """Add purchase-time calendar features and deadline features, without capping or imputation."""
    return items.withColumns(
        {
            "purchase_month": F.month(PURCHASE_TIME_COL),
            "purchase_dayofweek": weekday(PURCHASE_TIME_COL),
            "purchase_hour": F.hour(PURCHASE_TIME_COL),
            "purchase_is_weekend": is_weekend(PURCHASE_TIME_COL),
            "estimated_delivery_days": elapsed_days(
                PURCHASE_TIME_COL, ESTIMATED_DELIVERY_COL
            ),
            "seller_dispatch_window": elapsed_days(
                PURCHASE_TIME_COL, "shipping_limit_date"
            ),
        }
    ).withColumn(
        "km_per_estimated_day",
        F.try_divide("seller_customer_distance_km", "estimated_delivery_days"),
    )


def describe_outliers(features: DataFrame) -> DataFrame:
    """Summarize implausible dispatch windows, speeds and delivery estimates, one row per ``check_name``."""
    checks = {
        f"dispatch_over_{SUSPECT_DISPATCH_DAYS}": (
            "seller_dispatch_window",
            f"> {SUSPECT_DISPATCH_DAYS}",
        ),
        f"speed_over_{MAX_PLAUSIBLE_KM_PER_DAY}": (
            "km_per_estimated_day",
            f"> {MAX_PLAUSIBLE_KM_PER_DAY}",
        ),
        "zero_day_promise": ("estimated_delivery_days", "= 0"),
    }
    outlier_exprs = {
        name: f"IF({column} {condition}, {column}, NULL)"
        for name, (column, condition) in checks.items()
    }
    return describe_measures(features, outlier_exprs, "check_name")


@dataclass(frozen=True)
class OutlierLimits:
    """Capping and imputation values fitted on delivered items. A value is None if its column had no data."""

    dispatch_cap: float | None
    median_speed: float | None

    @classmethod
    def fit(cls, features: DataFrame) -> OutlierLimits:
        """Fit both values as exact quantiles. ``features`` is scanned several times, so it should be materialized."""
        quantile_levels = {
            "seller_dispatch_window": DISPATCH_CAP_QUANTILE,
            "km_per_estimated_day": 0.5,
        }
        quantiles = exact_quantiles(features, quantile_levels)
        return cls(
            quantiles["seller_dispatch_window"], quantiles["km_per_estimated_day"]
        )

    def apply(self, features: DataFrame) -> DataFrame:
        """Cap the dispatch window, preserving nulls, and impute missing speeds with the median."""
        dispatch_window = F.col("seller_dispatch_window").cast("double")
        cap = F.lit(self.dispatch_cap)
        return features.withColumns(
            {
                "seller_dispatch_window": F.when(dispatch_window > cap, cap).otherwise(
                    dispatch_window
                ),
                "km_per_estimated_day": F.coalesce(
                    "km_per_estimated_day", F.lit(self.median_speed)
                ),
            }
        )


def clean_features(consolidated: DataFrame) -> tuple[DataFrame, OutlierLimits]:
    """Add capped and imputed deadline features to a materialized table, and return it with the fitted limits.

    Items whose delivery estimate implies an impossible speed have corrupt dates or locations. They are dropped
    only after the limits have been fitted and applied.
    """
    features = with_deadline_features(consolidated)
    limits = OutlierLimits.fit(features)
    return (
        limits.apply(features).filter(
            f"km_per_estimated_day <= {MAX_PLAUSIBLE_KM_PER_DAY}"
        ),
        limits,
    )
