"""Column expressions for an order's delivery status, late label and delay."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from latecast.functions.times import elapsed_days

PURCHASE_TIME_COL = "order_purchase_timestamp"
ESTIMATED_DELIVERY_COL = "order_estimated_delivery_date"
DELIVERY_TIME_COL = "order_delivered_customer_date"


def is_delivered() -> Column:
    """Return true if the order has a delivery time. The status column often contradicts the dates and is ignored."""
    return F.expr(f"{DELIVERY_TIME_COL} IS NOT NULL")


def is_late() -> Column:
    """Return the label: null if undelivered, 1 if delivered strictly after the estimated date, otherwise 0."""
    return F.expr(
        f"CASE WHEN {DELIVERY_TIME_COL} > {ESTIMATED_DELIVERY_COL} THEN 1 WHEN {DELIVERY_TIME_COL} IS NOT NULL THEN 0 END"
    )


def delay_days() -> Column:
    """Return the whole days past the estimated delivery date, at least 0, or null if either timestamp is missing."""
    return F.when(
        F.expr(f"{DELIVERY_TIME_COL} <= {ESTIMATED_DELIVERY_COL}"), 0
    ).otherwise(elapsed_days(ESTIMATED_DELIVERY_COL, DELIVERY_TIME_COL))
