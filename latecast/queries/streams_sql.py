"""DuckDB SQL for the expected output of the streaming jobs after all input rows are processed."""

from latecast.queries.reports_sql import LATE_BY_CUSTOMER_STATE, RATE_AGGREGATES
from latecast.queries.tables_sql import (
    DELAY_DAYS,
    DELIVERED_ITEMS,
    LABELLED_ORDERS,
    LAST_REVIEW_PER_ORDER,
)

STATE_RATES = f"SELECT * EXCLUDE (rate_rank) FROM ({LATE_BY_CUSTOMER_STATE})"

DAILY_DELIVERIES = f"""
SELECT order_delivered_customer_date::DATE AS delivery_day, count(*) AS delivered_orders,
       sum(is_late)::BIGINT AS late_orders, avg(is_late) AS late_rate, max({DELAY_DAYS}) AS max_delay_days
FROM ({LABELLED_ORDERS}) WHERE is_late IS NOT NULL GROUP BY delivery_day
"""

LAST_REVIEWS_WITH_COUNTS = f"""
SELECT * FROM ({LAST_REVIEW_PER_ORDER})
JOIN (SELECT order_id, count(*) AS review_count FROM order_reviews GROUP BY order_id) USING (order_id)
"""

SELLER_RECORDS = f"""
SELECT seller_id, {RATE_AGGREGATES},
       min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase
FROM ({DELIVERED_ITEMS}) WHERE seller_id IS NOT NULL GROUP BY seller_id
"""
