"""DuckDB SQL equivalents of the late-rate reports."""

from latecast.queries.tables_sql import CONSOLIDATED_BASE, DELIVERED_ITEMS

RATE_AGGREGATES = "count(*) AS total_orders, sum(is_late)::BIGINT AS late_orders, late_orders / total_orders AS late_rate"


def _ranked_late_rate_sql(group_col: str, min_items: int = 1) -> str:
    return f"""
    SELECT *, row_number() OVER (ORDER BY late_rate DESC, {group_col})::INT AS rate_rank FROM (
        SELECT {group_col}, {RATE_AGGREGATES} FROM ({CONSOLIDATED_BASE})
        WHERE {group_col} IS NOT NULL GROUP BY {group_col} HAVING count(*) >= {min_items}
    )"""


LATE_BY_CUSTOMER_STATE = _ranked_late_rate_sql("customer_state")
LATE_BY_SELLER_STATE = _ranked_late_rate_sql("seller_geo_state")
LATE_BY_PAYMENT = _ranked_late_rate_sql("payment_type_main")
WORST_SELLERS = f"SELECT * FROM ({_ranked_late_rate_sql('seller_id', min_items=30)}) WHERE rate_rank <= 20"

CHRONIC_LATE_SELLERS = f"""
WITH shipment AS (
    SELECT seller_id, is_late, count(*) AS items,
           row_number() OVER (PARTITION BY seller_id ORDER BY order_purchase_timestamp NULLS LAST, order_id)
               <= count(*) OVER (PARTITION BY seller_id) // 2 AS is_earlier
    FROM ({CONSOLIDATED_BASE}) WHERE seller_id IS NOT NULL
    GROUP BY seller_id, order_id, order_purchase_timestamp, is_late
), seller AS (
    SELECT seller_id, count(*) AS n, sum(is_late)::BIGINT AS k, (SELECT avg(is_late) FROM shipment) AS r,
           avg(is_late) FILTER (is_earlier) AS earlier_rate, avg(is_late) FILTER (NOT is_earlier) AS later_rate
    FROM shipment GROUP BY seller_id HAVING sum(items) >= 30
)
SELECT seller_id, n AS shipments, k AS late_shipments, r AS overall_rate,
       k / greatest((SELECT sum(is_late) FROM shipment), 1) AS delay_share,
       (k - n * r) / nullif(sqrt(n * r * (1 - r)), 0) AS z_score, earlier_rate, later_rate,
       coalesce(z_score > 1.96 AND earlier_rate > r AND later_rate > r, false) AS is_chronic
FROM seller
"""

LATE_BY_CATEGORY = f"""
SELECT product_category_name, product_category_name_english, total_orders, late_orders, late_rate, rate_rank
FROM ({_ranked_late_rate_sql("product_category_name")}) LEFT JOIN category_translation USING (product_category_name)
WHERE rate_rank <= 20
"""

LATE_BY_DISTANCE = f"""
SELECT bucket_idx, low_km, high_km, {RATE_AGGREGATES}
FROM ({CONSOLIDATED_BASE}) JOIN (
    VALUES (0, 0, 50), (1, 50, 200), (2, 200, 500), (3, 500, 1000), (4, 1000, 2000), (5, 2000, 5000),
           (6, 5000, 10000)
) buckets(bucket_idx, low_km, high_km)
ON (seller_customer_distance_km > low_km OR bucket_idx = 0) AND seller_customer_distance_km <= high_km
GROUP BY bucket_idx, low_km, high_km
"""

LATE_BY_PRODUCT_SIZE = f"""
WITH items AS ({CONSOLIDATED_BASE}), sized(scheme, size, edges, is_late) AS (
    SELECT 'volume', product_volume_cm3, [0, 1000, 5000, 10000, 50000, 100000], is_late FROM items
    UNION ALL SELECT 'volume_fine', product_volume_cm3, [0, 500, 1000, 2000, 5000, 10000, 20000, 50000, 100000],
                     is_late FROM items
    UNION ALL SELECT 'bulky', product_volume_cm3, [0, 50000], is_late FROM items
    UNION ALL SELECT 'weight', product_weight_g, [0, 10000], is_late FROM items
), placed AS (
    SELECT *, greatest(len([edge FOR edge IN edges IF edge < size]) - 1, 0)::INT AS bucket_idx
    FROM sized WHERE size >= 0
)
SELECT scheme, bucket_idx, edges[bucket_idx + 1] AS low_edge, {RATE_AGGREGATES}
FROM placed GROUP BY scheme, bucket_idx, low_edge
"""

LATE_BY_REVIEW_SCORE = f"""
SELECT review_score, {RATE_AGGREGATES} FROM ({CONSOLIDATED_BASE}) WHERE review_score IS NOT NULL GROUP BY review_score
"""

LATE_BY_MONTH = f"""
SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month_start, {RATE_AGGREGATES}
FROM ({DELIVERED_ITEMS}) WHERE order_purchase_timestamp IS NOT NULL GROUP BY month_start
"""

LATE_BY_PRICE_DECILE = f"""
WITH amounts AS (
    SELECT * FROM (SELECT is_late, price, freight_value FROM ({DELIVERED_ITEMS}))
    UNPIVOT (amount FOR measure IN (price, freight_value)) WHERE isfinite(amount)
), sorted AS (
    SELECT measure, list(amount ORDER BY amount) AS amounts, count(*) - 1 AS steps FROM amounts GROUP BY measure
), cuts AS (
    SELECT measure, [
        amounts[k * steps // 10 + 1]
        + (amounts[(k * steps + 9) // 10 + 1] - amounts[k * steps // 10 + 1]) * (k * steps % 10) / 10
        FOR k IN range(1, 10)
    ] AS edges FROM sorted
), placed AS (
    SELECT *, (1 + len([edge FOR edge IN edges IF edge < amount]))::INT AS decile
    FROM amounts JOIN cuts USING (measure)
)
SELECT measure, decile, min(amount) AS min_value, max(amount) AS max_value, {RATE_AGGREGATES}
FROM placed GROUP BY measure, decile
"""

LATE_BY_ROUTE_ROLLUP = f"""
SELECT ['route', 'origin', 'destination', 'all'][grouping(seller_geo_state, customer_state) + 1] AS level,
       seller_geo_state, customer_state, {RATE_AGGREGATES},
       avg(seller_customer_distance_km) AS mean_distance_km,
       avg(delay_days) FILTER (is_late = 1) AS mean_delay_days
FROM ({CONSOLIDATED_BASE}) WHERE seller_geo_state IS NOT NULL AND customer_state IS NOT NULL
GROUP BY CUBE (seller_geo_state, customer_state) HAVING count(*) > 0
"""

EXPLORATION_REPORT = f"""
SELECT report, group_value, {RATE_AGGREGATES} FROM (
    SELECT is_late, customer_state, seller_geo_state, product_category_name, payment_type_main,
           review_score::VARCHAR AS review_score, seller_id
    FROM ({CONSOLIDATED_BASE})
) UNPIVOT (group_value FOR report IN (
    customer_state, seller_geo_state, product_category_name, payment_type_main, review_score, seller_id
))
GROUP BY report, group_value HAVING report != 'seller_id' OR count(*) >= 30
UNION ALL SELECT 'distance', bucket_idx::VARCHAR, total_orders, late_orders, late_rate FROM ({LATE_BY_DISTANCE})
UNION ALL SELECT scheme, bucket_idx::VARCHAR, total_orders, late_orders, late_rate FROM ({LATE_BY_PRODUCT_SIZE})
"""
