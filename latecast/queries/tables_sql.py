"""DuckDB SQL for the joined tables, lookup tables and derived features."""

DOMINANT_PAYMENT = """
SELECT order_id, payment_type AS payment_type_main
FROM order_payments WHERE order_id IS NOT NULL
GROUP BY order_id, payment_type
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY payment_type IS NULL, count(*) DESC, min(src_seq)) = 1
"""

ZIP_CENTROIDS = """
SELECT geolocation_zip_code_prefix,
       avg(geolocation_lat) FILTER (isfinite(geolocation_lat)) AS geolocation_lat,
       avg(geolocation_lng) FILTER (isfinite(geolocation_lng)) AS geolocation_lng,
       first(geolocation_city ORDER BY src_seq) FILTER (geolocation_city IS NOT NULL) AS geolocation_city,
       first(geolocation_state ORDER BY src_seq) FILTER (geolocation_state IS NOT NULL) AS geolocation_state
FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL
GROUP BY geolocation_zip_code_prefix
"""

LAST_REVIEW_PER_ORDER = """
SELECT order_id, src_seq, review_score, review_comment_message
FROM order_reviews WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY src_seq DESC) = 1
"""

PRODUCT_SIZES = """
SELECT product_id, product_category_name,
       CASE WHEN isfinite(product_weight_g) THEN product_weight_g END AS product_weight_g,
       CASE WHEN isfinite(product_length_cm) AND isfinite(product_height_cm) AND isfinite(product_width_cm)
            THEN product_length_cm * product_height_cm * product_width_cm END AS product_volume_cm3
FROM (SELECT DISTINCT * FROM products)
"""

PRODUCT_SIZE_FEATURES = f"""
SELECT product_id, product_category_name, product_category_name_english, product_weight_g, product_volume_cm3,
       coalesce(product_weight_g > 10000, false)::INT AS is_heavy_product,
       coalesce(product_volume_cm3 > 50000, false)::INT AS is_bulky_product
FROM ({PRODUCT_SIZES}) LEFT JOIN category_translation USING (product_category_name)
"""

LABELLED_ORDERS = """
SELECT *, CASE WHEN order_delivered_customer_date IS NOT NULL
               THEN coalesce(order_delivered_customer_date > order_estimated_delivery_date, false)::INT
          END AS is_late
FROM shop_orders
"""

ITEMS = f"""
SELECT * FROM order_items JOIN ({LABELLED_ORDERS}) USING (order_id) JOIN customers USING (customer_id)
"""

DELIVERED_ITEMS = f"SELECT * FROM ({ITEMS}) WHERE is_late IS NOT NULL"

# Items with seller and customer locations and their geodesic distance (Thomas's formula, trigonometric form).
ROUTED_ITEMS = f"""
WITH places AS (
    SELECT geolocation_zip_code_prefix AS zip, geolocation_city AS city, geolocation_state AS state,
           CASE WHEN abs(geolocation_lat) <= 90
                THEN atan((1 - 1 / 298.257223563) * tan(radians(geolocation_lat))) END AS north,
           radians(geolocation_lng) AS east
    FROM ({ZIP_CENTROIDS})
), ends AS (
    SELECT i.*, s.city AS seller_geo_city, s.state AS seller_geo_state,
           c.city AS customer_geo_city, c.state AS customer_geo_state,
           (s.north + c.north) / 2 AS p, (c.north - s.north) / 2 AS q,
           sin(q) ^ 2 + cos(s.north) * cos(c.north) * sin((c.east - s.east) / 2) ^ 2 AS h
    FROM ({ITEMS}) i
    LEFT JOIN (SELECT DISTINCT * FROM sellers) USING (seller_id)
    LEFT JOIN places s ON s.zip = seller_zip_code_prefix
    LEFT JOIN places c ON c.zip = customer_zip_code_prefix
), terms AS (
    SELECT *, 1 / 298.257223563 AS f, 2 * asin(sqrt(h)) AS arc, arc / sin(arc) AS t,
           2 * (sin(p) * cos(q)) ^ 2 / (1 - h) AS u, 2 * (sin(q) * cos(p)) ^ 2 / h AS v,
           u + v AS x, u - v AS y, 4 * t * t AS d, 2 * cos(arc) AS e
    FROM ends
)
SELECT * EXCLUDE (p, q, h, f, arc, t, u, v, x, y, d, e),
       CASE WHEN h = 0 THEN 0 ELSE 6378.137 * sin(arc) * (
           t - f * (t * x - y) / 4
           + f * f / 64 * (x * (d * e + (t - (d * e - e) / 2) * x) - y * (2 * d + e * y) + d * x * y)
       ) END AS seller_customer_distance_km
FROM terms
"""

SELLER_CUSTOMER_DISTANCE = (
    f"SELECT order_id, order_item_id, seller_customer_distance_km FROM ({ROUTED_ITEMS})"
)

MASTER_BASE = f"""
SELECT order_id, order_item_id, order_purchase_timestamp, order_delivered_customer_date,
       order_estimated_delivery_date, shipping_limit_date, seller_id, customer_state, product_category_name,
       payment_type_main, seller_geo_city, seller_geo_state, customer_geo_city, customer_geo_state,
       product_weight_g, product_volume_cm3, seller_customer_distance_km, is_late,
       coalesce(product_weight_g > 10000, false)::INT AS is_heavy_product,
       coalesce(product_volume_cm3 > 50000, false)::INT AS is_bulky_product,
       review_score, customer_id, customer_unique_id, product_id, order_status, customer_city,
       review_comment_message, order_approved_at, order_delivered_carrier_date, price, freight_value
FROM ({ROUTED_ITEMS})
LEFT JOIN ({PRODUCT_SIZES}) USING (product_id)
LEFT JOIN ({DOMINANT_PAYMENT}) USING (order_id)
LEFT JOIN ({LAST_REVIEW_PER_ORDER}) USING (order_id)
"""

DELAY_DAYS = """
CASE WHEN order_estimated_delivery_date IS NOT NULL THEN greatest(
    floor(date_diff('microsecond', order_estimated_delivery_date, order_delivered_customer_date) / 864e8), 0
)::INT END
"""

CONSOLIDATED_BASE = f"""
SELECT * EXCLUDE (customer_id, customer_unique_id, product_id, order_status, customer_city,
                  review_comment_message, order_approved_at, order_delivered_carrier_date, price, freight_value),
       (isodow(order_estimated_delivery_date) - 1)::INT AS estimated_delivery_dow,
       {DELAY_DAYS} AS delay_days
FROM ({MASTER_BASE}) WHERE is_late IS NOT NULL
"""

CONSOLIDATED_PREVIEW = (
    f"SELECT * FROM ({CONSOLIDATED_BASE}) ORDER BY order_id, order_item_id LIMIT 10"
)

CONSOLIDATED_WITH_DEADLINES = f"""
SELECT *, month(order_purchase_timestamp)::INT AS purchase_month,
       (isodow(order_purchase_timestamp) - 1)::INT AS purchase_dayofweek,
       hour(order_purchase_timestamp)::INT AS purchase_hour,
       coalesce(isodow(order_purchase_timestamp) >= 6, false)::INT AS purchase_is_weekend,
       floor(date_diff('microsecond', order_purchase_timestamp, order_estimated_delivery_date) / 864e8)::INT
           AS estimated_delivery_days,
       floor(date_diff('microsecond', order_purchase_timestamp, shipping_limit_date) / 864e8)::INT
           AS seller_dispatch_window,
       seller_customer_distance_km / nullif(estimated_delivery_days, 0) AS km_per_estimated_day
FROM ({CONSOLIDATED_BASE})
"""

DEADLINE_FEATURES = f"""
SELECT order_id, order_item_id, purchase_month, purchase_dayofweek, purchase_hour, purchase_is_weekend,
       estimated_delivery_days, seller_dispatch_window, km_per_estimated_day
FROM ({CONSOLIDATED_WITH_DEADLINES})
"""

PROCESSED_FEATURES = f"""
WITH raw AS ({CONSOLIDATED_WITH_DEADLINES}), cleaned AS (
    SELECT * REPLACE (
        CASE WHEN seller_dispatch_window IS NOT NULL THEN least(
            seller_dispatch_window, (SELECT quantile_cont(seller_dispatch_window, 0.99) FROM raw)
        ) END AS seller_dispatch_window,
        coalesce(km_per_estimated_day, (SELECT median(km_per_estimated_day) FROM raw)) AS km_per_estimated_day
    ) FROM raw
)
SELECT *, coalesce(
    CASE WHEN seller_id IS NOT NULL THEN avg(is_late) OVER (
        PARTITION BY seller_id ORDER BY order_purchase_timestamp NULLS LAST, order_id, order_item_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) END,
    avg(is_late) OVER ()
) AS seller_late_rate
FROM cleaned WHERE km_per_estimated_day <= 200
"""

SELLER_HISTORY_POINT_IN_TIME = f"""
WITH items AS ({ITEMS}), record AS (
    SELECT seller_id, order_delivered_customer_date AS moment,
           sum(count(*)) OVER so_far AS delivered, sum(sum(is_late)) OVER so_far AS late
    FROM items WHERE is_late IS NOT NULL
    GROUP BY seller_id, moment WINDOW so_far AS (PARTITION BY seller_id ORDER BY moment)
), own AS (
    SELECT order_id, seller_id, count(*) AS delivered, sum(is_late) AS late
    FROM items WHERE order_delivered_customer_date < order_purchase_timestamp GROUP BY ALL
)
SELECT i.order_id, i.order_item_id, i.seller_id,
       (coalesce(r.delivered, 0) - coalesce(o.delivered, 0))::BIGINT AS known_items,
       (coalesce(r.late, 0) - coalesce(o.late, 0))::BIGINT AS known_late,
       coalesce(known_late / nullif(known_items, 0), 0.079) AS seller_late_rate
FROM items i
ASOF LEFT JOIN record r ON i.seller_id = r.seller_id AND i.order_purchase_timestamp > r.moment
LEFT JOIN own o ON i.order_id = o.order_id AND i.seller_id = o.seller_id
"""
