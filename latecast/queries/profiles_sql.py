"""DuckDB SQL equivalents of the audit and profiling queries."""

from collections.abc import Iterable

from latecast.queries.reports_sql import RATE_AGGREGATES
from latecast.queries.tables_sql import (
    CONSOLIDATED_BASE,
    CONSOLIDATED_WITH_DEADLINES,
    DELIVERED_ITEMS,
    ITEMS,
    MASTER_BASE,
    PROCESSED_FEATURES,
)
from latecast.sources.schemas import CONSOLIDATED_COLUMNS, DATASET_SCHEMAS


def _union_all(statements: Iterable[str]) -> str:
    return "\nUNION ALL ".join(statements)


def _describe_sql(source_sql: str, name_col: str, measures: dict[str, str]) -> str:
    summary_queries = (
        f"""SELECT '{measure_name}' AS {name_col}, count(v) AS value_count, avg(v) AS mean, stddev_samp(v) AS std,
               min(v) AS min_value, quantile_cont(v, 0.25) AS q1, median(v) AS median,
               quantile_cont(v, 0.75) AS q3, max(v) AS max_value
        FROM (SELECT ({expression})::DOUBLE AS v FROM described)"""
        for measure_name, expression in measures.items()
    )
    return (
        f"WITH described AS MATERIALIZED ({source_sql}) {_union_all(summary_queries)}"
    )


def histogram_sql(source_sql: str, group_col: str, bins: int, count_col: str) -> str:
    """Build SQL for a histogram of column ``v``, with equal-width bins spanning each group's own range."""
    return f"""
    WITH points AS ({source_sql}), ranges AS (
        SELECT {group_col}, min(v) - 0.5 * (min(v) = max(v))::INT AS low, max(v) + 0.5 * (min(v) = max(v))::INT AS high
        FROM points GROUP BY {group_col}
    ), filled AS (
        SELECT {group_col}, least(floor({bins} * (v - low) / (high - low) + 1e-9), {bins - 1})::INT AS bin_idx,
               count(*) AS n
        FROM points JOIN ranges USING ({group_col}) GROUP BY ALL
    )
    SELECT {group_col}, bin_idx, low + (high - low) * bin_idx / {bins} AS bin_low,
           low + (high - low) * (bin_idx + 1) / {bins} AS bin_high, coalesce(n, 0) AS {count_col}
    FROM (SELECT *, unnest(range({bins}))::INT AS bin_idx FROM ranges) LEFT JOIN filled USING ({group_col}, bin_idx)
    """


_STAGE_RELATIONS = {
    **{name: name for name in DATASET_SCHEMAS},
    "join_items": "order_items JOIN shop_orders USING (order_id)",
    "join_customers": "items",
    "join_reviews": "items LEFT JOIN (SELECT DISTINCT order_id FROM order_reviews) USING (order_id)",
    "join_sellers": "items LEFT JOIN (SELECT DISTINCT * FROM sellers) USING (seller_id)",
    "join_products": "master",
    "join_payments": "master",
    "join_seller_geo": "master",
    "join_customer_geo": "master",
    "labelled": "master WHERE is_late IS NOT NULL",
    "unlabelled": "master WHERE is_late IS NULL",
}
ROW_COUNT_AUDIT = f"WITH items AS ({ITEMS}), master AS ({MASTER_BASE}) " + _union_all(
    f"SELECT '{stage}' AS stage, count(*) AS row_count FROM {relation}"
    for stage, relation in _STAGE_RELATIONS.items()
)

_FOREIGN_KEYS = (
    ("item_order", "order_items", "order_id", "shop_orders", "order_id"),
    ("item_seller", "order_items", "seller_id", "sellers", "seller_id"),
    ("item_product", "order_items", "product_id", "products", "product_id"),
    ("order_customer", "shop_orders", "customer_id", "customers", "customer_id"),
    ("order_item", "shop_orders", "order_id", "order_items", "order_id"),
    ("order_review", "shop_orders", "order_id", "order_reviews", "order_id"),
    ("order_payment", "shop_orders", "order_id", "order_payments", "order_id"),
    (
        "seller_zip",
        "sellers",
        "seller_zip_code_prefix",
        "geolocation",
        "geolocation_zip_code_prefix",
    ),
    (
        "customer_zip",
        "customers",
        "customer_zip_code_prefix",
        "geolocation",
        "geolocation_zip_code_prefix",
    ),
)
UNMATCHED_KEY_AUDIT = _union_all(
    f"""SELECT '{relationship}' AS link, count(*) AS row_count, count(*) - count({key}) AS null_keys,
           count(found) AS matched, count({key}) - count(found) AS unmatched
    FROM {table} LEFT JOIN (SELECT DISTINCT {ref_key} AS found FROM {ref_table}) ON {key} = found"""
    for relationship, table, key, ref_table, ref_key in _FOREIGN_KEYS
)

LABEL_FLAG_SUMMARY = f"""
SELECT count(*) AS item_rows, count(*) FILTER (is_late = 1) AS late_rows,
       count(*) FILTER (is_late = 0) AS on_time_rows, count(*) FILTER (is_late IS NULL) AS unlabelled_rows,
       count(*) FILTER (is_heavy_product = 1) AS heavy_rows, count(*) FILTER (is_bulky_product = 1) AS bulky_rows,
       count(*) FILTER (seller_customer_distance_km IS NULL) AS missing_distance,
       count(*) FILTER (product_volume_cm3 IS NULL) AS missing_volume,
       late_rows / nullif(late_rows + on_time_rows, 0) AS late_rate,
       heavy_rows / nullif(item_rows, 0) AS heavy_share, bulky_rows / nullif(item_rows, 0) AS bulky_share
FROM ({MASTER_BASE})
"""

CLASS_BALANCE = f"""
SELECT CASE is_late WHEN 1 THEN 'late' WHEN 0 THEN 'on_time' ELSE 'unlabelled' END AS label,
       count(*) AS item_count, count(*) / sum(count(*)) OVER () AS share,
       round_even(1000 * nullif(count(is_late), 0) / sum(count(is_late)) OVER (), 0) / 1000 AS labelled_share
FROM ({ITEMS}) GROUP BY is_late
"""

_NULL_COUNTS = _union_all(
    f"""SELECT '{name}' AS column_name, '{data_type}' AS data_type, count({name}) AS non_null_count,
           count(*) - count({name}) AS null_count, null_count / nullif(count(*), 0) AS null_ratio FROM profiled"""
    for name, data_type in CONSOLIDATED_COLUMNS.items()
)
SCHEMA_NULL_PROFILE = f"""
WITH profiled AS MATERIALIZED ({CONSOLIDATED_BASE})
SELECT *, CASE WHEN null_count > 0 THEN row_number() OVER (ORDER BY null_count DESC, column_name)::INT END
    AS null_rank
FROM ({_NULL_COUNTS})
"""

_TEXT_PROFILES = _union_all(
    f"""SELECT '{name}' AS column_name, coalesce(sum(n), 0)::BIGINT AS value_count, count(*) AS distinct_count,
           first(v ORDER BY n DESC, v) AS top_value, max(n) AS top_count,
           NULL::TIMESTAMP AS earliest, NULL::TIMESTAMP AS latest
    FROM (SELECT {name} AS v, count(*) AS n FROM profiled WHERE v IS NOT NULL GROUP BY v)"""
    for name, data_type in CONSOLIDATED_COLUMNS.items()
    if data_type == "string"
)
_TIMESTAMP_PROFILES = _union_all(
    f"SELECT '{name}', count({name}), count(DISTINCT {name}), NULL, NULL, min({name}), max({name}) FROM profiled"
    for name, data_type in CONSOLIDATED_COLUMNS.items()
    if data_type == "timestamp_ntz"
)
DESCRIBE_TEXT_AND_TIME = f"""
WITH profiled AS MATERIALIZED ({CONSOLIDATED_BASE}) {_TEXT_PROFILES} UNION ALL {_TIMESTAMP_PROFILES}
"""

_NUMERIC_COLUMNS = """product_weight_g product_volume_cm3 seller_customer_distance_km is_late is_heavy_product
is_bulky_product review_score estimated_delivery_dow delay_days purchase_month purchase_dayofweek purchase_hour
purchase_is_weekend estimated_delivery_days seller_dispatch_window km_per_estimated_day""".split()
DESCRIBE_NUMERIC = _describe_sql(
    CONSOLIDATED_WITH_DEADLINES,
    "column_name",
    {name: name for name in _NUMERIC_COLUMNS},
)

_CLEANED_COLUMNS = (
    "seller_dispatch_window",
    "km_per_estimated_day",
    "seller_late_rate",
)
DESCRIBE_CLEANED_FEATURES = _describe_sql(
    PROCESSED_FEATURES, "column_name", {name: name for name in _CLEANED_COLUMNS}
)

OUTLIER_AUDIT = _describe_sql(
    CONSOLIDATED_WITH_DEADLINES,
    "check_name",
    {
        "dispatch_over_30": "CASE WHEN seller_dispatch_window > 30 THEN seller_dispatch_window END",
        "speed_over_200": "CASE WHEN km_per_estimated_day > 200 THEN km_per_estimated_day END",
        "zero_day_promise": "CASE WHEN estimated_delivery_days = 0 THEN 0 END",
    },
)

STATE_AGREEMENT = f"""
SELECT count(*) AS item_rows, count(*) FILTER (customer_state = customer_geo_state) AS equal_rows,
       equal_rows / nullif(item_rows, 0) AS equal_share
FROM ({CONSOLIDATED_BASE})
"""

_COMPARISON_AGGREGATES = """count(v) AS value_count, avg(v) AS mean, median(v) AS median, stddev_samp(v) AS std,
min(v) AS min_value, max(v) AS max_value"""

_UNPIVOTED_MEASURES = f"""
SELECT * FROM (
    SELECT is_late, seller_customer_distance_km, product_weight_g, product_volume_cm3 FROM ({CONSOLIDATED_BASE})
) UNPIVOT (v FOR feature IN (seller_customer_distance_km, product_weight_g, product_volume_cm3))
"""

SIZE_STATS_BY_LABEL = f"""
SELECT feature, is_late, {_COMPARISON_AGGREGATES} FROM ({_UNPIVOTED_MEASURES}) WHERE feature LIKE 'product%' GROUP BY feature, is_late
"""

DELIVERY_DURATIONS = f"""
SELECT measure, is_late, {_COMPARISON_AGGREGATES} FROM (
    SELECT is_late,
           floor(date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 864e8)
               AS actual_delivery_days,
           floor(date_diff('microsecond', order_estimated_delivery_date, order_delivered_customer_date) / 864e8)
               AS delay_vs_estimated_days
    FROM ({DELIVERED_ITEMS})
) UNPIVOT (v FOR measure IN (actual_delivery_days, delay_vs_estimated_days))
GROUP BY measure, is_late
"""

BOX_STATS_BY_LABEL = f"""
WITH measured AS ({_UNPIVOTED_MEASURES}), boxes AS (
    SELECT feature, is_late, quantile_cont(v, 0.25) AS q1, median(v) AS median, quantile_cont(v, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM measured GROUP BY feature, is_late
)
SELECT feature, is_late, count(*) AS value_count, q1, median, q3,
       least(q1, min(v) FILTER (v >= low)) AS whisker_low, greatest(q3, max(v) FILTER (v <= high)) AS whisker_high,
       count(*) FILTER (v < low) AS outliers_low, count(*) FILTER (v > high) AS outliers_high
FROM measured JOIN boxes USING (feature, is_late) GROUP BY feature, is_late, q1, median, q3
"""

_DISTANCES = f"SELECT feature, v FROM ({_UNPIVOTED_MEASURES}) WHERE feature = 'seller_customer_distance_km'"
DISTANCE_HISTOGRAM = f"SELECT * EXCLUDE (feature) FROM ({histogram_sql(_DISTANCES, 'feature', 100, 'item_count')})"

DISTANCE_DENSITY = f"""
WITH distances AS (
    SELECT v, count(*) OVER () AS n, min(v) OVER () AS low, max(v) OVER () AS high,
           stddev_samp(v) OVER () * pow(n, -0.2) AS width
    FROM ({_DISTANCES})
)
SELECT point_idx, low + point_idx * (high - low) / 199 AS distance_km,
       avg(exp(-pow((low + point_idx * (high - low) / 199 - v) / width, 2) / 2) / width) / sqrt(2 * pi())
           AS density,
       density * n * (high - low) / 100 AS scaled_count
FROM (SELECT *, unnest(range(200))::INT AS point_idx FROM distances WHERE low < high)
GROUP BY point_idx, low, high, n
"""

_SELLER_RATES = f"""
SELECT 'late_rate' AS measure, sum(is_late) / count(*) AS v FROM ({DELIVERED_ITEMS})
WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING count(*) >= 30
"""
SELLER_RATE_HISTOGRAM = f"""
SELECT * EXCLUDE (measure) FROM ({histogram_sql(_SELLER_RATES, "measure", 30, "seller_count")})
"""

COMMENT_PROFILE = f"""
SELECT (review_comment_message IS NOT NULL)::INT AS has_comment, {RATE_AGGREGATES},
       count(*) / sum(count(*)) OVER () AS share, median(length(review_comment_message)) AS median_length,
       max(length(review_comment_message))::INT AS max_length
FROM ({MASTER_BASE}) WHERE is_late IS NOT NULL GROUP BY has_comment
"""
