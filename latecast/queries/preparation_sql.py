"""DuckDB reference SQL for the deterministic encoding and class weight queries."""

from latecast.queries.preparation import CATEGORICAL_FEATURES
from latecast.queries.tables_sql import CONSOLIDATED_BASE, DELIVERED_ITEMS

_ORDINAL_CODE_EXPRS = ", ".join(
    f"CASE WHEN {name} IS NOT NULL THEN dense_rank() OVER (ORDER BY {name})::INT - 1 END AS {name}_code"
    for name in CATEGORICAL_FEATURES
)
ORDINAL_ENCODE = (
    f"SELECT order_id, order_item_id, {_ORDINAL_CODE_EXPRS} FROM ({CONSOLIDATED_BASE})"
)

DUMMY_COLUMNS = f"""
WITH items AS ({CONSOLIDATED_BASE})
SELECT order_id, order_item_id,
       [(level IS NOT DISTINCT FROM customer_state)::INT FOR level IN states] AS state_indicators,
       [(level IS NOT DISTINCT FROM payment_type_main)::INT FOR level IN payments] AS payment_indicators
FROM (
    SELECT *, (SELECT list_sort(list_distinct(list(customer_state))) FROM items) AS states,
           (SELECT list_sort(list_distinct(list(payment_type_main))) FROM items) AS payments
    FROM items
)
"""

CLASS_WEIGHTS = f"""
SELECT scheme, is_late, train_rows, weight, weight * train_rows AS total_weight FROM (
    SELECT *, sum(train_rows) OVER () / (count(*) OVER () * train_rows) AS balanced,
           max(train_rows) OVER () / train_rows AS majority, (1 + 9 * is_late)::DOUBLE AS fixed
    FROM (
        SELECT is_late, count(*) - round(count(*) / 5)::BIGINT AS train_rows
        FROM ({DELIVERED_ITEMS}) GROUP BY is_late
    )
) UNPIVOT (weight FOR scheme IN (balanced, majority, fixed))
"""
