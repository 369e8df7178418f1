"""DuckDB reference SQL for the score evaluation queries."""

from latecast.queries.profiles_sql import histogram_sql
from latecast.queries.tables_sql import (
    LABELLED_ORDERS,
    PROCESSED_FEATURES,
    SELLER_HISTORY_POINT_IN_TIME,
)

SCORED_ROWS = f"""
SELECT * FROM score_log JOIN ({LABELLED_ORDERS}) USING (order_id)
WHERE model_name IS NOT NULL AND isfinite(probability) AND is_late IS NOT NULL
"""


def _rank_sum_auc_sql(scores_sql: str, group_by: str) -> str:
    """Build SQL that computes ROC AUC from the Mann-Whitney U statistic, giving tied scores their average rank."""
    return f"""
    SELECT {group_by}, sum(is_late)::BIGINT AS late_rows, sum(1 - is_late)::BIGINT AS on_time_rows,
           (sum(is_late * mean_rank) - late_rows * (late_rows + 1) / 2) / nullif(late_rows * on_time_rows, 0) AS auc
    FROM (
        SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank FROM ({scores_sql})
        WINDOW rising AS (PARTITION BY {group_by} ORDER BY probability)
    ) GROUP BY {group_by}"""


def _confusion_counts_sql(thresholds: list[float]) -> str:
    return f"""
    SELECT model_name, threshold,
           count(*) FILTER (probability >= threshold AND is_late = 1) AS tp,
           count(*) FILTER (probability >= threshold AND is_late = 0) AS fp,
           count(*) FILTER (probability < threshold AND is_late = 1) AS fn,
           count(*) FILTER (probability < threshold AND is_late = 0) AS tn,
           coalesce(tp / nullif(tp + fp, 0), 0) AS late_precision, coalesce(tp / nullif(tp + fn, 0), 0) AS late_recall,
           coalesce(2 * late_precision * late_recall / nullif(late_precision + late_recall, 0), 0) AS late_f1
    FROM (SELECT *, unnest({thresholds}::DOUBLE[]) AS threshold FROM ({SCORED_ROWS}))
    GROUP BY model_name, threshold"""


ROC_AUC = _rank_sum_auc_sql(SCORED_ROWS, "model_name")
THRESHOLD_SWEEP = _confusion_counts_sql([0.3, 0.5, 0.7915])

APPROX_ROC_AUC = f"""
WITH binned AS (
    SELECT model_name, is_late, least(greatest(floor(1000 * probability + 1e-9), 0), 999) AS probability
    FROM ({SCORED_ROWS})
), tied AS (
    SELECT model_name, sum(pairs) AS pairs FROM (
        SELECT model_name, sum(is_late) * sum(1 - is_late) AS pairs FROM binned GROUP BY model_name, probability
    ) GROUP BY model_name
)
SELECT model_name, late_rows, on_time_rows, auc - pairs / (2 * late_rows * on_time_rows) AS auc_low,
       auc AS auc_estimate, auc + pairs / (2 * late_rows * on_time_rows) AS auc_high
FROM ({_rank_sum_auc_sql("FROM binned", "model_name")}) JOIN tied USING (model_name)
"""

ROC_CURVE = f"""
SELECT model_name, probability AS threshold,
       (sum(sum(is_late)) OVER falling)::BIGINT AS tp, (sum(sum(1 - is_late)) OVER falling)::BIGINT AS fp,
       tp / nullif(sum(sum(is_late)) OVER model, 0) AS tpr, fp / nullif(sum(sum(1 - is_late)) OVER model, 0) AS fpr
FROM ({SCORED_ROWS}) GROUP BY model_name, probability
WINDOW model AS (PARTITION BY model_name), falling AS (PARTITION BY model_name ORDER BY probability DESC)
"""

PRECISION_RECALL_CURVE = f"""
SELECT model_name, threshold, tp + fp AS flagged, tp, tp / flagged AS late_precision,
       coalesce(tpr, 0) AS late_recall
FROM ({ROC_CURVE})
"""

BEST_F1_THRESHOLD = f"""
SELECT model_name, threshold, late_precision, late_recall,
       2 * late_precision * late_recall / (late_precision + late_recall + 1e-9) AS late_f1
FROM ({PRECISION_RECALL_CURVE})
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY late_f1 DESC, threshold) = 1
"""

CLASSIFICATION_REPORT = f"""
WITH counts AS ({_confusion_counts_sql([0.65])}), sides(model_name, line, hits, predicted, support) AS (
    SELECT model_name, 'late', tp, tp + fp, tp + fn FROM counts
    UNION ALL SELECT model_name, 'on_time', tn, tn + fn, tn + fp FROM counts
), classes AS (
    SELECT model_name, line, coalesce(hits / nullif(predicted, 0), 0) AS p,
           coalesce(hits / nullif(support, 0), 0) AS r, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f, support AS n
    FROM sides
), lines AS (
    SELECT * FROM classes
    UNION ALL SELECT model_name, 'macro', avg(p), avg(r), avg(f), sum(n) FROM classes GROUP BY model_name
    UNION ALL SELECT model_name, 'weighted', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n), sum(n)
    FROM classes GROUP BY model_name
)
SELECT model_name, line, p AS class_precision, r AS class_recall, f AS class_f1,
       (tp + tn) / (tp + fp + fn + tn) AS accuracy, n::BIGINT AS support
FROM lines JOIN counts USING (model_name)
"""

SCORE_HISTOGRAM = histogram_sql(
    f"SELECT model_name, is_late, probability AS v FROM ({SCORED_ROWS})",
    "model_name, is_late",
    50,
    "row_count",
)

MODEL_COMPARISON = f"""
SELECT model_name, tp + fp + fn + tn AS row_count, auc, late_precision, late_recall, late_f1,
       (tp + tn) / row_count AS accuracy,
       row_number() OVER (ORDER BY auc DESC NULLS LAST, model_name)::INT AS auc_rank
FROM ({_confusion_counts_sql([0.5])}) JOIN ({ROC_AUC}) USING (model_name)
"""

RISK_BY_STATE_AND_MONTH = f"""
SELECT model_name, customer_state, date_trunc('month', order_purchase_timestamp)::DATE AS month_start,
       count(*) AS row_count, sum(is_late)::BIGINT AS late_rows,
       count(*) FILTER (probability >= 0.5) AS flagged_rows,
       count(*) FILTER (probability >= 0.5 AND is_late = 1) AS caught_rows,
       avg(probability) AS mean_probability, late_rows / row_count AS late_rate
FROM ({SCORED_ROWS}) JOIN customers USING (customer_id)
WHERE customer_state IS NOT NULL AND order_purchase_timestamp IS NOT NULL
GROUP BY model_name, customer_state, month_start
"""

SELLER_HISTORY_LEAK_AUDIT = f"""
WITH scores AS (
    SELECT * FROM (
        SELECT is_late, p.seller_late_rate AS purchase_order, k.seller_late_rate AS point_in_time
        FROM ({PROCESSED_FEATURES}) p JOIN ({SELLER_HISTORY_POINT_IN_TIME}) k USING (order_id, order_item_id)
    ) UNPIVOT (probability FOR variant IN (purchase_order, point_in_time))
)
SELECT variant, count(*) AS row_count, avg(probability) FILTER (is_late = 1) AS mean_score_late,
       avg(probability) FILTER (is_late = 0) AS mean_score_on_time, auc
FROM scores JOIN ({_rank_sum_auc_sql("FROM scores", "variant")}) USING (variant) GROUP BY variant, auc
"""
