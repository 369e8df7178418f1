"""Evaluate predicted delay probabilities against actual labels.

The input is any DataFrame with ``is_late``, ``probability`` and the ``by`` columns that identify each model.
All models are evaluated in one pass. Curves and AUCs are exact, and no model's scores are sorted in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latecast.functions.delivery import is_delivered, is_late
from latecast.functions.literals import sql_double
from latecast.functions.numeric import is_finite, ratio_or_zero
from latecast.operators.distributions import BIN_EDGE_EPSILON, histogram
from latecast.operators.running import with_running_totals
from latecast.sources.scratch import materialize

BY_MODEL = ("model_name",)
CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
LATE_CLASS_COLUMNS = ("late_precision", "late_recall", "late_f1")

# Decision thresholds: the default, a stricter one that trades recall for precision, and three candidates to compare.
DEFAULT_THRESHOLD = 0.5
STRICT_THRESHOLD = 0.65
CANDIDATE_THRESHOLDS = (0.3, 0.5, 0.7915)

_F1_EPSILON = 1e-9


def join_scores_with_labels(score_log: DataFrame, orders: DataFrame) -> DataFrame:
    """Join logged scores to delivered orders and their labels, dropping null model names and non-finite scores."""
    labelled_orders = orders.filter(is_delivered()).withColumn("is_late", is_late())
    return (
        score_log.filter("model_name IS NOT NULL")
        .filter(is_finite("probability"))
        .join(labelled_orders, "order_id")
    )


def cumulative_counts_by_score(
    scored: DataFrame, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Count ``late`` and ``on_time`` rows per distinct probability, with running totals in ascending score order."""
    counts = scored.groupBy(*by, "probability").agg(
        F.expr("sum(is_late) AS late"), F.expr("sum(1 - is_late) AS on_time")
    )
    return with_running_totals(
        materialize(counts), by, ["probability"], ["late", "on_time"]
    )


def roc_auc_expr(tie_credit: float = 0.5) -> Column:
    """Return an aggregate expression for ROC AUC over ``cumulative_counts_by_score`` output.

    AUC is the fraction of (late, on-time) pairs in which the late row scores higher; a tie counts as ``tie_credit``.
    """
    concordant_pairs = f"sum(late * (on_time_before + {tie_credit}D * on_time))"
    return F.expr(f"try_divide({concordant_pairs}, double(sum(late)) * sum(on_time))")


def _class_count_exprs() -> list[Column]:
    return [F.expr("sum(late) AS late_rows"), F.expr("sum(on_time) AS on_time_rows")]


def roc_auc(scored: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute class counts and the exact ROC AUC, which is null if either class is empty."""
    return (
        cumulative_counts_by_score(scored, by)
        .groupBy(*by)
        .agg(*_class_count_exprs(), roc_auc_expr().alias("auc"))
    )


def binned_roc_auc_bounds(
    scored: DataFrame, by: Sequence[str] = BY_MODEL, bins: int = 1000
) -> DataFrame:
    """Bound ROC AUC in one pass by treating pairs within a bin as all discordant or all concordant."""
    score_bin = f"floor(least(greatest({bins} * probability + {BIN_EDGE_EPSILON}, 0), {bins - 1}))"
    window_spec = f"PARTITION BY {', '.join(by)} ORDER BY score_bin"
    return (
        scored.groupBy(*by, F.expr(f"{score_bin} AS score_bin"))
        .agg(F.expr("sum(is_late) AS late"), F.expr("sum(1 - is_late) AS on_time"))
        .selectExpr(
            "*", f"sum(on_time) OVER ({window_spec}) - on_time AS on_time_before"
        )
        .groupBy(*by)
        .agg(
            *_class_count_exprs(),
            roc_auc_expr(tie_credit=0).alias("auc_low"),
            roc_auc_expr().alias("auc_estimate"),
            roc_auc_expr(tie_credit=1).alias("auc_high"),
        )
    )


def class_separation(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Measure class separation using the mean score per class and ROC AUC."""
    return (
        cumulative_counts_by_score(scored, by)
        .groupBy(*by)
        .agg(
            F.expr("sum(late + on_time) AS row_count"),
            F.expr("try_divide(sum(late * probability), sum(late)) AS mean_score_late"),
            F.expr(
                "try_divide(sum(on_time * probability), sum(on_time)) AS mean_score_on_time"
            ),
            roc_auc_expr().alias("auc"),
        )
    )


def _operating_points(score_counts: DataFrame) -> DataFrame:
    return score_counts.selectExpr(
        "*",
        "probability AS threshold",
        "late_total - late_before AS tp",
        "on_time_total - on_time_before AS fp",
    )


def roc_curve(score_counts: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute true and false positive counts and rates at each score in ``cumulative_counts_by_score`` output."""
    return _operating_points(score_counts).selectExpr(
        *by,
        "threshold",
        "tp",
        "fp",
        "try_divide(tp, late_total) AS tpr",
        "try_divide(fp, on_time_total) AS fpr",
    )


def precision_recall_curve(
    score_counts: DataFrame, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute late-class precision and recall at each score in ``cumulative_counts_by_score`` output."""
    return _operating_points(score_counts).select(
        *by,
        "threshold",
        F.expr("tp + fp AS flagged"),
        "tp",
        F.expr("tp / (tp + fp) AS late_precision"),
        ratio_or_zero("tp", "late_total").alias("late_recall"),
    )


def best_f1_threshold(
    score_counts: DataFrame, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Find the lowest threshold that maximizes late-class F1, given ``cumulative_counts_by_score`` output."""
    f1 = f"2 * late_precision * late_recall / (late_precision + late_recall + {_F1_EPSILON})"
    metrics_struct = "struct(threshold, late_precision, late_recall, late_f1)"
    return (
        precision_recall_curve(score_counts, by)
        .selectExpr("*", f"{f1} AS late_f1")
        .groupBy(*by)
        .agg(F.expr(f"max_by({metrics_struct}, struct(late_f1, -threshold)) AS best"))
        .select(*by, "best.*")
    )


def _confusion_count_exprs(
    late_expr: str, on_time_expr: str, threshold: str
) -> list[str]:
    predicted_late = f"probability >= {threshold}"
    return [
        f"sum(IF({predicted_late}, {late_expr}, 0)) AS tp",
        f"sum(IF({predicted_late}, {on_time_expr}, 0)) AS fp",
        f"sum(IF({predicted_late}, 0, {late_expr})) AS fn",
        f"sum(IF({predicted_late}, 0, {on_time_expr})) AS tn",
    ]


def _with_classification_metrics(confusion_counts: DataFrame) -> DataFrame:
    return confusion_counts.withColumns(
        {
            "row_count": F.expr("tp + fp + fn + tn"),
            "late_precision": ratio_or_zero("tp", "tp + fp"),
            "late_recall": ratio_or_zero("tp", "tp + fn"),
            "late_f1": ratio_or_zero("2 * tp", "2 * tp + fp + fn"),
            "accuracy": ratio_or_zero("tp + tn", "tp + fp + fn + tn"),
        }
    )


def with_threshold_metrics(score_counts: DataFrame) -> DataFrame:
    """Add the ``threshold_sweep`` metrics to ``cumulative_counts_by_score`` output, using each score as ``threshold``."""
    return _with_classification_metrics(
        _operating_points(score_counts).selectExpr(
            "*", "late_before AS fn", "on_time_before AS tn"
        )
    )


def threshold_sweep(
    scored: DataFrame, thresholds: Sequence[float], by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute confusion counts and classification metrics at each threshold, without exploding the input rows."""
    matrix_structs = ", ".join(
        f"struct({threshold} AS threshold, {', '.join(_confusion_count_exprs('is_late', '1 - is_late', threshold))})"
        for threshold in map(sql_double, thresholds)
    )
    confusion_matrices = scored.groupBy(*by).agg(
        F.expr(f"array({matrix_structs}) AS matrices")
    )
    return _with_classification_metrics(
        confusion_matrices.selectExpr(*by, "inline(matrices)")
    )


def summarize_model_metrics(
    score_counts: DataFrame, threshold: Column, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute ROC AUC and the ``threshold_sweep`` metrics at each model's threshold.

    Expects the output of ``cumulative_counts_by_score``.
    """
    count_exprs = map(F.expr, _confusion_count_exprs("late", "on_time", "threshold"))
    grouped = score_counts.withColumn("threshold", threshold).groupBy(*by, "threshold")
    return _with_classification_metrics(
        grouped.agg(*count_exprs, roc_auc_expr().alias("auc"))
    )


def classification_report(
    metrics: DataFrame, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Expand each ``threshold_sweep`` or ``summarize_model_metrics`` row into per-class, macro and weighted rows."""
    # All four rows are weighted averages of the two classes and differ only in the weight of the late class.
    late_weights = "map('late', 1D, 'on_time', 0D, 'macro', 0.5D, 'weighted', (tp + fn) / row_count)"
    weighted_avg_exprs = (
        f"late_share * late_{metric} + (1 - late_share) * on_time_{metric} AS class_{metric}"
        for metric in ("precision", "recall", "f1")
    )
    return (
        metrics.withColumns(
            {
                "on_time_precision": ratio_or_zero("tn", "tn + fn"),
                "on_time_recall": ratio_or_zero("tn", "tn + fp"),
                "on_time_f1": ratio_or_zero("2 * tn", "2 * tn + fp + fn"),
            }
        )
        .selectExpr("*", f"explode({late_weights}) AS (line, late_share)")
        .selectExpr(
            *by,
            "line",
            *weighted_avg_exprs,
            "accuracy",
            "CASE line WHEN 'late' THEN tp + fn WHEN 'on_time' THEN tn + fp ELSE row_count END AS support",
        )
    )


def score_histogram(
    scored: DataFrame, bins: int = 50, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Count rows per probability bin, binning each model and class over its own range."""
    return histogram(
        scored.withColumnRenamed("probability", "value"),
        [*by, "is_late"],
        bins,
        "row_count",
    )


def compare_predicted_to_actual(
    scored: DataFrame, by: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compare mean probability with the actual late rate per segment, and count predicted and true positives."""
    predicted_late = f"probability >= {sql_double(threshold)}"
    return scored.groupBy(*by).agg(
        F.expr("count(*) AS row_count"),
        F.expr("sum(is_late) AS late_rows"),
        F.expr(f"count_if({predicted_late}) AS flagged_rows"),
        F.expr(f"count_if({predicted_late} AND is_late = 1) AS caught_rows"),
        F.expr("avg(probability) AS mean_probability"),
        F.expr("avg(is_late) AS late_rate"),
    )
