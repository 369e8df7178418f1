"""Queries that evaluate the scores in ``score_log`` against ground-truth labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latecast.functions.delivery import PURCHASE_TIME_COL
from latecast.functions.times import month_start
from latecast.operators import evaluation
from latecast.operators.evaluation import (
    CONFUSION_COLUMNS,
    DEFAULT_THRESHOLD,
    LATE_CLASS_COLUMNS,
    cumulative_counts_by_score,
)
from latecast.operators.ranking import with_rank
from latecast.sources.shop import Shop


def _load_labelled_scores(spark: SparkSession, folder: str) -> DataFrame:
    shop = Shop.from_folder(spark, folder)
    return evaluation.join_scores_with_labels(shop["score_log"], shop["shop_orders"])


def classification_report(
    spark: SparkSession, folder: str, threshold: float = evaluation.STRICT_THRESHOLD
) -> DataFrame:
    """Return each model's per-class precision, recall and F1, with macro and weighted averages."""
    return evaluation.classification_report(
        evaluation.threshold_sweep(_load_labelled_scores(spark, folder), [threshold])
    )


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's exact ROC AUC."""
    return evaluation.roc_auc(_load_labelled_scores(spark, folder))


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate each model's ROC AUC from 1,000 score bins, with guaranteed lower and upper bounds."""
    return evaluation.binned_roc_auc_bounds(_load_labelled_scores(spark, folder))


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's full ROC curve."""
    return evaluation.roc_curve(
        cumulative_counts_by_score(_load_labelled_scores(spark, folder))
    )


def precision_recall_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's late-class precision and recall at every possible threshold."""
    return evaluation.precision_recall_curve(
        cumulative_counts_by_score(_load_labelled_scores(spark, folder))
    )


def best_f1_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Return the threshold that maximises late-class F1 for each model."""
    return evaluation.best_f1_threshold(
        cumulative_counts_by_score(_load_labelled_scores(spark, folder))
    )


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's confusion matrix counts, precision, recall and F1 at three candidate thresholds."""
    metrics_df = evaluation.threshold_sweep(
        _load_labelled_scores(spark, folder), evaluation.CANDIDATE_THRESHOLDS
    )
    return metrics_df.select(
        "model_name", "threshold", *CONFUSION_COLUMNS, *LATE_CLASS_COLUMNS
    )


def score_histogram(spark: SparkSession, folder: str, bins: int = 50) -> DataFrame:
    """Return each model's score histograms for late and on-time items, showing how much the classes overlap."""
    return evaluation.score_histogram(_load_labelled_scores(spark, folder), bins)


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the logged models by ROC AUC and report their metrics at the default threshold."""
    summary_df = evaluation.summarize_model_metrics(
        cumulative_counts_by_score(_load_labelled_scores(spark, folder)),
        F.lit(DEFAULT_THRESHOLD),
    )
    metrics_df = summary_df.select(
        "model_name", "row_count", "auc", *LATE_CLASS_COLUMNS, "accuracy"
    )
    return with_rank(metrics_df, "auc_rank", F.desc_nulls_last("auc"), "model_name")


def risk_by_state_and_month(spark: SparkSession, folder: str) -> DataFrame:
    """Compare predicted risk with the actual late rate by model, customer state and purchase month."""
    enriched_scores_df = (
        _load_labelled_scores(spark, folder)
        .join(Shop.from_folder(spark, folder)["customers"], "customer_id")
        .filter(f"customer_state IS NOT NULL AND {PURCHASE_TIME_COL} IS NOT NULL")
        .withColumn("month_start", month_start(PURCHASE_TIME_COL))
    )
    return evaluation.compare_predicted_to_actual(
        enriched_scores_df, ["model_name", "customer_state", "month_start"]
    )
