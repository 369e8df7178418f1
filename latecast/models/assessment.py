"""Evaluate fitted models on holdout data and log their metrics."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latecast.functions.literals import sql_double, sql_text
from latecast.models.boosting import BoostedTrees
from latecast.models.classifiers import Classifier
from latecast.operators import evaluation
from latecast.operators.distributions import fill_missing_labels
from latecast.operators.evaluation import (
    CONFUSION_COLUMNS,
    DEFAULT_THRESHOLD,
    LATE_CLASS_COLUMNS,
)
from latecast.sources.scratch import materialize

log = logging.getLogger(__name__)

Models = Mapping[str, Classifier]
Thresholds = Mapping[str, float]


def score_models(holdout_df: DataFrame, models: Models) -> DataFrame:
    """Return ``is_late``, ``model_name`` and ``probability`` for every row and model in a single pass.

    Vectorizing costs more than scoring, so boosted models with the same feature space share a vector column. A model
    listed under several names is scored only once.
    """
    feature_spaces, score_cols = [], {}
    for index, model in enumerate(
        {id(model): model for model in models.values()}.values()
    ):
        if isinstance(model, BoostedTrees):
            if model.space not in feature_spaces:
                holdout_df = model.space.vectorize(holdout_df).withColumnRenamed(
                    "features", f"_vector_{len(feature_spaces)}"
                )
                feature_spaces.append(model.space)
            vector_col = F.col(f"_vector_{feature_spaces.index(model.space)}")
            holdout_df = model.score_vectors(
                holdout_df.withColumn("features", vector_col)
            ).drop("features", "log_odds")
        else:
            holdout_df = model.score(holdout_df)
        score_cols[id(model)] = f"_score_{index}"
        holdout_df = holdout_df.withColumnRenamed(
            "delay_probability", score_cols[id(model)]
        )
    stack_args = ", ".join(
        f"{sql_text(name)}, {score_cols[id(model)]}" for name, model in models.items()
    )
    return holdout_df.selectExpr(
        "is_late", f"stack({len(models)}, {stack_args}) AS (model_name, probability)"
    )


def rank_model_scores(holdout_df: DataFrame, models: Models) -> DataFrame:
    """Score the rows with every model and rank the scores with ``evaluation.cumulative_counts_by_score``."""
    return evaluation.cumulative_counts_by_score(score_models(holdout_df, models))


def lookup_by_model(
    values: Mapping[str, float | None], default: float | None = None
) -> Column:
    """Return a double column that looks up each row's ``model_name`` in ``values``, falling back to ``default``."""
    cases = "".join(
        f"WHEN {sql_text(name)} THEN {sql_double(value)} "
        for name, value in values.items()
    )
    return F.expr(
        f"CASE model_name {cases}ELSE {sql_double(default)} END"
        if cases
        else sql_double(default)
    )


def find_best_thresholds(ranked_df: DataFrame) -> dict[str, float]:
    """Return the threshold that maximizes late-class F1 for each model in the output of ``rank_model_scores``."""
    return dict(
        evaluation.best_f1_threshold(ranked_df)
        .select("model_name", "threshold")
        .collect()
    )


def find_best_threshold(holdout_df: DataFrame, model: Classifier) -> float:
    """Return one model's best F1 threshold on the holdout set, or ``DEFAULT_THRESHOLD`` if the set is empty."""
    return find_best_thresholds(rank_model_scores(holdout_df, {"model": model})).get(
        "model", DEFAULT_THRESHOLD
    )


def compute_model_metrics(
    ranked_df: DataFrame, models: Models, thresholds: Thresholds | None = None
) -> DataFrame:
    """Return one row of metrics per model from the output of ``rank_model_scores``.

    Models without an entry in ``thresholds`` use ``DEFAULT_THRESHOLD``. Per-class metrics are logged for each model.
    """
    threshold = lookup_by_model(thresholds or {}, DEFAULT_THRESHOLD)
    metrics_df = materialize(evaluation.summarize_model_metrics(ranked_df, threshold))
    for row in evaluation.classification_report(
        metrics_df, ["model_name", "threshold", "auc"]
    ).collect():
        log.info(
            "%(model_name)s at %(threshold).4f, %(line)s: precision %(class_precision).3f, recall "
            "%(class_recall).3f, F1 %(class_f1).3f over %(support)d rows (accuracy %(accuracy).3f, ROC area %(auc)s)",
            row.asDict(),
        )
    num_trees = lookup_by_model(
        {name: model.trees for name, model in models.items()}
    ).cast("int")
    metric_cols = ["row_count", *CONFUSION_COLUMNS, *LATE_CLASS_COLUMNS, "accuracy"]
    return fill_missing_labels(
        metrics_df, "model_name", list(models), zeros=metric_cols
    ).select(
        "model_name",
        F.expr("row_count AS test_rows"),
        F.expr("tp + fn AS test_late"),
        *CONFUSION_COLUMNS,
        threshold.alias("threshold"),
        *LATE_CLASS_COLUMNS,
        "accuracy",
        "auc",
        num_trees.alias("trees"),
    )


def evaluate_models(
    holdout_df: DataFrame, models: Models, thresholds: Thresholds | None = None
) -> DataFrame:
    """Score the holdout set and return the metrics from ``compute_model_metrics`` for each model."""
    return compute_model_metrics(
        rank_model_scores(holdout_df, models), models, thresholds
    )
