"""Write evaluation and explainability reports for fitted models on their test sets."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latecast.concurrency import run_concurrently
from latecast.models import explain
from latecast.models.assessment import (
    lookup_by_model,
    score_models,
    compute_model_metrics,
)
from latecast.models.boosting import BoostedTrees
from latecast.operators import evaluation
from latecast.operators.running import with_running_totals
from latecast.operators.splits import StratifiedSplit
from latecast.sources.schemas import ITEM_KEY
from latecast.sources.scratch import materialize
from latecast.sources.tables import write_table

_ATTRIBUTION_COLUMNS = (
    "delay_probability",
    "log_odds",
    "base_value",
    "feature_values",
    "attributions",
)
_OPERATING_POINT_COLUMNS = (
    "threshold",
    *evaluation.CONFUSION_COLUMNS,
    *evaluation.LATE_CLASS_COLUMNS,
)
_SWEEP_THRESHOLDS = sorted(
    {*evaluation.CANDIDATE_THRESHOLDS, evaluation.STRICT_THRESHOLD}
)


def write_model_report(
    processed_df: DataFrame, model: BoostedTrees, output_folder: str
) -> dict[str, DataFrame]:
    """Overwrite the report tables in the output folder and return them by name.

    ``processed_df`` must be the table the model was fitted on, so that the train/test split is reproduced. Inference
    runs once, to produce ``attributions``, and all metrics and curves are derived from that table.
    """
    spark = processed_df.sparkSession
    split = StratifiedSplit.fit(processed_df)
    test_df = split.assign(processed_df).filter("split = 'test'")
    explained_df = explain.with_attributions(
        test_df, model, sum(split.test_sizes.values())
    )
    explained_df = explained_df.select(*ITEM_KEY, "is_late", *_ATTRIBUTION_COLUMNS)
    attributions_df = write_table(explained_df, f"{output_folder}/attributions")

    scored_df = attributions_df.selectExpr(
        "'final' AS model_name", "is_late", "delay_probability AS probability"
    )
    cumulative_df = evaluation.cumulative_counts_by_score(scored_df)
    metrics_df = evaluation.summarize_model_metrics(
        cumulative_df, F.lit(evaluation.DEFAULT_THRESHOLD)
    )
    tables = {
        "scorecard": metrics_df,
        "classification_report": evaluation.classification_report(metrics_df),
        "roc_curve": evaluation.roc_curve(cumulative_df),
        "precision_recall_curve": evaluation.precision_recall_curve(cumulative_df),
        "best_f1_threshold": evaluation.best_f1_threshold(cumulative_df),
        "threshold_sweep": evaluation.threshold_sweep(
            scored_df, evaluation.CANDIDATE_THRESHOLDS
        ),
        "score_histogram": evaluation.score_histogram(scored_df),
        "feature_usage": explain.compute_feature_importance(spark, model),
        "attribution_summary": explain.summarize_attributions(
            attributions_df, model.space.names
        ),
    }
    written_dfs = run_concurrently(
        spark, lambda name: write_table(tables[name], f"{output_folder}/{name}"), tables
    )
    return {"attributions": attributions_df, **dict(zip(tables, written_dfs))}


def write_threshold_report(
    test_sets: Sequence[tuple[DataFrame, Mapping[str, BoostedTrees]]], path: str
) -> DataFrame:
    """Overwrite the report used for model and threshold selection. ``test_sets`` pairs each test set with its models.

    Each model has these sections, indexed by ascending threshold: a 'curve' at every distinct probability, a 'sweep' of
    common thresholds, the 'best_f1' threshold, and a score histogram per class. Per-class metrics are logged.
    """
    models = {
        name: model
        for _, test_models in test_sets
        for name, model in test_models.items()
    }
    scored_df = materialize(
        reduce(
            DataFrame.unionByName,
            (score_models(test_df, test_models) for test_df, test_models in test_sets),
        )
    )
    cumulative_df = materialize(
        evaluation.cumulative_counts_by_score(scored_df).withColumn("points", F.lit(1))
    )
    auc_by_model = dict(
        compute_model_metrics(cumulative_df, models)
        .select("model_name", "auc")
        .collect()
    )
    compute_model_metrics(
        cumulative_df, models, dict.fromkeys(models, evaluation.STRICT_THRESHOLD)
    )

    curve_df = evaluation.with_threshold_metrics(
        with_running_totals(cumulative_df, ["model_name"], ["probability"], ["points"])
    )
    best_f1_df = evaluation.with_threshold_metrics(cumulative_df).join(
        evaluation.best_f1_threshold(cumulative_df),
        ["model_name", "threshold"],
        "left_semi",
    )
    sections = {
        "curve": (curve_df, F.col("points_before")),
        "sweep": (
            evaluation.threshold_sweep(scored_df, _SWEEP_THRESHOLDS),
            F.array_position(F.lit(_SWEEP_THRESHOLDS), F.col("threshold")) - 1,
        ),
        "best_f1": (best_f1_df, F.lit(0)),
    }
    section_dfs = [
        df.select(
            "model_name",
            F.lit(section).alias("section"),
            index.alias("point_idx"),
            *_OPERATING_POINT_COLUMNS,
        )
        for section, (df, index) in sections.items()
    ]
    histograms_df = evaluation.score_histogram(scored_df).selectExpr(
        "model_name",
        "IF(is_late = 1, 'histogram_late', 'histogram_on_time') AS section",
        "bin_idx AS point_idx",
        "bin_low AS threshold",
        "row_count",
    )
    report_df = reduce(DataFrame.unionByName, section_dfs).unionByName(
        histograms_df, allowMissingColumns=True
    )
    num_trees = lookup_by_model(
        {name: model.trees for name, model in models.items()}
    ).cast("int")
    return write_table(
        report_df.withColumns(
            {"auc": lookup_by_model(auc_by_model), "trees": num_trees}
        ),
        path,
        ["section"],
    )
