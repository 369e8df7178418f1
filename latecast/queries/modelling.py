"""Queries that fit, tune, explain and apply delay classifiers.

By default, each model uses its configured number of trees and each search runs all of its trials. For a quick run,
pass smaller values for ``trees`` and ``trials``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latecast.models import explain, tuning
from latecast.models.assessment import evaluate_models
from latecast.models.boosting import (
    COST_WEIGHTED_BOOSTING,
    FINAL_BOOSTING,
    STANDARD_BOOSTING,
    BoostedTrees,
)
from latecast.models.classifiers import (
    Classifier,
    LogisticModel,
    RandomBaseline,
    with_prediction,
)
from latecast.models.examples import ModelDataset, build_final_dataset
from latecast.operators.evaluation import DEFAULT_THRESHOLD, STRICT_THRESHOLD
from latecast.operators.joins import Lookup
from latecast.operators.splits import StratifiedSplit
from latecast.plans.end_to_end import run_all_stages, summarize_stages
from latecast.plans.model_report import write_threshold_report
from latecast.plans.processing import write_processed
from latecast.plans.release import flag_all_items, release_tuned_forecaster
from latecast.plans.scoring import Forecaster, export_scores, fit_final_model
from latecast.plans.training import (
    compare_exploratory_models,
    compare_final_models,
    fit_top_boosted_models,
)
from latecast.queries import stages
from latecast.sources.schemas import ITEM_KEY
from latecast.sources.shop import Shop


def _predict_items(
    rows: DataFrame, model: Classifier, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    predictions_df = with_prediction(model.score(rows), threshold)
    return predictions_df.select(
        *ITEM_KEY, "is_late", "split", "delay_probability", "predicted_late"
    )


def _fit_final_model(
    spark: SparkSession, folder: str, trees: int | None
) -> tuple[ModelDataset, BoostedTrees]:
    dataset = stages.materialize_final_examples(spark, folder)
    return dataset, BoostedTrees.fit(
        dataset.training_set(), FINAL_BOOSTING.at_most(trees)
    )


def dummy_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Return random predictions drawn from the training class distribution, as a baseline for the other models."""
    items_df = stages.build_cleaned_items(spark, folder, Lookup.ROUTE)
    split = StratifiedSplit.fit(items_df)
    baseline = RandomBaseline.fit(split.train_sizes)
    return _predict_items(split.assign(items_df), baseline).withColumn(
        "prior", F.lit(baseline.prior)
    )


def train_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Train a class-balanced logistic regression, log its test metrics and score every processed item."""
    dataset = stages.materialize_final_examples(spark, folder)
    model = LogisticModel.fit(dataset)
    evaluate_models(dataset.test, {"logistic": model})
    return _predict_items(dataset.rows, model)


def train_boosted_trees(
    spark: SparkSession, folder: str, trees: int | None = None
) -> DataFrame:
    """Train class-balanced boosted trees, log their test metrics and score every processed item."""
    dataset = stages.materialize_final_examples(spark, folder)
    model = BoostedTrees.fit(dataset.training_set(), STANDARD_BOOSTING.at_most(trees))
    evaluate_models(dataset.test, {"boosted": model})
    return _predict_items(dataset.rows, model).withColumn("trees", F.lit(model.trees))


def train_cost_weighted_trees(
    spark: SparkSession, folder: str, trees: int | None = None
) -> DataFrame:
    """Train boosted trees without reviews at a 10:1 false negative to false positive cost and score delivered items."""
    dataset = stages.materialize_exploratory_examples(
        spark, folder, Lookup.KNOWN_AT_PURCHASE
    )
    model = BoostedTrees.fit(
        dataset.training_set(), COST_WEIGHTED_BOOSTING.at_most(trees)
    )
    evaluate_models(
        dataset.test, {"cost_weighted": model}, {"cost_weighted": STRICT_THRESHOLD}
    )
    return _predict_items(dataset.rows, model, STRICT_THRESHOLD).withColumn(
        "trees", F.lit(model.trees)
    )


def exploratory_training(
    spark: SparkSession,
    folder: str,
    trees: int | None = None,
    trials: int = tuning.CROSS_VALIDATED_TRIALS,
) -> DataFrame:
    """Return test metrics for the candidate classifiers on the exploratory features."""
    return compare_exploratory_models(
        stages.materialize_consolidated(spark, folder), trees, trials
    )


def final_training(
    spark: SparkSession, folder: str, trees: int | None = None
) -> DataFrame:
    """Return test metrics for the candidate classifiers on the final features, and the best decision threshold."""
    return compare_final_models(
        stages.materialize_final_features(spark, folder).rows, trees
    )


def tune_cross_validated(
    spark: SparkSession,
    folder: str,
    trees: int | None = None,
    trials: int = tuning.CROSS_VALIDATED_TRIALS,
) -> DataFrame:
    """Compare boosting hyperparameters by five-fold ROC AUC. Only the refitted best model is scored on the test set."""
    dataset = stages.materialize_exploratory_examples(spark, folder)
    search_result = tuning.search_cross_validated(
        dataset.training_set(), tuning.WIDE_SEARCH_SPACE.at_most(trees).draw(trials)
    )
    test_auc = (
        evaluate_models(dataset.test, {"tuned": search_result.winner})
        .agg(F.max("auc"))
        .scalar()
    )
    trials_df = search_result.table(spark).withColumn(
        "test_auc", F.when(F.col("is_best"), test_auc)
    )
    return trials_df.selectExpr("* EXCEPT (min_gain, is_best)", "is_best")


def tune_holdout(
    spark: SparkSession,
    folder: str,
    trees: int | None = None,
    trials: int = tuning.HOLDOUT_TRIALS,
    output: str | None = None,
) -> DataFrame:
    """Compare boosting hyperparameters for the final features on the holdout set and save the best model."""
    dataset = stages.materialize_final_examples(spark, folder)
    candidates = tuning.NARROW_SEARCH_SPACE.at_most(trees).draw(trials)
    search_result = tuning.search_holdout(
        dataset.training_set(), dataset.test, candidates
    )
    search_result.winner.save(
        spark, f"{stages.resolve_work_folder(spark, output)}/model"
    )
    return search_result.table(spark).selectExpr(
        "* EXCEPT (min_gain, fold_aucs, mean_auc, is_best)",
        f"{dataset.train_rows}L AS train_rows",
        f"{dataset.test_rows}L AS holdout_rows",
        "mean_auc AS holdout_auc",
        "is_best",
    )


def feature_importance(
    spark: SparkSession, folder: str, trees: int | None = None
) -> DataFrame:
    """Rank the final model's features by split count."""
    _, model = _fit_final_model(spark, folder, trees)
    return explain.compute_feature_importance(spark, model).select(
        "feature", "split_count", "total_splits", "importance_rank"
    )


def row_attributions(
    spark: SparkSession, folder: str, trees: int | None = None
) -> DataFrame:
    """Decompose each of the final model's test set predictions into Shapley values."""
    dataset, model = _fit_final_model(spark, folder, trees)
    attributions_df = explain.with_attributions(dataset.test, model, dataset.test_rows)
    return attributions_df.select(
        *ITEM_KEY, "delay_probability", "log_odds", "base_value", "attributions"
    )


def attribution_summary(
    spark: SparkSession, folder: str, trees: int | None = None
) -> DataFrame:
    """Return the final model's top 20 features by attribution, with the direction of their effect."""
    dataset, model = _fit_final_model(spark, folder, trees)
    attributions_df = explain.with_attributions(dataset.test, model, dataset.test_rows)
    return explain.summarize_attributions(attributions_df, dataset.space.names)


def score_and_export(
    spark: SparkSession,
    folder: str,
    trees: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Score every processed item with the final model, export the results to CSV and read them back."""
    processed_df = stages.materialize_processed(spark, folder).rows
    model = fit_final_model(processed_df, FINAL_BOOSTING.at_most(trees))
    return export_scores(
        processed_df, model, f"{stages.resolve_work_folder(spark, output)}/scored"
    )


def score_open_orders(
    spark: SparkSession, folder: str, trees: int | None = None
) -> DataFrame:
    """Return the final model's delay probability for every item not yet delivered."""
    forecaster = Forecaster.fit(
        stages.materialize_final_features(spark, folder), FINAL_BOOSTING.at_most(trees)
    )
    return forecaster.score_open_items(Shop.from_folder(spark, folder))


def fitted_model_report(
    spark: SparkSession,
    folder: str,
    trees: int | None = None,
    trials: int = tuning.CROSS_VALIDATED_TRIALS,
    output: str | None = None,
) -> DataFrame:
    """Write test set curves, threshold sweeps, best thresholds and score histograms for five boosted models."""
    consolidated_df = stages.materialize_consolidated(spark, folder)
    work_folder = stages.resolve_work_folder(spark, output)
    processed_df = write_processed(consolidated_df, f"{work_folder}/processed").rows
    return write_threshold_report(
        fit_top_boosted_models(consolidated_df, processed_df, trees, trials),
        f"{work_folder}/report",
    )


def tune_and_release_forecaster(
    spark: SparkSession,
    folder: str,
    trees: int | None = None,
    trials: int = tuning.HOLDOUT_TRIALS,
    output: str | None = None,
) -> DataFrame:
    """Tune and save a forecaster with its best threshold, then reload it and classify every delivered and open item."""
    processed = stages.materialize_final_features(spark, folder)
    release_folder = f"{stages.resolve_work_folder(spark, output)}/forecaster"
    dataset = build_final_dataset(processed.rows)
    search_result = release_tuned_forecaster(
        processed,
        dataset,
        tuning.NARROW_SEARCH_SPACE.at_most(trees).draw(trials),
        release_folder,
    )
    forecaster = Forecaster.load(spark, release_folder)
    return flag_all_items(
        forecaster, dataset, Shop.from_folder(spark, folder)
    ).withColumns(
        {
            "threshold": F.lit(forecaster.threshold),
            "holdout_auc": F.lit(
                search_result.trials[search_result.best].mean_auc
            ).cast("double"),
            "trees": F.lit(forecaster.model.trees),
            "regulariser": F.lit("min_gain"),
            "regularisation": F.lit(forecaster.model.ensemble.getMinInfoGain()),
        }
    )


def end_to_end_run(
    spark: SparkSession,
    folder: str,
    trees: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run the full pipeline from the sources to the scored export and summarise each stage's output."""
    stage_outputs = run_all_stages(
        spark,
        folder,
        stages.resolve_work_folder(spark, output),
        FINAL_BOOSTING.at_most(trees),
    )
    return summarize_stages(stage_outputs)
