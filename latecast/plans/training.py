"""Train several classifiers on the same train/test split and compare their test metrics.

``max_trees`` caps the number of trees in every boosted model for a quick run; None uses the configured number.
"""

from dataclasses import replace

from pyspark.sql import DataFrame

from latecast.concurrency import run_named_jobs, run_concurrently
from latecast.models import boosting, tuning
from latecast.models.assessment import (
    evaluate_models,
    find_best_thresholds,
    rank_model_scores,
    compute_model_metrics,
)
from latecast.models.boosting import BoostedTrees
from latecast.models.classifiers import LogisticModel, RandomBaseline
from latecast.models.examples import (
    VALIDATION_FOLD,
    ModelDataset,
    build_exploratory_dataset,
    build_final_dataset,
)
from latecast.operators.evaluation import STRICT_THRESHOLD


def compare_exploratory_models(
    consolidated_df: DataFrame,
    max_trees: int | None = None,
    trials: int = tuning.CROSS_VALIDATED_TRIALS,
) -> DataFrame:
    """Compare the random baseline with untuned, tuned and cost-weighted boosting on the stored consolidated table."""
    dataset = build_exploratory_dataset(consolidated_df)
    training_set = dataset.training_set()
    candidates = tuning.WIDE_SEARCH_SPACE.at_most(max_trees).draw(trials)
    fit_jobs = {
        "dummy": lambda: RandomBaseline.fit(dataset.split.train_sizes),
        "boosted": lambda: BoostedTrees.fit(
            training_set, boosting.EXPLORATORY_BOOSTING.at_most(max_trees)
        ),
        "tuned": lambda: tuning.search_cross_validated(training_set, candidates).winner,
        "cost_weighted": lambda: BoostedTrees.fit(
            training_set, boosting.COST_WEIGHTED_BOOSTING.at_most(max_trees)
        ),
    }
    return evaluate_models(
        dataset.test,
        run_named_jobs(consolidated_df.sparkSession, fit_jobs),
        {"cost_weighted": STRICT_THRESHOLD},
    )


def compare_final_models(
    processed_df: DataFrame, max_trees: int | None = None
) -> DataFrame:
    """Compare the random baseline with logistic regression and three boosted models on the stored processed table.

    The final model is also reported at its F1-optimal threshold. That threshold is selected on the test set, so the
    F1 of 'final_best_f1' is an upper bound; ``leakage.compare_seller_histories`` gives an unbiased estimate.
    """
    dataset = build_final_dataset(processed_df)
    training_set = dataset.training_set()
    fit_jobs = {
        "dummy": lambda: RandomBaseline.fit(dataset.split.train_sizes),
        "logistic": lambda: LogisticModel.fit(dataset),
        "boosted": lambda: BoostedTrees.fit(
            training_set, boosting.STANDARD_BOOSTING.at_most(max_trees)
        ),
        "boosted_depth6": lambda: BoostedTrees.fit(
            training_set, boosting.DEPTH_SIX_BOOSTING.at_most(max_trees)
        ),
        "final": lambda: BoostedTrees.fit(
            training_set, boosting.FINAL_BOOSTING.at_most(max_trees)
        ),
    }
    models = run_named_jobs(processed_df.sparkSession, fit_jobs)
    models["final_best_f1"] = models["final"]
    ranked_df = rank_model_scores(dataset.test, models)
    return compute_model_metrics(
        ranked_df,
        models,
        find_best_thresholds(ranked_df.filter("model_name = 'final_best_f1'")),
    )


def fit_top_boosted_models(
    consolidated_df: DataFrame,
    processed_df: DataFrame,
    max_trees: int | None = None,
    trials: int = tuning.CROSS_VALIDATED_TRIALS,
) -> list[tuple[DataFrame, dict[str, BoostedTrees]]]:
    """Fit the shortlisted boosted models and return (test set, models) for the exploratory and final feature sets."""
    spark = consolidated_df.sparkSession

    def fit_exploratory_models() -> tuple[DataFrame, dict[str, BoostedTrees]]:
        dataset = build_exploratory_dataset(consolidated_df)
        training_set = dataset.training_set()
        candidates = tuning.WIDE_SEARCH_SPACE.at_most(max_trees).draw(trials)
        fit_jobs = {
            "tuned": lambda: tuning.search_cross_validated(
                training_set, candidates
            ).winner,
            "cost_weighted": lambda: BoostedTrees.fit(
                training_set, boosting.COST_WEIGHTED_BOOSTING.at_most(max_trees)
            ),
            "majority_weighted": lambda: BoostedTrees.fit(
                training_set, boosting.MAJORITY_WEIGHTED_BOOSTING.at_most(max_trees)
            ),
        }
        return dataset.test, run_named_jobs(spark, fit_jobs)

    def fit_final_models() -> tuple[DataFrame, dict[str, BoostedTrees]]:
        dataset = build_final_dataset(processed_df)
        training_set = dataset.training_set()
        fit_jobs = {
            "boosted": lambda: BoostedTrees.fit(
                training_set, boosting.STANDARD_BOOSTING.at_most(max_trees)
            ),
            "final": lambda: BoostedTrees.fit(
                training_set, boosting.FINAL_BOOSTING.at_most(max_trees)
            ),
        }
        return dataset.test, run_named_jobs(spark, fit_jobs)

    return run_concurrently(
        spark, lambda job: job(), [fit_exploratory_models, fit_final_models]
    )


def tune_final_model(
    dataset: ModelDataset,
    max_trees: int | None = None,
    trials: int = tuning.HOLDOUT_TRIALS,
) -> tuning.SearchResult:
    """Tune hyperparameters on one validation fold, then refit the best model on the full training set.

    The test set is not used, so it still gives unbiased metrics for the selected model.
    """
    training_set = dataset.training_set()
    candidates = tuning.NARROW_SEARCH_SPACE.at_most(max_trees).draw(trials)
    search_result = tuning.search_holdout(
        training_set.without_fold(VALIDATION_FOLD), dataset.validation, candidates
    )
    return replace(
        search_result,
        winner=BoostedTrees.fit(training_set, search_result.winner.settings),
    )
