"""Tune boosting hyperparameters to maximize ROC AUC.

Trials use seeded Latin hypercube sampling: each hyperparameter's range is divided into one stratum per trial, and
every stratum is sampled once. Trials are independent, so they run concurrently on the cluster.
"""

from __future__ import annotations

import logging
import random
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession

from latecast.concurrency import run_concurrently
from latecast.functions.hashing import DEFAULT_SEED
from latecast.functions.literals import create_literal_df
from latecast.models.boosting import BoostedTrees, BoostingParams
from latecast.models.examples import TrainingSet
from latecast.operators.evaluation import roc_auc
from latecast.operators.splits import NUM_FOLDS

log = logging.getLogger(__name__)

# MLlib supports neither a leaf count limit nor leaf value regularization, so leaves, l1 and l2 are always null.
_TRIALS_SCHEMA = (
    "trial int, trees int, max_depth int, min_leaf_rows int, leaves int, learning_rate double, "
    "row_fraction double, feature_fraction double, l1 double, l2 double, min_gain double, "
    "fold_aucs array<double>, mean_auc double, is_best boolean"
)


@dataclass(frozen=True)
class SearchSpace:
    """Lower and upper bounds of each hyperparameter. ``learning_rate`` and ``min_gain`` are sampled on a log scale."""

    learning_rate: tuple[float, float]
    trees: tuple[int, int] = (200, 1000)
    max_depth: tuple[int, int] = (3, 12)
    min_leaf_rows: tuple[int, int] = (10, 100)
    row_fraction: tuple[float, float] = (0.5, 1.0)
    feature_fraction: tuple[float, float] = (0.5, 1.0)
    min_gain: tuple[float, float] = (0.0001, 0.02)

    def at_most(self, max_trees: int | None) -> SearchSpace:
        """Cap the tree count for a quick search. The lower bound scales proportionally, so the count is still tuned."""
        low, high = self.trees
        if max_trees is None or max_trees >= high:
            return self
        return replace(self, trees=(max(low * max_trees // high, 1), max_trees))

    def draw(self, num_trials: int, seed: int = DEFAULT_SEED) -> list[BoostingParams]:
        """Sample the hyperparameters for each trial."""
        rng = random.Random(seed)

        def sample_param(name: str, low: float, high: float) -> list[float]:
            quantiles = [
                (stratum + rng.random()) / num_trials
                for stratum in rng.sample(range(num_trials), num_trials)
            ]
            if name in ("learning_rate", "min_gain"):
                return [low * (high / low) ** q for q in quantiles]
            if isinstance(low, int):
                return [low + int(q * (high - low + 1)) for q in quantiles]
            return [low + q * (high - low) for q in quantiles]

        samples = {
            name: sample_param(name, *bounds) for name, bounds in vars(self).items()
        }
        return [
            BoostingParams(**dict(zip(samples, values)), leaves=None, seed=seed)
            for values in zip(*samples.values())
        ]


WIDE_SEARCH_SPACE = SearchSpace(learning_rate=(0.001, 0.3))
NARROW_SEARCH_SPACE = SearchSpace(learning_rate=(0.01, 0.3))
CROSS_VALIDATED_TRIALS = 25
HOLDOUT_TRIALS = 50


@dataclass(frozen=True)
class Trial:
    """Hyperparameters and their ROC AUC on each validation set. The AUC is None if a set is missing a class."""

    settings: BoostingParams
    aucs: list[float | None]

    @property
    def mean_auc(self) -> float | None:
        valid_aucs = [auc for auc in self.aucs if auc is not None]
        return fmean(valid_aucs) if valid_aucs else None


@dataclass(frozen=True)
class SearchResult:
    """All trials, the index of the best trial, and its model fitted on the full training set."""

    trials: list[Trial]
    best: int
    winner: BoostedTrees

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per trial with its hyperparameters, ``fold_aucs``, ``mean_auc`` and ``is_best``."""
        rows = [
            {
                **vars(trial.settings),
                "trial": trial_idx,
                "fold_aucs": trial.aucs,
                "mean_auc": trial.mean_auc,
                "is_best": trial_idx == self.best,
            }
            for trial_idx, trial in enumerate(self.trials)
        ]
        return create_literal_df(spark, rows, _TRIALS_SCHEMA)


def _compute_aucs(
    eval_pairs: Sequence[tuple[BoostedTrees, DataFrame]],
) -> list[float | None]:
    """Compute each model's ROC AUC on its own validation vectors in a single job."""
    scored_dfs = (
        model.score_vectors(vectors_df).selectExpr(
            f"{idx} AS part", "is_late", "delay_probability AS probability"
        )
        for idx, (model, vectors_df) in enumerate(eval_pairs)
    )
    auc_by_idx = dict(
        roc_auc(reduce(DataFrame.unionByName, scored_dfs), ["part"])
        .select("part", "auc")
        .collect()
    )
    return [auc_by_idx.get(idx) for idx in range(len(eval_pairs))]


def _select_best_trial(trials: Sequence[Trial]) -> int:
    for trial_idx, trial in enumerate(trials):
        log.info(
            "Trial %d has ROC area %s: %s", trial_idx, trial.mean_auc, trial.settings
        )
    best_idx = max(range(len(trials)), key=lambda idx: trials[idx].mean_auc or 0.0)
    log.info(
        "Trial %d is best with ROC area %s: %s",
        best_idx,
        trials[best_idx].mean_auc,
        trials[best_idx].settings,
    )
    return best_idx


def search_cross_validated(
    training_set: TrainingSet,
    candidates: Sequence[BoostingParams],
    num_folds: int = NUM_FOLDS,
    parallelism: int = 3,
) -> SearchResult:
    """Evaluate each candidate with k-fold cross-validation, then refit the best on the full training set."""
    spark = training_set.vectors.sparkSession

    def run_trial(params: BoostingParams) -> Trial:
        def fit_fold(fold: int) -> tuple[BoostedTrees, DataFrame]:
            return BoostedTrees.fit(
                training_set.without_fold(fold), params
            ), training_set.vectors.filter(f"fold = {fold}")

        return Trial(
            params, _compute_aucs(run_concurrently(spark, fit_fold, range(num_folds)))
        )

    with training_set.cached_on_disk():
        trials = run_concurrently(spark, run_trial, candidates, parallelism)
        best_idx = _select_best_trial(trials)
        return SearchResult(
            trials, best_idx, BoostedTrees.fit(training_set, trials[best_idx].settings)
        )


def search_holdout(
    training_set: TrainingSet,
    holdout_df: DataFrame,
    candidates: Sequence[BoostingParams],
    parallelism: int = 8,
) -> SearchResult:
    """Fit each candidate on the training set and evaluate it on ``holdout_df``, which is never used for fitting."""
    vectors_df = training_set.space.vectorize(holdout_df)

    def run_trial(params: BoostingParams) -> tuple[Trial, BoostedTrees]:
        model = BoostedTrees.fit(training_set, params)
        return Trial(params, _compute_aucs([(model, vectors_df)])), model

    trials, models = zip(
        *run_concurrently(holdout_df.sparkSession, run_trial, candidates, parallelism)
    )
    best_idx = _select_best_trial(trials)
    return SearchResult(list(trials), best_idx, models[best_idx])
