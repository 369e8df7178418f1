"""Distributed gradient-boosted tree training with MLlib, and the hyperparameter presets used by the jobs."""

from __future__ import annotations

import logging
import math
import uuid
from dataclasses import asdict, dataclass, replace

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from latecast.functions.hashing import DEFAULT_SEED
from latecast.models.capacity import room_to_fit
from latecast.models.examples import TrainingSet
from latecast.models.space import FeatureSpace
from latecast.models.trees import LOG_ODDS_PER_MARGIN
from latecast.sources.folders import read_json, write_json

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. ``min_gain`` is the minimum gain per split; ``weighting`` is a class weight scheme."""

    trees: int = 100
    learning_rate: float = 0.1
    max_depth: int = 12
    leaves: int | None = 31
    min_leaf_rows: int = 20
    min_gain: float = 0.0
    row_fraction: float = 1.0
    feature_fraction: float = 1.0
    bins: int = 64
    weighting: str = "balanced"
    seed: int = DEFAULT_SEED

    @property
    def depth(self) -> int:
        """Effective tree depth. MLlib grows trees level-wise, so a leaf count is converted to the nearest depth."""
        return (
            self.max_depth
            if self.leaves is None
            else min(self.max_depth, round(math.log2(self.leaves)))
        )

    def at_most(self, max_trees: int | None) -> BoostingParams:
        """Return these hyperparameters with the tree count capped at ``max_trees``, or unchanged if it is None."""
        return (
            self
            if max_trees is None
            else replace(self, trees=min(self.trees, max_trees))
        )


# Presets for the candidate models on the exploratory and final feature sets, and for the tuned final model.
EXPLORATORY_BOOSTING = BoostingParams()
COST_WEIGHTED_BOOSTING = BoostingParams(
    trees=1000, learning_rate=0.05, max_depth=6, leaves=None, weighting="fixed"
)
MAJORITY_WEIGHTED_BOOSTING = replace(COST_WEIGHTED_BOOSTING, weighting="majority")
STANDARD_BOOSTING = BoostingParams(trees=300, learning_rate=0.05)
DEPTH_SIX_BOOSTING = BoostingParams(
    trees=300, learning_rate=0.05, max_depth=6, leaves=None
)
FINAL_BOOSTING = BoostingParams(
    trees=900,
    learning_rate=0.0177,
    leaves=108,
    min_leaf_rows=31,
    row_fraction=0.904,
    feature_fraction=0.508,
)


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted tree ensemble with the hyperparameters and feature space used to train it."""

    space: FeatureSpace
    settings: BoostingParams
    ensemble: GBTClassificationModel

    @classmethod
    def fit(cls, training_set: TrainingSet, params: BoostingParams) -> BoostedTrees:
        """Train the model, blocking until the executors have memory to cache the rows. Safe to call concurrently.

        MLlib checkpoints its residuals every ten trees, so losing an executor recomputes at most ten trees.
        """
        log.info("Fitting %s", params)
        estimator = GBTClassifier(
            weightCol="weight",
            maxIter=params.trees,
            stepSize=params.learning_rate,
            maxDepth=params.depth,
            minInstancesPerNode=params.min_leaf_rows,
            minInfoGain=params.min_gain,
            subsamplingRate=params.row_fraction,
            featureSubsetStrategy=str(float(params.feature_fraction)),
            maxBins=params.bins,
            seed=params.seed,
        )
        with room_to_fit(
            training_set.vectors.sparkSession,
            sum(training_set.class_sizes.values()),
            len(training_set.space.names),
        ):
            return cls(
                training_set.space,
                params,
                estimator.fit(training_set.weighted(params.weighting)),
            )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the ensemble to a new subdirectory first, then write the metadata file that references it."""
        ensemble_dir = f"trees-{uuid.uuid4().hex}"
        self.ensemble.write().session(spark).save(f"{model_dir}/{ensemble_dir}")
        metadata = {
            "trees": ensemble_dir,
            "settings": asdict(self.settings),
            "space": asdict(self.space),
        }
        write_json(spark, f"{model_dir}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> BoostedTrees:
        metadata = read_json(spark, f"{model_dir}/model.json")
        ensemble = (
            GBTClassificationModel.read()
            .session(spark)
            .load(f"{model_dir}/{metadata['trees']}")
        )
        return cls(
            FeatureSpace.from_dict(metadata["space"]),
            BoostingParams(**metadata["settings"]),
            ensemble,
        )

    @property
    def trees(self) -> int:
        return self.settings.trees

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``delay_probability`` column."""
        return self.score_vectors(self.space.vectorize(df)).drop("features", "log_odds")

    def score_vectors(self, vectors_df: DataFrame) -> DataFrame:
        """Add ``delay_probability`` and ``log_odds`` to a DataFrame that already has a ``features`` column."""
        output_cols = {
            "delay_probability": vector_to_array("probability")[1],
            "log_odds": vector_to_array("rawPrediction")[1] * LOG_ODDS_PER_MARGIN,
        }
        return (
            self.ensemble.transform(vectors_df)
            .withColumns(output_cols)
            .drop("rawPrediction", "probability", "prediction")
        )
