"""The delay classifier interface and two simple implementations: a random baseline and logistic regression."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latecast.functions.hashing import DEFAULT_SEED, key_fraction
from latecast.functions.literals import literal_array, sql_double
from latecast.models.examples import ModelDataset
from latecast.models.space import FeatureSpace
from latecast.operators.encoding import NullImputer
from latecast.sources.schemas import ITEM_KEY


class Classifier(Protocol):
    """A fitted model that predicts the probability of an item arriving late."""

    @property
    def trees(self) -> int | None:
        """The number of trees, or None if the model is not tree-based."""

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``delay_probability`` column."""


def with_prediction(scored_df: DataFrame, threshold: float) -> DataFrame:
    """Add a ``predicted_late`` column that is 1 where the probability is at or above the threshold."""
    return scored_df.selectExpr(
        "*", f"int(delay_probability >= {sql_double(threshold)}) AS predicted_late"
    )


@dataclass(frozen=True)
class RandomBaseline:
    """A baseline that ignores the features and randomly predicts late at the training set's late rate."""

    prior: float
    seed: int = DEFAULT_SEED
    trees = None

    @classmethod
    def fit(cls, class_counts: dict[int, int]) -> RandomBaseline:
        """Estimate the prior from the number of training rows per label."""
        return cls(class_counts.get(1, 0) / max(sum(class_counts.values()), 1))

    def score(self, df: DataFrame) -> DataFrame:
        prediction = key_fraction(ITEM_KEY, "baseline", self.seed) < self.prior
        return df.withColumn("delay_probability", prediction.cast("double"))


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model of late delivery, with one coefficient per feature."""

    space: FeatureSpace
    intercept: float
    coefficients: list[float]
    trees = None

    @classmethod
    def fit(
        cls, dataset: ModelDataset, l2_penalty: float = 1.0, max_iterations: int = 1000
    ) -> LogisticModel:
        """Minimize the class-balanced sum of log losses plus ``l2_penalty`` / 2 times the squared coefficients.

        Nulls are imputed with training medians. The penalty applies to the unscaled coefficients, not the intercept.
        """
        medians = NullImputer.medians(dataset.train, dataset.space.numeric).values
        space = replace(
            dataset.space,
            fills=NullImputer(
                {name: median or 0.0 for name, median in medians.items()}
            ),
        )
        training_set = replace(dataset, space=space).training_set(fixed_layout=False)
        estimator = LogisticRegression(
            family="binomial",
            weightCol="weight",
            # MLlib divides the loss by the total weight, and balanced weights sum to the row count.
            regParam=l2_penalty / sum(training_set.class_sizes.values()),
            standardization=False,
            maxIter=max_iterations,
            tol=1e-5,
        )
        model = estimator.fit(training_set.weighted("balanced"))
        return cls(space, model.intercept, model.coefficients.toArray().tolist())

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``delay_probability`` using a plain column expression, which avoids building feature vectors."""
        space = self.space
        coefficients = literal_array(self.coefficients, "double")
        terms = [
            f"{sql_double(c)} * {space.fills.filled(name)}"
            for name, c in zip(space.numeric, self.coefficients)
        ]
        log_odds = F.expr(" + ".join([sql_double(self.intercept), *terms]))
        for feature_index in space.indicators.positions(first=len(space.numeric)):
            log_odds += F.zeroifnull(F.get(coefficients, feature_index))
        return df.withColumn("delay_probability", 1 / (1 + F.exp(-log_odds)))
