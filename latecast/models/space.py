"""The features of a model and how rows become its input vectors."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import DataFrame

from latecast.functions.literals import sql_text
from latecast.operators.encoding import NullImputer, OneHotEncoding

# MLlib's trees take no nulls. A number below every real value lets a split on the feature itself set the
# missing rows apart, so no extra features are needed and a feature's importance includes its absence.
MISSING_SENTINEL = -1e30


@dataclass(frozen=True)
class FeatureSpace:
    """Numeric columns followed by indicators. Only what is listed here ever reaches a model."""

    numeric: Sequence[str]
    indicators: OneHotEncoding
    fills: NullImputer

    @classmethod
    def for_trees(
        cls, numeric: Sequence[str], indicators: OneHotEncoding
    ) -> FeatureSpace:
        """A space in which null is ``MISSING``."""
        return cls(
            numeric, indicators, NullImputer(dict.fromkeys(numeric, MISSING_SENTINEL))
        )

    @classmethod
    def from_dict(cls, stored: dict) -> FeatureSpace:
        """The inverse of ``dataclasses.asdict``."""
        return cls(
            stored["numeric"],
            OneHotEncoding(**stored["indicators"]),
            NullImputer(**stored["fills"]),
        )

    @property
    def names(self) -> list[str]:
        """The name of each position of the feature vector."""
        return [*self.numeric, *self.indicators.names]

    def plus(self, columns: Sequence[str]) -> FeatureSpace:
        """The same space with further numeric columns, which must not hold nulls."""
        return replace(self, numeric=[*self.numeric, *columns])

    def without(self, columns: Collection[str]) -> FeatureSpace:
        """The same space less some numeric columns."""
        return replace(
            self, numeric=[name for name in self.numeric if name not in columns]
        )

    def vectorize(self, rows: DataFrame) -> DataFrame:
        """Add the sparse vector ``features``. An unseen level sets no indicator. No job runs."""
        inputs = [f"_filled_{name}" for name in self.numeric]
        filled = (
            f"{self.fills.filled(name)} AS {alias}"
            for name, alias in zip(self.numeric, inputs)
        )

        # A row's levels are spelled "column=level", or just "column" for null, and looked up like words.
        levels = self.indicators.levels
        words = ", ".join(
            f"concat_ws('=', {sql_text(column)}, {column})" for column in levels
        )
        vocabulary = [
            column if level is None else f"{column}={level}"
            for column in levels
            for level in levels[column]
        ]
        prepared = rows.selectExpr("*", *filled, f"array({words}) AS _levels")
        if vocabulary:
            prepared = CountVectorizerModel.from_vocabulary(
                vocabulary, "_levels", "_indicators"
            ).transform(prepared)
            inputs.append("_indicators")
        return (
            VectorAssembler(inputCols=inputs, outputCol="features")
            .transform(prepared)
            .drop("_levels", *inputs)
        )
