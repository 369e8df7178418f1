"""Seeded train/test splits, cross-validation folds and class weights.

Rows are ordered by a pseudo-random value hashed from their key, and each class is split at exact ranks. Only the
values at those ranks are looked up, using the key columns; assigning the split is then a comparison with literals.
The table itself is never shuffled or sorted, and the result is independent of its storage layout and partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latecast.functions.hashing import DEFAULT_SEED, key_fraction, key_hash
from latecast.functions.literals import create_literal_df, sql_double
from latecast.operators.selection import select_values_at_ranks
from latecast.sources.schemas import ITEM_KEY

TEST_FRACTION = 0.2
NUM_FOLDS = 5

# Cost of a false negative (a missed delay) relative to a false positive.
FALSE_NEGATIVE_COST = 10.0

# Each scheme computes a class weight from the label and the training row counts of all classes.
WEIGHT_SCHEMES = {
    "balanced": lambda label, sizes: sum(sizes.values()) / (len(sizes) * sizes[label]),
    "majority": lambda label, sizes: max(sizes.values()) / sizes[label],
    "fixed": lambda label, sizes: FALSE_NEGATIVE_COST if label == 1 else 1.0,
}


def compute_test_size(class_size: int, test_fraction: float = TEST_FRACTION) -> int:
    """Return the number of test rows for a class, rounded to the nearest integer."""
    return int(class_size * test_fraction + 0.5)


def compute_class_weights(
    train_sizes: Mapping[int, int], scheme: str
) -> dict[int, float]:
    """Return the training weight of each class under one of ``WEIGHT_SCHEMES``."""
    return {label: WEIGHT_SCHEMES[scheme](label, train_sizes) for label in train_sizes}


def build_class_weight_table(
    labelled_df: DataFrame, weight: str = "1", test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Return each class's training row count and weight per scheme. Each input row counts as ``weight`` items."""
    class_counts = (
        labelled_df.groupBy("is_late").agg(F.expr(f"sum({weight})")).collect()
    )
    train_sizes = {
        label: size - compute_test_size(size, test_fraction)
        for label, size in class_counts
    }
    rows = [
        {
            "scheme": scheme,
            "is_late": label,
            "train_rows": train_sizes[label],
            "weight": class_weight,
        }
        for scheme in WEIGHT_SCHEMES
        for label, class_weight in compute_class_weights(train_sizes, scheme).items()
    ]
    weights_df = create_literal_df(
        labelled_df.sparkSession,
        rows,
        "scheme string, is_late int, train_rows bigint, weight double",
    )
    return weights_df.selectExpr("*", "weight * train_rows AS total_weight")


def random_fold(
    key_cols: Sequence[str] = ITEM_KEY,
    num_folds: int = NUM_FOLDS,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Assign each row a fold by hashing its key, so fold sizes are equal only on average."""
    return F.pmod(key_hash(key_cols, "fold", seed), num_folds).cast("int")


def split_random_value(key_cols: Sequence[str], seed: int = DEFAULT_SEED) -> Column:
    """Return a deterministic pseudo-random value from 0 to 1 per key. The lowest values go to the test set."""
    return key_fraction(key_cols, "split", seed)


@dataclass(frozen=True)
class StratifiedSplit:
    """A split, stratified by ``is_late``, into a test set and training folds whose sizes differ by at most one.

    Rows with the same key get the same assignment, so sizes are exact when keys are unique.
    """

    key: Sequence[str]
    seed: int
    train_sizes: dict[int, int]
    test_sizes: dict[int, int]
    fold_starts: dict[int, list[float]]

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        key_cols: Sequence[str] = ITEM_KEY,
        test_fraction: float = TEST_FRACTION,
        num_folds: int = NUM_FOLDS,
        seed: int = DEFAULT_SEED,
    ) -> StratifiedSplit:
        """Compute the split thresholds. ``labelled_df`` is scanned repeatedly, so it should be stored or materialized."""

        def get_fold_start_ranks(label: int, size: int) -> list[int]:
            test_size = compute_test_size(size, test_fraction)
            return [
                test_size + fold * (size - test_size) // num_folds
                for fold in range(num_folds)
                if test_size < size
            ]

        random_values_df = labelled_df.select(
            F.expr("is_late AS group"),
            split_random_value(key_cols, seed).alias("value"),
        )
        class_stats = select_values_at_ranks(random_values_df, get_fold_start_ranks)
        test_sizes = {
            label: compute_test_size(stats.size, test_fraction)
            for label, stats in class_stats.items()
        }
        train_sizes = {
            label: stats.size - test_sizes[label]
            for label, stats in class_stats.items()
            if stats.values
        }
        return cls(
            key_cols,
            seed,
            train_sizes,
            test_sizes,
            {label: class_stats[label].values for label in train_sizes},
        )

    @classmethod
    def by_draw(
        cls, labelled_df: DataFrame, key_cols: Sequence[str], seed: int = DEFAULT_SEED
    ) -> StratifiedSplit:
        """Split at fixed thresholds instead of exact ranks.

        Proportions hold only on average, but a row's assignment does not depend on other rows.
        """
        counts = (
            labelled_df.groupBy(
                (split_random_value(key_cols, seed) >= TEST_FRACTION).alias("is_train"),
                "is_late",
            )
            .count()
            .collect()
        )
        train_sizes, test_sizes = (
            {label: size for is_train, label, size in counts if is_train == train_flag}
            for train_flag in (True, False)
        )
        fold_starts = [
            TEST_FRACTION + (1 - TEST_FRACTION) * fold / NUM_FOLDS
            for fold in range(NUM_FOLDS)
        ]
        return cls(
            key_cols,
            seed,
            train_sizes,
            test_sizes,
            dict.fromkeys(train_sizes, fold_starts),
        )

    def assign(self, labelled_df: DataFrame) -> DataFrame:
        """Add a ``split`` column ('train' or 'test') and a ``fold`` column (null for test rows)."""
        fold_conditions = [
            (f"is_late = {label} AND _draw >= {sql_double(start)}", fold)
            for label, starts in self.fold_starts.items()
            for fold, start in enumerate(starts)
        ]
        is_train_sql = " OR ".join(
            ["false", *(condition for condition, fold in fold_conditions if fold == 0)]
        )
        fold_index_sql = " + ".join(
            [
                "0",
                *(
                    f"int({condition})"
                    for condition, fold in fold_conditions
                    if fold > 0
                ),
            ]
        )
        return labelled_df.withColumn(
            "_draw", split_random_value(self.key, self.seed)
        ).selectExpr(
            "* EXCEPT (_draw)",
            f"IF({is_train_sql}, 'train', 'test') AS split",
            f"IF({is_train_sql}, {fold_index_sql}, NULL) AS fold",
        )
