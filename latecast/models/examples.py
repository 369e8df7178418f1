"""Prepare labelled items for training: split them, encode them and define their feature space.

There are two feature sets. The exploratory set is built from the consolidated table and includes the review
score, which is known only after delivery. The final set is built from the processed table and excludes anything
derived from reviews or actual delivery dates.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latecast.concurrency import run_named_jobs
from latecast.functions.hashing import key_fraction
from latecast.functions.literals import sql_double
from latecast.models.capacity import estimate_cache_bytes
from latecast.models.space import FeatureSpace
from latecast.operators.encoding import OneHotEncoding, with_out_of_fold_target_encoding
from latecast.operators.selection import select_values_at_ranks
from latecast.operators.splits import (
    StratifiedSplit,
    compute_class_weights,
    random_fold,
)
from latecast.sources.schemas import ITEM_KEY
from latecast.sources.scratch import materialize, write_scratch_table

log = logging.getLogger(__name__)

# Columns of the exploratory feature set, grouped by encoding.
EXPLORATORY_NUMERIC = (
    "review_score",
    "product_weight_g",
    "product_volume_cm3",
    "is_heavy_product",
    "is_bulky_product",
    "seller_customer_distance_km",
    "estimated_delivery_dow",
)
EXPLORATORY_INDICATORS = ("customer_state", "payment_type_main")
TARGET_ENCODED = ("seller_geo_city", "customer_geo_city", "product_category_name")
EXPLORATORY_INPUTS = (
    *ITEM_KEY,
    "is_late",
    *EXPLORATORY_NUMERIC,
    *EXPLORATORY_INDICATORS,
    *TARGET_ENCODED,
)

# Columns of the final feature set, in feature vector order.
FINAL_NUMERIC = (
    "product_weight_g",
    "seller_customer_distance_km",
    "product_volume_cm3",
    "is_heavy_product",
    "is_bulky_product",
    "estimated_delivery_dow",
    "purchase_month",
    "purchase_dayofweek",
    "purchase_hour",
    "purchase_is_weekend",
    "estimated_delivery_days",
    "seller_dispatch_window",
    "km_per_estimated_day",
    "seller_late_rate",
)
FINAL_INDICATORS = ("customer_state", "product_category_name", "payment_type_main")

# The training fold used for model selection when the test set must stay unseen.
VALIDATION_FOLD = 0

# Boosting scans the data once per tree level, thousands of times in total, and gains little beyond this many rows.
MAX_FIT_ROWS_KEY = "spark.latecast.maxFitRows"
DEFAULT_MAX_FIT_ROWS = 10_000_000

# Task startup overhead is roughly the cost of scanning this many rows.
_ROWS_PER_TASK_START = 7000
_PARTITION_BYTES = 128 << 20

# Each tree level waits for its last wave of tasks. Multiples of this fill that wave on 2, 3, 4, 6 or 12 cores.
_PARTITION_STEP = 12

# Cap the partition count because each tree level shuffles with one mapper and one reducer per partition.
_MAX_PARTITIONS = 32_768


@dataclass(frozen=True)
class TrainingSet:
    """Materialized ``features``, ``is_late`` and ``fold`` columns of the training rows, reusable across fits."""

    vectors: DataFrame
    space: FeatureSpace
    class_sizes: dict[int, int]

    @classmethod
    def uninformative(cls, spark: SparkSession, space: FeatureSpace) -> TrainingSet:
        """Build one all-zero row per class, in no fold. MLlib cannot fit empty data, and this makes it predict 0.5."""
        zero_vector = array_to_vector(
            F.array_repeat(F.lit(0.0), len(space.names))
        ).alias("features")
        dummy_df = spark.range(2, numPartitions=1).select(
            zero_vector, F.expr("int(id) AS is_late"), F.expr("-1 AS fold")
        )
        return cls(materialize(dummy_df), space, {0: 1, 1: 1})

    def without_fold(self, fold: int) -> TrainingSet:
        """Exclude one fold. The remaining folds have the same class proportions, so class weights are unchanged."""
        if max(self.class_sizes.values()) == 1:
            # With one row per class, all rows are in the same fold, so filtering could leave the set empty.
            return self.uninformative(self.vectors.sparkSession, self.space)
        return replace(self, vectors=self.vectors.filter(f"fold != {fold}"))

    @contextmanager
    def cached_on_disk(self) -> Iterator[None]:
        """Persist the vectors to executor disk for a ``with`` block of many fits, each of which reads them three times.

        Spark's cache decodes faster than a checkpoint and preserves row order; disk storage leaves memory for the fits.
        Cached partitions determine the task count, so caching is skipped if there are too few to use every core.
        """
        if (
            self.vectors.rdd.getNumPartitions()
            < self.vectors.sparkSession.sparkContext.defaultParallelism
        ):
            yield
            return
        try:
            self.vectors.persist(StorageLevel.DISK_ONLY).count()
            yield
        finally:
            self.vectors.unpersist()

    def weighted(self, scheme: str) -> DataFrame:
        """Return the ``features``, ``label`` and ``weight`` columns for MLlib, using the given class weight scheme."""
        weights = compute_class_weights(self.class_sizes, scheme)
        cases = " ".join(
            f"WHEN {label} THEN {sql_double(weight)}"
            for label, weight in weights.items()
        )
        return self.vectors.selectExpr(
            "features", "is_late AS label", f"CASE is_late {cases} END AS weight"
        )


@dataclass(frozen=True)
class ModelDataset:
    """Labelled rows with ``split`` and ``fold`` columns, and the feature space used to vectorize them."""

    rows: DataFrame
    split: StratifiedSplit
    space: FeatureSpace

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("split = 'train'")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter("split = 'test'")

    @property
    def train_rows(self) -> int:
        return sum(self.split.train_sizes.values())

    @property
    def test_rows(self) -> int:
        return sum(self.split.test_sizes.values())

    @property
    def validation(self) -> DataFrame:
        """The training rows in ``VALIDATION_FOLD``."""
        return self.rows.filter(f"fold = {VALIDATION_FOLD}")

    def without(self, columns: Collection[str]) -> ModelDataset:
        """Return the same rows and split with the given numeric features removed from the feature space."""
        return replace(self, space=self.space.without(columns))

    def training_set(
        self,
        max_rows: int | None = None,
        fixed_layout: bool = True,
        add_features: Callable[[DataFrame], DataFrame] | None = None,
    ) -> TrainingSet:
        """Build a training set of at most ``max_rows`` rows, defaulting to the session's ``spark.latecast.maxFitRows``.

        Larger inputs are downsampled by key hash, stratified by class. The limit applies only to fitting; encodings,
        scores and metrics use every row. MLlib's trees sample rows by position, so they need ``fixed_layout`` to be
        reproducible. ``add_features`` adds any feature columns that are not yet present.
        """
        spark = self.rows.sparkSession
        if not self.train_rows:
            log.warning(
                "There are no delivered items to train on, so every delay probability will be one half"
            )
            return TrainingSet.uninformative(spark, self.space)
        train_df, class_sizes = self._drawn(
            max_rows or int(spark.conf.get(MAX_FIT_ROWS_KEY, str(DEFAULT_MAX_FIT_ROWS)))
        )
        if add_features:
            train_df = add_features(train_df)
        if fixed_layout:
            num_partitions = _choose_num_partitions(
                sum(class_sizes.values()), len(self.space.names)
            )
            train_df = train_df.repartition(
                num_partitions, *ITEM_KEY
            ).sortWithinPartitions(*ITEM_KEY)
        vectors_df = self.space.vectorize(train_df).select(
            "features", "is_late", "fold"
        )
        return TrainingSet(materialize(vectors_df), self.space, class_sizes)

    def training_set_without(
        self, columns: Collection[str], full: TrainingSet
    ) -> TrainingSet:
        """Return ``without(columns).training_set()``, slicing the vectors of ``full`` if the partitioning matches."""
        if not columns:
            return full
        reduced = self.without(columns)
        num_rows = sum(full.class_sizes.values())
        num_features = len(self.space.names)
        if _choose_num_partitions(
            num_rows, len(reduced.space.names)
        ) != _choose_num_partitions(num_rows, num_features):
            return reduced.training_set()
        dropped = {
            index for index, name in enumerate(self.space.numeric) if name in columns
        }
        slicer = VectorSlicer(
            inputCol="features",
            outputCol="kept",
            indices=sorted(set(range(num_features)) - dropped),
        )
        vectors_df = slicer.transform(full.vectors).selectExpr(
            "kept AS features", "is_late", "fold"
        )
        return TrainingSet(materialize(vectors_df), reduced.space, full.class_sizes)

    def _drawn(self, max_rows: int) -> tuple[DataFrame, dict[int, int]]:
        """Return a stratified sample (lowest key hashes per class) and its class sizes. No class is dropped."""
        if self.train_rows <= max_rows:
            return self.train, self.split.train_sizes
        quotas = {
            label: max(size * max_rows // self.train_rows, 1)
            for label, size in self.split.train_sizes.items()
        }
        log.info(
            "Fitting on %d of %d train rows; see %s",
            sum(quotas.values()),
            self.train_rows,
            MAX_FIT_ROWS_KEY,
        )
        key_hash = key_fraction(ITEM_KEY, "fit")
        hashes_df = self.train.select(
            F.expr("is_late AS group"), key_hash.alias("value")
        )
        cutoffs = select_values_at_ranks(
            hashes_df, lambda label, size: [quotas[label] - 1]
        )
        cases = " ".join(
            f"WHEN {label} THEN {sql_double(cutoff.values[0])}"
            for label, cutoff in cutoffs.items()
        )
        return (
            self.train.filter(key_hash <= F.expr(f"CASE is_late {cases} END")),
            quotas,
        )


def _choose_num_partitions(rows: int, num_features: int) -> int:
    """Choose a partition count that balances scheduling overhead against cached partition size.

    A fit runs hundreds of short stages, so overhead dominates with tiny partitions, while huge ones overflow the cache.
    The square root balances the two, subject to a size limit per cached partition. Cluster size is ignored so that it
    does not affect the model.
    """
    balanced_count = math.sqrt(max(rows / _ROWS_PER_TASK_START, 1))
    num_partitions = max(
        2 ** int(math.log2(balanced_count)),
        math.ceil(estimate_cache_bytes(rows, num_features) / _PARTITION_BYTES),
    )
    if num_partitions > _PARTITION_STEP:
        num_partitions = math.ceil(num_partitions / _PARTITION_STEP) * _PARTITION_STEP
    return min(num_partitions, _MAX_PARTITIONS)


def _fit_split(labelled: DataFrame) -> StratifiedSplit:
    split = StratifiedSplit.fit(labelled)
    for name, class_sizes in (("train", split.train_sizes), ("test", split.test_sizes)):
        total = sum(class_sizes.values())
        log.info(
            "%d %s rows, %.1f%% of them late",
            total,
            name,
            100 * class_sizes.get(1, 0) / max(total, 1),
        )
    return split


def build_exploratory_dataset(
    consolidated: DataFrame, keep: Sequence[str] = ()
) -> ModelDataset:
    """Encode and split the materialized consolidated table. ``review_score`` is skipped if the column is missing.

    The encodings are fitted on all rows. Columns in ``keep`` are passed through without being used as features.
    """
    numeric_cols = [
        name
        for name in EXPLORATORY_NUMERIC
        if name != "review_score" or name in consolidated.columns
    ]
    numeric_cols += [f"{name}_te" for name in TARGET_ENCODED]

    def target_encode() -> DataFrame:
        encoded_df = with_out_of_fold_target_encoding(
            consolidated.withColumn("fold", random_fold()), TARGET_ENCODED, "fold"
        )
        columns = (*ITEM_KEY, "is_late", *numeric_cols, *EXPLORATORY_INDICATORS, *keep)
        return write_scratch_table(encoded_df.selectExpr(*columns), "examples")

    jobs = {
        "rows": target_encode,
        "split": lambda: _fit_split(consolidated),
        "indicators": lambda: OneHotEncoding.fit(
            consolidated, EXPLORATORY_INDICATORS, null_is_level=False
        ),
    }
    examples_df, split, one_hot_encoding = run_named_jobs(
        consolidated.sparkSession, jobs
    ).values()
    return ModelDataset(
        split.assign(examples_df),
        split,
        FeatureSpace.for_trees(numeric_cols, one_hot_encoding),
    )


def build_final_dataset(
    processed: DataFrame, split: StratifiedSplit | None = None
) -> ModelDataset:
    """Split the materialized processed table, then fit the one-hot encoding on the training rows only."""
    split = split or _fit_split(processed)
    examples_df = split.assign(processed)
    one_hot_encoding = OneHotEncoding.fit(
        examples_df.filter("split = 'train'"), FINAL_INDICATORS, null_is_level=True
    )
    return ModelDataset(
        examples_df, split, FeatureSpace.for_trees(FINAL_NUMERIC, one_hot_encoding)
    )
