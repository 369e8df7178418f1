"""Tests that cluster memory limits how many fits run concurrently. Fake class counts simulate large tables."""

import threading
import time
from dataclasses import replace

import pytest
from pyspark.ml.classification import GBTClassifier

from latecast.concurrency import run_concurrently
from latecast.models.boosting import BoostedTrees, BoostingParams
from latecast.models.examples import TrainingSet
from latecast.models.space import FeatureSpace
from latecast.operators.encoding import OneHotEncoding

OVERSIZED_CLASS_COUNTS = {0: 10**12, 1: 10**12}


@pytest.fixture(scope="module")
def training(spark) -> TrainingSet:
    return TrainingSet.uninformative(
        spark, FeatureSpace.for_trees(["km"], OneHotEncoding({}))
    )


def test_fits_exceeding_cache_capacity_run_sequentially(spark, training, monkeypatch):
    active_fits, concurrency_levels = [], []

    def fake_fit(estimator, df):
        active_fits.append(estimator)
        time.sleep(0.3)
        concurrency_levels.append(len(active_fits))
        active_fits.remove(estimator)

    monkeypatch.setattr(GBTClassifier, "fit", fake_fit)
    oversized = replace(training, class_sizes=OVERSIZED_CLASS_COUNTS)
    run_concurrently(
        spark, lambda _: BoostedTrees.fit(oversized, BoostingParams()), range(3)
    )
    assert concurrency_levels == [1, 1, 1]


def test_small_fits_run_concurrently_after_large_fit_fails(
    spark, training, monkeypatch
):
    def failing_fit(estimator, df):
        raise InterruptedError

    monkeypatch.setattr(GBTClassifier, "fit", failing_fit)
    with pytest.raises(InterruptedError):
        BoostedTrees.fit(
            replace(training, class_sizes=OVERSIZED_CLASS_COUNTS), BoostingParams()
        )

    start_barrier = threading.Barrier(3, timeout=20)
    monkeypatch.setattr(
        GBTClassifier, "fit", lambda estimator, df: start_barrier.wait()
    )
    models = run_concurrently(
        spark, lambda _: BoostedTrees.fit(training, BoostingParams()), range(3)
    )
    assert sorted(model.ensemble for model in models) == [0, 1, 2]
