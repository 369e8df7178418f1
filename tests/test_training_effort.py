"""Tests that training jobs avoid redundant computation and prune unused columns. All items are synthetic."""

from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark import StorageLevel
from pyspark.sql import functions as F

from latecast.models import examples as examples_module
from latecast.models.assessment import score_models
from latecast.models.boosting import BoostedTrees, BoostingParams
from latecast.models.classifiers import RandomBaseline
from latecast.models.examples import ModelDataset, build_exploratory_dataset
from latecast.models.space import FeatureSpace
from latecast.models.tuning import search_cross_validated
from latecast.operators.evaluation import roc_auc
from latecast.operators.joins import Lookup
from latecast.queries import modelling, stages
from latecast.queries.leakage import feature_ablation, text_component_importance
from latecast.sources import scratch
from tests.support import assert_same_rows, write_tables

NUM_ITEMS = 120
SINGLE_TREE_BOOSTING = BoostingParams(trees=1, max_depth=2, min_leaf_rows=5)


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    def date_at(offset_days: int) -> datetime:
        return datetime(2018, 1, 1) + timedelta(offset_days)

    rows = [
        {
            "src_seq": i,
            "order_id": f"o{i}",
            "order_item_id": 1,
            "customer_id": f"c{i}",
            "customer_state": ("SP", "RJ", None)[i % 3],
            "seller_id": ("s1", "s2", "s3", "s4", None)[i % 5],
            "order_purchase_timestamp": date_at(i),
            "shipping_limit_date": date_at(i + 2),
            "order_estimated_delivery_date": date_at(i + 9),
            "order_delivered_customer_date": date_at(i + (12, 5, -1, 7)[i % 4]),
            "review_score": 1 + i % 8 // 2 if i % 7 else None,
            "review_comment_message": f"made up comment {i % 11}" if i % 2 else None,
        }
        for i in range(NUM_ITEMS)
    ]
    tables = dict.fromkeys(
        ("shop_orders", "order_items", "customers", "order_reviews"), rows
    )
    return write_tables(tmp_path_factory.mktemp("shop"), **tables)


@pytest.fixture(scope="module")
def items(spark, shop):
    return stages.materialize_consolidated(spark, shop)


@pytest.fixture
def calls_of(monkeypatch):
    """Return a helper that spies on a function and records the positional arguments of each call."""

    def spy(target, name: str) -> list[tuple]:
        calls, original = [], getattr(target, name)
        monkeypatch.setattr(
            target, name, lambda *args: calls.append(args) or original(*args)
        )
        return calls

    return spy


@pytest.fixture(scope="module")
def examples(items) -> ModelDataset:
    return build_exploratory_dataset(items)


def test_models_with_same_features_share_feature_vectors(examples, calls_of):
    training_set = examples.training_set()
    models = {
        "balanced": BoostedTrees.fit(training_set, SINGLE_TREE_BOOSTING),
        "guess": RandomBaseline(0.5),
        "fewer": BoostedTrees.fit(
            examples.without(["review_score"]).training_set(), SINGLE_TREE_BOOSTING
        ),
        "fixed": BoostedTrees.fit(
            training_set, replace(SINGLE_TREE_BOOSTING, weighting="fixed")
        ),
    }
    expected = [
        (row.is_late, name, row.delay_probability)
        for name, model in models.items()
        for row in model.score(examples.test).collect()
    ]
    vectorize_calls = calls_of(FeatureSpace, "vectorize")
    assert_same_rows(score_models(examples.test, models), expected)
    assert len(vectorize_calls) == 2


def test_model_listed_under_two_names_is_scored_once(examples, calls_of):
    model = BoostedTrees.fit(examples.training_set(), SINGLE_TREE_BOOSTING)
    rows = model.score(examples.test).collect()
    expected = [
        (row.is_late, name, row.delay_probability) for row in rows for name in "ab"
    ]
    score_calls = calls_of(BoostedTrees, "score_vectors")
    assert_same_rows(score_models(examples.test, dict.fromkeys("ab", model)), expected)
    assert len(score_calls) == 1


def test_cross_validated_search_scans_input_once_and_matches_direct_fit(
    spark, examples
):
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def count_reads(label):
        rows_read.add(1)
        return label

    training_set = examples.training_set()
    materialized_df = scratch.materialize(
        training_set.vectors.repartition(spark.sparkContext.defaultParallelism)
    )
    reference_set = replace(training_set, vectors=materialized_df)
    instrumented_set = replace(
        training_set,
        vectors=materialized_df.withColumn("is_late", count_reads("is_late")),
    )
    params = replace(
        SINGLE_TREE_BOOSTING, trees=2, row_fraction=0.7, feature_fraction=0.5
    )

    search = search_cross_validated(instrumented_set, [params])
    assert rows_read.value == examples.train_rows
    assert instrumented_set.vectors.storageLevel == StorageLevel.NONE
    assert_same_rows(
        search.winner.score(examples.test),
        BoostedTrees.fit(reference_set, params).score(examples.test),
    )
    scored_df = BoostedTrees.fit(reference_set.without_fold(0), params).score(
        examples.validation
    )
    expected_auc = (
        roc_auc(
            scored_df.withColumnRenamed("delay_probability", "probability"), ["fold"]
        )
        .first()
        .auc
    )
    assert search.trials[0].aucs[0] == expected_auc


def test_ablation_builds_training_set_once(spark, shop, calls_of):
    training_set_calls = calls_of(ModelDataset, "training_set")
    assert feature_ablation(spark, shop, trees=1).count() == 4
    assert len(training_set_calls) == 1


@pytest.mark.parametrize("partition_bytes", [1 << 20, 2900])
def test_dropping_features_matches_rebuilding_training_set(
    examples, monkeypatch, partition_bytes
):
    def collect_with_partition_ids(training_set) -> list:
        return training_set.vectors.selectExpr("spark_partition_id()", "*").collect()

    monkeypatch.setattr(examples_module, "_PARTITION_BYTES", partition_bytes)
    dropped_features = examples.space.numeric[1:8]
    pruned = examples.training_set_without(dropped_features, examples.training_set())
    rebuilt = examples.without(dropped_features).training_set()
    assert (pruned.space, pruned.class_sizes, collect_with_partition_ids(pruned)) == (
        rebuilt.space,
        rebuilt.class_sizes,
        collect_with_partition_ids(rebuilt),
    )


def test_exploratory_training_does_not_materialize_unused_columns(
    spark, shop, calls_of
):
    full_dataset = build_exploratory_dataset(
        stages.materialize_consolidated(spark, shop, Lookup.KNOWN_AT_PURCHASE)
    )
    write_calls = calls_of(scratch, "write_table")
    assert (
        modelling.train_cost_weighted_trees(spark, shop, trees=1).count() == NUM_ITEMS
    )
    assert not any(
        {"seller_id", "shipping_limit_date", "delay_days"} & set(df.columns)
        for df, _ in write_calls
    )
    pruned_dataset = stages.materialize_exploratory_examples(
        spark, shop, Lookup.KNOWN_AT_PURCHASE
    )
    assert (pruned_dataset.space, pruned_dataset.split) == (
        full_dataset.space,
        full_dataset.split,
    )
    assert_same_rows(pruned_dataset.rows, full_dataset.rows)
