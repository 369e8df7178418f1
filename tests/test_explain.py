"""Tests for attributions against brute-force Shapley values, and for feature importance against the fitted trees."""

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from latecast.models import explain
from latecast.models.boosting import BoostedTrees, BoostingParams
from latecast.models.examples import ModelDataset
from latecast.models.shapley import Explainer
from latecast.models.space import MISSING_SENTINEL, FeatureSpace
from latecast.models.trees import extract_tree_nodes
from latecast.operators.encoding import OneHotEncoding
from latecast.operators.splits import StratifiedSplit
from latecast.queries import modelling
from tests.support import frame, settings


@pytest.fixture(scope="module")
def examples(spark) -> ModelDataset:
    """Build a dataset with few enough features to enumerate all coalitions, including nullable, constant and one-hot."""
    rng, rows = np.random.default_rng(4), []
    for item_id in range(500):
        km = rng.uniform()
        days = rng.choice([None, 1, 2, 3, 4])
        state = rng.choice([None, "north"])
        late_probability = 0.5 * km * (state is None) + 0.4 * (days in (None, 3))
        rows.append(
            ("o", item_id, int(rng.uniform() < late_probability), km, days, 1, state)
        )
    schema = "order_id string, order_item_id bigint, is_late int, km double, days int, constant int, state string"
    items_df = frame(spark, schema, rows)
    split = StratifiedSplit.fit(items_df)
    encoding = OneHotEncoding.fit(items_df, ["state"], null_is_level=True)
    return ModelDataset(
        split.assign(items_df),
        split,
        FeatureSpace.for_trees(["km", "days", "constant"], encoding),
    )


@pytest.fixture(scope="module")
def model(examples) -> BoostedTrees:
    return BoostedTrees.fit(
        examples.training_set(),
        BoostingParams(trees=3, min_leaf_rows=5, row_fraction=0.9),
    )


@pytest.fixture(scope="module")
def explained(examples, model) -> list:
    return sorted(explain.with_attributions(examples.test, model).collect())


def test_attributions_match_brute_force_shapley_values(spark, model, explained):
    nodes = {
        (node.tree, node.node): node
        for node in extract_tree_nodes(spark, model.ensemble).collect()
    }
    tree_weights = model.ensemble.treeWeights

    def expected_value(node, values, coalition) -> float:
        if node.position < 0:
            return node.prediction
        left = nodes[node.tree, node.left]
        right = nodes[node.tree, node.right]
        if node.position in coalition:
            return expected_value(
                left if values[node.position] <= node.threshold else right,
                values,
                coalition,
            )
        return (
            sum(
                child.train_rows * expected_value(child, values, coalition)
                for child in (left, right)
            )
            / node.train_rows
        )

    def coalition_value(values, coalition) -> float:
        return sum(
            2 * weight * expected_value(nodes[tree, 0], values, coalition)
            for tree, weight in enumerate(tree_weights)
        )

    for row in explained[:25]:
        values, n = row.feature_values, len(row.feature_values)
        shapley_values = [
            sum(
                (
                    coalition_value(values, {*subset, feature})
                    - coalition_value(values, subset)
                )
                / (n * math.comb(n - 1, size))
                for size in range(n)
                for subset in combinations(set(range(n)) - {feature}, size)
            )
            for feature in range(n)
        ]
        assert row.attributions == pytest.approx(shapley_values, abs=1e-12)
        assert row.base_value == pytest.approx(coalition_value(values, ()))
        assert row.base_value + sum(row.attributions) == pytest.approx(
            row.log_odds, abs=1e-12
        )
        assert row.delay_probability == pytest.approx(1 / (1 + math.exp(-row.log_odds)))


def test_attributions_do_not_depend_on_batch_size(spark, examples, model, explained):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert (
            sorted(explain.with_attributions(examples.test, model).collect())
            == explained
        )


def test_trees_without_splits_have_zero_attributions(examples):
    leaf_only = BoostedTrees.fit(
        examples.training_set(),
        BoostingParams(trees=2, min_leaf_rows=10_000, weighting="fixed"),
    )
    row = explain.with_attributions(examples.test, leaf_only).first()
    assert row.attributions == [0.0] * 5 and row.base_value == pytest.approx(
        row.log_odds
    )


def test_summary_reports_mean_abs_attribution_and_correlation_with_non_missing_values(
    examples, model, explained
):
    summary_df = explain.summarize_attributions(
        explain.with_attributions(examples.test, model), model.space.names
    )
    values = np.array([row.feature_values for row in explained])
    attributions = np.array([row.attributions for row in explained])
    for row in summary_df.collect():
        idx = model.space.names.index(row.feature)
        present = values[:, idx] != MISSING_SENTINEL
        assert row.mean_abs_attribution == pytest.approx(
            np.abs(attributions[:, idx]).mean()
        )
        if np.ptp(attributions[present, idx]) == 0:
            assert row.direction is None
        else:
            assert row.direction == pytest.approx(
                np.corrcoef(values[present, idx], attributions[present, idx])[0, 1]
            )


def test_split_counts_match_model_debug_string(spark, model):
    split_features = re.findall(r"If \(feature (\d+)", model.ensemble.toDebugString)
    splits = Counter(model.space.names[int(idx)] for idx in split_features)
    importances = (
        explain.compute_feature_importance(spark, model)
        .orderBy("importance_rank")
        .collect()
    )
    assert [row.feature for row in importances] == sorted(
        model.space.names, key=lambda name: (-splits[name], name)
    )
    assert all(
        (row.split_count, row.total_splits) == (splits[row.feature], splits.total())
        for row in importances
    )
    assert splits["constant"] == 0 and sum(
        row.gain_share for row in importances
    ) == pytest.approx(1)


def test_estimated_delivery_days_is_among_most_important_features(spark, medium):
    importances = modelling.feature_importance(spark, medium, trees=10).collect()
    ranks = {row.feature: row.importance_rank for row in importances}
    assert sorted(ranks.values()) == list(range(1, len(ranks) + 1))
    assert ranks["estimated_delivery_days"] <= 10


def test_longer_delivery_estimates_lower_predicted_risk(spark, medium):
    summary = {
        row.feature: row
        for row in modelling.attribution_summary(spark, medium, trees=10).collect()
    }
    assert len(summary) == 20
    assert summary["estimated_delivery_days"].attribution_rank <= 10
    assert summary["estimated_delivery_days"].direction < 0


def test_attributions_sum_to_log_odds_on_edge_case_tables(spark, awkward):
    rows = modelling.row_attributions(spark, awkward, trees=3).collect()
    assert rows and all(
        abs(row.base_value + sum(row.attributions) - row.log_odds) < 1e-9
        for row in rows
    )


def test_cached_lookup_tables_do_not_change_attributions(spark, model, explained):
    leaves = explain.extract_leaves(spark, model)
    features = np.array([row.feature_values for row in explained])
    expected = np.array([row.attributions for row in explained])
    for explainer in (Explainer(leaves), Explainer(leaves, table_bytes=0)):
        for batch in (slice(0, 1), slice(None), slice(3, 5)):
            assert explainer.shapley_values(features[batch]) == pytest.approx(
                expected[batch], abs=1e-12
            )


def test_partition_count_for_large_input_is_multiple_of_core_count(
    spark, examples, model
):
    cores = spark.sparkContext.defaultParallelism
    attributions_df = explain.with_attributions(
        examples.test, model, row_count=(cores + 1) * 100_000
    )
    assert attributions_df.rdd.getNumPartitions() == 2 * cores
