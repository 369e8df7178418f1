"""Tests for the classifiers (against exact solutions and holdout metrics) and hyperparameter tuning."""

import inspect
import math
from dataclasses import replace
from statistics import fmean

import numpy as np
import pytest

from latecast.models import tuning
from latecast.models.assessment import evaluate_models
from latecast.models.boosting import FINAL_BOOSTING, BoostedTrees
from latecast.models.classifiers import LogisticModel
from latecast.models.examples import (
    MAX_FIT_ROWS_KEY,
    ModelDataset,
    build_exploratory_dataset,
    build_final_dataset,
)
from latecast.operators.splits import TEST_FRACTION, split_random_value
from latecast.queries import leakage, modelling, preparation
from latecast.queries.catalog import all_queries
from tests.support import assert_same_rows, pairwise_auc, settings

FAST_SEARCH_OPTIONS = {"trees": 10, "trials": 3}


@pytest.fixture(scope="module")
def examples(processed) -> ModelDataset:
    return build_final_dataset(processed.rows)


@pytest.fixture(scope="module")
def trials(spark, medium) -> list:
    return modelling.tune_cross_validated(
        spark, medium, **FAST_SEARCH_OPTIONS
    ).collect()


def compute_holdout_auc(predictions) -> float:
    test_rows = [row for row in predictions if row.split == "test"]
    return pairwise_auc(
        [row.is_late for row in test_rows], [row.delay_probability for row in test_rows]
    )


def assert_thresholded(predictions, threshold: float) -> None:
    assert all(0 <= row.delay_probability <= 1 for row in predictions)
    assert all(
        row.predicted_late == (row.delay_probability >= threshold)
        for row in predictions
    )


def assert_metrics_consistent(row) -> None:
    assert (row.tp + row.fp + row.fn + row.tn, row.tp + row.fn) == (
        row.test_rows,
        row.test_late,
    )
    assert row.late_f1 == pytest.approx(2 * row.tp / (2 * row.tp + row.fp + row.fn))


def test_final_features_exclude_post_delivery_columns(examples, consolidated):
    excluded = {
        "is_late",
        "delay_days",
        "order_delivered_customer_date",
        "order_id",
        "order_item_id",
        "seller_id",
    }
    assert not {*excluded, "review_score"} & set(examples.space.names)
    exploratory_features = build_exploratory_dataset(consolidated).space.names
    assert "review_score" in exploratory_features and not excluded & set(
        exploratory_features
    )


def test_dummy_baseline_samples_from_train_prior(spark, medium):
    rows = modelling.dummy_baseline(spark, medium).collect()
    prior = fmean(row.is_late for row in rows if row.split == "train")
    assert {row.prior for row in rows} == {prior}
    assert abs(fmean(row.predicted_late for row in rows) - prior) < 5 * math.sqrt(
        prior * (1 - prior) / len(rows)
    )
    assert all(row.delay_probability == row.predicted_late for row in rows)
    assert 0.44 < compute_holdout_auc(rows) < 0.56


def test_logistic_regression_matches_newtons_method(spark, medium, examples, job_log):
    rows = sorted(modelling.train_logistic(spark, medium).collect())
    assert_thresholded(rows, 0.5)
    assert compute_holdout_auc(rows) > 0.68
    assert "logistic at 0.5000, on_time: precision" in job_log.text

    pdf = examples.rows.orderBy("order_id", "order_item_id").toPandas()
    is_train = (pdf.split == "train").to_numpy()
    numeric = pdf[list(examples.space.numeric)].astype(float)
    indicators = [
        pdf[column].isna() if level is None else pdf[column] == level
        for column, levels in examples.space.indicators.levels.items()
        for level in levels
    ]
    x = np.column_stack(
        [np.ones(len(pdf)), numeric.fillna(numeric[is_train].median()), *indicators]
    )[is_train]
    y = pdf.is_late.to_numpy()[is_train]
    weights = len(y) / (2 * np.bincount(y)[y])
    penalty = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    beta = np.zeros(x.shape[1])
    for _ in range(25):
        expected = 1 / (1 + np.exp(-x @ beta))
        hessian = (x.T * weights * expected * (1 - expected)) @ x + penalty
        beta -= np.linalg.solve(
            hessian, x.T @ (weights * (expected - y)) + penalty @ beta
        )

    def weighted_log_loss(probabilities: np.ndarray) -> float:
        return -weights @ np.log(np.where(y == 1, probabilities, 1 - probabilities))

    actual = np.array([row.delay_probability for row in rows])[is_train]
    assert weighted_log_loss(actual) == pytest.approx(
        weighted_log_loss(expected), rel=0.002
    )
    assert np.average(actual, weights=weights) == pytest.approx(0.5, abs=0.002)
    assert np.abs(actual - expected).mean() < 0.005


def test_boosted_trees_predict_held_out_delays(spark, medium):
    rows = modelling.train_boosted_trees(spark, medium, trees=10).collect()
    assert_thresholded(rows, 0.5)
    assert compute_holdout_auc(rows) > 0.7
    assert (
        fmean(row.predicted_late for row in rows if row.split == "test" and row.is_late)
        > 0.4
    )
    assert {row.trees for row in rows} == {10}


def test_cost_weighted_trees_are_biased_towards_late_class(spark, medium):
    rows = modelling.train_cost_weighted_trees(spark, medium, trees=10).collect()
    assert_thresholded(rows, 0.65)
    assert compute_holdout_auc(rows) > 0.65
    assert fmean(row.delay_probability for row in rows) > fmean(
        row.is_late for row in rows
    )
    assert_same_rows(
        (row[:4] for row in rows), preparation.stratified_split(spark, medium)
    )


def test_model_ignores_partitioning_and_test_rows_and_round_trips(
    spark, examples, tmp_path
):
    def get_scores(model: BoostedTrees):
        return model.score(examples.rows).select(
            "order_id", "order_item_id", "delay_probability"
        )

    two_tree_params = FINAL_BOOSTING.at_most(2)
    model = BoostedTrees.fit(examples.training_set(), two_tree_params)
    repartitioned = replace(examples, rows=examples.train.repartition(5, "seller_id"))
    assert_same_rows(
        get_scores(BoostedTrees.fit(repartitioned.training_set(), two_tree_params)),
        get_scores(model),
    )

    model.save(spark, str(tmp_path))
    loaded = BoostedTrees.load(spark, str(tmp_path))
    assert loaded.settings == two_tree_params
    assert_same_rows(get_scores(loaded), get_scores(model))

    metrics = evaluate_models(examples.test, {"final": model}).first()
    assert metrics.auc == pytest.approx(
        compute_holdout_auc(model.score(examples.rows).collect())
    )


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_dataset_has_perfect_accuracy_and_null_auc(processed, label):
    dataset = build_final_dataset(processed.rows.where(f"is_late = {label}"))
    models = {
        "linear": LogisticModel.fit(dataset),
        "trees": BoostedTrees.fit(dataset.training_set(), FINAL_BOOSTING.at_most(2)),
    }
    assert [
        (row.accuracy, row.auc)
        for row in evaluate_models(dataset.test, models).collect()
    ] == [(1.0, None)] * 2


def test_training_without_delivered_items_logs_warning(spark, empty, job_log):
    assert modelling.train_boosted_trees(spark, empty, trees=2).collect() == []
    assert any(
        record.levelname == "WARNING" and "no delivered items" in record.message
        for record in job_log.records
    )
    metrics = modelling.final_training(spark, empty, trees=2).collect()
    assert [
        (row.test_rows, row.late_f1, row.threshold, row.auc) for row in metrics
    ] == [(0, 0.0, 0.5, None)] * 6


def test_exploratory_candidates_beat_baseline(spark, medium, trials):
    metrics = {
        row.model_name: row
        for row in modelling.exploratory_training(
            spark, medium, **FAST_SEARCH_OPTIONS
        ).collect()
    }
    thresholds = {name: row.threshold for name, row in metrics.items()}
    assert thresholds == {
        "dummy": 0.5,
        "boosted": 0.5,
        "tuned": 0.5,
        "cost_weighted": 0.65,
    }
    dummy = metrics.pop("dummy")
    assert 0.44 < dummy.auc < 0.56 and dummy.trees is None
    for row in metrics.values():
        assert_metrics_consistent(row)
        assert row.auc > 0.75
    [best] = (trial for trial in trials if trial.is_best)
    assert (metrics["tuned"].trees, metrics["tuned"].auc) == (
        best.trees,
        pytest.approx(best.test_auc),
    )
    assert metrics["boosted"].trees == metrics["cost_weighted"].trees == 10


def test_final_candidates_beat_baseline(spark, medium):
    metrics = {
        row.model_name: row
        for row in modelling.final_training(spark, medium, trees=10).collect()
    }
    assert 0.44 < metrics.pop("dummy").auc < 0.56
    assert set(metrics) == {
        "logistic",
        "boosted",
        "boosted_depth6",
        "final",
        "final_best_f1",
    }
    for row in metrics.values():
        assert_metrics_consistent(row)
        assert row.auc > 0.7
    assert metrics["final_best_f1"].auc == metrics["final"].auc
    assert metrics["final_best_f1"].late_f1 >= metrics["final"].late_f1


def test_nulls_and_unusual_levels_do_not_drop_rows(spark, awkward):
    test_count = preparation.model_input(spark, awkward).where("split = 'test'").count()
    metrics = modelling.final_training(spark, awkward, trees=2).collect()
    assert [row.test_rows for row in metrics] == [test_count] * 6
    assert all(0 <= row.auc <= 1 for row in metrics)


@pytest.mark.parametrize(
    "space", [tuning.WIDE_SEARCH_SPACE, tuning.NARROW_SEARCH_SPACE]
)
def test_search_space_sampling_is_stratified_and_deterministic(space):
    trials = space.draw(25)
    assert trials == space.draw(25) != space.draw(25, seed=1)
    for name, (low, high) in vars(space).items():
        assert all(low <= getattr(trial, name) <= high for trial in trials)
    low, high = space.learning_rate
    assert sorted(
        int(25 * math.log(trial.learning_rate / low, high / low)) for trial in trials
    ) == list(range(25))


def test_capped_search_space_still_varies_tree_count():
    assert sorted(
        trial.trees for trial in tuning.WIDE_SEARCH_SPACE.at_most(10).draw(9)
    ) == list(range(2, 11))
    assert (
        tuning.WIDE_SEARCH_SPACE.at_most(None)
        == tuning.WIDE_SEARCH_SPACE.at_most(5000)
        == tuning.WIDE_SEARCH_SPACE
    )


def test_cross_validation_refits_best_trial(trials):
    assert [trial.trial for trial in trials] == [0, 1, 2]
    assert all(
        len(set(trial.fold_aucs)) == 5 and trial.mean_auc == fmean(trial.fold_aucs)
        for trial in trials
    )
    best = max(trials, key=lambda trial: trial.mean_auc)
    assert all(
        trial.is_best == (trial.test_auc is not None) == (trial is best)
        for trial in trials
    )
    assert best.test_auc > 0.75


def test_cross_validation_handles_single_row(processed):
    first = processed.rows.first()
    single_row_df = processed.rows.where(
        f"order_id = '{first.order_id}' AND order_item_id = {first.order_item_id}"
    )
    search = tuning.search_cross_validated(
        build_final_dataset(single_row_df).training_set(),
        tuning.WIDE_SEARCH_SPACE.at_most(1).draw(1),
    )
    assert search.trials[0].aucs == [None] * 5


def test_holdout_search_saves_best_model(spark, medium, examples, tmp_path):
    trials = modelling.tune_holdout(
        spark, medium, **FAST_SEARCH_OPTIONS, output=str(tmp_path)
    ).collect()
    best = max(trials, key=lambda trial: trial.holdout_auc)
    assert [trial.is_best for trial in trials] == [trial is best for trial in trials]
    assert (best.train_rows, best.holdout_rows) == (
        examples.train.count(),
        examples.test.count(),
    )
    best_model = BoostedTrees.load(spark, str(tmp_path / "model"))
    assert best_model.settings.learning_rate == best.learning_rate
    assert (best_model.ensemble.getMaxDepth(), best.leaves) == (best.max_depth, None)
    assert best_model.ensemble.getMinInfoGain() == best_model.settings.min_gain > 0
    assert (
        0.7
        < best.holdout_auc
        == pytest.approx(compute_holdout_auc(best_model.score(examples.rows).collect()))
    )


def test_ablation_shows_target_leakage_from_review_features(spark, medium, job_log):
    metrics = {
        row.variant: row
        for row in leakage.feature_ablation(spark, medium, trees=10).collect()
    }
    dropped_counts = {variant: row.dropped_features for variant, row in metrics.items()}
    assert dropped_counts == {
        "full": 0,
        "no_text": 50,
        "no_review_score": 1,
        "no_reviews": 52,
    }
    for row in metrics.values():
        assert_metrics_consistent(row)
        assert row.auc_change == row.auc - metrics["full"].auc
    assert metrics["full"].auc > max(0.75, metrics["no_reviews"].auc)
    assert "'svd_49'" in job_log.text


def test_feature_importance_covers_every_text_component(spark, medium):
    importances = leakage.text_component_importance(spark, medium, trees=3).collect()
    assert {row.feature for row in importances} == {
        f"svd_{index}" for index in range(50)
    }
    assert 0 < sum(row.split_count for row in importances) < importances[0].total_splits
    assert all((row.split_count == 0) == (row.gain_share == 0) for row in importances)


def test_review_score_is_top_attribution_unless_dropped(spark, medium):
    summary = leakage.review_score_attributions(spark, medium, trees=3).collect()
    ranks = {(row.variant, row.feature): row.attribution_rank for row in summary}
    assert len(ranks) == 40 and ranks["full", "review_score"] <= 2
    assert ("no_review_score", "review_score") not in ranks


def test_final_model_is_predictive_without_leakage(spark, medium, consolidated):
    metrics = leakage.leak_free_training(spark, medium, trees=10).collect()
    assert {row.model_name for row in metrics} == {"purchase_order", "point_in_time"}
    assert metrics[0].auc != metrics[1].auc
    test_count = consolidated.where(
        split_random_value(["order_id"]) < TEST_FRACTION
    ).count()
    for row in metrics:
        assert_metrics_consistent(row)
        assert row.auc > 0.7 and row.threshold != 0.5 and row.test_rows == test_count


def test_queries_default_to_full_tree_and_trial_counts(spark, small, monkeypatch):
    query_params = {
        name: inspect.signature(query).parameters
        for name, query in all_queries().items()
    }
    assert {
        params["trees"].default for params in query_params.values() if "trees" in params
    } == {None}
    assert (
        query_params["tune_cross_validated"]["trials"].default,
        query_params["tune_holdout"]["trials"].default,
    ) == (25, 50)

    def fake_fit(training_set, params):
        raise InterruptedError(params.trees)

    monkeypatch.setattr(BoostedTrees, "fit", fake_fit)
    for query, trees in (
        (modelling.train_boosted_trees, 300),
        (modelling.score_and_export, 900),
    ):
        with pytest.raises(InterruptedError, match=f"^{trees}$"):
            query(spark, small)


def test_downsampled_training_set_is_stratified_and_ignores_partitioning(examples):
    training_set = examples.training_set(max_rows=1000)
    class_counts = dict(training_set.vectors.groupBy("is_late").count().collect())
    assert (
        class_counts == training_set.class_sizes
        and 998 <= sum(class_counts.values()) <= 1000
    )
    assert class_counts[1] / 1000 == pytest.approx(
        examples.split.train_sizes[1] / examples.train_rows, abs=0.001
    )
    repartitioned = replace(examples, rows=examples.rows.repartition(5, "seller_id"))
    assert (
        repartitioned.training_set(max_rows=1000).vectors.collect()
        == training_set.vectors.collect()
    )


def test_downsampled_fit_still_scores_every_row(spark, medium, examples, job_log):
    with settings(spark, {MAX_FIT_ROWS_KEY: "1000"}):
        rows = modelling.train_boosted_trees(spark, medium, trees=2).collect()
    assert len(rows) == examples.train_rows + examples.test_rows
    assert f"of {examples.train_rows} train rows" in job_log.text
    assert_thresholded(rows, 0.5)


def test_model_report_metrics_are_consistent_with_curves(spark, small):
    report = (
        modelling.fitted_model_report(spark, small, trees=2, trials=1)
        .toPandas()
        .sort_values("point_idx")
    )
    assert set(report.model_name) == {
        "tuned",
        "cost_weighted",
        "majority_weighted",
        "boosted",
        "final",
    }
    for _, rows in report.groupby("model_name"):
        sections = dict(iter(rows.groupby("section")))
        for points in sections.values():
            assert (
                list(points.point_idx) == list(range(len(points)))
                and points.threshold.is_monotonic_increasing
            )
        curve = sections["curve"]
        late, on_time = (
            curve.threshold.repeat(-np.diff(curve[column], append=0).astype(int))
            for column in ("tp", "fp")
        )
        auc = pairwise_auc([1] * len(late) + [0] * len(on_time), [*late, *on_time])
        assert list(rows.auc.unique()) == [pytest.approx(auc)]
        assert list(sections["sweep"].threshold) == [0.3, 0.5, 0.65, 0.7915]
        for point in rows.dropna(subset="tp").itertuples():
            expected_tp_fp = (late >= point.threshold).sum(), (
                on_time >= point.threshold
            ).sum()
            assert (point.tp, point.fp) == expected_tp_fp
            assert (point.tp + point.fn, point.fp + point.tn) == (
                len(late),
                len(on_time),
            )
        assert list(sections["best_f1"].late_f1) == [pytest.approx(curve.late_f1.max())]
        for name, scores in (("histogram_late", late), ("histogram_on_time", on_time)):
            assert (len(sections[name]), sections[name].row_count.sum()) == (
                50,
                len(scores),
            )


@pytest.mark.parametrize(
    "query", [modelling.fitted_model_report, modelling.tune_and_release_forecaster]
)
def test_report_and_release_return_no_rows_for_empty_input(spark, empty, query):
    assert query(spark, empty, trees=1, trials=1).collect() == []
