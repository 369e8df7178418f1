"""Tests for splits, folds, encodings and imputation against plain Python calculations on the collected rows."""

from collections import Counter, defaultdict
from statistics import fmean, median

import pytest

from latecast.models.examples import FINAL_INDICATORS, FINAL_NUMERIC, TARGET_ENCODED
from latecast.operators.encoding import NullImputer, OneHotEncoding, OrdinalEncoding
from latecast.operators.splits import StratifiedSplit
from latecast.queries import preparation, tables_sql
from tests.support import LARGE_TABLE_CONF, assert_same_rows, frame, run_sql, settings


@pytest.fixture(scope="module", params=["medium", "awkward"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def matrix(spark, folder) -> dict[tuple, dict]:
    """Map each item key to its processed row from the reference SQL, with its feature matrix row under ``encoded``."""
    columns, rows = run_sql(folder, tables_sql.PROCESSED_FEATURES)
    encoded = {row[:2]: row for row in preparation.model_input(spark, folder).collect()}
    assert len(encoded) == len(rows)
    return {
        row[:2]: {**dict(zip(columns, row)), "encoded": encoded[row[:2]]}
        for row in rows
    }


def get_train_values(matrix: dict[tuple, dict], column: str) -> list:
    return [row[column] for row in matrix.values() if row["encoded"].split == "train"]


def assert_stratified(rows) -> None:
    for label in {row.is_late for row in rows}:
        fold_sizes = Counter(row.fold for row in rows if row.is_late == label)
        assert fold_sizes[None] == round(fold_sizes.total() / 5)
        assert set(fold_sizes) <= {None, *range(5)}
        assert (
            max(fold_sizes[fold] for fold in range(5))
            - min(fold_sizes[fold] for fold in range(5))
            <= 1
        )
    assert all((row.split == "test") == (row.fold is None) for row in rows)


def test_split_and_folds_are_exactly_stratified(spark, folder):
    rows = preparation.stratified_folds(spark, folder).collect()
    delivered = run_sql(
        folder,
        f"SELECT order_id, order_item_id, is_late FROM ({tables_sql.DELIVERED_ITEMS})",
    )[1]
    assert_same_rows((row[:3] for row in rows), delivered)
    assert_stratified(rows)
    assert_same_rows(
        preparation.stratified_split(spark, folder), (row[:4] for row in rows)
    )


@pytest.mark.parametrize("late, on_time", [(0, 0), (0, 9), (1, 2), (3, 8)])
def test_split_stratifies_tiny_classes(spark, late, on_time):
    rows = [("o", i, label) for i, label in enumerate([1] * late + [0] * on_time)]
    items_df = frame(spark, "order_id string, order_item_id bigint, is_late int", rows)
    assert_stratified(StratifiedSplit.fit(items_df).assign(items_df).collect())


def test_split_depends_on_seed_but_not_on_partitioning_or_row_order(spark):
    items_df = spark.range(20_000).selectExpr(
        "string(id DIV 3) AS order_id", "id AS order_item_id", "0 AS is_late"
    )
    split = StratifiedSplit.fit(items_df)
    assert StratifiedSplit.fit(items_df.repartition(3, "order_id")) == split
    test_ids = {
        row.order_item_id
        for row in split.assign(items_df).filter("split = 'test'").collect()
    }
    assert all(
        0.12 < count / 1000 < 0.28
        for count in Counter(item_id // 1000 for item_id in test_ids).values()
    )
    reseeded_rows = (
        StratifiedSplit.fit(items_df, seed=1)
        .assign(items_df)
        .filter("split = 'test'")
        .collect()
    )
    assert 0.15 < fmean(row.order_item_id in test_ids for row in reseeded_rows) < 0.25


def test_target_encoding_uses_only_out_of_fold_labels(spark, folder):
    with settings(spark, LARGE_TABLE_CONF):
        rows = preparation.target_encode_out_of_fold(spark, folder).collect()
    passthrough_cols = ["order_id", "order_item_id", "is_late", *TARGET_ENCODED]
    expected = run_sql(
        folder,
        f"SELECT {', '.join(passthrough_cols)} FROM ({tables_sql.CONSOLIDATED_BASE})",
    )[1]
    assert_same_rows(
        ([row[name] for name in passthrough_cols] for row in rows), expected
    )
    fold_sizes = Counter(row.fold for row in rows)
    assert all(
        abs(fold_sizes[fold] - len(rows) / 5) <= 2 * len(rows) ** 0.5
        for fold in range(5)
    )

    global_mean = fmean(row.is_late for row in rows)
    for column in TARGET_ENCODED:
        out_of_fold_labels = defaultdict(list)
        for row in rows:
            for fold in set(range(5)) - {row.fold} if row[column] is not None else ():
                out_of_fold_labels[row[column], fold].append(row.is_late)
        rates = {key: fmean(labels) for key, labels in out_of_fold_labels.items()}
        assert [row[f"{column}_te"] for row in rows] == [
            rates.get((row[column], row.fold), global_mean) for row in rows
        ]


def test_feature_matrix_one_hot_encodes_train_levels(matrix):
    features = [
        (column, level)
        for column in FINAL_INDICATORS
        for level in sorted(
            set(get_train_values(matrix, column)),
            key=lambda level: (level is None, level),
        )
    ]
    for row in matrix.values():
        active_features = [
            (column, row[column])
            for column in FINAL_INDICATORS
            if (column, row[column]) in features
        ]
        encoded = row["encoded"]
        assert encoded.hot_positions == [
            14 + features.index(feature) for feature in active_features
        ]
        assert encoded.hot_names == [
            f"{column}_{'nan' if level is None else level}"
            for column, level in active_features
        ]
        assert encoded.feature_count == 14 + len(features)
        assert_same_rows(
            [[encoded[name] for name in FINAL_NUMERIC]],
            [[row[name] for name in FINAL_NUMERIC]],
        )
    for label in (0, 1):
        splits = [
            row["encoded"].split for row in matrix.values() if row["is_late"] == label
        ]
        assert splits.count("test") == round(len(splits) / 5)


def test_nulls_are_imputed_with_train_medians(spark, folder, matrix, tmp_path):
    columns = preparation.NULLABLE_FEATURES
    medians = {
        name: median(
            value for value in get_train_values(matrix, name) if value is not None
        )
        for name in columns
    }
    expected = [
        (
            *key,
            row["is_late"],
            row["encoded"].split,
            sum(row[name] is None for name in columns),
        )
        + tuple(
            float(medians[name] if row[name] is None else row[name]) for name in columns
        )
        for key, row in matrix.items()
    ]
    assert_same_rows(preparation.median_impute(spark, folder, str(tmp_path)), expected)
    assert NullImputer.load(
        spark, str(tmp_path / "medians.json")
    ).values == pytest.approx(medians)


def test_train_profiles_count_only_train_rows(spark, folder, matrix):
    null_counts_df = preparation.train_null_profile(spark, folder).select(
        "column_name", "null_count"
    )
    features = FINAL_NUMERIC + FINAL_INDICATORS
    assert_same_rows(
        null_counts_df,
        ((name, get_train_values(matrix, name).count(None)) for name in features),
    )
    level_counts_df = preparation.train_level_counts(spark, folder).select(
        "column_name", "distinct_count"
    )
    assert_same_rows(
        level_counts_df,
        (
            (name, len(set(get_train_values(matrix, name)) - {None}))
            for name in FINAL_INDICATORS
        ),
    )


def test_saved_ordinal_encoding_maps_unseen_levels_to_minus_one(spark, tmp_path):
    OrdinalEncoding.fit(
        frame(spark, "city string", [("b",), ("a",), ("b",), (None,)]),
        ["city"],
        str(tmp_path / "codes"),
    )
    test_df = frame(spark, "city string", [("b",), ("B",), (None,)])
    encoded_df = OrdinalEncoding.load(spark, str(tmp_path / "codes")).apply(
        test_df, ["city"]
    )
    assert_same_rows(encoded_df, [("b", 1), ("B", -1), (None, None)])


def test_saved_one_hot_encoding_ignores_unseen_levels(spark, tmp_path):
    train_df = frame(spark, "state string", [("nan",), ("a",), (None,)])
    OneHotEncoding.fit(train_df, ["state"], null_is_level=True).save(
        spark, str(tmp_path / "levels.json")
    )
    test_df = frame(spark, "state string", [("nan",), ("new",), (None,)])
    encoded_df = (
        OneHotEncoding.load(spark, str(tmp_path / "levels.json"))
        .with_hot_features(test_df)
        .drop("hot_names")
    )
    assert_same_rows(encoded_df, [("nan", [1]), ("new", []), (None, [2])])


def test_one_hot_encoding_raises_instead_of_truncating_levels(spark):
    with pytest.raises(ValueError, match="over 9 levels"):
        OneHotEncoding.fit(
            spark.range(10).selectExpr("string(id) AS city"),
            ["city"],
            null_is_level=False,
            limit=9,
        )


def test_imputer_leaves_all_null_column_unchanged(spark):
    df = frame(spark, "a double, b int", [(None, 1), (None, None)])
    assert_same_rows(
        NullImputer.medians(df, ["a", "b"]).apply(df), [(None, 1.0, 1), (None, 1.0, 2)]
    )


@pytest.mark.parametrize(
    "query",
    [
        preparation.stratified_folds,
        preparation.target_encode_out_of_fold,
        preparation.model_input,
        preparation.median_impute,
    ],
)
def test_empty_tables_return_no_rows(spark, empty, query):
    assert query(spark, empty).collect() == []
