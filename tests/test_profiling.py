"""Tests that approximate statistics stay within their error bounds and that profiling works on any table."""

from bisect import bisect_left, bisect_right

import pytest

from latecast.operators import profiling
from latecast.plans.exploration import OUTPUTS, run_exploration
from latecast.queries import profiles, tables_sql
from latecast.sources.tables import read_table
from tests.support import assert_same_rows, run_sql


@pytest.fixture(params=["medium", "awkward", "empty"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def get_non_null_values(folder: str, sql: str) -> dict[str, list]:
    columns, rows = run_sql(folder, sql)
    return {
        name: sorted(row[i] for row in rows if row[i] is not None)
        for i, name in enumerate(columns)
    }


def test_approx_quantiles_are_within_rank_tolerance(spark, folder):
    values_by_column = get_non_null_values(
        folder, tables_sql.CONSOLIDATED_WITH_DEADLINES
    )
    estimates = profiles.approx_feature_quantiles(spark, folder).collect()
    assert len(estimates) == (20 if values_by_column["order_id"] else 0)
    for feature, percent, value_count, estimate in estimates:
        values = values_by_column[feature]
        min_rank = bisect_left(values, estimate - 1e-6) + 1
        max_rank = bisect_right(values, estimate + 1e-6)
        tolerance = 0.001 * len(values) + 1
        assert value_count == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= len(values) * percent / 100 <= max_rank + tolerance
        )


def test_approx_cardinality_is_within_tolerance(spark, folder):
    values_by_column = get_non_null_values(folder, tables_sql.MASTER_BASE)
    estimates = profiles.approx_cardinality(spark, folder).collect()
    assert len(estimates) == 13
    for name, value_count, estimate in estimates:
        assert value_count == len(values_by_column[name])
        assert estimate == pytest.approx(len(set(values_by_column[name])), rel=0.02)


def test_profiles_handle_special_characters_in_column_names(spark):
    df = spark.range(3).selectExpr(
        "id AS `it's a.b`", "nullif(string(id), '0') AS `back\\ ``tick`"
    )
    numeric_col, text_col = df.columns
    assert_same_rows(
        profiling.null_profile(df).select("column_name", "null_count"),
        [(numeric_col, 0), (text_col, 1)],
    )
    assert_same_rows(
        profiling.describe_numeric(df).select("column_name", "median"),
        [(numeric_col, 1.0)],
    )
    assert_same_rows(
        profiling.describe_text_and_time(df).select("column_name", "top_value"),
        [(text_col, "1")],
    )
    assert_same_rows(
        profiling.approximate_cardinality(df, df.columns),
        [(numeric_col, 3, 3), (text_col, 2, 2)],
    )


def test_exploration_overwrites_previous_output(spark, consolidated, tmp_path):
    run_exploration(consolidated, str(tmp_path))
    assert len(list((tmp_path / "late_rates").glob("report=*"))) == 11
    late_df = consolidated.filter("is_late = 1")
    run_exploration(late_df, str(tmp_path))
    output_dfs = {name: read_table(spark, str(tmp_path / name)) for name in OUTPUTS}
    assert {row.late_rate for row in output_dfs["late_rates"].collect()} == {1.0}
    assert_same_rows(output_dfs["class_balance"], [("late", late_df.count(), 1.0, 1.0)])
