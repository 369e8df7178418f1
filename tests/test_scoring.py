"""Tests for the CSV export, open-order scoring, and the end-to-end pipeline."""

from collections import defaultdict
from datetime import datetime
from statistics import fmean

import pytest

from latecast.models.boosting import FINAL_BOOSTING
from latecast.plans.end_to_end import run_all_stages, summarize_stages
from latecast.plans.processing import Processed
from latecast.queries import modelling, stages, tables_sql
from latecast.sources.tables import read_table, write_export, write_table
from tests.awkward_shop import EDGE_CASE_TEXTS
from tests.support import (
    LARGE_TABLE_CONF,
    assert_matches_sql,
    assert_same_rows,
    file_states,
    frame,
    simulate_interrupted_write,
    pairwise_auc,
    run_sql,
    settings,
)

TWO_TREE_BOOSTING = FINAL_BOOSTING.at_most(2)


def test_export_round_trips_edge_case_values(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        " ",
        '"',
        '""',
        '\\"',
        "\r",
        "a\r\nb",
        "#note",
        "null",
        "\t",
        "\ufeff",
        ",",
        "\\N",
    ]
    numbers = [None, 0.1 + 0.2, 1e-320, float("inf"), float("nan")]
    timestamps = [
        None,
        datetime(2021, 3, 14, 2, 30, 0, 1),
        datetime(1582, 10, 10),
        datetime(9999, 12, 31),
    ]
    rows = [
        (text, i, numbers[i % 5], timestamps[i % 4], text)
        for i, text in enumerate(texts)
    ]
    df = frame(
        spark,
        "first string, id int, number double, moment timestamp_ntz, last string",
        rows,
    )
    assert_same_rows(write_export(df, str(tmp_path / "export")), rows)


@pytest.mark.parametrize("write", [write_table, write_export])
def test_write_rejects_output_path_with_unrelated_files(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_committed_table_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    write_table(spark.range(2).selectExpr("id", "id AS part"), str(tmp_path), ["part"])
    assert_same_rows(write_table(spark.range(1), str(tmp_path)), [(0,)])
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_table(spark.range(3), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_export_preserves_all_processed_rows(spark, awkward):
    exported_df = modelling.score_and_export(spark, awkward, trees=2)
    assert_matches_sql(
        exported_df.drop("delay_probability"), awkward, tables_sql.PROCESSED_FEATURES
    )
    assert all(0 <= row.delay_probability <= 1 for row in exported_df.collect())


def test_open_item_features_use_statistics_from_delivered_items(spark, awkward):
    def fetch_records(sql: str) -> list[dict]:
        columns, rows = run_sql(awkward, sql)
        return [dict(zip(columns, row)) for row in rows]

    stats_sql = (
        "quantile_cont(seller_dispatch_window, 0.99), median(km_per_estimated_day)"
    )
    [(cap, median_speed)] = run_sql(
        awkward, f"SELECT {stats_sql} FROM ({tables_sql.CONSOLIDATED_WITH_DEADLINES})"
    )[1]
    processed = fetch_records(tables_sql.PROCESSED_FEATURES)
    seller_history = defaultdict(list)
    for row in processed:
        if row["seller_id"] is not None and row["order_purchase_timestamp"]:
            seller_history[row["seller_id"]].append(
                (row["order_purchase_timestamp"], row["is_late"])
            )

    expected = []
    for item in fetch_records(
        f"SELECT * FROM ({tables_sql.MASTER_BASE}) WHERE is_late IS NULL"
    ):
        purchase_ts, distance_km = (
            item["order_purchase_timestamp"],
            item["seller_customer_distance_km"],
        )
        estimated_days, dispatch_window = (
            (
                (item[deadline_col] - purchase_ts).days
                if purchase_ts and item[deadline_col]
                else None
            )
            for deadline_col in ("order_estimated_delivery_date", "shipping_limit_date")
        )
        prior_labels = [
            label
            for ts, label in seller_history[item["seller_id"]]
            if purchase_ts and ts < purchase_ts
        ]
        capped_window = (
            None if dispatch_window is None else float(min(dispatch_window, cap))
        )
        speed = (
            distance_km / estimated_days
            if estimated_days and distance_km is not None
            else median_speed
        )
        late_rate = fmean(prior_labels or [row["is_late"] for row in processed])
        expected.append(
            (
                item["order_id"],
                item["order_item_id"],
                estimated_days,
                capped_window,
                speed,
                late_rate,
            )
        )

    with settings(spark, LARGE_TABLE_CONF):
        scores = modelling.score_open_orders(spark, awkward, trees=2).collect()
    assert len(expected) > 20
    assert_same_rows((row[:6] for row in scores), expected)
    assert all(0 <= row.delay_probability <= 1 for row in scores)
    assert all(row.predicted_late == (row.delay_probability >= 0.5) for row in scores)


def test_end_to_end_run_preserves_row_counts_and_meets_auc_threshold(
    spark, medium, tmp_path
):
    summary_df = modelling.end_to_end_run(spark, medium, trees=10, output=str(tmp_path))
    summary = {row.stage: row for row in summary_df.collect()}
    counts_sql = (
        "count(*), count(DISTINCT order_id), count(DISTINCT seller_id), sum(is_late)"
    )
    sql_by_stage = {
        "consolidated": tables_sql.CONSOLIDATED_BASE,
        "processed": tables_sql.PROCESSED_FEATURES,
    }
    for stage, sql in sql_by_stage.items():
        assert [summary[stage][1:]] == run_sql(
            medium, f"SELECT {counts_sql}, NULL FROM ({sql})"
        )[1]
    assert summary["scored"][1:5] == summary["processed"][1:5]
    export_pdf = spark.read.csv(
        str(tmp_path / "scored"), header=True, inferSchema=True
    ).toPandas()
    assert (
        0.7
        < summary["scored"].auc
        == pytest.approx(pairwise_auc(export_pdf.is_late, export_pdf.delay_probability))
    )


def test_restart_reruns_only_the_incomplete_stage(spark, small, tmp_path):
    def run_pipeline() -> list:
        return summarize_stages(
            run_all_stages(spark, small, str(tmp_path), TWO_TREE_BOOSTING)
        ).collect()

    expected = run_pipeline()
    for interrupted_stage in ("scored", "processed"):
        simulate_interrupted_write(tmp_path / interrupted_stage)
        with pytest.raises(FileNotFoundError):
            read_table(spark, str(tmp_path / interrupted_stage))
        files_before = file_states(tmp_path / "consolidated")
        assert_same_rows(run_pipeline(), expected)
        assert file_states(tmp_path / "consolidated") == files_before

    files_before = file_states(tmp_path)
    assert_same_rows(run_pipeline(), expected)
    assert file_states(tmp_path) == files_before
    assert Processed.read(spark, str(tmp_path / "processed")).limits.dispatch_cap > 0
