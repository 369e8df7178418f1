"""Tests for file ingestion and the consolidated table ETL: idempotency, failure recovery and job logging."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from latecast.plans.etl import run_etl, write_consolidated
from latecast.plans.ingest import Staging
from latecast.queries import ingestion, profiles, tables_sql
from latecast.queries.tables import consolidated_base, master_base
from latecast.sources.schemas import DATASET_SCHEMAS
from latecast.sources.shop import Shop
from tests.plain_csv import read_files
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    file_states,
    simulate_interrupted_write,
    read_rows,
    write_tables,
)


@pytest.mark.parametrize("tables", ["medium", "empty"])
def test_summary_describes_every_loaded_column(spark, request, tables):
    folder = request.getfixturevalue(tables)
    accepted, rejected = read_files(read_rows(folder, "source_files"))
    expected = []
    for dataset, rows in accepted.items():
        rejected_count = sum(record[2] == dataset for record in rejected)
        for name in DATASET_SCHEMAS[dataset]:
            values = [row[name] for row in rows]
            expected.append(
                (
                    dataset,
                    name,
                    len(rows),
                    rejected_count,
                    values.count(None),
                    len(set(values) - {None}),
                )
            )
    assert_same_rows(ingestion.ingest_source_files(spark, folder), expected)


def test_rerun_loads_only_incomplete_datasets(spark, medium, tmp_path):
    staging = Staging(spark, str(tmp_path))
    assert staging.ingest(medium) == list(DATASET_SCHEMAS)
    summary = staging.column_summary().collect()
    initial_states = file_states(tmp_path)

    assert staging.ingest(medium) == []
    assert file_states(tmp_path) == initial_states

    simulate_interrupted_write(tmp_path / "order_items.parquet")
    assert staging.ingest(medium) == ["order_items"]
    customer_file_states = file_states(tmp_path / "customers.parquet")
    assert (
        customer_file_states and customer_file_states.items() <= initial_states.items()
    )
    assert_same_rows(staging.column_summary(), summary)


def test_etl_builds_consolidated_table_from_accepted_records(spark, medium, tmp_path):
    accepted, _ = read_files(read_rows(medium, "source_files"))
    sequenced = {
        name: [{**row, "src_seq": i} for i, row in enumerate(rows)]
        for name, rows in accepted.items()
    }
    typed_dir = write_tables(tmp_path / "typed", **sequenced)
    for _ in range(2):
        consolidated_df = ingestion.etl_files_to_consolidated(
            spark, medium, str(tmp_path / "out")
        )
        assert not consolidated_df.isEmpty()
        assert_matches_sql(consolidated_df, typed_dir, tables_sql.CONSOLIDATED_BASE)


def test_conflicting_rows_fan_out_items_and_missing_columns_only_warn(
    spark, tmp_path, job_log
):
    files = {
        "orders": "order_id,customer_id,order_delivered_customer_date\no,c,2021-01-01 00:00:00\n,c,2021-01-01 00:00:00",
        "order_items": "order_id,order_item_id,seller_id\no,1,moved\no,2,repeated\n,3,moved",
        "customers": "customer_id\nc",
        "sellers": "seller_id,seller_zip_code_prefix\nmoved,1\nmoved,2\nrepeated,01\nrepeated,1",
    }
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / f"{name}.csv").write_text(content)
    consolidated_df = run_etl(
        spark, str(tmp_path / "in"), str(tmp_path / "consolidated")
    )
    assert_same_rows(
        consolidated_df.select("order_item_id", "is_late"), [(1, 0), (1, 0), (2, 0)]
    )
    assert (
        "loaded as null: order_items: freight_value,price,product_id,shipping_limit_date"
        in job_log.text
    )
    assert "loaded as null: sellers" not in job_log.text


def test_logged_row_counts_match_audit(spark, medium, tmp_path, job_log):
    write_consolidated(Shop.from_folder(spark, medium), str(tmp_path / "consolidated"))
    audit = dict(profiles.row_count_audit(spark, medium).collect())
    for source in DATASET_SCHEMAS:
        assert f" {source} {audit[source]}," in job_log.text
    assert f"items_join_orders {audit['join_customer_geo']}," in job_log.text
    assert (
        f"Removed {audit['unlabelled']} items without a label; {audit['labelled']} remain"
        in job_log.text
    )


def test_missing_source_column_is_logged_without_failing(
    spark, small, tmp_path, job_log
):
    tables_dir = write_tables(
        tmp_path, **{name: read_rows(small, name) for name in DATASET_SCHEMAS}
    )
    expected_count = master_base(spark, tables_dir).count()
    assert "absent" not in job_log.text

    drop_column(tmp_path / "shop_orders.parquet", "order_estimated_delivery_date")
    assert master_base(spark, tables_dir).count() == expected_count
    assert (
        "absent from shop_orders and are read as null: order_estimated_delivery_date"
        in job_log.text
    )


def test_source_without_sequence_column_raises(spark, tmp_path):
    tables_dir = write_tables(tmp_path)
    drop_column(tmp_path / "order_reviews.parquet", "src_seq")
    with pytest.raises(ValueError, match="no file order"):
        master_base(spark, tables_dir)


def test_staged_tables_return_same_rows_without_quarantine_directory(
    spark, medium, tmp_path
):
    Staging(spark, str(tmp_path / "staging")).ingest(medium)
    shutil.copytree(
        tmp_path / "staging",
        tmp_path / "copy",
        ignore=shutil.ignore_patterns("quarantine"),
    )
    copied_df = consolidated_base(spark, str(tmp_path / "copy"))
    assert not copied_df.filter(
        "review_score IS NOT NULL AND seller_geo_state IS NOT NULL"
    ).isEmpty()
    assert_same_rows(copied_df, consolidated_base(spark, str(tmp_path / "staging")))


def drop_column(path: Path, column: str) -> None:
    pq.write_table(pq.read_table(path).drop_columns(column), path)
