"""Tests for keyed table upserts and incremental merges into the stored consolidated table."""

import random
from datetime import timedelta

from pyspark.sql import functions as F

from latecast.functions.delivery import DELIVERY_TIME_COL
from latecast.plans.refresh import ConsolidatedStore
from latecast.queries.tables_sql import CONSOLIDATED_BASE
from latecast.sources.keyed_table import KeyedTable
from latecast.sources.shop import Shop
from tests.support import (
    assert_same_rows,
    file_states,
    frame,
    simulate_interrupted_write,
    read_rows,
    run_sql,
    write_tables,
)

COLUMNS = {"key": "int", "total": "bigint"}
SCHEMA = "key int, total bigint"


def test_versioned_reads_match_reference_dict_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], COLUMNS, snapshot_every=3)
    rng = random.Random(0)
    states = [{}]
    for version in range(7):
        increments = {
            key: rng.randrange(9) for key in rng.sample(range(6), rng.randrange(4))
        }
        states.append(
            states[-1]
            | {key: states[-1].get(key, 0) + total for key, total in increments.items()}
        )
        table.accumulate(
            frame(spark, SCHEMA, increments.items()),
            lambda df: df.groupBy("key").agg(F.sum("total").alias("total")),
            version,
        )
    assert len(list(tmp_path.glob("*-snapshot"))) == 3
    for version, state in enumerate(states):
        assert_same_rows(table.read(before=version), state.items())


def test_small_batch_reads_and_compacts_only_affected_buckets(spark, tmp_path):
    initial_df = frame(spark, SCHEMA, enumerate(range(200)))
    KeyedTable(spark, str(tmp_path), ["key"], COLUMNS, buckets=16).upsert(initial_df, 0)
    table = KeyedTable(spark, str(tmp_path), ["key"], COLUMNS, snapshot_every=2)
    batch_df = frame(spark, SCHEMA, [(7, 0)])
    matched_df = table.rows_for(batch_df)
    assert_same_rows(matched_df, [(7, 7)])
    assert (len(matched_df.inputFiles()), len(table.read().inputFiles())) == (1, 16)

    for version in (1, 2):
        table.upsert(batch_df, version)
    assert len(list(max(tmp_path.glob("*-snapshot")).glob("bucket=*"))) == 1
    assert_same_rows(
        table.read(), ((key, 0 if key == 7 else key) for key in range(200))
    )


def test_committed_version_is_not_rewritten_and_uncommitted_version_is_ignored(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["key"], COLUMNS)
    for version in range(2):
        table.upsert(frame(spark, SCHEMA, [(1, version)]), version)
    files_before = file_states(tmp_path)
    table.upsert(frame(spark, SCHEMA, [(1, 99)]), 1)
    assert file_states(tmp_path) == files_before

    simulate_interrupted_write(max(tmp_path.glob("0*")))
    assert_same_rows(table.read(), [(1, 0)])
    table.upsert(frame(spark, SCHEMA, [(2, 5)]), table.next_version())
    assert_same_rows(table.read(), [(1, 0), (2, 5)])


def test_merge_is_idempotent_and_matches_full_rebuild_after_interruption(
    spark, awkward, tmp_path
):
    orders = read_rows(awkward, "shop_orders")
    reviews = read_rows(awkward, "order_reviews")
    deliveries = [order for order in orders[::3] if order[DELIVERY_TIME_COL]]
    undelivered = [{**order, DELIVERY_TIME_COL: None} for order in deliveries[::2]]
    misdated = [
        {**order, DELIVERY_TIME_COL: order[DELIVERY_TIME_COL] + timedelta(days=40)}
        for order in deliveries[1::2]
    ]
    unchanged_tables = (
        "order_items",
        "customers",
        "sellers",
        "products",
        "order_payments",
        "geolocation",
    )
    initial_dir = write_tables(
        tmp_path / "earlier",
        shop_orders=[order for order in orders if order not in deliveries]
        + undelivered
        + misdated,
        order_reviews=reviews[::2],
        **{name: read_rows(awkward, name) for name in unchanged_tables},
    )
    changes_dir = write_tables(
        tmp_path / "news", shop_orders=deliveries, order_reviews=reviews[1::2]
    )

    initial_rows = {row[:2]: row for row in run_sql(initial_dir, CONSOLIDATED_BASE)[1]}
    expected = [
        (
            *row,
            (
                "inserted"
                if row[:2] not in initial_rows
                else "kept" if initial_rows[row[:2]] == row else "updated"
            ),
        )
        for row in run_sql(awkward, CONSOLIDATED_BASE)[1]
    ]
    assert {row[-1] for row in expected} == {"inserted", "kept", "updated"}

    store = ConsolidatedStore(spark, str(tmp_path / "store"))
    changes = Shop.from_folder(spark, changes_dir)

    def merge_and_verify(tables_dir: str) -> None:
        store.merge(
            Shop.from_folder(spark, tables_dir),
            changes["shop_orders"],
            changes["order_reviews"],
        )
        assert_same_rows(store.read(), expected)

    store.create(Shop.from_folder(spark, initial_dir))
    merge_and_verify(initial_dir)
    simulate_interrupted_write(max((tmp_path / "store").glob("0*")))
    merge_and_verify(initial_dir)
    merge_and_verify(initial_dir)
    merge_and_verify(awkward)
