"""Tests for the query plan properties that determine scalability on a large cluster."""

from types import SimpleNamespace

import pytest

from latecast.operators.encoding import (
    OrdinalEncoding,
    with_out_of_fold_target_encoding,
)
from latecast.operators.evaluation import join_scores_with_labels
from latecast.operators.joins import (
    Lookup,
    build_orders_with_item_counts,
    build_delivered_orders,
    build_master_items,
)
from latecast.operators.narrowing import filter_to_batch, prune_dimension_tables
from latecast.queries import evaluation, profiles, reports, tables
from latecast.sources import scratch
from latecast.sources.schemas import DATASET_SCHEMAS
from latecast.sources.shop import Shop
from tests.support import LARGE_TABLE_CONF, assert_same_rows, get_final_plan, settings

# Lower the AQE thresholds so skew is detected in kilobyte-sized partitions, without forcing skew join optimization.
SKEW_JOIN_CONF = {
    **LARGE_TABLE_CONF,
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

HOT_KEYS = {
    "order_items": ["order_id", "product_id", "seller_id"],
    "shop_orders": ["customer_id"],
    "customers": ["customer_zip_code_prefix"],
    "score_log": ["order_id"],
}


@pytest.fixture(scope="module")
def skewed(spark, medium, tmp_path_factory) -> Shop:
    """Build a catalog in which a single value of each ``HOT_KEYS`` column accounts for a third of the rows."""
    catalog = Shop.from_folder(spark, medium)
    folder = tmp_path_factory.mktemp("skewed")
    for name in (*DATASET_SCHEMAS, "score_log"):
        first_row = catalog[name].dropna().first()
        select_exprs = (
            (
                f"IF(pmod(hash('{column}', *), 3) = 0, {first_row[column]!r}, {column}) AS {column}"
                if column in HOT_KEYS.get(name, [])
                else column
            )
            for column in catalog[name].columns
        )
        catalog[name].selectExpr(*select_exprs).repartition(4).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return Shop.from_folder(spark, str(folder))


def test_master_items_use_skew_join_for_every_hot_key(spark, skewed):
    with settings(spark, SKEW_JOIN_CONF):
        plan = get_final_plan(build_master_items(skewed))
    for key in sum(HOT_KEYS.values(), []):
        assert f"Join(skew=true) [{key}#" in plan


def test_reports_evaluations_and_encodings_use_skew_joins(spark, skewed, tmp_path):
    items_df = skewed["order_items"].selectExpr(
        "order_id", "seller_id", "int(price > 99) AS is_late", "price > 9 AS fold"
    )
    with settings(spark, SKEW_JOIN_CONF):
        joins = [
            ("customer_id", build_orders_with_item_counts(skewed)),
            (
                "order_id",
                join_scores_with_labels(skewed["score_log"], skewed["shop_orders"]),
            ),
            (
                "seller_id",
                OrdinalEncoding.fit(items_df, ["seller_id"], str(tmp_path)).apply(
                    items_df, ["seller_id"]
                ),
            ),
            (
                "seller_id",
                with_out_of_fold_target_encoding(items_df, ["seller_id"], "fold"),
            ),
        ]
        assert [
            f"Join(skew=true) [{key}#" in get_final_plan(df) for key, df in joins
        ] == [True] * len(joins)


def test_seller_and_customer_joins_reuse_geolocation_scan(spark, small):
    with settings(spark, LARGE_TABLE_CONF):
        plan = get_final_plan(tables.seller_customer_distance(spark, small))
    assert plan.count("FileScan") == 5


def test_report_prunes_columns_and_pushes_down_delivered_filter(spark, small):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(reports.late_by_customer_state(spark, small))
    assert plan.count("FileScan") == 3
    assert "ReadSchema: struct<order_id:string>" in plan
    assert "ReadSchema: struct<customer_id:string,customer_state:string>" in plan
    assert "IsNotNull(order_delivered_customer_date)" in plan


@pytest.mark.parametrize(
    "query",
    [
        tables.consolidated_preview,
        tables.deadline_features,
        profiles.row_count_audit,
        reports.worst_sellers,
    ],
)
def test_joins_avoid_broadcasts_cartesian_products_and_python_udfs(spark, small, query):
    with settings(spark, LARGE_TABLE_CONF):
        plan = get_final_plan(query(spark, small))
    assert "Join" in plan and not any(
        operator in plan for operator in ("Broadcast", "Cartesian", "Python")
    )


def test_small_batch_prefilters_other_tables_before_shuffle(spark, awkward):
    catalog = Shop.from_folder(spark, awkward)
    batch_df = catalog["shop_orders"].filter("order_id LIKE '%0'")
    with settings(spark, LARGE_TABLE_CONF):
        assert (
            get_final_plan(
                build_delivered_orders(
                    filter_to_batch(catalog, "shop_orders", batch_df)
                )
            ).count("LeftSemi")
            == 2
        )
        assert "Broadcast" not in get_final_plan(
            build_delivered_orders(
                filter_to_batch(catalog, "shop_orders", batch_df, max_keys=3)
            )
        )


@pytest.mark.parametrize("table", ["shop_orders", "order_items"])
def test_prefiltering_preserves_join_results(spark, awkward, table):
    catalog = Shop.from_folder(spark, awkward)
    batch_df = catalog[table].filter("order_id LIKE '%0'")
    expected_df = build_master_items(catalog.replacing(**{table: batch_df}), Lookup.ALL)
    filtered_catalog = filter_to_batch(catalog, table, batch_df)
    assert_same_rows(build_master_items(filtered_catalog, Lookup.ALL), expected_df)
    assert_same_rows(
        build_master_items(prune_dimension_tables(filtered_catalog), Lookup.ALL),
        expected_df,
    )


@pytest.mark.parametrize(
    "query", [tables.seller_history_point_in_time, evaluation.roc_curve]
)
def test_running_totals_are_deterministic_after_shuffle_output_loss(
    spark, awkward, query
):
    with settings(spark, LARGE_TABLE_CONF):
        result_df = query(spark, awkward)
        expected = result_df.collect()
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert_same_rows(result_df, expected)


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_SETTING)
    assert (
        checkpoint_dir
        in scratch.write_scratch_table(spark.range(1), "test").inputFiles()[0]
    )
    assert (
        b"ReliableCheckpointRDD"
        in scratch.materialize(spark.range(1)).rdd.toDebugString()
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_temporary_table_cleans_up_only_its_own_files(spark, tmp_path, monkeypatch):
    (tmp_path / "earlier").write_text("not ours")
    monkeypatch.setattr(scratch, "shared_folder", lambda session: str(tmp_path))
    with scratch.temporary_table(spark.range(3), "test") as df:
        assert df.count() == 3 and len(list(tmp_path.iterdir())) == 2
    assert [path.name for path in tmp_path.iterdir()] == ["earlier"]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
