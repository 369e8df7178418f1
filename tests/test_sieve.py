"""Tests that Bloom filtering keeps unaffected rows out of shuffles and never drops a matching row."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latecast.operators import sieve
from latecast.operators.joins import build_master_items
from latecast.operators.narrowing import bloom_filter_to_orders
from latecast.sources.keyed_table import KeyedTable
from latecast.sources.shop import Shop
from tests.support import LARGE_TABLE_CONF, assert_same_rows, frame, settings


def count_shuffled_rows(df: DataFrame) -> int:
    def count_in_subtree(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return written + sum(
            count_in_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan().executedPlan())


def test_reads_after_small_upsert_avoid_full_table_shuffle(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["key"], {"key": "bigint", "total": "bigint"}, buckets=2
    )
    table.upsert(spark.range(2000).selectExpr("id AS key", "id AS total"), 0)
    table.upsert(frame(spark, "key bigint, total bigint", [(7, 0), (2000, 2000)]), 1)
    int_key_df = frame(spark, "key int", [(8,)])
    with settings(spark, LARGE_TABLE_CONF):
        assert 0 < count_shuffled_rows(table.read()) < 50
        assert 0 < count_shuffled_rows(table.rows_for(int_key_df)) < 50
    assert_same_rows(
        table.read(), ((key, 0 if key == 7 else key) for key in range(2001))
    )
    assert_same_rows(table.rows_for(int_key_df), [(8, 8)])


@pytest.mark.parametrize("word_bits, most_strangers", [(20, 0), (1, 1500)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, word_bits, most_strangers
):
    monkeypatch.setattr(sieve, "_WORD_BITS", word_bits)
    split_dfs = sieve.split_by_bloom_filter(
        spark.range(2000), spark.range(0, 2000, 4), F.xxhash64("id")
    )
    candidate_ids, excluded_ids = ([row.id for row in df.collect()] for df in split_dfs)
    assert sorted(candidate_ids + excluded_ids) == list(range(2000))
    assert (
        set(candidate_ids) >= set(range(0, 2000, 4))
        and len(candidate_ids) <= 500 + most_strangers
    )


def test_bloom_filtering_shop_tables_preserves_join_result(spark, awkward):
    shop = Shop.from_folder(spark, awkward)
    orders_df = shop["shop_orders"].filter("order_id LIKE '%0'")
    filtered_shop = bloom_filter_to_orders(shop, orders_df)
    assert filtered_shop["order_items"].count() < shop["order_items"].count()
    assert_same_rows(
        build_master_items(filtered_shop),
        build_master_items(shop.replacing(shop_orders=orders_df)),
    )
