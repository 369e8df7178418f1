"""Tests that shards have balanced row counts and preserve the source distribution, regardless of partitioning."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from latecast.llm.sharding import assign_shards, write_shards
from latecast.sources.scratch import write_scratch_table
from tests.llm.support import create_docs
from tests.support import LARGE_TABLE_CONF, assert_same_rows, get_final_plan, settings

SOURCES = ["hot"] * 1500 + ["middling"] * 700 + [None] * 203 + ["rare"] * 16


@pytest.fixture(scope="module")
def docs(spark):
    return create_docs(
        spark, ((doc_id, "text", source) for doc_id, source in enumerate(SOURCES))
    )


def test_shards_and_slot_ranges_preserve_source_distribution(docs):
    rows = sorted(
        assign_shards(docs, 7).collect(), key=lambda row: (row.shard, row.slot)
    )
    shards = [[row for row in rows if row.shard == shard] for shard in range(7)]
    assert {len(shard) for shard in shards} == {345, 346}
    for shard in shards:
        assert [row.slot for row in shard] == list(range(len(shard)))
        for segment in (shard, shard[100:150]):
            counts = Counter(row.source for row in segment)
            assert all(
                abs(counts[name] - n * len(segment) / len(rows)) < 2.5
                for name, n in Counter(SOURCES).items()
            )


def test_assignment_depends_on_seed_but_not_on_partitioning(spark, docs):
    expected = assign_shards(docs, 7).collect()
    with settings(spark, LARGE_TABLE_CONF | {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(assign_shards(docs.repartition(5), 7), expected)
    assert len(set(expected) & set(assign_shards(docs, 7, seed=1).collect())) < 20


def test_duplicate_and_null_keys_get_distinct_positions(spark):
    rows = assign_shards(
        create_docs(spark, [(1, "a", "s")] * 3 + [(None, None, None)] * 2), 16
    ).collect()
    assert len({row.shard for row in rows}) == 5 and {row.slot for row in rows} == {0}


def test_assignment_of_distinct_rows_with_same_key_ignores_input_order(spark):
    docs = create_docs(spark, ((i % 2 or None, str(i), "s") for i in range(40)))
    asc_df, desc_df = (
        docs.coalesce(1).sortWithinPartitions("text", ascending=asc)
        for asc in (True, False)
    )
    assert_same_rows(
        *(
            assign_shards(write_scratch_table(df, "ordered"), 4)
            for df in (asc_df, desc_df)
        )
    )


def test_shards_are_written_in_slot_order_without_python_udfs(docs, tmp_path):
    sharded_df = assign_shards(docs, 3)
    assert "Python" not in get_final_plan(sharded_df)
    assert_same_rows(write_shards(sharded_df, str(tmp_path)), sharded_df)
    slots_per_file = [
        pq.ParquetFile(file).read()["slot"].to_pylist()
        for file in tmp_path.glob("shard=*/*.parquet")
    ]
    assert len(slots_per_file) >= 3 and all(
        slots == sorted(slots) for slots in slots_per_file
    )
