"""Tests that per-task work stays bounded under data skew and that results are stable after shuffle files are lost."""

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from latecast.llm import token_sets
from latecast.llm.boilerplate import drop_boilerplate
from latecast.llm.documents import bounded_sample
from latecast.llm.near_duplicates import CountVectorTree, build_shingle_join
from latecast.llm.sharding import assign_shards
from latecast.llm.words import SPLIT_ON_WHITESPACE, split_words
from tests.llm.support import create_corpus, generate_text, create_docs
from tests.support import LARGE_TABLE_CONF, assert_same_rows, settings


def test_large_near_duplicate_group_is_indexed_across_tasks(spark):
    def build_size_limited_tree(sets, sizes, percent):
        if len(sizes) > 600:
            raise MemoryError(f"{len(sizes)} sets in one index")
        return CountVectorTree(sets, sizes, percent)

    template = generate_text(random.Random(12), 400)
    docs = create_corpus(
        spark, [f"{template} {i}" for i in range(3000)] + [template] * 3000
    )
    groups_df = replace(
        build_shingle_join(chunk_tokens=30_000), index=build_size_limited_tree
    ).groups(docs)
    assert_same_rows(groups_df.groupBy("component_id").count(), [(0, 6000)])


def test_hot_token_is_counted_exactly_with_bounded_fan_in(spark, monkeypatch):
    def tokenize(texts):
        return split_words(texts, SPLIT_ON_WHITESPACE).tokens

    def shared_tokens_with_fan_in_limit(bucket):
        if bucket.num_rows > 6:
            raise MemoryError(f"{bucket.num_rows} senders in one task")
        return original_shared_tokens(bucket)

    original_shared_tokens = token_sets._shared_tokens
    overrides = {
        "_BLOCK_BYTES": 1,
        "_BUCKET_BYTES": 100,
        "_MAX_SENDERS": 6,
        "_shared_tokens": shared_tokens_with_fan_in_limit,
    }
    for name, value in overrides.items():
        monkeypatch.setattr(token_sets, name, value)
    rng = random.Random(13)
    texts = [
        f"everywhere {i} {generate_text(rng, 4, vocabulary=400)}" for i in range(100)
    ]
    result = token_sets.build_token_sets(
        create_corpus(spark, texts), tokenize, 1, "doc_id", "text"
    )

    doc_tokens = [
        set(tokenize([text.encode()]).hashes.view(np.int64).tolist()) for text in texts
    ]
    doc_frequencies = Counter(token for tokens in doc_tokens for token in tokens)
    shared_tokens = (token for token, count in doc_frequencies.items() if count > 1)
    tokens_by_frequency = sorted(
        shared_tokens, key=lambda token: (doc_frequencies[token], token % 2**64)
    )
    expected = {
        doc_id: [token for token in tokens_by_frequency if token in tokens]
        for doc_id, tokens in enumerate(doc_tokens)
    }
    assert (
        dict(
            result.texts.join(result.sets, "text_id")
            .select("first_id", "tokens")
            .collect()
        )
        == expected
    )


@pytest.mark.parametrize(
    "operator",
    [lambda docs: assign_shards(docs, 5), drop_boilerplate],
    ids=["shards", "lines"],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, operator):
    docs = create_docs(
        spark,
        ((doc_id, f"menu\n{doc_id}", str(min(doc_id % 5, 2))) for doc_id in range(300)),
    )
    with settings(spark, LARGE_TABLE_CONF):
        result_df = operator(docs)
        expected = result_df.collect()
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert_same_rows(result_df, expected)


def test_bounded_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    sample = bounded_sample(
        spark.range(50_000, numPartitions=7), "id", 40, seed=1
    ).collect()
    assert len(sample) == 40
    assert (
        bounded_sample(spark.range(50_000, numPartitions=2), "id", 40, seed=1).collect()
        == sample
    )
    assert bounded_sample(spark.range(30), "id", 40, seed=1).count() == 30
