"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

import random

import numpy as np
import pytest

from latecast.llm import bloom
from latecast.llm.decontamination import drop_contaminated, find_contamination
from tests.llm import plain
from tests.llm.support import collect_sorted_by_id, create_corpus, generate_text
from tests.support import LARGE_TABLE_CONF, frame, settings


def create_benchmark(spark, items):
    return frame(spark, "item_id bigint, text string", items)


@pytest.mark.parametrize(
    ("window_words", "filter_words"), [(10, bloom.MAX_WORDS), (4, 1)]
)
def test_finds_all_matches_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, window_words, filter_words
):
    monkeypatch.setattr(bloom, "MAX_WORDS", filter_words)
    rng = random.Random(window_words)
    items = [
        (item_id, generate_text(rng, rng.randrange(5, 25), vocabulary=3))
        for item_id in range(30)
    ]
    items += [
        (30, "Solo"),
        (31, "two, WORDS"),
        (32, None),
        (33, "?!"),
        (None, "no id"),
        items[0],
        (0, "same id again"),
    ]
    items += [(100, "É ü 3x"), (101, items[1][1])]
    texts = [generate_text(rng, rng.randrange(120), vocabulary=3) for _ in range(150)]
    texts += [
        None,
        "",
        "solo",
        "two",
        "x TWO\n-words solo",
        "no id",
        "É ü 3X",
        "é ü 3x",
    ]
    texts += ["same id again " + items[0][1]]
    with settings(spark, LARGE_TABLE_CONF):
        rows = collect_sorted_by_id(
            find_contamination(
                create_corpus(spark, texts),
                create_benchmark(spark, items),
                window_words,
            )
        )
    assert [
        (row.n_words, row.n_hit, row.item_ids) for row in rows
    ] == plain.measure_contamination(texts, items, window_words)


def test_lower_containment_tolerates_a_replaced_word(spark):
    benchmark = create_benchmark(spark, [(1, "a b c d e f g h i j")])
    texts = [
        "x a b c d e f g h i j",
        "a b c d X f g h i j y",
        "a b X d e f X h i j",
        "b c d e f g h i j",
        None,
    ]
    docs = create_corpus(spark, texts)
    assert [
        row.doc_id for row in collect_sorted_by_id(drop_contaminated(docs, benchmark))
    ] == [1, 2, 3, 4]
    assert [
        row.n_hit
        for row in collect_sorted_by_id(
            find_contamination(docs, benchmark, containment=0.6)
        )
    ] == [10, 10, 0, 0, 0]


def test_empty_benchmark_has_no_matches(spark):
    [row] = find_contamination(
        create_corpus(spark, ["three plain words"]), create_benchmark(spark, [])
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids) == (3, 0, [])


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    members, non_members = np.random.default_rng(0).integers(
        0, 2**64, (2, 5000), dtype=np.uint64
    )
    bloom_filter = bloom.BloomFilter.of(
        frame(spark, "hash bigint", members.view(np.int64)[:, None].tolist()), "hash"
    )
    assert (
        len(bloom_filter.passing(members)) == 5000
        and len(bloom_filter.passing(non_members)) < 5
    )
