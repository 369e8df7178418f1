"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from latecast.llm.components import connected_components
from latecast.llm.near_duplicates import CountVectorTree, build_shingle_join
from latecast.llm.words import SPLIT_ON_WHITESPACE, split_words
from tests.llm import plain
from tests.llm.support import (
    collect_sorted_by_id,
    create_corpus,
    replace_random_words,
    generate_text,
    create_docs,
)
from tests.support import LARGE_TABLE_CONF, assert_same_rows, frame, settings


@pytest.fixture(scope="module")
def texts() -> list:
    """Return loose and tight clusters, a chain of edits, a shared passage, a pair at the threshold and edge cases."""
    rng = random.Random(5)
    template = generate_text(rng, 120)
    passage = generate_text(rng, 60)
    edit_chain = [generate_text(rng, 100)]
    for _ in range(25):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 2))
    texts = [
        replace_random_words(rng, template, rng.randrange(1, 6)) for _ in range(120)
    ] + edit_chain
    texts += [
        f"{passage} {generate_text(rng, rng.randrange(5, 40))}" for _ in range(60)
    ]
    texts += [generate_text(rng, 50) for _ in range(30)]
    texts += [
        "a b c d e f g h",
        "a b c d e f g",
        "A  b\tc\nd e f",
        "x y",
        "X\x0bY",
        "x y z",
    ]
    texts += ["É", "é", "", "", " \n", None]
    texts += [edit_chain[3]] * 4
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("percent", "chunk_tokens"), [(75, 500_000), (75, 1_500), (50, 4_000)]
)
def test_groups_match_connected_components_of_similar_pairs(
    spark, texts, percent, chunk_tokens
):
    shingle_sets = dict(enumerate(map(plain.shingles, texts)))
    component_ids = plain.find_connected_components(
        shingle_sets, plain.links(shingle_sets, percent)
    )
    with settings(spark, LARGE_TABLE_CONF):
        rows = collect_sorted_by_id(
            build_shingle_join(percent=percent, chunk_tokens=chunk_tokens).groups(
                create_corpus(spark, texts)
            )
        )
    assert [(row.set_size, row.component_id) for row in rows] == [
        (len(shingle_sets[i]), component_ids[i]) for i in shingle_sets
    ]


def test_finds_all_similar_pairs_of_distinct_texts(spark, texts):
    expected_pairs = plain.links(dict(enumerate(map(plain.shingles, texts))), 75)
    pairs_df, degrees_df = build_shingle_join(chunk_tokens=5_000).links(
        create_corpus(spark, texts)
    )
    representative_ids = set(map(texts.index, texts))
    assert_same_rows(
        pairs_df,
        [
            (*pair, jaccard)
            for pair, jaccard in expected_pairs.items()
            if representative_ids >= set(pair)
        ],
    )
    expected_degrees = Counter(doc_id for pair in expected_pairs for doc_id in pair)
    assert {
        row.doc_id: row.n_links for row in degrees_df.collect() if row.n_links
    } == expected_degrees


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(random.Random(6), 50)
    rows = [
        (3, text),
        (3, text),
        (4, text + " more"),
        (None, text),
        (3, "other"),
        (None, "no id"),
        (8, ""),
        (9, None),
    ]
    deduplicated_df = (
        build_shingle_join()
        .keep_one_per_group(create_docs(spark, rows))
        .select("doc_id", "text")
    )
    assert_same_rows(deduplicated_df, [rows[0], *rows[4:]])


def test_tree_search_has_full_recall_and_prunes_most_pairs(texts):
    texts = [text for text in texts if plain.shingles(text)]
    shingle_sets = (
        split_words([text.encode() for text in texts], SPLIT_ON_WHITESPACE)
        .tokens.shingles(5)
        .distinct()
    )
    tree = CountVectorTree(shingle_sets, np.diff(shingle_sets.offsets), 75)
    candidate_pairs = {
        (candidate, query)
        for query in range(len(texts))
        for candidate in tree.search(query)
    }
    assert (
        plain.links(dict(enumerate(map(plain.shingles, texts))), 75).keys()
        <= candidate_pairs
    )
    assert len(candidate_pairs) < len(texts) ** 2 / 10


def test_connected_components_on_long_paths_and_random_graphs(spark):
    rng = random.Random(7)
    path = rng.sample(range(200), 200)
    edges = [
        *pairwise(path),
        *(tuple(rng.sample(range(200, 400), 2)) for _ in range(130)),
    ]
    edges_df = frame(
        spark, "high bigint, low bigint", (sorted(edge, reverse=True) for edge in edges)
    )
    components_df = connected_components(edges_df)
    assert_same_rows(
        components_df,
        [
            (node, root)
            for node, root in plain.find_connected_components(range(400), edges).items()
            if node != root
        ],
    )
