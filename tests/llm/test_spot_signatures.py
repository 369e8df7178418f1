"""Tests for spot signatures against a pure-Python reference, and for their similarity join against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from latecast.llm.spot_signatures import (
    ANCHOR_WORDS,
    STOP_WORDS,
    SpotSignatures,
    jaccard_similarity,
    with_fingerprints,
)
from tests.llm import plain
from tests.llm.support import (
    collect_sorted_by_id,
    create_corpus,
    replace_random_words,
    generate_text,
)
from tests.support import assert_same_rows


def signatures(text: str | None, chain_length: int = 3, distance: int = 1) -> frozenset:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", plain.ascii_lower(text))
    anchors = set(ANCHOR_WORDS.split())
    skip_words = set((ANCHOR_WORDS + STOP_WORDS).split())
    anchor_positions = [i for i, word in enumerate(words) if word in anchors] or range(
        len(words)
    )
    return frozenset(
        (
            words[i],
            *[word for word in words[i + 1 :] if word not in skip_words][
                distance - 1 :: distance
            ][:chain_length],
        )
        for i in anchor_positions
    )


@pytest.fixture(scope="module")
def texts() -> list:
    rng = random.Random(10)
    base_texts = [
        " ".join(
            f"{rng.choice(['The', 'is', 'of', 'a'])} {generate_text(rng, 2)},"
            for _ in range(size)
        )
        for size in (8, 30, 45)
    ]
    truncated = (
        text[: rng.randrange(len(text) // 2, len(text))] for text in base_texts * 25
    )
    variants = [replace_random_words(rng, text, rng.randrange(3)) for text in truncated]
    return [
        *dict.fromkeys(variants),
        "the",
        "the end",
        "no anchors here",
        "nor there",
        "",
        None,
    ]


@pytest.mark.parametrize(("chain_length", "distance"), [(3, 1), (2, 2)])
def test_hashed_signature_overlap_matches_reference(texts, chain_length, distance):
    hashed = SpotSignatures(chain_length, distance).of(
        [(text or "").encode() for text in texts]
    )
    hash_sets = map(set, np.split(hashed.hashes, hashed.offsets[1:-1]))
    actual_and_expected = list(
        zip(hash_sets, (signatures(text, chain_length, distance) for text in texts))
    )
    for (left, left_expected), (right, right_expected) in combinations(
        actual_and_expected, 2
    ):
        assert (len(left), len(left & right)) == (
            len(left_expected),
            len(left_expected & right_expected),
        )


def test_fingerprint_ignores_page_boilerplate(spark):
    article = "The mayor opened a new bridge across the wide river valley"
    texts = [
        article,
        f"Home | Sports | Login\n{article.upper()}!\nCopyright 2020",
        "The cat sat",
        "",
        None,
    ]
    fingerprints = [
        row.fingerprint
        for row in collect_sorted_by_id(with_fingerprints(create_corpus(spark, texts)))
    ]
    assert fingerprints[0] == fingerprints[1] != fingerprints[2] and fingerprints[
        3:
    ] == [[], []]


def test_jaccard_similarity_is_exact_unless_below_threshold(spark):
    pairs = [
        ([1, 2, 3], [2, 3, 4]),
        ([1], [1, 2, 3, 4]),
        ([1, 2], [2, 3]),
        ([], [1]),
        ([], []),
    ]
    df = spark.createDataFrame(pairs, "one array<long>, other array<long>")
    actual = df.select(
        *(
            jaccard_similarity(F.col("one"), F.col("other"), cutoff)
            for cutoff in (0.0, 0.5)
        )
    ).collect()
    assert actual == [(0.5, 0.5), (0.25, 0.0), (1 / 3, 0.0), (0.0, 0.0), (1.0, 1.0)]


def test_length_partitioned_join_finds_all_matches(spark, texts):
    expected = plain.links(dict(enumerate(map(signatures, texts))), 60)
    pairs_df, _ = (
        SpotSignatures()
        .join(percent=60, chunk_tokens=3_000)
        .links(create_corpus(spark, texts))
    )
    assert len(expected) > 100
    assert_same_rows(pairs_df, [(*pair, jaccard) for pair, jaccard in expected.items()])
