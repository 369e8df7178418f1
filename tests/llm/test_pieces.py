"""Tests for subword sampling: lossless round trips, the sampling distribution and determinism."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from latecast.llm.arrays import mix64
from latecast.llm.piece_vocabulary import LatticeTables
from latecast.llm.pieces import decode_pieces, encode_pieces, sample_pieces
from tests.llm.support import collect_sorted_by_id, create_corpus, generate_text

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces ",
    "▁mark▁",
    "<s></s><0x41>",
    "\0\t\r\n",
    "😀漢字𠜎 é",
    "a" * 5000,
    "я" * 3000,
]


@pytest.fixture(scope="module")
def tables(vocabulary) -> LatticeTables:
    return LatticeTables(vocabulary, alpha=0.2)


def test_edge_case_texts_round_trip(spark, vocabulary):
    rows = collect_sorted_by_id(
        decode_pieces(
            encode_pieces(create_corpus(spark, EDGE_CASE_TEXTS), vocabulary), vocabulary
        )
    )
    assert [row.decoded for row in rows] == EDGE_CASE_TEXTS and all(
        row.lossless for row in rows
    )
    assert [row.piece_ids for row in rows[:2]] == [None, []]


@settings(database=None, deadline=None)
@given(st.lists(st.binary() | st.text().map(str.encode), min_size=1, max_size=4))
def test_arbitrary_bytes_round_trip(vocabulary, tables, texts):
    encoded = sample_pieces(
        texts, np.arange(len(texts), dtype=np.uint64), tables
    ).to_pylist()
    assert [
        b"".join(vocabulary.pieces[piece_id] for piece_id in piece_ids)[1:]
        for piece_ids in encoded
    ] == texts


def test_sampled_segmentations_match_exact_distribution(vocabulary, tables):
    scores = vocabulary.log_probabilities
    piece_to_id = {
        piece: piece_id
        for piece_id, piece in enumerate(vocabulary.pieces)
        if not np.isnan(scores[piece_id])
    }

    def list_segmentations(data: bytes) -> list[tuple]:
        prefix_ends = [
            end for end in range(1, len(data) + 1) if data[:end] in piece_to_id
        ]
        return (
            [
                (piece_to_id[data[:end]], *tail)
                for end in prefix_ends
                for tail in list_segmentations(data[end:])
            ]
            if data
            else [()]
        )

    weights = {
        ids: math.exp(0.2 * scores[list(ids)].sum())
        for ids in list_segmentations(" other café".encode())
    }
    num_samples = 40_000
    total_weight = sum(weights.values())
    samples = sample_pieces(
        ["other café".encode()] * num_samples,
        mix64(np.arange(num_samples, dtype=np.uint64)),
        tables,
    )
    counts = Counter(map(tuple, samples.to_pylist()))
    assert len(counts) > 50 and counts.keys() <= weights.keys()
    for ids, weight in weights.items():
        assert (
            abs(counts[ids] - num_samples * weight / total_weight)
            <= 5 * math.sqrt(num_samples * weight / total_weight) + 2
        )


def test_sampling_depends_on_key_and_seed_but_not_on_other_rows(spark, vocabulary):
    docs = create_corpus(spark, [generate_text(random.Random(8), 200)] * 12)
    encoded = [
        row.piece_ids for row in collect_sorted_by_id(encode_pieces(docs, vocabulary))
    ]
    assert len(set(map(tuple, encoded))) == 12
    subset_df = docs.filter("doc_id > 4").repartition(2)
    assert [
        row.piece_ids
        for row in collect_sorted_by_id(encode_pieces(subset_df, vocabulary))
    ] == encoded[5:]
    assert (
        collect_sorted_by_id(encode_pieces(docs, vocabulary, seed=1))[0].piece_ids
        != encoded[0]
    )


def test_large_alpha_returns_most_likely_segmentation(vocabulary):
    encoded = sample_pieces(
        b"the world,the world".split(b","),
        np.array([1, 2], np.uint64),
        LatticeTables(vocabulary, 50),
    )
    assert [
        [vocabulary.pieces[piece_id] for piece_id in piece_ids]
        for piece_ids in encoded.to_pylist()
    ] == [[b" the", b" world"]] * 2


def test_control_and_unknown_ids_decode_without_failing(spark, vocabulary):
    encoded_df = spark.createDataFrame(
        [([1, vocabulary.pieces.index(b" the"), None, -5, 10**6, 2],)],
        "piece_ids array<int>",
    )
    assert decode_pieces(encoded_df, vocabulary).first().decoded == "the" + "�" * 3
