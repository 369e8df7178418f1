"""Tests for the BWT index and substring deduplication, checked against naive suffix sorting and a sliding window."""

import os
import random
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from latecast.llm.bwt import build_index
from latecast.llm.repeats import decode_kept_text, remove_repeats
from tests.llm import plain
from tests.llm.support import (
    collect_sorted_by_id,
    create_corpus,
    generate_text,
    create_docs,
)
from tests.support import LARGE_TABLE_CONF, settings


@hypothesis_settings(database=None, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 97, 255]), max_size=12).map(bytes), max_size=8
    )
)
def test_index_matches_naive_suffix_sort(strings):
    starts = [sum(map(len, strings[:i])) for i in range(len(strings))]
    suffixes = sorted(
        (text[offset:], i, offset)
        for i, text in enumerate(strings)
        for offset in range(len(text) + 1)
    )
    index = build_index(strings)
    assert index.suffixes.tolist() == [starts[i] + offset for _, i, offset in suffixes]
    assert index.bwt.tolist() == [
        strings[i][offset - 1] + 1 if offset else 0 for _, i, offset in suffixes
    ]
    expected_lcp = [
        len(os.path.commonprefix([left[0], right[0]]))
        for left, right in pairwise(suffixes)
    ]
    assert index.lcp.tolist()[1:] == expected_lcp


@pytest.mark.parametrize(("min_length", "max_group"), [(100, 2000), (100, 2), (9, 5)])
def test_removes_exactly_the_repeated_bytes_regardless_of_group_size(
    spark, min_length, max_group
):
    rng = random.Random(min_length + max_group)
    passages = [
        generate_text(rng, num_words) for num_words in (4, 9, 11, 12, 13, 20, 60)
    ] + ["é😀" * 30, "ab" * 90, "\0" * 130]
    texts = [
        " ".join(
            rng.choice([generate_text(rng, 3), *passages])
            for _ in range(rng.randrange(6))
        )
        for _ in range(200)
    ]
    boundary_text = generate_text(rng, 30)[:100]
    long_text = generate_text(rng, 20_000)
    texts += [
        None,
        "",
        boundary_text,
        boundary_text[:99],
        boundary_text[:50],
        boundary_text[50:],
        f"<{boundary_text}>",
        "z" * 70_000,
    ]
    texts += [long_text, long_text[65_000:67_000], "x" + long_text]
    with settings(spark, LARGE_TABLE_CONF):
        rows = collect_sorted_by_id(
            remove_repeats(create_corpus(spark, texts), min_length, max_group)
        )
    assert [
        (row.kept, row.removed_spans) for row in rows
    ] == plain.remove_repeated_spans(texts, min_length)


def test_null_ids_sort_first_and_duplicate_rows_count_as_one_document(spark):
    rows = [
        (5, "abcdef"),
        (5, "abcdef"),
        (6, "abcdef"),
        (-1, "uvwxyz"),
        (None, "uvwxyz"),
        (7, "1klmn"),
        (7, "2klmn"),
    ]
    actual = [
        (row.doc_id, row.kept)
        for row in remove_repeats(create_docs(spark, rows), min_length=4).collect()
    ]
    assert [
        actual.count(row)
        for row in [(5, b"abcdef"), (6, b""), (-1, b""), (None, b"uvwxyz")]
    ] == [2, 1, 1, 1]
    assert sorted(len(text) for doc_id, text in actual if doc_id == 7) == [1, 5]


def test_truncated_utf8_decodes_to_replacement_character(spark):
    assert (
        spark.range(1).select(decode_kept_text(F.lit("aé".encode()[:-1]))).first()[0]
        == "a�"
    )
