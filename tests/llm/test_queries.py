"""Tests for the built-in queries on the sample corpus, checked against brute-force references and held-out labels."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from latecast.llm import queries
from latecast.llm.piece_vocabulary import default_model_path
from latecast.llm.spot_signatures import SpotSignatures
from tests.llm import plain
from tests.llm.support import collect_sorted_by_id


@pytest.mark.parametrize(
    ("query", "rules"),
    [(queries.personal_data, plain.personal_data), (queries.secrets, plain.secrets)],
)
def test_scanners_report_all_rule_matches_and_do_not_flag_clean_text(
    spark, medium, documents, query, rules
):
    for row, document in zip(
        collect_sorted_by_id(query(spark, medium)), documents, strict=True
    ):
        expected = rules(document["text"])
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in expected]
        counts = {
            name[2:]: count
            for name, count in row.asDict().items()
            if name.startswith("n_") and count
        }
        assert counts == Counter(kind for kind, _, _ in expected)
        assert row.base_sha256 == plain.sha256(",".join(formatted_spans))
        assert set(formatted_spans) <= set(row.spans.split(","))
        assert bool(row.spans) == bool(expected)


def test_benchmark_overlap(spark, medium, documents):
    items = [
        (item["item_id"], item["text"])
        for item in pq.read_table(f"{medium}/benchmark.parquet").to_pylist()
    ]
    contamination = plain.measure_contamination(
        [document["text"] for document in documents], items
    )
    expected = [
        (n_words, n_hit, len(ids), plain.sha256(",".join(ids)), n_hit > 0)
        for n_words, n_hit, ids in contamination
    ]
    assert [
        row[1:]
        for row in collect_sorted_by_id(queries.benchmark_overlap(spark, medium))
    ] == expected
    assert any(n_hit for _, n_hit, _ in contamination)


def test_toxicity_is_accurate_on_held_out_labels(spark, medium):
    labels = {
        label["doc_id"]: label["toxic"]
        for label in pq.read_table(f"{medium}/labels.parquet").to_pylist()
    }
    rows = queries.toxicity_scores(spark, medium).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert confusion_matrix[1, 1] >= 0.8 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]


def test_shard_plan(spark, medium, documents):
    rows = collect_sorted_by_id(queries.shard_plan(spark, medium))
    texts = [document["text"].encode() for document in documents]
    assert [(row.size, row.text_crc32) for row in rows] == [
        (len(text) + 1, zlib.crc32(text)) for text in texts
    ]
    shard_sizes = Counter(row.shard for row in rows)
    assert (
        sorted(shard_sizes) == list(range(16))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, slot) for shard in shard_sizes for slot in range(shard_sizes[shard])
    }


def test_repeated_passages(spark, medium, documents):
    texts = [document["text"] for document in documents]
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(deduplicated),
            len(spans),
            plain.sha256(deduplicated),
        )
        for text, (deduplicated, spans) in zip(
            texts, plain.remove_repeated_spans(texts, 100)
        )
    ]
    assert [
        row[1:]
        for row in collect_sorted_by_id(queries.repeated_passages(spark, medium))
    ] == expected


def test_near_duplicate_groups(spark, medium, documents):
    shingle_sets = {
        document["doc_id"]: plain.shingles(document["text"]) for document in documents
    }
    component_ids = plain.find_connected_components(
        shingle_sets, plain.links(shingle_sets, 75)
    )
    expected = [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    ]
    assert (
        collect_sorted_by_id(queries.near_duplicate_groups(spark, medium)) == expected
    )


def test_fingerprint_groups(spark, medium, documents):
    compute_signatures = SpotSignatures().of
    signature_sets = {
        row["doc_id"]: frozenset(
            compute_signatures([row["text"].encode()]).hashes.tolist()
        )
        for row in documents
    }
    component_ids = plain.find_connected_components(
        signature_sets, plain.links(signature_sets, 75)
    )
    expected = [
        (doc_id, len(signature_sets[doc_id]), component_ids[doc_id])
        for doc_id in signature_sets
    ]
    assert collect_sorted_by_id(queries.fingerprint_groups(spark, medium)) == expected
    assert len(set(component_ids.values())) < len(signature_sets)


def test_sampled_pieces_decode_with_the_sentencepiece_library(spark, medium, documents):
    rows = collect_sorted_by_id(queries.sampled_pieces(spark, medium))
    decoded = SentencePieceProcessor(model_file=default_model_path()).decode(
        [row.piece_ids for row in rows]
    )
    assert decoded == [document["text"] for document in documents]
    assert all(row.lossless and row.n_pieces == len(row.piece_ids) for row in rows)


def test_boilerplate_free_texts(spark, medium, documents):
    rows = collect_sorted_by_id(queries.boilerplate_free_texts(spark, medium))
    pages = [(document["source"], document["text"]) for document in documents]
    assert [row.text for row in rows] == plain.remove_boilerplate(pages, 0.02, 3)
    assert any(row.n_dropped_lines for row in rows)


def test_boilerplate_free_pages_preserve_article_content(spark, medium):
    rows = queries.boilerplate_free_pages(spark, medium).collect()
    assert len(rows) == pq.read_metadata(f"{medium}/pages.parquet").num_rows
    assert any(row.n_dropped_lines for row in rows)
    assert sum("<p>" in row.blocks for row in rows) >= 0.9 * len(rows)
