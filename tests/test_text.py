"""Tests for the text encoders against hand-computed values, and for the distributed SVD against NumPy."""

import numpy as np
import pytest
from pyspark.errors import PySparkException

from latecast.queries import tables_sql, text
from latecast.text import embedding
from latecast.text.encoders import HashingEncoder, OnnxEncoder, embed_texts
from latecast.text.svd import expand_components
from tests.support import get_final_plan, frame, read_rows, run_sql, write_tables
from tests.tiny_encoder import VOCABULARY, WORD_VECTORS, write_tiny_encoder


def compute_reference_components(matrix: np.ndarray) -> np.ndarray:
    singular_vectors = np.linalg.svd(matrix, full_matrices=False).Vh[
        : min(50, np.linalg.matrix_rank(matrix))
    ]
    signs = np.sign([vector[np.abs(vector).argmax()] for vector in singular_vectors])
    return np.pad(
        matrix @ singular_vectors.T * signs, ((0, 0), (0, 50 - len(singular_vectors)))
    )


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_svd_matches_numpy_on_valid_vectors(spark, request, tables):
    folder = request.getfixturevalue(tables)
    vectors = {
        row["vec_id"]: np.array(row["embedding"] or [], dtype=float)
        for row in read_rows(folder, "embeddings")
    }
    valid_ids = sorted(
        key
        for key, vector in vectors.items()
        if len(vector) == 64 and np.isfinite(vector).all()
    )
    actual = np.array(sorted(text.truncated_svd(spark, folder).collect()))
    assert actual[:, 0].tolist() == valid_ids
    np.testing.assert_allclose(
        actual[:, 1:],
        compute_reference_components(np.array([vectors[key] for key in valid_ids])),
        atol=1e-8,
    )


@pytest.mark.parametrize(
    "components", ["array(1D)", "array(1D, NULL)", "array(1D, double('nan'))"]
)
def test_incomplete_components_fail_the_job(spark, components):
    with pytest.raises(PySparkException, match="Expected 2 finite components"):
        expand_components(
            spark.range(1).selectExpr(f"{components} AS reduced"), "reduced", 2
        ).collect()


@pytest.mark.parametrize(
    "limit, join", [(10**9, "BroadcastHashJoin"), (10**4, "SortMergeJoin")]
)
def test_every_review_is_joined_to_its_comment_embedding(
    spark, awkward, monkeypatch, limit, join
):
    comments = {
        row["src_seq"]: row["review_comment_message"] or ""
        for row in read_rows(awkward, "order_reviews")
    }
    monkeypatch.setattr(embedding, "MAX_BROADCAST_BYTES", limit)
    reviews_df = text.comment_embeddings(spark, awkward)
    assert join in get_final_plan(reviews_df)
    rows = reviews_df.collect()
    assert sorted(row.src_seq for row in rows) == sorted(comments)
    expected = embed_texts(
        HashingEncoder(), [comments[row.src_seq] for row in rows], batch_size=1
    )
    assert expected.shape[1] == 768
    np.testing.assert_array_equal([row.embedding for row in rows], expected)


@pytest.mark.parametrize("limit", [10**9, 0], ids=["broadcast", "salted"])
@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_text_features_match_svd_of_per_item_embeddings(
    spark, request, monkeypatch, tables, limit
):
    folder = request.getfixturevalue(tables)
    monkeypatch.setattr(embedding, "MAX_BROADCAST_BYTES", limit)
    sql = f"SELECT order_id, order_item_id, review_comment_message FROM ({tables_sql.MASTER_BASE}) ORDER BY 1, 2"
    items = run_sql(folder, sql)[1]
    rows = sorted(text.review_text_features(spark, folder).collect())
    assert [row[:4] for row in rows] == [
        (*key, int(comment is not None), "hashed-words") for *key, comment in items
    ]

    actual = np.array([row[4:] for row in rows])
    expected = compute_reference_components(
        embed_texts(HashingEncoder(), [item[2] or "" for item in items]).astype(float)
    )
    # Compare Gram matrices, which do not depend on the basis chosen for repeated singular values.
    np.testing.assert_allclose(actual @ actual.T, expected @ expected.T, atol=1e-6)
    np.testing.assert_allclose(actual.T @ actual, expected.T @ expected, atol=1e-6)


@pytest.mark.parametrize(
    "query", [text.comment_embeddings, text.truncated_svd, text.review_text_features]
)
def test_empty_tables_return_no_rows(spark, empty, query):
    assert query(spark, empty).collect() == []


def test_long_text_is_truncated_only_when_requested():
    texts = ["word " * 600 + suffix for suffix in ("late", "fine")]
    assert not np.array_equal(*embed_texts(HashingEncoder(), texts))
    assert np.array_equal(*embed_texts(HashingEncoder(), texts, whole_text=False))


def test_onnx_encoder_returns_cls_embedding_on_executors(spark, tmp_path):
    def cls_embedding(words: str) -> np.ndarray:
        return sum(
            WORD_VECTORS[VOCABULARY.index(token)]
            for token in f"[CLS] {words} [SEP]".split()
        )

    expected = {
        None: cls_embedding(""),
        "late": cls_embedding("late"),
        "parcel very late": cls_embedding("parcel [UNK] late"),
        "late late late fine": 0.75 * cls_embedding("late late late")
        + 0.25 * cls_embedding("fine"),
    }
    encoder = OnnxEncoder(*write_tiny_encoder(tmp_path), width=3, max_tokens=5)
    np.testing.assert_allclose(
        embed_texts(encoder, [words or "" for words in expected]),
        list(expected.values()),
    )
    df = frame(spark, "words string", zip(expected))
    for row in (
        embedding.EmbeddedTexts.of(df, "words", encoder).with_embedding(df).collect()
    ):
        np.testing.assert_allclose(row.embedding, expected[row.words])


def test_embedding_dimension_mismatch_raises(tmp_path):
    with pytest.raises(ValueError, match="shape"):
        embed_texts(OnnxEncoder(*write_tiny_encoder(tmp_path)), ["late"])


@pytest.mark.parametrize("query", [text.comment_embeddings, text.review_text_features])
@pytest.mark.parametrize(("whole_text", "different_vectors"), [(True, 2), (False, 1)])
def test_tokens_beyond_context_window_are_used_only_with_whole_text(
    spark, tmp_path, query, whole_text, different_vectors
):
    comments = {"a": "bom " * 512 + "chegou cedo", "b": "bom " * 512 + "nunca veio"}
    folder = write_tables(
        tmp_path,
        shop_orders=[
            {"order_id": order_id, "customer_id": "c"} for order_id in comments
        ],
        order_items=[
            {"order_id": order_id, "order_item_id": 1} for order_id in comments
        ],
        customers=[{"customer_id": "c"}],
        order_reviews=[
            {"src_seq": i, "order_id": order_id, "review_comment_message": comment}
            for i, (order_id, comment) in enumerate(comments.items())
        ],
    )
    vectors_df = query(spark, folder, whole_text=whole_text).drop("src_seq", "order_id")
    assert vectors_df.distinct().count() == different_vectors
