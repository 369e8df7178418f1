"""Per-stage and end-to-end tests for the corpus pipeline. The toxic sentence is synthetic test data."""

import random

import pytest

import corpus_pipeline
from latecast.llm.pieces import decode_pieces
from tests.llm.support import (
    collect_sorted_by_id,
    create_corpus,
    replace_random_words,
    generate_text,
    create_docs,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    file_states,
    frame,
    simulate_interrupted_write,
)

QUESTION = "which planet of the solar system has the most moons known today"


@pytest.fixture
def folder(spark, tmp_path) -> str:
    frame(spark, "item_id bigint, text string", [(1, QUESTION)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    frame(spark, "doc_id bigint, toxic int", [(0, 0), (1, None)]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    return str(tmp_path)


def test_pipeline_applies_every_filter_and_keeps_clean_documents(
    spark, folder, vocabulary
):
    rng = random.Random(11)
    clean_texts = [generate_text(rng, 80) for _ in range(6)]
    texts = [f"{text}\nAll rights reserved." for text in clean_texts]
    texts += [
        f"{generate_text(rng, 30)}. You stupid idiot.",
        clean_texts[0],
        replace_random_words(rng, clean_texts[1], 1),
    ]
    texts += [f"{generate_text(rng, 30)} {QUESTION}?"]
    create_corpus(spark, texts).write.parquet(f"{folder}/documents.parquet")
    corpus_pipeline.main([folder, f"{folder}/tokens"])
    rows = collect_sorted_by_id(
        decode_pieces(spark.read.parquet(f"{folder}/tokens"), vocabulary)
    )
    expected = [(doc_id, text, len(text)) for doc_id, text in enumerate(clean_texts)]
    assert [(row.doc_id, row.decoded, row.n_chars) for row in rows] == expected


def test_interrupted_run_resumes_from_incomplete_stage(
    spark, folder, tmp_path, job_log
):
    create_corpus(
        spark, ["a story", "a story", "You stupid idiot.", QUESTION]
    ).write.parquet(f"{folder}/documents.parquet")
    stages_dir = tmp_path / "stages"
    expected = corpus_pipeline.run_resumable(spark, folder, str(stages_dir)).collect()
    assert [row.doc_id for row in expected] == [0]

    *upstream_dirs, last_stage_dir = (
        stages_dir / name for name, _ in corpus_pipeline.STAGES
    )
    states_before = list(map(file_states, upstream_dirs))
    simulate_interrupted_write(last_stage_dir)
    corpus_pipeline.main([folder, f"{folder}/tokens", "--stages", str(stages_dir)])
    assert spark.read.parquet(f"{folder}/tokens").collect() == expected
    assert list(map(file_states, upstream_dirs)) == states_before
    assert {
        "Stage toxicity kept 3 documents",
        "Stage jaccard_join had kept 2 documents",
    } <= set(job_log.messages)


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stages_preserve_edge_case_rows_and_columns(spark, folder, name, stage):
    rows = [
        (None, None, None),
        (1, "", "s"),
        (None, "no id", "s"),
        (3, generate_text(random.Random(0), 100_000), None),
    ]
    rows += [(2, "a repeated row", "s")] * 2
    docs = with_conflicting_columns(
        create_docs(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    )
    result_df = stage(spark, docs, folder)
    if name == "sentencepiece":
        assert result_df.columns == [
            *docs.drop("text").columns,
            "piece_ids",
            "lossless",
        ]
        assert [row.lossless for row in result_df.collect()] == [True] * len(rows)
    else:
        assert result_df.dtypes == docs.dtypes
        assert_same_rows(
            result_df.select("doc_id", "text", "source"),
            rows[:-1] if name == "jaccard_join" else rows,
        )
    assert stage(spark, create_corpus(spark, []), folder).collect() == []
