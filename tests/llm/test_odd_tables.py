"""Contract tests for every operator: edge-case rows and columns are preserved, and empty input gives empty output."""

import random

import pytest
from pyspark.sql import functions as F

from latecast.llm.boilerplate import drop_boilerplate
from latecast.llm.decontamination import find_contamination
from latecast.llm.documents import column
from latecast.llm.near_duplicates import build_shingle_join
from latecast.llm.pieces import encode_pieces
from latecast.llm.pii import redact_personal_data
from latecast.llm.repeats import remove_repeats
from latecast.llm.secret_scan import redact_secrets
from latecast.llm.sharding import assign_shards
from latecast.llm.spot_signatures import with_fingerprints
from latecast.llm.toxicity import score_toxicity
from tests.llm.support import (
    create_corpus,
    generate_text,
    create_docs,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, frame

# Maps each test ID to (operator, fixtures passed as arguments, added columns).
OPERATORS = {
    "pii": (redact_personal_data, ["pii_model"], ["spans", "redacted"]),
    "secrets": (redact_secrets, ["secret_model"], ["spans", "redacted"]),
    "contamination": (find_contamination, ["items"], ["n_words", "n_hit", "item_ids"]),
    "toxicity": (score_toxicity, ["grammar"], ["toxicity", "worst_clause"]),
    "shards": (lambda docs: assign_shards(docs, 4), [], ["shard", "slot"]),
    "repeats": (remove_repeats, [], ["kept", "removed_spans"]),
    "near_duplicates": (build_shingle_join().groups, [], ["set_size", "component_id"]),
    "pieces": (encode_pieces, ["vocabulary"], ["piece_ids", "lossless"]),
    "boilerplate": (drop_boilerplate, [], ["n_lines", "n_dropped_lines"]),
    "fingerprints": (with_fingerprints, [], ["fingerprint"]),
}


@pytest.fixture
def items(spark):
    return frame(spark, "item_id bigint, text string", [(1, "repeated row")])


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_edge_case_rows_and_columns_and_handles_empty_input(
    spark, request, name
):
    operator, fixtures, added_columns = OPERATORS[name]
    args = [request.getfixturevalue(fixture) for fixture in fixtures]
    rows = [
        (None, None, None),
        (1, "", "s"),
        *[(2, "a repeated row", "s")] * 2,
        (2, "same id", None),
    ]
    rows += [
        (None, "no id", "s"),
        (-(2**63), "\0 \n😀", ""),
        (2**63 - 1, generate_text(random.Random(0), 150_000), "s"),
    ]
    base_docs = create_docs(spark, [*rows, (3, "w" * 300_000, "s")])
    docs = with_conflicting_columns(base_docs)

    result_df = operator(
        docs.withColumn(added_columns[0].upper(), F.lit("replaced")), *args
    )
    assert result_df.columns == docs.columns + added_columns
    result_rows = result_df.collect()
    assert_same_rows((row[: len(docs.columns)] for row in result_rows), docs)
    assert all(row[added_columns[0]] != "replaced" for row in result_rows)

    empty_df = operator(create_corpus(spark, []), *args)
    assert (
        empty_df.collect() == []
        and empty_df.dtypes == result_df.select(*map(column, empty_df.columns)).dtypes
    )
