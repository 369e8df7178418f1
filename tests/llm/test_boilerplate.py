"""Tests for per-site boilerplate removal."""

import random

from pyspark.sql import functions as F

from latecast.llm.boilerplate import drop_boilerplate, extract_host, strip_boilerplate
from tests.llm import plain
from tests.llm.support import collect_sorted_by_id, create_corpus, create_docs
from tests.support import LARGE_TABLE_CONF, assert_same_rows, get_final_plan, settings


def test_drops_line_only_on_sites_where_it_exceeds_ratio(spark):
    pages = [("small", f"menu\nstory {i}\n\n menu\r") for i in range(3)]
    pages += [("small", "menu"), ("small", None)]
    pages += [("large", "menu\nnews" if i < 3 else f"news {i}") for i in range(6)]
    pages += [("tiny", "menu")] * 2
    docs = create_docs(
        spark, ((doc_id, text, site) for doc_id, (site, text) in enumerate(pages))
    )
    cleaned_df = drop_boilerplate(docs, ratio=0.5)
    rows = [
        (row.text, row.n_lines, row.n_dropped_lines)
        for row in collect_sorted_by_id(cleaned_df)
    ]
    assert rows[2:6] == [
        ("story 2\n", 4, 2),
        ("", 1, 1),
        (None, 0, 0),
        ("menu\nnews", 2, 0),
    ]
    assert rows[-1] == ("menu", 1, 0)
    assert "Python" not in get_final_plan(cleaned_df)


def test_edge_case_rows_match_reference(spark):
    rng = random.Random(9)
    lines = [*map(str, range(40)), *["home", " home\t", "", " ", "é"] * 4]
    texts = [
        None,
        "",
        *("\n".join(rng.choices(lines, k=rng.randrange(8))) for _ in range(300)),
    ]
    rows = [
        (rng.choice([None, *range(50)]), text, rng.choice(["a", "a", "b", "", None]))
        for text in texts
    ]
    rows += rows[:20] + [(1, "\n".join(["home", "unique line"] * 100_000), "a")]
    expected = plain.remove_boilerplate(
        [(site, text) for _, text, site in rows], 0.08, 3
    )
    with settings(spark, LARGE_TABLE_CONF):
        cleaned_df = strip_boilerplate(create_docs(spark, rows), ratio=0.08)
        assert_same_rows(
            cleaned_df,
            [(doc_id, text, site) for (doc_id, _, site), text in zip(rows, expected)],
        )


def test_extracts_normalized_host(spark):
    host_by_url = {
        "HTTPS://me@WWW.Example.org:80/a?b": "example.org",
        "//a.b#c": "a.b",
        "not a url": None,
        None: None,
    }
    assert (
        dict(
            create_corpus(spark, host_by_url)
            .select("text", extract_host(F.col("text")))
            .collect()
        )
        == host_by_url
    )
