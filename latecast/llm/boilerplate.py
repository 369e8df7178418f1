"""Remove boilerplate lines that a site repeats across many of its pages, such as menus, footers and notices.

Line frequency is computed per site, so a small site's footer is removed even though it is rare in the corpus, while a
sentence that many sites quote once is kept. Only built-in functions are used. Lines are reduced to 64-bit hashes and
partially aggregated before the shuffle, so neither a huge site nor a very common line causes partition skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latecast.llm.documents import (
    column,
    document_key,
    checkpoint_to_parquet,
    with_lookup_columns,
)
from latecast.operators.lookups import prepare_for_skew_join

DEFAULT_RATIO = 0.02
DEFAULT_MIN_PAGES = 3


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL without a leading ``www.``, or null if there is no host."""
    host = F.regexp_extract(
        F.lower(url),
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?([^/?#:\s]+)",
        1,
    )
    return F.nullif(host, F.lit(""))


def drop_boilerplate(
    docs: DataFrame,
    ratio: float = DEFAULT_RATIO,
    min_pages: int = DEFAULT_MIN_PAGES,
    site_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove each site's boilerplate lines from its texts, and add ``n_lines`` and ``n_dropped_lines``.

    A line is boilerplate if it appears on more than ``ratio`` of the site's pages and on at least ``min_pages`` pages.
    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns. Blank lines are kept.

    Every row counts as a page, including duplicate rows and null texts, and a line counts once per page. Rows with a
    null site are treated as one site. No rows are dropped: a text containing only boilerplate becomes empty. A null
    text stays null and, like an empty one, has zero lines.
    """

    def build_output_columns(match: Column) -> dict[str, Column]:
        text = column(text_col)
        return {
            text_col: _remove_lines(text, match["positions"]),
            "n_lines": F.when(
                text != "", F.regexp_count(text, F.lit("\n")) + 1
            ).otherwise(0),
            "n_dropped_lines": F.coalesce(F.array_size(match["positions"]), F.lit(0)),
        }

    key = document_key(id_col, site_col, text_col)
    return with_lookup_columns(
        docs,
        key,
        _find_boilerplate_positions(docs, key, ratio, min_pages, site_col, text_col),
        build_output_columns,
    )


def strip_boilerplate(
    docs: DataFrame,
    ratio: float = DEFAULT_RATIO,
    min_pages: int = DEFAULT_MIN_PAGES,
    site_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Like ``drop_boilerplate``, but only rewrite the text, without adding columns."""
    key = document_key(id_col, site_col, text_col)
    positions_df = _find_boilerplate_positions(
        docs, key, ratio, min_pages, site_col, text_col
    )
    text = column(text_col)
    return with_lookup_columns(
        docs,
        key,
        positions_df,
        lambda match: {text_col: _remove_lines(text, match["positions"])},
    )


def _find_boilerplate_positions(
    docs: DataFrame,
    key: Column,
    ratio: float,
    min_pages: int,
    site_col: str,
    text_col: str,
) -> DataFrame:
    """Return the ``positions`` of the boilerplate lines for each page that has any."""
    pages_df = docs.select(
        key.alias("key"),
        F.xxhash64(column(site_col)).alias("site"),
        F.transform(F.split(column(text_col), "\n"), _line_hash).alias("lines"),
    )
    pages_df = checkpoint_to_parquet(pages_df, "line-hashes")
    return (
        pages_df.select("key", "site", F.posexplode("lines").alias("position", "line"))
        .join(
            checkpoint_to_parquet(
                _find_boilerplate_lines(pages_df, ratio, min_pages), "boilerplate"
            ),
            ["line", "site"],
            "left_semi",
        )
        .groupBy("key")
        .agg(F.collect_set("position").alias("positions"))
    )


def _line_hash(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(" \t\r"))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _find_boilerplate_lines(
    pages_df: DataFrame, ratio: float, min_pages: int
) -> DataFrame:
    page_counts_df = pages_df.groupBy("site").agg(F.count("*").alias("site_pages"))
    return (
        pages_df.select("site", F.explode(F.array_distinct("lines")).alias("line"))
        .groupBy("line", "site")
        .agg(F.count("line").alias("pages"))
        .filter(F.col("pages") >= min_pages)
        .join(prepare_for_skew_join(page_counts_df, "site"), "site")
        .filter(F.col("pages") / F.col("site_pages") > ratio)
        .select("line", "site")
    )


def _remove_lines(text: Column, positions: Column) -> Column:
    """Remove the lines at the given positions, in time linear in the text length."""

    def filter_lines(lines: Column) -> Column:
        return F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), positions),
            lambda i: lines[i],
        )

    # Bind the split result to a lambda argument so that the text is split once instead of once per line.
    remaining_lines = F.transform(F.array(F.split(text, "\n")), filter_lines)[0]
    return F.when(positions.isNull(), text).otherwise(
        F.array_join(remaining_lines, "\n")
    )
