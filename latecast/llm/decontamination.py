"""Find benchmark passages in a corpus by a prefix-filtered set join.

Each window of a benchmark item is a set of shingles, each at its offset. A document window that contains ``needed``
of a window's n shingles must contain one of any n - needed + 1 of them, so only that many, the rarest in the corpus,
are joined: the window's prefix. A joined shingle fixes where the window would lie in the document. Pairs for which
it does not fit there are dropped, and the rest are compared word by word.

The corpus is scanned, but only shingles that pass a Bloom filter of the benchmark are shuffled. The benchmark
itself is joined like any table and may be of any size.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latecast.llm.blocks import make_text_udf, iter_text_blocks
from latecast.llm.bloom import BloomFilter
from latecast.llm.documents import (
    column,
    document_key,
    checkpoint_to_parquet,
    text_bytes,
    unique_column_name,
    with_lookup_columns,
)
from latecast.llm.words import SPLIT_ON_PUNCTUATION, split_words

WINDOW_WORDS = 10
SHINGLE_WORDS = 3

_PROBE_SCHEMA = "key struct<id: long, variant: long>, n_words long, shingle long, position long, context binary"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    containment: float = 1.0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``n_hit`` and ``item_ids``: how many words lie in benchmark windows, and whose those are.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of ASCII letters, digits and non-ASCII characters, with
    A-Z in lower case. A window is ``window_words`` consecutive words of an item, or all words of a shorter one. By
    default it must occur verbatim; a ``containment`` below 1 asks for only that share of its shingles to be in place,
    which tolerates replaced words. ``item_ids`` is a sorted array of strings.

    Null and empty texts have no words, in documents and items alike. An item without an id causes hits but is not
    listed. Repeated items count once, and repeated documents all get the same result.
    """
    probes, occurrences, windows = _search(
        docs, benchmark, window_words, containment, id_col, text_col
    )
    lengths = (
        probes.filter(F.col("shingle").isNull())
        .groupBy("key")
        .agg(F.max("n_words").alias("n_words"))
    )
    hits = occurrences.groupBy("key").agg(
        _count_covered_positions(F.collect_set(F.struct("start", "end"))).alias("n_hit")
    )
    items = (
        occurrences.select("key", "window")
        .distinct()
        .join(windows, "window")
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )

    def results(found: Column) -> dict[str, Column]:
        return {
            "n_words": found["n_words"],
            "n_hit": F.coalesce(found["n_hit"], F.lit(0)),
            "item_ids": F.coalesce(found["item_ids"], F.array()),
        }

    findings = lengths.join(hits, "key", "left").join(items, "key", "left")
    return with_lookup_columns(docs, document_key(id_col, text_col), findings, results)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    containment: float = 1.0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The rows in which ``find_contamination`` finds no hit, unchanged. Null and empty texts stay."""
    _, occurrences, _ = _search(
        docs, benchmark, window_words, containment, id_col, text_col
    )
    name = unique_column_name(docs, "contaminated")
    # Once stored, the keys have a known size, and where they are few the corpus is not shuffled to meet them.
    contaminated = checkpoint_to_parquet(
        occurrences.select(F.col("key").alias(name)).distinct(), "contaminated"
    )
    return docs.join(
        contaminated, document_key(id_col, text_col) == F.col(name), "left_anti"
    )


def _search(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    containment: float,
    id_col: str,
    text_col: str,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The documents' probes, the verified occurrences of windows, and the items of each window."""
    if window_words < 1 or not 0 < containment <= 1:
        raise ValueError(
            "window_words must be at least 1, and containment above 0 and at most 1"
        )
    corpus = docs.select(
        document_key(id_col, text_col).alias("key"), text_bytes(text_col).alias("text")
    )
    windows = checkpoint_to_parquet(
        _build_benchmark_windows(benchmark, window_words), "windows"
    )
    shingles = checkpoint_to_parquet(
        _build_window_shingles(windows, containment), "window-shingles"
    )
    sizes = [
        row.shingle_words
        for row in shingles.select("shingle_words").distinct().collect()
    ]

    count = partial(
        _count_shingles, sizes=sizes, wanted=BloomFilter.of(shingles, "shingle")
    )
    frequencies = (
        corpus.select("text")
        .mapInArrow(count, "shingle long, frequency long")
        .groupBy("shingle")
        .agg(F.sum("frequency").alias("frequency"))
    )
    prefixes = checkpoint_to_parquet(
        _select_prefix_shingles(shingles, frequencies), "prefixes"
    )

    probe = partial(
        _probe_shingles,
        sizes=sizes,
        wanted=BloomFilter.of(prefixes, "shingle"),
        reach=window_words - 1,
    )
    probes = checkpoint_to_parquet(corpus.mapInArrow(probe, _PROBE_SCHEMA), "probes")
    return (
        probes,
        _verify_candidates(probes.join(prefixes, "shingle"), window_words - 1),
        windows,
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Distinct pairs of ``item_id`` and ``window``, the window's words joined by single spaces."""

    def windows_of(texts: list[bytes]) -> Iterator[list[bytes]]:
        for text in texts:
            words = text.translate(SPLIT_ON_PUNCTUATION).split()
            count = max(len(words) - window_words + 1, min(len(words), 1))
            yield [
                b" ".join(words[first : first + window_words]) for first in range(count)
            ]

    windows = make_text_udf(windows_of, pa.list_(pa.binary()))(text_bytes("text"))
    item_id = column("item_id").cast("string").alias("item_id")
    return benchmark.select(item_id, F.explode(windows).alias("window")).distinct()


def _build_window_shingles(windows: DataFrame, containment: float) -> DataFrame:
    """One row per distinct window and shingle, with what is needed to bound and verify the window."""

    def hashes_of(texts: list[bytes], sizes: pa.Array) -> list[np.ndarray]:
        words = split_words(texts, SPLIT_ON_PUNCTUATION).tokens
        by_size = {size: words.shingles(size) for size in sizes.unique().to_pylist()}
        shingles = [by_size[size] for size in sizes.to_pylist()]
        return [
            own.hashes[own.offsets[at] : own.offsets[at + 1]].view(np.int64)
            for at, own in enumerate(shingles)
        ]

    hashes = make_text_udf(hashes_of, pa.list_(pa.int64()))("window", "shingle_words")
    return (
        windows.select("window")
        .distinct()
        .selectExpr(
            "window",
            "size(split(string(window), ' ')) AS length",
            f"least(length, {SHINGLE_WORDS}) AS shingle_words",
            "length - shingle_words + 1 AS n_shingles",
            f"ceil({containment} * n_shingles) AS needed",
        )
        .select("*", F.posexplode(hashes).alias("offset", "shingle"))
    )


def _select_prefix_shingles(shingles: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Each window's prefix, less the shingles that the corpus lacks: those use up the prefix and join nothing."""
    by_rarity = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("frequency"), "shingle", "offset"
    )
    return (
        shingles.join(frequencies, "shingle", "left")
        .withColumn("rarity_rank", F.row_number().over(by_rarity))
        .filter("rarity_rank <= n_shingles - needed + 1 AND frequency IS NOT NULL")
        .drop("rarity_rank", "frequency")
    )


def _count_shingles(
    batches: Iterator[pa.RecordBatch], sizes: Sequence[int], wanted: BloomFilter
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        words = split_words(block["text"].to_pylist(), SPLIT_ON_PUNCTUATION).tokens
        for size in sizes:
            hashes = words.shingles(size).hashes
            found, counts = np.unique(
                hashes[wanted.passing(hashes)], return_counts=True
            )
            yield pa.record_batch(
                {"shingle": found.view(np.int64), "frequency": counts}
            )


def _probe_shingles(
    batches: Iterator[pa.RecordBatch],
    sizes: Sequence[int],
    wanted: BloomFilter,
    reach: int,
) -> Iterator[pa.RecordBatch]:
    """A row per document with its length, and one per wanted shingle with the ``reach`` words on either side."""
    for block in iter_text_blocks(batches):
        words = split_words(block["text"].to_pylist(), SPLIT_ON_PUNCTUATION)
        bounds = words.tokens.offsets
        lengths = pa.record_batch({"key": block["key"], "n_words": np.diff(bounds)})
        nothing = pa.nulls(block.num_rows)
        yield _append_probe_columns(lengths, nothing, nothing, nothing)
        for size in sizes:
            shingles = words.tokens.shingles(size)
            found = wanted.passing(shingles.hashes)
            owners = np.searchsorted(shingles.offsets, found, side="right") - 1
            positions = found - shingles.offsets[owners]
            firsts = bounds[owners] + np.maximum(positions - reach, 0)
            lasts = np.minimum(
                bounds[owners] + positions + reach, bounds[owners + 1] - 1
            )
            contexts = [
                words.data[start:end]
                for start, end in zip(words.starts[firsts], words.ends[lasts])
            ]
            yield _append_probe_columns(
                lengths.take(owners),
                shingles.hashes[found].view(np.int64),
                positions,
                contexts,
            )


def _append_probe_columns(
    rows: pa.RecordBatch, shingles: Sequence, positions: Sequence, contexts: Sequence
) -> pa.RecordBatch:
    return (
        rows.append_column("shingle", pa.array(shingles, pa.int64()))
        .append_column("position", pa.array(positions, pa.int64()))
        .append_column("context", pa.array(contexts, pa.binary()))
    )


def _verify_candidates(candidates: DataFrame, reach: int) -> DataFrame:
    """The candidates that pass the length and positional bounds and whose words bear out the hashes."""
    in_place = (
        "at -> slice(found, at, shingle_words) = slice(wanted, at, shingle_words)"
    )
    return (
        candidates.selectExpr(
            "*", "position - offset AS start", "start + length AS end"
        )
        .filter("length <= n_words AND start >= 0 AND end <= n_words")
        .selectExpr(
            "*",
            "split(string(window), ' ') AS wanted",
            f"slice(split(string(context), ' +'), greatest(least(position, {reach}) - offset + 1, 1), length) AS found",
        )
        .filter(
            f"IF(needed = n_shingles, found = wanted, size(filter(sequence(1, n_shingles), {in_place})) >= needed)"
        )
        .select("key", "window", "start", "end")
    )


def _count_covered_positions(spans: Column) -> Column:
    """How many positions an array of (start, end) covers."""

    def add(state: Column, span: Column) -> Column:
        end = F.greatest(state["end"], span["end"])
        count = state["count"] + end - F.greatest(state["end"], span["start"])
        return F.struct(count.alias("count"), end.alias("end"))

    return F.aggregate(
        F.sort_array(spans), F.expr("named_struct('count', 0L, 'end', 0L)"), add
    )["count"]
