"""Exact substring deduplication: remove long byte strings seen earlier in the corpus, using partitioned suffix arrays.

A suffix array of the full corpus does not fit on one machine, so the work is partitioned without losing any matches:

1. Each window of ``min_length`` bytes selects an anchor within it based only on its content (a minimizer), so identical
   windows select identical anchors. Adjacent windows with the same anchor form a fragment, shorter than two windows.
2. Fragments with a unique anchor cannot match and are dropped. Identical fragments are deduplicated, keeping the first.
3. Fragments are shuffled by anchor. Each task streams its sorted partition, trims the parts that cannot match, and
   indexes one bounded collection of fragments at a time, column by column (``bwt``). Adjacent index entries with a
   common prefix of ``min_length`` bytes are identical windows.
4. Fragments of a skewed anchor are split again with longer anchors, which spreads them over more groups. In the final
   pass the anchor is the whole window, so a collection never exceeds ``max_group`` fragments plus one block.

Fragments are treated as identical if both the 64-bit hash of the anchor and the 64-bit hash of all their bytes match.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latecast.concurrency import get_shuffle_partitions, repartition_for_parallelism
from latecast.llm.arrays import (
    BYTE_MASKS,
    GOLDEN_RATIO_64,
    sliding_uint64,
    hash_spans,
    merge_spans,
    lengths_to_offsets,
    run_offsets,
)
from latecast.llm.blocks import (
    make_text_udf,
    iter_text_blocks,
    iter_group_aligned_blocks,
)
from latecast.llm.bwt import build_index
from latecast.llm.documents import (
    document_key,
    checkpoint_to_parquet,
    text_bytes,
    with_lookup_columns,
)
from latecast.operators.lookups import prepare_for_skew_join

MIN_LENGTH = 100
MAX_GROUP_SIZE = 2_000

# Long texts are split into overlapping chunks to bound the size of the arrays allocated for a single text.
_CHUNK_BYTES = 1 << 16
_BLOCK_BYTES = 1 << 17

# A chunk is keyed by its document key and its offset in the document; a fragment also by its start in the chunk.
_CHUNK_KEY = ["id", "variant", "offset"]
_FRAGMENT_SCHEMA = "id long, variant long, offset long, start long, length long, anchor long, digest long"
_SPAN_SCHEMA = "id long, variant long, start long, end long"
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_DEDUPED_TEXT_TYPE = pa.struct(
    [("kept", pa.binary()), ("removed_spans", pa.list_(_SPAN_TYPE))]
)


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    max_group: int = MAX_GROUP_SIZE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``removed_spans``, the maximal runs of repeated bytes, and ``kept``, the remaining bytes of the text.

    A byte is repeated if it lies in a substring of ``min_length`` bytes that also occurs earlier: in a document with a
    smaller id, or at a smaller offset in the same document. Substrings are matched against the original input, may
    overlap, and never cross document boundaries. A span can end inside a multi-byte character, so ``kept`` is binary;
    use ``decode_kept_text`` to convert it back to a string. ``max_group`` only affects how the work is partitioned.

    Null text is treated as empty. Null ids sort first, and different texts with the same id are ordered by hash.
    Rows with the same id and text are treated as one document and all receive the same result.
    """
    if min_length < 1 or max_group < 1:
        raise ValueError("min_length and max_group must be at least 1")
    key = document_key(id_col, text_col)
    chunks = _split_into_chunks(
        docs.select(key.alias("key"), text_bytes(text_col).alias("text")), min_length
    )
    spans = (
        reduce(
            DataFrame.unionByName, _find_repeated_spans(chunks, min_length, max_group)
        )
        .groupBy("id", "variant")
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
        .select(F.struct("id", "variant").alias("key"), "spans")
    )

    def build_output_columns(lookup_row: Column) -> dict[str, Column]:
        deduped = make_text_udf(_remove_spans, _DEDUPED_TEXT_TYPE)(
            text_bytes(text_col), lookup_row["spans"]
        )
        return {name: deduped[name] for name in _DEDUPED_TEXT_TYPE.names}

    return with_lookup_columns(
        docs, key, checkpoint_to_parquet(spans, "repeated-spans"), build_output_columns
    )


def decode_kept_text(kept: Column) -> Column:
    """Decode the ``kept`` bytes as UTF-8, substituting the replacement character for truncated characters."""
    return F.make_valid_utf8(kept.cast("string"))


def _split_into_chunks(corpus: DataFrame, min_length: int) -> DataFrame:
    """Split the texts into overlapping chunks so that every window lies in exactly one chunk."""
    return (
        corpus.filter(F.length("text") >= min_length)
        .selectExpr(
            "key.*",
            "text",
            f"explode(sequence(0L, length(text) - {min_length}, {_CHUNK_BYTES})) AS offset",
        )
        .selectExpr(
            *_CHUNK_KEY,
            f"substring(text, int(offset) + 1, {_CHUNK_BYTES + min_length - 1}) AS text",
        )
    )


def _find_repeated_spans(
    chunks: DataFrame, min_length: int, max_group: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of possibly overlapping spans whose union covers the repeated bytes."""
    for anchor_length in sorted(
        {max(1, min_length // 3), max(1, min_length * 4 // 5), min_length}
    ):
        duplicate_spans, distinct_fragments = _deduplicate_fragments(
            _find_shared_fragments(chunks, min_length, anchor_length)
        )
        yield checkpoint_to_parquet(duplicate_spans, "copies")
        fragments = checkpoint_to_parquet(
            _with_fragment_bytes(distinct_fragments, chunks), "collection"
        )
        is_skewed = (F.col("group_size") > max_group) & F.lit(
            anchor_length < min_length
        )
        yield (
            repartition_for_parallelism(
                fragments.filter(~is_skewed),
                get_shuffle_partitions(chunks.sparkSession),
                "anchor",
            )
            .sortWithinPartitions("anchor")
            .mapInArrow(
                partial(_find_duplicate_windows, min_length=min_length), _SPAN_SCHEMA
            )
        )
        chunks = fragments.filter(is_skewed).select(*_CHUNK_KEY, "text")
        if chunks.isEmpty():
            return


def _find_shared_fragments(
    chunks: DataFrame, min_length: int, anchor_length: int
) -> DataFrame:
    """Return the fragments whose anchor occurs more than once, without their bytes."""
    fragments = chunks.mapInArrow(
        partial(_extract_fragments, min_length=min_length, anchor_length=anchor_length),
        _FRAGMENT_SCHEMA,
    )
    shared_anchors = checkpoint_to_parquet(
        fragments.groupBy("anchor").count().filter("count > 1").select("anchor"),
        "anchors",
    )
    return checkpoint_to_parquet(
        fragments.join(shared_anchors, "anchor", "left_semi"), "fragments"
    )


def _deduplicate_fragments(fragments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the spans of duplicate fragments, and the first occurrences sharing an anchor with a different fragment."""
    location = F.struct(
        "id",
        "variant",
        F.expr("offset + start AS position"),
        "offset",
        "start",
        "length",
    )
    first_occurrences = checkpoint_to_parquet(
        fragments.groupBy("digest", "anchor").agg(F.min(location).alias("first")),
        "first-fragments",
    )
    duplicate_spans = (
        fragments.join(first_occurrences, ["digest", "anchor"])
        .filter(location != F.col("first"))
        .select(
            "id",
            "variant",
            F.expr("offset + start").alias("start"),
            F.expr("offset + start + length AS end"),
        )
    )
    group_sizes = (
        first_occurrences.groupBy("anchor")
        .agg(F.count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    return duplicate_spans, first_occurrences.join(
        prepare_for_skew_join(group_sizes, "anchor"), "anchor"
    ).select("anchor", "group_size", "first.*")


def _with_fragment_bytes(fragments: DataFrame, chunks: DataFrame) -> DataFrame:
    """Extract each fragment's bytes from its chunk. Each output row can itself be used as a chunk."""
    chunk_key = F.struct(*_CHUNK_KEY).alias("piece")
    fragments_by_chunk = fragments.groupBy(chunk_key).agg(
        F.collect_list(F.struct("anchor", "group_size", "start", "length")).alias(
            "fragments"
        )
    )
    return (
        chunks.select(chunk_key, "text")
        .join(fragments_by_chunk, "piece")
        .select("piece.*", "text", F.inline("fragments"))
        .withColumn("text", F.expr("substring(text, int(start) + 1, int(length))"))
        .withColumn("offset", F.expr("offset + start"))
        .select("anchor", "group_size", *_CHUNK_KEY, "text")
        .distinct()
    )


class _BlockFragments:
    """Fragments of a block's texts, as spans of the concatenated ``data``, each with its row index and anchor hash."""

    def __init__(self, block: pa.RecordBatch, min_length: int, anchor_length: int):
        texts = block["text"].to_pylist()
        self.data = b"".join(texts)
        self.bounds = lengths_to_offsets([len(text) for text in texts])
        anchor_positions = _find_anchor_positions(self.data, min_length, anchor_length)

        is_boundary = np.ones(len(anchor_positions) + 1, bool)
        is_boundary[1:-1] = anchor_positions[1:] != anchor_positions[:-1]
        is_boundary[self.bounds[:-1]] = True
        boundaries = np.flatnonzero(is_boundary)
        rows = np.searchsorted(self.bounds, boundaries[:-1], side="right") - 1
        ends = np.minimum(boundaries[1:] + min_length - 1, self.bounds[rows + 1])
        valid_indices = np.flatnonzero(ends - boundaries[:-1] >= min_length)
        self.owners = rows[valid_indices]
        self.starts = boundaries[valid_indices]
        self.ends = ends[valid_indices]
        self.anchors = hash_spans(
            self.data,
            anchor_positions[self.starts],
            anchor_positions[self.starts] + anchor_length,
        )


def _extract_fragments(
    batches: Iterator[pa.RecordBatch], min_length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        fragments = _BlockFragments(block, min_length, anchor_length)
        fragment_columns = {
            "start": fragments.starts - fragments.bounds[fragments.owners],
            "length": fragments.ends - fragments.starts,
            "anchor": fragments.anchors.view(np.int64),
            "digest": hash_spans(fragments.data, fragments.starts, fragments.ends).view(
                np.int64
            ),
        }
        yield pa.record_batch(
            {
                **{name: block[name].take(fragments.owners) for name in _CHUNK_KEY},
                **fragment_columns,
            }
        )


def _trim_fragments(block: pa.RecordBatch, min_length: int) -> pa.RecordBatch:
    """Trim or drop fragments where a much longer anchor is unique, since those windows cannot match.

    Most fragments share only a common phrase or short line, and indexing a fragment is quadratic in its length.
    """
    subfragments = _BlockFragments(block, min_length, min_length - min_length // 16)
    _, anchor_ids, counts = np.unique(
        subfragments.anchors, return_inverse=True, return_counts=True
    )
    shared = np.flatnonzero(counts[anchor_ids] > 1)
    runs = run_offsets(subfragments.owners[shared])
    rows = subfragments.owners[shared[runs[:-1]]]
    starts = subfragments.starts[shared[runs[:-1]]]
    ends = subfragments.ends[shared[runs[1:] - 1]]
    trimmed_columns = {
        "offset": block["offset"].to_numpy()[rows] + starts - subfragments.bounds[rows],
        "text": pa.array(
            [
                subfragments.data[start:end]
                for start, end in zip(starts.tolist(), ends.tolist())
            ],
            pa.binary(),
        ),
    }
    return pa.record_batch(
        {
            **{name: block[name].take(rows) for name in ("anchor", "id", "variant")},
            **trimmed_columns,
        }
    )


def _find_anchor_positions(
    data: bytes, min_length: int, anchor_length: int
) -> np.ndarray:
    """Return each window's anchor start (minimizer): the leftmost position whose leading bytes have the lowest hash."""
    position_mask = np.uint64((1 << 32) - 1)
    num_positions = len(data) - anchor_length + 1
    sort_keys = (
        sliding_uint64(data)[:num_positions] & BYTE_MASKS[min(anchor_length, 8)]
    ) * GOLDEN_RATIO_64
    sort_keys &= ~position_mask
    sort_keys |= np.arange(num_positions, dtype=np.uint64)
    current_width = 1
    target_width = min_length - anchor_length + 1
    while current_width < target_width:
        step = min(current_width, target_width - current_width)
        sort_keys = np.minimum(sort_keys[:-step], sort_keys[step:])
        current_width += step
    return (sort_keys & position_mask).view(np.int64)


def _find_duplicate_windows(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    """Index each collection of fragments and yield the spans of duplicate windows, excluding first occurrences."""
    sort_keys = [(name, "ascending") for name in _CHUNK_KEY]
    trimmed_blocks = (
        _trim_fragments(groups, min_length)
        for groups in iter_group_aligned_blocks(batches, "anchor", _BLOCK_BYTES)
    )
    for block in iter_group_aligned_blocks(trimmed_blocks, "anchor", _BLOCK_BYTES):
        block = block.take(pc.sort_indices(block, sort_keys, null_placement="at_start"))
        texts = block["text"].to_pylist()
        offsets = lengths_to_offsets([len(text) for text in texts])
        index = build_index(texts)

        equals_previous = index.lcp >= min_length
        matched = np.flatnonzero(equals_previous | np.roll(equals_previous, -1))
        window_starts = index.suffixes[matched]
        window_rows = np.searchsorted(offsets, window_starts, side="right") - 1
        # Pack each corpus position into one integer: the document's first row (high bits) and byte offset (low bits).
        positions = (
            (_first_row_per_document(block)[window_rows] << 32)
            + block["offset"].to_numpy()[window_rows]
            + window_starts
            - offsets[window_rows]
        )
        is_group_start = ~equals_previous[matched]
        first_positions = np.minimum.reduceat(
            positions, np.flatnonzero(is_group_start)
        )[np.cumsum(is_group_start) - 1]
        duplicate_positions = positions[positions > first_positions]

        starts, ends = merge_spans(
            duplicate_positions, duplicate_positions + min_length
        )
        rows = starts >> 32
        key_columns = {name: block[name].take(rows) for name in ("id", "variant")}
        yield pa.record_batch(
            {**key_columns, "start": starts - (rows << 32), "end": ends - (rows << 32)}
        )


def _first_row_per_document(block: pa.RecordBatch) -> np.ndarray:
    """Return, for each row, the index of the first row of the same document."""
    first_rows: dict[tuple, int] = {}
    keys = zip(block["id"].to_pylist(), block["variant"].to_pylist())
    return np.array([first_rows.setdefault(key, row) for row, key in enumerate(keys)])


def _remove_spans(
    texts: list[bytes], spans: pa.Array
) -> Iterator[tuple[bytes, list[tuple[int, int]]]]:
    for text, doc_spans in zip(texts, spans):
        if not doc_spans.is_valid:
            yield text, []
            continue
        starts, ends = (
            offsets.tolist()
            for offsets in merge_spans(
                *(field.to_numpy() for field in doc_spans.values.flatten())
            )
        )
        yield b"".join(
            text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
        ), list(zip(starts, ends))
