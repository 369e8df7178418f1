"""Build a token set for each distinct text in a corpus, ordered by ascending document frequency.

Document frequency is the exact number of distinct texts that contain a token. Exploding to one row per token would
make counting the most expensive step of a similarity join, so tokens are shuffled as arrays. Each block of texts
pre-aggregates its token counts and hash-partitions them into buckets, and each bucket returns to every block the
tokens that occur in more than one text. A block emits each token once, regardless of its frequency. When there are
too many blocks for one task to aggregate, tree aggregation is used: intermediate reducers (relays) each sum the
counts for a subset of the blocks, then distribute the totals back to them.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latecast.llm.arrays import lengths_to_offsets, offsets_to_segment_ids, run_offsets
from latecast.llm.blocks import (
    BLOCK_BYTES,
    block_slices,
    to_list_array,
    iter_text_blocks,
)
from latecast.llm.documents import column, checkpoint_to_parquet, text_bytes
from latecast.llm.words import Tokens

Tokenizer = Callable[[list[bytes]], Tokens]

# Bytes of input text per block and per token bucket. Each must fit in task memory several times over.
_BLOCK_BYTES = 4 << 20
_BUCKET_BYTES = 8 << 20

# Maximum fan-in (blocks or relays) per task, which roughly bounds how often one token can appear in a task's input.
_MAX_SENDERS = 50_000

_COUNTS_SCHEMA = "bucket long, sender long, tokens array<long>, counts array<long>"


@dataclass(frozen=True)
class TokenSets:
    """Two checkpointed DataFrames with one row per distinct text, keyed by ``text_id``.

    ``texts`` has the text's ``digest``, its lowest document id (``first_id``) and its row count (``copies``). ``sets``
    has the set's ``size`` and the ``tokens`` it shares with other texts, rarest first. ``tokens`` is empty if too few
    are shared to meet the similarity threshold.
    """

    texts: DataFrame
    sets: DataFrame


def text_digest(text_col: str) -> Column:
    """Return the binary SHA-256 digest of the text, used as the key for exact deduplication."""
    return F.unhex(F.sha2(text_bytes(text_col), 256))


def build_token_sets(
    docs: DataFrame, tokenize: Tokenizer, min_percent: int, id_col: str, text_col: str
) -> TokenSets:
    """Build the token sets. ``tokens`` is empty if less than ``min_percent`` percent of a set occurs in other texts."""
    distinct_texts = (
        docs.groupBy(text_digest(text_col).alias("digest"))
        .agg(
            F.min(column(id_col).cast("long")).alias("first_id"),
            F.count("*").alias("copies"),
            F.first(text_bytes(text_col)).alias("text"),
        )
        .withColumns(
            {"text_id": F.monotonically_increasing_id(), "bytes": F.length("text")}
        )
    )
    # Text and block ids depend on the partition layout, so checkpoint them before any downstream use.
    texts = checkpoint_to_parquet(
        distinct_texts.mapInArrow(
            _with_block_id, f"{distinct_texts.schema.toDDL()}, block long"
        ),
        "texts",
    )
    total_bytes, num_blocks = texts.agg(
        F.sum("bytes"), F.count_if(F.col("text_id") == F.col("block"))
    ).first()
    num_buckets = max(1, math.ceil((total_bytes or 0) / _BUCKET_BYTES))

    count_tokens = partial(_count_by_block, tokenize=tokenize, buckets=num_buckets)
    shared_counts = _compute_global_counts(
        texts.select("block", "text").mapInArrow(count_tokens, _COUNTS_SCHEMA),
        num_blocks,
    ).drop("bucket")
    sets = (
        texts.select("block", "text_id", "text")
        .groupBy("block")
        .cogroup(
            checkpoint_to_parquet(shared_counts, "shared-tokens").groupBy("sender")
        )
        .applyInArrow(
            lambda block, global_counts: _build_frequency_ordered_sets(
                block, global_counts, tokenize, min_percent
            ),
            "text_id long, size long, tokens array<long>",
        )
    )
    return TokenSets(
        texts.select("text_id", "digest", "first_id", "copies"),
        checkpoint_to_parquet(sets, "sets"),
    )


def _compute_global_counts(counts: DataFrame, num_senders: int) -> DataFrame:
    """Return each sender's tokens that occur in more than one text, with their corpus-wide counts."""
    if num_senders <= _MAX_SENDERS:
        return counts.groupBy("bucket").applyInArrow(_shared_tokens, _COUNTS_SCHEMA)
    num_relays = math.ceil(num_senders / _MAX_SENDERS)
    relayed = checkpoint_to_parquet(
        counts.withColumn("relay", F.pmod(F.xxhash64("sender"), num_relays)),
        "token-counts",
    )
    by_relay = relayed.groupBy("bucket", "relay")
    totals = checkpoint_to_parquet(
        _compute_global_counts(
            by_relay.applyInArrow(_merge_partial_counts, _COUNTS_SCHEMA), num_relays
        ),
        "token-totals",
    )
    return by_relay.cogroup(totals.groupBy("bucket", "sender")).applyInArrow(
        _distribute_totals, _COUNTS_SCHEMA
    )


def _with_block_id(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        yield block.append_column(
            "block", pa.repeat(block["text_id"][0], block.num_rows)
        )


def _tokenize_to_sets(texts: pa.Array | pa.ChunkedArray, tokenize: Tokenizer) -> Tokens:
    slices = block_slices(pc.binary_length(texts).to_numpy(), BLOCK_BYTES)
    parts = [tokenize(texts[row_slice].to_pylist()).distinct() for row_slice in slices]
    sizes = np.concatenate([np.diff(part.offsets) for part in parts])
    return Tokens(
        np.concatenate([part.hashes for part in parts]), lengths_to_offsets(sizes)
    )


def _count_by_block(
    batches: Iterator[pa.RecordBatch], tokenize: Tokenizer, buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in pairwise(run_offsets(batch["block"].to_numpy())):
            sorted_hashes = np.sort(
                _tokenize_to_sets(batch["text"][start:end], tokenize).hashes
            )
            token_offsets = run_offsets(sorted_hashes)
            tokens = sorted_hashes[token_offsets[:-1]]
            token_buckets = (((tokens >> 32) * np.uint64(buckets)) >> 32).view(np.int64)
            bucket_offsets = run_offsets(token_buckets)
            yield pa.record_batch(
                {
                    "bucket": token_buckets[bucket_offsets[:-1]],
                    "sender": pa.repeat(batch["block"][start], len(bucket_offsets) - 1),
                    "tokens": to_list_array(bucket_offsets, tokens.view(np.int64)),
                    "counts": to_list_array(bucket_offsets, np.diff(token_offsets)),
                }
            )


def _flatten_column(table: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(table[name]).to_numpy()


def _sum_by_token(counts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort order of the flattened tokens, the offsets of runs of equal tokens, and each run's total count."""
    tokens = _flatten_column(counts, "tokens")
    sort_order = np.argsort(tokens)
    token_offsets = run_offsets(tokens[sort_order])
    return (
        sort_order,
        token_offsets,
        np.add.reduceat(
            _flatten_column(counts, "counts")[sort_order], token_offsets[:-1]
        ),
    )


def _shared_tokens(bucket: pa.Table) -> pa.Table:
    sort_order, token_offsets, sums = _sum_by_token(bucket)
    totals = np.empty(len(sort_order), np.int64)
    totals[sort_order] = np.repeat(sums, np.diff(token_offsets))
    return _replace_with_totals(bucket, totals)


def _merge_partial_counts(relayed: pa.Table) -> pa.Table:
    """Merge a relay's partial counts for one bucket into a single row."""
    sort_order, token_offsets, sums = _sum_by_token(relayed)
    tokens = _flatten_column(relayed, "tokens")[sort_order[token_offsets[:-1]]]
    return pa.table(
        {
            "bucket": relayed["bucket"][:1],
            "sender": relayed["relay"][:1],
            "tokens": [tokens],
            "counts": [sums],
        }
    )


def _distribute_totals(relayed: pa.Table, answer: pa.Table) -> pa.Table:
    """Map the global counts in ``answer`` back to a relay's senders. Tokens missing from it occur in only one text."""
    lookup_indices = (
        pc.index_in(
            _flatten_column(relayed, "tokens"),
            pa.array(_flatten_column(answer, "tokens")),
        )
        .fill_null(-1)
        .to_numpy()
    )
    return _replace_with_totals(
        relayed, np.append(_flatten_column(answer, "counts"), 1)[lookup_indices]
    )


def _replace_with_totals(counts: pa.Table, totals: np.ndarray) -> pa.Table:
    """Replace the partial counts with ``totals``, dropping tokens that occur in only one text."""
    shared_indices = np.flatnonzero(totals > 1)
    offsets = np.searchsorted(
        shared_indices,
        lengths_to_offsets(pc.list_value_length(counts["tokens"]).to_numpy()),
    )
    list_columns = {
        "tokens": to_list_array(
            offsets, _flatten_column(counts, "tokens")[shared_indices]
        ),
        "counts": to_list_array(offsets, totals[shared_indices]),
    }
    return pa.table(
        {"bucket": counts["bucket"], "sender": counts["sender"], **list_columns}
    ).filter(np.diff(offsets) > 0)


def _build_frequency_ordered_sets(
    block: pa.Table, global_counts: pa.Table, tokenize: Tokenizer, min_percent: int
) -> pa.Table:
    sets = _tokenize_to_sets(block["text"], tokenize)
    tokens = sets.hashes.view(np.int64)
    sizes = np.diff(sets.offsets)
    lookup_indices = (
        pc.index_in(tokens, pa.array(_flatten_column(global_counts, "tokens")))
        .fill_null(-1)
        .to_numpy()
    )
    shared_indices = np.flatnonzero(lookup_indices >= 0)
    shared_sizes = np.diff(np.searchsorted(shared_indices, sets.offsets))
    can_match = 100 * shared_sizes >= min_percent * sizes
    shared_indices = shared_indices[np.repeat(can_match, shared_sizes)]

    # Each set is already in hash order, so the stable sort breaks frequency ties by hash.
    offsets = lengths_to_offsets(shared_sizes * can_match)
    frequency_order = np.lexsort(
        (
            _flatten_column(global_counts, "counts")[lookup_indices[shared_indices]],
            offsets_to_segment_ids(offsets),
        )
    )
    return pa.table(
        {
            "text_id": block["text_id"],
            "size": sizes,
            "tokens": to_list_array(offsets, tokens[shared_indices[frequency_order]]),
        }
    )
