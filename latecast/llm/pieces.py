"""Encode texts as sampled SentencePiece segmentations, and decode them losslessly.

Subword regularization (Kudo, 2018) trains on a different segmentation each epoch. Segmentations are sampled exactly
by forward filtering and backward sampling: a forward pass over the lattice sums the path weights up to each position,
and a backward pass samples each piece in proportion to the weight of the paths through it. Every random value is a
hash of the seed, the row key and the position, so the output is deterministic across clusters and task retries.

The lattice can be split wherever two adjacent bytes never occur together in a piece, such as before a space. The
resulting segments are independent, so they are processed in one vectorized pass, and duplicates share a forward pass.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latecast.functions.hashing import DEFAULT_SEED, key_hash
from latecast.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from latecast.llm.blocks import BLOCK_BYTES, block_slices, to_list_array, make_text_udf
from latecast.llm.documents import column, text_bytes, with_derived_columns
from latecast.llm.piece_vocabulary import BOUNDARY_SYMBOL, LatticeTables, Vocabulary

ALPHA = 0.5

# Longer segments, such as a long run of one letter, are split at a character boundary so they cannot stall a task.
MAX_SEGMENT_BYTES = 1024

_SAMPLING_BLOCK_BYTES = 2 << 20
_ENCODING_TYPE = pa.struct(
    [("piece_ids", pa.list_(pa.int32())), ("lossless", pa.bool_())]
)


def encode_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    alpha: float = ALPHA,
    seed: int = DEFAULT_SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add sampled ``piece_ids`` and ``lossless``, a round-trip check that should always be true.

    A segmentation is sampled in proportion to its probability raised to ``alpha``: 0 samples uniformly, and a large
    value gives the most likely one. Use a different ``seed`` for each epoch. As in SentencePiece, a space is prepended
    to the text. No normalization is applied, and text that no piece covers falls back to bytes.

    A null text gets null ids and an empty text gets an empty array. A null id is treated like any other key, and rows
    with the same id and text get the same piece ids. No shuffle is required.
    """
    if alpha < 0:
        raise ValueError(f"alpha must not be negative, but is {alpha}")
    tables = LatticeTables(vocabulary, alpha)
    decode_tables = vocabulary.spellings()

    def encode(texts: list[bytes], keys: pa.Array) -> pa.Array:
        ids = sample_pieces(texts, keys.to_numpy().view(np.uint64), tables)
        lossless = [
            decoded == text
            for decoded, text in zip(_decode_ids(ids, *decode_tables), texts)
        ]
        return pa.StructArray.from_arrays(
            [ids, pa.array(lossless)], fields=list(_ENCODING_TYPE)
        )

    def build_columns(encoding: Column) -> dict[str, Column]:
        piece_ids = F.when(column(text_col).isNotNull(), encoding["piece_ids"])
        return {"piece_ids": piece_ids, "lossless": encoding["lossless"]}

    row_key = key_hash([column(id_col)], "pieces", seed)
    return with_derived_columns(
        docs,
        make_text_udf(encode, _ENCODING_TYPE, _SAMPLING_BLOCK_BYTES)(
            text_bytes(text_col), row_key
        ),
        build_columns,
    )


def decode_pieces(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "piece_ids"
) -> DataFrame:
    """Add ``decoded``, the text decoded from the piece ids, without the leading space added during encoding.

    A null array decodes to null. Control ids produce no output; a null or unknown id produces a replacement character.
    """
    decode_tables = vocabulary.spellings()

    def decode(ids: pa.Array) -> pa.Array:
        blocks = block_slices(ids.value_lengths().fill_null(0).to_numpy(), BLOCK_BYTES)
        return pa.array(
            [
                text
                for block in blocks
                for text in _decode_ids(ids[block], *decode_tables)
            ],
            pa.binary(),
        )

    decoded = F.arrow_udf(decode, "binary")(column(ids_col)).cast("string")
    return df.withColumn("decoded", F.when(column(ids_col).isNotNull(), decoded))


def sample_pieces(
    texts: list[bytes], keys: np.ndarray, tables: LatticeTables
) -> pa.Array:
    """Sample one list of piece ids per text, seeded by the text's unsigned key."""
    prefixed_texts = [b" " + text if text else text for text in texts]
    data = b"".join(prefixed_texts)
    text_bounds = lengths_to_offsets([len(text) for text in prefixed_texts])
    segment_bounds = _find_segment_bounds(data, text_bounds, tables)
    # Subtract each text's start offset so that random values depend on the position in the text, not in the batch.
    seeds = (keys - text_bounds[:-1].view(np.uint64) * GOLDEN_RATIO_64)[
        offsets_to_segment_ids(np.searchsorted(segment_bounds, text_bounds))
    ]

    piece_ending_at = np.full(len(data), -1, np.int32)
    for block in block_slices(np.diff(segment_bounds), 2 * _SAMPLING_BLOCK_BYTES):
        offsets = segment_bounds[block.start : block.stop + 1]
        segments = pa.Array.from_buffers(
            pa.large_binary(),
            len(offsets) - 1,
            [None, *map(pa.py_buffer, (offsets, data))],
        )
        encoded = segments.dictionary_encode()
        longest_ids, arc_cdfs, end_nodes = _filter_forward(encoded.dictionary, tables)
        nodes = end_nodes[encoded.indices.to_numpy()]
        _sample_backward(
            longest_ids,
            arc_cdfs,
            nodes,
            offsets[1:] - 1,
            seeds[block],
            tables,
            piece_ending_at,
        )
    piece_ends = np.flatnonzero(piece_ending_at >= 0)
    return to_list_array(
        np.searchsorted(piece_ends, text_bounds), piece_ending_at[piece_ends]
    )


def _find_segment_bounds(
    data: bytes, text_bounds: np.ndarray, tables: LatticeTables
) -> np.ndarray:
    byte_pairs = np.ndarray(max(len(data) - 1, 0), "<u2", data + bytes(2), strides=(1,))
    is_bound = np.ones(len(data) + 1, bool)
    is_bound[1:-1] = ~tables.inner_pairs[byte_pairs]
    is_bound[text_bounds] = True
    bounds = np.flatnonzero(is_bound)
    split_counts = (np.diff(bounds) - 1) // MAX_SEGMENT_BYTES
    if not split_counts.any():
        return bounds
    forced_bounds = (
        np.repeat(bounds[:-1], split_counts)
        + concat_ranges(1, split_counts) * MAX_SEGMENT_BYTES
    )
    for _ in range(3):
        forced_bounds -= (np.frombuffer(data, np.uint8)[forced_bounds] & 0xC0) == 0x80
    return np.union1d(bounds, forced_bounds)


def _filter_forward(
    segments: pa.Array, tables: LatticeTables
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run the forward pass over a lattice with a start node for each segment and a node after each byte.

    Returns each node's longest piece id (-1 for start nodes), the CDF over its incoming arcs, and each segment's end
    node.
    """
    offsets = np.frombuffer(segments.buffers()[1], np.int64, len(segments) + 1)
    data = np.frombuffer(segments.buffers()[2], np.uint8, offsets[-1])
    starts = offsets[:-1] + np.arange(len(segments))
    lengths = np.diff(offsets)
    longest_ids = tables.longest_pieces(
        np.insert(data.astype(np.int32), offsets[:-1], BOUNDARY_SYMBOL)
    )
    longest_ids[starts] = -1

    log_forward = np.zeros(len(longest_ids))
    max_arcs = tables.counts[longest_ids].max()
    arc_lengths = tables.lengths[:max_arcs]
    log_weights = tables.log_weights[:max_arcs]
    arc_cdfs = np.empty((len(longest_ids), max_arcs), np.float32)
    nodes, remaining = starts, lengths
    while len(nodes):
        nodes, remaining = nodes + 1, remaining - 1
        piece_ids = longest_ids[nodes]
        arc_scores = log_forward[
            nodes - arc_lengths.take(piece_ids, axis=1)
        ] + log_weights.take(piece_ids, axis=1)
        max_scores = arc_scores.max(axis=0)
        arc_scores = np.exp((arc_scores - max_scores).astype(np.float32))
        for arc in range(1, len(arc_scores)):
            arc_scores[arc] += arc_scores[arc - 1]
        log_forward[nodes] = max_scores + np.log(arc_scores[-1])
        arc_cdfs[nodes] = (arc_scores / arc_scores[-1]).T
        nodes = nodes[remaining > 0]
        remaining = remaining[remaining > 0]
    return longest_ids, arc_cdfs, starts + lengths


def _sample_backward(
    longest_ids: np.ndarray,
    arc_cdfs: np.ndarray,
    nodes: np.ndarray,
    positions: np.ndarray,
    seeds: np.ndarray,
    tables: LatticeTables,
    piece_ending_at: np.ndarray,
) -> None:
    """Sample backward from each segment's end node (the byte at ``positions``), filling ``piece_ending_at`` in place."""
    while len(nodes):
        uniforms = (
            mix64(seeds + positions.view(np.uint64) * GOLDEN_RATIO_64) >> 40
        ).astype(np.float32) / (1 << 24)
        arcs = (arc_cdfs.take(nodes, axis=0) > uniforms[:, None]).argmax(
            axis=1
        ) * tables.ids.shape[1] + longest_ids[nodes]
        piece_ending_at[positions] = tables.ids.take(arcs)
        piece_lengths = tables.lengths.take(arcs)
        nodes = nodes - piece_lengths
        positions = positions - piece_lengths
        active = np.flatnonzero(longest_ids[nodes] >= 0)
        nodes = nodes[active]
        positions = positions[active]
        seeds = seeds[active]


def _decode_ids(
    ids: pa.Array, piece_bytes: np.ndarray, offsets: np.ndarray
) -> list[bytes]:
    unknown_id = len(offsets) - 2
    flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
    flat_ids = np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
    lengths = np.diff(offsets)[flat_ids]
    data = piece_bytes[concat_ranges(offsets[flat_ids], lengths)].tobytes()
    text_bounds = lengths_to_offsets(lengths)[
        lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    ].tolist()
    return [
        data[start:end].removeprefix(b" ")
        for start, end in zip(text_bounds, text_bounds[1:])
    ]
