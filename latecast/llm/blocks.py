"""Split Arrow batches into bounded-size blocks for Python kernels, so task memory does not grow with input size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from latecast.llm.arrays import lengths_to_offsets, run_offsets

# Large enough to amortize NumPy call overhead, small enough for the arrays to fit in the CPU cache.
BLOCK_BYTES = 1 << 19


def block_slices(lengths: np.ndarray, block_bytes: int) -> list[slice]:
    """Split items with the given byte lengths into contiguous slices of at most ``block_bytes`` plus one item."""
    block_ids = lengths_to_offsets(lengths)[:-1] // block_bytes
    return [
        slice(start, end) for start, end in pairwise(run_offsets(block_ids).tolist())
    ]


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks by the byte size of their ``text`` column."""
    for batch in batches:
        for row_slice in block_slices(
            pc.binary_length(batch["text"]).to_numpy(), block_bytes
        ):
            yield batch[row_slice]


def make_text_udf(
    kernel: Callable, return_type: pa.DataType, block_bytes: int = BLOCK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF from ``kernel``, which takes a list of byte strings and returns one result per string.

    The UDF's first argument must be binary and non-null. Additional arguments are passed to the kernel as Arrow arrays.
    """

    def apply_blockwise(*columns: pa.Array) -> pa.Array:
        texts, *extra_args = columns
        results = [pa.array([], return_type)]
        for row_slice in block_slices(pc.binary_length(texts).to_numpy(), block_bytes):
            results.append(
                pa.array(
                    kernel(
                        texts[row_slice].to_pylist(),
                        *(arg[row_slice] for arg in extra_args)
                    ),
                    return_type,
                )
            )
        return pa.concat_arrays(results)

    return F.arrow_udf(apply_blockwise, from_arrow_type(return_type))


def iter_group_aligned_blocks(
    batches: Iterable[pa.RecordBatch], key_col: str, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by a numeric ``key_col`` into blocks that never split a group.

    A block ends after the group that reaches ``block_bytes``, so the caller must bound the group size.
    """
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        combined = pa.concat_batches([*pending, batch])
        group_offsets = run_offsets(combined[key_col].to_numpy())
        group_bytes = np.diff(group_offsets) * (
            1 + combined.nbytes // combined.num_rows
        )
        *complete_blocks, last_block = (
            combined[group_offsets[span.start] : group_offsets[span.stop]]
            for span in block_slices(group_bytes, block_bytes)
        )
        yield from complete_blocks
        pending = [last_block]
    yield from pending


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def contains_pattern(texts: list[bytes], pattern: str) -> np.ndarray:
    """Return a mask of texts containing an RE2 match. Runs in linear time, so it can prefilter slower searches."""
    return pc.match_substring_regex(pa.array(texts, pa.binary()), pattern).to_numpy(
        zero_copy_only=False
    )
