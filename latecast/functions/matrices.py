"""Convert between Arrow arrays of equal-length lists and NumPy matrices on the executors."""

import numpy as np
import pyarrow as pa

from latecast.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


def to_matrix(vectors: pa.Array, num_cols: int) -> np.ndarray:
    """Convert an Arrow list array to a float64 matrix with one row per list."""
    return (
        vectors.flatten()
        .to_numpy()
        .astype(np.float64, copy=False)
        .reshape(-1, num_cols)
    )


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )
