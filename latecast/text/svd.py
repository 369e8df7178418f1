"""Truncated SVD of a tall-and-skinny matrix stored as a vector column, without mean centering.

The right singular vectors of a matrix are the eigenvectors of its Gram matrix, which is a sum over rows.
Each partition computes a partial sum, the sums are merged after a shuffle, and only one width-by-width
matrix is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latecast.functions.matrices import to_matrix, to_vectors

NUM_COMPONENTS = 50


def component_names(num_components: int = NUM_COMPONENTS) -> list[str]:
    """Return the component column names, in descending order of singular value."""
    return [f"svd_{index}" for index in range(num_components)]


def is_valid_vector(column: str, width: int) -> Column:
    """Return a predicate that is true for arrays of exactly ``width`` finite numbers."""
    return F.expr(
        f"size({column}) = {width} AND forall({column}, x -> abs(x) < double('inf'))"
    )


def compute_gram_matrix(
    df: DataFrame, column: str, width: int, weight: str = "1"
) -> np.ndarray:
    """Sum each vector's outer product with itself, weighted by the SQL expression ``weight``."""

    def to_record_batch(row_indices: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"line": row_indices.astype(np.int32), "sums": to_vectors(sums)}
        )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            scaled = (
                to_matrix(batch["vector"], width)
                * np.sqrt(batch["weight"].to_numpy())[:, None]
            )
            total += scaled.T @ scaled
        nonzero_rows = np.flatnonzero(total.any(axis=1))
        yield to_record_batch(nonzero_rows, total[nonzero_rows])

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            np.add.at(total, batch["line"].to_numpy(), to_matrix(batch["sums"], width))
        nonzero_rows = np.flatnonzero(total.any(axis=1))
        yield to_record_batch(nonzero_rows, total[nonzero_rows])

    schema = "line int, sums array<double>"
    gram_rows = (
        df.selectExpr(f"{column} AS vector", f"double({weight}) AS weight")
        .mapInArrow(compute_partial_sums, schema)
        .repartition("line")
        .mapInArrow(merge_partial_sums, schema)
        .toArrow()
    )
    gram = np.zeros((width, width))
    gram[gram_rows["line"].to_numpy()] = to_matrix(
        gram_rows["sums"].combine_chunks(), width
    )
    return gram


@dataclass(frozen=True)
class TruncatedSvd:
    """A fitted SVD. The columns of ``basis`` are the top right singular vectors, zero-padded beyond the rank."""

    basis: np.ndarray

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        column: str,
        width: int,
        num_components: int = NUM_COMPONENTS,
        weight: str = "1",
    ) -> TruncatedSvd:
        """Fit the SVD, choosing each singular vector's sign so that its largest-magnitude entry is positive."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            compute_gram_matrix(df, column, width, weight)
        )
        rank = np.count_nonzero(
            eigenvalues > eigenvalues[-1] * width * np.finfo(float).eps
        )
        top_vectors = eigenvectors[:, ::-1][:, : min(rank, num_components)]
        # Round so that floating-point noise does not break ties between entries of equal magnitude.
        max_abs_rows = np.abs(top_vectors).round(12).argmax(axis=0)
        signed_vectors = top_vectors * np.sign(
            top_vectors[max_abs_rows, np.arange(top_vectors.shape[1])]
        )
        return cls(
            np.pad(
                signed_vectors, ((0, 0), (0, num_components - signed_vectors.shape[1]))
            )
        )

    def project(self, column: str) -> Column:
        """Project a vector column onto the basis and return its components as an array column."""
        basis = self.basis

        @F.arrow_udf("array<double>")
        def project_vectors(vectors: pa.Array) -> pa.Array:
            return to_vectors(to_matrix(vectors, len(basis)) @ basis)

        return project_vectors(column)


def expand_components(
    df: DataFrame, column: str, num_components: int = NUM_COMPONENTS
) -> DataFrame:
    """Replace an array column with the columns ``svd_0``, ``svd_1`` and so on.

    Validation runs in the same pass: the job fails unless every row has exactly ``num_components`` finite values.
    """
    error_expr = F.raise_error(
        f"Expected {num_components} finite components in {column}"
    )
    validated_df = df.withColumn(
        column,
        F.when(is_valid_vector(column, num_components), F.col(column)).otherwise(
            error_expr
        ),
    )
    names = component_names(num_components)
    return validated_df.selectExpr(
        f"* EXCEPT ({column})",
        *(f"{column}[{index}] AS {name}" for index, name in enumerate(names)),
    )
