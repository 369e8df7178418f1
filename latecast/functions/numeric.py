"""Numeric column expressions that treat missing and invalid values as null."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(col_name: str) -> Column:
    """Return false for NaN and both infinities. Spark orders NaN above infinity, so one comparison covers all three."""
    return F.expr(f"abs({col_name}) < double('inf')")


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(f"IF(abs({col_name}) < double('inf'), {col_name}, NULL)")


def ratio_or_zero(numerator: str, denominator: str) -> Column:
    """Divide two columns, returning 0 on division by zero or null input."""
    return F.expr(f"coalesce(try_divide({numerator}, {denominator}), 0D)")


def bucket_index(
    col_name: str, lower_edges: Sequence[float], upper_bound: float | None = None
) -> Column:
    """Return the index of the bucket containing the value, or null if it is out of range.

    Buckets include their upper edge and exclude their lower edge, except the first, which includes both. The last
    bucket ends at ``upper_bound``, or is unbounded if that is None.
    """
    edge_terms_sql = "".join(f" + int({col_name} > {edge})" for edge in lower_edges[1:])
    in_range_sql = f"{col_name} >= {lower_edges[0]}" + (
        "" if upper_bound is None else f" AND {col_name} <= {upper_bound}"
    )
    return F.expr(f"IF({in_range_sql}, 0{edge_terms_sql}, NULL)")
