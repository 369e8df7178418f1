"""Rank the rows of an aggregated report."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_rank(
    df: DataFrame, rank_col: str, *order_by: Column | str, top: int | None = None
) -> DataFrame:
    """Add a 1-based row number in the given sort order, keeping only the first ``top`` rows if set.

    With ``top``, each task emits only its local top N, so the input can be of any size. Without it, all rows
    move to a single partition, which is fine for reports with one row per state, payment type, column or model.
    """
    if top is not None:
        df = df.orderBy(*order_by).limit(top)
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
