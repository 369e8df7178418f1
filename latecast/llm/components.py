"""Distributed connected components for graphs of any size, using only joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latecast.llm.documents import checkpoint_to_parquet
from latecast.operators.lookups import prepare_for_skew_join


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Reduce edges between ``high`` and ``low`` node ids to one edge from each node to its component's minimum id.

    The minimum node itself gets no row. Each iteration assigns every node its smallest neighbour as parent, applies
    pointer jumping to that parent's parent, and rewires the other edges to the parents of their endpoints. This halves
    path lengths, so the iteration count is logarithmic in the graph size. No step collects a node's adjacency list.
    """
    while True:
        parents_df = prepare_for_skew_join(
            edges_df.groupBy("high").agg(F.min("low").alias("high_hook")), "high"
        )
        rewired_df = (
            edges_df.join(parents_df, "high")
            .join(parents_df.toDF("low", "low_hook"), "low", "left")
            .selectExpr(
                "IF(low = high_hook, high, high_hook) AS one",
                "coalesce(low_hook, low) AS other",
                "low != high_hook OR low_hook IS NOT NULL AS has_moved",
            )
            .groupBy(
                F.greatest("one", "other").alias("high"),
                F.least("one", "other").alias("low"),
            )
            .agg(F.bool_or("has_moved").alias("has_moved"))
        )
        rewired_df = checkpoint_to_parquet(rewired_df, "links")
        edges_df = rewired_df.filter("high != low").select("high", "low")
        if rewired_df.filter("has_moved").isEmpty():
            return edges_df
