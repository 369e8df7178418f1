"""Explain a boosted model's predictions with feature importances and Shapley attributions."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from latecast.concurrency import repartition_for_parallelism
from latecast.functions.literals import literal_array, create_literal_df, sql_double
from latecast.functions.matrices import to_matrix, to_vectors
from latecast.models.boosting import BoostedTrees
from latecast.models.shapley import Explainer, Leaf, expected_value
from latecast.models.space import MISSING_SENTINEL
from latecast.models.trees import LOG_ODDS_PER_MARGIN, extract_tree_nodes
from latecast.operators.ranking import with_rank
from latecast.sources.schemas import ITEM_KEY

# With a 1,000-tree model, a task takes a few minutes to explain this many rows.
_ROWS_PER_TASK = 100_000


def compute_feature_importance(spark: SparkSession, model: BoostedTrees) -> DataFrame:
    """Return the split count and share of total gain for every feature, including unused ones.

    ``importance_rank`` ranks by split count and ``gain_rank`` by gain (error reduction).
    """
    feature_rows = [
        {"position": position, "feature": name}
        for position, name in enumerate(model.space.names)
    ]
    importance_df = (
        extract_tree_nodes(spark, model.ensemble)
        .groupBy("position")
        .agg(F.expr("count(*) AS split_count"), F.expr("sum(gain) AS gain"))
        .join(
            create_literal_df(spark, feature_rows, "position int, feature string"),
            "position",
            "right",
        )
        .fillna(0)
        .selectExpr(
            "feature",
            "split_count",
            "sum(split_count) OVER () AS total_splits",
            "try_divide(gain, sum(gain) OVER ()) AS gain_share",
        )
    )
    ranked_df = with_rank(
        importance_df, "importance_rank", F.desc("split_count"), "feature"
    )
    return with_rank(ranked_df, "gain_rank", F.desc("gain_share"), "feature")


def extract_leaves(spark: SparkSession, model: BoostedTrees) -> list[Leaf]:
    """Collect the ensemble's leaves, with values in log-odds. The result scales with the model, not the data."""
    nodes = {
        (node.tree, node.node): node
        for node in extract_tree_nodes(spark, model.ensemble).collect()
    }
    tree_weights = model.ensemble.treeWeights

    def iter_leaves(
        node: Row, conditions: dict[int, tuple[float, float, float]]
    ) -> Iterator[Leaf]:
        """Yield the leaves under ``node``. ``conditions`` maps each feature on the path to its bounds and cover ratio."""
        if node.position < 0:
            value = LOG_ODDS_PER_MARGIN * tree_weights[node.tree] * node.prediction
            lower, upper, cover_ratios = (
                np.array(list(conditions.values())).reshape(-1, 3).T
            )
            yield Leaf(
                value, np.array(list(conditions), dtype=int), lower, upper, cover_ratios
            )
            return
        lower, upper, cover_ratio = conditions.get(
            node.position, (-math.inf, math.inf, 1.0)
        )
        left = nodes[node.tree, node.left]
        right = nodes[node.tree, node.right]
        child_bounds = (lower, min(upper, node.threshold)), (
            max(lower, node.threshold),
            upper,
        )
        for child, bounds in zip((left, right), child_bounds):
            child_cover_ratio = (
                cover_ratio * child.train_rows / (left.train_rows + right.train_rows)
            )
            yield from iter_leaves(
                child, {**conditions, node.position: (*bounds, child_cover_ratio)}
            )

    return [
        leaf
        for tree in range(len(tree_weights))
        for leaf in iter_leaves(nodes[tree, 0], {})
    ]


def with_attributions(
    df: DataFrame, model: BoostedTrees, row_count: int | None = None
) -> DataFrame:
    """Add each row's prediction and its exact per-feature Shapley values.

    ``base_value`` plus the sum of ``attributions`` equals ``log_odds``; ``feature_values`` holds the matching inputs.
    Pass ``row_count`` to avoid an extra scan.
    """
    leaves = extract_leaves(df.sparkSession, model)
    # The hyperparameters bound the broadcast size. Plain tuples can be unpickled without this package.
    broadcast_leaves = df.sparkSession.sparkContext.broadcast(
        [tuple(leaf) for leaf in leaves]
    )
    num_features = len(model.space.names)

    @F.arrow_udf("array<double>")
    def compute_attributions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        explainer = Explainer([Leaf(*leaf) for leaf in broadcast_leaves.value])
        for vectors in batches:
            yield to_vectors(explainer.shapley_values(to_matrix(vectors, num_features)))

    # Use a multiple of the core count: tasks are equally long, so a single extra task would cost a full wave.
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_waves = math.ceil((row_count or df.count()) / (_ROWS_PER_TASK * num_cores))
    repartitioned_df = repartition_for_parallelism(df, num_waves * num_cores, *ITEM_KEY)
    return (
        model.score_vectors(model.space.vectorize(repartitioned_df))
        .withColumns(
            {
                "base_value": F.lit(expected_value(leaves)),
                "feature_values": vector_to_array("features"),
            }
        )
        .withColumn("attributions", compute_attributions("feature_values"))
        .drop("features")
    )


def summarize_attributions(
    attributions_df: DataFrame, feature_names: Sequence[str], top_n: int = 20
) -> DataFrame:
    """Return the top features by mean absolute attribution.

    ``direction`` is the correlation between a feature's non-missing values and its attributions: positive if higher
    values make a late delivery more likely, and null if either is constant.
    """
    has_variance = (
        "min(value) < max(value) AND min(known_attribution) < max(known_attribution)"
    )
    correlation = "try_divide(covar_pop(value, known_attribution), stddev_pop(value) * stddev_pop(known_attribution))"
    summary_df = (
        attributions_df.selectExpr(
            "posexplode(arrays_zip(feature_values, attributions)) AS (position, pair)"
        )
        .selectExpr(
            "position",
            "pair.attributions AS attribution",
            f"nullif(pair.feature_values, {sql_double(MISSING_SENTINEL)}) AS value",
            "IF(value IS NULL, NULL, attribution) AS known_attribution",
        )
        .groupBy("position")
        .agg(
            F.get(literal_array(feature_names, "string"), F.col("position")).alias(
                "feature"
            ),
            F.expr("avg(abs(attribution)) AS mean_abs_attribution"),
            F.expr(
                f"IF({has_variance}, greatest(least({correlation}, 1), -1), NULL) AS direction"
            ),
            F.expr("count(*) AS explained_rows"),
        )
    )
    ranked_df = with_rank(
        summary_df,
        "attribution_rank",
        F.desc("mean_abs_attribution"),
        "feature",
        top=top_n,
    )
    return ranked_df.select(
        "attribution_rank",
        "feature",
        "mean_abs_attribution",
        "direction",
        "explained_rows",
    )
