"""Inspect the tree structure of a fitted MLlib ensemble."""

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession

from latecast.sources.scratch import create_scratch_folder

# MLlib's GBT margin is half the log-odds.
LOG_ODDS_PER_MARGIN = 2.0


def extract_tree_nodes(
    spark: SparkSession, ensemble: GBTClassificationModel
) -> DataFrame:
    """Return one row per tree node, read from MLlib's saved model format. Leaves have ``position`` -1."""
    path = f"{create_scratch_folder(spark, 'nodes')}/trees"
    ensemble.write().session(spark).save(path)
    return spark.read.parquet(f"{path}/data").selectExpr(
        "treeID AS tree",
        "nodeData.id AS node",
        "nodeData.prediction",
        "nodeData.rawCount AS train_rows",
        "nodeData.gain * nodeData.impurityStats[0] AS gain",
        "nodeData.leftChild AS left",
        "nodeData.rightChild AS right",
        "nodeData.split.featureIndex AS position",
        "get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold",
    )
