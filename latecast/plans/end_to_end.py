"""Run the full pipeline from source tables to scored export, resuming from the first incomplete stage."""

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latecast.models.boosting import FINAL_BOOSTING, BoostingParams
from latecast.operators.distributions import fill_missing_labels
from latecast.operators.evaluation import roc_auc
from latecast.plans.etl import write_consolidated
from latecast.plans.processing import write_processed
from latecast.plans.scoring import export_scores, fit_final_model
from latecast.sources.schemas import (
    CONSOLIDATED_COLUMNS,
    PROCESSED_COLUMNS,
    SCORED_COLUMNS,
    to_ddl,
)
from latecast.sources.shop import Shop
from latecast.sources.tables import is_write_complete, read_export, read_table

log = logging.getLogger(__name__)


def run_all_stages(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    params: BoostingParams = FINAL_BOOSTING,
) -> dict[str, DataFrame]:
    """Write the 'consolidated', 'processed' and 'scored' tables to the output folder and return them by name.

    Each stage reads the previous stage's output. Stages with complete output are skipped, and all others are
    rerun from scratch. Use a new output folder for new input.
    """
    paths = {
        stage: f"{output_folder}/{stage}"
        for stage in ("consolidated", "processed", "scored")
    }

    def should_run(stage: str) -> bool:
        is_complete = is_write_complete(spark, paths[stage])
        log.info(
            "Stage %s: %s", stage, "already finished" if is_complete else "running"
        )
        return not is_complete

    if should_run("consolidated"):
        write_consolidated(Shop.from_folder(spark, input_folder), paths["consolidated"])
    consolidated_df = read_table(spark, paths["consolidated"], CONSOLIDATED_COLUMNS)

    if should_run("processed"):
        write_processed(consolidated_df, paths["processed"])
    processed_df = read_table(spark, paths["processed"], PROCESSED_COLUMNS)

    if should_run("scored"):
        export_scores(
            processed_df, fit_final_model(processed_df, params), paths["scored"]
        )
    scored_df = read_export(spark, paths["scored"], to_ddl(SCORED_COLUMNS))
    return {
        "consolidated": consolidated_df,
        "processed": processed_df,
        "scored": scored_df,
    }


def summarize_stages(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows, orders, sellers and late rows in each stage's output, and compute the ROC AUC of the scores."""
    stage_dfs = (
        df.selectExpr(f"'{name}' AS stage", "order_id", "seller_id", "is_late")
        for name, df in stages.items()
    )
    counts_df = (
        reduce(DataFrame.unionByName, stage_dfs)
        .groupBy("stage")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT order_id) AS order_count"),
            F.expr("count(DISTINCT seller_id) AS seller_count"),
            F.expr("sum(is_late) AS late_rows"),
        )
    )
    counts_df = fill_missing_labels(
        counts_df, "stage", list(stages), zeros=counts_df.columns[1:]
    )
    scores_df = stages["scored"].selectExpr(
        "'scored' AS stage", "is_late", "delay_probability AS probability"
    )
    return counts_df.join(
        roc_auc(scores_df, ["stage"]).select("stage", "auc"), "stage", "left"
    )
