"""Queries that measure target leakage from review and seller history features."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from latecast.concurrency import run_named_jobs
from latecast.functions.delivery import ESTIMATED_DELIVERY_COL
from latecast.models.boosting import EXPLORATORY_BOOSTING, BoostedTrees
from latecast.models.examples import (
    EXPLORATORY_INDICATORS,
    EXPLORATORY_NUMERIC,
    TARGET_ENCODED,
)
from latecast.operators.evaluation import class_separation
from latecast.operators.joins import Lookup, build_master_items, select_existing_columns
from latecast.plans import leakage
from latecast.queries.stages import materialize_consolidated, materialize_final_features
from latecast.queries.tables import seller_history_point_in_time
from latecast.sources.schemas import ITEM_KEY
from latecast.sources.scratch import temporary_table
from latecast.sources.shop import Shop
from latecast.text.embedding import COMMENT_COLUMN
from latecast.text.encoders import HashingEncoder, TextEncoder


def _temporary_master_with_text(
    spark: SparkSession, folder: str
) -> AbstractContextManager[DataFrame]:
    required_columns = (
        *ITEM_KEY,
        "is_late",
        ESTIMATED_DELIVERY_COL,
        COMMENT_COLUMN,
        *EXPLORATORY_NUMERIC,
        *EXPLORATORY_INDICATORS,
        *TARGET_ENCODED,
    )
    return temporary_table(
        select_existing_columns(
            build_master_items(Shop.from_folder(spark, folder)), required_columns
        ),
        "master",
    )


def feature_ablation(
    spark: SparkSession,
    folder: str,
    trees: int | None = None,
    encoder: TextEncoder | None = None,
) -> DataFrame:
    """Measure how much review text and review score contribute to the exploratory model's performance."""
    with _temporary_master_with_text(spark, folder) as master_df:
        dataset = leakage.examples_with_review_text(
            master_df, encoder or HashingEncoder()
        )
    return leakage.ablate_review_features(dataset, trees)


def text_component_importance(
    spark: SparkSession,
    folder: str,
    trees: int | None = None,
    encoder: TextEncoder | None = None,
) -> DataFrame:
    """Return the importance of each review text component in the exploratory model, by split count and gain."""
    with _temporary_master_with_text(spark, folder) as master_df:
        training_set = leakage.training_set_with_review_text(
            master_df, encoder or HashingEncoder()
        )
    return leakage.text_component_usage(
        spark, BoostedTrees.fit(training_set, EXPLORATORY_BOOSTING.at_most(trees))
    )


def review_score_attributions(
    spark: SparkSession, folder: str, trees: int | None = None
) -> DataFrame:
    """Return the cost-weighted model's top 20 features by attribution, with and without the review score."""
    return leakage.attribute_around_review_score(
        materialize_consolidated(spark, folder), trees
    )


def seller_history_leak_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much better purchase-ordered seller history predicts lateness than point-in-time history."""
    history_jobs = {
        "processed": lambda: materialize_final_features(
            spark, folder, Lookup.ROUTE
        ).rows,
        "point_in_time": lambda: seller_history_point_in_time(spark, folder),
    }
    late_rates_df = leakage.with_known_rate(**run_named_jobs(spark, history_jobs))
    unpivot_expr = "stack(2, 'purchase_order', seller_late_rate, 'point_in_time', known_rate) AS (variant, probability)"
    return class_separation(
        late_rates_df.selectExpr("is_late", unpivot_expr), ["variant"]
    )


def leak_free_training(
    spark: SparkSession, folder: str, trees: int | None = None
) -> DataFrame:
    """Return the final model's test metrics for each seller history variant, on orders held out from all fitting."""
    dataset, _ = leakage.examples_by_order(
        materialize_consolidated(spark, folder, Lookup.KNOWN_AT_PURCHASE)
    )
    return leakage.compare_seller_histories(dataset, trees)
