"""Queries that run a streaming job over the currently available files and return its stored output.

When rerun with the same ``output``, a query resumes from its checkpoint and reads only new files.
Set ``files_per_batch`` to process a backlog in micro-batches of that many files instead of a single batch.
"""

from pyspark.sql import DataFrame, SparkSession

from latecast.models.boosting import FINAL_BOOSTING
from latecast.plans.ingest import Staging
from latecast.plans.scoring import Forecaster
from latecast.queries.stages import materialize_final_features, resolve_work_folder
from latecast.sources.shop import Shop
from latecast.streaming import rates, reviews
from latecast.streaming.ingest import ingest_arriving_files
from latecast.streaming.runner import read_stream
from latecast.streaming.scoring import score_arriving_orders


def stream_ingest_files(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest CSV files as a stream and count the loaded and rejected records per file."""
    staging = Staging(spark, resolve_work_folder(spark, output))
    ingest_arriving_files(
        read_stream(spark, folder, "source_files", files_per_batch), staging
    ).awaitTermination()
    return staging.file_summary(Shop.from_folder(spark, folder)["source_files"])


def stream_late_by_state(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the late rate per customer state from a stream of orders."""
    orders_stream = read_stream(spark, folder, "shop_orders", files_per_batch)
    return rates.track_state_rates(
        orders_stream,
        Shop.from_folder(spark, folder),
        resolve_work_folder(spark, output),
    ).finish()


def stream_daily_deliveries(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Aggregate deliveries and delays per delivery date from an out-of-order stream of orders."""
    orders_stream = read_stream(spark, folder, "shop_orders", files_per_batch)
    return rates.track_daily_deliveries(
        orders_stream, resolve_work_folder(spark, output)
    ).finish()


def stream_last_review_upsert(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each order's last review and review count from a stream of reviews."""
    reviews_stream = read_stream(spark, folder, "order_reviews", files_per_batch)
    return reviews.track_latest_reviews(
        reviews_stream, resolve_work_folder(spark, output)
    ).finish()


def stream_seller_history(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each seller's running late rate from a stream of order items."""
    items_stream = read_stream(spark, folder, "order_items", files_per_batch)
    return rates.track_seller_stats(
        items_stream,
        Shop.from_folder(spark, folder),
        resolve_work_folder(spark, output),
    ).finish()


def stream_late_by_review_score(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the late rate per review score from the order and review streams."""
    streams = (
        read_stream(spark, folder, table, files_per_batch)
        for table in ("shop_orders", "order_reviews")
    )
    catalog = Shop.from_folder(spark, folder)
    return reviews.track_review_score_rates(
        *streams, catalog, resolve_work_folder(spark, output)
    ).finish()


def stream_score_open_orders(
    spark: SparkSession,
    folder: str,
    trees: int | None = None,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score a stream of orders with a saved forecaster, which is fitted on the static tables on the first run."""
    work_folder = resolve_work_folder(spark, output)
    model_path = f"{work_folder}/forecaster"
    if not Forecaster.is_stored(spark, model_path):
        Forecaster.fit(
            materialize_final_features(spark, folder), FINAL_BOOSTING.at_most(trees)
        ).save(spark, model_path)
    orders_stream = read_stream(spark, folder, "shop_orders", files_per_batch)
    forecaster = Forecaster.load(spark, model_path)
    return score_arriving_orders(
        orders_stream, Shop.from_folder(spark, folder), forecaster, work_folder
    ).finish()
