"""Improve cluster utilization by running independent Spark jobs concurrently and repartitioning CPU-heavy work."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Call ``job`` for every item in a thread pool and return the results in input order.

    The calls inherit the caller's job group and tags, so cancelling by group or tag cancels all of them.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_named_jobs(
    spark: SparkSession, jobs: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run the jobs with ``run_concurrently`` and return their results keyed by job name."""
    return dict(zip(jobs, run_concurrently(spark, lambda job: job(), jobs.values())))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_parallelism(
    df: DataFrame, num_partitions: int, *key_cols: str
) -> DataFrame:
    """Repartition into ``num_partitions`` partitions, but at least one per core.

    Spark sizes partitions by bytes, which would leave most cores idle when rows are small but expensive to process.
    """
    return df.repartition(
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism), *key_cols
    )
