"""Store intermediate results so that they survive executor loss.

Results are written to the shared folder set in ``spark.checkpoint.dir``, which is optional only in local mode.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from latecast.sources.folders import TemporaryFolder
from latecast.sources.tables import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, and set it as the checkpoint directory if none is set."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        folder = TemporaryFolder(spark, tempfile.gettempdir(), "latecast").path
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def temporary_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Create an empty shared folder that is deleted when the ``with`` block exits."""
    return TemporaryFolder(spark, shared_folder(spark), label)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder that is kept until the application ends."""
    return temporary_folder(spark, label).path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint. Best for narrow DataFrames that are read in full several times."""
    shared_folder(rows.sparkSession)
    # A checkpoint keeps its source's expression IDs, which breaks later semi-joins with that source.
    # Aliasing the columns assigns new IDs.
    return rows.toDF(*rows.columns).checkpoint()


def write_scratch_table(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as a scratch Parquet table.

    Unlike ``materialize``, this allows column pruning on later reads and gives Spark accurate size statistics.
    A small lookup table is therefore broadcast before the other side of the join is shuffled.
    """
    return write_table(rows, create_scratch_folder(rows.sparkSession, label))


@contextmanager
def temporary_table(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like ``write_scratch_table``, but delete the table when the ``with`` block exits."""
    with temporary_folder(rows.sparkSession, label) as folder:
        yield write_table(rows, folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
