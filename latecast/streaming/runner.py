"""Shared helpers for streaming jobs: reading file sources and starting queries.

Every job keys its writes by batch ID, so replaying a micro-batch after a restart is idempotent.
No job uses a watermark, because rows can arrive months out of order and must still be counted.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from latecast.sources.schemas import TABLE_SCHEMAS, to_ddl
from latecast.sources.shop import table_path

Trigger = Mapping[str, object]

# Process all available data, then stop. For a long-running job, pass {"processingTime": "1 minute"}.
AVAILABLE_NOW: Trigger = {"availableNow": True}


def read_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a source table's Parquet files as a stream, using its declared schema."""
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a path to a single file, but accepts a glob that matches one file or folder.
    return reader.parquet(table_path(folder, f"{{{table}}}"))


@dataclass(frozen=True)
class RunningJob:
    """A started streaming query. ``result()`` reads the output written so far."""

    query: StreamingQuery
    result: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its result."""
        self.query.awaitTermination()
        return self.result()


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    trigger: Trigger,
    mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query that calls ``process_batch``, resuming from the checkpoint in ``folder``."""
    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{folder}/progress"
    )
    return writer.foreachBatch(process_batch).trigger(**trigger).start()
