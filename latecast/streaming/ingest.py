"""Ingest CSV files into typed tables as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from latecast.plans.ingest import Staging
from latecast.sources.csv_files import file_table_to_blocks
from latecast.sources.schemas import DATASET_SCHEMAS
from latecast.streaming.runner import AVAILABLE_NOW, Trigger, start


def ingest_arriving_files(
    files: DataFrame, staging: Staging, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Append each file's records to its dataset's table or to the quarantine, exactly once.

    Each micro-batch writes its own partition of each table and overwrites it on replay, so writes are idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        staging.write(
            file_table_to_blocks(batch_df),
            list(DATASET_SCHEMAS),
            part=f"batch={batch_id}",
        )

    return start(files, process_batch, staging.folder, trigger)
