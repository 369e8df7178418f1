"""Tests that streaming results match batch results regardless of input file boundaries and restarts."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter
from latecast.queries import reports_sql, streams, streams_sql
from latecast.sources.keyed_table import KeyedTable
from latecast.streaming.reviews import track_latest_reviews
from latecast.streaming.runner import AVAILABLE_NOW, read_stream, start
from tests.plain_csv import read_files
from tests.support import assert_matches_sql, assert_same_rows, read_rows, write_tables


class Inbox:
    """A copy of a shop dataset whose streamed tables start empty and receive their rows in three random parts."""

    def __init__(self, source: str, folder: Path, streamed_tables: list[str]):
        self.folder = str(folder / "tables")
        self.output = str(folder / "output")
        shutil.copytree(
            source,
            self.folder,
            ignore=shutil.ignore_patterns(*(f"{name}.*" for name in streamed_tables)),
        )
        self._tables = {
            name: pq.read_table(f"{source}/{name}.parquet") for name in streamed_tables
        }

    def receive(self, part: int) -> None:
        for name, table in self._tables.items():
            row_indices = np.random.default_rng(0).permutation(len(table))[part::3]
            # Files must appear atomically, so write under a name that Spark ignores and then rename.
            staging_path = Path(self.folder, f"{name}.parquet", "_unfinished")
            staging_path.parent.mkdir(exist_ok=True)
            pq.write_table(table.take(row_indices), staging_path)
            staging_path.rename(staging_path.with_name(f"part-{part}.parquet"))


def stop_after_each_batch(monkeypatch: pytest.MonkeyPatch) -> None:
    """Fail after a micro-batch is written but before Spark commits it, so that a restart replays it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("stopped by the test")

        return original_foreach_batch(writer, process_and_fail)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)


def run_incrementally_with_restart(
    spark, query, source: Inbox, inject_failure=stop_after_each_batch, **options
):
    source.receive(0)
    query(spark, source.folder, output=source.output, **options)
    source.receive(1)
    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        StreamingQueryException, match="stopped by the"
    ):
        inject_failure(monkeypatch)
        query(spark, source.folder, output=source.output, **options)
    source.receive(2)
    return query(spark, source.folder, output=source.output, **options)


JOBS = {
    streams.stream_late_by_state: (["shop_orders"], streams_sql.STATE_RATES),
    streams.stream_daily_deliveries: (["shop_orders"], streams_sql.DAILY_DELIVERIES),
    streams.stream_last_review_upsert: (
        ["order_reviews"],
        streams_sql.LAST_REVIEWS_WITH_COUNTS,
    ),
    streams.stream_seller_history: (["order_items"], streams_sql.SELLER_RECORDS),
    streams.stream_late_by_review_score: (
        ["shop_orders", "order_reviews"],
        reports_sql.LATE_BY_REVIEW_SCORE,
    ),
}


@pytest.mark.parametrize("query", JOBS, ids=lambda query: query.__name__)
def test_streaming_aggregates_match_batch_result_after_replay(
    spark, awkward, tmp_path, query
):
    streamed_tables, sql = JOBS[query]
    assert_matches_sql(
        run_incrementally_with_restart(
            spark, query, Inbox(awkward, tmp_path, streamed_tables)
        ),
        awkward,
        sql,
    )


def test_backlog_processing_respects_files_per_batch(spark, awkward, tmp_path):
    source = Inbox(awkward, tmp_path, ["order_reviews"])
    for part in range(3):
        source.receive(part)
    result_df = streams.stream_last_review_upsert(
        spark, source.folder, source.output, files_per_batch=1
    )
    assert_matches_sql(result_df, awkward, streams_sql.LAST_REVIEWS_WITH_COUNTS)
    assert len(list(Path(source.output, "reviews").glob("0*"))) == 3


def test_long_running_job_keeps_table_up_to_date(spark, awkward, tmp_path):
    source = Inbox(awkward, tmp_path, ["order_reviews"])
    source.receive(0)
    reviews_df = read_stream(spark, source.folder, "order_reviews", files_per_batch=1)
    job = track_latest_reviews(
        reviews_df, source.output, {"processingTime": "100 milliseconds"}
    )
    try:
        job.query.processAllAvailable()
        assert not job.result().isEmpty()
        source.receive(1)
        source.receive(2)
        job.query.processAllAvailable()
        assert_matches_sql(job.result(), awkward, streams_sql.LAST_REVIEWS_WITH_COUNTS)
    finally:
        job.query.stop()


def test_failure_between_writes_within_a_batch_loses_no_data(spark, awkward, tmp_path):
    def fail_before_accumulate(monkeypatch):
        def fail(*args):
            raise RuntimeError("stopped by the test")

        monkeypatch.setattr(KeyedTable, "accumulate", fail)

    source = Inbox(awkward, tmp_path, ["shop_orders", "order_reviews"])
    result_df = run_incrementally_with_restart(
        spark, streams.stream_late_by_review_score, source, fail_before_accumulate
    )
    assert_matches_sql(result_df, awkward, reports_sql.LATE_BY_REVIEW_SCORE)


def test_each_file_is_ingested_exactly_once(spark, medium, tmp_path):
    files = read_rows(medium, "source_files")
    files += [
        {**files[0], "file_id": -1},
        {"file_id": -2, "dataset": "sellers", "content": ""},
    ]
    source = Inbox(
        write_tables(tmp_path / "all", source_files=files), tmp_path, ["source_files"]
    )
    expected = []
    for file in files:
        accepted, rejected = read_files([file])
        expected.append(
            (
                file["file_id"],
                file["dataset"],
                len(accepted[file["dataset"]]),
                len(rejected),
            )
        )
    assert_same_rows(
        run_incrementally_with_restart(spark, streams.stream_ingest_files, source),
        expected,
    )


def test_batches_run_with_adaptive_execution(spark, small, tmp_path):
    aqe_settings = []

    def record_aqe_setting(batch_df, batch_id):
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )

    start(
        read_stream(spark, small, "shop_orders"),
        record_aqe_setting,
        str(tmp_path),
        AVAILABLE_NOW,
    ).awaitTermination()
    assert aqe_settings == ["true"]
