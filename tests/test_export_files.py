"""Tests that exports are split into files small enough for one task each. The comment values are synthetic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latecast.sources.tables import write_export
from tests.support import settings


def count_rows_per_file(df: DataFrame) -> list[int]:
    return sorted(
        row_count for _, row_count in df.groupBy(F.input_file_name()).count().collect()
    )


def test_large_partition_is_split_across_files_without_losing_rows(spark, tmp_path):
    df = spark.range(250_000, numPartitions=1).withColumn(
        "comment", F.lit('made up,\n"two" lines')
    )
    export_df = write_export(df, str(tmp_path / "export"))
    assert count_rows_per_file(export_df) == [50_000, 100_000, 100_000]
    assert df.exceptAll(export_df).count() == 0


def test_session_config_overrides_max_records_per_file(spark, tmp_path):
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "4"}):
        export_df = write_export(
            spark.range(10, numPartitions=1), str(tmp_path / "export")
        )
    assert count_rows_per_file(export_df) == [2, 4, 4]
