"""Discover the CSV files in an input folder and read them as blocks of records.

The input folder contains either CSV files or a ``source_files`` table with one file per row. A CSV file's
dataset is inferred from its file name, falling back to the name of its parent folder:
``order_items.csv``, ``export_order_items_2022.csv`` and ``order_items/part-7.csv`` all map to ``order_items``.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latecast.operators.running import with_running_totals
from latecast.sources.csv_records import extract_headers, split_into_blocks
from latecast.sources.csv_splits import read_lines
from latecast.sources.folders import exists
from latecast.sources.schemas import DATASET_SCHEMAS
from latecast.sources.scratch import write_scratch_table
from latecast.sources.shop import Shop, table_path

# Files above this size are read line by line in splits instead of by a single task. Both yield the same records.
MAX_WHOLE_FILE_BYTES = 64 * 1024 * 1024

# Blocks of files above this size are repartitioned, so that they are parsed in parallel and not by the reading task.
REPARTITION_THRESHOLD_BYTES = 16 * 1024 * 1024

_CSV_READ_OPTIONS = {"pathGlobFilter": "*.csv", "recursiveFileLookup": True}
_HEADER_COLUMNS = ("file_id", "dataset", "header")


def read_csv_blocks(
    spark: SparkSession,
    folder: str,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    datasets: Collection[str] = DATASET_SCHEMAS,
) -> DataFrame:
    """Read the files of ``datasets`` as blocks. CSV files are assigned a ``file_id`` in path order across all datasets."""
    if exists(spark, table_path(folder, "source_files")):
        return file_table_to_blocks(
            Shop.from_folder(spark, folder)["source_files"].filter(
                F.col("dataset").isin(*datasets)
            )
        )
    files = _CsvFiles.find(spark, folder, whole_file_bytes, datasets)
    blocks = _split_and_repartition(files.small, "length", files.small_scan)
    return (
        blocks
        if files.large is None
        else blocks.unionByName(read_lines(files.large_scan, files.large)[1])
    )


def read_headers(
    spark: SparkSession, folder: str, whole_file_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Return the ``header`` of each input file. For large files, only the first split is parsed."""
    if exists(spark, table_path(folder, "source_files")):
        return extract_headers(Shop.from_folder(spark, folder)["source_files"]).select(
            *_HEADER_COLUMNS
        )
    files = _CsvFiles.find(spark, folder, whole_file_bytes, DATASET_SCHEMAS)
    headers = extract_headers(files.small).select(*_HEADER_COLUMNS)
    if files.large is None:
        return headers
    first_splits = files.large_scan.filter("_metadata.file_block_start = 0")
    return headers.unionByName(
        read_lines(first_splits, files.large)[0].select(*_HEADER_COLUMNS)
    )


def file_table_to_blocks(files: DataFrame) -> DataFrame:
    """Convert a scanned table with one file per row into blocks."""
    return _split_and_repartition(
        files, "coalesce(octet_length(content), 0)", scan=files
    )


@dataclass(frozen=True)
class _CsvFiles:
    """Discovered CSV files and their scans: ``small`` includes content, ``large`` is metadata only (None if empty)."""

    small: DataFrame
    small_scan: DataFrame
    large: DataFrame | None
    large_scan: DataFrame

    @classmethod
    def find(
        cls,
        spark: SparkSession,
        folder: str,
        whole_file_bytes: int,
        datasets: Collection[str],
    ) -> "_CsvFiles":
        path = F.col("_metadata.file_path")
        is_small = F.col("_metadata.file_size") <= whole_file_bytes
        is_requested = _infer_dataset_from_path(path).isin(*datasets)
        binary_scan = (
            spark.read.format("binaryFile").options(**_CSV_READ_OPTIONS).load(folder)
        )
        listing = binary_scan.select(
            path.alias("path"),
            _infer_dataset_from_path(path).alias("dataset"),
            is_small.alias("is_small"),
        )
        known_files = listing.filter("dataset IS NOT NULL")
        listing = write_scratch_table(
            known_files.selectExpr("*", "0 AS delivery", "1 AS n"), "listing"
        )
        file_count, all_small = listing.selectExpr(
            "count(*)", "every(is_small)"
        ).first()
        if not file_count:
            raise FileNotFoundError(
                f"{folder} holds no CSV file that is named after one of {list(DATASET_SCHEMAS)}"
            )
        numbered_files = with_running_totals(
            listing, ["delivery"], ["path"], ["n"], file_count
        )
        catalog = numbered_files.selectExpr(
            "path", "dataset", "is_small", "n_before + 1 AS file_id"
        )
        catalog = write_scratch_table(catalog, "catalog")

        small_scan = binary_scan.filter(is_small & is_requested)
        contents = small_scan.select(
            path.alias("path"),
            "length",
            F.expr("make_valid_utf8(string(content)) AS content"),
        )
        large_files = (
            None if all_small else catalog.filter("NOT is_small").drop("is_small")
        )
        large_scan = (
            spark.read.options(**_CSV_READ_OPTIONS)
            .text(folder, lineSep="\n")
            .filter(~is_small & is_requested)
        )
        return cls(contents.join(catalog, "path"), small_scan, large_files, large_scan)


def _split_and_repartition(
    files: DataFrame, size_sql: str, scan: DataFrame
) -> DataFrame:
    """Split files into blocks and repartition those of large files, or all if the scan would leave cores idle.

    Partitions are sorted by dataset, so that reading one dataset from a cache can skip the others.
    """
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    block_key = ("file_id", "first_record_no")
    if scan.rdd.getNumPartitions() <= parallelism:
        blocks = split_into_blocks(files).repartition(parallelism, *block_key)
    else:
        is_large = F.expr(f"{size_sql} > {REPARTITION_THRESHOLD_BYTES}")
        large_file_blocks = split_into_blocks(files.filter(is_large)).repartition(
            *block_key
        )
        blocks = split_into_blocks(files.filter(~is_large)).unionByName(
            large_file_blocks
        )
    return blocks.sortWithinPartitions("dataset")


def _infer_dataset_from_path(path: Column) -> Column:
    names_pattern = "|".join([*DATASET_SCHEMAS, "orders"])
    last_match = F.regexp_extract(
        F.lower(F.substring_index(path, "/", -2)),
        rf".*(?<![a-z])({names_pattern})(?![a-z])",
        1,
    )
    return F.when(last_match == "orders", "shop_orders").when(
        last_match != "", last_match
    )
