"""Merge-on-read upserts on plain Parquet, for tables where each batch changes only a few keys.

Keys are hashed into buckets. Each versioned write adds a delta folder with only the changed rows, partitioned by
bucket, and readers take the latest row per key. Periodically, a write compacts the changed buckets into a snapshot
instead, to keep reads fast. A batch therefore reads and rewrites only the buckets it affects. Committed folders are
immutable: replayed writes are skipped, incomplete writes are invisible, and earlier versions stay readable. Data older
than a bucket's last two snapshots is no longer read and may be expired.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latecast.concurrency import get_shuffle_partitions
from latecast.functions.literals import create_empty_df
from latecast.operators.sieve import split_by_bloom_filter
from latecast.sources.folders import list_folder, read_json, write_json
from latecast.sources.schemas import to_ddl
from latecast.sources.scratch import temporary_table
from latecast.sources.tables import is_write_complete, write_table

_SNAPSHOT, _CHANGES = "snapshot", "changes"
_MAX_DEFAULT_BUCKETS = 1024


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per non-null ``key``. Concurrent writers are not supported.

    The bucket count is fixed at creation. ``buckets`` defaults to the number of shuffle partitions, capped at 1024.
    """

    spark: SparkSession
    folder: str
    key: Sequence[str]
    columns: Mapping[str, str]
    snapshot_every: int = 16
    buckets: int | None = None

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 for a new table."""
        return next((version + 1 for version, _ in self._writes()), 0)

    def read(
        self, before: int | None = None, buckets: set[int] | None = None
    ) -> DataFrame:
        """Read the current rows, or the state prior to version ``before``, optionally limited to ``buckets``."""
        remaining_buckets = set(
            range(self._bucket_count) if buckets is None else buckets
        )
        snapshot_paths, deltas = [], []
        for version, path in takewhile(
            lambda _: remaining_buckets, self._writes(before)
        ):
            matched_buckets = remaining_buckets & self._buckets_in(path)
            bucket_paths = [f"{path}/bucket={bucket}" for bucket in matched_buckets]
            if path.endswith(_SNAPSHOT):
                snapshot_paths += bucket_paths
                remaining_buckets -= matched_buckets
            elif matched_buckets:
                deltas.append(
                    self._scan(bucket_paths).withColumn("_version", F.lit(version))
                )
        if not deltas:
            return self._scan(snapshot_paths)
        version_rank = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc("_version"))
        )
        latest_rows = (
            reduce(DataFrame.unionByName, deltas)
            .withColumn("_age", version_rank)
            .filter("_age = 1")
        )
        return self._overlay(
            self._scan(snapshot_paths), latest_rows if deltas[1:] else deltas[0]
        )

    def rows_for(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Look up the rows for ``keys``, reading only their buckets. ``keys`` should be a materialized table."""
        candidates, _ = split_by_bloom_filter(
            self.read(before, self._buckets_of(keys)), keys, self._key_hash()
        )
        return candidates.join(keys, list(self.key), "left_semi")

    def upsert(self, rows: DataFrame, version: int) -> None:
        """Insert or replace ``rows`` by key. Does nothing if this or a later version is already committed."""
        next_version = self.next_version()
        if version < next_version:
            return
        delta_paths = list(
            takewhile(
                lambda path: path.endswith(_CHANGES),
                (path for _, path in self._writes()),
            )
        )
        write_type = (
            _CHANGES
            if next_version and len(delta_paths) + 1 < self.snapshot_every
            else _SNAPSHOT
        )
        if not next_version:
            write_json(
                self.spark,
                f"{self.folder}/_layout.json",
                {"buckets": self._bucket_count},
            )
        elif write_type == _SNAPSHOT:
            rows = self._overlay(
                self.read(
                    buckets=self._buckets_of(rows).union(
                        *map(self._buckets_in, delta_paths)
                    )
                ),
                rows,
            )
        bucketed_rows = rows.select(*self.columns, self._bucket()).hint(
            "rebalance", "bucket"
        )
        write_table(
            bucketed_rows, f"{self.folder}/{version:012d}-{write_type}", ["bucket"]
        )

    def accumulate(
        self,
        partial_aggregates: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        version: int,
    ) -> None:
        """Merge new and stored partial aggregates into one row per key with ``combine``, then upsert the result."""
        next_version = self.next_version()
        if next_version == 0:
            self.upsert(partial_aggregates, version)
        elif version >= next_version:
            with temporary_table(partial_aggregates, "batch") as batch:
                self.upsert(combine(self.rows_for(batch).unionByName(batch)), version)

    @cached_property
    def _bucket_count(self) -> int:
        if self.next_version():
            return read_json(self.spark, f"{self.folder}/_layout.json")["buckets"]
        return self.buckets or min(
            get_shuffle_partitions(self.spark), _MAX_DEFAULT_BUCKETS
        )

    def _key_hash(self) -> Column:
        return F.xxhash64(*(F.col(name).cast(self.columns[name]) for name in self.key))

    def _bucket(self) -> Column:
        return F.pmod(self._key_hash(), self._bucket_count).alias("bucket")

    def _buckets_of(self, rows: DataFrame) -> set[int]:
        return {row.bucket for row in rows.select(self._bucket()).distinct().collect()}

    def _buckets_in(self, path: str) -> set[int]:
        names = list_folder(self.spark, path)
        return {
            int(name.removeprefix("bucket="))
            for name in names
            if name.startswith("bucket=")
        }

    def _writes(self, before: int | None = None) -> Iterator[tuple[int, str]]:
        """Yield the version and path of each committed write, newest first."""
        for name in reversed(list_folder(self.spark, self.folder)):
            version_str, _, write_type = name.partition("-")
            is_eligible = write_type in (_SNAPSHOT, _CHANGES) and (
                before is None or int(version_str) < before
            )
            if is_eligible and is_write_complete(self.spark, f"{self.folder}/{name}"):
                yield int(version_str), f"{self.folder}/{name}"

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        schema = to_ddl(self.columns)
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )

    def _overlay(self, base: DataFrame, updates: DataFrame) -> DataFrame:
        """Merge ``updates`` into ``base`` by key. A Bloom filter limits the shuffle to base rows that may match."""
        candidates, unmatched = split_by_bloom_filter(base, updates, self._key_hash())
        unchanged = candidates.join(updates, list(self.key), "left_anti").unionByName(
            unmatched
        )
        return unchanged.selectExpr(*self.columns).unionByName(
            updates.selectExpr(*self.columns)
        )
