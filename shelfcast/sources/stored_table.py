"""Versioned Parquet tables with atomic writes.

Every write goes to its own versioned subfolder and is committed only once Spark has written the
``_SUCCESS`` marker. Nothing is overwritten or deleted, so concurrent readers are unaffected.
"""

from __future__ import annotations

import json
import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.columns import ITEM_COL
from shelfcast.functions.periods import in_periods, period_number
from shelfcast.session import map_concurrently
from shelfcast.sources.location import Location, unique_token
from shelfcast.sources.workspace import materialize, scratch_scope

# A keyed table is compacted after this many upserts to keep reads cheap.
MAX_PENDING_UPSERTS = 32
# A ``by_item`` write doubles its bucket count until buckets average at most this many rows.
BUCKET_ROWS = 100_000
MAX_BUCKETS = 1 << 16

_WHOLE, _PART = "whole", "part"
_PERIOD_PARTITION_COLUMN = "period"
# The partition folders of a write with 8 buckets are named bucket_of_8=0 and so on.
_BUCKET_PARTITION_PREFIX = "bucket_of_"
_SCHEMA_FILE = "_schema.json"


class _Commit(NamedTuple):
    version: int
    kind: str
    path: str


@dataclass(frozen=True)
class StoredTable:
    """A versioned table in a folder. With ``keys``, new rows are upserted by key.

    A ``by_period`` table requires a valid year and month in every row. Each commit is partitioned
    by period, so reading selected periods prunes the other partitions. A ``by_item`` table is
    partitioned by item hash bucket instead. The bucket count scales with the size of each commit,
    so the cost of an item lookup is roughly independent of table size.

    With ``whole_periods``, each commit to a ``by_period`` table contains all rows for the periods
    it covers. A period is then read from its latest commit only, without merging on keys.
    """

    location: Location
    keys: Sequence[str] = ()
    by_period: bool = False
    by_item: bool = False
    whole_periods: bool = False

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version() >= 0

    def version(self) -> int:
        """Return the latest committed version (zero-based), or -1 if there is none."""
        commits = self._current_writes()
        return commits[-1].version if commits else -1

    def periods(self) -> list[int]:
        """List the period numbers of a ``by_period`` table, using only partition folder names."""
        commits = self._current_writes()
        return sorted(
            {period for commit in commits for _, period in self._subfolders(commit)}
        )

    def read(
        self,
        after: int = -1,
        periods: Collection[int] | None = None,
        items: DataFrame | None = None,
    ) -> DataFrame:
        """Read the table, optionally filtered to versions above ``after``, periods or items."""
        commits = [
            commit for commit in self._current_writes() if commit.version > after
        ]
        if not commits:
            raise FileNotFoundError(f"no complete table at {self.location.path}")
        base_paths, *deltas = self._folders_to_open(commits, periods, items)
        schema = self._stored_schema(commits[0])
        delta_paths = [path for paths in deltas for path in paths]
        if self.by_period and self.whole_periods and deltas:
            latest_paths = {
                n: path
                for commit in commits
                for (_, n), path in self._subfolders(commit).items()
            }
            selected_periods = (
                latest_paths.keys()
                if periods is None
                else latest_paths.keys() & periods
            )
            rows = self._scan(
                [latest_paths[period] for period in sorted(selected_periods)], schema
            )
        elif self.keys and deltas:
            base = self._scan(base_paths, schema)
            updates = self._scan(delta_paths, base.schema)
            rows = self._overlay(
                base, self._latest_per_key(updates) if deltas[1:] else updates
            )
        else:
            rows = self._scan(base_paths + delta_paths, schema)
        if items is not None:
            rows = rows.join(
                items.select(ITEM_COL).distinct(), ITEM_COL, "left_semi"
            ).to(rows.schema)
        return rows if periods is None else rows.filter(in_periods(periods))

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the table's contents and return a DataFrame backed by the new files."""
        return self._write(rows, _WHOLE, self.version() + 1)

    def add(self, rows: DataFrame, version: int | None = None) -> None:
        """Append the rows, or upsert them if the table has keys.

        Pass a batch ID as ``version`` to make the write idempotent. A batch that is already
        committed is then skipped, so it is safe to replay after a restart.
        """
        commits = self._current_writes()
        latest_version = commits[-1].version if commits else -1
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            return
        if self.keys and len(commits) > MAX_PENDING_UPSERTS:
            self._write(self._overlay(self.read(), rows), _WHOLE, version)
        else:
            self._write(rows, _PART, version)

    def _write(self, rows: DataFrame, kind: str, version: int) -> DataFrame:
        folder = self.location / f"{version:09d}-{kind}-{unique_token()}"
        writer = rows.write
        if self.by_period or self.by_item:
            # Save the schema, since it cannot be inferred when a read matches no files.
            (folder / _SCHEMA_FILE).write_text(rows.schema.json())
        with scratch_scope():
            if self.by_period:
                writer = _writer_by_period(rows)
            elif self.by_item:
                writer = _writer_by_item(materialize(rows))
            writer_with_marker = writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            )
            writer_with_marker.mode("append").parquet(folder.path)
        return self._scan([folder.path], rows.schema)

    def _scan(self, paths: list[str], schema: StructType | None) -> DataFrame:
        return self.location.spark.read.load(
            paths, "parquet", schema, recursiveFileLookup=True
        )

    def _stored_schema(self, commit: _Commit) -> StructType | None:
        schema_file = Location(self.location.spark, commit.path) / _SCHEMA_FILE
        return (
            StructType.fromJson(json.loads(schema_file.read_text()))
            if schema_file.exists()
            else None
        )

    def _folders_to_open(
        self,
        commits: Sequence[_Commit],
        periods: Collection[int] | None,
        items: DataFrame | None,
    ) -> list[list[str]]:
        """Return the paths to scan for each commit, pruning partitions by period or item."""

        @cache
        def get_bucket_ids(num_buckets: int) -> set[int]:
            if num_buckets < MAX_BUCKETS:
                return {bucket % num_buckets for bucket in get_bucket_ids(MAX_BUCKETS)}
            return {
                bucket
                for [bucket] in items.select(item_bucket(num_buckets))
                .distinct()
                .collect()
            }

        def matches_filter(kind: str, value: int) -> bool:
            if kind == _PERIOD_PARTITION_COLUMN:
                return periods is None or value in periods
            return items is None or value in get_bucket_ids(
                int(kind.removeprefix(_BUCKET_PARTITION_PREFIX))
            )

        def prune_partitions(commit: _Commit) -> list[str]:
            partitions = (
                {} if periods is None and items is None else self._subfolders(commit)
            )
            matching_paths = [
                path
                for partition, path in partitions.items()
                if matches_filter(*partition)
            ]
            return (
                matching_paths
                if len(matching_paths) < len(partitions)
                else [commit.path]
            )

        return list(map(prune_partitions, commits))

    def _subfolders(self, commit: _Commit) -> dict[tuple[str, int], str]:
        split_names = (
            name.split("=")
            for name in Location(self.location.spark, commit.path).names()
        )
        partitions = (parts for parts in split_names if len(parts) == 2)
        return {
            (column, int(value)): f"{commit.path}/{column}={value}"
            for column, value in partitions
        }

    def _current_writes(self) -> list[_Commit]:
        """List the commits from the latest full snapshot onward, oldest first."""
        commits: list[_Commit] = []
        for name in self.location.folders_holding("_SUCCESS"):
            version, kind, _ = name.split("-")
            if kind == _WHOLE:
                commits.clear()
            commits.append(_Commit(int(version), kind, (self.location / name).path))
        return commits

    def _overlay(self, base: DataFrame, updates: DataFrame) -> DataFrame:
        unchanged = base.join(updates, list(self.keys), "left_anti")
        return unchanged.select(base.columns).unionByName(updates)

    def _latest_per_key(self, updates: DataFrame) -> DataFrame:
        # Folder names start with the zero-padded version, so paths sort in commit order.
        newest_first = Window.partitionBy(*self.keys).orderBy(
            F.desc("_metadata.file_path")
        )
        ranked = updates.withColumn("_rank", F.row_number().over(newest_first))
        return ranked.filter("_rank = 1").drop("_rank")


def item_bucket(num_buckets: int) -> Column:
    """Return the zero-based hash bucket of the row's item."""
    return F.pmod(F.xxhash64(ITEM_COL), num_buckets)


def replace_tables(
    location: Location, tables: Mapping[str, DataFrame], by_item: Collection[str] = ()
) -> dict[str, DataFrame]:
    """Replace the named tables concurrently and return DataFrames backed by the new files."""

    def replace_table(name: str) -> DataFrame:
        return StoredTable(location / name, by_item=name in by_item).replace(
            tables[name]
        )

    return dict(zip(tables, map_concurrently(location.spark, replace_table, tables)))


def read_tables(location: Location, names: Sequence[str]) -> list[DataFrame]:
    """Read the named tables written by ``replace_tables``."""
    return map_concurrently(
        location.spark, lambda name: StoredTable(location / name).read(), names
    )


def _writer_by_period(rows: DataFrame) -> DataFrameWriter:
    """Build a writer that produces few files per period but splits large periods across tasks.

    The rebalance hint needs AQE, which stateful streams disable, so they use range partitioning.
    """
    with_period = rows.withColumn(_PERIOD_PARTITION_COLUMN, period_number())
    if rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
        clustered = with_period.hint("rebalance", _PERIOD_PARTITION_COLUMN)
    else:
        clustered = with_period.repartitionByRange(_PERIOD_PARTITION_COLUMN, ITEM_COL)
    return clustered.write.partitionBy(_PERIOD_PARTITION_COLUMN)


def _writer_by_item(rows: DataFrame) -> DataFrameWriter:
    """Build a writer that produces one file per bucket, sorted by item if there are several."""
    min_buckets = max(math.ceil(rows.count() / BUCKET_ROWS), 1)
    num_buckets = min(1 << (min_buckets - 1).bit_length(), MAX_BUCKETS)
    if num_buckets == 1:
        return rows.coalesce(1).write
    bucket_col = f"{_BUCKET_PARTITION_PREFIX}{num_buckets}"
    clustered = rows.withColumn(bucket_col, item_bucket(num_buckets)).repartition(
        num_buckets, bucket_col
    )
    return clustered.sortWithinPartitions(bucket_col, ITEM_COL).write.partitionBy(
        bucket_col
    )
