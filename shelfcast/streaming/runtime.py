"""Shared streaming utilities: checkpoints, triggers, sinks and deduplication.

A job stores its checkpoints next to its tables, so restarting it on the same location resumes
it. No job uses a watermark: each report is counted exactly once, however late it arrives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.sources.location import Location
from shelfcast.sources.workspace import scratch_scope

# The state store retains every report ID, so use RocksDB to keep it off the JVM heap.
STATE_STORE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class Sink(NamedTuple):
    """An unstarted stream writer and its Spark session."""

    spark: SparkSession
    writer: DataStreamWriter


def deduplicate_stream(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the first row for each key. The state store holds one row per key."""
    return deduplicate_within_batches(stream, keys).dropDuplicates(keys)


def deduplicate_within_batches(df: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate by key within each Arrow batch, without a shuffle or state.

    This mitigates skew by reducing a hot key's rows map-side by a factor of up to 10,000.
    """

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            groups = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(groups["_row_min"].combine_chunks())

    return df.mapInArrow(keep_first_per_key, df.schema)


def foreach_batch_sink(
    stream: DataFrame,
    checkpoint: Location,
    process_batch: Callable[[DataFrame, int], None],
) -> Sink:
    """Build a sink that calls ``process_batch`` with each batch's new or updated rows and its ID.

    The last batch may be replayed after a restart, so ``process_batch`` must be idempotent. Any
    intermediate results it creates are deleted when the batch ends.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint.path
    )
    return Sink(stream.sparkSession, writer.foreachBatch(process_batch_with_cleanup))


def run_streams(sinks: Sequence[Sink], interval: str | None = None) -> None:
    """Run the sinks on all available data, or indefinitely with an interval such as "5 minutes".

    If one query fails, the others are stopped and its exception is raised.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    active_queries = []
    try:
        for sink in sinks:
            with _state_store_defaults(sink.spark):
                active_queries.append(sink.writer.trigger(**trigger).start())
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any ``STATE_STORE_OPTIONS`` that the session has not already set."""
    unset_options = [
        name for name in STATE_STORE_OPTIONS if spark.conf.get(name, None) is None
    ]
    for name in unset_options:
        spark.conf.set(name, STATE_STORE_OPTIONS[name])
    try:
        yield
    finally:
        for name in unset_options:
            spark.conf.unset(name)
