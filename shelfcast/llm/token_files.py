"""Read and write a corpus as one stream of token ids in ``doc_id`` order, in bit-packed blocks.

The folder contains two tables. ``segments`` has one row per group of consecutive whole documents,
with their ids in a single ``frame_of_reference`` payload. ``shards`` stores the stream offset of
each write task's output. Both go through Spark's commit protocol, so they work on any file system
and a failed, retried task leaves no partial output.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import frame_of_reference
from shelfcast.llm.ragged import lengths_to_offsets
from shelfcast.llm.texts import DOC_ID_COL, TEXT_COL, from_flat_bytes, text_or_empty
from shelfcast.llm.tokenization import ID_TYPE, DocumentEncoder
from shelfcast.sources.small_tables import collect_bounded, create_local_dataframe

MAX_SHARDS = 2_000_000

_SEGMENT_SCHEMA = (
    "shard int, shard_offset bigint, n_tokens bigint, "
    "doc_ids array<bigint>, doc_lengths array<bigint>, payload binary"
)
_SHARD_SCHEMA = "shard int, shard_start bigint"
# Payloads are large and already bit-packed; small row groups keep read batches small.
_CONTAINER_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled#payload": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame,
    encoder: DocumentEncoder,
    folder: str,
    percentile: float = 90,
    shards: int | None = None,
) -> None:
    """Encode all documents and write the token stream to a folder that has no existing stream.

    A null or empty text produces only the end id. Rows with a duplicate ``doc_id`` are all written,
    ordered by text hash and spread across as many tasks as needed. Rows with a null id come first.
    Texts are never truncated. Other columns are ignored, and an empty table produces an empty
    stream.

    Args:
        percentile: Percentage of a block's ids that must fit in its bit width.
        shards: Number of write tasks. Defaults to the session's number of shuffle partitions.
    """
    if not 0 < percentile <= 100:
        raise ValueError("percentile must be above 0 and at most 100")

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_offset = 0
        for batch, ids, offsets in encoder.encode(batches):
            yield pa.record_batch(
                {
                    "shard": batch["shard"][:1],
                    "shard_offset": [shard_offset],
                    "n_tokens": [len(ids)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(batch)], batch[DOC_ID_COL]
                    ),
                    "doc_lengths": [np.diff(offsets)],
                    "payload": [frame_of_reference.encode(ids, percentile)],
                }
            )
            shard_offset += len(ids)

    df = docs.select(F.col(DOC_ID_COL).cast("bigint"), text_or_empty().alias(TEXT_COL))
    df = df.withColumns(
        {"text_hash": F.xxhash64(TEXT_COL), "origin": F.spark_partition_id()}
    )
    sort_keys = DOC_ID_COL, "text_hash", "origin"
    partitioned = (
        df.repartitionByRange(shards, *sort_keys)
        if shards
        else df.repartitionByRange(*sort_keys)
    )
    shard = F.spark_partition_id().alias("shard")
    sorted_docs = partitioned.sortWithinPartitions(*sort_keys).select(
        DOC_ID_COL, TEXT_COL, shard
    )
    segments = sorted_docs.mapInArrow(encode_segments, _SEGMENT_SCHEMA)
    segments.write.options(**_CONTAINER_OPTIONS).parquet(f"{folder}/segments")
    _write_shard_starts(docs.sparkSession, folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset and ``ids`` (see ``ID_TYPE``)."""

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _iter_rows(batches):
            ids = frame_of_reference.decode(segment["payload"]).astype(
                ID_TYPE, copy=False
            )
            offsets = lengths_to_offsets(segment["doc_lengths"])
            yield pa.record_batch(
                {
                    DOC_ID_COL: pa.array(segment["doc_ids"], pa.int64()),
                    "start": segment["start"] + offsets[:-1],
                    "ids": from_flat_bytes(
                        ids, offsets * ID_TYPE.itemsize, pa.binary()
                    ),
                }
            )

    schema = f"{DOC_ID_COL} bigint, start bigint, ids binary"
    return _read_segments_with_offsets(spark, folder).mapInArrow(
        decode_documents, schema
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the token range ``[start, stop)`` as contiguous rows of ``start`` and ``ids``."""

    def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _iter_rows(batches):
            offset = segment["start"]
            ids = frame_of_reference.decode(
                segment["payload"], start - offset, stop - offset
            )
            columns = {
                "start": [max(start, offset)],
                "ids": [ids.astype(ID_TYPE).tobytes()],
            }
            yield pa.record_batch(columns)

    overlaps = (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
    segments = (
        _read_segments_with_offsets(spark, folder)
        .filter(overlaps)
        .select("start", "payload")
    )
    return segments.mapInArrow(decode_range, "start bigint, ids binary")


def _read_segments(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{folder}/segments")


def _write_shard_starts(spark: SparkSession, folder: str) -> None:
    totals = _read_segments(spark, folder).groupBy("shard").sum("n_tokens")
    shard_sizes = dict(sorted(collect_bounded(totals, MAX_SHARDS, "shards")))
    shard_starts = zip(shard_sizes, accumulate(shard_sizes.values(), initial=0))
    create_local_dataframe(spark, shard_starts, _SHARD_SCHEMA).write.parquet(
        f"{folder}/shards"
    )


def _read_segments_with_offsets(spark: SparkSession, folder: str) -> DataFrame:
    # Safe to broadcast: the writer checks that this table has at most MAX_SHARDS rows.
    shards = F.broadcast(spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards"))
    start = F.col("shard_start") + F.col("shard_offset")
    return (
        _read_segments(spark, folder).join(shards, "shard").withColumn("start", start)
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for index in range(len(batch)):
            yield from batch.slice(index, 1).to_pylist()
