"""Assign global row numbers without a single-partition sort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.sources.workspace import checkpoint

# monotonically_increasing_id stores the row offset in these low bits and the partition ID above.
_ROW_OFFSET_BITS = 33


def with_position(df: DataFrame, order_cols: list[str], output_col: str) -> DataFrame:
    """Add a zero-based row index ordered by ``order_cols``.

    Rows are range-partitioned and sorted. Only the partition sizes are collected, to compute each
    partition's starting offset.
    """
    sorted_df = checkpoint(
        df.orderBy(order_cols).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", _ROW_OFFSET_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    partition_offsets = [0]
    for index in range(max(partition_sizes, default=0)):
        partition_offsets.append(partition_offsets[-1] + partition_sizes.get(index, 0))
    row_offset = F.col("_id") % (1 << _ROW_OFFSET_BITS)
    return sorted_df.withColumn(
        output_col, F.lit(partition_offsets)[partition_id] + row_offset
    ).drop("_id")
