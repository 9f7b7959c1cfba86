"""Data skew mitigation for hot keys, large duplicate groups and oversized hash cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from shelfcast.operators.joins import broadcast_if_small, fits_broadcast
from shelfcast.sources.workspace import materialize

NODE_COL = "node"
COPIES_COL = "copies"
SALTS_COL = "salts"
SIDE_COL = "side"
CROSS_BLOCK_COL = "crosswise"

# A key is hot if it covers more than 1 / MAX_HOT_KEYS of the rows, which bounds the hot key count.
MAX_HOT_KEYS = 2048

_SALT_COUNT = 4096


def join_by_key(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: Column | str
) -> DataFrame:
    """Left-join a lookup table that has one row per key and may be about as large as ``rows``.

    A small lookup is broadcast. Otherwise, key frequencies are counted and only hot keys are
    salted, using a hash of ``spread_by``. Null counts as a key when detecting skew.
    """
    lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), key, "left")
    counts = materialize(rows.groupBy(F.xxhash64(key).alias("hot_hash")).count())
    total = counts.agg(F.zeroifnull(F.sum("count"))).first()[0]
    hot_keys = F.broadcast(
        counts.filter(F.col("count") > total / MAX_HOT_KEYS).drop("count")
    )
    is_hot = F.xxhash64(key) == F.col("hot_hash")
    left, right = (side.join(hot_keys, is_hot, "left") for side in (rows, lookup))
    max_salt = F.when(F.col("hot_hash").isNull(), 0).otherwise(_SALT_COUNT - 1)
    salted = left.select(
        *rows.columns, F.least(_salt(spread_by), max_salt).alias("salt")
    )
    replicated = right.select(
        *lookup.columns, F.explode(F.sequence(F.lit(0), max_salt)).alias("salt")
    )
    return salted.join(replicated, [key, "salt"], "left").drop("salt")


def group_duplicates(
    rows: DataFrame, id_column: str, key: str, *aggregates: Column
) -> DataFrame:
    """Return each key's minimum id (``node``), row count (``copies``) and distinct ``salts``."""
    return rows.groupBy(key).agg(
        F.min(id_column).alias(NODE_COL),
        F.count("*").alias(COPIES_COL),
        F.collect_set(_salt(id_column)).alias(SALTS_COL),
        *aggregates,
    )


def join_duplicate_groups(
    rows: DataFrame, groups: DataFrame, id_column: str, key: str
) -> DataFrame:
    """Left-join rows to their duplicate group, replicating it only for the salts its rows use."""
    salted = groups.withColumn("salt", F.explode(SALTS_COL)).drop(SALTS_COL)
    return rows.withColumn("salt", _salt(id_column)).join(salted, [key, "salt"], "left")


def group_into_tiles(
    entries: DataFrame, cell: Sequence[str], num_blocks: Column
) -> GroupedData:
    """Group entries into bounded-size tiles so each pair in a cell is compared in exactly one tile.

    ``num_blocks`` is an aggregate expression for how many blocks to split a cell into, by hashing
    ``node``. Each block forms a tile, as does each pair of blocks. Cross-block tiles are flagged
    ``crosswise``; within them, only entries with different ``side`` values should be compared.
    """
    block_counts = entries.groupBy(*cell).agg(
        F.ceil(num_blocks).cast("int").alias("blocks")
    )
    oversized_cells = broadcast_if_small(block_counts.filter("blocks > 1"))
    blocks_per_cell = F.coalesce("blocks", F.lit(1))
    replicated = entries.join(oversized_cells, list(cell), "left").select(
        *entries.columns,
        F.pmod(F.hash(NODE_COL), blocks_per_cell).alias("own"),
        F.explode(F.sequence(F.lit(0), blocks_per_cell - 1)).alias("other"),
    )
    tiles = replicated.select(
        *entries.columns,
        F.least("own", "other").alias("low_block"),
        F.greatest("own", "other").alias("high_block"),
        (F.col("own") > F.col("other")).alias(SIDE_COL),
        (F.col("own") != F.col("other")).alias(CROSS_BLOCK_COL),
    )
    # Tiles are compute-heavy for their size, so pin the partition count to prevent AQE coalescing.
    tile_keys = [*cell, "low_block", "high_block"]
    num_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tiles.repartition(num_partitions, *tile_keys).groupBy(*tile_keys)


def _salt(column: Column | str) -> Column:
    return F.pmod(F.hash(column), _SALT_COUNT)
