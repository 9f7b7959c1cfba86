"""Lookup joins for large tables whose join keys may be skewed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.sources.workspace import checkpoint, materialize

BROADCAST_BYTES = 32 * 1024 * 1024
SALT_BUCKETS = 64


def estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate a DataFrame's size from its JSON encoding, to decide whether to broadcast it."""
    return rows.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether a materialized DataFrame's estimated size is within ``BROADCAST_BYTES``."""
    return estimate_size_bytes(rows) <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize one side of a join and broadcast it if it fits. Otherwise the join shuffles."""
    rows = materialize(rows)
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: list[str],
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Left-join a lookup that has one row per join key, avoiding skew from hot keys.

    The lookup is broadcast if its estimated size is within ``broadcast_bytes``. Otherwise the join
    is salted, with each lookup row replicated ``SALT_BUCKETS`` times.
    """
    lookup = checkpoint(lookup)
    if estimate_size_bytes(lookup) <= broadcast_bytes:
        return rows.join(F.broadcast(lookup), join_keys, "left")
    salted_df = rows.withColumn("_salt", F.pmod(F.hash(*rows.columns), SALT_BUCKETS))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)))
    )
    return salted_df.join(replicated_lookup, [*join_keys, "_salt"], "left").drop(
        "_salt"
    )
