"""Pack documents into training sequences, with a lower bound that certifies packing quality.

Pieces are hashed into partitions of bounded size, and each partition is packed with best-fit
decreasing. A partition whose sequence count equals its lower bound is provably optimal.
The rest are refined in pairs: each pair repacks the pieces of its underfilled sequences and keeps
the result if it uses fewer sequences. Packing operates only on ids and lengths.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.bin_packing import best_fit_decreasing, compute_bin_lower_bound
from shelfcast.llm.ragged import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from shelfcast.llm.texts import DOC_ID_COL, TEXT_COL, from_flat_bytes, text_or_empty
from shelfcast.llm.tokenization import ID_TYPE, DocumentEncoder
from shelfcast.operators.joins import broadcast_if_small
from shelfcast.operators.ranking import with_position
from shelfcast.sources.location import unique_token
from shelfcast.sources.workspace import materialize, release, scratch_scope

# A partition with more than this multiple of the mean piece count is redistributed.
OVERFLOW_FACTOR = 3

_PIECE_SCHEMA = (
    f"{DOC_ID_COL} bigint, piece int, start bigint, length bigint, ids binary"
)
_PLAN_SCHEMA = (
    "_row bigint, tie_break bigint, length bigint, partition bigint, bin bigint, offset bigint, "
    "partition_sequences bigint, partition_bound bigint"
)
_PLACEMENT_COLS = [
    "sequence_id",
    "offset",
    "partition",
    "partition_sequences",
    "partition_bound",
]


def tokenize_and_split(
    docs: DataFrame, encoder: DocumentEncoder, capacity: int
) -> DataFrame:
    """Tokenize documents and split them into pieces of ``capacity`` tokens, plus any remainder.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (offset in the document), ``length`` and
    ``ids`` (see ``ID_TYPE``). Null or empty text yields one piece with only the end token. Each row
    is split independently, even if its ``doc_id`` is null or duplicated. Other columns are ignored.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, token_ids, offsets in encoder.encode(batches):
            piece_counts = -(-np.diff(offsets) // capacity)
            doc_indices = offsets_to_segment_ids(lengths_to_offsets(piece_counts))
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            piece_offsets = np.append(
                offsets[doc_indices] + piece_indices * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    DOC_ID_COL: batch[DOC_ID_COL].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(piece_offsets),
                    "ids": from_flat_bytes(
                        token_ids, piece_offsets * ID_TYPE.itemsize, pa.binary()
                    ),
                }
            )

    texts = docs.select(
        F.col(DOC_ID_COL).cast("bigint"), text_or_empty().alias(TEXT_COL)
    )
    return texts.mapInArrow(split_batches, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    pieces_per_partition: int = 16_384,
    max_rounds: int | None = None,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence.

    Requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; other columns pass
    through unless an output column replaces them. Also adds the optimality certificate: the
    ``partition``, its sequence count ``partition_sequences``, and the lower bound on that count,
    ``partition_bound``. Length ties are broken by a hash of ``doc_id`` and ``piece``, so the result
    is independent of input order unless duplicate or null ids overflow a partition, whose pieces
    are then redistributed across all partitions. Empty input gives an empty result.

    Args:
        pieces_per_partition: Mean number of pieces packed together by one task.
        max_rounds: Maximum rounds of pairwise repacking for partitions above their lower bound.
            If None, repacking continues until the sequence count stops decreasing.
    """
    row_id_col = f"_row_{unique_token()}"
    pieces = materialize(pieces.withColumn(row_id_col, F.monotonically_increasing_id()))
    num_pieces, num_valid = pieces.agg(
        F.count("*"), F.count_if(F.col("length").between(1, capacity))
    ).first()
    if num_valid < num_pieces:
        raise ValueError(
            f"{num_pieces - num_valid} pieces have no length from 1 to {capacity}"
        )
    piece_lengths = pieces.select(
        F.col(row_id_col).alias("_row"), DOC_ID_COL, "piece", "length"
    )
    partitioned = _assign_partitions(piece_lengths, num_pieces, pieces_per_partition)
    packed = partitioned.groupBy("partition").applyInPandas(
        lambda pdf: _pack_partition(pdf, capacity), _PLAN_SCHEMA
    )
    plan = _refine_packing(materialize(packed), capacity, max_rounds)
    plan_with_ids = plan.withColumn(
        "sequence_id", F.shiftleft("partition", 32) + F.col("bin")
    )
    placements = plan_with_ids.select(F.col("_row").alias(row_id_col), *_PLACEMENT_COLS)
    return pieces.drop(*_PLACEMENT_COLS).join(placements, row_id_col).drop(row_id_col)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return the concatenated ``ids`` and piece ``doc_ids`` and ``lengths`` per ``sequence_id``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", DOC_ID_COL, "length", "ids"))
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    return sequences.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col(f"parts.{DOC_ID_COL}").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    )


def _assign_partitions(
    pieces: DataFrame, num_pieces: int, pieces_per_partition: int
) -> DataFrame:
    num_partitions = max(math.ceil(num_pieces / pieces_per_partition), 1)
    tie_break = F.xxhash64(DOC_ID_COL, "piece")
    partitioned = pieces.select(
        "_row",
        tie_break.alias("tie_break"),
        F.col("length").cast("bigint"),
        F.pmod(tie_break, num_partitions).alias("partition"),
    )
    partition_sizes = partitioned.groupBy("partition").count()
    skewed_partitions = broadcast_if_small(
        partition_sizes.where(F.col("count") > OVERFLOW_FACTOR * pieces_per_partition)
    )
    rehashed_partition = F.when(
        F.col("count").isNotNull(), F.pmod(F.xxhash64("_row"), num_partitions)
    )
    joined = partitioned.join(skewed_partitions, "partition", "left")
    return joined.withColumn(
        "partition", F.coalesce(rehashed_partition, "partition")
    ).select(partitioned.columns)


def _refine_packing(
    plan: DataFrame, capacity: int, max_rounds: int | None
) -> DataFrame:
    exceeds_bound = F.col("partition_sequences") > F.col("partition_bound")
    previous_num_sequences = None
    for round_index in itertools.islice(itertools.count(), max_rounds):
        pairing_hash = F.xxhash64("partition", F.lit(round_index))
        partitions = plan.where("offset = 0 AND bin = 0").withColumn(
            "lot", pairing_hash
        )
        num_sequences, num_above_bound, spare_partition = partitions.agg(
            F.sum("partition_sequences"),
            F.count_if(exceeds_bound),
            F.min_by("partition", F.when(~exceeds_bound, pairing_hash)),
        ).first()
        if not num_above_bound or num_sequences == previous_num_sequences:
            break
        # If an odd number of partitions exceed their bound, add an optimal one to complete a pair.
        is_spare = F.col("partition").eqNullSafe(
            spare_partition if num_above_bound % 2 else None
        )
        should_repack = exceeds_bound | is_spare
        with scratch_scope() as retain:
            candidates = partitions.where(should_repack).select("partition", "lot")
            ranked = with_position(candidates, ["lot", "partition"], "place")
            pairs = broadcast_if_small(
                ranked.selectExpr("partition", "place DIV 2 AS pair")
            )
            paired = plan.where(should_repack).join(pairs, "partition").groupBy("pair")
            repacked = paired.applyInPandas(
                lambda pdf: _repack_partition_pair(pdf, capacity), _PLAN_SCHEMA
            )
            refined_plan = retain(plan.where(~should_repack).unionByName(repacked))
        release(plan)
        plan = refined_plan
        previous_num_sequences = num_sequences
    return plan


def _pack_partition(partition: pd.DataFrame, capacity: int) -> pd.DataFrame:
    return _finalise_partition(_assign_bins(partition, capacity), capacity)


def _repack_partition_pair(pair: pd.DataFrame, capacity: int) -> pd.DataFrame:
    pair = pair.drop(columns="pair")
    is_underfilled = (
        pair.groupby(["partition", "bin"])["length"].transform("sum") < capacity
    )
    repacked = _assign_bins(pair[is_underfilled], capacity)
    if repacked["bin"].nunique() >= (pair["offset"][is_underfilled] == 0).sum():
        return pair
    partition_ids = np.unique(pair["partition"])
    # Assign new sequences round-robin, offsetting bin ids to avoid collisions with retained ones.
    repacked = repacked.assign(
        partition=partition_ids[repacked["bin"] % len(partition_ids)],
        bin=repacked["bin"] + len(pair),
    )
    regrouped = pd.concat([pair[~is_underfilled], repacked]).groupby("partition")
    return pd.concat(
        _finalise_partition(partition, capacity) for _, partition in regrouped
    )


def _assign_bins(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    pieces = pieces.sort_values(["tie_break", "_row"])
    return pieces.assign(bin=best_fit_decreasing(pieces["length"].to_numpy(), capacity))


def _finalise_partition(partition: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Renumber the sequences from 0, and compute piece offsets and the partition's lower bound."""
    partition = partition.sort_values(["bin", "tie_break", "length", "_row"])
    bin_ids, unique_bins = pd.factorize(partition["bin"])
    return partition.assign(
        bin=bin_ids,
        offset=partition.groupby("bin")["length"].cumsum() - partition["length"],
        partition_sequences=len(unique_bins),
        partition_bound=compute_bin_lower_bound(
            partition["length"].to_numpy(), capacity
        ),
    )
