"""Link 64-bit fingerprints within a Hamming distance using the general pigeonhole principle.

If the bits are split into m partitions whose thresholds sum to ``distance - m + 1``, any two
fingerprints within the distance are within the threshold in some partition (Qin et al., 2018). A
threshold of -1 skips its partition. Correlated bits are grouped into the same partition, so that
partitions differ in selectivity. Each fingerprint then selects its lowest-cost thresholds, probes
the keys within them, and verifies the candidates. There are no false negatives.

The low bits of a key identify its cell (bucket). Only flips of those bits require shuffling a
probe; flips of the remaining bits are enumerated locally in the task that processes the cell.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.components import EDGE_SCHEMA, NODE_COL, ROOT_COL, UnionFind
from shelfcast.llm.hot_groups import CROSS_BLOCK_COL, SIDE_COL, group_into_tiles
from shelfcast.llm.ragged import iter_key_matches

FINGERPRINT_COL = "fingerprint"
FINGERPRINT_BITS = 64

# Candidate counts are estimated from exact histograms of groups of this many bits.
HISTOGRAM_BITS = 11
# Cost of probing one key, relative to verifying one candidate.
PROBE_COST = 16
# Mean cell size, and the size limits above which a cell is split into blocks.
CELL_FINGERPRINTS = 2048
BLOCK_FINGERPRINTS = 4096
BLOCK_ENTRIES = 1 << 19

_KEY_BATCH_SIZE = 1 << 19
# Sentinel budget for index entries; for probes, the budget is the number of bit flips remaining.
_INDEX_ENTRY_MARKER = -1
_ENTRY_SCHEMA = f"part tinyint, cell bigint, budget tinyint, {NODE_COL} bigint, {FINGERPRINT_COL} bigint"


def find_spanning_edges(prints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``max_distance`` bits.

    ``prints`` has a ``node`` and a distinct ``fingerprint`` per row, and is scanned several times.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}")
    plan = SearchPlan.fit(prints.select(FINGERPRINT_COL), max_distance)
    entries = prints.select(NODE_COL, FINGERPRINT_COL).mapInArrow(
        plan.entries, _ENTRY_SCHEMA
    )
    num_blocks = F.greatest(
        F.count_if(F.col("budget") == _INDEX_ENTRY_MARKER) / BLOCK_FINGERPRINTS,
        F.count("*") / BLOCK_ENTRIES,
    )
    tiles = group_into_tiles(entries, ["part", "cell"], num_blocks)
    return tiles.applyInArrow(lambda tile: plan.link_tile(tile), EDGE_SCHEMA)


def group_correlated_bits(
    co_occurrences: np.ndarray, count: int, groups: int
) -> list[list[int]]:
    """Split the bits evenly into groups, greedily adding the bit most correlated with each group.

    ``co_occurrences[i, j]`` is how many of the ``count`` fingerprints have both bits i and j set.
    """
    joint_probs = co_occurrences / max(count, 1)
    means = np.diag(joint_probs)
    std_devs = np.sqrt(means * (1 - means)) + 1e-9
    abs_correlation = np.abs(joint_probs - np.outer(means, means)) / np.outer(
        std_devs, std_devs
    )
    unassigned = list(range(FINGERPRINT_BITS))
    bit_groups = []
    for remaining_groups in range(groups, 0, -1):
        size = math.ceil(len(unassigned) / remaining_groups)
        bits = []
        while len(bits) < size:
            scores = abs_correlation[np.ix_(unassigned, bits or unassigned)].sum(axis=1)
            bits.append(unassigned.pop(int(scores.argmax())))
        # The bits added last are the least correlated, so using them as cell bits minimises skew.
        bit_groups.append(bits[::-1])
    return bit_groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the thresholds per partition and query that minimise total cost, by dynamic programming.

    ``costs[p, q, t + 1]`` is the cost of threshold ``t`` (from -1 to the distance) for query ``q``
    in partition ``p``. The pigeonhole principle requires the ``t + 1`` to sum to ``distance + 1``.
    """
    num_partitions, num_queries, num_thresholds = costs.shape
    min_costs, choices = costs[0], []
    for partition_costs in costs[1:]:
        split_costs = [
            partition_costs[:, : total + 1] + min_costs[:, total::-1]
            for total in range(num_thresholds)
        ]
        choices.append(np.column_stack([cost.argmin(axis=1) for cost in split_costs]))
        min_costs = np.column_stack([cost.min(axis=1) for cost in split_costs])
    allocations = np.empty((num_partitions, num_queries), np.int64)
    allocations[0] = num_thresholds - 1
    for partition in range(num_partitions - 1, 0, -1):
        allocations[partition] = choices[partition - 1][
            np.arange(num_queries), allocations[0]
        ]
        allocations[0] -= allocations[partition]
    return allocations - 1


@dataclass(frozen=True)
class SearchPlan:
    """Search plan for a set of fingerprints. Its size is independent of the fingerprint count.

    Attributes:
        partitions: The bit positions of each partition's key, least significant first.
        nearness: For each partition and group of ``HISTOGRAM_BITS`` key bits, the fraction of
            fingerprints at each Hamming distance from each value of the group.
        cell_bits: The number of low key bits that identify the cell.
    """

    count: int
    max_distance: int
    partitions: Sequence[Sequence[int]]
    nearness: Sequence[Sequence[np.ndarray]]
    cell_bits: int

    @classmethod
    def fit(cls, prints: DataFrame, max_distance: int) -> SearchPlan:
        """Fit a plan by computing bit correlations and then histograms over all fingerprints."""
        moments = _sum_batch_counts(
            prints, _count_bit_co_occurrences, FINGERPRINT_BITS * FINGERPRINT_BITS + 1
        )
        count = int(moments[-1])
        co_occurrences = moments[:-1].reshape(FINGERPRINT_BITS, FINGERPRINT_BITS)
        partitions = group_correlated_bits(
            co_occurrences, count, _choose_partition_count(count, max_distance)
        )
        groups_by_partition = [_split_histogram_bits(bits) for bits in partitions]
        all_groups = [group for groups in groups_by_partition for group in groups]
        num_bins = 1 << HISTOGRAM_BITS

        def compute_histograms(fingerprints: np.ndarray) -> np.ndarray:
            return np.concatenate(
                [
                    np.bincount(_keys(fingerprints, g), minlength=num_bins)
                    for g in all_groups
                ]
            )

        histograms = iter(
            _sum_batch_counts(
                prints, compute_histograms, len(all_groups) * num_bins
            ).reshape(-1, num_bins)
        )
        proximity_tables = [
            [
                _build_proximity_table(
                    next(histograms) / max(count, 1), len(group), max_distance
                )
                for group in groups
            ]
            for groups in groups_by_partition
        ]
        cell_bits = min(
            (count // CELL_FINGERPRINTS).bit_length(), *map(len, partitions)
        )
        return cls(count, max_distance, partitions, proximity_tables, cell_bits)

    def estimated_costs(self, partition: int, keys: np.ndarray) -> np.ndarray:
        """Estimate the combined probe and verification cost per key and threshold (from -1)."""
        num_distances = self.max_distance + 1
        candidate_counts = np.zeros((len(keys), num_distances))
        candidate_counts[:, 0] = self.count
        for group, table in enumerate(self.nearness[partition]):
            distance_probs = table[(keys >> group * HISTOGRAM_BITS) & (len(table) - 1)]
            candidate_counts = np.column_stack(
                [
                    (candidate_counts[:, : d + 1] * distance_probs[:, d::-1]).sum(
                        axis=1
                    )
                    for d in range(num_distances)
                ]
            )
        probe_counts = [
            math.comb(len(self.partitions[partition]), d) for d in range(num_distances)
        ]
        costs = np.cumsum(
            candidate_counts + PROBE_COST * np.array(probe_counts), axis=1
        )
        return np.column_stack([np.zeros(len(keys)), costs])

    def entries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield an index entry per fingerprint and partition, and probes within its threshold."""
        for batch in batches:
            keys = [
                _keys(batch[FINGERPRINT_COL].to_numpy(), bits)
                for bits in self.partitions
            ]
            costs = np.stack(
                [
                    self.estimated_costs(part, part_keys)
                    for part, part_keys in enumerate(keys)
                ]
            )
            for part, thresholds in enumerate(allocate_thresholds(costs)):
                cells = keys[part] & ((1 << self.cell_bits) - 1)
                yield _build_entry_batch(
                    batch, part, cells, np.full(len(batch), _INDEX_ENTRY_MARKER)
                )
                for rows, flip_masks in _iter_flip_masks(thresholds, self.cell_bits):
                    budgets = thresholds[rows] - np.bitwise_count(flip_masks)
                    yield _build_entry_batch(
                        batch.take(rows), part, cells[rows] ^ flip_masks, budgets
                    )

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Find and verify candidate pairs in a tile, and return a spanning forest of matches."""
        fingerprints = tile[FINGERPRINT_COL].to_numpy()
        budgets = tile["budget"].to_numpy()
        bits = self.partitions[tile["part"][0].as_py()][self.cell_bits :]
        keys = _keys(fingerprints, bits)
        sides = tile[SIDE_COL].to_numpy()
        node_ids, node_indices = np.unique(
            tile[NODE_COL].to_numpy(), return_inverse=True
        )
        forest = UnionFind(len(node_ids))
        for side in np.unique(sides):
            index_rows = np.flatnonzero(
                (budgets == _INDEX_ENTRY_MARKER) & (sides == side)
            )
            index_rows = index_rows[np.argsort(keys[index_rows])]
            is_probe_side = (sides != side) == tile[CROSS_BLOCK_COL][0].as_py()
            for probe_rows, flip_masks in _iter_flip_masks(
                np.where(is_probe_side, budgets, -1), len(bits)
            ):
                for probe_hits, index_hits in iter_key_matches(
                    keys[probe_rows] ^ flip_masks, keys[index_rows]
                ):
                    left = probe_rows[probe_hits]
                    right = index_rows[index_hits]
                    diff_bits = (fingerprints[left] ^ fingerprints[right]).view(
                        np.uint64
                    )
                    is_match = np.bitwise_count(diff_bits) <= self.max_distance
                    forest.link(
                        node_indices[left[is_match]], node_indices[right[is_match]]
                    )
        roots = node_ids[forest.roots]
        return pa.table(
            {NODE_COL: node_ids[node_ids != roots], ROOT_COL: roots[node_ids != roots]}
        )


def _choose_partition_count(count: int, max_distance: int) -> int:
    """Choose a partition count targeting keys of about log2(count) bits and thresholds of 1-2."""
    target_partitions = round(FINGERPRINT_BITS / math.log2(max(count, 2)))
    min_partitions = math.ceil((max_distance + 1) / 3)
    max_partitions = math.ceil((max_distance + 1) / 2)
    return max(min(target_partitions, max_partitions), min_partitions, 2)


def _sum_batch_counts(
    prints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``count_fn`` to each batch and sum the resulting vectors of ``size`` counts."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_counts = (
            count_fn(batch[FINGERPRINT_COL].to_numpy()) for batch in batches
        )
        counts = sum(batch_counts, np.zeros(size, np.int64))
        yield pa.record_batch(
            {"place": np.flatnonzero(counts), "part": counts[counts != 0]}
        )

    partial_counts = prints.mapInArrow(sum_partition, "place bigint, part bigint")
    totals = np.zeros(size, np.int64)
    for index, total in partial_counts.groupBy("place").sum("part").collect():
        totals[index] = total
    return totals


def _count_bit_co_occurrences(prints: np.ndarray) -> np.ndarray:
    bits = ((prints[:, None] >> np.arange(FINGERPRINT_BITS)) & 1).astype(float)
    return np.append(bits.T @ bits, len(prints)).astype(np.int64)


def _split_histogram_bits(bits: Sequence[int]) -> list[Sequence[int]]:
    return [
        bits[start : start + HISTOGRAM_BITS]
        for start in range(0, len(bits), HISTOGRAM_BITS)
    ]


def _build_proximity_table(
    frequencies: np.ndarray, width: int, max_distance: int
) -> np.ndarray:
    values = np.arange(1 << width)
    table = np.zeros((len(values), max_distance + 1))
    table[:, 0] = frequencies[values]
    for bit in range(width):
        table[:, 1:] += table[values ^ (1 << bit), :-1]
    return table


def _keys(prints: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    keys = np.zeros(len(prints), np.int64)
    for position, bit in enumerate(bits):
        keys |= ((prints >> bit) & 1) << position
    return keys


def _iter_flip_masks(
    budgets: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches pairing each row with every ``width``-bit mask within its budget."""
    for num_flips in range(min(int(budgets.max(initial=-1)), width) + 1):
        masks = np.array(
            [
                sum(1 << b for b in bits)
                for bits in combinations(range(width), num_flips)
            ]
        )
        rows = np.flatnonzero(budgets >= num_flips)
        for chunk in np.array_split(
            rows, math.ceil(len(rows) * len(masks) / _KEY_BATCH_SIZE)
        ):
            yield np.repeat(chunk, len(masks)), np.tile(masks, len(chunk))


def _build_entry_batch(
    rows: pa.RecordBatch, part: int, cells: np.ndarray, budgets: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "part": np.full(len(rows), part, np.int8),
            "cell": cells,
            "budget": budgets.astype(np.int8),
            NODE_COL: rows[NODE_COL],
            FINGERPRINT_COL: rows[FINGERPRINT_COL],
        }
    )
