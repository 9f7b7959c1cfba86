"""Bin packing within a single partition, and a lower bound on the number of bins required."""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np

# Maximum order of the Fekete-Schepers rounding functions to try.
_ROUNDING_ORDERS = 20


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign items, longest first, to the fullest bin they fit in. Return their 0-based bin ids."""
    bins_by_free_space: dict[int, list[int]] = {}
    free_spaces: list[int] = []
    order = np.argsort(-lengths, kind="stable")
    assignments, num_bins = [], 0
    for length in lengths[order].tolist():
        idx = bisect_left(free_spaces, length)
        if idx == len(free_spaces):
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        else:
            free_space = free_spaces[idx]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[idx], bins_by_free_space[free_space]
        assignments.append(bin_id)
        if free_space - length not in bins_by_free_space:
            insort(free_spaces, free_space - length)
        bins_by_free_space.setdefault(free_space - length, []).append(bin_id)
    bin_ids = np.empty(len(lengths), np.int64)
    bin_ids[order] = assignments
    return bin_ids


def compute_bin_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Compute a lower bound on the number of bins needed to pack the items.

    A dual-feasible function maps lengths so that items that fit in one bin still fit, so the
    mapped total gives a lower bound. This tries every threshold (shorter items count as 0, and
    items that leave less free space count as a full bin), both alone and followed by each
    rounding function of Fekete and Schepers (2001).
    """
    sizes = np.arange(capacity + 1)
    thresholds = np.arange(capacity // 2 + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    full_bins = len(lengths) - np.cumsum(counts)[capacity - thresholds]
    mappings = [sizes]
    for order in range(1, _ROUNDING_ORDERS + 1):
        quotients, remainders = np.divmod((order + 1) * sizes, capacity)
        mappings.append(np.where(remainders == 0, sizes * order, quotients * capacity))
    lower_bound = 0
    for mapped_sizes in mappings:
        prefix_sums = np.concatenate(([0], np.cumsum(counts * mapped_sizes)))
        range_sums = prefix_sums[capacity - thresholds + 1] - prefix_sums[thresholds]
        lower_bound = max(
            lower_bound,
            int((full_bins - (-range_sums // mapped_sizes[capacity])).max()),
        )
    return lower_bound
