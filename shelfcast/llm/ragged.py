"""Ragged arrays: variable-length segments in one flat array, delimited by offsets starting at 0."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each segment's start offset, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def iter_weighted_slices(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_weight``; a heavier element gets its own slice."""
    cumulative_weights = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            int(
                np.searchsorted(
                    cumulative_weights, cumulative_weights[start] + max_weight, "right"
                )
            )
            - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def iter_key_matches(
    keys: np.ndarray, sorted_keys: np.ndarray, batch_size: int = 1 << 19
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs of all matching keys, in batches of about ``batch_size`` pairs."""
    if not len(sorted_keys):
        return
    match_starts = np.searchsorted(sorted_keys, keys)
    matched_indices = np.flatnonzero(
        sorted_keys.take(match_starts, mode="clip") == keys
    )
    match_starts = match_starts[matched_indices]
    match_counts = (
        np.searchsorted(sorted_keys, keys[matched_indices], "right") - match_starts
    )
    for batch in iter_weighted_slices(match_counts, batch_size):
        yield np.repeat(matched_indices[batch], match_counts[batch]), concat_ranges(
            match_starts[batch], match_counts[batch]
        )


def group_by_segment(
    values: pa.Array, segment_ids: np.ndarray, num_segments: int
) -> pa.ListArray:
    """Group values into ``num_segments`` lists. The values must be sorted by segment id."""
    offsets = lengths_to_offsets(np.bincount(segment_ids, minlength=num_segments))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
