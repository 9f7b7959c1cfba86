"""Wu-Manber (1994) multi-pattern search, over word IDs instead of characters.

A cursor hashes the block of symbols ending at its position. The shift table gives how far it can
advance without skipping a match. Where the shift is 0, patterns in that block's bucket with a
matching prefix hash are compared directly with the text. The text is split into lanes, each with
its own cursor, so that advancing the cursors can be vectorized with NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from shelfcast.llm.ragged import iter_key_matches

BLOCK_SYMBOLS = 3
LANE_SYMBOLS = 128

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_TABLE_BITS = 23


@dataclass(frozen=True)
class PatternSet:
    """Equal-length patterns with precomputed search tables.

    Attributes:
        source: Backing symbol array, which lets overlapping patterns share storage.
        starts: Start offset of each pattern in ``source``.
        length: Number of symbols per pattern.
        shifts: Minimum distance from a block to the end of a pattern, indexed by block hash.
        keys: Sorted pattern keys, each combining the bucket (last block's hash) and prefix hash.
        order: Pattern index for each key.
    """

    source: np.ndarray
    starts: np.ndarray
    length: int
    shifts: np.ndarray
    keys: np.ndarray
    order: np.ndarray

    @classmethod
    def of(cls, patterns: np.ndarray) -> PatternSet:
        """Build the tables from a matrix of non-negative symbols, with one pattern per row."""
        count, length = patterns.shape
        return cls.within(patterns.ravel(), np.arange(count) * length, length)

    @classmethod
    def within(cls, symbols: np.ndarray, starts: np.ndarray, length: int) -> PatternSet:
        """Build the tables from the slices of ``symbols`` at the given start offsets."""
        block_size = min(BLOCK_SYMBOLS, length)
        ends = starts + length - 1
        bits = min(len(starts).bit_length() + 7, _MAX_TABLE_BITS)
        shifts = np.full(1 << bits, min(length - block_size + 1, 255), np.uint8)
        for distance in reversed(range(shifts[0])):
            shifts[_hash_windows(symbols, ends - distance, block_size, bits)] = distance
        keys = _keys(symbols, ends, length, bits)
        order = np.argsort(keys, kind="stable")
        return cls(
            symbols,
            starts.astype("i4"),
            length,
            shifts,
            keys[order],
            order.astype("i4"),
        )

    def find(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all matches, including overlaps, in batches of (start offsets, pattern IDs)."""
        length = self.length
        offsets = np.arange(self.length)
        ends = self.possible_ends(symbols)
        for candidate_idx, key_idx in iter_key_matches(
            _keys(symbols, ends, length, self._bits), self.keys
        ):
            starts = ends[candidate_idx] - length + 1
            pattern_ids = self.order[key_idx]
            patterns = self.source[self.starts[pattern_ids, None] + offsets]
            is_match = (symbols[starts[:, None] + offsets] == patterns).all(1)
            yield starts[is_match], pattern_ids[is_match]

    def possible_ends(self, symbols: np.ndarray) -> np.ndarray:
        """Return the candidate match end positions that the shift table cannot rule out."""
        length = self.length
        cursors = np.arange(length - 1, len(symbols), LANE_SYMBOLS)
        limits = np.minimum(cursors + LANE_SYMBOLS, len(symbols))
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                _hash_windows(symbols, cursors, min(BLOCK_SYMBOLS, length), self._bits)
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_bounds = cursors < limits
            cursors = cursors[in_bounds]
            limits = limits[in_bounds]
        return np.concatenate(candidates)

    @property
    def _bits(self) -> int:
        return len(self.shifts).bit_length() - 1


def _hash_windows(
    symbols: np.ndarray, ends: np.ndarray, width: int, bits: int
) -> np.ndarray:
    """Compute a ``bits``-bit hash of the ``width`` symbols ending at each position in ``ends``."""
    hashes = np.zeros(len(ends), np.uint64)
    for offset in range(width):
        hashes = (hashes ^ symbols[ends - offset].astype(np.uint64)) * _HASH_MULTIPLIER
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def _keys(symbols: np.ndarray, ends: np.ndarray, length: int, bits: int) -> np.ndarray:
    block_size = min(BLOCK_SYMBOLS, length)
    prefix_hashes = _hash_windows(symbols, ends - block_size, length - block_size, 32)
    return _hash_windows(symbols, ends, block_size, bits) << 32 | prefix_hashes
