"""Blocked Bloom filters over 64-bit hashes, with duplicate detection using a pair of filters.

The low bits of a hash select the bits to set within one 64-bit word. The remaining bits select
the shard and the word within it, so each shard can be built by a separate task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np

from shelfcast.llm.ragged import lengths_to_offsets

# Filter bits allocated per hash. With NUM_PROBES bits set, the false positive rate is below 1%.
BITS_PER_HASH = 16
NUM_PROBES = 4


def assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard id for each hash."""
    return _get_word_addresses(hashes) % num_shards


def build_duplicate_filter(
    hash_batches: Iterable[np.ndarray],
    expected_count: int,
    num_shards: int,
    max_words: int,
) -> np.ndarray:
    """Build one shard's duplicate filter from about ``expected_count`` hashes in total.

    Every hash is added to a "seen" filter. Hashes that are already in it, or that repeat within
    their batch, are added to the duplicate filter, which is sized for only those hashes and
    returned as an array of 64-bit words.
    """
    seen_filter = np.zeros(_compute_num_words(expected_count), np.uint64)
    duplicates = [np.empty(0, np.uint64)]
    for batch in hash_batches:
        hashes, counts = np.unique(batch, return_counts=True)
        word_indices = _get_word_addresses(hashes) // num_shards % len(seen_filter)
        masks = _build_bit_masks(hashes)
        duplicates.append(
            hashes[(seen_filter[word_indices] & masks == masks) | (counts > 1)]
        )
        np.bitwise_or.at(seen_filter, word_indices, masks)
    hashes = np.unique(np.concatenate(duplicates))
    duplicate_filter = np.zeros(
        min(_compute_num_words(len(hashes)), max_words), np.uint64
    )
    np.bitwise_or.at(
        duplicate_filter,
        _get_word_addresses(hashes) // num_shards % len(duplicate_filter),
        _build_bit_masks(hashes),
    )
    return duplicate_filter


@dataclass(frozen=True)
class ShardedBloomFilter:
    """A Bloom filter stored as the concatenated words of all shards, plus the shard offsets."""

    words: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, shard_bytes: Mapping[int, bytes], num_shards: int
    ) -> ShardedBloomFilter:
        """Assemble a filter from serialised shards, treating missing shards as empty."""
        shards = [
            np.frombuffer(shard_bytes.get(shard_id, bytes(8)), np.uint64)
            for shard_id in range(num_shards)
        ]
        return cls(
            np.concatenate(shards), lengths_to_offsets([len(shard) for shard in shards])
        )

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False positives are possible; false negatives are not."""
        addresses, shard_ids = np.divmod(
            _get_word_addresses(hashes), len(self.offsets) - 1
        )
        starts = self.offsets[shard_ids]
        masks = _build_bit_masks(hashes)
        return (
            self.words[starts + addresses % (self.offsets[shard_ids + 1] - starts)]
            & masks
            == masks
        )


def _compute_num_words(num_hashes: int) -> int:
    return num_hashes * BITS_PER_HASH // 64 + 1


def _get_word_addresses(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 6 * NUM_PROBES).astype(np.int64)


def _build_bit_masks(hashes: np.ndarray) -> np.ndarray:
    return np.bitwise_or.reduce(
        [np.uint64(1) << (hashes >> 6 * i & 63) for i in range(NUM_PROBES)]
    )
