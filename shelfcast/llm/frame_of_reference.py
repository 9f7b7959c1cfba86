"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are split into blocks. Each block stores its minimum and bit-packs the deltas from that
minimum at a width that fits a chosen percentile of them. The high bits of larger deltas are stored
as exceptions and patched in after unpacking. The payload layout is (little-endian):

=========  =====================================================================================
header     ``PFR1``, number of values (u32), bytes per exception (u32)
index      per block, plus an end sentinel: minimum, plane offset, exception offset (3 x u32)
planes     per block, one bit plane of ``BLOCK_SIZE`` bits per bit of width, lowest bit first
positions  per exception, its position within the block (u8)
patches    per exception, the bits above its block's width
=========  =====================================================================================
"""

from __future__ import annotations

import math
import struct

import numpy as np

from shelfcast.llm.ragged import lengths_to_offsets, offsets_to_segment_ids

BLOCK_SIZE = 256
MAGIC = b"PFR1"

_HEADER_FORMAT = "<4sII"
_INDEX_DTYPE = np.dtype([("minimum", "<u4"), ("plane", "<u4"), ("exception", "<u4")])
_PLANE_BYTES = BLOCK_SIZE // 8


def encode(values: np.ndarray, percentile: float) -> bytes:
    """Encode values so that at least ``percentile`` percent of each block needs no exception."""
    padding = np.repeat(values[-1:], -len(values) % BLOCK_SIZE)
    blocks = (
        np.concatenate([values, padding])
        .astype(np.uint32, copy=False)
        .reshape(-1, BLOCK_SIZE)
    )
    minima = blocks.min(axis=1)
    deltas = blocks - minima[:, None]
    rank = max(math.ceil(BLOCK_SIZE * percentile / 100) - 1, 0)
    widths = np.frexp(np.partition(deltas, rank, axis=1)[:, rank])[1]

    planes = np.empty((len(blocks), widths.max(initial=0), _PLANE_BYTES), np.uint8)
    for bit in range(planes.shape[1]):
        planes[:, bit] = np.packbits((deltas & np.uint32(1 << bit)) != 0, axis=1)

    high_bits = deltas >> widths[:, None].astype(np.uint32)
    outliers = np.flatnonzero(high_bits != 0)
    patches = high_bits.ravel()[outliers]
    patch_type = np.min_scalar_type(patches.max(initial=0)).newbyteorder("<")

    index = np.zeros(len(blocks) + 1, _INDEX_DTYPE)
    index["minimum"][:-1] = minima
    index["plane"] = lengths_to_offsets(widths)
    index["exception"] = lengths_to_offsets(
        np.bincount(outliers // BLOCK_SIZE, minlength=len(blocks))
    )
    sections = (
        index,
        planes[_build_plane_mask(widths)],
        (outliers % BLOCK_SIZE).astype(np.uint8),
        patches.astype(patch_type),
    )
    header = struct.pack(_HEADER_FORMAT, MAGIC, len(values), patch_type.itemsize)
    return b"".join([header, *(section.tobytes() for section in sections)])


def decode(payload: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the values in ``[start, stop)``, unpacking only the blocks that contain them."""
    magic, count, patch_bytes = struct.unpack_from(_HEADER_FORMAT, payload)
    if magic != MAGIC:
        raise ValueError("not a frame-of-reference payload")
    start = max(start, 0)
    stop = count if stop is None else min(stop, count)
    if start >= stop:
        return np.empty(0, np.uint32)
    index, all_planes, positions, patches = _split_payload(payload, count, patch_bytes)
    index_entries = index[start // BLOCK_SIZE : math.ceil(stop / BLOCK_SIZE) + 1]

    widths = np.diff(index_entries["plane"])
    planes = np.zeros((len(widths), widths.max(), _PLANE_BYTES), np.uint8)
    planes[_build_plane_mask(widths)] = all_planes[
        index_entries["plane"][0] : index_entries["plane"][-1]
    ]
    blocks = np.zeros((len(widths), BLOCK_SIZE), np.uint32)
    for bit in reversed(range(planes.shape[1])):
        blocks <<= 1
        blocks |= np.unpackbits(planes[:, bit], axis=1)

    exception_slice = slice(
        index_entries["exception"][0], index_entries["exception"][-1]
    )
    block_ids = offsets_to_segment_ids(index_entries["exception"].astype(np.int64))
    blocks[block_ids, positions[exception_slice]] |= (
        patches[exception_slice].astype(np.uint32) << widths[block_ids]
    )
    blocks += index_entries["minimum"][:-1, None]
    return blocks.ravel()[start % BLOCK_SIZE :][: stop - start]


def _build_plane_mask(widths: np.ndarray) -> np.ndarray:
    return np.arange(widths.max(initial=0)) < widths[:, None]


def _split_payload(
    payload: bytes, count: int, patch_bytes: int
) -> tuple[np.ndarray, ...]:
    offset = struct.calcsize(_HEADER_FORMAT)
    index = np.frombuffer(
        payload, _INDEX_DTYPE, math.ceil(count / BLOCK_SIZE) + 1, offset
    )
    offset += index.nbytes
    planes = np.frombuffer(
        payload, np.uint8, int(index["plane"][-1]) * _PLANE_BYTES, offset
    )
    offset += planes.nbytes
    positions = np.frombuffer(payload, np.uint8, int(index["exception"][-1]), offset)
    patches = np.frombuffer(
        payload, f"<u{patch_bytes}", len(positions), offset + positions.nbytes
    )
    return index, planes.reshape(-1, _PLANE_BYTES), positions, patches
