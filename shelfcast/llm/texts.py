"""Arrow utilities for text columns: size-bounded slicing, word splitting and offsets."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.ragged import iter_weighted_slices, lengths_to_offsets

DOC_ID_COL = "doc_id"
TEXT_COL = "text"

# Bytes of text a task processes at a time. A single text longer than this is never split.
SLICE_BYTES = 1 << 20
MEMO_BYTES = 32 << 20
BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4_000_000

Result = TypeVar("Result")
TextWorker = Callable[[pa.Array], pa.Array]
Batches = Iterator[pa.RecordBatch]


def text_or_empty(column: str = TEXT_COL) -> Column:
    """Return the column as valid UTF-8, replacing nulls with the empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already sets a limit.

    By default a batch holds 10,000 texts, and both the JVM and the Python worker keep copies of it.
    """
    if spark.conf.get(BATCH_BYTES_OPTION, None) is None:
        spark.conf.set(BATCH_BYTES_OPTION, BATCH_BYTES)


def apply_text_udf(
    worker_factory: Callable[[], TextWorker], schema: str, column: str = TEXT_COL
) -> Column:
    """Apply an Arrow UDF to a text column in size-bounded slices, creating one worker per task."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        worker = None
        for texts in batches:
            worker = worker or worker_factory()
            for row_slice in iter_text_slices(texts):
                yield worker(texts[row_slice])

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return release_memory_after(process_batches(batches))

    limit_batch_bytes(SparkSession.active())
    return F.arrow_udf(apply, schema)(text_or_empty(column))


def map_text_slices(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's size-bounded slices. ``text`` must not be null."""

    def apply(batches: Batches) -> Batches:
        slices = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch[TEXT_COL])
        )
        return release_memory_after(func(slices))

    limit_batch_bytes(rows.sparkSession)
    return rows.mapInArrow(apply, schema)


def release_memory_after(results: Iterator[Result]) -> Iterator[Result]:
    """Yield a task's results, then release unused memory to the operating system.

    Python workers are reused across tasks, and Arrow's default allocator retains freed memory. The
    task therefore uses the system allocator, which is shared with NumPy and can be trimmed.
    """
    original_pool = pa.default_memory_pool()
    original_pool.release_unused()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield from results
    finally:
        pa.set_memory_pool(original_pool)
        for pool in (original_pool, pa.system_memory_pool()):
            pool.release_unused()


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of about ``SLICE_BYTES`` each, without splitting any text."""
    return iter_weighted_slices(pc.binary_length(texts).to_numpy(), SLICE_BYTES)


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary array with no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """Build a string or binary array from a byte buffer and value offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def is_ascii_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are spaces, tabs, line breaks or form feeds."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes in A-Z or a-z."""
    lower = data | 0x20
    return (lower >= ord("a")) & (lower <= ord("z"))


def non_spaces(data: np.ndarray) -> np.ndarray:
    """Return a word mask matching every byte except ASCII whitespace."""
    return ~is_ascii_whitespace(data)


def letters(data: np.ndarray) -> np.ndarray:
    """Return a word mask matching ASCII letters and all non-ASCII bytes."""
    return is_ascii_letter(data) | (data >= 0x80)


def alphanumerics(data: np.ndarray) -> np.ndarray:
    """Return a word mask matching ASCII letters, ASCII digits and all non-ASCII bytes."""
    return (
        is_ascii_letter(data)
        | ((data >= ord("0")) & (data <= ord("9")))
        | (data >= 0x80)
    )


def unpunctuated(data: np.ndarray) -> np.ndarray:
    """Return the ``alphanumerics`` mask, excluding typographic punctuation, symbols and emoji."""
    in_word = alphanumerics(data)
    # UTF-8 lead byte and sequence length for U+0080-00BF, U+2000-2FFF and U+10000-3FFFF.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3), (0xF0, 4)):
        in_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = False
    return in_word


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, with ASCII letters lowercased.

    Attributes:
        strings: All words, flattened in text order.
        offsets: Index in ``strings`` of each text's first word.
        starts: Start byte offset of each word in ``data``.
        ends: Exclusive end byte offset of each word in ``data``.
        data: Concatenated bytes of all texts.
        text_starts: Start byte offset of each text in ``data``.
    """

    strings: pa.Array
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, is_word_byte: Callable[[np.ndarray], np.ndarray]
    ) -> Words:
        """Split texts into maximal runs of bytes that satisfy ``is_word_byte``."""
        data, text_starts = to_flat_bytes(pc.ascii_lower(texts))
        in_word = is_word_byte(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_starts] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        strings = from_flat_bytes(
            data[in_word], lengths_to_offsets(ends - starts), pa.string()
        )
        return cls(
            strings,
            np.searchsorted(starts, text_starts),
            starts,
            ends,
            data,
            text_starts,
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word range's start and exclusive end, in code points within its text."""
        continuation_bytes = np.flatnonzero((self.data & 0xC0) == 0x80)

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return (
                byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
            ).astype(np.int32)

        base = to_char_offsets(self.text_starts[self.text_of(first)])
        return (
            to_char_offsets(self.starts[first]) - base,
            to_char_offsets(self.ends[last]) - base,
        )


def lookup_vocabulary_ids(strings: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each string's 1-based vocabulary index, or 0 if it is out of vocabulary."""
    return pc.index_in(strings, value_set=vocabulary).fill_null(-1).to_numpy() + 1


class StringMemoizer:
    """Memoizes an expensive function per distinct string, caching up to ``MEMO_BYTES``."""

    def __init__(self, compute: TextWorker) -> None:
        self._compute = compute
        self._keys = pa.array([], pa.string())
        self._values = compute(self._keys)

    def __call__(self, strings: pa.Array) -> pa.Array:
        if self._keys.nbytes + self._values.nbytes > MEMO_BYTES:
            self._keys, self._values = self._keys[:0], self._values[:0]
        encoded = strings.dictionary_encode()
        n_cached = len(self._keys)
        # Look up the cached keys in the smaller batch dictionary to keep the hash table small.
        dictionary_ids = lookup_vocabulary_ids(self._keys, encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dictionary_ids[dictionary_ids > 0] - 1] = np.flatnonzero(
            dictionary_ids
        )
        new_keys = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = n_cached + np.arange(len(new_keys))
        self._keys = pa.concat_arrays([self._keys, new_keys])
        self._values = pa.concat_arrays([self._values, self._compute(new_keys)])
        return self._values.take(cache_indices).take(encoded.indices)
