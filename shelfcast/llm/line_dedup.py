"""Deduplicate boilerplate lines across documents, such as menus, cookie notices and footers.

Most lines are unique, and shuffling them all would move the entire corpus. Instead, their 8-byte
hashes first pass through two Bloom filters: seen-once and seen-twice. Only candidate lines that
match the second filter are shuffled. Candidates are compared as text, so the result is exact.

The seen-once filter is split into task-local shards and grows with the corpus. The seen-twice
filter is broadcast and has a size limit, beyond which its false positive rate increases.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.bloom import (
    ShardedBloomFilter,
    build_duplicate_filter,
    assign_shards,
)
from shelfcast.llm.hot_groups import join_by_key
from shelfcast.llm.ragged import group_by_segment
from shelfcast.llm.texts import (
    DOC_ID_COL,
    TEXT_COL,
    to_flat_bytes,
    from_flat_bytes,
    map_text_slices,
    text_or_empty,
)
from shelfcast.sources.workspace import materialize

N_LINES = "n_lines"
DROPPED_LINES = "dropped_lines"

# Enough for 30 million distinct repeated lines before the false positive rate exceeds 1%.
FILTER_BYTES = 64 << 20
LINES_PER_SHARD = 1 << 20
# Number of hashes a task buffers before flushing. Each flush emits a given hash at most twice.
BUFFERED_HASHES = 1 << 20


def remove_repeated_lines(
    docs: DataFrame,
    min_documents: int = 2,
    min_chars: int = 1,
    keep_first: bool = True,
    filter_bytes: int = FILTER_BYTES,
) -> DataFrame:
    """Remove lines that appear in at least ``min_documents`` documents from ``text``.

    Lines are split on line feeds and compared by a normalized key: the line with ASCII whitespace
    trimmed and A-Z lowercased. Lines with keys shorter than ``min_chars`` code points are always
    kept. ``keep_first`` also keeps each key's first occurrence, by ``doc_id`` and then line number.

    All rows are returned, with ``n_lines`` (the original line count) and ``dropped_lines``
    (zero-based line numbers) added or overwritten. Other columns pass through. A null or empty text
    counts as one empty line. Texts with no dropped lines are unchanged, and texts of any length are
    processed in full, in linear time. Every row counts as a document, but rows with the same ID and
    text get the same result. Null IDs sort first.
    """
    if min_documents < 2:
        raise ValueError("min_documents must be at least 2")
    duplicate_filter = _broadcast_duplicate_filter(docs, min_chars, filter_bytes)
    candidates_df = materialize(
        _find_candidate_lines(docs, duplicate_filter, min_chars)
    )
    duplicate_filter.unpersist()
    keyed_df = docs.select(F.struct("*").alias("doc"), _row_key().alias("row"))
    dropped_df = _confirm_repeated_lines(candidates_df, min_documents, keep_first)
    joined_df = join_by_key(keyed_df, dropped_df, "row", F.spark_partition_id())
    split_df = joined_df.withColumn(
        "lines", F.split(text_or_empty(f"doc.{TEXT_COL}"), "\n")
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), DROPPED_LINES
    )
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda index: F.col("lines")[index]), "\n"
    )
    columns = {name: F.col("doc")[name] for name in docs.columns} | {
        TEXT_COL: F.coalesce(deduped_text, f"doc.{TEXT_COL}"),
        N_LINES: F.size("lines").cast("bigint"),
        DROPPED_LINES: F.coalesce(DROPPED_LINES, F.array()),
    }
    return split_df.select(*(column.alias(name) for name, column in columns.items()))


@dataclass(frozen=True)
class _LineKeys:
    """Normalized line keys that meet the minimum length, with text indices and line numbers."""

    keys: pa.DictionaryArray
    texts: np.ndarray
    numbers: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, min_chars: int) -> _LineKeys:
        lines = pc.split_pattern(pc.ascii_lower(texts), "\n")
        keys = pc.ascii_trim_whitespace(lines.values)
        key_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        text_ids = pc.list_parent_indices(lines).to_numpy()[key_indices]
        line_numbers = key_indices - lines.offsets.to_numpy()[text_ids]
        return cls(keys.take(key_indices).dictionary_encode(), text_ids, line_numbers)

    def hashes(self) -> np.ndarray:
        """Return the hash of each line's key."""
        distinct_keys = self.keys.dictionary.cast(pa.large_binary()).to_pylist()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_keys), np.uint64, len(distinct_keys)
        )
        return hashes[self.keys.indices.to_numpy()]

    def sightings(self) -> np.ndarray:
        """Return a group ID for each line that identifies its (text, key) pair."""
        return self.texts * len(self.keys.dictionary) + self.keys.indices.to_numpy()


def _broadcast_duplicate_filter(
    docs: DataFrame, min_chars: int, filter_bytes: int
) -> Broadcast:
    """Broadcast a Bloom filter containing the hash of every key found in two or more documents."""
    texts_df = docs.select(text_or_empty().alias(TEXT_COL))
    line_count = texts_df.agg(F.sum(F.size(F.split(TEXT_COL, "\n")))).first()[0] or 1
    shards = math.ceil(line_count / LINES_PER_SHARD)
    max_words = max(filter_bytes // 8 // shards, 1)

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[np.ndarray] = []
        for batch in batches:
            lines = _LineKeys.of(batch[TEXT_COL], min_chars)
            buffer.append(
                lines.hashes()[np.unique(lines.sightings(), return_index=True)[1]]
            )
            if sum(map(len, buffer)) >= BUFFERED_HASHES:
                yield _pack_hashes_by_shard(np.concatenate(buffer), shards)
                buffer = []
        if buffer:
            yield _pack_hashes_by_shard(np.concatenate(buffer), shards)

    def build_shard(shard_key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        hash_batches = (
            to_flat_bytes(batch["hashes"])[0].view(np.uint64)
            for batch in table.to_batches(16)
        )
        words = build_duplicate_filter(
            hash_batches, line_count // shards, shards, max_words
        )
        return pa.table({"shard": [shard_key[0].as_py()], "words": [words.tobytes()]})

    hashes_df = map_text_slices(texts_df, hash_lines, "shard bigint, hashes binary")
    shards_df = hashes_df.groupBy("shard").applyInArrow(
        build_shard, "shard bigint, words binary"
    )
    return docs.sparkSession.sparkContext.broadcast(
        ShardedBloomFilter.of(dict(shards_df.collect()), shards)
    )


def _pack_hashes_by_shard(hashes: np.ndarray, shards: int) -> pa.RecordBatch:
    """Pack hashes into one row per shard, capped at the two copies needed to flag a duplicate."""
    distinct_hashes, counts = np.unique(hashes, return_counts=True)
    capped_hashes = np.repeat(distinct_hashes, np.minimum(counts, 2))
    capped_hashes = capped_hashes[
        np.argsort(assign_shards(capped_hashes, shards), kind="stable")
    ]
    shard_ids, starts = np.unique(
        assign_shards(capped_hashes, shards), return_index=True
    )
    packed = from_flat_bytes(
        capped_hashes,
        np.append(starts, len(capped_hashes)) * capped_hashes.itemsize,
        pa.binary(),
    )
    return pa.record_batch({"shard": shard_ids, "hashes": packed})


def _find_candidate_lines(
    docs: DataFrame, duplicate_filter: Broadcast, min_chars: int
) -> DataFrame:
    """Return one row per document and candidate ``key``, with its ascending line ``numbers``."""

    def probe_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = _LineKeys.of(batch[TEXT_COL], min_chars)
            hits = np.flatnonzero(duplicate_filter.value.may_hold(lines.hashes()))
            _, first_indices, group_ids = np.unique(lines.sightings()[hits], True, True)
            order = np.argsort(group_ids, kind="stable")
            first_indices = hits[first_indices]
            line_numbers = pa.array(lines.numbers[hits[order]], pa.int32())
            candidates = batch.drop_columns(TEXT_COL).take(lines.texts[first_indices])
            candidates = candidates.append_column(
                "key", lines.keys.take(first_indices).dictionary_decode()
            )
            yield candidates.append_column(
                "numbers", group_by_segment(line_numbers, group_ids, len(first_indices))
            )

    keyed_df = docs.select(
        DOC_ID_COL, _row_key().alias("row"), text_or_empty().alias(TEXT_COL)
    )
    schema = f"{keyed_df.drop(TEXT_COL).schema.toDDL()}, key string, numbers array<int>"
    return map_text_slices(keyed_df, probe_filter, schema)


def _confirm_repeated_lines(
    candidates_df: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    """Verify the candidates and return the line numbers to drop for each affected ``row``."""
    first_occurrence = F.min(
        F.struct(DOC_ID_COL, "row", F.col("numbers")[0].alias("number"))
    ).alias("first")
    counts_df = candidates_df.groupBy("key").agg(
        F.count("*").alias("documents"), first_occurrence
    )
    repeated_df = counts_df.filter(F.col("documents") >= min_documents)
    lines_df = (
        join_by_key(
            candidates_df,
            repeated_df if keep_first else repeated_df.drop("first"),
            "key",
            "row",
        )
        .filter(F.isnotnull("documents"))
        .withColumn("number", F.explode("numbers"))
    )
    if keep_first:
        lines_df = lines_df.filter("row != first.row OR number != first.number")
    return lines_df.groupBy("row").agg(
        F.sort_array(F.collect_set("number")).alias(DROPPED_LINES)
    )


def _row_key() -> Column:
    """Build a join key from the ID and a text hash, which disambiguates duplicate or null IDs."""
    return F.concat_ws(":", F.xxhash64(text_or_empty()), DOC_ID_COL)
