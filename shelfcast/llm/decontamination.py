"""Benchmark decontamination: find corpus passages that share n-grams with benchmark items.

The n-gram index of each block of items is built once and broadcast as integer arrays. Each task
tokenizes its documents once and matches them against all blocks, so no text is shuffled. Additional
passes are needed only when the benchmark's indexes would not fit in a worker's memory.
"""

from __future__ import annotations

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.ragged import (
    iter_key_matches,
    group_by_segment,
    concat_ranges,
    make_struct_array,
)
from shelfcast.llm.texts import (
    DOC_ID_COL,
    TEXT_COL,
    Words,
    alphanumerics,
    lookup_vocabulary_ids,
    apply_text_udf,
    text_or_empty,
)
from shelfcast.llm.wu_manber import PatternSet
from shelfcast.operators.joins import broadcast_if_small
from shelfcast.sources.workspace import materialize, release

ITEM_ID_COL = "item_id"
OVERLAP_COL = "overlap"

_OVERLAP_SCHEMA = "n_words bigint, hit_words array<int>, item_ids array<string>"
_ITEM_OVERHEAD_BYTES = 32


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = 4 << 20,
    blocks_per_pass: int = 16,
) -> DataFrame:
    """Add an ``overlap`` struct of benchmark matches, replacing any existing column of that name.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Every
    n-gram of ``window`` words in an item is searched for; shorter items must match in full. The
    struct contains ``n_words``, ``hit_words`` (sorted zero-based positions of all matched words)
    and ``item_ids`` (distinct ids of the matched items, sorted as strings).

    In both tables, null text is treated as empty and long text is never truncated. An item with a
    null id contributes to ``hit_words`` but not to ``item_ids``. Duplicate documents get identical
    results, and an empty benchmark matches nothing.

    Args:
        benchmark: DataFrame with ``item_id`` and ``text`` columns.
        block_bytes: Mean size of a block of items. Its index is about 7 times as large.
        blocks_per_pass: Maximum number of block indexes a worker holds in memory at once.
    """
    items = benchmark.select(
        F.col(ITEM_ID_COL).cast("string"), text_or_empty().alias(TEXT_COL)
    )
    items = materialize(items.distinct())
    total_bytes = (
        items.agg(F.sum(F.octet_length(TEXT_COL) + _ITEM_OVERHEAD_BYTES)).first()[0]
        or 1
    )
    num_blocks = math.ceil(total_bytes / block_bytes)

    def broadcast_index(block: int) -> Broadcast:
        block_items = items.filter(
            F.pmod(F.xxhash64(ITEM_ID_COL, TEXT_COL), num_blocks) == block
        )
        return docs.sparkSession.sparkContext.broadcast(
            _NgramIndex(block_items.toArrow(), window)
        )

    def build_overlap_column(first_block: int) -> Column:
        broadcasts = [
            broadcast_index(block)
            for block in range(num_blocks)[first_block : first_block + blocks_per_pass]
        ]
        return apply_text_udf(
            lambda: partial(_find_overlaps, [b.value for b in broadcasts]),
            _OVERLAP_SCHEMA,
        )

    overlap_df = docs.withColumn(OVERLAP_COL, build_overlap_column(0))
    extra_pass_starts = range(0, num_blocks, blocks_per_pass)[1:]
    extra_hits = [
        materialize(_extract_hits(docs, build_overlap_column(start)))
        for start in extra_pass_starts
    ]
    release(items)
    return (
        _merge_hits(overlap_df, reduce(DataFrame.union, extra_hits))
        if extra_hits
        else overlap_df
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop rows that contain any benchmark n-gram, preserving all input columns."""
    wrapped = docs.select(DOC_ID_COL, TEXT_COL, F.struct("*").alias("row"))
    overlap_df = find_benchmark_overlap(wrapped, benchmark, window)
    return overlap_df.filter(F.size(f"{OVERLAP_COL}.hit_words") == 0).select("row.*")


def _row_key() -> Column:
    return F.struct(DOC_ID_COL, F.xxhash64(TEXT_COL).alias("text_hash"))


def _extract_hits(docs: DataFrame, overlap: Column) -> DataFrame:
    # Filter rows by exploding; a predicate on the UDF result would make Spark evaluate it twice.
    nonempty_overlap = F.filter(
        F.array(overlap), lambda result: F.size(result["hit_words"]) > 0
    )
    return docs.select(_row_key().alias("key"), F.inline(nonempty_overlap))


def _merge_hits(overlap_df: DataFrame, hits: DataFrame) -> DataFrame:
    array_fields = "hit_words", "item_ids"
    agg_exprs = [F.flatten(F.collect_set(name)).alias(name) for name in array_fields]
    hits_by_key = broadcast_if_small(hits.groupBy("key").agg(*agg_exprs))
    keyed = overlap_df.select(_row_key().alias("key"), F.struct("*").alias("row"))
    row = F.col("row")
    for name in array_fields:
        existing = F.col(f"row.{OVERLAP_COL}.{name}")
        merged = F.coalesce(
            F.array_sort(F.array_union(existing, F.col(name))), existing
        )
        row = row.withField(f"{OVERLAP_COL}.{name}", merged)
    return (
        keyed.join(hits_by_key, "key", "left").select(row.alias("row")).select("row.*")
    )


class _NgramIndex:
    """N-gram index for a block of benchmark items, with one pattern set per n-gram length."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = Words.of(items[TEXT_COL].combine_chunks(), alphanumerics)
        self._vocabulary = words.strings.unique()
        self._item_ids = items[ITEM_ID_COL].combine_chunks()
        token_ids = lookup_vocabulary_ids(words.strings, self._vocabulary)
        word_counts = np.diff(words.offsets)
        ngram_lengths = np.minimum(word_counts, window)
        self._sets = []
        for length in np.unique(ngram_lengths[ngram_lengths > 0]).tolist():
            item_indices = np.flatnonzero(ngram_lengths == length)
            ngram_counts = word_counts[item_indices] - length + 1
            starts = concat_ranges(words.offsets[item_indices], ngram_counts)
            ngrams = token_ids[starts[:, None] + np.arange(length)]
            _, first_indices, pattern_ids = np.unique(
                ngrams, axis=0, return_index=True, return_inverse=True
            )
            postings = np.array(
                _distinct_pairs(
                    pattern_ids.ravel(), np.repeat(item_indices, ngram_counts)
                ),
                np.int32,
            )
            self._sets.append(
                (PatternSet.within(token_ids, starts[first_indices], length), *postings)
            )

    def find(
        self, words: Words, encoded: pa.DictionaryArray, hit_mask: np.ndarray
    ) -> pa.Table:
        """Mark matched words in ``hit_mask`` in place and return (document index, item id) pairs."""
        token_ids = lookup_vocabulary_ids(encoded.dictionary, self._vocabulary)[
            encoded.indices.to_numpy()
        ]
        matched_docs = np.empty(0, np.int64)
        matched_items = np.empty(0, np.int64)
        for pattern_set, posting_patterns, posting_items in self._sets:
            for starts, pattern_ids in pattern_set.find(token_ids):
                doc_indices = words.text_of(starts)
                within_doc = (
                    starts + pattern_set.length <= words.offsets[doc_indices + 1]
                )
                hit_mask[starts[within_doc, None] + np.arange(pattern_set.length)] = (
                    True
                )
                doc_indices, pattern_ids = _distinct_pairs(
                    doc_indices[within_doc], pattern_ids[within_doc]
                )
                for match_indices, posting_indices in iter_key_matches(
                    pattern_ids.astype(np.int32), posting_patterns
                ):
                    matched_docs, matched_items = _distinct_pairs(
                        np.append(matched_docs, doc_indices[match_indices]),
                        np.append(matched_items, posting_items[posting_indices]),
                    )
        return pa.table(
            {"holder": matched_docs, ITEM_ID_COL: self._item_ids.take(matched_items)}
        ).drop_null()


def _find_overlaps(blocks: list[_NgramIndex], texts: pa.Array) -> pa.Array:
    words = Words.of(texts, alphanumerics)
    encoded = words.strings.dictionary_encode()
    hit_mask = np.zeros(len(words.strings), bool)
    matches = pa.concat_tables(block.find(words, encoded, hit_mask) for block in blocks)
    distinct = matches.group_by(matches.column_names, use_threads=False).aggregate([])
    matched_docs, item_ids = distinct.sort_by(
        [(c, "ascending") for c in matches.column_names]
    ).columns
    positions = np.flatnonzero(hit_mask)
    doc_indices = words.text_of(positions)
    positions_in_doc = pa.array(positions - words.offsets[doc_indices], pa.int32())
    return make_struct_array(
        n_words=np.diff(words.offsets),
        hit_words=group_by_segment(positions_in_doc, doc_indices, len(texts)),
        item_ids=group_by_segment(
            item_ids.combine_chunks(), matched_docs.to_numpy(), len(texts)
        ),
    )


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct pairs from two parallel arrays of 32-bit integers."""
    return np.divmod(np.unique(first.astype(np.int64) << 32 | second), 1 << 32)
