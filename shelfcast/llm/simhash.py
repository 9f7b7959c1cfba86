"""Near-duplicate detection by Hamming distance between SimHash fingerprints of word shingles."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfcast.functions.sql import quote
from shelfcast.llm.components import NODE_COL, ROOT_COL, connected_components
from shelfcast.llm.hot_groups import SALTS_COL, group_duplicates, join_duplicate_groups
from shelfcast.llm.pigeonhole import FINGERPRINT_COL, find_spanning_edges
from shelfcast.llm.ragged import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from shelfcast.llm.texts import DOC_ID_COL, TEXT_COL, Words, non_spaces, apply_text_udf
from shelfcast.operators.joins import broadcast_if_small
from shelfcast.sources.workspace import materialize, scratch_scope

COMPONENT_ID_COL = "component_id"
HASH_SEED = 42

_BYTE_TO_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(float)


def simhash(shingle_words: int = 4) -> Column:
    """Compute the fingerprint of ``text``: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A shingle's words are joined by single
    spaces, and every occurrence counts. A text shorter than one shingle is treated as one shingle.
    Null texts and texts without words have fingerprint 0. The 64 bits are stored as a signed bigint.
    """
    return apply_text_udf(
        lambda: partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (smallest connected id).

    Fingerprints are connected if they differ in at most ``max_distance`` bits. Other columns are
    ignored. See ``simhash`` for null or short texts and ``group_fingerprints`` for null or
    duplicate ids.
    """
    fingerprints_df = docs.select(
        F.col(DOC_ID_COL).cast("bigint"), simhash(shingle_words).alias(FINGERPRINT_COL)
    )
    return group_fingerprints(materialize(fingerprints_df), max_distance)


def group_fingerprints(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Add ``component_id`` to rows of ``doc_id`` and ``fingerprint``.

    Fingerprints are deduplicated before the search. Rows with a duplicate ``doc_id`` each keep
    their own result. Rows with a null id are never connected and get a null component.
    Empty input gives empty output.
    """
    exact_groups_df = materialize(
        group_duplicates(fingerprints_df.dropna(), DOC_ID_COL, FINGERPRINT_COL)
    )
    roots_df = connected_components(find_spanning_edges(exact_groups_df, max_distance))
    components_df = exact_groups_df.join(roots_df, NODE_COL, "left").select(
        FINGERPRINT_COL, SALTS_COL, F.coalesce(ROOT_COL, NODE_COL).alias(ROOT_COL)
    )
    return join_duplicate_groups(
        fingerprints_df, components_df, DOC_ID_COL, FINGERPRINT_COL
    ).select(
        DOC_ID_COL,
        FINGERPRINT_COL,
        F.when(F.col(DOC_ID_COL).isNotNull(), F.col(ROOT_COL)).alias(COMPONENT_ID_COL),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id are
    all kept. Long texts are never truncated.
    """
    with scratch_scope() as materialize_result:
        groups_df = group_near_duplicates(docs, shingle_words, max_distance).dropna()
        id_flags_df = groups_df.groupBy(DOC_ID_COL).agg(
            F.bool_or(F.col(DOC_ID_COL) == F.col(COMPONENT_ID_COL)).alias("first"),
            (F.count("*") > 1).alias("repeated"),
        )
        affected_ids_df = materialize_result(
            id_flags_df.filter("repeated OR NOT first")
        )
    deduplicated_df = docs.join(
        broadcast_if_small(affected_ids_df.select(DOC_ID_COL)), DOC_ID_COL, "left_anti"
    )
    tied_ids_df = affected_ids_df.filter("first").select(DOC_ID_COL)
    if not tied_ids_df.isEmpty():
        tied_rows_df = docs.join(
            broadcast_if_small(tied_ids_df), DOC_ID_COL, "left_semi"
        )
        row_struct = F.struct("*")
        min_row = F.min_by(
            row_struct, F.struct(TEXT_COL, row_struct.cast("string"))
        ).alias("row")
        deduplicated_df = deduplicated_df.unionByName(
            tied_rows_df.groupBy(DOC_ID_COL).agg(min_row).select("row.*")
        )
    return deduplicated_df.select(*map(quote, docs.columns))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.of(texts, non_spaces)
    all_words = pa.ListArray.from_arrays([0, len(words.strings)], words.strings)
    joined_bytes = pc.binary_join(all_words, " ").cast(pa.binary())[0].as_py()
    word_starts = lengths_to_offsets(words.ends - words.starts + 1)

    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(
        word_counts - shingle_words + 1, np.minimum(word_counts, 1)
    )
    text_indices = offsets_to_segment_ids(lengths_to_offsets(shingle_counts))
    shingle_starts = concat_ranges(words.offsets[:-1], shingle_counts)
    shingle_ends = np.minimum(
        shingle_starts + shingle_words, words.offsets[text_indices + 1]
    )
    byte_ranges = zip(
        memoryview(word_starts[shingle_starts]),
        memoryview(word_starts[shingle_ends] - 1),
    )
    digests = (
        xxh64_intdigest(joined_bytes[start:end], HASH_SEED)
        for start, end in byte_ranges
    )
    hashes = np.fromiter(digests, "<u8", len(shingle_starts))

    fingerprints = np.empty((len(texts), 8), np.uint8)
    for byte_index, byte_values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histogram = np.bincount(
            text_indices * 256 + byte_values, minlength=len(texts) * 256
        ).reshape(-1, 256)
        majority_bits = 2 * (histogram @ _BYTE_TO_BITS) > shingle_counts[:, None]
        fingerprints[:, byte_index] = np.packbits(
            majority_bits, axis=1, bitorder="little"
        )[:, 0]
    return pa.array(fingerprints.view("<i8").ravel())
