"""Chi-square divergence between corpus sources, and the most distinctive terms of each source.

A *group* is a (language, source) pair. Its *share* of each term in the language's vocabulary is a
smoothed probability in billionths: ``1 + floor(SCALE * (count + 1) / (total count + vocabulary size))``.
The *chi-square contribution* of share p relative to share q is ``floor((p - q)**2 / q)``, and one
group's divergence from another sums these over the vocabulary. All arithmetic uses exact integers.

The group-by-term matrix is sparse and is never densified. It is split into tiles, each stored as a
k-squared tree. In an all-zero quadrant a group's share is constant, so the contributions follow in
closed form from the other group's histogram of shares. Only quadrants that are nonzero for both
groups are traversed, and their leaves provide corrections to that baseline.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.quadtree import encode, join_leaves_on_column
from shelfcast.llm.ragged import offsets_to_segment_ids
from shelfcast.llm.texts import TEXT_COL, Words, letters, map_text_slices, text_or_empty
from shelfcast.operators.joins import join_lookup
from shelfcast.sources.workspace import materialize

LANG, SOURCE, TERM = "lang", "source", "term"
GROUP = [LANG, SOURCE]
SCALE = 1_000_000_000

# A tile spans a band of BAND_GROUPS groups and a stripe of about STRIPE_TERMS terms. Terms are
# hash-partitioned into stripes, so the tree height allows for far more columns than that.
BAND_GROUPS = 32
STRIPE_TERMS = 1024
TREE_HEIGHT = 16
# Number of count rows a task buffers before emitting a partial aggregate.
BUFFERED_COUNTS = 1 << 20


@dataclass(frozen=True)
class DivergenceTermMatrix:
    """Sparse matrix of vocabulary term counts by language and source.

    Attributes:
        cells: One row per group and observed term, with its ``count``, its ``share``, the
            language's ``overall_share``, and the group's columns.
        groups: One row per group, with its ``row`` index among the language's ``sources``, the
            ``vocabulary`` size, and the ``zero_share`` assigned to unseen terms.
    """

    cells: DataFrame
    groups: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, min_documents: int = 3) -> DivergenceTermMatrix:
        """Count the terms that appear in at least ``min_documents`` documents of their language.

        Terms are runs of ASCII letters and non-ASCII characters, with A-Z lower-cased. A null
        ``text``, ``lang`` or ``source`` is treated as an empty string. Text is never truncated,
        and duplicate rows count as separate documents. A group with no terms still gets a row,
        and empty input produces no groups. Other columns are ignored.
        """
        counts = materialize(_count_vocabulary_terms(docs, min_documents))
        groups = materialize(_compute_group_stats(docs, counts))
        shares = {
            "share": _smoothed_share("count", "total"),
            "overall_share": _smoothed_share("overall_count", "overall_total"),
        }
        return cls(join_lookup(counts, groups, GROUP).withColumns(shares), groups)

    def divergences(self) -> DataFrame:
        """Return each group's divergence (``value``) from every ``other`` source in its language.

        ``rank`` 1 is the most divergent source, with ties broken by name. All values are 0 if the
        vocabulary is empty.
        """
        contributions = self._priced_as_disjoint().unionByName(
            self._shared_term_corrections()
        )
        source_names = self.groups.select(LANG, "row", SOURCE)
        return _rank_within_group(
            contributions.groupBy(LANG, "row", "other_row")
            .agg(F.sum("value").alias("value"))
            .join(source_names, [LANG, "row"])
            .join(source_names.toDF(LANG, "other_row", "other"), [LANG, "other_row"]),
            "other",
        )

    def distinctive_terms(self, top: int = 200) -> DataFrame:
        """Return each group's ``top`` observed terms that are overrepresented versus its language.

        ``rank`` 1 has the largest chi-square contribution (``value``), with ties broken by term.
        """
        overrepresented = self.cells.filter("share > overall_share")
        scored = overrepresented.withColumn(
            "value", _chi_square_term(F.col("share"), F.col("overall_share"))
        )
        return _rank_within_group(scored, TERM).filter(F.col("rank") <= top)

    def _priced_as_disjoint(self) -> DataFrame:
        """Compute baseline divergence contributions, assuming no two groups have a term in common.

        A group's shares sum to about ``SCALE``, so it has fewer than 45,000 distinct values.
        """
        share_histograms = (
            self.cells.groupBy(LANG, "row", "share")
            .agg(F.count("*").alias("terms"))
            .groupBy(LANG, "row")
            .agg(F.collect_list(F.struct("share", "terms")).alias("spectrum"))
        )
        bands = F.explode(F.sequence(F.lit(0), _band_index(F.col("sources") - 1)))
        groups_by_band = self.groups.groupBy(
            LANG, _band_index(F.col("row")).alias("band")
        ).agg(F.collect_list(F.struct("row", "zero_share")).alias("others"))

        def build_pair_contributions(other: Column) -> Column:
            zero_share = F.col("zero_share")
            other_zero_share = other.zero_share
            forward_base = _chi_square_term(zero_share, other_zero_share)
            reverse_base = _chi_square_term(other_zero_share, zero_share)
            forward_delta = _sum_over_terms(
                lambda share: _chi_square_term(share, other_zero_share) - forward_base
            )
            reverse_delta = _sum_over_terms(
                lambda share: _chi_square_term(other_zero_share, share) - reverse_base
            )
            return F.array(
                _contribution_struct(
                    F.col("row"),
                    other.row,
                    F.col("vocabulary") * forward_base + forward_delta,
                ),
                _contribution_struct(other.row, F.col("row"), reverse_delta),
            )

        return (
            self.groups.join(share_histograms, [LANG, "row"], "left")
            .withColumn("band", bands)
            .join(groups_by_band, [LANG, "band"])
            .select(
                LANG,
                F.inline(F.flatten(F.transform("others", build_pair_contributions))),
            )
            .filter("row != other_row")
        )

    def _shared_term_corrections(self) -> DataFrame:
        """Compute corrections to ``_priced_as_disjoint`` for terms that occur in both groups."""
        stripe = F.pmod(F.xxhash64(TERM), F.ceil(F.col("vocabulary") / STRIPE_TERMS))
        # Sort frequent terms and large groups first to cluster the zeros into large quadrants.
        by_frequency = Window.partitionBy(LANG, "stripe").orderBy(
            F.desc("overall_count"), TERM
        )
        column = (F.dense_rank().over(by_frequency) - 1).alias("column")
        tiles = materialize(
            self.cells.withColumns(
                {"stripe": stripe, "band": _band_index(F.col("row"))}
            )
            .select(LANG, "stripe", "band", "row", column, "share", "zero_share")
            .groupBy(LANG, "stripe", "band")
            .applyInArrow(
                _build_tile,
                "lang string, stripe long, band int, tree binary, leaves binary",
            )
        )
        other_tiles = tiles.toDF(
            LANG, "stripe", "other_band", "other_tree", "other_leaves"
        )
        return (
            tiles.withColumn("other_band", F.explode(F.sequence(F.lit(0), "band")))
            .join(other_tiles.hint("merge"), [LANG, "stripe", "other_band"])
            .mapInArrow(
                _compute_corrections,
                "lang string, row bigint, other_row bigint, value bigint",
            )
        )


def _count_vocabulary_terms(docs: DataFrame, min_documents: int) -> DataFrame:
    """Return nonzero vocabulary term counts, using map-side aggregation and a single shuffle."""
    texts = docs.select(
        *(text_or_empty(name).alias(name) for name in (*GROUP, TEXT_COL))
    )
    schema = "lang string, source string, term string, count bigint, documents bigint"
    term_window = Window.partitionBy(LANG, TERM)
    term_stats = {
        "overall_count": F.sum("count").over(term_window),
        "documents": F.sum("documents").over(term_window),
        "leads_term": F.col(SOURCE) == F.min(SOURCE).over(term_window),
    }
    return (
        map_text_slices(texts, _aggregate_partial_counts, schema)
        .repartition(LANG, TERM)
        .groupBy(*GROUP, TERM)
        .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
        .withColumns(term_stats)
        .filter(F.col("documents") >= min_documents)
        .drop("documents")
    )


def _aggregate_partial_counts(
    slices: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def sum_counts(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        grouped = pa.Table.from_batches(batches).group_by(
            [*GROUP, TERM], use_threads=False
        )
        sums = grouped.aggregate([("count", "sum"), ("documents", "sum")])
        return sums.rename_columns(batches[0].schema.names).to_batches(1 << 16)

    buffer: list[pa.RecordBatch] = []
    for batch in slices:
        buffer.append(_count_terms_per_document(batch))
        if sum(map(len, buffer)) >= BUFFERED_COUNTS:
            yield from sum_counts(buffer)
            buffer = []
    if buffer:
        yield from sum_counts(buffer)


def _count_terms_per_document(rows: pa.RecordBatch) -> pa.RecordBatch:
    words = Words.of(rows[TEXT_COL], letters)
    terms = words.strings.dictionary_encode()
    num_terms = max(len(terms.dictionary), 1)
    doc_term_keys = (
        offsets_to_segment_ids(words.offsets) * num_terms + terms.indices.to_numpy()
    )
    doc_term_keys, counts = np.unique(doc_term_keys, return_counts=True)
    group_columns = {
        name: rows[name].take(doc_term_keys // num_terms) for name in GROUP
    }
    term_columns = {
        TERM: terms.dictionary.take(doc_term_keys % num_terms),
        "count": counts,
    }
    return pa.record_batch(
        {**group_columns, **term_columns, "documents": np.ones_like(counts)}
    )


def _compute_group_stats(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Build ``DivergenceTermMatrix.groups``. Each window partition has just one row per source."""
    group_columns = [text_or_empty(name).alias(name) for name in GROUP]
    zero_counts = docs.select(
        *group_columns, F.lit(0).alias("count"), F.lit(False).alias("leads_term")
    )
    lang_window = Window.partitionBy(LANG)
    lang_stats = {
        "row": F.row_number().over(lang_window.orderBy(F.desc("total"), SOURCE)) - 1,
        "sources": F.count("*").over(lang_window),
        "vocabulary": F.sum("vocabulary").over(lang_window),
        "overall_total": F.sum("total").over(lang_window),
    }
    return (
        zero_counts.unionByName(counts.select(zero_counts.columns))
        .groupBy(GROUP)
        .agg(
            F.sum("count").alias("total"), F.count_if("leads_term").alias("vocabulary")
        )
        .withColumns(lang_stats)
        .withColumn("zero_share", _smoothed_share("0", "total"))
    )


def _build_tile(key: tuple[pa.Scalar, ...], cells: pa.Table) -> pa.Table:
    """Encode a tile as a k-squared tree plus each leaf's ``row``, ``share`` and ``zero_share``."""
    rows = cells["row"].to_numpy() % BAND_GROUPS
    columns = cells["column"].to_numpy()
    tree, order = encode(rows, columns, TREE_HEIGHT)
    leaves = np.array(
        [cells[name].to_numpy()[order] for name in ("row", "share", "zero_share")]
    )
    key_columns = {
        name: pa.array([value]) for name, value in zip((LANG, "stripe", "band"), key)
    }
    return pa.table(
        {**key_columns, "tree": [tree], "leaves": [leaves.astype(np.int32).tobytes()]}
    )


def _compute_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for pair in (pair for batch in batches for pair in batch.to_pylist()):
        matched_leaves = join_leaves_on_column(
            pair["tree"], pair["other_tree"], TREE_HEIGHT
        )
        left, right = (
            np.frombuffer(pair[name], np.int32)
            .reshape(3, -1)
            .astype(np.int64)
            .take(indices, axis=1)
            for name, indices in zip(("leaves", "other_leaves"), matched_leaves)
        )
        yield _compute_pair_corrections(pair[LANG], left, right)
        if pair["band"] != pair["other_band"]:
            yield _compute_pair_corrections(pair[LANG], right, left)


def _compute_pair_corrections(
    lang: str, own: np.ndarray, other: np.ndarray
) -> pa.RecordBatch:
    """Sum the matched leaves' exact contributions minus their baseline, per pair of groups."""
    (rows, p, p0), (other_rows, q, q0) = own, other
    corrections = (
        (p - q) ** 2 // q
        - (p - q0) ** 2 // q0
        - (p0 - q) ** 2 // q
        + (p0 - q0) ** 2 // q0
    )
    pair_ids = rows % BAND_GROUPS * BAND_GROUPS + other_rows % BAND_GROUPS
    left_rows, right_rows, sums = np.zeros((3, BAND_GROUPS**2), np.int64)
    left_rows[pair_ids], right_rows[pair_ids] = rows, other_rows
    np.add.at(sums, pair_ids, corrections)
    langs = pa.repeat(pa.scalar(lang), len(sums))
    result = pa.record_batch(
        {LANG: langs, "row": left_rows, "other_row": right_rows, "value": sums}
    )
    return result.filter(left_rows != right_rows)


def _smoothed_share(count: str, total: str) -> Column:
    scaled = f"cast({count} + 1 AS DECIMAL(20)) * {SCALE}"
    return F.expr(f"1 + {scaled} DIV greatest({total} + vocabulary, 1)")


def _chi_square_term(share: Column, expected: Column) -> Column:
    return F.call_function("div", (share - expected) * (share - expected), expected)


def _sum_over_terms(score_fn: Callable[[Column], Column]) -> Column:
    """Sum ``score_fn(share)`` over all terms observed in the group."""
    initial = F.lit(0).cast("bigint")
    return F.zeroifnull(
        F.aggregate(
            "spectrum", initial, lambda acc, x: acc + x.terms * score_fn(x.share)
        )
    )


def _contribution_struct(row: Column, other_row: Column, value: Column) -> Column:
    return F.struct(
        row.alias("row"), other_row.alias("other_row"), value.alias("value")
    )


def _band_index(row: Column) -> Column:
    return F.floor(row / BAND_GROUPS).cast("int")


def _rank_within_group(rows: DataFrame, item_column: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(GROUP).orderBy(F.desc("value"), item_column)
    )
    return rows.select(*GROUP, item_column, "value", rank.alias("rank"))
