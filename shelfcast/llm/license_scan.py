"""Detect license notices using MinHash LSH for retrieval and shingle containment for verification.

Templates are grouped by length. For each group, the text is split into overlapping windows so that
any notice fits entirely within one window. A window containing a template has a known minimum
Jaccard similarity with it, and each group uses enough bands for such a pair to collide with high
probability. Candidate templates are then verified exactly. Windows with too few template shingles
cannot match, so their signatures are not computed. No shuffle is required.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.license_templates import CATEGORIES, TEMPLATES, LicenseTemplate
from shelfcast.llm.ragged import (
    iter_key_matches,
    group_by_segment,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    make_struct_array,
)
from shelfcast.llm.texts import (
    Words,
    lookup_vocabulary_ids,
    apply_text_udf,
    unpunctuated,
)

SHINGLE_WORDS = 3
ROWS_PER_BAND = 2
# Maximum ratio of notice length to template length, to allow for inserted words.
STRETCH_FACTOR = 1.25
# Capped because the template index is serialized and sent to every task.
MAX_TEMPLATE_CHARS = 4 << 20

_HASH_BATCH_SIZE = 1 << 21
_SEED = 42
_NOTICES_SCHEMA = "array<struct<license: string, category: string, start: int, end: int, containment: double>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    containment: float = 0.8,
    recall: float = 0.999,
) -> DataFrame:
    """Add or overwrite the ``notices``, ``licenses`` and ``category`` columns.

    A notice is a passage containing at least a ``containment`` fraction of a template's three-word
    shingles, ignoring case, punctuation and line breaks. It is detected with probability at least
    ``recall``. Each notice has a ``license``, a ``category``, ``start`` and exclusive ``end``
    offsets in code points, and a ``containment`` score. If several templates match the same
    passage, the one with the highest-scoring run (matching minus non-matching shingles) is
    reported. Ties are broken by higher containment, then by template order.
    ``licenses`` lists the distinct licenses found; ``category`` is their most restrictive category.

    Texts with no notices, including null or empty texts, get empty lists and a null category. Each
    text is scanned independently and without truncation, so duplicate rows and empty DataFrames
    need no special handling.
    """
    template_index = TemplateIndex.of(templates, containment, recall)
    scanned_df = docs.withColumn(
        "notices", apply_text_udf(lambda: template_index.scan, _NOTICES_SCHEMA)
    )
    notices = F.col("notices")
    matched_categories = F.array_intersect(F.lit(list(CATEGORIES)), notices["category"])
    return scanned_df.withColumns(
        {
            "licenses": F.array_sort(F.array_distinct(notices["license"])),
            "category": F.try_element_at(matched_categories, F.lit(-1)),
        }
    )


def compute_num_bands(similarity: float, recall: float) -> int:
    """Return the minimum number of LSH bands to reach ``recall`` at this Jaccard similarity."""
    return math.ceil(math.log(1 - recall) / math.log1p(-(similarity**ROWS_PER_BAND)))


class _TemplateMatch(NamedTuple):
    """A verified template match and its word span. The best match sorts first."""

    minus_fit: int
    minus_containment: float
    template: int
    length: int
    first: int

    @property
    def last(self) -> int:
        return self.first + self.length - 1


@dataclass(frozen=True)
class WindowScale:
    """Sliding window parameters and LSH band index for templates of similar length.

    Attributes:
        size: Shingles per window.
        stride: Number of shingles between the starts of consecutive windows.
        least_shared: Minimum number of shingles a window must share with a template to match it.
        multipliers: One hash function per row of each band.
        keys: Sorted band keys of the templates.
        templates: Template ID for each key.
    """

    size: int
    stride: int
    least_shared: int
    multipliers: np.ndarray
    keys: np.ndarray
    templates: np.ndarray

    @classmethod
    def of(
        cls, shingles: dict[int, np.ndarray], containment: float, recall: float
    ) -> WindowScale:
        """Build the index from a mapping of template ID to shingle sequence."""
        max_span = math.ceil(STRETCH_FACTOR * max(map(len, shingles.values())))
        stride = math.ceil(max_span / 2)
        size = max_span + stride - 1
        min_distinct = min(len(np.unique(seq)) for seq in shingles.values())
        min_shared = min(
            n for n in range(1, min_distinct + 1) if n / min_distinct >= containment
        )
        num_bands = compute_num_bands(
            min_shared / (size + min_distinct - min_shared), recall
        )
        rng = np.random.default_rng(_SEED)
        multipliers = (
            rng.integers(1 << 32, size=num_bands * ROWS_PER_BAND, dtype=np.uint32) | 1
        )
        keys = np.concatenate(
            [_compute_band_keys(seq[None], multipliers)[0] for seq in shingles.values()]
        )
        order = np.argsort(keys)
        template_ids = np.repeat(list(shingles), num_bands)
        return cls(
            size, stride, min_shared, multipliers, keys[order], template_ids[order]
        )

    def windows(
        self, offsets: np.ndarray, is_known: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of shingle positions for windows with enough known template shingles.

        A window that extends past the end of its text is padded with the last position.
        """
        known_prefix_sums = lengths_to_offsets(is_known)
        text_ids = np.flatnonzero(
            np.diff(known_prefix_sums[offsets]) >= self.least_shared
        )
        counts = -(-np.diff(offsets)[text_ids] // self.stride)
        window_text_ids = np.repeat(text_ids, counts)
        starts = offsets[window_text_ids] + self.stride * concat_ranges(
            np.zeros_like(counts), counts
        )
        ends = np.minimum(starts + self.size, offsets[window_text_ids + 1])
        candidates = np.flatnonzero(
            known_prefix_sums[ends] - known_prefix_sums[starts] >= self.least_shared
        )
        batch_size = max(_HASH_BATCH_SIZE // (self.size * len(self.multipliers)), 1)
        for batch_start in range(0, len(candidates), batch_size):
            window_ids = candidates[batch_start : batch_start + batch_size, None]
            yield np.minimum(
                starts[window_ids] + np.arange(self.size), ends[window_ids] - 1
            )

    def retrieve(self, windows: np.ndarray) -> set[tuple[int, int]]:
        """Return (window, template) pairs sharing a band key. Each window is a row of shingles."""
        keys = _compute_band_keys(windows, self.multipliers)
        pairs: set[tuple[int, int]] = set()
        for probe_indices, match_indices in iter_key_matches(keys.ravel(), self.keys):
            packed_pairs = np.unique(
                (probe_indices // keys.shape[1]) << 32 | self.templates[match_indices]
            )
            pairs.update(divmod(pair, 1 << 32) for pair in packed_pairs.tolist())
        return pairs


@dataclass(frozen=True)
class TemplateIndex:
    """Search index over license templates. Shingles are encoded exactly from their word IDs."""

    templates: pa.Table
    vocabulary: pa.Array
    shingle_counts: Sequence[Counter[int]]
    all_shingles: np.ndarray
    scales: Sequence[WindowScale]
    containment: float

    @classmethod
    def of(
        cls, templates: Sequence[LicenseTemplate], containment: float, recall: float
    ) -> TemplateIndex:
        """Shingle the templates and index them in power-of-two length buckets."""
        if not (0 < containment <= 1 and 0 < recall < 1):
            raise ValueError("containment and recall must lie between 0 and 1")
        if (
            not 0
            < sum(len(template.text) for template in templates)
            <= MAX_TEMPLATE_CHARS
        ):
            raise ValueError(
                f"templates must hold from 1 to {MAX_TEMPLATE_CHARS} characters"
            )
        table = pa.Table.from_pylist([template._asdict() for template in templates])
        words = Words.of(table["text"].combine_chunks(), unpunctuated)
        if np.diff(words.offsets).min() < SHINGLE_WORDS:
            raise ValueError(f"every template needs at least {SHINGLE_WORDS} words")
        vocabulary = words.strings.unique()
        codes = _encode_shingles(words, vocabulary)
        sequences = [seq[seq != 0] for seq in np.split(codes, words.offsets[1:-1])]
        buckets: dict[int, dict[int, np.ndarray]] = defaultdict(dict)
        for template_id, seq in enumerate(sequences):
            buckets[len(seq).bit_length()][template_id] = seq
        return cls(
            table.drop_columns("text").combine_chunks(),
            vocabulary,
            [Counter(seq.tolist()) for seq in sequences],
            np.unique(codes[codes != 0]),
            [
                WindowScale.of(bucket, containment, recall)
                for bucket in buckets.values()
            ],
            containment,
        )

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the notices in each text, ordered by start offset."""
        words = Words.of(texts, unpunctuated)
        codes = _encode_shingles(words, self.vocabulary)
        matches = sorted(
            self._best_per_passage(words, codes), key=lambda match: match.first
        )
        first_words = np.array([match.first for match in matches], np.int64)
        starts, ends = words.spans(
            first_words, np.array([match.last for match in matches], np.int64)
        )
        templates = self.templates.take(
            pa.array([match.template for match in matches], pa.int64())
        )
        notices = make_struct_array(
            license=templates["license"].combine_chunks(),
            category=templates["category"].combine_chunks(),
            start=starts,
            end=ends,
            containment=np.array(
                [-match.minus_containment for match in matches], float
            ),
        )
        return group_by_segment(notices, words.text_of(first_words), len(texts))

    def _best_per_passage(
        self, words: Words, codes: np.ndarray
    ) -> Iterator[_TemplateMatch]:
        """Yield matches best first, rescoring each with the words of better matches masked out."""
        masked_codes = codes.copy()
        heap = sorted(set(self._matches(words, codes)))
        while heap:
            match = heapq.heappop(heap)
            shingles = masked_codes[
                match.first : match.last - SHINGLE_WORDS + 2
            ].tolist()
            rescored = self._verified(match.template, shingles, match.first)
            if rescored == match:
                masked_codes[match.first : match.last + 1] = 0
                yield match
            elif rescored:
                heapq.heappush(heap, rescored)

    def _matches(self, words: Words, codes: np.ndarray) -> Iterator[_TemplateMatch]:
        is_known = (
            lookup_vocabulary_ids(pa.array(codes), pa.array(self.all_shingles)) > 0
        )
        for scale in self.scales:
            for positions in scale.windows(words.offsets, is_known):
                for window_id, template_id in scale.retrieve(codes[positions]):
                    window = positions[window_id]
                    if match := self._verified(
                        template_id, codes[window].tolist(), int(window[0])
                    ):
                        yield match

    def _verified(
        self, template_id: int, shingles: list[int], offset: int
    ) -> _TemplateMatch | None:
        """Return the template's match in ``shingles``, which start at word ``offset``, or None."""
        template_counts = self.shingle_counts[template_id]
        containment = len(template_counts.keys() & shingles) / len(template_counts)
        if containment < self.containment:
            return None
        shared_counts = template_counts & Counter(shingles)
        size, start = _find_shortest_passage(shingles, shared_counts)
        score = _max_subarray_score(shingles[start : start + size], shared_counts)
        return _TemplateMatch(
            -score, -containment, template_id, size + SHINGLE_WORDS - 1, offset + start
        )


def _encode_shingles(words: Words, vocabulary: pa.Array) -> np.ndarray:
    """Encode the shingle starting at each word, using 0 where too few words remain in the text.

    Out-of-vocabulary words share ID 0. This only merges shingles that appear in no template, so it
    cannot lower a window's similarity with a template.
    """
    word_ids = np.append(
        lookup_vocabulary_ids(words.strings, vocabulary),
        np.zeros(SHINGLE_WORDS, np.int64),
    )
    codes = np.zeros(len(words.strings), np.int64)
    for shift in range(SHINGLE_WORDS):
        codes = codes * (len(vocabulary) + 1) + word_ids[shift : shift + len(codes)]
    ends = words.offsets[offsets_to_segment_ids(words.offsets) + 1]
    return np.where(np.arange(len(codes)) + SHINGLE_WORDS <= ends, codes, 0)


def _compute_band_keys(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature of each row of shingles and return one key per band."""
    hashes = (_splitmix64(shingles.astype(np.uint64)) >> np.uint64(32)).astype(
        np.uint32
    )
    signatures = (hashes[:, :, None] * multipliers).min(axis=1)
    rows = signatures.reshape(len(shingles), ROWS_PER_BAND, -1)
    keys = np.arange(rows.shape[2], dtype=np.uint64)
    for row in range(ROWS_PER_BAND):
        keys = _splitmix64(keys) + rows[:, row]
    return keys


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def _find_shortest_passage(
    shingles: list[int], shared_counts: Counter[int]
) -> tuple[int, int]:
    """Return the length and start of the shortest span of shingles covering ``shared_counts``.

    Notices have phrases in common, so a span from the first to the last shared shingle could
    extend into an adjacent notice.
    """
    needed = shared_counts.copy()
    hits = [pos for pos, shingle in enumerate(shingles) if shingle in shared_counts]
    num_missing = needed.total()
    left = 0
    passages = []
    for pos in hits:
        num_missing -= needed[shingles[pos]] > 0
        needed[shingles[pos]] -= 1
        while needed[shingles[hits[left]]] < 0:
            needed[shingles[hits[left]]] += 1
            left += 1
        if not num_missing:
            passages.append((pos - hits[left] + 1, hits[left]))
    return min(passages)


def _max_subarray_score(shingles: list[int], shared_counts: Counter[int]) -> int:
    """Return the maximum of matching minus non-matching shingles over all contiguous runs."""
    remaining = shared_counts.copy()
    score = 0
    max_score = 0
    for shingle in shingles:
        score = score + 1 if remaining[shingle] > 0 else max(score - 1, 0)
        remaining[shingle] -= 1
        max_score = max(max_score, score)
    return max_score
