"""Column expressions for text spans: locating matches, extracting substrings and replacing them.

A span is a struct with a ``start`` and an exclusive ``end`` in code points. Spark's built-ins do not
return match offsets, copy an array on every append, and scan a string from the start for every
substring. These helpers work in blocks to stay fast on long texts with many spans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_MATCHES_SCHEMA = "array<struct<start: int, end: int, value: string>>"
_MATCHES_PER_BLOCK = 32
_CHUNK_CHARS = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), body)[0]


def find_matches(text: Column, pattern: str, prefilter: Column | None = None) -> Column:
    """Find the leftmost non-overlapping matches of a pattern, which must not match the empty string.

    Each match is a span with its ``value``. Where ``prefilter`` is false, the text is assumed to
    have no matches.
    """
    steps = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), 0).alias("value"),
    )
    matches = let(
        steps.cast("array<struct<gap: string, value: string>>"), _compute_match_spans
    )
    return (
        matches
        if prefilter is None
        else F.when(prefilter, matches).otherwise(F.array().cast(_MATCHES_SCHEMA))
    )


def split_into_chunks(text: Column) -> Column:
    """Split text into fixed-size chunks for fast random access with ``substring_from_chunks``."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)


def substring_from_chunks(text_chunks: Column, start: Column, end: Column) -> Column:
    """Return the substring from ``start`` to ``end`` (exclusive), clamped to the end of the text."""
    first_chunk_index = (start / _CHUNK_CHARS).cast("int")
    covering_chunks = F.slice(
        text_chunks,
        first_chunk_index + 1,
        (end / _CHUNK_CHARS).cast("int") - first_chunk_index + 1,
    )
    return F.substr(
        F.array_join(covering_chunks, ""), start % _CHUNK_CHARS + 1, end - start
    )


def with_reach(spans: Column) -> Column:
    """Add a ``reach`` field for overlap detection to spans sorted by start.

    ``reach`` exceeds ``start`` if and only if an earlier span extends past ``start``. Otherwise it
    is the maximum end of the earlier spans, or 0 for the first span.
    """
    ends = F.concat(F.array(F.lit(0)), F.sort_array(spans["end"]))
    previous_ends = F.slice(ends, 1, F.size(spans))
    return F.zip_with(
        spans, previous_ends, lambda span, end: span.withField("reach", end)
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with its ``replacement``. Spans must be sorted by start.

    Overlapping spans are merged and use the first span's replacement.
    """

    def rebuild_text(text_chunks: Column) -> Column:
        def render_segment(span: Column) -> Column:
            preceding_text = substring_from_chunks(
                text_chunks, span["reach"], span["start"]
            )
            return F.when(
                span["reach"] <= span["start"],
                F.concat(preceding_text, span["replacement"]),
            )

        trailing_text = F.substr(text, F.array_max(spans["end"]) + 1)
        return F.concat(
            F.array_join(F.transform(with_reach(spans), render_segment), ""),
            trailing_text,
        )

    return F.when(
        F.size(spans) > 0, let(split_into_chunks(text), rebuild_text)
    ).otherwise(text)


def _compute_match_spans(steps: Column) -> Column:
    """Convert (gap, match) pairs to spans using blockwise prefix sums of their lengths."""

    def step_length(step: Column) -> Column:
        return F.length(step["gap"]) + F.length(step["value"])

    def compute_block_spans(block: Column, block_offset: Column) -> Column:
        def to_span(step: Column, end: Column) -> Column:
            start = end - F.length(step["value"])
            return F.struct(
                start.alias("start"), end.alias("end"), step["value"].alias("value")
            )

        ends = _prefix_sums(F.transform(block, step_length), block_offset)
        return F.zip_with(block, F.slice(ends, 2, _MATCHES_PER_BLOCK), to_span)

    def compute_all_spans(blocks: Column) -> Column:
        block_lengths = F.transform(
            blocks,
            lambda block: F.aggregate(
                block, F.lit(0), lambda acc, step: acc + step_length(step)
            ),
        )
        block_offsets = F.slice(
            _prefix_sums(block_lengths, F.lit(0)), 1, F.size(blocks)
        )
        return F.flatten(F.zip_with(blocks, block_offsets, compute_block_spans))

    # Exclude the last step, which holds only the gap after the final match.
    num_matches = F.size(steps) - 1
    block_starts = F.sequence(F.lit(0), num_matches, F.lit(_MATCHES_PER_BLOCK))
    blocks = F.transform(
        block_starts,
        lambda start: F.slice(
            steps, start + 1, F.least(num_matches - start, F.lit(_MATCHES_PER_BLOCK))
        ),
    )
    return let(blocks, compute_all_spans)


def _prefix_sums(values: Column, initial: Column) -> Column:
    """Return ``initial``, followed by ``initial`` plus each cumulative sum of ``values``."""
    return F.aggregate(
        values,
        F.array(initial),
        lambda acc, value: F.concat(acc, F.array(F.element_at(acc, -1) + value)),
    )
