"""Reassemble CSV records with multiline quoted fields from lines read in arbitrary splits.

Spark's multiline reader processes each file in a single task. However, parsing a line needs only
one bit of state: whether it starts inside quotes. Evaluating a line from both start states gives
its transition, which preserves the state, toggles it, or resets it to a fixed value. Transitions
compose, so a prefix scan within blocks of lines and another across blocks give every line's start
state. Only lines that toggle or reset are scanned, and only multiline records are regrouped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.csv_fields import HAS_UNCLOSED_QUOTE
from shelfcast.functions.sql import sql
from shelfcast.operators.joins import broadcast_if_small
from shelfcast.sources.workspace import materialize

# Quotes further apart than this are treated as unmatched, so no task collects a whole file.
MAX_RECORD_LINES = 1_000_000
BLOCK_LINES = 100_000


def join_quoted_lines(
    lines_df: DataFrame,
    file_key: Sequence[str],
    max_record_lines: int = MAX_RECORD_LINES,
) -> DataFrame:
    """Merge the lines of each multiline record, keeping the ID and number of its first line.

    The input must be split on line feeds only. A carriage return at the end of a record is dropped;
    all others are kept. A line whose quote is never closed is left as is. An unmatched quote within
    a field, as in ``12" pan``, corrupts only its own record. One that opens a field consumes the
    lines up to the next quote, after which parsing recovers. Validation rejects both as malformed.

    Args:
        file_key: The columns that identify a line's source file.
    """
    spans_df = _find_multiline_spans(lines_df, file_key).filter(
        F.col("last") - F.col("first") < max_record_lines
    )
    span_lines_df = spans_df.select(
        *file_key, "first", F.explode(F.sequence("first", "last")).alias("line_no")
    )
    tagged_df = lines_df.join(
        broadcast_if_small(span_lines_df), [*file_key, "line_no"], "left"
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "raw_text")))[
        "raw_text"
    ]
    multiline_df = (
        tagged_df.filter("first IS NOT NULL")
        .groupBy(*file_key, "first")
        .agg(
            F.min("line_id").alias("line_id"),
            F.array_join(sorted_lines, "\n").alias("raw_text"),
        )
        .withColumnRenamed("first", "line_no")
    )
    records_df = (
        tagged_df.filter("first IS NULL")
        .select(lines_df.columns)
        .unionByName(multiline_df)
    )
    strip_cr_sql = (
        r"if(endswith(raw_text, '\r'), left(raw_text, length(raw_text) - 1), raw_text)"
    )
    return records_df.withColumn("raw_text", F.expr(strip_cr_sql))


def _find_multiline_spans(lines_df: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Return the ``first`` and ``last`` line numbers of each record with a quoted line break."""
    boundaries_df = materialize(_find_quote_boundary_lines(lines_df, file_key))
    preceding_count = F.sum("count").over(
        Window.partitionBy(*file_key).orderBy("block")
    ) - F.col("count")
    blocks_df = (
        boundaries_df.groupBy(*file_key, "block")
        .count()
        .withColumn("earlier", preceding_count)
    )
    rank_in_block = F.row_number().over(
        Window.partitionBy(*file_key, "block").orderBy("line_no")
    )
    return (
        boundaries_df.join(blocks_df, [*file_key, "block"])
        .withColumn("pair", F.shiftright(F.col("earlier") + rank_in_block - 1, 1))
        .groupBy(*file_key, "pair")
        .agg(F.min("line_no").alias("first"), F.max("line_no").alias("last"))
    )


def _find_quote_boundary_lines(
    lines_df: DataFrame, file_key: Sequence[str]
) -> DataFrame:
    """Return the lines whose start and end quote states differ, with their ``block``."""
    block_key = [*file_key, "block"]
    line_states_df = materialize(
        _compose_transitions(
            _compute_quote_transitions(lines_df, file_key), block_key, "line_no"
        )
    )
    block_end_aggs = (
        F.max_by(name, "line_no").alias(name) for name in ("inside", "settles")
    )
    block_states_df = _compose_transitions(
        line_states_df.groupBy(block_key).agg(*block_end_aggs), file_key, "block"
    )
    block_start_state = F.lag("inside", default=0).over(
        Window.partitionBy(*file_key).orderBy("block")
    )
    previous_state = F.lag("inside").over(
        Window.partitionBy(block_key).orderBy("line_no")
    )
    return (
        line_states_df.join(
            block_states_df.select(*block_key, block_start_state.alias("at_start")),
            block_key,
        )
        .withColumn("inside", F.expr("if(settles, inside, inside ^ at_start)"))
        .withColumn("before", F.coalesce(previous_state, "at_start"))
        .filter("inside != before")
        .select(*block_key, "line_no")
    )


def _compute_quote_transitions(
    lines_df: DataFrame, file_key: Sequence[str]
) -> DataFrame:
    """Return the transition of each line that toggles or resets the quote state.

    ``inside`` is 1 if a line that starts outside quotes ends inside them. If ``settles`` is true,
    the end state is independent of the start state (a reset); otherwise the line toggles it.
    """
    opens_quote = sql(HAS_UNCLOSED_QUOTE, "raw_text")
    stays_quoted = sql(HAS_UNCLOSED_QUOTE, "continued")
    transition = F.struct(
        opens_quote.cast("int").alias("inside"),
        (opens_quote == stays_quoted).alias("settles"),
    )
    block_id = F.expr(f"line_no DIV {BLOCK_LINES} AS block")
    return (
        lines_df.filter(F.col("raw_text").contains('"'))
        .withColumn("continued", F.concat(F.lit('"'), "raw_text"))
        .select(*file_key, block_id, "line_no", F.inline(F.array(transition)))
        .filter("inside = 1 OR settles")
    )


def _compose_transitions(
    transitions_df: DataFrame, partition_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Compose transitions cumulatively, using the parity of the toggles since the last reset."""
    running_window = Window.partitionBy(*partition_cols).orderBy(order_col)
    toggles_before_reset = F.when(F.col("settles"), F.col("flips") - F.col("inside"))
    return (
        transitions_df.withColumn("flips", F.sum("inside").over(running_window))
        .withColumn("overruled", F.max(toggles_before_reset).over(running_window))
        .withColumn("inside", (F.col("flips") - F.zeroifnull("overruled")) % 2)
        .withColumn("settles", F.isnotnull("overruled"))
        .select(transitions_df.columns)
    )
