"""Parse and validate CSV lines into typed rows, using the header of each line's source file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import ITEM_COL, MONTH_COL, YEAR_COL
from shelfcast.functions.csv_fields import (
    PARSE_DOUBLE,
    IS_INFINITY_MARKER,
    SPLIT_FIELDS,
    NULL_IF_MARKER,
    UNQUOTE,
    build_integer_cast_template,
)
from shelfcast.functions.sql import apply_template, rewrite, sql
from shelfcast.functions.values import FINITE_OR_NULL
from shelfcast.operators.joins import join_lookup
from shelfcast.sources.csv_lines import FILE_KEY, SKIPPED_FILE_PREDICATE
from shelfcast.sources.workspace import materialize

VERDICT = "verdict"
HEADER = "header"
EMPTY = "empty"
ACCEPTED = "accepted"
REJECTED = "rejected"


def validate_lines(
    lines: DataFrame,
    folder: str,
    measures: Sequence[str],
    text_cols: Sequence[str] = (),
) -> DataFrame:
    """Parse a folder's lines into typed keys and measures, with a ``verdict`` for each line.

    The verdict is header, empty, accepted or rejected. Only rejected lines keep their raw text and
    a ``reason``. The result is materialized so that downstream filters do not parse the lines again.

    Args:
        text_cols: Additional required columns, whose values are kept as strings.
    """
    lines = lines.filter(F.col("folder") == folder)
    numeric_cols = [MONTH_COL, YEAR_COL, *measures]
    required = [ITEM_COL, *numeric_cols, *text_cols]
    # Keep the fields in arrays. Separate expressions for dozens of columns generate code that is
    # too large for the JVM to compile, so it would fall back to interpreted execution.
    unquoted_sql = _transform_fields_sql(
        "transform(_positions, place -> get(_fields, place))", UNQUOTE
    )
    numbers_sql = _transform_fields_sql(
        f"slice(_texts, 2, {len(numeric_cols)})", PARSE_DOUBLE
    )
    fields = {name: F.expr(f"_texts[{index}]") for index, name in enumerate(required)}
    fields |= {
        name: F.expr(f"_finite[{index}]") for index, name in enumerate(numeric_cols)
    }
    verdict_sql = f"""CASE WHEN line_no = 1 THEN '{HEADER}' WHEN raw_text = '' THEN '{EMPTY}'
        WHEN reason IS NULL THEN '{ACCEPTED}' ELSE '{REJECTED}' END"""
    rejection_cols = apply_template(
        f"if({VERDICT} = '{REJECTED}', {{0}}, null)", ["raw_text", "reason"]
    )
    return materialize(
        join_lookup(lines, _parse_headers(lines, required), FILE_KEY)
        .withColumn("_fields", sql(SPLIT_FIELDS, "raw_text"))
        .withColumn(
            "_texts", F.expr(_transform_fields_sql(unquoted_sql, NULL_IF_MARKER))
        )
        .withColumn("_numbers", F.expr(numbers_sql))
        .withColumn(
            "_finite", F.expr(_transform_fields_sql("_numbers", FINITE_OR_NULL))
        )
        .withColumn("_bad_measure", _first_invalid_measure())
        .withColumns(fields)
        .transform(rewrite, build_integer_cast_template(1, 12), [MONTH_COL])
        .transform(rewrite, build_integer_cast_template(1, 9999), [YEAR_COL])
        .withColumn("reason", _rejection_reason(measures))
        .withColumn(VERDICT, F.expr(verdict_sql))
        .select("line_id", *FILE_KEY, "line_no", VERDICT, *required, *rejection_cols)
    )


def accepted_rows(validated_df: DataFrame) -> DataFrame:
    """Return the ``line_id`` and typed values of the accepted lines."""
    accepted_df = validated_df.filter(F.col(VERDICT) == ACCEPTED)
    return accepted_df.drop(*FILE_KEY, "line_no", VERDICT, "raw_text", "reason")


def rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their file, line number, raw text and rejection reason."""
    rejected_df = validated_df.filter(F.col(VERDICT) == REJECTED)
    return rejected_df.select("line_id", *FILE_KEY, "line_no", "raw_text", "reason")


def file_records(validated_df: DataFrame) -> DataFrame:
    """Count the accepted, rejected and empty lines in each file."""
    verdicts = (ACCEPTED, REJECTED, EMPTY)
    counts = [
        F.count_if(F.col(VERDICT) == verdict).alias(f"{verdict}_lines")
        for verdict in verdicts
    ]
    return validated_df.groupBy(FILE_KEY).agg(*counts)


def _parse_headers(lines: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return the field count and required column positions for each file with a valid header."""
    names = F.expr(
        f"transform({SPLIT_FIELDS.format('header')}, name -> {UNQUOTE.format('name')})"
    )
    positions = F.expr(
        "transform(required, name -> int(array_position(names, name)) - 1)"
    )
    return (
        lines.filter(F.col("line_no") == 1)
        .groupBy(FILE_KEY)
        .agg(F.min_by("raw_text", "line_id").alias("header"))
        .withColumns({"names": names, "required": F.lit(list(required))})
        .select(
            *FILE_KEY, F.size("names").alias("_width"), positions.alias("_positions")
        )
        .filter(F.array_min("_positions") >= 0)
    )


def _transform_fields_sql(array_sql: str, template: str) -> str:
    return f"transform({array_sql}, field -> {template.format('field')})"


def _first_invalid_measure() -> Column:
    """Return the 1-based index of the first measure that is not a number or known marker, or 0."""
    is_invalid = (
        f"number IS NULL AND NOT {IS_INFINITY_MARKER.format('_texts[place + 3]')}"
    )
    measures_sql = "slice(_numbers, 3, size(_numbers))"
    return F.expr(
        f"array_position(transform({measures_sql}, (number, place) -> {is_invalid}), true)"
    )


def _rejection_reason(measures: Sequence[str]) -> Column:
    """Return the reason for the first failed check, or null if the line is valid."""
    checks = {
        "not a CSV file": F.expr(SKIPPED_FILE_PREDICATE),
        "no usable header": F.expr("_positions IS NULL"),
        "broken quoting": F.expr("_fields IS NULL"),
        "wrong number of fields": F.expr("size(_fields) != _width"),
        **{f"unusable {key}": F.isnull(key) for key in (ITEM_COL, YEAR_COL, MONTH_COL)},
    }
    measure_reasons = F.array(
        F.lit(None), *(F.lit(f"unusable {measure}") for measure in measures)
    )
    line_reasons = (F.when(failed, reason) for reason, failed in checks.items())
    return F.coalesce(
        *line_reasons, F.get(measure_reasons, F.col("_bad_measure").cast("int"))
    )
