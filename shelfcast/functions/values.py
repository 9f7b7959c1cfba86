"""Arithmetic on measures. A missing value is always null, never NaN or infinite."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.sql import apply_template_as_array, quote, sql

# Templates for ``functions.sql``. Spark sorts NaN above infinity, so one comparison excludes both.
IS_FINITE = "abs({0}) < double('Infinity')"
FINITE_OR_NULL = "if(" + IS_FINITE + ", double({0}), null)"
ZERO_IF_NULL = "coalesce({0}, 0D)"


def is_finite(name: str) -> Column:
    """Check whether the column is finite: false for NaN and infinities, null for null input."""
    return sql(IS_FINITE, name)


def finite_or_null(name: str) -> Column:
    """Cast the column to double, replacing NaN and infinities with null."""
    return sql(FINITE_OR_NULL, name)


def or_zero(name: str) -> Column:
    """Cast the column to double and fill nulls with 0, the final fallback for a missing feature."""
    return sql(ZERO_IF_NULL, name)


def zero_filled_columns(columns: Sequence[str]) -> list[Column]:
    """Cast columns to double, filling nulls with 0. Columns shared by Python UDFs are sent once."""
    return list(map(or_zero, columns))


def zero_filled_array(columns: Sequence[str]) -> Column:
    """Combine the columns into an array of doubles, filling nulls with 0."""
    return apply_template_as_array(ZERO_IF_NULL, columns)


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """Return the row-wise weighted sum of the columns, treating nulls as 0."""
    terms = [
        f"{ZERO_IF_NULL.format(quote(name))} * double('{w!r}')"
        for name, w in weights.items()
    ]
    return F.expr(" + ".join(terms) or "0D")


def row_mean(columns: Sequence[str]) -> Column:
    """Return the row-wise unweighted mean of the columns, or null if no columns are given."""
    return F.expr(
        f"({' + '.join(map(quote, columns))}) / {len(columns)}"
        if columns
        else "double(null)"
    )


def median_if_complete(name: str, length: int) -> Column:
    """Return the median of a sorted array if it has exactly ``length`` values, otherwise null."""
    upper_sql = f"{{0}}[{length // 2}]"
    median_sql = (
        upper_sql if length % 2 else f"{{0}}[{length // 2 - 1}] / 2 + {upper_sql} / 2"
    )
    return sql(f"if(size({{0}}) = {length}, {median_sql}, null)", name)
