"""Seasonal features that encode a month's position in cycles of several lengths."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.columns import MONTH_COL
from shelfcast.functions.sql import quote

# Cycle length in months for each ``month % length`` column.
CYCLE_LENGTHS = {
    "12month_series": 12,
    "9month_series": 9,
    "6month_series": 6,
    "quarterly_series": 3,
    "2month_series": 2,
}
TRIG_FUNCTIONS = {"sin": math.sin, "cos": math.cos}
SEASONAL_COLS = [
    *CYCLE_LENGTHS,
    *(
        f"{name}_{suffix}"
        for name in (*CYCLE_LENGTHS, MONTH_COL)
        for suffix in TRIG_FUNCTIONS
    ),
]

_MONTHS = range(1, 13)


def build_cyclic_encoding_sql(
    name: str, month_sql: str, positions: Sequence[int], cycle_length: float
) -> dict[str, str]:
    """Build SQL for the sine/cosine encoding of a month; null if ``cycle_length`` is 0.

    ``positions`` gives the cycle position of each of the twelve months. The encodings are
    precomputed, so each row only does an array lookup. They are rounded to 12 decimals so that
    sin(2 * pi) is exactly 0 rather than floating-point noise.
    """
    exprs = {}
    for suffix, trig_fn in TRIG_FUNCTIONS.items():
        angles = [
            2 * math.pi * position / cycle_length
            for position in positions
            if cycle_length
        ]
        values = ", ".join(
            f"{round(trig_fn(angle) * 1e12) / 1e12!r}D" for angle in angles
        )
        exprs[f"{name}_{suffix}"] = (
            f"get(array({values or 'double(null)'}), int({month_sql}) - 1)"
        )
    return exprs


def build_seasonal_features(
    observed_months: Collection[int], month_col: str = MONTH_COL
) -> dict[str, Column]:
    """Build all ``SEASONAL_COLS`` from the month (1-12) in ``month_col``, for ``withColumns``.

    Each sine/cosine encoding uses the maximum position in ``observed_months`` as its cycle length.
    """
    return {
        name: F.expr(expr)
        for name, expr in _build_seasonal_sql(observed_months, quote(month_col)).items()
    }


def compute_seasonal_medians(
    observed_months: Collection[int], months_col: str
) -> dict[str, Column]:
    """Compute the median of each seasonal feature over an array of months; null if it is empty."""
    median_sql = (
        "(get(s, shiftright(size(s) - 1, 1)) + get(s, shiftright(size(s), 1))) / 2D"
    )

    def median(expr: str) -> Column:
        sorted_sql = f"sort_array(transform({quote(months_col)}, m -> double({expr})))"
        return F.expr(f"transform(array({sorted_sql}), s -> {median_sql})[0]")

    return {
        name: median(expr)
        for name, expr in _build_seasonal_sql(observed_months, "m").items()
    }


def _build_seasonal_sql(
    observed_months: Collection[int], month_sql: str
) -> dict[str, str]:
    exprs = {name: f"{month_sql} % {length}" for name, length in CYCLE_LENGTHS.items()}
    for name, length in CYCLE_LENGTHS.items():
        max_position = max((month % length for month in observed_months), default=0)
        exprs |= build_cyclic_encoding_sql(
            name, month_sql, [month % length for month in _MONTHS], max_position
        )
    return exprs | build_cyclic_encoding_sql(
        MONTH_COL, month_sql, _MONTHS, max(observed_months, default=0)
    )
