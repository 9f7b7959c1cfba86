"""Calendar arithmetic and identifiers.

A *period number* counts months since January of year 0, so arithmetic works across year boundaries.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.columns import ITEM_COL, MONTH_COL, YEAR_COL

PERIOD_NUMBER_SQL = f"({YEAR_COL} * 12L + {MONTH_COL} - 1)"


def period_number() -> Column:
    """Return the period number for the row's year and month."""
    return F.expr(PERIOD_NUMBER_SQL)


def period_to_year_month(period: int) -> tuple[int, int]:
    """Convert a period number to a year and a 1-based month."""
    return period // 12, period % 12 + 1


def period_columns(period: Column) -> dict[str, Column]:
    """Convert a period number to year and month columns, for ``withColumns``."""
    return {
        YEAR_COL: F.floor(period / 12).cast("int"),
        MONTH_COL: (F.pmod(period, 12) + 1).cast("int"),
    }


def shift_period(months: Column | int) -> dict[str, Column]:
    """The row's own year and month, moved on by calendar months, for ``withColumns``."""
    return period_columns(period_number() + months)


def is_on_or_after(period: int) -> Column:
    """Return a filter for rows in or after ``period`` that supports predicate pushdown."""
    year, month = period_to_year_month(period)
    return F.expr(
        f"{YEAR_COL} > {year} OR {YEAR_COL} = {year} AND {MONTH_COL} >= {month}"
    )


def is_on_or_before(period: int) -> Column:
    """Return a filter for rows in or before ``period``."""
    return ~is_on_or_after(period + 1)


def between_periods(start: int, end: int) -> Column:
    """Return a filter for rows with a period between ``start`` and ``end``, inclusive."""
    return is_on_or_after(start) & is_on_or_before(end)


def in_periods(periods: Collection[int]) -> Column:
    """Return a filter for rows in any of ``periods``. Only the min/max range is pushed down."""
    if not periods:
        return F.lit(False)
    in_list = F.expr(f"{PERIOD_NUMBER_SQL} IN ({', '.join(map(str, sorted(periods)))})")
    return between_periods(min(periods), max(periods)) & in_list


def forecast_id() -> Column:
    """Build the forecast id from item, month and year, without zero padding, e.g. A_4_2022."""
    return F.concat_ws("_", ITEM_COL, MONTH_COL, YEAR_COL)


def format_period() -> Column:
    """Format the period for reports, e.g. 4/2022."""
    return F.concat_ws("/", MONTH_COL, YEAR_COL)
