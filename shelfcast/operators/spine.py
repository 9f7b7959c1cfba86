"""The time spine: a table's distinct periods in chronological order.

Labels, rolling windows and backtests count steps along the spine, so months with no data for
any item are skipped. The spine's size depends on the date range, not the data volume, so it is
collected once and converted to column expressions, which avoids a join wherever it is used.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Collection
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import ITEM_COL, PERIOD_COLS
from shelfcast.functions.periods import (
    PERIOD_NUMBER_SQL,
    is_on_or_after,
    period_number,
    period_to_year_month,
)
from shelfcast.operators.cleaning import valid_rows
from shelfcast.sources.small_tables import collect_bounded

# 10,000 years of months. This enforced limit bounds every table with one row per period.
MAX_PERIODS = 120_000


@dataclass(frozen=True)
class Spine:
    """Period numbers in ascending order, with the number of source rows."""

    periods: tuple[int, ...]
    row_count: int

    @classmethod
    def of(cls, df: DataFrame) -> Spine:
        """Build a spine from the table's valid rows."""
        return cls.of_dated(valid_rows(df))

    @classmethod
    def of_dated(cls, df: DataFrame) -> Spine:
        """Build a spine from a table in which every row has a valid year and month."""
        counts_df = df.groupBy(period_number()).count()
        period_counts = dict(collect_bounded(counts_df, MAX_PERIODS, "periods"))
        return cls(tuple(sorted(period_counts)), sum(period_counts.values()))

    def __len__(self) -> int:
        return len(self.periods)

    @property
    def months(self) -> set[int]:
        """The distinct months of the year in the spine."""
        return {period_to_year_month(period)[1] for period in self.periods}

    @property
    def latest(self) -> int:
        """The last period, or 0 for an empty spine."""
        return self.periods[-1] if self.periods else 0

    def context_start(self, lookback: int, origin: int | None = None) -> int:
        """Return the start of the lookback window for the latest period or an earlier ``origin``."""
        return (
            (self.latest if origin is None else min(origin, self.latest)) - lookback + 1
        )

    def around(self, periods: Collection[int], before: int, after: int) -> list[int]:
        """Expand each given spine period by up to ``before`` steps back and ``after`` steps ahead."""
        indexes = [bisect_left(self.periods, period) for period in periods]
        windows = [
            self.periods[max(index - before, 0) : index + after + 1]
            for index in indexes
        ]
        return sorted(set().union(*windows))

    def calendar(self) -> Spine:
        """Return a gap-filled spine with every month from the first period to the last."""
        months = (
            range(self.periods[0], self.periods[-1] + 1) if self.periods else range(0)
        )
        if len(months) > MAX_PERIODS:
            raise ValueError(f"expected at most {MAX_PERIODS} calendar months")
        return Spine(tuple(months), self.row_count)

    def as_array(self) -> Column:
        """Return the period numbers as an array literal."""
        return F.expr(f"array({', '.join(map(str, self.periods))})").cast(
            "array<bigint>"
        )

    def position(self, months_later: int = 0) -> Column:
        """Count the spine periods before the row's period shifted by ``months_later``.

        For a period on the spine, this is its zero-based index.
        """
        period_sql = f"({PERIOD_NUMBER_SQL} + {months_later})"
        cases = []
        # Within a run of consecutive months, period number and index differ by a constant offset.
        for offset, run in groupby(
            enumerate(self.periods), lambda entry: entry[1] - entry[0]
        ):
            indexes = [index for index, _ in run]
            index = f"greatest({period_sql} - {offset}, {indexes[0]})"
            cases.append(f"WHEN {period_sql} <= {indexes[-1] + offset} THEN {index}")
        return F.expr(f"int(CASE {' '.join(cases)} WHEN true THEN {len(self)} END)")

    def block(self, lookback: int) -> Column:
        """Return the row's block index, splitting the spine into blocks of ``lookback`` periods."""
        return F.floor(self.position() / lookback).cast("int")


def describe_periods(sales: DataFrame, spine: Spine, lookback: int) -> DataFrame:
    """Return one row per period with its index, counts, preceding gap and context flag."""
    counts_df = (
        valid_rows(sales)
        .groupBy(PERIOD_COLS)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(ITEM_COL).alias("item_count"),
        )
        .withColumn("period_ix", spine.position())
    )
    index = F.col("period_ix")
    months_skipped = period_number() - F.get(spine.as_array(), index - 1) - 1
    return counts_df.select(
        *PERIOD_COLS,
        index,
        "row_count",
        "item_count",
        F.coalesce(months_skipped, F.lit(0)).cast("int").alias("months_skipped"),
        (index >= len(spine) - lookback).alias("is_context"),
    )


def latest_period_rows(df: DataFrame) -> DataFrame:
    """Filter to the latest period with a predicate that can be pushed down to the scan."""
    latest_period = df.agg(F.max(period_number())).first()[0]
    return df if latest_period is None else df.filter(is_on_or_after(latest_period))
