"""Validate and deduplicate raw tables, and prune them to the columns needed for forecasting."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import ITEM_COL, KEY_COLS, MONTH_COL, YEAR_COL
from shelfcast.functions.sql import apply_template
from shelfcast.functions.values import FINITE_OR_NULL
from shelfcast.sources.small_tables import collect_bounded

log = logging.getLogger(__name__)

REPORT_ID = "report_id"

# Dictionary rows from this position on describe category columns.
FIRST_CATEGORY_POSITION = 36
MAX_DICTIONARY_ROWS = 100_000


def has_valid_key() -> Column:
    """Return a predicate for rows with a non-null item and year and a month from 1 to 12."""
    return F.expr(
        f"{ITEM_COL} IS NOT NULL AND {YEAR_COL} IS NOT NULL AND {MONTH_COL} BETWEEN 1 AND 12"
    )


def invalid_key_reason() -> Column:
    """Return the reason a row's key is invalid, or null if it is valid."""
    null_checks = " ".join(
        f"WHEN {name} IS NULL THEN 'missing {name}'" for name in KEY_COLS
    )
    return F.expr(
        f"CASE {null_checks} WHEN {MONTH_COL} NOT BETWEEN 1 AND 12 THEN 'impossible month' END"
    )


def valid_rows(df: DataFrame) -> DataFrame:
    """Return the rows with a valid key."""
    return df.filter(has_valid_key())


def invalid_rows(df: DataFrame) -> DataFrame:
    """Return the rows rejected by ``valid_rows``, with a ``reason`` column."""
    return df.withColumn("reason", invalid_key_reason()).filter(
        F.col("reason").isNotNull()
    )


def deduplicate_reports(feed_df: DataFrame) -> DataFrame:
    """Return the feed's valid reports, deduplicated by report ID."""
    return valid_rows(feed_df).dropDuplicates([REPORT_ID])


@dataclass(frozen=True)
class DataDictionary:
    """The column names listed in a data dictionary, and the subset that are category columns."""

    documented: frozenset[str] = frozenset()
    categories: frozenset[str] = frozenset()

    @classmethod
    def from_table(cls, dictionary_df: DataFrame) -> DataDictionary:
        """Read a table with the columns ``column_name`` and ``row_position``."""
        entries_df = dictionary_df.select("row_position", "column_name")
        return cls._of(
            collect_bounded(entries_df, MAX_DICTIONARY_ROWS, "dictionary rows")
        )

    @classmethod
    def from_csv(cls, spark: SparkSession, path: str) -> DataDictionary:
        """Read one CSV file with a ``Column Name`` field, taking row positions from file order."""
        # A file with multi-line records is never split, so its rows stay in order.
        names_df = spark.read.csv(path, header=True, multiLine=True, escape='"').select(
            "Column Name"
        )
        rows = collect_bounded(names_df, MAX_DICTIONARY_ROWS, "dictionary rows")
        return cls._of([(position, name) for position, [name] in enumerate(rows)])

    @classmethod
    def _of(cls, entries: Sequence[tuple[int, str]]) -> DataDictionary:
        return cls(
            frozenset(name for _, name in entries),
            frozenset(
                name
                for position, name in entries
                if position >= FIRST_CATEGORY_POSITION
            ),
        )

    def role(self, column: str, measures: Sequence[str]) -> str:
        """Classify a sales column as key, measure, category, channel or unused."""
        if column in KEY_COLS:
            return "key"
        if column in measures:
            return "measure"
        if column in self.categories:
            return "category"
        return "channel" if "channel" in column else "unused"


def prune_sales(
    sales_df: DataFrame,
    measures: Sequence[str],
    dictionary: DataDictionary | None = None,
) -> DataFrame:
    """Select keys and measures, replacing non-finite values with null. No rows are dropped.

    Dictionary categories that are required, or missing from the table, are logged and ignored.
    """
    required_cols = [ITEM_COL, MONTH_COL, YEAR_COL, *measures]
    missing_cols = [name for name in required_cols if name not in sales_df.columns]
    if missing_cols:
        raise ValueError(f"the sales table lacks the columns {missing_cols}")
    for name in sorted(dictionary.categories if dictionary else ()):
        if name in required_cols:
            log.warning("cannot drop category column %r: forecasting needs it", name)
        elif name not in sales_df.columns:
            log.warning(
                "cannot drop category column %r: the sales table lacks it", name
            )
    return sales_df.select(
        ITEM_COL, MONTH_COL, YEAR_COL, *apply_template(FINITE_OR_NULL, measures)
    )
