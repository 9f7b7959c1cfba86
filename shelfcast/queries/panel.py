"""Queries for the monthly panel and the item vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import ITEM_CODE_COL, ITEM_COL, MONTH_COL, YEAR_COL
from shelfcast.operators import vocabulary
from shelfcast.operators.context import unseen_items
from shelfcast.operators.panel import (
    aggregate_panel,
    aggregate_panel_with_counts,
    pad_codes,
    pad_periods,
)
from shelfcast.operators.spine import Spine, describe_periods
from shelfcast.queries.presets import STANDARD
from shelfcast.sources.stored_table import StoredTable
from shelfcast.sources.tables import (
    FORECAST_REQUESTS,
    ITEM_CODES,
    SALES_HISTORY,
    read_table,
)
from shelfcast.sources.workspace import create_workspace


def collapse_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly panel by averaging duplicate records for each item and period."""
    return aggregate_panel_with_counts(
        read_table(spark, data_dir, SALES_HISTORY), STANDARD.measures
    )


def period_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """List observed periods chronologically, with row counts, item counts and gaps between them."""
    sales = read_table(spark, data_dir, SALES_HISTORY)
    return describe_periods(sales, Spine.of(sales), STANDARD.lookback)


def densify_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pad the panel so that every item has a row in every observed period."""
    sales = read_table(spark, data_dir, SALES_HISTORY)
    return pad_periods(
        aggregate_panel(sales, STANDARD.measures), Spine.of(sales), STANDARD.measures
    )


def densify_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pad the panel with zero-filled rows so that every item code appears in every period."""
    sales = read_table(spark, data_dir, SALES_HISTORY)
    item_codes = read_table(spark, data_dir, ITEM_CODES)
    encoded = vocabulary.encode(aggregate_panel(sales, STANDARD.measures), item_codes)
    return pad_codes(
        encoded, vocabulary.all_codes(item_codes), Spine.of(sales), STANDARD.measures
    )


def new_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested items that do not appear in the sales history."""
    requests = read_table(spark, data_dir, FORECAST_REQUESTS)
    return unseen_items(requests, read_table(spark, data_dir, SALES_HISTORY))


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reproducible sample of sales rows used to fit the vocabulary."""
    sales = read_table(spark, data_dir, SALES_HISTORY)
    return vocabulary.sample_sales(sales, STANDARD).select(
        ITEM_COL, MONTH_COL, YEAR_COL, *STANDARD.measures
    )


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a new vocabulary, then encode every item in the sales history."""
    sales = read_table(spark, data_dir, SALES_HISTORY)
    table = StoredTable(create_workspace(spark, "vocabulary"))
    item_codes = table.replace(vocabulary.fit_vocabulary(sales, STANDARD))
    encoded = vocabulary.encode(_count_rows_per_item(sales, "history_rows"), item_codes)
    return encoded.select(ITEM_COL, "history_rows", vocabulary.KNOWN, ITEM_CODE_COL)


def encode_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every item in the sales history or forecast requests with the current vocabulary."""
    history_counts = _count_rows_per_item(
        read_table(spark, data_dir, SALES_HISTORY), "history_rows"
    )
    request_counts = _count_rows_per_item(
        read_table(spark, data_dir, FORECAST_REQUESTS), "request_rows"
    )
    items = history_counts.join(request_counts, ITEM_COL, "full").fillna(0)
    encoded = vocabulary.encode(items, read_table(spark, data_dir, ITEM_CODES))
    return encoded.select(
        ITEM_COL, ITEM_CODE_COL, vocabulary.KNOWN, "history_rows", "request_rows"
    )


def _count_rows_per_item(df: DataFrame, count_col: str) -> DataFrame:
    return (
        df.filter(F.isnotnull(ITEM_COL))
        .groupBy(ITEM_COL)
        .agg(F.count("*").alias(count_col))
    )
