"""Queries that build individual feature groups, labels and the full feature panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import LOOKBACK_INDEX_COL, ITEM_CODE_COL, KEY_COLS
from shelfcast.functions.periods import in_periods, is_on_or_after
from shelfcast.functions.seasonal import build_seasonal_features
from shelfcast.operators import features
from shelfcast.operators.cleaning import prune_sales, valid_rows
from shelfcast.operators.panel import aggregate_panel, pad_periods
from shelfcast.operators.spine import Spine
from shelfcast.operators.vocabulary import KNOWN, encode, mask_unknown
from shelfcast.queries.presets import QUARTER_LOOKBACK, STANDARD, WITH_INVENTORY
from shelfcast.sources.stored_table import StoredTable
from shelfcast.sources.tables import ITEM_CODES, SALES_HISTORY, read_table
from shelfcast.sources.workspace import create_workspace


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel of relative values, labels, seasonal terms, rolling medians and item codes."""
    sales = read_table(spark, data_dir, SALES_HISTORY)
    item_codes = read_table(spark, data_dir, ITEM_CODES)
    return features.build_features(sales, item_codes, Spine.of(sales), STANDARD)


def context_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the latest period's unimputed feature rows for later scoring and read them back."""
    sales = read_table(spark, data_dir, SALES_HISTORY)
    spine = Spine.of(sales)
    recent_sales = sales.filter(
        in_periods(features.periods_required_for([spine.latest], spine, STANDARD))
    )
    item_codes = read_table(spark, data_dir, ITEM_CODES)
    panel = features.build_features(recent_sales, item_codes, spine, STANDARD)
    context = panel.filter(is_on_or_after(spine.latest))
    return StoredTable(create_workspace(spark, "context"), by_item=True).replace(
        context
    )


def relative_to_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid raw row with its measures relative to the monthly medians."""
    sales = read_table(spark, data_dir, SALES_HISTORY)
    measures = STANDARD.measures
    medians = features.raw_period_medians(sales, Spine.of(sales), measures)
    valid_sales = valid_rows(prune_sales(sales, measures)).select(*KEY_COLS, *measures)
    return features.with_relative_values(valid_sales, medians, measures)


def lead_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each panel row with the measures of the next four periods."""
    sales = read_table(spark, data_dir, SALES_HISTORY)
    return features.labelled_panel(sales, Spine.of(sales), STANDARD)


def rolling_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing six- and nine-period rolling medians for each panel row."""
    sales = read_table(spark, data_dir, SALES_HISTORY)
    panel = aggregate_panel(sales, STANDARD.measures)
    return features.with_rolling_medians(panel, Spine.of(sales), STANDARD).drop(
        *STANDARD.measures
    )


def seasonal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-modulo features and their sine/cosine encodings per item and period."""
    sales = read_table(spark, data_dir, SALES_HISTORY)
    keys = valid_rows(sales).select(KEY_COLS).distinct()
    return keys.withColumns(build_seasonal_features(Spine.of(sales).months))


def lookback_block_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign panel rows to three-period lookback blocks, with labels offset from each block's end."""
    sales = read_table(spark, data_dir, SALES_HISTORY)
    settings = QUARTER_LOOKBACK
    panel = features.labelled_panel(sales, Spine.of(sales), settings)
    return panel.select(
        *KEY_COLS, LOOKBACK_INDEX_COL, *settings.measures, *settings.label_columns
    )


def mask_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the measures of out-of-vocabulary items in the panel, preserving their labels."""
    encoded = encode(
        lead_targets(spark, data_dir), read_table(spark, data_dir, ITEM_CODES)
    )
    return mask_unknown(encoded, STANDARD.measures).select(
        *KEY_COLS,
        ITEM_CODE_COL,
        (~F.col(KNOWN)).alias("masked"),
        *STANDARD.measures,
        *STANDARD.label_columns,
    )


def padded_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels and rolling medians over true calendar months, for every item in every month."""
    sales = read_table(spark, data_dir, SALES_HISTORY)
    calendar = Spine.of(sales).calendar()
    padded = pad_periods(
        aggregate_panel(sales, STANDARD.measures), calendar, STANDARD.measures
    )
    panel = padded.select(*KEY_COLS, "observed", *STANDARD.measures)
    return features.with_labels_and_rolling_medians(panel, calendar, STANDARD)


def inventory_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute relative values, labels and rolling medians for the sales and inventory measures."""
    sales = read_table(spark, data_dir, SALES_HISTORY)
    settings = WITH_INVENTORY
    spine = Spine.of(sales)
    medians = features.raw_period_medians(sales, spine, settings.measures)
    panel = features.series_features(
        aggregate_panel(sales, settings.measures), medians, spine, settings
    )
    derived_cols = (
        settings.relative_columns + settings.label_columns + settings.rolling_columns
    )
    return panel.select(*KEY_COLS, *settings.measures, *derived_cols)
