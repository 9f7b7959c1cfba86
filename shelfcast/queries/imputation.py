"""Queries that fit medians, impute missing values and build the scoring input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.periods import is_on_or_after
from shelfcast.operators import context, imputation
from shelfcast.operators.cleaning import deduplicate_reports, invalid_rows
from shelfcast.operators.context import ITEM_TABLES
from shelfcast.operators.features import labelled_panel
from shelfcast.operators.imputation import Imputation, Medians, fit_imputation
from shelfcast.operators.medians import approximate_period_medians
from shelfcast.operators.panel import aggregate_panel
from shelfcast.operators.spine import Spine
from shelfcast.plans.preparation import filled_features
from shelfcast.queries.presets import STANDARD, WITH_INVENTORY
from shelfcast.sources.stored_table import StoredTable, replace_tables
from shelfcast.sources.tables import (
    FORECAST_REQUESTS,
    ITEM_CODES,
    SALES_FEED,
    SALES_HISTORY,
    read_table,
)
from shelfcast.sources.workspace import create_workspace

MEASURES_AND_LABELS = [*STANDARD.measures, *STANDARD.label_columns]


def impute_history_panel(spark: SparkSession, data_dir: str) -> Imputation:
    """Return the historical feature panel before and after imputation, using current item codes."""
    sales = read_table(spark, data_dir, SALES_HISTORY)
    item_codes = read_table(spark, data_dir, ITEM_CODES)
    return filled_features(sales, item_codes, Spine.of(sales), STANDARD)


def item_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, save and reload the per-item medians of the measures and labels."""
    sales = read_table(spark, data_dir, SALES_HISTORY)
    panel = labelled_panel(sales, Spine.of(sales), STANDARD)
    medians = imputation.item_medians(panel, MEASURES_AND_LABELS)
    return StoredTable(create_workspace(spark, "item-medians")).replace(medians)


def period_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, save and reload per-period measure and label medians after item-level imputation."""
    sales = read_table(spark, data_dir, SALES_HISTORY)
    spine = Spine.of(sales)
    fitted = fit_imputation(
        labelled_panel(sales, spine, STANDARD), MEASURES_AND_LABELS, spine
    )
    return StoredTable(create_workspace(spark, "period-medians")).replace(
        fitted.medians.periods
    )


def approx_period_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly medians of the four raw measures in a single pass."""
    sales = read_table(spark, data_dir, SALES_HISTORY)
    return approximate_period_medians(sales, WITH_INVENTORY.measures)


def impute_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the imputed feature panel and both median tables, and return the panel."""
    fitted = impute_history_panel(spark, data_dir)
    tables = {"training": fitted.filled, **fitted.medians.tables()}
    return replace_tables(create_workspace(spark, "imputation"), tables, ITEM_TABLES)[
        "training"
    ]


def impute_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the sales feed panel from saved historical medians, recording each value's source."""
    sales = read_table(spark, data_dir, SALES_HISTORY)
    measures = STANDARD.measures
    workspace = create_workspace(spark, "imputation")
    fitted = fit_imputation(aggregate_panel(sales, measures), measures, Spine.of(sales))
    replace_tables(workspace, fitted.medians.tables(), ITEM_TABLES)
    feed_panel = aggregate_panel(
        deduplicate_reports(read_table(spark, data_dir, SALES_FEED)), measures
    )
    return Medians.load(workspace, feed_panel).fill(feed_panel, measures, sources=True)


def extend_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel at the forecast origin, with placeholder rows for missing requested items."""
    requests = read_table(spark, data_dir, FORECAST_REQUESTS)
    panel = aggregate_panel(
        read_table(spark, data_dir, SALES_HISTORY), STANDARD.measures
    )
    items = context.distinct_items(requests)
    origin = context.request_origin(requests)
    return context.extend_context(panel, items, origin, STANDARD.lookback)


def scoring_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build imputed features for every requested item from the saved context and medians."""
    requests = read_table(spark, data_dir, FORECAST_REQUESTS)
    items = context.distinct_items(requests)
    origin = context.request_origin(requests)
    fitted = impute_history_panel(spark, data_dir)
    workspace = create_workspace(spark, "scoring")
    tables = {
        context.CONTEXT: fitted.unfilled.filter(is_on_or_after(origin)),
        "invalid_requests": invalid_rows(requests),
        **fitted.medians.tables(),
    }
    replace_tables(workspace, tables, ITEM_TABLES)
    saved_context, medians = context.read_context(workspace, items)
    return context.scoring_rows(
        saved_context, items, origin, medians, STANDARD.value_features
    )
