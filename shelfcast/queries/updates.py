"""Batch and streaming queries that incrementally update stored tables.

Each streaming query processes all available input, then returns the table it maintains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.plans.incremental import FeatureStore, PanelStore
from shelfcast.plans.linear_baseline import LinearBaseline
from shelfcast.queries.linear import fit_and_save_baseline
from shelfcast.queries.presets import STANDARD
from shelfcast.sources.tables import (
    BASE_PREDICTIONS,
    CSV_LINES,
    FORECAST_REQUESTS,
    ITEM_CODES,
    SALES_FEED,
    SALES_HISTORY,
    read_table,
    stream_table,
)
from shelfcast.sources.workspace import create_workspace
from shelfcast.streaming.csv_files import CsvLoader
from shelfcast.streaming.reports import (
    ContextRefresh,
    ForecastErrorTracker,
    NewItemTracker,
    PanelUpsert,
)
from shelfcast.streaming.requests import RequestScoring
from shelfcast.streaming.runtime import run_streams


def merge_sales_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed's new and late reports into the stored history panel and return it."""
    store = PanelStore(create_workspace(spark, "panel"), STANDARD.measures)
    store.start(read_table(spark, data_dir, SALES_HISTORY))
    store.merge(read_table(spark, data_dir, SALES_FEED))
    return store.panel()


def refresh_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stored feature panel from the history, refresh it with the feed and return it."""
    item_codes_df = read_table(spark, data_dir, ITEM_CODES)
    store = FeatureStore(create_workspace(spark, "features"), item_codes_df, STANDARD)
    store.start(read_table(spark, data_dir, SALES_HISTORY))
    store.refresh(read_table(spark, data_dir, SALES_FEED))
    return store.features.read()


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming sales and request files and return a validation record for each."""
    job = CsvLoader(create_workspace(spark, "csv-stream"), STANDARD.measures)
    run_streams(job.sinks(stream_table(spark, data_dir, CSV_LINES)))
    return job.file_records()


def stream_panel_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed reports into the monthly panel, handling late and duplicate deliveries."""
    job = PanelUpsert(create_workspace(spark, "panel-stream"), STANDARD.measures)
    run_streams(job.sinks(stream_table(spark, data_dir, SALES_FEED)))
    return job.panel.read()


def stream_context_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's latest measures and rolling medians over history and streamed reports."""
    history_df = read_table(spark, data_dir, SALES_HISTORY)
    job = ContextRefresh(
        create_workspace(spark, "context-stream"), history_df, STANDARD
    )
    run_streams(job.sinks(stream_table(spark, data_dir, SALES_FEED)))
    return job.context.read()


def stream_request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each distinct streamed request with the saved linear baseline."""
    baseline = LinearBaseline.load(fit_and_save_baseline(spark, data_dir), STANDARD)
    job = RequestScoring(create_workspace(spark, "request-stream"), baseline)
    run_streams(job.sinks(stream_table(spark, data_dir, FORECAST_REQUESTS)))
    return job.answers.read()


def stream_new_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed items that are absent from the history, for cold-start planning."""
    history_df = read_table(spark, data_dir, SALES_HISTORY)
    job = NewItemTracker(create_workspace(spark, "new-item-stream"), history_df)
    run_streams(job.sinks(stream_table(spark, data_dir, SALES_FEED)))
    return job.new_items.read()


def stream_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of the logged forecasts for each month with streamed actuals."""
    history_df = read_table(spark, data_dir, SALES_HISTORY)
    base_log = read_table(spark, data_dir, BASE_PREDICTIONS)
    job = ForecastErrorTracker(
        create_workspace(spark, "error-stream"), base_log, history_df, STANDARD
    )
    run_streams(job.sinks(stream_table(spark, data_dir, SALES_FEED)))
    return job.errors.read()
