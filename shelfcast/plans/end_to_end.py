"""Resumable end-to-end pipeline from CSV input to the published forecast.

Each stage persists its output in the model directory and is skipped once that output is complete;
training resumes model by model. A model directory is tied to one sales dataset and one set of
settings. New requests are scored with the models already stored there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import ITEM_COL
from shelfcast.operators.context import distinct_items, request_origin
from shelfcast.plans.forecasting import forecast_items
from shelfcast.plans.ingestion import CsvIngestion
from shelfcast.plans.preparation import ScoringState, run_preparation
from shelfcast.plans.training import (
    is_trained,
    load_ensemble,
    run_training,
    read_blended_mae,
)
from shelfcast.settings import Settings
from shelfcast.sources.csv_lines import (
    REQUESTS_FOLDER,
    SALES_FOLDER,
    resolve_input_paths,
    read_lines,
)
from shelfcast.sources.forecast_csv import blended_forecast_name, write_forecast
from shelfcast.sources.location import Location
from shelfcast.sources.provenance import record_or_verify_provenance, fingerprint
from shelfcast.sources.stored_table import StoredTable
from shelfcast.sources.workspace import scratch_scope


def forecast_from_csv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    model_dir: str,
    settings: Settings,
) -> DataFrame:
    """Ingest, prepare, train, forecast and publish. Missing directories are created.

    Returns the forecast with its ensemble members and each item's ``history_rows`` count.
    """
    model_root = Location(spark, model_dir)
    record_or_verify_provenance(
        model_root, resolve_input_paths(spark, input_dir, [SALES_FOLDER]), settings
    )
    requests_id = fingerprint(
        spark, resolve_input_paths(spark, input_dir, [REQUESTS_FOLDER])
    )
    result_root = model_root / f"answer-{requests_id}"

    forecast_table = StoredTable(result_root / "forecast")
    if not forecast_table.exists():
        requests_df = _ingest_sales(
            CsvIngestion.for_requests(result_root), input_dir, settings
        )
        origin = request_origin(requests_df)
        train_from_csv(input_dir, model_root, settings, origin)
        forecast_table.replace(
            _forecast(model_root, distinct_items(requests_df), origin)
        )
    forecast_df = forecast_table.read()

    output_name = blended_forecast_name(read_blended_mae(model_root), requests_id)
    write_forecast(forecast_df, Location(spark, output_dir) / output_name)
    return forecast_df


def train_from_csv(
    input_dir: str, model_root: Location, settings: Settings, origin: int | None = None
) -> None:
    """Ingest sales, train and persist the scoring artifacts, unless they already exist.

    The stored context covers the latest periods and extends back to ``origin`` if that is earlier.
    """
    record_or_verify_provenance(
        model_root,
        resolve_input_paths(model_root.spark, input_dir, [SALES_FOLDER]),
        settings,
    )
    if not is_trained(model_root):
        sales_df = _ingest_sales(
            CsvIngestion.for_sales(model_root, settings.measures), input_dir, settings
        )
        with scratch_scope():
            run_training(
                run_preparation(sales_df, model_root, settings, origin=origin),
                model_root,
            )


def _ingest_sales(
    ingestion: CsvIngestion, input_dir: str, settings: Settings
) -> DataFrame:
    if not ingestion.has_loaded():
        spark = ingestion.accepted.location.spark
        with scratch_scope():
            ingestion.load(
                read_lines(spark, input_dir, [ingestion.folder], settings.multiline_csv)
            )
    return ingestion.accepted.read()


def _forecast(model_root: Location, items: DataFrame, origin: int) -> DataFrame:
    state = ScoringState.load(model_root)
    forecast_df = forecast_items(
        state, load_ensemble(model_root, state.settings), items, origin
    )
    sales_df = CsvIngestion.for_sales(
        model_root, state.settings.measures
    ).accepted.read()
    history_counts_df = sales_df.groupBy(ITEM_COL).agg(
        F.count("*").alias("history_rows")
    )
    return forecast_df.join(history_counts_df, ITEM_COL, "left").fillna(
        0, ["history_rows"]
    )
