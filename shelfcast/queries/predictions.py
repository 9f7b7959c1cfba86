"""Queries that reshape, blend and export logged predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import (
    LOOKBACK_INDEX_COL,
    FAMILY_COL,
    FORECAST_COL,
    FORECAST_ID_COL,
    ITEM_COL,
    KEY_COLS,
    LABEL_COL,
    MEASURE_COL,
    MONTH_COL,
    PREDICTIONS_COL,
    TIME_STEP_COL,
    YEAR_COL,
)
from shelfcast.functions.periods import forecast_id, shift_period
from shelfcast.operators import context, predictions
from shelfcast.operators.evaluation import block_means, mean_absolute_errors
from shelfcast.operators.predictions import Actuals
from shelfcast.operators.spine import latest_period_rows
from shelfcast.queries.presets import QUARTER_LOOKBACK, STANDARD
from shelfcast.sources.forecast_csv import (
    blended_forecast_name,
    read_forecast,
    write_forecast,
)
from shelfcast.sources.tables import (
    BASE_PREDICTIONS,
    FORECAST_REQUESTS,
    META_PREDICTIONS,
    SALES_HISTORY,
    read_table,
)
from shelfcast.sources.workspace import materialize, create_workspace


def read_actuals(spark: SparkSession, data_dir: str, *logs: DataFrame) -> Actuals:
    """Read the sales history needed to label the given prediction logs."""
    return Actuals.for_logs(read_table(spark, data_dir, SALES_HISTORY), *logs)


def read_prediction_logs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the prediction logs of the base and meta models."""
    return [
        read_table(spark, data_dir, name)
        for name in (BASE_PREDICTIONS, META_PREDICTIONS)
    ]


def load_labelled_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the base log as one labelled row per step, with each origin's three-period block."""
    base_log = read_table(spark, data_dir, BASE_PREDICTIONS)
    actuals = read_actuals(spark, data_dir, base_log)
    steps_df = predictions.labelled_steps(base_log, actuals, STANDARD)
    return steps_df.withColumn(
        LOOKBACK_INDEX_COL, actuals.spine.block(QUARTER_LOOKBACK.lookback)
    )


def load_meta_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the meta learners' training data: logged sell-out predictions with a sell-in label."""
    df = _load_final_step_at_origin(spark, data_dir)
    return materialize(
        df.select(FAMILY_COL, *KEY_COLS, "sellout_preds", "sellin_target").dropna()
    )


def forecast_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested item's context month and four forecast months, in report order."""
    return context.forecast_calendar(
        read_table(spark, data_dir, FORECAST_REQUESTS), STANDARD
    )


def unpivot_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per logged prediction and step, with its label and the final step's month."""
    final_period = shift_period(STANDARD.horizon)
    meta_date_cols = [
        final_period[name].alias(f"meta_{name}") for name in (YEAR_COL, MONTH_COL)
    ]
    return load_labelled_steps(spark, data_dir).select(
        *KEY_COLS,
        FAMILY_COL,
        MEASURE_COL,
        TIME_STEP_COL,
        *meta_date_cols,
        LABEL_COL,
        PREDICTIONS_COL,
    )


def unpivot_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest logged forecasts, one row per requested item, model family and month."""
    base_log = read_table(spark, data_dir, BASE_PREDICTIONS)
    latest_df = latest_period_rows(
        predictions.filter_measures(base_log, STANDARD.measures)
    )
    wide_df = predictions.pivot_measures(latest_df, STANDARD)
    requested_df = context.restrict_to_requested(
        wide_df, read_table(spark, data_dir, FORECAST_REQUESTS)
    )
    return predictions.forecast_steps(requested_df, [ITEM_COL, FAMILY_COL], STANDARD)


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return final-step predictions and labels, pivoted by measure and dated at that step."""
    return _load_final_step_at_origin(spark, data_dir).withColumns(
        shift_period(STANDARD.horizon)
    )


def blend_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the logged base and meta predictions for each item and forecast origin."""
    return predictions.blend(
        predictions.blend_members(*read_prediction_logs(spark, data_dir), STANDARD)
    )


def block_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average labels and logged predictions per item over blocks of three forecast origins."""
    means_df = block_means(
        load_labelled_steps(spark, data_dir), [FAMILY_COL, MEASURE_COL, TIME_STEP_COL]
    )
    return means_df.select(
        FAMILY_COL,
        MEASURE_COL,
        ITEM_COL,
        LOOKBACK_INDEX_COL,
        TIME_STEP_COL,
        "origin_count",
        LABEL_COL,
        PREDICTIONS_COL,
    )


def forecast_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest blended forecast for the requested items to CSV and read it back."""
    blended_df = materialize(
        blend_predictions(spark, data_dir).withColumnRenamed("blend", PREDICTIONS_COL)
    )
    labelled_df = read_actuals(spark, data_dir, blended_df).with_demand_label(
        blended_df, STANDARD
    )
    output_name = blended_forecast_name(
        mean_absolute_errors(labelled_df, by=[]).first().mae
    )

    requests_df = read_table(spark, data_dir, FORECAST_REQUESTS)
    forecast_df = (
        context.restrict_to_requested(latest_period_rows(blended_df), requests_df)
        .withColumns(shift_period(STANDARD.horizon))
        .select(
            forecast_id().alias(FORECAST_ID_COL),
            F.col(PREDICTIONS_COL).alias(FORECAST_COL),
        )
    )
    location = create_workspace(spark, "forecast") / output_name
    write_forecast(forecast_df, location)
    return read_forecast(location)


def _load_final_step_at_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    base_log = read_table(spark, data_dir, BASE_PREDICTIONS)
    wide_df = predictions.pivot_measures(base_log, STANDARD)
    labelled_df = read_actuals(spark, data_dir, base_log).with_labels(wide_df, STANDARD)
    return predictions.final_step_table(labelled_df, [FAMILY_COL, *KEY_COLS], STANDARD)
