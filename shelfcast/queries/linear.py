"""Queries that fit, apply and backtest the linear baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import (
    FAMILY_COL,
    FOLD_COL,
    FORECAST_COL,
    FORECAST_ID_COL,
    ITEM_COL,
    KEY_COLS,
    PERIOD_COLS,
    PREDICTIONS_COL,
    prediction_col_name,
)
from shelfcast.functions.periods import forecast_id, shift_period
from shelfcast.models.crossval import cross_validate
from shelfcast.models.linear import with_out_of_fold_slope
from shelfcast.models.tasks import horizon_stages
from shelfcast.operators.context import distinct_items, request_origin
from shelfcast.operators.folds import with_folds
from shelfcast.operators.predictions import forecast_steps
from shelfcast.operators.spine import Spine
from shelfcast.operators.splits import SPLIT
from shelfcast.plans.backtest import linear_forecaster, walk_forward
from shelfcast.plans.linear_baseline import (
    MODEL_TABLE,
    LinearBaseline,
    complete_case_fit,
    filled_panel,
    fit_baseline,
    roll_forward,
    stacked_forecast,
)
from shelfcast.queries.predictions import load_meta_table
from shelfcast.queries.presets import STANDARD
from shelfcast.sources.forecast_csv import write_forecast
from shelfcast.sources.location import Location
from shelfcast.sources.stored_table import StoredTable
from shelfcast.sources.tables import (
    FORECAST_REQUESTS,
    SALES_FEED,
    SALES_HISTORY,
    read_table,
)
from shelfcast.sources.workspace import materialize, create_workspace


def fit_and_save_baseline(spark: SparkSession, data_dir: str) -> Location:
    """Fit the baseline on the sales history, save it and return its location."""
    baseline, _ = fit_baseline(read_table(spark, data_dir, SALES_HISTORY), STANDARD)
    workspace = create_workspace(spark, "linear")
    baseline.save(workspace)
    return workspace


def linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one global model per measure on complete cases, predicting four periods ahead."""
    return complete_case_fit(read_table(spark, data_dir, SALES_HISTORY), STANDARD)


def fit_direct_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model per measure, step and fold, and return the saved coefficients."""
    return StoredTable(fit_and_save_baseline(spark, data_dir) / MODEL_TABLE).read()


def oof_predict_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions for every panel row and forecast step."""
    baseline, panel = fit_baseline(read_table(spark, data_dir, SALES_HISTORY), STANDARD)
    return baseline.out_of_fold(panel).drop(*STANDARD.measures, *STANDARD.label_columns)


def forecast_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each requested item's sell-in and sell-out for each of the next four months."""
    requests = read_table(spark, data_dir, FORECAST_REQUESTS)
    origin = request_origin(requests)
    baseline, _ = fit_baseline(
        read_table(spark, data_dir, SALES_HISTORY), STANDARD, origin
    )
    return forecast_steps(
        baseline.forecast(distinct_items(requests), origin), [ITEM_COL], STANDARD
    )


def linear_chained_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict out of fold with chained linear models that use earlier steps' predictions as features.

    A ridge penalty is applied to the chained features; see ``models.linear.CHAIN_PENALTY``.
    """
    sales = read_table(spark, data_dir, SALES_HISTORY)
    panel = filled_panel(sales, Spine.of(sales), STANDARD).filled
    stages = horizon_stages(
        "linear", STANDARD.measures, STANDARD.fixed_inputs, STANDARD.horizon
    )
    prediction_cols = [
        prediction_col_name(m, step)
        for m in STANDARD.measures
        for step in STANDARD.steps
    ]
    return cross_validate(panel, stages, STANDARD).rows.select(
        *KEY_COLS, FOLD_COL, *prediction_cols
    )


def oof_predict_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sell-in by scaling each family's logged sell-out prediction by an out-of-fold slope."""
    meta_with_folds = with_folds(
        load_meta_table(spark, data_dir), STANDARD.folds, by=[FAMILY_COL]
    )
    training_data = meta_with_folds.select(
        FAMILY_COL, *KEY_COLS, FOLD_COL, "sellout_preds", "sellin_target"
    )
    fitted = with_out_of_fold_slope(
        training_data, "sellout_preds", "sellin_target", by=[FAMILY_COL]
    )
    return fitted.withColumn(PREDICTIONS_COL, F.col("slope") * F.col("sellout_preds"))


def linear_stack_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend a stacked forecast from linear base and meta learners and publish it as CSV."""
    requests = read_table(spark, data_dir, FORECAST_REQUESTS)
    origin = request_origin(requests)
    baseline, panel = fit_baseline(
        read_table(spark, data_dir, SALES_HISTORY), STANDARD, origin
    )
    forecast = stacked_forecast(baseline, panel, distinct_items(requests), origin)
    return _publish_forecast(forecast, "base_preds", "meta_preds")


def roll_forward_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast from the sales feed's latest month with the saved models and publish as CSV."""
    baseline = LinearBaseline.load(fit_and_save_baseline(spark, data_dir), STANDARD)
    return _publish_forecast(
        roll_forward(baseline, read_table(spark, data_dir, SALES_FEED)), "new_item"
    )


def linear_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the baseline over expanding windows as a benchmark for the ensemble."""
    sales = read_table(spark, data_dir, SALES_HISTORY)
    report = walk_forward(sales, linear_forecaster, STANDARD, STANDARD.parallel_fits)
    return report.select(
        SPLIT, *PERIOD_COLS, "val_sku_count", "Walk_forward_mae", "mean_mae"
    )


def _publish_forecast(predictions: DataFrame, *extra_cols: str) -> DataFrame:
    shifted = predictions.withColumns(shift_period(STANDARD.horizon))
    forecast = materialize(
        shifted.select(
            forecast_id().alias(FORECAST_ID_COL), ITEM_COL, *extra_cols, FORECAST_COL
        )
    )
    write_forecast(
        forecast, create_workspace(forecast.sparkSession, "forecast") / "forecast.csv"
    )
    return forecast
