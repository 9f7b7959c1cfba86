"""Queries that evaluate logged predictions against the sales history."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import (
    FAMILY_COL,
    FAMILY_PAIR_COLS,
    FOLD_COL,
    KEY_COLS,
    MEASURE_COL,
    PREDICTIONS_COL,
    TIME_STEP_COL,
)
from shelfcast.functions.errors import (
    ErrorMetric,
    absolute_error,
    shortfall,
    squared_error,
)
from shelfcast.functions.values import is_finite
from shelfcast.operators.evaluation import (
    mean_absolute_errors,
    mean_errors,
    pooled_errors,
    score_against_actuals,
    with_pooled_error,
)
from shelfcast.operators.panel import aggregate_panel
from shelfcast.operators.predictions import (
    blend_members,
    final_demand_log,
    members_and_blend,
)
from shelfcast.queries.predictions import (
    load_labelled_steps,
    read_actuals,
    read_prediction_logs,
)
from shelfcast.queries.presets import QUARTER_LOOKBACK, STANDARD
from shelfcast.sources.tables import BASE_PREDICTIONS, META_PREDICTIONS, read_table

CRITERIA = {
    "absolute": absolute_error,
    "squared": squared_error,
    "shortfall": shortfall,
}


def holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logged final-step sell-in forecasts with actuals for elapsed target months."""
    prediction_log = final_demand_log(
        read_table(spark, data_dir, BASE_PREDICTIONS), STANDARD
    )
    actuals = read_actuals(spark, data_dir, prediction_log)
    evaluable = prediction_log.filter(
        actuals.is_due(STANDARD.final_step) & is_finite(PREDICTIONS_COL)
    )
    forecasts = aggregate_panel(evaluable, [PREDICTIONS_COL], [FAMILY_COL]).select(
        FAMILY_COL, *KEY_COLS, PREDICTIONS_COL
    )
    return score_against_actuals(actuals.with_demand_label(forecasts, STANDARD))


def mae_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE per model family, measure and forecast step."""
    return mean_absolute_errors(
        load_labelled_steps(spark, data_dir), [FAMILY_COL, MEASURE_COL, TIME_STEP_COL]
    )


def mae_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meta learner's MAE per fold and pooled across folds."""
    meta_log = read_table(spark, data_dir, META_PREDICTIONS)
    group_cols = [*FAMILY_PAIR_COLS, FOLD_COL]
    predictions = aggregate_panel(meta_log, [PREDICTIONS_COL], group_cols)
    labelled = read_actuals(spark, data_dir, meta_log).with_demand_label(
        predictions, STANDARD
    )
    report = mean_absolute_errors(labelled, group_cols)
    return with_pooled_error(report, FAMILY_PAIR_COLS, "mae", "overall_mae")


def mae_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE per family and measure across all steps, at origin and lookback-block grain."""
    steps = load_labelled_steps(spark, data_dir)
    return pooled_errors(steps, [FAMILY_COL, MEASURE_COL], QUARTER_LOOKBACK.lookback)


def mae_blended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE for the blended forecast and for each ensemble member."""
    logs = read_prediction_logs(spark, data_dir)
    predictions = members_and_blend(blend_members(*logs, STANDARD))
    labelled = read_actuals(spark, data_dir, *logs).with_demand_label(
        predictions, STANDARD
    )
    return mean_absolute_errors(labelled, ["layer", "member"]).dropna(subset="mae")


def custom_criterion(
    spark: SparkSession,
    data_dir: str,
    criteria: Mapping[str, ErrorMetric] | None = None,
) -> DataFrame:
    """Average each row-level error metric in ``criteria``, per step and across all steps."""
    steps = load_labelled_steps(spark, data_dir)
    report = mean_errors(
        steps, [FAMILY_COL, MEASURE_COL, TIME_STEP_COL], criteria or CRITERIA
    )
    group_cols = ["criterion", FAMILY_COL, MEASURE_COL]
    pooled = with_pooled_error(report, group_cols, "mean_error", "pooled_error")
    return pooled.select(
        *group_cols, TIME_STEP_COL, "pair_count", "mean_error", "pooled_error"
    )
