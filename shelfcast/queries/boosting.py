"""Queries that cross-validate individual tree families and individual layers of the stack."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import (
    FAMILY_COL,
    FAMILY_PAIR_COLS,
    FOLD_COL,
    ITEM_COL,
    KEY_COLS,
    LABEL_COL,
    PREDICTIONS_COL,
    TIME_STEP_COL,
)
from shelfcast.functions.periods import shift_period
from shelfcast.models.crossval import CrossValidation, cross_validate, train_and_pause
from shelfcast.models.tasks import demand_task, horizon_stages, meta_tasks
from shelfcast.operators.context import distinct_items, request_origin
from shelfcast.operators.predictions import final_step_table, forecast_steps
from shelfcast.plans.diagnostics import (
    cold_start_report,
    compare_tree_settings,
    family_tasks,
    learning_curves,
    train_to_the_end,
)
from shelfcast.plans.preparation import TrainingSet, prepare
from shelfcast.plans.training import MODELS, write_error_reports
from shelfcast.queries.features import lead_targets
from shelfcast.queries.predictions import load_meta_table
from shelfcast.queries.presets import STANDARD, UNTIL_EARLY_STOP
from shelfcast.session import map_concurrently
from shelfcast.settings import Settings
from shelfcast.sources.location import Location
from shelfcast.sources.stored_table import StoredTable
from shelfcast.sources.tables import (
    FORECAST_REQUESTS,
    ITEM_CODES,
    SALES_HISTORY,
    read_table,
)
from shelfcast.sources.workspace import create_workspace

# Hyperparameter overrides that ``compare_learner_settings`` evaluates for every family.
CANDIDATE_PARAMS = {
    "default": {},
    "fast": {"rate": 0.1},
    "coarse": {"rate": 0.1, "depth": 3, "bins": 32, "patience": 3},
}
PAUSE_ROUND = 20


def prepare_history_training_set(
    spark: SparkSession, data_dir: str, settings: Settings, origin: int | None = None
) -> TrainingSet:
    """Build the training set from the sales history, using the existing vocabulary."""
    sales_df = read_table(spark, data_dir, SALES_HISTORY)
    return prepare(sales_df, settings, read_table(spark, data_dir, ITEM_CODES), origin)


def gbt_deep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict out-of-fold sell-in four periods ahead with a low learning rate and many leaves."""
    return _predict_demand(spark, data_dir, "deep")


def gbt_depthwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict out-of-fold sell-in four periods ahead with depth-limited trees."""
    return _predict_demand(spark, data_dir, "depthwise")


def gbt_absolute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict out-of-fold sell-in four periods ahead with trees that minimize absolute error."""
    return _predict_demand(spark, data_dir, "absolute")


def early_stopping_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fold's learning curve and best round, saving the models as of that round."""
    training = prepare_history_training_set(spark, data_dir, STANDARD)
    return learning_curves(
        training, "depthwise", create_workspace(spark, "boosting") / MODELS
    )


def resume_until_stall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpoint each family's fold models, resume until early stopping and report the results."""
    training = prepare_history_training_set(spark, data_dir, UNTIL_EARLY_STOP)
    model_location = create_workspace(spark, "resumed") / MODELS
    train_and_pause(
        training.rows,
        family_tasks(training),
        UNTIL_EARLY_STOP,
        model_location,
        PAUSE_ROUND,
    )
    return train_to_the_end(training, model_location).select(
        *(FAMILY_COL, FOLD_COL, "train_rows", "val_rows", "best_round", "rounds_run"),
        F.greatest(F.col("rounds_run") - PAUSE_ROUND, F.lit(0)).alias("resumed_rounds"),
        F.col("val_curve").alias("val_mae"),
        *("best_mae", "baseline_mae"),
    )


def compare_learner_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return each tree family's error with default, fast and coarse hyperparameters."""
    candidates = {
        (f, name): CANDIDATE_PARAMS[name]
        for f in STANDARD.families
        for name in CANDIDATE_PARAMS
    }
    report_df = compare_tree_settings(
        prepare_history_training_set(spark, data_dir, STANDARD), candidates
    )
    return (
        StoredTable(create_workspace(spark, "learner-settings"))
        .replace(report_df)
        .drop("round_cap")
    )


def cold_start_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the error on items masked as new products with the error on known items."""
    predictions_df = gbt_depthwise(spark, data_dir).select(*KEY_COLS, PREDICTIONS_COL)
    actuals_df = lead_targets(spark, data_dir).select(
        *KEY_COLS, F.col(STANDARD.demand_label).alias(LABEL_COL)
    )
    return cold_start_report(
        predictions_df.join(actuals_df, KEY_COLS),
        read_table(spark, data_dir, ITEM_CODES),
    )


def fit_chained_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict out-of-fold sell-in for four steps, using earlier steps' predictions as features."""
    training = prepare_history_training_set(spark, data_dir, STANDARD)
    workspace = create_workspace(spark, "chain")
    cv_result = _cross_validate_chains(
        training, "deep", [STANDARD.demand], workspace / MODELS
    )
    write_error_reports(cv_result, workspace)
    target = F.col(LABEL_COL).alias("sellin_target")
    return cv_result.describe(cv_result.pairs()).select(
        *KEY_COLS, TIME_STEP_COL, FOLD_COL, "chained_inputs", target, PREDICTIONS_COL
    )


def forecast_chained_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast monthly sell-in and sell-out per requested item, feeding each step into the next."""
    requests_df = read_table(spark, data_dir, FORECAST_REQUESTS)
    origin = request_origin(requests_df)
    training = prepare_history_training_set(spark, data_dir, STANDARD, origin)
    models = _cross_validate_chains(training, "deep", STANDARD.measures).models
    scored_df = models.forecast(
        training.state.rows_to_score(distinct_items(requests_df), origin)
    )
    return forecast_steps(scored_df, [ITEM_COL], STANDARD)


def stack_base_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the meta table: one family's final-step predictions and labels by measure."""
    training = prepare_history_training_set(spark, data_dir, STANDARD)
    workspace = create_workspace(spark, "base-layer")
    cv_result = _cross_validate_chains(
        training, "depthwise", STANDARD.measures, workspace / MODELS
    )
    meta_df = final_step_table(cv_result.rows, [*KEY_COLS, FOLD_COL], STANDARD)
    shifted_df = meta_df.withColumns(shift_period(STANDARD.horizon))
    return StoredTable(workspace / "meta_training").replace(shifted_df)


def stack_meta_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict out-of-fold sell-in per family from other families' logged sell-out predictions."""
    meta_df = load_meta_table(spark, data_dir)
    labelled_df = meta_df.withColumnRenamed("sellin_target", STANDARD.demand_label)
    workspace = create_workspace(spark, "meta-layer")
    input_cols = ["sellout_preds"]

    def train_meta_models(base_family: str) -> DataFrame:
        family_df = labelled_df.filter(F.col(FAMILY_COL) == base_family)
        location = workspace / base_family
        stage = meta_tasks(base_family, input_cols, STANDARD)
        cv_result = cross_validate(family_df, [stage], STANDARD, location / MODELS)
        write_error_reports(cv_result, location)
        return cv_result.describe(cv_result.pairs(keep=input_cols))

    pairs_df = reduce(
        DataFrame.unionByName,
        map_concurrently(spark, train_meta_models, STANDARD.families),
    )
    renamed_df = pairs_df.withColumnsRenamed(
        {FAMILY_COL: "meta_family", LABEL_COL: "sellin_target"}
    )
    return renamed_df.select(
        *FAMILY_PAIR_COLS,
        *KEY_COLS,
        FOLD_COL,
        *input_cols,
        "sellin_target",
        PREDICTIONS_COL,
    )


def _predict_demand(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    training = prepare_history_training_set(spark, data_dir, STANDARD)
    task = demand_task(family, training.state.inputs, PREDICTIONS_COL, STANDARD)
    location = create_workspace(spark, "boosting") / MODELS
    predictions_df = cross_validate(
        training.rows, [[task]], STANDARD, location, keep_inputs=False
    ).rows
    return predictions_df.select(
        *KEY_COLS, FOLD_COL, F.col(task.label).alias("sellin_target"), PREDICTIONS_COL
    )


def _cross_validate_chains(
    training: TrainingSet,
    family: str,
    measures: Sequence[str],
    location: Location | None = None,
) -> CrossValidation:
    settings = training.state.settings
    stages = horizon_stages(family, measures, training.state.inputs, settings.horizon)
    return cross_validate(training.rows, stages, settings, location, keep_inputs=False)
