"""Linear baseline: a fast, deterministic forecaster used as the benchmark for the ensemble.

Fits one model per measure, step and fold, using month, year and the measures as features.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import (
    FOLD_COL,
    FORECAST_COL,
    ITEM_COL,
    KEY_COLS,
    TIME_STEP_COL,
    label,
    prediction_col_name,
)
from shelfcast.functions.errors import absolute_error
from shelfcast.functions.periods import is_on_or_after
from shelfcast.models.linear import LinearModel, fit_fold_models, fit_least_squares
from shelfcast.operators.cleaning import deduplicate_reports, valid_rows
from shelfcast.operators.context import CONTEXT, ITEM_TABLES, scoring_rows, read_context
from shelfcast.operators.features import labelled_panel
from shelfcast.operators.folds import with_folds
from shelfcast.operators.imputation import Imputation, Medians, fit_imputation
from shelfcast.operators.panel import aggregate_panel
from shelfcast.operators.spine import Spine, latest_period_rows
from shelfcast.session import map_concurrently
from shelfcast.settings import Settings
from shelfcast.sources.location import Location
from shelfcast.sources.small_tables import collect_bounded, create_local_dataframe
from shelfcast.sources.stored_table import StoredTable, replace_tables
from shelfcast.sources.workspace import materialize

MODEL_TABLE = "linear_models"


@dataclass(frozen=True)
class LinearBaseline:
    """Per-fold linear models for each label, plus the medians and context needed for scoring.

    A loaded baseline has ``home`` set to its storage location and reads only the buckets that
    contain the requested items.
    """

    settings: Settings
    models: dict[str, list[LinearModel]]
    medians: Medians
    context: DataFrame
    home: Location | None = None

    def forecast_column(self, measure: str, step: int) -> Column:
        """Return the mean prediction of the step's fold models. Expects imputed inputs."""
        return LinearModel.mean_of(self.models[label(measure, step)]).column()

    def out_of_fold(self, df: DataFrame) -> DataFrame:
        """Add out-of-fold predictions for every measure and step."""

        def predict_out_of_fold(fold_models: list[LinearModel]) -> Column:
            return F.array(*(model.column() for model in fold_models))[F.col(FOLD_COL)]

        return df.withColumns(
            {
                prediction_col_name(m, h): predict_out_of_fold(self.models[label(m, h)])
                for m, h in self._targets()
            }
        )

    def forecast(self, items: DataFrame, origin: int) -> DataFrame:
        """Return each item's imputed row at the origin, with predictions per measure and step."""
        full_tables = self.context, self.medians
        context_df, medians = (
            read_context(self.home, items) if self.home else full_tables
        )
        scoring_df = scoring_rows(
            context_df, items, origin, medians, self.settings.measures
        )
        return scoring_df.withColumns(
            {
                prediction_col_name(m, h): self.forecast_column(m, h)
                for m, h in self._targets()
            }
        )

    def save(self, location: Location) -> None:
        """Write the model coefficients, medians and context as tables."""
        model_rows = [
            (measure, step, fold, model.train_rows, *model.coefficients.values())
            for measure, step in self._targets()
            for fold, model in enumerate(self.models[label(measure, step)])
        ]
        schema = f"measure string, {TIME_STEP_COL} int, {FOLD_COL} int, {_model_schema(self.settings)}"
        models_df = create_local_dataframe(location.spark, model_rows, schema)
        tables = {
            MODEL_TABLE: models_df,
            CONTEXT: self.context,
            **self.medians.tables(),
        }
        replace_tables(location, tables, ITEM_TABLES)

    @classmethod
    def load(cls, location: Location, settings: Settings) -> LinearBaseline:
        """Load a baseline written by ``save``. ``settings`` must match those it was saved with."""
        models_df = StoredTable(location / MODEL_TABLE).read()
        models: dict[str, list[LinearModel]] = {
            name: [] for name in settings.label_columns
        }
        for row in sorted(
            collect_bounded(models_df, len(models) * settings.folds, "models")
        ):
            coefficients = {name: row[f"coef_{name}"] for name in settings.fixed_inputs}
            models[label(row.measure, row[TIME_STEP_COL])].append(
                LinearModel(coefficients, row.train_rows)
            )
        context_df = StoredTable(location / CONTEXT).read()
        return cls(settings, models, Medians.load(location), context_df, location)

    def _targets(self) -> list[tuple[str, int]]:
        return [
            (m, step) for m in self.settings.measures for step in self.settings.steps
        ]


def filled_panel(sales: DataFrame, spine: Spine, settings: Settings) -> Imputation:
    """Build the labelled panel and impute nulls with the item median, period median, or else 0."""
    columns = [*settings.measures, *settings.label_columns]
    imputation = fit_imputation(labelled_panel(sales, spine, settings), columns, spine)
    return replace(imputation, filled=imputation.filled.fillna(0.0, columns))


def fit_baseline(
    sales: DataFrame, settings: Settings, origin: int | None = None
) -> tuple[LinearBaseline, DataFrame]:
    """Fit the baseline and return it with its imputed training panel, including fold assignments.

    The context covers the latest period, extended back to ``origin`` if that is earlier.
    """
    spine = Spine.of(sales)
    imputation = filled_panel(sales, spine, settings)
    train_df = with_folds(imputation.filled, settings.folds)
    models = fit_fold_models(
        train_df, settings.fixed_inputs, settings.label_columns, settings.folds
    )
    recent_df = imputation.unfilled.filter(
        is_on_or_after(spine.context_start(1, origin))
    )
    context_df = recent_df.select(*KEY_COLS, *settings.measures)
    return LinearBaseline(settings, models, imputation.medians, context_df), train_df


def stacked_forecast(
    baseline: LinearBaseline, train_df: DataFrame, items: DataFrame, origin: int
) -> DataFrame:
    """Return the blended forecast of a stack with only linear families and no chained steps.

    In that case all base members are identical, as are all meta members, so each layer is fitted
    once and weighted by its number of members.
    """
    settings = baseline.settings
    meta_inputs = [
        prediction_col_name(measure, settings.final_step)
        for measure in settings.measures[1:]
    ]
    label_col = settings.demand_label
    meta_models = fit_fold_models(
        baseline.out_of_fold(train_df), meta_inputs, [label_col], settings.folds
    )[label_col]
    metas_per_base = len(settings.families) - 1
    blend = (F.col("base_preds") + metas_per_base * F.col("meta_preds")) / (
        1 + metas_per_base
    )
    return (
        LinearModel.mean_of(meta_models)
        .predict(baseline.forecast(items, origin), "meta_preds")
        .withColumnRenamed(
            prediction_col_name(settings.demand, settings.final_step), "base_preds"
        )
        .withColumn(FORECAST_COL, blend)
    )


def roll_forward(baseline: LinearBaseline, feed: DataFrame) -> DataFrame:
    """Forecast final-step demand for the items in the feed's latest period, without refitting.

    ``new_item`` flags items that were not in the baseline's training data.
    """
    settings = baseline.settings
    latest_df = aggregate_panel(
        deduplicate_reports(latest_period_rows(valid_rows(feed))), settings.measures
    )
    known_items_df = baseline.medians.items.select(
        ITEM_COL, F.lit(False).alias("new_item")
    )
    return (
        baseline.medians.fill(latest_df, settings.measures)
        .join(known_items_df, ITEM_COL, "left")
        .fillna(True, ["new_item"])
        .withColumn(
            FORECAST_COL, baseline.forecast_column(settings.demand, settings.final_step)
        )
    )


def complete_case_fit(sales: DataFrame, settings: Settings) -> DataFrame:
    """Fit each measure's final-step model on complete cases and report it with its training MAE."""
    label_cols = {
        measure: label(measure, settings.final_step) for measure in settings.measures
    }
    panel_df = labelled_panel(sales, Spine.of(sales), settings).dropna(
        subset=list(settings.measures)
    )
    train_df = materialize(
        panel_df.select(*settings.fixed_inputs, *label_cols.values())
    )

    def fit_measure(measure: str) -> tuple:
        model = fit_least_squares(train_df, settings.fixed_inputs, label_cols[measure])
        mae = train_df.agg(
            F.avg(absolute_error(F.col(label_cols[measure]), model.column()))
        ).first()[0]
        return (measure, model.train_rows, *model.coefficients.values(), mae)

    spark = sales.sparkSession
    results = map_concurrently(
        spark, fit_measure, settings.measures, settings.parallel_fits
    )
    return create_local_dataframe(
        spark, results, f"measure string, {_model_schema(settings)}, train_mae double"
    )


def _model_schema(settings: Settings) -> str:
    return ", ".join(
        ["train_rows bigint", *(f"coef_{c} double" for c in settings.fixed_inputs)]
    )
