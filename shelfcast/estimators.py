"""The forecaster, exposed as two ``pyspark.ml`` pipeline stages.

They support the standard fit, save and load API::

    model = Pipeline(stages=[PanelFeatures(settings), DemandStack(settings)]).fit(sales)
    model.save(path)
    forecast = PipelineModel.load(path).transform(requests)
"""

from __future__ import annotations

import json
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasPredictionCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame

from shelfcast.columns import LOOKBACK_INDEX_COL, KEY_COLS
from shelfcast.functions.sql import quote
from shelfcast.models.ensemble import BLEND, Ensemble
from shelfcast.operators.cleaning import prune_sales
from shelfcast.operators.context import PLACEHOLDER, distinct_items, request_origin
from shelfcast.plans.preparation import ScoringState, prepare
from shelfcast.plans.training import load_ensemble, save_ensemble, train_stack_on_panel
from shelfcast.settings import Settings
from shelfcast.sources.location import Location


class HasSettings(Params):
    """Mixin that holds ``Settings`` as a JSON param so that Spark ML can copy and persist them."""

    settings = Param(
        Params._dummy(), "settings", "settings as JSON", TypeConverters.toString
    )

    def __init__(self, settings: Settings = Settings()) -> None:
        super().__init__()
        self._set(settings=json.dumps(settings.to_dict()))

    def getSettings(self) -> Settings:
        """Return the current settings."""
        return Settings.from_dict(json.loads(self.getOrDefault(self.settings)))


class _PersistableModel(HasSettings, Model, MLReadable, MLWritable):
    """Base class for models that persist their fitted state alongside their params."""

    fitted: Any = None

    def write(self) -> DefaultParamsWriter:
        """Return the writer used by ``save`` and by pipelines."""
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return the reader used by ``load`` and by pipelines."""
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        self.instance.save_fitted(Location(self.sparkSession, path) / "data")
        super().saveImpl(path)


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> _PersistableModel:
        stage = super().load(path)
        stage.load_fitted(Location(self.sparkSession, path) / "data")
        return stage


class PanelFeatures(
    HasSettings, Estimator, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits the vocabulary, medians and feature selection on raw sales."""

    def _fit(self, sales_df: DataFrame) -> PanelFeaturesModel:
        settings = self.getSettings()
        model = self._copyValues(PanelFeaturesModel())
        model.fitted = prepare(prune_sales(sales_df, settings.measures), settings).state
        return model


class PanelFeaturesModel(_PersistableModel):
    """Transforms sales or requests into key columns and imputed features, without refitting.

    Sales produce one labelled row per item and period. Input with no measure columns is treated as
    requests, and produces each item's rows from the fitted context before the earliest request.
    """

    fitted: ScoringState

    def _transform(self, df: DataFrame) -> DataFrame:
        state = self.fitted
        if set(state.settings.measures).isdisjoint(df.columns):
            features_df = state.rows_to_score(distinct_items(df), request_origin(df))
        else:
            features_df = state.features_of(prune_sales(df, state.settings.measures))
        output_cols = {
            *KEY_COLS,
            *state.inputs,
            *state.settings.label_columns,
            LOOKBACK_INDEX_COL,
            PLACEHOLDER,
        }
        return features_df.select(
            *(quote(name) for name in features_df.columns if name in output_cols)
        )

    def save_fitted(self, location: Location) -> None:
        """Save the fitted tables."""
        self.fitted.save(location)

    def load_fitted(self, location: Location) -> None:
        """Load the tables written by ``save_fitted``."""
        self.fitted = ScoringState.load(location)


class DemandStack(
    HasSettings,
    Estimator,
    HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Cross-validates the two-level stacked ensemble on a labelled panel, using all its features.

    Missing features and labels must be null rather than NaN, as in ``PanelFeaturesModel`` output.
    """

    def _fit(self, panel_df: DataFrame) -> DemandStackModel:
        settings = self.getSettings()
        model = self._copyValues(DemandStackModel())
        feature_cols = [name for name in settings.features if name in panel_df.columns]
        model.fitted = train_stack_on_panel(panel_df, feature_cols, settings).ensemble
        return model


class DemandStackModel(_PersistableModel, HasPredictionCol):
    """Adds each ensemble member's final-step demand forecast, and their blend as the prediction."""

    fitted: Ensemble

    def _transform(self, df: DataFrame) -> DataFrame:
        scored_df = self.fitted.forecast(df)
        prediction = scored_df[BLEND].alias(self.getPredictionCol())
        return scored_df.select(
            *map(quote, df.columns), *self.fitted.members, prediction
        )

    def save_fitted(self, location: Location) -> None:
        """Save the ensemble."""
        save_ensemble(self.fitted, location)

    def load_fitted(self, location: Location) -> None:
        """Load the ensemble written by ``save_fitted``."""
        self.fitted = load_ensemble(location, self.getSettings())
