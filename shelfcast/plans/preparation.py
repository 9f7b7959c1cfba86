"""Feature engineering job: build the training table and scoring state from raw sales."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfcast.functions.periods import is_on_or_after, period_to_year_month
from shelfcast.functions.seasonal import (
    compute_seasonal_medians,
    build_seasonal_features,
)
from shelfcast.operators.cleaning import DataDictionary, invalid_rows, prune_sales
from shelfcast.operators.context import CONTEXT, ITEM_TABLES, scoring_rows, read_context
from shelfcast.operators.features import SEASON, compact_sales_features, expand_features
from shelfcast.operators.imputation import Imputation, Medians, fit_imputation
from shelfcast.operators.selection import Components
from shelfcast.operators.spine import Spine
from shelfcast.operators.vocabulary import fit_vocabulary
from shelfcast.settings import Settings
from shelfcast.sources.location import Location
from shelfcast.sources.small_tables import collect_bounded, create_local_dataframe
from shelfcast.sources.stored_table import StoredTable, read_tables, replace_tables

_STATE_TABLES = ("vocabulary", CONTEXT, "selected_features")

# Written after all tables, so it also serves as the job's completion marker.
_SUMMARY = "preparation.json"


@dataclass(frozen=True)
class ScoringState:
    """Preprocessing state fitted on the sales data. Scoring needs no other history.

    ``context`` holds the unimputed feature rows from period ``context_start`` onwards. A loaded
    state has ``home`` set to its storage location and reads only the requested items' buckets.
    """

    settings: Settings
    vocabulary: DataFrame
    medians: Medians
    context: DataFrame
    context_start: int
    selected: Sequence[str]
    home: Location | None = None

    @property
    def inputs(self) -> list[str]:
        """The input columns of the base models, in table order."""
        input_cols = {*self.selected, *self.settings.fixed_inputs}
        return [name for name in self.settings.features if name in input_cols]

    def rows_to_score(self, items: DataFrame, origin: int) -> DataFrame:
        """Return each item's imputed features for the lookback window ending at ``origin``."""
        lookback = self.settings.lookback
        if origin - lookback + 1 < self.context_start:
            year, month = period_to_year_month(origin)
            raise ValueError(
                f"the stored context is too recent for a forecast from {month}/{year}"
            )
        context_df, medians = self.tables_for(items)
        return scoring_rows(
            context_df, items, origin, medians, self.settings.value_features, lookback
        )

    def tables_for(self, items: DataFrame) -> tuple[DataFrame, Medians]:
        """Return the context and medians covering the given items."""
        return (
            read_context(self.home, items)
            if self.home
            else (self.context, self.medians)
        )

    def features_of(self, sales: DataFrame) -> DataFrame:
        """Build the feature panel for ``sales`` with the fitted masking, scaling and imputation."""
        settings = self.settings
        fitted_spine = Spine.of_dated(self.medians.periods)
        compact_df = compact_sales_features(
            sales, self.vocabulary, Spine.of(sales), settings
        )
        label_cols = settings.label_columns if settings.impute_labels else []
        panel_df = expand_features(compact_df, fitted_spine, settings)
        return self.medians.fill(panel_df, [*settings.value_features, *label_cols])

    def save(self, location: Location, **extra_tables: DataFrame) -> None:
        """Save the vocabulary, medians, context, selected features, settings and extra tables."""
        selected_df = create_local_dataframe(
            location.spark, [(name,) for name in self.selected], "feature string"
        )
        tables = dict(zip(_STATE_TABLES, (self.vocabulary, self.context, selected_df)))
        replace_tables(
            location, {**tables, **self.medians.tables(), **extra_tables}, ITEM_TABLES
        )
        summary = {
            "settings": self.settings.to_dict(),
            "context_start": self.context_start,
        }
        (location / _SUMMARY).write_text(json.dumps(summary, indent=2))

    @classmethod
    def load(cls, location: Location) -> ScoringState:
        """Load a scoring state written by ``save``."""
        summary = json.loads((location / _SUMMARY).read_text())
        settings = Settings.from_dict(summary["settings"])
        vocabulary, context_df, selected_df = read_tables(location, _STATE_TABLES)
        selected = [
            name
            for [name] in collect_bounded(
                selected_df, len(settings.features), "features"
            )
        ]
        medians = Medians.load(location)
        context_start = summary["context_start"]
        return cls(
            settings, vocabulary, medians, context_df, context_start, selected, location
        )


@dataclass(frozen=True)
class TrainingSet:
    """The imputed feature panel and the scoring state fitted with it."""

    rows: DataFrame
    state: ScoringState

    def save(self, location: Location) -> None:
        """Save the training table and the scoring state."""
        self.state.save(location, training=self.rows)

    @classmethod
    def load(cls, location: Location) -> TrainingSet:
        """Load a training set written by ``save``."""
        return cls(
            StoredTable(location / "training").read(), ScoringState.load(location)
        )


def load_settings(location: Location) -> Settings:
    """Load the settings of a saved ``ScoringState`` without reading its tables."""
    return Settings.from_dict(json.loads((location / _SUMMARY).read_text())["settings"])


def filled_features(
    sales: DataFrame, vocabulary: DataFrame, spine: Spine, settings: Settings
) -> Imputation:
    """Build the feature panel from raw sales and impute missing values."""
    compact_df = compact_sales_features(sales, vocabulary, spine, settings)
    return fill_features(compact_df, spine, settings)


def fill_features(
    compact_df: DataFrame, spine: Spine, settings: Settings
) -> Imputation:
    """Impute nulls in the compact feature panel, including labels if ``impute_labels`` is set.

    Seasonal terms are present in either all or none of an item's rows, and are constant within a
    period. So only the month they derive from is imputed, which halves the columns to process.
    """
    columns = [
        *settings.measures,
        *settings.relative_columns,
        *settings.rolling_columns,
        SEASON,
    ]
    if settings.impute_labels:
        columns += settings.label_columns
    imputation = fit_imputation(compact_df, columns, spine, listed=[SEASON])
    medians = Medians(
        imputation.medians.items.withColumns(
            compute_seasonal_medians(spine.months, SEASON)
        ).drop(SEASON),
        imputation.medians.periods.withColumns(
            build_seasonal_features(spine.months, SEASON)
        ).drop(SEASON),
    )
    return Imputation(
        expand_features(imputation.unfilled, spine, settings),
        expand_features(imputation.filled, spine, settings),
        medians,
    )


def select_features(filled: DataFrame, settings: Settings) -> list[str]:
    """Return the distinct features selected from the leading principal components."""
    candidates = Components.fit(filled, settings.features).nominations(
        settings.components
    )
    return [candidate.feature for candidate in candidates if candidate.first_pick]


def prepare(
    sales: DataFrame,
    settings: Settings,
    vocabulary: DataFrame | None = None,
    origin: int | None = None,
) -> TrainingSet:
    """Fit the vocabulary, medians and feature selection on ``sales`` and build the training table.

    If ``vocabulary`` is given, it is used instead of fitting a new one. The context covers the
    latest periods, extended back as needed to forecast from an earlier ``origin``.
    """
    spine = Spine.of(sales)
    if vocabulary is None:
        vocabulary = fit_vocabulary(sales, settings)
    compact_df = compact_sales_features(sales, vocabulary, spine, settings)
    return prepare_features(compact_df, vocabulary, spine, settings, origin)


def prepare_features(
    compact_df: DataFrame,
    vocabulary: DataFrame,
    spine: Spine,
    settings: Settings,
    origin: int | None = None,
) -> TrainingSet:
    """Run the remaining steps of ``prepare`` on a precomputed compact feature panel."""
    imputation = fill_features(compact_df, spine, settings)
    context_start = spine.context_start(settings.lookback, origin)
    context_df = imputation.unfilled.filter(is_on_or_after(context_start))
    selected = select_features(imputation.filled, settings)
    state = ScoringState(
        settings, vocabulary, imputation.medians, context_df, context_start, selected
    )
    return TrainingSet(imputation.filled, state)


def run_preparation(
    sales: DataFrame,
    location: Location,
    settings: Settings,
    dictionary: DataDictionary | None = None,
    vocabulary: DataFrame | None = None,
    origin: int | None = None,
) -> TrainingSet:
    """Validate the sales, quarantine invalid rows, ``prepare`` the rest and save the result.

    If ``location`` already holds the output of a completed run, that output is returned instead.
    """
    if not (location / _SUMMARY).exists():
        pruned_df = prune_sales(sales, settings.measures, dictionary)
        StoredTable(location / "invalid_sales").replace(invalid_rows(pruned_df))
        prepare(pruned_df, settings, vocabulary, origin).save(location)
    training = TrainingSet.load(location)
    if training.state.settings != settings:
        raise ValueError(f"{location.path} was prepared with other settings")
    return training
