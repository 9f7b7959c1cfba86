"""Score request CSV files with a saved ensemble, without refitting or reading any sales data.

Each file has its own forecast origin: the month before its earliest request. All files are scored
in one query plan, and each item is scored once per origin, however many files request it.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import FORECAST_COL, FORECAST_ID_COL, ITEM_COL
from shelfcast.functions.periods import period_number
from shelfcast.operators.context import ORIGIN, PLACEHOLDER
from shelfcast.operators.csv_validation import (
    ACCEPTED,
    VERDICT,
    validate_lines,
    rejected_lines,
)
from shelfcast.operators.joins import join_lookup
from shelfcast.plans.forecasting import forecast_at_origins
from shelfcast.plans.preparation import ScoringState, load_settings
from shelfcast.plans.training import load_ensemble
from shelfcast.sources.csv_lines import REQUESTS_FOLDER, read_files
from shelfcast.sources.forecast_csv import blended_forecast_name, write_forecasts
from shelfcast.sources.location import Location
from shelfcast.sources.stored_table import StoredTable
from shelfcast.sources.workspace import materialize, scratch_scope

FILE_NAME = "file_name"


def score_request_csv(
    spark: SparkSession, request_csv: str, model_dir: str, output_dir: str
) -> DataFrame:
    """Run ``score_request_files`` on a single CSV file or a directory of CSV files."""
    model_location = Location(spark, model_dir)
    lines_df = read_files(
        spark, [request_csv], load_settings(model_location).multiline_csv
    )
    requests_df = lines_df.withColumn("folder", F.lit(REQUESTS_FOLDER))
    return score_request_files(requests_df, model_location, Location(spark, output_dir))


def score_request_files(
    lines_df: DataFrame, model_location: Location, output: Location
) -> DataFrame:
    """Write one forecast per file that has a valid request, and quarantine the rejected lines.

    Returns one row per ``file_name`` and item. ``placeholder`` flags items with no row in the
    saved context at the file's origin, whose forecasts are based on the saved medians instead.
    """
    state = ScoringState.load(model_location)
    ensemble = load_ensemble(model_location, state.settings)
    with scratch_scope() as persist_result:
        validated_df = validate_lines(lines_df, REQUESTS_FOLDER, ())
        StoredTable(output / "rejected_lines", [FILE_NAME, "line_no"]).add(
            rejected_lines(validated_df)
        )
        requests_df = materialize(
            _items_and_origins(validated_df.filter(F.col(VERDICT) == ACCEPTED))
        )
        forecast_df = forecast_at_origins(
            state, ensemble, requests_df.select(ITEM_COL, ORIGIN).distinct()
        )
        is_placeholder = (F.col("observed_periods") == 0).alias(PLACEHOLDER)
        scored_df = requests_df.join(forecast_df, [ITEM_COL, ORIGIN])
        result_df = persist_result(
            scored_df.select(
                FILE_NAME, ITEM_COL, FORECAST_ID_COL, is_placeholder, FORECAST_COL
            )
        )
    build_file_name = partial(blended_forecast_name, ensemble.blended_mae)
    write_forecasts(result_df, FILE_NAME, build_file_name, output)
    return result_df


def _items_and_origins(requests_df: DataFrame) -> DataFrame:
    origins_df = requests_df.groupBy(FILE_NAME).agg(
        (F.min(period_number()) - 1).alias(ORIGIN)
    )
    return join_lookup(
        requests_df.select(FILE_NAME, ITEM_COL).distinct(), origins_df, [FILE_NAME]
    )
