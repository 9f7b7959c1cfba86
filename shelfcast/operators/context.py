"""Build the rows to score from forecast requests.

The *context* holds the feature rows of the ``lookback`` months ending at the forecast origin. A
requested item without such a row gets a null placeholder, which is then imputed with medians.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import (
    FORECAST_ID_COL,
    ITEM_COL,
    KEY_COLS,
    MONTH_COL,
    TIME_STEP_COL,
    YEAR_COL,
)
from shelfcast.functions.periods import (
    between_periods,
    forecast_id,
    period_columns,
    period_number,
)
from shelfcast.operators.cleaning import valid_rows
from shelfcast.operators.imputation import ITEM_MEDIANS, Medians
from shelfcast.operators.ranking import with_position
from shelfcast.operators.spine import MAX_PERIODS
from shelfcast.settings import Settings
from shelfcast.sources.location import Location
from shelfcast.sources.stored_table import StoredTable

ORIGIN = "origin"
PLACEHOLDER = "placeholder"
REQUESTED = "requested"

CONTEXT = "context"
# Stored tables used for item lookups during scoring.
ITEM_TABLES = (CONTEXT, ITEM_MEDIANS)


def distinct_items(df: DataFrame) -> DataFrame:
    """Return the distinct items that have a valid row."""
    return valid_rows(df).select(ITEM_COL).distinct()


def request_origin(requests_df: DataFrame) -> int:
    """Return the period before the earliest valid request.

    With no valid requests there is nothing to forecast; a far-future period keeps the context empty.
    """
    min_period = valid_rows(requests_df).agg(F.min(period_number())).first()[0]
    return MAX_PERIODS if min_period is None else min_period - 1


def restrict_to_requested(df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Filter to the items that have a valid request for any month."""
    return df.join(distinct_items(requests_df), ITEM_COL, "left_semi")


def unseen_items(requests_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Return requested items with no sales, with their requested period count and first period."""
    unseen_df = (
        valid_rows(requests_df)
        .groupBy(ITEM_COL)
        .agg(F.collect_set(period_number()).alias("periods"))
        .join(distinct_items(sales_df), ITEM_COL, "left_anti")
    )
    first_period_cols = period_columns(F.array_min("periods"))
    return unseen_df.select(
        ITEM_COL,
        F.size("periods").cast("long").alias("requested_periods"),
        first_period_cols[YEAR_COL].alias("first_year"),
        first_period_cols[MONTH_COL].alias("first_month"),
    )


def context_window(panel_df: DataFrame, origin: int, lookback: int) -> DataFrame:
    """The rows of the ``lookback`` calendar months that end with the origin."""
    return panel_df.filter(between_periods(origin - lookback + 1, origin))


def extend_context(
    panel_df: DataFrame, items_df: DataFrame, origin: int, lookback: int
) -> DataFrame:
    """Return the context window, plus a placeholder per month for each item missing from it.

    The ``requested`` column flags the rows of the given items.
    """
    context_df = context_window(panel_df, origin, lookback)
    joined_df = context_df.join(
        items_df.withColumn(REQUESTED, F.lit(True)), ITEM_COL, "full"
    )
    is_missing = F.col(YEAR_COL).isNull()
    window_periods = F.sequence(F.lit(origin - lookback + 1), F.lit(origin)).cast(
        "array<bigint>"
    )
    periods = F.when(is_missing, window_periods).otherwise(F.array(period_number()))
    return (
        joined_df.withColumns(
            {PLACEHOLDER: is_missing, REQUESTED: F.col(REQUESTED).isNotNull()}
        )
        .withColumn("_period", F.explode(periods))
        .withColumns(period_columns(F.col("_period")))
        .select(*panel_df.columns, PLACEHOLDER, REQUESTED)
    )


def context_at_origins(
    panel_df: DataFrame, item_origins_df: DataFrame, lookback: int
) -> DataFrame:
    """Return the context rows of each distinct item and ``origin``, or placeholders if none exist."""
    start_period = F.col(ORIGIN) - lookback + 1
    end_period = F.col(ORIGIN)
    join_condition = (F.col(ITEM_COL) == F.col("_item")) & period_number().between(
        start_period, end_period
    )
    joined_df = item_origins_df.join(
        panel_df.withColumnRenamed(ITEM_COL, "_item"), join_condition, "left"
    )
    is_missing = F.col(YEAR_COL).isNull()
    periods = F.when(is_missing, F.sequence(start_period, end_period)).otherwise(
        F.array(period_number())
    )
    return (
        joined_df.withColumn(PLACEHOLDER, is_missing)
        .withColumn("_period", F.explode(periods))
        .withColumns(period_columns(F.col("_period")))
        .select(*panel_df.columns, ORIGIN, PLACEHOLDER)
    )


def read_context(location: Location, items_df: DataFrame) -> tuple[DataFrame, Medians]:
    """Read the stored context and medians of the given items, scanning only their buckets."""
    return StoredTable(location / CONTEXT).read(items=items_df), Medians.load(
        location, items_df
    )


def scoring_rows(
    panel_df: DataFrame,
    items_df: DataFrame,
    origin: int,
    medians: Medians,
    columns: Sequence[str],
    lookback: int = 1,
) -> DataFrame:
    """Return the given items' context rows and placeholders, with ``columns`` median-imputed."""
    extended_df = extend_context(
        panel_df.select(*KEY_COLS, *columns), items_df, origin, lookback
    )
    requested_df = extended_df.filter(REQUESTED).select(
        ITEM_COL, MONTH_COL, YEAR_COL, PLACEHOLDER, *columns
    )
    return medians.fill(requested_df, columns)


def forecast_calendar(requests_df: DataFrame, settings: Settings) -> DataFrame:
    """Return each requested item's context and forecast months, ranked by item and then period."""
    items_df = with_position(distinct_items(requests_df), [ITEM_COL], "_item_position")
    offset = F.col("_offset")
    month_offsets = F.explode(
        F.sequence(F.lit(1 - settings.lookback), F.lit(settings.horizon))
    )
    rows_per_item = settings.lookback + settings.horizon
    rank = F.col("_item_position") * rows_per_item + offset + settings.lookback
    return (
        items_df.withColumn("_offset", month_offsets)
        .withColumns(period_columns(offset + request_origin(requests_df)))
        .select(
            *KEY_COLS,
            F.when(offset > 0, "forecast").otherwise("context").alias("role"),
            F.when(offset > 0, offset - 1).alias(TIME_STEP_COL),
            forecast_id().alias(FORECAST_ID_COL),
            rank.alias("row_rank"),
        )
    )
