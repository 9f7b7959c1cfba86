"""Features and labels for the monthly panel.

Labels and rolling medians measure offsets by spine position, which handles gaps in an item's
series without padding. They all share one shuffle and one sort by item.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import (
    LOOKBACK_INDEX_COL,
    ITEM_CODE_COL,
    ITEM_COL,
    MONTH_COL,
    PERIOD_COLS,
    YEAR_COL,
    label,
    relative_col_name,
    rolling,
)
from shelfcast.functions.periods import period_number
from shelfcast.functions.seasonal import SEASONAL_COLS, build_seasonal_features
from shelfcast.functions.sql import (
    apply_template_as_array,
    quote,
    rewrite,
    sql,
    apply_template_as_struct,
)
from shelfcast.functions.values import FINITE_OR_NULL, median_if_complete
from shelfcast.operators.cleaning import prune_sales, valid_rows
from shelfcast.operators.medians import period_medians
from shelfcast.operators.panel import aggregate_panel
from shelfcast.operators.spine import Spine
from shelfcast.operators.vocabulary import encode, mask_unknown
from shelfcast.settings import Settings

# The month used to derive a row's seasonal features, or null if they are masked.
SEASON = "season"

_TIME = "_time"
_SERIES_WINDOW = f"PARTITION BY {ITEM_COL} ORDER BY {_TIME}"


def raw_period_medians(
    sales: DataFrame, spine: Spine, measures: Sequence[str]
) -> DataFrame:
    """Compute each period's medians over the raw rows, without deduplicating them."""
    return period_medians(valid_rows(prune_sales(sales, measures)), measures, spine)


def with_relative_values(
    df: DataFrame, medians: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Add each measure's ratio to its period's median; null where that median is 0."""
    # Safe to broadcast: one row per spine period.
    divisors = F.broadcast(
        medians.select(
            *PERIOD_COLS, apply_template_as_struct("{0}", measures).alias("_median")
        )
    )
    ratios = {
        relative_col_name(m): sql("try_divide({0}, _median.{0})", m) for m in measures
    }
    ratios_df = df.join(divisors, PERIOD_COLS, "left").withColumns(ratios)
    return rewrite(ratios_df.select(*df.columns, *ratios), FINITE_OR_NULL, ratios)


def with_labels(panel: DataFrame, spine: Spine, settings: Settings) -> DataFrame:
    """Add label columns holding the item's measures in subsequent spine periods.

    With a lookback above 1, the spine is split into blocks of that length. Each row then gets its
    block index and the labels for the periods after the end of its block.
    """
    return _add_labels(panel.withColumn(_TIME, spine.position()), settings).drop(_TIME)


def labelled_panel(sales: DataFrame, spine: Spine, settings: Settings) -> DataFrame:
    """Aggregate raw sales into a panel and add its labels."""
    return with_labels(aggregate_panel(sales, settings.measures), spine, settings)


def with_rolling_medians(
    panel: DataFrame, spine: Spine, settings: Settings
) -> DataFrame:
    """Add per-item medians over trailing spine periods; null if any period has no value."""
    return _add_rolling_medians(
        panel.withColumn(_TIME, spine.position()), settings
    ).drop(_TIME)


def with_labels_and_rolling_medians(
    panel: DataFrame, spine: Spine, settings: Settings
) -> DataFrame:
    """Combine ``with_labels`` and ``with_rolling_medians`` using a single sort."""
    labelled_df = _add_labels(panel.withColumn(_TIME, spine.position()), settings)
    return _add_rolling_medians(labelled_df, settings).drop(_TIME)


def latest_state(panel: DataFrame, settings: Settings) -> DataFrame:
    """Each item's own latest row, with its rolling medians over calendar months."""
    return (
        _add_rolling_medians(panel.withColumn(_TIME, period_number()), settings)
        .withColumn(
            "_is_latest", F.expr(f"lead({_TIME}) OVER ({_SERIES_WINDOW}) IS NULL")
        )
        .filter("_is_latest")
        .drop("_is_latest", _TIME)
    )


def latest_window_rows(panel: DataFrame, settings: Settings) -> DataFrame:
    """Return the rows needed for the rolling medians of each item's latest calendar month."""
    age = F.max(period_number()).over(Window.partitionBy(ITEM_COL)) - period_number()
    return (
        panel.withColumn("_age", age)
        .filter(F.col("_age") <= settings.window_reach)
        .drop("_age")
    )


def series_features(
    panel: DataFrame, raw_medians: DataFrame, spine: Spine, settings: Settings
) -> DataFrame:
    """Add relative values, labels and rolling medians to a panel.

    The mean of a key's raw ratios equals its mean divided by the period's median, so the ratios
    are computed after the raw rows have been aggregated.
    """
    df = with_labels_and_rolling_medians(panel, spine, settings)
    return with_relative_values(df, raw_medians, settings.measures)


def compact_features(
    panel: DataFrame,
    raw_medians: DataFrame,
    vocabulary: DataFrame,
    spine: Spine,
    settings: Settings,
) -> DataFrame:
    """Compute ``series_features``, add item codes and mask the features of unknown items.

    The ``SEASON`` column is a placeholder for all seasonal features until ``expand_features``.
    """
    masked_cols = [
        *settings.measures,
        *settings.relative_columns,
        *settings.rolling_columns,
        SEASON,
    ]
    if settings.mask_labels:
        masked_cols += settings.label_columns
    encoded_df = encode(
        series_features(panel, raw_medians, spine, settings), vocabulary
    )
    return mask_unknown(encoded_df.withColumn(SEASON, F.col(MONTH_COL)), masked_cols)


def expand_features(
    compact_df: DataFrame, spine: Spine, settings: Settings
) -> DataFrame:
    """Add the seasonal features and select the columns in output schema order."""
    columns = [
        *(ITEM_COL, MONTH_COL, YEAR_COL),
        *settings.measures,
        *settings.relative_columns,
        *settings.label_columns,
        *SEASONAL_COLS,
        *settings.rolling_columns,
        ITEM_CODE_COL,
        *([LOOKBACK_INDEX_COL] if settings.lookback > 1 else []),
    ]
    expanded_df = compact_df.withColumns(build_seasonal_features(spine.months, SEASON))
    return expanded_df.selectExpr(*map(quote, columns))


def compact_sales_features(
    sales: DataFrame, vocabulary: DataFrame, spine: Spine, settings: Settings
) -> DataFrame:
    """Compute ``compact_features`` from raw sales."""
    medians = raw_period_medians(sales, spine, settings.measures)
    panel = aggregate_panel(sales, settings.measures)
    return compact_features(panel, medians, vocabulary, spine, settings)


def build_features(
    sales: DataFrame, vocabulary: DataFrame, spine: Spine, settings: Settings
) -> DataFrame:
    """Build the full feature panel from raw sales, without imputing nulls."""
    compact_df = compact_sales_features(sales, vocabulary, spine, settings)
    return expand_features(compact_df, spine, settings)


def periods_required_for(
    periods: Collection[int], spine: Spine, settings: Settings
) -> list[int]:
    """Return the periods whose sales are needed for the given periods' features and labels."""
    return spine.around(
        periods, before=settings.window_reach, after=settings.label_reach
    )


def periods_affected_by(
    periods: Collection[int], spine: Spine, settings: Settings
) -> list[int]:
    """Return the periods whose features and labels depend on sales in the given periods."""
    return spine.around(
        periods, before=settings.label_reach, after=settings.window_reach
    )


def _add_labels(indexed_df: DataFrame, settings: Settings) -> DataFrame:
    lookback = settings.lookback

    def build_label(measure: str, step: int) -> Column:
        """Offset the label from the block's end, which is 0 to ``lookback - 1`` periods ahead."""
        lead_exprs = [
            f"max({{0}}) OVER ({_SERIES_WINDOW} RANGE BETWEEN {lead} FOLLOWING AND {lead} FOLLOWING)"
            for lead in range(step + lookback, step, -1)
        ]
        selected_lead = f"array({', '.join(lead_exprs)})[{_TIME} % {lookback}]"
        return sql(lead_exprs[0] if lookback == 1 else selected_lead, measure)

    columns = {
        label(m, h): build_label(m, h)
        for m in settings.measures
        for h in settings.steps
    }
    if lookback > 1:
        columns[LOOKBACK_INDEX_COL] = F.expr(f"int({_TIME} DIV {lookback})")
    return indexed_df.withColumns(columns)


def _add_rolling_medians(indexed_df: DataFrame, settings: Settings) -> DataFrame:
    """Add rolling medians from shared lag columns. Assumes at most one row per item and time."""

    def get_lag_name(name: str, offset: int) -> str:
        return f"_{name}_{offset}_before" if offset else name

    def build_window_array(measure: str, length: int) -> Column:
        names = [get_lag_name(measure, offset) for offset in range(length)]
        is_contiguous = f"{get_lag_name(_TIME, length - 1)} = {_TIME} - {length - 1}"
        is_complete = " AND ".join(
            [is_contiguous, *(f"{quote(n)} IS NOT NULL" for n in names)]
        )
        return F.when(
            F.expr(is_complete),
            F.sort_array(apply_template_as_array("coalesce({0}, 0)", names)),
        )

    lags = [
        (m, offset + 1)
        for m in settings.measures
        for offset in range(settings.window_reach)
    ]
    lags += [(_TIME, length - 1) for length in settings.windows if length > 1]
    lag_cols = {
        get_lag_name(c, n): sql(f"lag({{0}}, {n}) OVER ({_SERIES_WINDOW})", c)
        for c, n in lags
    }
    windows = {
        rolling(m, n): (m, n) for m in settings.measures for n in settings.windows
    }
    window_arrays = {
        name: build_window_array(*window) for name, window in windows.items()
    }
    windowed_df = (
        indexed_df.withColumns(lag_cols).withColumns(window_arrays).drop(*lag_cols)
    )
    return windowed_df.withColumns(
        {c: median_if_complete(c, n) for c, (_, n) in windows.items()}
    )
