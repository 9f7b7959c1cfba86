"""The monthly panel: one row per item and period.

Raw rows are always aggregated first, using partial aggregation. Even a heavily skewed item then
has at most one row per period, so downstream work per item is bounded by the number of periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import ITEM_CODE_COL, ITEM_COL, KEY_COLS, PERIOD_COLS
from shelfcast.functions.periods import period_columns, period_number
from shelfcast.functions.sql import apply_template
from shelfcast.functions.values import FINITE_OR_NULL
from shelfcast.operators.cleaning import valid_rows
from shelfcast.operators.spine import Spine


def mean_columns(value_cols: Sequence[str]) -> list[Column]:
    """Build aggregate expressions that average each column's finite values and keep its name."""
    return apply_template(f"avg({FINITE_OR_NULL})", value_cols)


def aggregate_panel(
    df: DataFrame, value_cols: Sequence[str], extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Average the valid rows by item, period and any extra grouping keys."""
    return valid_rows(df).groupBy(*KEY_COLS, *extra_keys).agg(*mean_columns(value_cols))


def aggregate_panel_with_counts(sales: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Aggregate sales into a panel, with each key's input row count in ``source_rows``."""
    source_rows = F.count("*").alias("source_rows")
    return valid_rows(sales).groupBy(KEY_COLS).agg(*mean_columns(measures), source_rows)


def item_series(
    panel: DataFrame, time_col: Column, value_cols: Sequence[str]
) -> DataFrame:
    """Return one row per item, with a ``series`` map from time to a struct of values."""
    entries = F.collect_list(F.struct(time_col, F.struct(*value_cols)))
    return panel.groupBy(ITEM_COL).agg(F.map_from_entries(entries).alias("series"))


def pad_periods(
    panel: DataFrame,
    spine: Spine,
    measures: Sequence[str],
    pad_value: float | None = None,
) -> DataFrame:
    """Pad the panel to one row per item and spine period; ``observed`` is false for added rows."""
    dense_df = (
        item_series(panel, period_number(), measures)
        .withColumn("period", F.explode(spine.as_array()))
        .withColumns(period_columns(F.col("period")))
        .withColumn("reported", F.try_element_at("series", F.col("period")))
    )
    is_observed = F.col("reported").isNotNull()
    values = [
        F.when(is_observed, dense_df.reported[m]).otherwise(pad_value).alias(m)
        for m in measures
    ]
    return dense_df.select(*KEY_COLS, *values, is_observed.alias("observed"))


def drop_padding(padded_df: DataFrame) -> DataFrame:
    """Drop the rows and the ``observed`` flag added by ``pad_periods``."""
    return padded_df.filter("observed").drop("observed")


def pad_codes(
    encoded_df: DataFrame,
    codes: DataFrame,
    spine: Spine,
    measures: Sequence[str],
    pad_value: float = 0.0,
) -> DataFrame:
    """Add a row for each missing (item code, period) pair, flagged ``padded`` with a null item."""
    observed_keys = encoded_df.select(ITEM_CODE_COL, period_number().alias("period"))
    missing_keys = (
        observed_keys.unionByName(codes.select(ITEM_CODE_COL), allowMissingColumns=True)
        .groupBy(ITEM_CODE_COL)
        .agg(F.collect_set("period").alias("present"))
        .select(
            ITEM_CODE_COL,
            F.explode(F.array_except(spine.as_array(), "present")).alias("period"),
        )
        .withColumns(period_columns(F.col("period")))
    )
    padding_df = missing_keys.select(
        *PERIOD_COLS,
        ITEM_CODE_COL,
        *(F.lit(pad_value).alias(m) for m in measures),
        F.lit(True).alias("padded"),
    )
    observed_df = encoded_df.select(
        *PERIOD_COLS, ITEM_CODE_COL, ITEM_COL, *measures, F.lit(False).alias("padded")
    )
    return observed_df.unionByName(padding_df, allowMissingColumns=True)
