"""Cross-validation folds grouped by period, so no month is in both training and validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import FOLD_COL, MONTH_COL, PERIOD_COLS, YEAR_COL
from shelfcast.functions.sql import quote
from shelfcast.operators.joins import join_lookup

_SMALLEST_FOLD_SQL = "int(array_position(state.loads, array_min(state.loads))) - 1"

# Greedily assigns a fold to each of the ``periods``; ``loads`` tracks the row count per fold.
_ASSIGN_FOLDS_SQL = f"""aggregate(
    periods,
    struct(array_repeat(0L, {{folds}}) AS loads, cast(array() AS array<int>) AS dealt),
    (state, period) -> struct(
        transform(state.loads, (load, fold) -> load + if(fold = {_SMALLEST_FOLD_SQL}, period.size, 0))
            AS loads,
        array_append(state.dealt, {_SMALLEST_FOLD_SQL}) AS dealt),
    state -> state.dealt)"""


def assign_folds(df: DataFrame, num_folds: int, by: Sequence[str] = ()) -> DataFrame:
    """Assign each period to a fold, separately for each ``by`` group.

    Periods are assigned largest first, each to the fold with the fewest rows so far. Ties go to
    the earlier period and the lower fold. Only per-period row counts are collected into one task.
    """
    return (
        df.groupBy(*by, *PERIOD_COLS)
        .agg(F.count("*").alias("size"))
        .groupBy(*by)
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(-size, {YEAR_COL}, {MONTH_COL}, size))) AS periods"
            )
        )
        .withColumn(FOLD_COL, F.expr(_ASSIGN_FOLDS_SQL.format(folds=num_folds)))
        .select(*by, F.inline(F.arrays_zip("periods", FOLD_COL)))
        .select(*by, *(f"periods.{name}" for name in PERIOD_COLS), FOLD_COL)
    )


def with_folds(df: DataFrame, num_folds: int, by: Sequence[str] = ()) -> DataFrame:
    """Add the fold assigned to each row's period."""
    joined_df = join_lookup(df, assign_folds(df, num_folds, by), [*by, *PERIOD_COLS])
    return joined_df.selectExpr(*map(quote, df.columns), FOLD_COL)


def split_fold(df: DataFrame, fold: int) -> tuple[DataFrame, DataFrame]:
    """Return the training and validation sets, holding out ``fold`` for validation."""
    return df.filter(f"{FOLD_COL} != {fold}"), df.filter(f"{FOLD_COL} = {fold}")


def describe_folds(df: DataFrame) -> DataFrame:
    """Return each period's fold and row count, with the fold's validation and training sizes."""
    period_counts = df.groupBy(*PERIOD_COLS, FOLD_COL).agg(
        F.count("*").alias("row_count")
    )
    val_counts = period_counts.withColumn(
        "val_rows", F.sum("row_count").over(Window.partitionBy(FOLD_COL))
    )
    total_rows = period_counts.agg(F.sum("row_count")).scalar()
    return val_counts.withColumn("train_rows", total_rows - F.col("val_rows"))
