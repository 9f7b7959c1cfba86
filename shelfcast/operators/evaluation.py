"""Error metrics for DataFrames with ``label`` and ``preds`` columns.

A row counts as a pair only if both values are non-null. Missing values are not imputed for
scoring, except in ``score_against_actuals``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import (
    LOOKBACK_INDEX_COL,
    FOLD_COL,
    ITEM_COL,
    LABEL_COL,
    PREDICTIONS_COL,
    TIME_STEP_COL,
)
from shelfcast.functions.errors import ErrorMetric, absolute_error
from shelfcast.functions.sql import apply_template, apply_template_as_struct
from shelfcast.functions.values import or_zero
from shelfcast.operators.medians import group_medians


def mean_errors(
    df: DataFrame, by: Sequence[str], metrics: Mapping[str, ErrorMetric]
) -> DataFrame:
    """Compute ``pair_count`` and ``mean_error`` per group and ``criterion`` in a single pass."""
    label = F.col(LABEL_COL)
    preds = F.col(PREDICTIONS_COL)
    is_pair = label.isNotNull() & preds.isNotNull()
    results = [
        F.struct(
            F.lit(name).alias("criterion"),
            F.count_if(is_pair).alias("pair_count"),
            F.avg(F.when(is_pair, metric(label, preds).cast("double"))).alias(
                "mean_error"
            ),
        )
        for name, metric in metrics.items()
    ]
    per_group = df.groupBy(*by).agg(F.array(*results).alias("results"))
    return per_group.select(*by, F.inline("results"))


def mean_absolute_errors(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``pair_count`` and ``mae`` per group. The MAE is null for groups with no pairs."""
    report = mean_errors(df, by, {"absolute": absolute_error})
    return report.select(*by, "pair_count", F.col("mean_error").alias("mae"))


def with_pooled_error(
    report: DataFrame, by: Sequence[str], error_col: str, output_col: str
) -> DataFrame:
    """Add the report's mean error at a coarser grain, weighted by ``pair_count``."""
    window = Window.partitionBy(*by)
    error_sum = F.sum(F.col(error_col) * F.col("pair_count")).over(window)
    return report.withColumn(
        output_col, F.try_divide(error_sum, F.sum("pair_count").over(window))
    )


def block_means(
    df: DataFrame,
    by: Sequence[str],
    *extra_aggs: Column,
    values: Sequence[str] = (LABEL_COL, PREDICTIONS_COL),
) -> DataFrame:
    """Average labels and predictions per group, item and block of origins (``lookback_ix``)."""
    return df.groupBy(*by, ITEM_COL, LOOKBACK_INDEX_COL).agg(
        F.count("*").cast("int").alias("origin_count"),
        *apply_template("avg({0})", values),
        *extra_aggs,
    )


def pooled_errors(steps_df: DataFrame, by: Sequence[str], lookback: int) -> DataFrame:
    """Compute each group's MAE over all steps, for single origins (``lookback`` 1) and block means.

    The block aggregation also sums the per-origin errors, so both metrics share one scan.
    """
    error = absolute_error(F.col(LABEL_COL), F.col(PREDICTIONS_COL))
    origin_aggs = F.count(error).alias("_pairs"), F.sum(error).alias("_errors")

    def build_mae_struct(length: int, pair_count: Column, error_sum: Column) -> Column:
        mae = F.try_divide(error_sum, pair_count).alias("mae")
        return F.struct(
            F.lit(length).alias("lookback"), pair_count.alias("pair_count"), mae
        )

    results = F.array(
        build_mae_struct(1, F.sum("_pairs"), F.sum("_errors")),
        build_mae_struct(lookback, F.count(error), F.sum(error)),
    )
    per_group = (
        block_means(steps_df, [*by, TIME_STEP_COL], *origin_aggs)
        .groupBy(*by)
        .agg(results.alias("results"))
    )
    return per_group.select(*by, F.inline("results"))


def median_baselines(df: DataFrame, labels: Sequence[str], num_folds: int) -> DataFrame:
    """Score a baseline that predicts the out-of-fold median, per ``label_name`` and fold.

    Returns ``baseline_mae`` and the labelled row counts ``val_rows`` and ``train_rows``.
    """
    other_folds = F.explode(
        F.array_remove(F.lit(list(range(num_folds))), F.col(FOLD_COL))
    )
    medians = group_medians(
        df.select(other_folds.alias(FOLD_COL), *labels), FOLD_COL, labels
    )
    # Safe to broadcast: one row per fold.
    baselines = F.broadcast(
        medians.select(
            FOLD_COL, apply_template_as_struct("{0}", labels).alias("_median")
        )
    )
    results = [
        F.struct(
            F.lit(name).alias("label_name"),
            F.count(name).alias("val_rows"),
            F.avg(absolute_error(F.col(name), F.col("_median")[name])).alias(
                "baseline_mae"
            ),
        )
        for name in labels
    ]
    all_folds = df.sparkSession.range(num_folds, numPartitions=1).selectExpr(
        f"int(id) AS {FOLD_COL}"
    )
    return (
        df.join(baselines, FOLD_COL, "left")
        .unionByName(all_folds, allowMissingColumns=True)
        .groupBy(FOLD_COL)
        .agg(F.array(*results).alias("results"))
        .select(FOLD_COL, F.inline("results"))
        .withColumn(
            "train_rows",
            F.expr("sum(val_rows) OVER (PARTITION BY label_name) - val_rows"),
        )
    )


def score_against_actuals(df: DataFrame) -> DataFrame:
    """Score forecasts against actuals, treating a missing actual as zero sales as planners do."""
    actual = or_zero(LABEL_COL)
    return df.withColumns(
        {
            "actual": actual,
            "actual_missing": F.isnull(LABEL_COL),
            "absolute_error": absolute_error(actual, F.col(PREDICTIONS_COL)),
        }
    ).drop(LABEL_COL)
