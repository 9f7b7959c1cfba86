"""Label, reshape and blend logged predictions.

A base log has a row per item, origin, ``family`` and ``measure``, with ``preds_<step>`` columns.
A meta log has a row per item, origin, ``base_family`` and ``meta_family``, with one ``preds``.
Both may contain duplicate keys, so they are averaged first. Values are always matched by key.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import (
    FAMILY_COL,
    FAMILY_PAIR_COLS,
    ITEM_COL,
    KEY_COLS,
    LABEL_COL,
    MEASURE_COL,
    PERIOD_COLS,
    PREDICTIONS_COL,
    TIME_STEP_COL,
    label,
    prediction_col_name,
)
from shelfcast.functions.periods import shift_period, is_on_or_after, period_number
from shelfcast.functions.sql import sql
from shelfcast.functions.values import FINITE_OR_NULL, is_finite
from shelfcast.operators.cleaning import valid_rows
from shelfcast.operators.panel import aggregate_panel, item_series
from shelfcast.operators.spine import Spine
from shelfcast.settings import Settings

# Target number of log rows and maximum number of sales rows per join task.
TASK_LOG_ROWS = 100_000
TASK_SALES_ROWS = 1_000_000


def log_step_column(step: int) -> str:
    """Return the name of the base log's prediction column for a step."""
    return f"{PREDICTIONS_COL}_{step}"


def unpivot_steps(
    df: DataFrame, keep: Sequence[str], step_cols: Mapping[str, Sequence[Column | str]]
) -> DataFrame:
    """Unpivot to one row per step. ``step_cols`` maps each output column to its per-step sources."""
    steps = F.arrays_zip(
        *(F.array(*sources).alias(name) for name, sources in step_cols.items())
    )
    exploded_df = df.select(*keep, F.posexplode(steps).alias(TIME_STEP_COL, "_values"))
    return exploded_df.select(*keep, TIME_STEP_COL, "_values.*")


def value_for_measure(columns: Mapping[str, str]) -> Column:
    """Return the value of the column mapped to the row's ``measure``."""
    return F.coalesce(
        *(sql(f"if({MEASURE_COL} = {m!r}, {{0}}, null)", c) for m, c in columns.items())
    )


def filter_measures(base_log: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Filter the log to valid rows for the given measures."""
    return valid_rows(base_log).filter(F.col(MEASURE_COL).isin(*measures))


def average_log(base_log: DataFrame, settings: Settings) -> DataFrame:
    """Average each step's finite predictions per item, origin, family and measure."""
    step_cols = [log_step_column(step) for step in settings.steps]
    return aggregate_panel(
        filter_measures(base_log, settings.measures),
        step_cols,
        [FAMILY_COL, MEASURE_COL],
    )


def pivot_measures(base_log: DataFrame, settings: Settings) -> DataFrame:
    """Pivot to one row per item, origin and family, with a prediction column per measure and step."""
    mean_exprs = [
        sql(
            f"avg(if({MEASURE_COL} = {m!r}, {FINITE_OR_NULL}, null)) AS {{1}}",
            log_step_column(h),
            prediction_col_name(m, h),
        )
        for m in settings.measures
        for h in settings.steps
    ]
    return (
        filter_measures(base_log, settings.measures)
        .groupBy(*KEY_COLS, FAMILY_COL)
        .agg(*mean_exprs)
    )


@dataclass(frozen=True)
class Actuals:
    """Actual sales used to label logged predictions, with the spine of the full history.

    Attributes:
        partitions: Partition count when repartitioning by item, or None to let Spark decide. Spark
            sizes partitions by compressed bytes and cannot anticipate the explode to a row per step.
    """

    sales: DataFrame
    spine: Spine
    partitions: int | None = None

    @classmethod
    def for_logs(cls, sales: DataFrame, *logs: DataFrame) -> Actuals:
        """Build the actuals for the logs, filtering sales to periods after the earliest origin."""
        origins_df = reduce(DataFrame.union, (log.select(PERIOD_COLS) for log in logs))
        first_origin, log_row_count = origins_df.agg(
            F.min(period_number()), F.count("*")
        ).first()
        spine = Spine.of(sales)
        parallelism = sales.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            log_row_count / TASK_LOG_ROWS,
            spine.row_count / TASK_SALES_ROWS,
            parallelism,
        )
        return cls(
            sales.filter(is_on_or_after((first_origin or 0) + 1)),
            spine,
            math.ceil(num_partitions),
        )

    def is_due(self, step: int) -> Column:
        """Return whether the history covers the step's target period for the row's origin."""
        return self.spine.position(months_later=1) + step < len(self.spine)

    def with_labels(self, df: DataFrame, settings: Settings) -> DataFrame:
        """Add all labels to rows aggregated per item and origin, even if the origin has no sales.

        Each item's series is joined once, as a map, rather than once per step.
        """
        measures = settings.measures
        panel_df = self._by_item(aggregate_panel(self.sales, measures))
        series_df = item_series(panel_df, self.spine.position(), measures)
        label_exprs = [
            sql(
                f"try_element_at(series, _next + {step}).{{0}} AS {{1}}",
                m,
                label(m, step),
            )
            for m in measures
            for step in settings.steps
        ]
        indexed_df = self._by_item(df).withColumn(
            "_next", self.spine.position(months_later=1)
        )
        return indexed_df.join(series_df, ITEM_COL, "left").select(
            *df.columns, *label_exprs
        )

    def with_demand_label(self, df: DataFrame, settings: Settings) -> DataFrame:
        """Add a ``label`` column with the item's demand at the final step from the row's origin."""
        labelled_df = self.with_labels(
            df, replace(settings, measures=(settings.demand,))
        )
        return labelled_df.select(
            *df.columns, F.col(settings.demand_label).alias(LABEL_COL)
        )

    def _by_item(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.partitions, ITEM_COL) if self.partitions else df


def labelled_steps(
    base_log: DataFrame, actuals: Actuals, settings: Settings
) -> DataFrame:
    """Return one row per item, origin, family, measure and step, with ``label`` and ``preds``."""
    labelled_df = actuals.with_labels(average_log(base_log, settings), settings)
    label_exprs = [
        value_for_measure({m: label(m, h) for m in settings.measures})
        for h in settings.steps
    ]
    step_cols = {
        LABEL_COL: label_exprs,
        PREDICTIONS_COL: [log_step_column(step) for step in settings.steps],
    }
    return unpivot_steps(labelled_df, [*KEY_COLS, FAMILY_COL, MEASURE_COL], step_cols)


def final_step_table(
    df: DataFrame, keep: Sequence[str], settings: Settings
) -> DataFrame:
    """Select the final step as ``<measure>_target`` and ``<measure>_preds`` for each measure."""
    step = settings.final_step
    columns = [
        F.col(source).alias(f"{m}_{suffix}")
        for m in settings.measures
        for source, suffix in (
            (label(m, step), "target"),
            (prediction_col_name(m, step), PREDICTIONS_COL),
        )
    ]
    return df.select(*keep, *columns)


def forecast_steps(df: DataFrame, keep: Sequence[str], settings: Settings) -> DataFrame:
    """Return one row per step, with its target month and ``<measure>_preds`` for each measure."""
    step_cols = {
        f"{m}_{PREDICTIONS_COL}": [
            prediction_col_name(m, step) for step in settings.steps
        ]
        for m in settings.measures
    }
    steps_df = unpivot_steps(df, [*keep, *PERIOD_COLS], step_cols)
    return steps_df.withColumns(shift_period(F.col(TIME_STEP_COL) + 1)).select(
        *keep, TIME_STEP_COL, *PERIOD_COLS, *step_cols
    )


def final_demand_log(base_log: DataFrame, settings: Settings) -> DataFrame:
    """Return the base log's valid demand rows, keeping only the final step as ``preds``."""
    final_prediction = F.col(log_step_column(settings.final_step)).alias(
        PREDICTIONS_COL
    )
    return filter_measures(base_log, [settings.demand]).select(
        *KEY_COLS, FAMILY_COL, final_prediction
    )


def blend_members(
    base_log: DataFrame, meta_log: DataFrame, settings: Settings
) -> DataFrame:
    """Return each member's final-step demand ``preds``; ``meta_family`` is null for base members."""
    base_df = final_demand_log(base_log, settings).withColumnRenamed(
        FAMILY_COL, "base_family"
    )
    predictions_df = meta_log.select(
        *KEY_COLS, *FAMILY_PAIR_COLS, PREDICTIONS_COL
    ).unionByName(base_df, allowMissingColumns=True)
    return aggregate_panel(
        predictions_df.filter(is_finite(PREDICTIONS_COL)),
        [PREDICTIONS_COL],
        FAMILY_PAIR_COLS,
    )


def blend(members: DataFrame) -> DataFrame:
    """Compute the member counts and unweighted mean prediction per item and origin."""
    # Clamp to [min, max]: floating-point error can push the mean of equal values out of range.
    clamped_mean = F.greatest(
        F.min(PREDICTIONS_COL), F.least(F.avg(PREDICTIONS_COL), F.max(PREDICTIONS_COL))
    )
    return members.groupBy(KEY_COLS).agg(
        F.count_if(F.isnull("meta_family")).cast("int").alias("base_members"),
        F.count("meta_family").cast("int").alias("meta_members"),
        clamped_mean.alias("blend"),
    )


def members_and_blend(members: DataFrame) -> DataFrame:
    """Return the ``preds`` of each member and the blend, identified by ``layer`` and ``member``."""
    key_window = Window.partitionBy(KEY_COLS)
    ordered_window = key_window.orderBy(FAMILY_PAIR_COLS)
    blend_on_first_row = F.when(
        F.row_number().over(ordered_window) == 1,
        F.avg(PREDICTIONS_COL).over(key_window),
    )
    stack_expr = f"""stack(2,
        if(meta_family IS NULL, 'base', 'meta'), concat_ws('/', base_family, meta_family), {PREDICTIONS_COL},
        'blend', 'all', _blend) AS (layer, member, {PREDICTIONS_COL})"""
    return (
        members.withColumn("_blend", blend_on_first_row)
        .selectExpr(*KEY_COLS, stack_expr)
        .dropna(subset=PREDICTIONS_COL)
    )
