"""Exact medians of a few very large groups, such as periods.

Spark's ``median`` collects a group's distinct values in one task, and a period contains every
item, so it is used only on tables known to be small. Larger tables use iterative histogram
refinement: each pass builds a histogram per group and column with partial aggregation, and the
next pass searches only the bucket containing the middle ranks. No task receives more than one
histogram per group, and two or three passes usually suffice.

A sample determines where the first histogram needs fine-grained buckets. It affects only the
number of passes: all values are counted, so a median outside that range is still found.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import PERIOD_COLS
from shelfcast.functions.sql import apply_template_as_array, apply_template, sql
from shelfcast.functions.values import FINITE_OR_NULL, finite_or_null
from shelfcast.operators.cleaning import valid_rows
from shelfcast.operators.spine import Spine
from shelfcast.sources.workspace import checkpoint

# Maximum number of values, across all groups and columns, for which the built-in median is used.
MAX_DIRECT_VALUES = 8_000_000
# The first histogram has this many buckets per factor of e; later ones have BUCKETS in total.
BUCKETS_PER_LOG_UNIT = 64
BUCKETS = 4096
# Sample quantiles bounding the first histogram's fine-grained range, and the target sample size.
LIKELY_QUANTILES = (0.44, 0.56)
SAMPLE_ROWS = 40_000
# Larger magnitudes are excluded from the catch-all buckets so that bucket widths cannot overflow.
_EXTREME_VALUE_THRESHOLD = 1e18
# The relative rank error of an approximate median is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000

VALUE_KEY = [*PERIOD_COLS, "column", "value"]


def period_medians(
    rows: DataFrame,
    columns: Sequence[str],
    spine: Spine,
    direct_values: int = MAX_DIRECT_VALUES,
) -> DataFrame:
    """Compute ``row_count`` and the exact median of each column per period, ignoring nulls.

    Assumes at most ``spine.row_count`` rows, all in spine periods, which bounds the result size.
    """
    return _compute_medians(rows, PERIOD_COLS, columns, spine.row_count, direct_values)


def overall_median(
    rows: DataFrame, column: str, direct_values: int = MAX_DIRECT_VALUES
) -> float | None:
    """Compute the exact median of an entire column, ignoring nulls."""
    return _compute_medians(rows, [], [column], rows.count(), direct_values).first()[
        column
    ]


def group_medians(
    rows: DataFrame,
    by: str,
    columns: Sequence[str],
    direct_values: int = MAX_DIRECT_VALUES,
) -> DataFrame:
    """Compute ``row_count`` and exact medians, grouped by a low-cardinality column."""
    return _compute_medians(rows, [by], columns, rows.count(), direct_values)


def value_counts(sales: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Count occurrences (``copies``) of each ``value`` per period and measure index (``column``).

    Unlike medians, these counts can be merged incrementally as new data arrives. Missing values
    are counted as NaN so that ``VALUE_KEY`` is never null.
    """
    exploded = F.posexplode(
        apply_template_as_array(f"coalesce({FINITE_OR_NULL}, double('NaN'))", measures)
    )
    values = valid_rows(sales).select(*PERIOD_COLS, exploded.alias("column", "value"))
    return values.groupBy(VALUE_KEY).agg(F.count("*").alias("copies"))


def medians_from_counts(
    counts: DataFrame, measures: Sequence[str], direct_values: int = MAX_DIRECT_VALUES
) -> DataFrame:
    """Compute ``period_medians`` from pre-aggregated ``value_counts``."""
    row_counts = (
        counts.filter("`column` = 0")
        .groupBy(PERIOD_COLS)
        .agg(F.sum("copies").alias("row_count"))
    )
    values = counts.filter(~F.isnan("value"))
    group = [*PERIOD_COLS, "column"]
    if counts.count() > direct_values:
        medians = _search_medians(
            _histogram(values, group, _log_bucket()), group, lambda *_: values
        )
        return _pivot_medians(row_counts, medians, measures)
    median = F.percentile("value", 0.5, F.col("copies")).alias("median")
    return _pivot_medians(row_counts, values.groupBy(group).agg(median), measures)


def approximate_period_medians(sales: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the count and approximate median of finite values per period and measure."""
    estimates = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.count(finite_or_null(measure)).alias("value_count"),
            F.percentile_approx(finite_or_null(measure), 0.5, SKETCH_ACCURACY).alias(
                "approx_median"
            ),
        )
        for measure in measures
    ]
    per_period = (
        valid_rows(sales)
        .groupBy(PERIOD_COLS)
        .agg(F.array(*estimates).alias("estimates"))
    )
    return per_period.select(*PERIOD_COLS, F.inline("estimates"))


def _compute_medians(
    rows: DataFrame,
    by: list[str],
    columns: Sequence[str],
    size: int,
    direct_values: int,
) -> DataFrame:
    row_count = F.count("*").alias("row_count")
    if size * len(columns) <= direct_values:
        return rows.groupBy(by).agg(row_count, *apply_template("median({0})", columns))

    group, value = [*by, "column"], F.col("value")
    indexed_df = rows.select(
        *by, *(sql(f"double({{0}}) AS _{n}", c) for n, c in enumerate(columns))
    )

    def unpivot_values(
        df: DataFrame, indices: Sequence[int], *extra_cols: str
    ) -> DataFrame:
        value_array = F.expr(f"array({', '.join(f'_{index}' for index in indices)})")
        long_df = df.select(
            *by, *extra_cols, F.posexplode(value_array).alias("place", "value")
        )
        derived_cols = {
            "column": F.lit(list(indices))[F.col("place")],
            "copies": F.lit(1),
        }
        return long_df.dropna(subset="value").withColumns(derived_cols)

    def join_bounds(bounds: DataFrame, indices: Sequence[int], how: str) -> DataFrame:
        """Attach the search bounds, joining before the unpivot so each row needs only one lookup."""
        group_bounds = bounds.groupBy(by).agg(
            *(_array_by_position(bound, indices) for bound in ("low", "high"))
        )
        # Safe to broadcast: one row per group, and there are few groups.
        joined_df = indexed_df.join(F.broadcast(group_bounds), by or F.lit(True), how)
        return unpivot_values(joined_df, indices, "lows", "highs")

    def get_candidates(bounds: DataFrame, indices: Sequence[int]) -> DataFrame:
        return join_bounds(bounds, indices, "inner").filter(value.between(low, high))

    all_indices = range(len(columns))
    low = F.expr("lows[place]")
    high = F.expr("highs[place]")
    sample = unpivot_values(
        indexed_df.sample(min(SAMPLE_ROWS / size, 1.0), seed=0), all_indices
    )
    quantiles = F.percentile_approx(value, LIKELY_QUANTILES, SKETCH_ACCURACY)
    initial_bounds = sample.groupBy(group).agg(
        quantiles[0].alias("low"), quantiles[1].alias("high")
    )
    initial_histogram = _histogram(
        join_bounds(initial_bounds, all_indices, "left"),
        group,
        _bounded_log_bucket(low, high),
    )
    medians = _search_medians(initial_histogram, group, get_candidates)
    return _pivot_medians(rows.groupBy(by).agg(row_count), medians, columns)


def _array_by_position(name: str, indices: Sequence[int]) -> Column:
    entries = (f"max({name}) FILTER (WHERE `column` = {index})" for index in indices)
    return F.expr(f"array({', '.join(entries)}) AS {name}s")


def _log_bucket() -> Column:
    return F.rint(F.signum("value") * F.log1p(F.abs("value")) * BUCKETS_PER_LOG_UNIT)


def _bounded_log_bucket(low: Column, high: Column) -> Column:
    """Use ``_log_bucket`` within the bounds, and one bucket per side for non-extreme values."""
    value = F.col("value")
    outer_bucket = (
        round(math.log1p(_EXTREME_VALUE_THRESHOLD) * BUCKETS_PER_LOG_UNIT) + 1
    )
    return (
        F.when(F.abs(value) > _EXTREME_VALUE_THRESHOLD, 2 * _log_bucket())
        .when(value < low, -outer_bucket)
        .when(value > high, outer_bucket)
        .otherwise(_log_bucket())
    )


def _pivot_medians(
    row_counts: DataFrame, long_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Pivot long-format medians into named columns, alongside each group's ``row_count``."""
    by = row_counts.columns[:-1]
    combined_df = row_counts.unionByName(long_df, allowMissingColumns=True)
    medians = [
        sql(f"max(median) FILTER (WHERE `column` = {index}) AS {{0}}", name)
        for index, name in enumerate(columns)
    ]
    return combined_df.groupBy(by).agg(F.max("row_count").alias("row_count"), *medians)


def _search_medians(
    first: DataFrame,
    group: list[str],
    get_candidates: Callable[[DataFrame, list[int]], DataFrame],
) -> DataFrame:
    """Find each group's ``median`` by iteratively refining the initial histogram, ``first``.

    Args:
        get_candidates: Takes the unresolved bounds and their column indices, and returns at least
            the values within those bounds, with their counts in ``copies``.
    """
    value = F.col("value")
    is_resolved = F.col("median").isNotNull()
    total = F.sum("size").over(Window.partitionBy(group))
    middle_ranks = {"first": F.floor((total + 1) / 2), "second": F.floor(total / 2) + 1}
    bounds = _narrow(first.withColumns(middle_ranks), group)
    medians = bounds.filter(is_resolved)
    summary_aggs = (F.max("size"), F.collect_set("column"))

    while (remaining := bounds.filter(~is_resolved).agg(*summary_aggs).first())[0]:
        (max_bucket_size, indices), unresolved_df = remaining, bounds.filter(
            ~is_resolved
        )
        values = get_candidates(unresolved_df, sorted(indices))
        # One row per period and column, so the spine's size limit bounds this broadcast.
        in_range_df = values.join(F.broadcast(unresolved_df), group).filter(
            value.between(F.col("low"), F.col("high"))
        )
        scaled_value = (value - F.col("low")) / (F.col("high") - F.col("low"))
        bucket = value if max_bucket_size <= BUCKETS else F.rint(scaled_value * BUCKETS)
        bounds = _narrow(
            _histogram(in_range_df, [*group, "first", "second"], bucket), group
        )
        medians = medians.unionByName(bounds.filter(is_resolved))
    return medians.select(*group, "median")


def _histogram(values: DataFrame, by: list[str], bucket: Column) -> DataFrame:
    return values.groupBy(*by, bucket.alias("bucket")).agg(
        F.sum("copies").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _narrow(histogram: DataFrame, group: list[str]) -> DataFrame:
    """Find each group's bucket containing ranks ``first`` and ``second``, and their ranks within it.

    The median is resolved if that bucket has one distinct value, or if the two ranks fall in
    adjacent buckets: they are then the lower bucket's maximum and the upper bucket's minimum.
    """
    rank_offset = F.sum("size").over(
        Window.partitionBy(group).orderBy("bucket")
    ) - F.col("size")
    ranked_df = histogram.withColumns(
        {rank: F.col(rank) - rank_offset for rank in ("first", "second")}
    )
    median = F.when(F.count("*") == 2, F.min("high") / 2 + F.max("low") / 2).when(
        F.min("low") == F.max("high"), F.min("low")
    )
    bucket_aggs = [
        F.min(name).alias(name) for name in ("low", "high", "size", "first", "second")
    ]
    return checkpoint(
        ranked_df.filter((F.col("first") <= F.col("size")) & (F.col("second") >= 1))
        .groupBy(group)
        .agg(median.alias("median"), *bucket_aggs)
    )
