"""Profile the raw sales table to decide which columns to model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.sql import sql, apply_template_as_struct
from shelfcast.functions.values import IS_FINITE, is_finite
from shelfcast.operators.cleaning import DataDictionary
from shelfcast.sources.small_tables import create_local_dataframe

_AUDIT_SCHEMA = (
    "column_name string, role string, documented boolean, "
    "row_count bigint, null_count bigint, non_finite_count bigint"
)


def audit_columns(
    sales: DataFrame, dictionary: DataDictionary, measures: Sequence[str]
) -> DataFrame:
    """Return one row per column with its role and its null and non-finite counts."""
    float_cols = [name for name, dtype in sales.dtypes if dtype in ("double", "float")]
    row_count, non_null_counts, finite_counts = sales.agg(
        F.count("*"),
        apply_template_as_struct("count({0})", sales.columns),
        apply_template_as_struct(f"count_if({IS_FINITE})", float_cols),
    ).first()
    audit_rows = [
        (
            name,
            dictionary.role(name, measures),
            name in dictionary.documented,
            row_count,
            row_count - non_null_counts[name],
            non_null_counts[name] - finite_counts[name] if name in float_cols else 0,
        )
        for name in sales.columns
    ]
    return create_local_dataframe(sales.sparkSession, audit_rows, _AUDIT_SCHEMA)


def correlate(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over rows where both are finite.

    All pairs are computed in a single scan. The correlation is null if either column is constant.
    """
    pair_structs = [
        sql(f"struct({pair_id} AS pair, {{0}} AS a, {{1}} AS b)", *pair)
        for pair_id, pair in enumerate(pairs)
    ]
    pearson_sql = """if(
        min(a) < max(a) AND min(b) < max(b),
        greatest(-1D, least(1D, try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b)))),
        null)"""
    correlations_df = (
        df.select(F.inline(F.array(*pair_structs)))
        .filter(is_finite("a") & is_finite("b"))
        .groupBy("pair")
        .agg(F.count("*").alias("pair_count"), F.expr(pearson_sql).alias("correlation"))
    )
    pair_rows = [(pair_id, *pair) for pair_id, pair in enumerate(pairs)]
    pairs_df = create_local_dataframe(
        df.sparkSession, pair_rows, "pair int, column_a string, column_b string"
    )
    return (
        pairs_df.join(correlations_df, "pair", "left")
        .fillna(0, ["pair_count"])
        .drop("pair")
    )
