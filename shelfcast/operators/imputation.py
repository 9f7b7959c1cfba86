"""Impute nulls with the item median, falling back to the period median."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.columns import ITEM_COL, MONTH_COL, PERIOD_COLS, YEAR_COL
from shelfcast.functions.sql import quote, rewrite, sql, apply_template_as_struct
from shelfcast.operators.medians import period_medians
from shelfcast.operators.spine import Spine
from shelfcast.sources.location import Location
from shelfcast.sources.stored_table import StoredTable
from shelfcast.sources.workspace import checkpoint, materialize

ITEM_MEDIANS = "item_medians"
PERIOD_MEDIANS = "period_medians"

# Number of columns tracked by each null bitmask.
_NULL_MASK_BITS = 32

_VALUE_SOURCE_SQL = """CASE WHEN {0} IS NOT NULL THEN 'reported' WHEN _of_item.{0} IS NOT NULL THEN 'item'
    WHEN _of_period.{0} IS NOT NULL THEN 'period' ELSE 'none' END"""


@dataclass(frozen=True)
class Medians:
    """The fitted medians: one table with a row per item, and one with a row per period."""

    items: DataFrame
    periods: DataFrame

    def fill(
        self, df: DataFrame, columns: Sequence[str], sources: bool = False
    ) -> DataFrame:
        """Impute nulls in panel rows. Values with no item or period median stay null.

        With ``sources``, ``<column>_source`` records where each value came from: reported, item,
        period or none.
        """
        item_lookup = self.items.select(
            ITEM_COL, apply_template_as_struct("{0}", columns).alias("_of_item")
        )
        joined_df = _join_period_medians(
            df.join(item_lookup, ITEM_COL, "left"), self.periods, columns
        )
        source_cols = {
            f"{name}_source": sql(_VALUE_SOURCE_SQL, name)
            for name in columns
            if sources
        }
        fill_template = "coalesce({0}, _of_item.{0}, _of_period.{0})"
        filled_df = rewrite(joined_df.withColumns(source_cols), fill_template, columns)
        return filled_df.selectExpr(*map(quote, [*df.columns, *source_cols]))

    def tables(self) -> dict[str, DataFrame]:
        """Return both DataFrames keyed by table name, for ``replace_tables``."""
        return {ITEM_MEDIANS: self.items, PERIOD_MEDIANS: self.periods}

    @classmethod
    def load(cls, location: Location, items: DataFrame | None = None) -> Medians:
        """Load the medians from ``location``, optionally filtering item medians to ``items``."""
        item_medians_df = StoredTable(location / ITEM_MEDIANS).read(items=items)
        return cls(item_medians_df, StoredTable(location / PERIOD_MEDIANS).read())


@dataclass(frozen=True)
class Imputation:
    """A panel before and after imputation, and the medians fitted on it."""

    unfilled: DataFrame
    filled: DataFrame
    medians: Medians


def item_medians(panel: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``period_count`` and the exact median of each column per item."""
    return _extract_item_medians(_with_item_medians(panel, columns))


def fit_imputation(
    panel: DataFrame, columns: Sequence[str], spine: Spine, listed: Sequence[str] = ()
) -> Imputation:
    """Fit item medians, then period medians of the item-imputed values, and impute the panel.

    The panel is materialized once with item medians already imputed, so later passes read one
    value per column. Item medians reuse the partitioning by item that the labels already require,
    so the wide rows are never shuffled.

    Args:
        listed: Columns for which the item table stores an array of all values instead of a median.
    """
    item_filled_df = materialize(
        _fill_with_item_medians(_with_item_medians(panel, columns, listed), columns)
    )
    period_medians_df = checkpoint(
        period_medians(item_filled_df, columns, spine).withColumnRenamed(
            "row_count", "item_count"
        )
    )
    joined_df = _join_period_medians(item_filled_df, period_medians_df, columns)
    panel_cols = list(map(quote, panel.columns))
    return Imputation(
        unfilled=_restore_nulls(item_filled_df, columns, panel.schema).selectExpr(
            panel_cols
        ),
        filled=rewrite(joined_df, "coalesce({0}, _of_period.{0})", columns).selectExpr(
            panel_cols
        ),
        medians=Medians(
            _extract_item_medians(item_filled_df, listed), period_medians_df
        ),
    )


def _with_item_medians(
    panel: DataFrame, columns: Sequence[str], listed: Sequence[str] = ()
) -> DataFrame:
    item_window = f"OVER (PARTITION BY {ITEM_COL})"
    period = f"{YEAR_COL} * 12L + {MONTH_COL}"
    is_first = f"{period} = min({period}) {item_window}"
    collect_template = (
        f"CASE WHEN {is_first} THEN collect_list({{0}}) {item_window} END"
    )
    return panel.withColumns(
        {
            "_of_item": apply_template_as_struct(
                f"median({{0}}) {item_window}", columns
            ),
            "_period_count": F.expr(f"count(*) {item_window}"),
            "_is_first": F.expr(is_first),
            **{f"_all_{name}": sql(collect_template, name) for name in listed},
        }
    )


def _fill_with_item_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Record nulls in bitmasks and impute them. Only each item's first row keeps the medians."""
    null_masks = {}
    for start in range(0, len(columns), _NULL_MASK_BITS):
        indexed_cols = enumerate(columns[start : start + _NULL_MASK_BITS])
        bits = (
            f"if({quote(name)} IS NULL, {1 << bit}L, 0L)" for bit, name in indexed_cols
        )
        null_masks[f"_gaps_{start // _NULL_MASK_BITS}"] = F.expr(" | ".join(bits))
    filled_df = rewrite(
        df.withColumns(null_masks), "coalesce({0}, _of_item.{0})", columns
    )
    return filled_df.withColumn("_of_item", F.expr("if(_is_first, _of_item, null)"))


def _restore_nulls(
    filled_df: DataFrame, columns: Sequence[str], schema: StructType
) -> DataFrame:
    """Undo ``_fill_with_item_medians`` and cast each column back to its original type."""
    restored_cols = {}
    for index, name in enumerate(columns):
        was_null = (
            f"bit_get(_gaps_{index // _NULL_MASK_BITS}, {index % _NULL_MASK_BITS}) = 1"
        )
        restored_cols[name] = sql(f"if({was_null}, null, {{0}})", name).cast(
            schema[name].dataType
        )
    return filled_df.withColumns(restored_cols)


def _extract_item_medians(df: DataFrame, listed: Sequence[str] = ()) -> DataFrame:
    first_rows = df.filter("_is_first")
    for name in listed:
        values = F.col(f"_all_{name}")
        first_rows = first_rows.withColumn(
            "_of_item", F.col("_of_item").withField(name, values)
        )
    return first_rows.selectExpr(
        ITEM_COL, "_period_count AS period_count", "_of_item.*"
    )


def _join_period_medians(
    df: DataFrame, medians: DataFrame, columns: Sequence[str]
) -> DataFrame:
    # Safe to broadcast: one row per spine period.
    period_lookup = F.broadcast(
        medians.select(
            *PERIOD_COLS, apply_template_as_struct("{0}", columns).alias("_of_period")
        )
    )
    return df.join(period_lookup, PERIOD_COLS, "left")
