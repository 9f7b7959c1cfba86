"""DuckDB SQL fragments shared by the reference queries.

They favor readability and use self-joins where the library uses windows and maps, so that they
provide an independent check. Each ``*_cte`` returns comma-separated common table expressions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

MEASURES = ("sellin", "sellout")
STEPS = range(4)
WINDOWS = (6, 9)
SEASONAL_PERIODS = {
    "12month_series": 12,
    "9month_series": 9,
    "6month_series": 6,
    "quarterly_series": 3,
    "2month_series": 2,
}
FOURIER_TERMS = [
    (name, trig_func)
    for name in (*SEASONAL_PERIODS, "month")
    for trig_func in ("sin", "cos")
]

LABEL_COLUMNS = [f"{m}_target_{h}" for m in MEASURES for h in STEPS]
RELATIVE_COLUMNS = [f"rel_{m}" for m in MEASURES]
SEASONAL_COLUMNS = [
    *SEASONAL_PERIODS,
    *(f"{name}_{trig_func}" for name, trig_func in FOURIER_TERMS),
]
ROLLING_COLUMNS = [f"{m}_{n}month_MM" for m in MEASURES for n in WINDOWS]
PANEL_VALUE_COLUMNS = [
    *MEASURES,
    *RELATIVE_COLUMNS,
    *LABEL_COLUMNS,
    *SEASONAL_COLUMNS,
    *ROLLING_COLUMNS,
]

KEY = "sku_name, year, month"
VALID_KEY_PREDICATE = (
    "sku_name IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12"
)


def format_each(template: str, names: Iterable[object], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in the template and join the results."""
    return separator.join(template.format(name) for name in names)


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values of ``expr`` with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def shift_months_sql(
    months: object, year_alias: str = "year", month_alias: str = "month"
) -> str:
    """The row's year and month so many calendar months later, under the given names."""
    date_expr = f"make_date(year, month, 1) + to_months(CAST({months} AS INTEGER))"
    return f"CAST(year({date_expr}) AS INTEGER) AS {year_alias}, CAST(month({date_expr}) AS INTEGER) AS {month_alias}"


def panel_cte(source: str = "sku_history", measures: Sequence[str] = MEASURES) -> str:
    """Build ``raw`` (valid rows), ``spine`` (periods indexed by ``ix``) and ``panel`` (means)."""
    return f"""
raw AS (
    SELECT {KEY}, {format_each(finite_or_null("{0}") + " AS {0}", measures)} FROM {source} WHERE {VALID_KEY_PREDICATE}
),
spine AS (
    SELECT year, month, CAST(row_number() OVER (ORDER BY year, month) - 1 AS INTEGER) AS ix
    FROM (SELECT DISTINCT year, month FROM raw)
),
panel AS (
    SELECT {KEY}, ix, {format_each("avg({0}) AS {0}", measures)}
    FROM raw JOIN spine USING (year, month) GROUP BY ALL
)"""


def labels_cte(measures: Sequence[str] = MEASURES, anchor: str = "p.ix") -> str:
    """Build the ``labels`` CTE: each panel row's labels, offset from the spine index ``anchor``."""
    label_exprs = ", ".join(
        f"max(later.{m}) FILTER (later.ix = {anchor} + {h + 1}) AS {m}_target_{h}"
        for m in measures
        for h in STEPS
    )
    return f"""
labels AS (
    SELECT p.sku_name, p.year, p.month, {label_exprs}
    FROM panel p LEFT JOIN panel later
        ON later.sku_name = p.sku_name AND later.ix - ({anchor}) BETWEEN 1 AND {len(STEPS)}
    GROUP BY ALL
)"""


def rolling_cte(measures: Sequence[str] = MEASURES) -> str:
    """Build the ``rolling`` CTE: the rolling medians for each panel row."""
    median_exprs = ", ".join(
        f"CASE WHEN count(past.{m}) FILTER (p.ix - past.ix < {n}) = {n} "
        f'THEN median(past.{m}) FILTER (p.ix - past.ix < {n}) END AS "{m}_{n}month_MM"'
        for m in measures
        for n in WINDOWS
    )
    return f"""
rolling AS (
    SELECT p.sku_name, p.year, p.month, {median_exprs}
    FROM panel p JOIN panel past
        ON past.sku_name = p.sku_name AND p.ix - past.ix BETWEEN 0 AND {max(WINDOWS) - 1}
    GROUP BY ALL
)"""


def relatives_cte(measures: Sequence[str] = MEASURES) -> str:
    """Build ``ratios`` (raw value / period median) and ``relatives`` (mean ratio per key)."""
    ratio_template = (
        "{0} / nullif(median({0}) OVER (PARTITION BY year, month), 0) AS rel_{0}"
    )
    return f"""
ratios AS (SELECT *, {format_each(ratio_template, measures)} FROM raw),
relatives AS (SELECT {KEY}, {format_each("avg(rel_{0}) AS rel_{0}", measures)} FROM ratios GROUP BY ALL)"""


def seasons_cte() -> str:
    """Build the ``seasons`` CTE: the seasonal terms for each spine period."""
    modulo_exprs = ", ".join(
        f'month % {length} AS "{name}"' for name, length in SEASONAL_PERIODS.items()
    )
    fourier_exprs = ", ".join(
        f'round({trig_func}(2 * pi() * "{c}" / nullif(max("{c}") OVER (), 0)), 12) + 0 AS "{c}_{trig_func}"'
        for c, trig_func in FOURIER_TERMS
    )
    return f"seasons AS (SELECT *, {fourier_exprs} FROM (SELECT year, month, {modulo_exprs} FROM spine))"


UNKNOWN_CODE = "(SELECT coalesce(max(sku_coded) + 1, 0) FROM sku_codes)"
NULL_IF_UNKNOWN_TEMPLATE = (
    'CASE WHEN sku_codes.sku_coded IS NOT NULL THEN "{0}" END AS "{0}"'
)


def features_cte(source: str = "sku_history") -> str:
    """Build the ``features`` CTE (the unimputed feature panel) and its upstream CTEs."""
    value_exprs = ", ".join(
        name if name in LABEL_COLUMNS else NULL_IF_UNKNOWN_TEMPLATE.format(name)
        for name in PANEL_VALUE_COLUMNS
    )
    return f"""{panel_cte(source)}, {labels_cte()}, {rolling_cte()}, {relatives_cte()},
{seasons_cte()},
features AS (
    SELECT sku_name, month, year, {value_exprs}, coalesce(sku_coded, {UNKNOWN_CODE}) AS sku_coded
    FROM panel JOIN relatives USING ({KEY}) JOIN labels USING ({KEY}) JOIN rolling USING ({KEY})
        JOIN seasons USING (year, month) LEFT JOIN sku_codes USING (sku_name)
)"""


def imputation_cte(source: str, columns: Sequence[str]) -> str:
    """Build the median CTEs ``of_item`` and ``of_period``, and ``filled`` (the imputed source)."""
    median_exprs = format_each('median(CAST("{0}" AS DOUBLE)) AS "{0}"', columns)
    coalesce_exprs = format_each('coalesce(own."{0}", m."{0}") AS "{0}"', columns)
    return f"""
of_item AS (SELECT sku_name, count(*) AS period_count, {median_exprs} FROM {source} GROUP BY ALL),
item_filled AS (SELECT own.* REPLACE ({coalesce_exprs}) FROM {source} own JOIN of_item m USING (sku_name)),
of_period AS (SELECT year, month, count(*) AS item_count, {median_exprs} FROM item_filled GROUP BY ALL),
filled AS (
    SELECT own.* REPLACE ({coalesce_exprs}) FROM item_filled own JOIN of_period m USING (year, month)
)"""


def folds_cte(source: str, group_expr: str = "0") -> str:
    """Build the ``folds`` CTE: each period's fold per group ``grp``. Requires WITH RECURSIVE."""
    return f"""
sizes AS (
    SELECT *, row_number() OVER (PARTITION BY grp ORDER BY size DESC, year, month) AS turn
    FROM (SELECT {group_expr} AS grp, year, month, count(*) AS size FROM {source} GROUP BY ALL)
),
dealt (grp, turn, fold, loads) AS (
    SELECT DISTINCT grp, CAST(0 AS BIGINT), 0, CAST([0, 0, 0] AS BIGINT[]) FROM sizes
    UNION ALL
    SELECT s.grp, s.turn, list_position(loads, list_min(loads)) - 1,
        [loads[k] + if(k = list_position(loads, list_min(loads)), size, 0) FOR k IN [1, 2, 3]]
    FROM dealt JOIN sizes s ON s.grp = dealt.grp AND s.turn = dealt.turn + 1
),
folds AS (SELECT grp, year, month, fold, size FROM sizes JOIN dealt USING (grp, turn))"""


REPORTS_CTE = (
    f"reports AS (SELECT DISTINCT * FROM sales_feed WHERE {VALID_KEY_PREDICATE})"
)

HISTORY_AND_REPORTS_CTE = f"""{REPORTS_CTE},
everything AS (
    SELECT {KEY}, sellin, sellout, false AS from_feed FROM sku_history WHERE {VALID_KEY_PREDICATE}
    UNION ALL SELECT {KEY}, sellin, sellout, true FROM reports
)"""

# One row per requested item, with year and month set to the forecast origin.
REQUESTED_CTE = f"""
requested AS (
    SELECT DISTINCT sku_name, CAST(year(origin) AS INTEGER) AS year,
        CAST(month(origin) AS INTEGER) AS month
    FROM (
        SELECT sku_name, min(make_date(year, month, 1)) OVER () - INTERVAL 1 MONTH AS origin
        FROM forecast_requests WHERE {VALID_KEY_PREDICATE}
    )
)"""

# Logged base predictions, unpivoted to one row per step with duplicates averaged.
LOGGED_CTE = f"""
logged AS (
    SELECT {KEY}, family, measure, time_step, avg({finite_or_null("preds")}) AS preds
    FROM (
        SELECT *, unnest([{format_each("{0}", STEPS)}]) AS time_step,
            unnest([{format_each("preds_{0}", STEPS)}]) AS preds
        FROM base_predictions WHERE {VALID_KEY_PREDICATE} AND measure IN ('sellin', 'sellout')
    )
    GROUP BY ALL
)"""

# Position of each logged forecast origin in the sales history's period spine.
ORIGINS_CTE = """
origins AS (
    SELECT year, month,
        (SELECT count(*) FROM spine s WHERE (s.year, s.month) < (o.year, o.month)) AS earlier,
        (SELECT count(*) FROM spine s WHERE (s.year, s.month) <= (o.year, o.month)) AS next_ix
    FROM (SELECT year, month FROM base_predictions UNION SELECT year, month FROM meta_predictions) o
)"""

STEPS_CTE = f"""{panel_cte()}, {LOGGED_CTE}, {ORIGINS_CTE},
steps AS (
    SELECT logged.*, CAST(earlier // 3 AS INTEGER) AS lookback_ix, next_ix + time_step AS target_ix,
        CASE measure WHEN 'sellin' THEN sellin ELSE sellout END AS label
    FROM logged JOIN origins USING (year, month)
        LEFT JOIN panel ON panel.sku_name = logged.sku_name AND ix = next_ix + time_step
)"""

MEMBERS_CTE = f"""
members AS (
    SELECT {KEY}, 'base' AS layer, family AS member, avg(preds_3) AS preds
    FROM base_predictions WHERE {VALID_KEY_PREDICATE} AND measure = 'sellin' AND isfinite(preds_3) GROUP BY ALL
    UNION ALL
    SELECT {KEY}, 'meta', base_family || '/' || meta_family, avg(preds)
    FROM meta_predictions WHERE {VALID_KEY_PREDICATE} AND isfinite(preds)
    GROUP BY {KEY}, base_family, meta_family
)"""
