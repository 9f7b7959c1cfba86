"""DuckDB reference SQL for the cross-validation folds and backtest windows."""

from shelfcast.queries.common_sql import KEY, folds_cte, panel_cte

PERIOD_FOLDS = f"""
WITH RECURSIVE {panel_cte()}, {folds_cte("panel")}
SELECT year, month, fold, size AS row_count,
    CAST(sum(size) OVER (PARTITION BY fold) AS BIGINT) AS val_rows,
    CAST(sum(size) OVER () - sum(size) OVER (PARTITION BY fold) AS BIGINT) AS train_rows
FROM folds
"""

_WINDOWS_CTE = f"""{panel_cte()},
splits AS (
    SELECT ix AS train_periods FROM spine
    WHERE ix % 4 = 1 AND ix BETWEEN 5 AND (SELECT count(*) - 5 FROM spine)
),
windows AS (
    SELECT *, if(ix < train_periods, 'train', 'validation') AS role
    FROM splits JOIN panel ON ix < train_periods + 4
)"""

BACKTEST_WINDOWS = f"""
WITH {_WINDOWS_CTE}
SELECT train_periods, {KEY}, role, ix = train_periods - 1 AS is_origin, sellin, sellout FROM windows
"""

WINDOW_ITEM_COUNTS = f"""
WITH {_WINDOWS_CTE}
SELECT train_periods, max_by(year, ix) AS year, max_by(month, ix) AS month,
    count(DISTINCT sku_name) FILTER (role = 'train') AS train_sku_count,
    count(DISTINCT sku_name) FILTER (role = 'validation') AS val_sku_count,
    count(DISTINCT sku_name) - train_sku_count AS new_sku
FROM windows GROUP BY train_periods
"""

WINDOW_SIZES = f"""
WITH {_WINDOWS_CTE}
SELECT train_periods, role, count(*) AS row_count, count(DISTINCT sku_name) AS sku_count
FROM windows JOIN raw USING ({KEY}) GROUP BY ALL
"""
