"""DuckDB SQL for the panel and vocabulary queries."""

from shelfcast.queries.common_sql import (
    KEY,
    UNKNOWN_CODE,
    VALID_KEY_PREDICATE,
    panel_cte,
)

MONTHLY_PANEL = f"""
WITH {panel_cte()}
SELECT {KEY}, avg(sellin) AS sellin, avg(sellout) AS sellout, count(*) AS source_rows
FROM raw GROUP BY ALL
"""

PERIOD_SPINE = f"""
WITH {panel_cte()}
SELECT year, month, ix AS period_ix, count(*) AS row_count, count(DISTINCT sku_name) AS item_count,
    coalesce(year * 12 + month - lag(year * 12 + month) OVER (ORDER BY ix) - 1, 0)
        AS months_skipped,
    ix = max(ix) OVER () AS is_context
FROM raw JOIN spine USING (year, month) GROUP BY year, month, ix
"""

PANEL_PADDED_BY_PERIOD = f"""
WITH {panel_cte()},
slots AS (
    SELECT sku_name, unnest((SELECT list(ix) FROM spine)) AS ix
    FROM (SELECT DISTINCT sku_name FROM panel)
)
SELECT {KEY}, sellin, sellout, panel.ix IS NOT NULL AS observed
FROM slots JOIN spine USING (ix) LEFT JOIN panel USING ({KEY})
"""

PANEL_PADDED_BY_CODE = f"""
WITH {panel_cte()},
encoded AS (
    SELECT year, month, coalesce(sku_coded, {UNKNOWN_CODE}) AS sku_coded, sku_name, sellin, sellout
    FROM panel LEFT JOIN sku_codes USING (sku_name)
),
slots AS (
    SELECT sku_coded, unnest((SELECT list(ix) FROM spine)) AS ix
    FROM (SELECT sku_coded FROM sku_codes UNION SELECT {UNKNOWN_CODE})
)
SELECT *, false AS padded FROM encoded
UNION ALL
SELECT year, month, sku_coded, NULL, 0, 0, true
FROM slots JOIN spine USING (ix) ANTI JOIN encoded USING (year, month, sku_coded)
"""

NEW_ITEMS = f"""
SELECT sku_name, count(DISTINCT (year, month)) AS requested_periods, min(year) AS first_year,
    first(month ORDER BY year, month) AS first_month
FROM forecast_requests
WHERE {VALID_KEY_PREDICATE} AND sku_name NOT IN (SELECT sku_name FROM sku_history WHERE {VALID_KEY_PREDICATE})
GROUP BY sku_name
"""

ENCODED_ITEMS = f"""
WITH items AS (
    SELECT sku_name, count(*) FILTER (sold) AS history_rows,
        count(*) FILTER (NOT sold) AS request_rows
    FROM (
        SELECT sku_name, true AS sold FROM sku_history
        UNION ALL SELECT sku_name, false FROM forecast_requests
    )
    WHERE sku_name IS NOT NULL GROUP BY sku_name
)
SELECT sku_name, coalesce(sku_coded, {UNKNOWN_CODE}) AS sku_coded,
    sku_codes.sku_coded IS NOT NULL AS known, history_rows, request_rows
FROM items LEFT JOIN sku_codes USING (sku_name)
"""
