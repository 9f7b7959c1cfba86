"""DuckDB reference SQL for the queries on logged predictions."""

from shelfcast.queries.common_sql import (
    KEY,
    LOGGED_CTE,
    MEASURES,
    MEMBERS_CTE,
    REQUESTED_CTE,
    STEPS_CTE,
    format_each,
    shift_months_sql,
)

_PIVOTED_PREDICTIONS = format_each(
    "max(preds) FILTER (measure = '{0}') AS {0}_preds", MEASURES
)

FORECAST_CALENDAR = f"""
WITH {REQUESTED_CTE},
dated AS (
    SELECT sku_name, ahead, {shift_months_sql("ahead")}
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS ahead FROM requested)
)
SELECT {KEY}, if(ahead = 0, 'context', 'forecast') AS role, nullif(ahead, 0) - 1 AS time_step,
    concat_ws('_', sku_name, month, year) AS Item_ID, row_number() OVER (ORDER BY {KEY}) AS row_rank
FROM dated
"""

LABELLED_STEPS = f"""
WITH {STEPS_CTE}
SELECT {KEY}, family, measure, time_step, {shift_months_sql(4, "meta_year", "meta_month")}, label, preds
FROM steps
"""

LATEST_FORECAST_STEPS = f"""
WITH {LOGGED_CTE}, {REQUESTED_CTE},
newest AS (SELECT * FROM logged QUALIFY rank() OVER (ORDER BY year DESC, month DESC) = 1)
SELECT sku_name, family, time_step, {shift_months_sql("time_step + 1")}, {_PIVOTED_PREDICTIONS}
FROM newest SEMI JOIN requested USING (sku_name) GROUP BY ALL
"""

ALIGNED_FINAL_STEP = f"""
WITH {STEPS_CTE},
wide AS (
    SELECT family, {KEY}, target_ix, {_PIVOTED_PREDICTIONS} FROM steps WHERE time_step = 3 GROUP BY ALL
),
actuals AS (SELECT sku_name, ix AS target_ix, sellin, sellout FROM panel)
SELECT family, sku_name, {shift_months_sql(4)},
    sellin AS sellin_target, sellin_preds, sellout AS sellout_target, sellout_preds
FROM wide LEFT JOIN actuals USING (sku_name, target_ix)
"""

BLENDS = f"""
WITH {MEMBERS_CTE}
SELECT {KEY}, CAST(count(*) FILTER (layer = 'base') AS INTEGER) AS base_members,
    CAST(count(*) FILTER (layer = 'meta') AS INTEGER) AS meta_members, avg(preds) AS blend
FROM members GROUP BY ALL
"""

BLOCK_MEANS = f"""
WITH {STEPS_CTE}
SELECT family, measure, sku_name, lookback_ix, time_step, CAST(count(*) AS INTEGER) AS origin_count,
    avg(label) AS label, avg(preds) AS preds
FROM steps GROUP BY ALL
"""

LATEST_REQUESTED_BLENDS = f"""
WITH {MEMBERS_CTE}, {REQUESTED_CTE},
newest AS (SELECT * FROM members QUALIFY rank() OVER (ORDER BY year DESC, month DESC) = 1)
SELECT concat_ws('_', sku_name, month, year) AS Item_ID, avg(preds) AS Target
FROM (SELECT sku_name, {shift_months_sql(4)}, preds FROM newest) SEMI JOIN requested USING (sku_name)
GROUP BY ALL
"""
