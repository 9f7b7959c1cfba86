"""DuckDB reference SQL for the output tables of the incremental and streaming jobs."""

from shelfcast.queries.common_sql import (
    HISTORY_AND_REPORTS_CTE,
    KEY,
    LOGGED_CTE,
    REPORTS_CTE,
    VALID_KEY_PREDICATE,
    features_cte,
    finite_or_null,
    shift_months_sql,
    rolling_cte,
)
from shelfcast.queries.ingestion_sql import VALIDATED_LINES_CTE

_MEANS = f"avg({finite_or_null('sellin')}) AS sellin, avg({finite_or_null('sellout')}) AS sellout"

MERGED_PANEL = f"""
WITH {HISTORY_AND_REPORTS_CTE}
SELECT {KEY}, {_MEANS}, count(*) AS source_rows,
    CASE WHEN bool_and(from_feed) THEN 'inserted' WHEN bool_or(from_feed) THEN 'updated'
        ELSE 'kept' END AS merge_action
FROM everything GROUP BY ALL
"""

REFRESHED_FEATURE_PANEL = f"""
WITH {HISTORY_AND_REPORTS_CTE}, {features_cte("everything")} SELECT * FROM features
"""

CSV_FILE_RECORDS = f"""
WITH {VALIDATED_LINES_CTE}
SELECT folder, file_name, count(*) FILTER (sound) AS accepted_lines,
    count(*) FILTER (line_no <> 1 AND raw_text <> '' AND NOT sound) AS rejected_lines,
    count(*) FILTER (line_no <> 1 AND raw_text = '') AS empty_lines
FROM judged GROUP BY ALL
"""

FEED_PANEL = f"""
WITH {REPORTS_CTE}
SELECT {KEY}, {_MEANS}, count(*) AS report_count, max(sent_at) AS last_sent_at
FROM reports GROUP BY ALL
"""

LATEST_ITEM_STATES = f"""
WITH {HISTORY_AND_REPORTS_CTE},
panel AS (SELECT {KEY}, year * 12 + month AS ix, {_MEANS} FROM everything GROUP BY ALL),
{rolling_cte()}
SELECT * EXCLUDE (ix) FROM panel JOIN rolling USING ({KEY})
QUALIFY ix = max(ix) OVER (PARTITION BY sku_name)
"""

NEWLY_REPORTED_ITEMS = f"""
WITH {REPORTS_CTE}
SELECT sku_name, min(sent_at) AS first_sent_at, min(year) AS first_year,
    first(month ORDER BY year, month) AS first_month, count(*) AS report_count
FROM reports WHERE sku_name NOT IN (SELECT sku_name FROM sku_history WHERE {VALID_KEY_PREDICATE})
GROUP BY sku_name
"""

ERRORS_BY_REPORTED_MONTH = f"""
WITH {REPORTS_CTE}, {LOGGED_CTE},
actuals AS (
    SELECT {KEY}, {_MEANS} FROM reports
    WHERE year * 12 + month > ALL (SELECT DISTINCT year * 12 + month FROM sku_history WHERE {VALID_KEY_PREDICATE})
    GROUP BY ALL
),
due AS (SELECT sku_name, {shift_months_sql("time_step + 1")}, family, measure, time_step, preds FROM logged),
errors AS (
    SELECT *, abs(if(measure = 'sellin', sellin, sellout) - preds) AS row_error
    FROM due JOIN actuals USING ({KEY})
)
SELECT family, measure, time_step, year, month, count(*) AS pair_count, avg(row_error) AS mae
FROM errors WHERE row_error IS NOT NULL GROUP BY ALL
"""
