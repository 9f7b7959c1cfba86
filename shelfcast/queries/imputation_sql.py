"""DuckDB SQL for the imputation queries."""

from shelfcast.queries.common_sql import (
    KEY,
    LABEL_COLUMNS,
    MEASURES,
    PANEL_VALUE_COLUMNS,
    REPORTS_CTE,
    REQUESTED_CTE,
    format_each,
    features_cte,
    finite_or_null,
    imputation_cte,
    labels_cte,
    panel_cte,
)

FILLED_FEATURES_CTE = (
    f"{features_cte()}, {imputation_cte('features', PANEL_VALUE_COLUMNS)}"
)

_PANEL_MEDIANS_CTE = f"""{panel_cte()}, {labels_cte()},
labelled AS (SELECT * FROM panel JOIN labels USING ({KEY})),
{imputation_cte("labelled", [*MEASURES, *LABEL_COLUMNS])}"""

_IMPUTE_TEMPLATE = 'coalesce(own."{0}", of_item."{0}", of_period."{0}") AS "{0}"'
_VALUE_SOURCE_TEMPLATE = (
    "CASE WHEN own.{0} IS NOT NULL THEN 'reported' WHEN of_item.{0} IS NOT NULL THEN 'item' "
    "WHEN of_period.{0} IS NOT NULL THEN 'period' ELSE 'none' END AS {0}_source"
)

ITEM_MEDIANS = f"WITH {_PANEL_MEDIANS_CTE} SELECT * FROM of_item"

PERIOD_MEDIANS = f"WITH {_PANEL_MEDIANS_CTE} SELECT * FROM of_period"

FILLED_FEATURE_PANEL = f"WITH {FILLED_FEATURES_CTE} SELECT * FROM filled"

FILLED_FEED_PANEL = f"""
WITH {panel_cte()}, {imputation_cte("panel", MEASURES)}, {REPORTS_CTE},
own AS (
    SELECT {KEY}, avg({finite_or_null("sellin")}) AS sellin, avg({finite_or_null("sellout")}) AS sellout
    FROM reports GROUP BY ALL
)
SELECT {KEY}, {format_each(_IMPUTE_TEMPLATE, MEASURES)}, {format_each(_VALUE_SOURCE_TEMPLATE, MEASURES)}
FROM own LEFT JOIN of_item USING (sku_name) LEFT JOIN of_period USING (year, month)
"""

EXTENDED_CONTEXT = f"""
WITH {panel_cte()}, {REQUESTED_CTE},
context AS (SELECT * FROM panel SEMI JOIN requested USING (year, month))
SELECT {KEY}, sellin, sellout, ix IS NULL AS placeholder,
    requested.sku_name IS NOT NULL AS requested
FROM context FULL JOIN requested USING ({KEY})
"""

SCORING_ROWS = f"""
WITH {FILLED_FEATURES_CTE}, {REQUESTED_CTE}
SELECT sku_name, month, year, own.sku_coded IS NULL AS placeholder,
    {format_each(_IMPUTE_TEMPLATE, (name for name in PANEL_VALUE_COLUMNS if name not in LABEL_COLUMNS))}
FROM requested LEFT JOIN features own USING ({KEY})
    LEFT JOIN of_item USING (sku_name) LEFT JOIN of_period USING (year, month)
"""
