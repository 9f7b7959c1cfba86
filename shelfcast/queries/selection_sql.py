"""DuckDB reference SQL for the standardized features."""

from shelfcast.queries.common_sql import (
    KEY,
    LABEL_COLUMNS,
    PANEL_VALUE_COLUMNS,
    format_each,
)
from shelfcast.queries.imputation_sql import FILLED_FEATURES_CTE

_FEATURES = [
    "month",
    "year",
    *(name for name in PANEL_VALUE_COLUMNS if name not in LABEL_COLUMNS),
]
_FILL_ZERO_TEMPLATE = 'coalesce("{0}", 0) AS "{0}"'
_Z_SCORE_TEMPLATE = (
    'CASE WHEN stddev_pop("{0}") OVER () < 1e-12 THEN 0 '
    'ELSE ("{0}" - avg("{0}") OVER ()) / stddev_pop("{0}") OVER () END AS "z_{0}"'
)

STANDARDIZED_FEATURES = f"""
WITH {FILLED_FEATURES_CTE}
SELECT {KEY}, {format_each(_Z_SCORE_TEMPLATE, _FEATURES)}
FROM (SELECT sku_name, {format_each(_FILL_ZERO_TEMPLATE, _FEATURES)} FROM filled)
"""
