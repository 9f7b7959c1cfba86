"""DuckDB SQL for the feature queries."""

from shelfcast.queries.common_sql import (
    NULL_IF_UNKNOWN_TEMPLATE,
    KEY,
    LABEL_COLUMNS,
    MEASURES,
    UNKNOWN_CODE,
    VALID_KEY_PREDICATE,
    format_each,
    features_cte,
    labels_cte,
    panel_cte,
    relatives_cte,
    rolling_cte,
    seasons_cte,
)

FEATURE_PANEL = f"WITH {features_cte()} SELECT * FROM features"

LATEST_FEATURE_ROWS = f"""
WITH {features_cte()}
SELECT * FROM features QUALIFY rank() OVER (ORDER BY year DESC, month DESC) = 1
"""

RELATIVE_VALUES = f"WITH {panel_cte()}, {relatives_cte()} SELECT * FROM ratios"

LABELLED_PANEL = f"""
WITH {panel_cte()}, {labels_cte()} SELECT * EXCLUDE (ix) FROM panel JOIN labels USING ({KEY})
"""

ROLLING_MEDIANS = f"WITH {panel_cte()}, {rolling_cte()} SELECT * FROM rolling"

SEASONAL_TERMS = f"""
WITH {panel_cte()}, {seasons_cte()}
SELECT sku_name, seasons.* FROM panel JOIN seasons USING (year, month)
"""

BLOCK_LABELS = f"""
WITH {panel_cte()}, {labels_cte(anchor="p.ix // 3 * 3 + 2")}
SELECT {KEY}, ix // 3 AS lookback_ix, sellin, sellout, {format_each("{0}", LABEL_COLUMNS)}
FROM panel JOIN labels USING ({KEY})
"""

MASKED_PANEL = f"""
WITH {panel_cte()}, {labels_cte()}
SELECT {KEY}, coalesce(sku_coded, {UNKNOWN_CODE}) AS sku_coded,
    sku_codes.sku_coded IS NULL AS masked, {format_each(NULL_IF_UNKNOWN_TEMPLATE, MEASURES)}, {format_each("{0}", LABEL_COLUMNS)}
FROM panel JOIN labels USING ({KEY}) LEFT JOIN sku_codes USING (sku_name)
"""

PADDED_CALENDAR_FEATURES = f"""
WITH sales AS (SELECT {KEY}, sellin, sellout FROM sku_history WHERE {VALID_KEY_PREDICATE}),
calendar AS (
    SELECT generate_series(min(day), max(day), INTERVAL 1 MONTH) AS days
    FROM (SELECT make_date(year, month, 1) AS day FROM sales)
),
padded AS (
    SELECT * FROM sales
    UNION ALL
    SELECT sku_name, CAST(year(day) AS INTEGER), CAST(month(day) AS INTEGER), NULL, NULL
    FROM (
        SELECT sku_name, unnest((SELECT days FROM calendar)) AS day
        FROM (SELECT DISTINCT sku_name FROM sales)
    )
),
{panel_cte("padded")}, {labels_cte()}, {rolling_cte()},
flags AS (SELECT {KEY}, count(*) > 1 AS observed FROM padded GROUP BY ALL)
SELECT * EXCLUDE (ix)
FROM flags JOIN panel USING ({KEY}) JOIN labels USING ({KEY}) JOIN rolling USING ({KEY})
"""

_ALL_MEASURES = (*MEASURES, "onhand_inventory", "leftover_inventory")

INVENTORY_FEATURES = f"""
WITH {panel_cte(measures=_ALL_MEASURES)}, {relatives_cte(_ALL_MEASURES)},
{labels_cte(_ALL_MEASURES)}, {rolling_cte(_ALL_MEASURES)}
SELECT * EXCLUDE (ix)
FROM panel JOIN relatives USING ({KEY}) JOIN labels USING ({KEY}) JOIN rolling USING ({KEY})
"""
