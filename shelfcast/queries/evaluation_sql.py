"""DuckDB SQL for the evaluation queries."""

from shelfcast.queries.common_sql import (
    KEY,
    MEMBERS_CTE,
    ORIGINS_CTE,
    STEPS_CTE,
    VALID_KEY_PREDICATE,
    finite_or_null,
    panel_cte,
)

_MAE = "count(label - preds) AS pair_count, avg(abs(label - preds)) AS mae"

# Demand label: the actual sell-in four periods after each item's logged forecast origins.
_DEMAND_CTE = f"""{panel_cte()}, {ORIGINS_CTE},
demand AS (
    SELECT sku_name, origins.year, origins.month, sellin AS label
    FROM origins JOIN panel ON ix = next_ix + 3
)"""

HOLDOUT_ERRORS = f"""
WITH {STEPS_CTE}
SELECT family, {KEY}, preds, coalesce(label, 0) AS actual, label IS NULL AS actual_missing,
    abs(actual - preds) AS absolute_error
FROM steps
WHERE measure = 'sellin' AND time_step = 3 AND preds IS NOT NULL
    AND target_ix IN (SELECT ix FROM spine)
"""

ERRORS_BY_STEP = f"""
WITH {STEPS_CTE} SELECT family, measure, time_step, {_MAE} FROM steps GROUP BY ALL
"""

META_ERRORS_BY_FOLD = f"""
WITH {_DEMAND_CTE},
averaged AS (
    SELECT {KEY}, base_family, meta_family, fold, avg({finite_or_null("preds")}) AS preds
    FROM meta_predictions WHERE {VALID_KEY_PREDICATE} GROUP BY ALL
),
pairs AS (
    SELECT *, avg(abs(label - preds)) OVER (PARTITION BY base_family, meta_family) AS overall
    FROM averaged LEFT JOIN demand USING ({KEY})
)
SELECT base_family, meta_family, fold, {_MAE}, max(overall) AS overall_mae FROM pairs GROUP BY ALL
"""

POOLED_ERRORS = f"""
WITH {STEPS_CTE},
pairs AS (
    SELECT family, measure, 1 AS lookback, label, preds FROM steps
    UNION ALL
    SELECT family, measure, 3, avg(label), avg(preds)
    FROM steps GROUP BY family, measure, sku_name, lookback_ix, time_step
)
SELECT family, measure, lookback, {_MAE} FROM pairs GROUP BY ALL
"""

MEMBER_AND_BLEND_ERRORS = f"""
WITH {_DEMAND_CTE}, {MEMBERS_CTE},
candidates AS (
    SELECT * FROM members
    UNION ALL SELECT {KEY}, 'blend', 'all', avg(preds) FROM members GROUP BY {KEY}
)
SELECT layer, member, {_MAE}
FROM candidates JOIN demand USING ({KEY}) WHERE label IS NOT NULL GROUP BY ALL
"""

ERRORS_BY_CRITERION = f"""
WITH {STEPS_CTE},
errors AS (
    SELECT family, measure, time_step, unnest(['absolute', 'squared', 'shortfall']) AS criterion,
        unnest([abs(miss), miss * miss, if(miss < 0, 0, miss)]) AS row_error
    FROM (SELECT *, label - preds AS miss FROM steps)
)
SELECT criterion, family, measure, time_step, count(row_error) AS pair_count,
    avg(row_error) AS mean_error, max(pooled) AS pooled_error
FROM (
    SELECT *, avg(row_error) OVER (PARTITION BY criterion, family, measure) AS pooled FROM errors
)
GROUP BY ALL
"""
