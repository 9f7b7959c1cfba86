"""DuckDB SQL for the single-feature linear meta learner."""

from shelfcast.queries.common_sql import KEY, STEPS_CTE, folds_cte

OUT_OF_FOLD_SLOPES = f"""
WITH RECURSIVE {STEPS_CTE},
pairs AS (
    SELECT family, steps.sku_name, steps.year, steps.month, preds AS sellout_preds,
        sellin AS sellin_target
    FROM steps JOIN panel ON panel.sku_name = steps.sku_name AND ix = target_ix
    WHERE measure = 'sellout' AND time_step = 3 AND preds IS NOT NULL AND sellin IS NOT NULL
),
{folds_cte("pairs", "family")},
folded AS (
    SELECT * FROM pairs JOIN (SELECT grp AS family, year, month, fold FROM folds)
        USING (family, year, month)
),
slopes AS (
    SELECT own.family, own.fold, coalesce(
        sum(sellout_preds * sellin_target) / nullif(sum(sellout_preds * sellout_preds), 0), 0
    ) AS slope
    FROM (SELECT DISTINCT family, fold FROM folded) own
        LEFT JOIN folded ON folded.family = own.family AND folded.fold <> own.fold
    GROUP BY ALL
)
SELECT family, {KEY}, fold, sellout_preds, sellin_target, slope, slope * sellout_preds AS preds
FROM folded JOIN slopes USING (family, fold)
"""
