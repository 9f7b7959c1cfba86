"""Compare the linear queries with brute-force reference implementations in pandas and NumPy."""

from functools import cache

import numpy as np
import pandas as pd
import pytest

from shelfcast.models.linear import fit_least_squares
from shelfcast.queries import features_sql, linear, updates, updates_sql, validation_sql
from shelfcast.queries.common_sql import LABEL_COLUMNS, VALID_KEY_PREDICATE
from shelfcast.sources.small_tables import create_local_dataframe
from tests.helpers import (
    KEY,
    assert_same_rows,
    beats_median_baseline,
    to_pandas,
    fit_reference_ridge,
    run_sql,
)

MEASURES = ["sellin", "sellout"]
INPUTS = ["month", "year", *MEASURES]
COEFFICIENTS = [f"coef_{name}" for name in INPUTS]
TARGETS = [(measure, step) for measure in MEASURES for step in range(4)]
TOLERANCE = 1e-7


def least_squares(pdf, input_cols, label_col):
    return np.linalg.lstsq(
        pdf[input_cols].to_numpy(float), pdf[label_col].to_numpy(float)
    )[0]


def fit_fold_models(pdf, input_cols, label_col):
    return np.array(
        [least_squares(pdf[pdf["fold"] != k], input_cols, label_col) for k in range(3)]
    )


def to_period_number(pdf):
    return pdf["year"] * 12 + pdf["month"] - 1


def with_year_month(pdf, period):
    return pdf.assign(year=period // 12, month=period % 12 + 1)


def identifiers(pdf):
    return (
        pdf["sku_name"] + "_" + pdf["month"].astype(str) + "_" + pdf["year"].astype(str)
    )


class ReferenceImputer:
    """Impute missing values with item medians, falling back to period medians and then 0."""

    def __init__(self, panel, columns):
        self.panel = panel
        self.items = panel.groupby("sku_name", as_index=False)[columns].median()
        item_imputed = self._fill_from(panel, self.items, ["sku_name"])
        self.periods = item_imputed.groupby(["year", "month"], as_index=False)[
            columns
        ].median()

    def fill(self, pdf):
        item_imputed = self._fill_from(pdf, self.items, ["sku_name"])
        return self._fill_from(item_imputed, self.periods, ["year", "month"]).fillna(0)

    def inputs_at(self, pdf, origin):
        keys = with_year_month(pdf[["sku_name"]].drop_duplicates(), origin)
        return self.fill(keys.merge(self.panel[KEY + MEASURES], how="left"))

    @staticmethod
    def _fill_from(pdf, medians, join_keys):
        return pdf.reset_index(drop=True).fillna(
            pdf[join_keys].merge(medians, how="left")
        )


class ReferenceBaseline:
    """The imputed panel and 24 fold models for a data directory."""

    def __init__(self, data_dir):
        self.panel = to_pandas(run_sql(data_dir, features_sql.LABELLED_PANEL))
        self.requests = to_pandas(
            run_sql(data_dir, f"FROM forecast_requests WHERE {VALID_KEY_PREDICATE}")
        )
        self.origin = to_period_number(self.requests).min() - 1
        self.filler = ReferenceImputer(self.panel, MEASURES + LABEL_COLUMNS)
        folds = to_pandas(run_sql(data_dir, validation_sql.PERIOD_FOLDS))[
            ["year", "month", "fold"]
        ]
        self.rows = self.filler.fill(self.panel).merge(folds)
        self.models = {
            (m, h): fit_fold_models(self.rows, INPUTS, f"{m}_target_{h}")
            for m, h in TARGETS
        }
        for (measure, step), fold_coefs in self.models.items():
            oof_coefs = fold_coefs[self.rows["fold"]]
            self.rows[f"{measure}_preds_{step}"] = (self.rows[INPUTS] * oof_coefs).sum(
                axis=1
            )

    def forecast(self, pdf, measure, step):
        return (pdf[INPUTS].to_numpy(float) @ self.models[measure, step].T).mean(axis=1)


get_reference_baseline = cache(ReferenceBaseline)


def test_complete_case_fit(spark, data_dir):
    expected = []
    for measure in MEASURES:
        label_col = f"{measure}_target_3"
        pdf = get_reference_baseline(data_dir).panel.dropna(
            subset=[*MEASURES, label_col]
        )
        coefs = least_squares(pdf, INPUTS, label_col)
        expected.append(
            (
                measure,
                len(pdf),
                *coefs,
                (pdf[label_col] - pdf[INPUTS] @ coefs).abs().mean(),
            )
        )
    expected = pd.DataFrame(
        expected, columns=["measure", "train_rows", *COEFFICIENTS, "train_mae"]
    )
    assert_same_rows(linear.linear_fit(spark, data_dir), expected, TOLERANCE)


def test_fold_models(spark, data_dir):
    reference = get_reference_baseline(data_dir)
    expected = pd.DataFrame(
        [
            (*target, fold, (reference.rows["fold"] != fold).sum(), *coefs)
            for target, fold_coefs in reference.models.items()
            for fold, coefs in enumerate(fold_coefs)
        ],
        columns=["measure", "time_step", "fold", "train_rows", *COEFFICIENTS],
    )
    assert_same_rows(linear.fit_direct_horizons(spark, data_dir), expected, TOLERANCE)


def test_out_of_fold_predictions(spark, data_dir):
    expected = get_reference_baseline(data_dir).rows.drop(
        columns=MEASURES + LABEL_COLUMNS
    )
    assert_same_rows(linear.oof_predict_horizons(spark, data_dir), expected, TOLERANCE)


def test_chained_out_of_fold_predictions(spark, data_dir):
    pdf = get_reference_baseline(data_dir).rows.copy()
    for measure, step in TARGETS:
        input_cols = INPUTS + [
            f"{measure}_preds_{prev_step}" for prev_step in range(step)
        ]
        train_sets = [pdf[pdf["fold"] != fold] for fold in range(3)]
        label_col = f"{measure}_target_{step}"
        fold_coefs = np.array(
            [
                fit_reference_ridge(train[input_cols], train[label_col], step)
                for train in train_sets
            ]
        )
        pdf[f"{measure}_preds_{step}"] = (
            pdf[input_cols] * fold_coefs[pdf["fold"]]
        ).sum(axis=1)
    expected = pdf.drop(columns=MEASURES + LABEL_COLUMNS)
    assert_same_rows(
        linear.linear_chained_horizons(spark, data_dir), expected, TOLERANCE
    )


@pytest.mark.parametrize("folder", ["medium_dir", "large_dir"])
def test_chained_mae_is_comparable_to_direct_mae_at_every_step(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    chained = to_pandas(linear.linear_chained_horizons(spark, data_dir))
    pdf = get_reference_baseline(data_dir).rows.merge(
        chained, on=KEY, suffixes=("_direct", "")
    )
    for measure, step in TARGETS:
        labels, pred_col = pdf[f"{measure}_target_{step}"], f"{measure}_preds_{step}"
        assert beats_median_baseline(labels, pdf[pred_col])
        chained_mae, direct_mae = (
            (labels - pdf[column]).abs().mean()
            for column in (pred_col, f"{pred_col}_direct")
        )
        assert chained_mae < 1.02 * direct_mae


def test_forecasts_for_all_steps(spark, data_dir):
    reference = get_reference_baseline(data_dir)
    pdf = reference.filler.inputs_at(reference.requests, reference.origin)
    expected = pd.concat(
        with_year_month(
            pdf[["sku_name"]].assign(time_step=step), reference.origin + step + 1
        ).assign(
            **{
                f"{measure}_preds": reference.forecast(pdf, measure, step)
                for measure in MEASURES
            }
        )
        for step in range(4)
    )
    assert_same_rows(linear.forecast_horizons(spark, data_dir), expected, TOLERANCE)


def test_stacked_forecast_applies_meta_models(spark, data_dir):
    reference = get_reference_baseline(data_dir)
    pdf = reference.filler.inputs_at(reference.requests, reference.origin)
    slope = fit_fold_models(
        reference.rows, ["sellout_preds_3"], "sellin_target_3"
    ).mean()
    base_preds = reference.forecast(pdf, "sellin", 3)
    meta_preds = slope * reference.forecast(pdf, "sellout", 3)
    expected = {
        "Item_ID": identifiers(with_year_month(pdf, reference.origin + 4)),
        "sku_name": pdf["sku_name"],
        "base_preds": base_preds,
        "meta_preds": meta_preds,
        "Target": (base_preds + 2 * meta_preds) / 3,
    }
    result = linear.linear_stack_forecast(spark, data_dir)
    assert_same_rows(result, pd.DataFrame(expected), TOLERANCE)


def test_roll_forward_forecasts_from_latest_feed_period(spark, data_dir):
    reference = get_reference_baseline(data_dir)
    feed = to_pandas(run_sql(data_dir, updates_sql.FEED_PANEL))[KEY + MEASURES]
    origin = to_period_number(feed).max()
    pdf = reference.filler.fill(feed[to_period_number(feed) == origin])
    expected = {
        "Item_ID": identifiers(with_year_month(pdf, origin + 4)),
        "sku_name": pdf["sku_name"],
        "new_item": ~pdf["sku_name"].isin(reference.panel["sku_name"]),
        "Target": reference.forecast(pdf, "sellin", 3),
    }
    result = linear.roll_forward_forecast(spark, data_dir)
    assert_same_rows(result, pd.DataFrame(expected), TOLERANCE)


def test_stream_scores_requests_within_horizon(spark, data_dir):
    reference = get_reference_baseline(data_dir)
    origin = to_period_number(reference.panel).max()
    expected = []
    for step in range(4):
        step_requests = reference.requests[
            to_period_number(reference.requests) == origin + step + 1
        ]
        pdf = reference.filler.inputs_at(step_requests, origin)
        forecasts = {
            "Item_ID": identifiers(with_year_month(pdf, origin + step + 1)),
            "sku_name": pdf["sku_name"],
            "time_step": step,
            "Target": reference.forecast(pdf, "sellin", step),
        }
        expected.append(pd.DataFrame(forecasts))
    result = updates.stream_request_scoring(spark, data_dir)
    assert_same_rows(result, pd.concat(expected), TOLERANCE)


def test_backtest(spark, data_dir):
    panel = get_reference_baseline(data_dir).panel
    periods = sorted(set(to_period_number(panel)))
    report = []
    for train_length in range(9, len(periods) - 4, 4):
        origin = periods[train_length - 1]
        target_period = periods[train_length + 3]
        imputer = ReferenceImputer(panel[to_period_number(panel) <= origin], MEASURES)
        train_pdf = panel[to_period_number(panel) <= periods[train_length - 5]].dropna(
            subset="sellin_target_3"
        )
        coefs = least_squares(imputer.fill(train_pdf), INPUTS, "sellin_target_3")
        val_pdf = imputer.inputs_at(
            panel[to_period_number(panel).between(origin + 1, target_period)], origin
        )
        actuals = panel[to_period_number(panel) == target_period].set_index("sku_name")[
            "sellin"
        ]
        errors = (
            val_pdf["sku_name"].map(actuals).fillna(0) - val_pdf[INPUTS] @ coefs
        ).abs()
        report.append(
            (
                train_length,
                target_period // 12,
                target_period % 12 + 1,
                len(val_pdf),
                errors.mean(),
            )
        )
    columns = ["train_periods", "year", "month", "val_sku_count", "Walk_forward_mae"]
    expected = pd.DataFrame(report, columns=columns)
    expected["mean_mae"] = expected["Walk_forward_mae"].mean()
    assert_same_rows(linear.linear_backtest(spark, data_dir), expected, TOLERANCE)


@pytest.mark.parametrize(
    "rows",
    [
        [(1, 0, 2), (2, 0, 4), (3, 0, 7)],
        [(1, 2000, 2), (2, 4000, 4), (3, 6000, 7)],
        [(7, 2020, 5)],
        [(1e-4, 3e6, 2), (2e-4, 1e6, 4), (5e-4, 2e6, 7)],
        [],
    ],
    ids=["zero input", "collinear", "one row", "unequal units", "no rows"],
)
def test_least_squares_returns_minimum_norm_solution(spark, rows):
    df = create_local_dataframe(spark, rows, "a double, b double, y double")
    model = fit_least_squares(df, ["a", "b"], "y")
    expected = least_squares(to_pandas(df), ["a", "b"], "y")
    assert list(model.coefficients.values()) == pytest.approx(
        expected, rel=1e-6, abs=1e-12
    )
