"""Tests for cross-validation, chaining, stacking and blending, using learners with known output."""

import json
from itertools import permutations

import numpy as np
import pandas as pd
import pytest

from shelfcast import Settings, cli
from shelfcast.models.crossval import cross_validate
from shelfcast.models.tasks import horizon_stages
from shelfcast.operators.features import labelled_panel
from shelfcast.operators.spine import Spine
from shelfcast.queries import boosting, features_sql, imputation_sql, linear_sql
from shelfcast.queries.validation_sql import PERIOD_FOLDS, WINDOW_ITEM_COUNTS
from shelfcast.sources.stored_table import StoredTable
from tests.helpers import (
    KEY,
    assert_same_rows,
    to_pandas,
    list_intermediate_folders,
    fit_reference_ridge,
    run_sql,
    make_sales_df,
)
from tests.samples import STUB_WEIGHTS, StubLearner, make_seasonal_sales

SMALL_STACK = Settings(horizon=2, folds=2, components=2)


def expected_stub_predictions(
    rows: pd.DataFrame, meta_input_col: str = "sellout"
) -> pd.DataFrame:
    """Add the expected member predictions and their means for a four-step ``StubLearner`` stack."""
    chain_weights = {family: weight**4 for family, weight in STUB_WEIGHTS.items()}
    base = pd.DataFrame(
        {
            f"base_{f}": rows["sellin"].fillna(0) * chain_weights[f]
            for f in chain_weights
        }
    )
    meta = pd.DataFrame(
        {
            f"meta_{f}_{g}": rows[meta_input_col].fillna(0)
            * chain_weights[f]
            * STUB_WEIGHTS[g]
            for f, g in permutations(chain_weights, 2)
        }
    )
    members = base.join(meta)
    means = {"base_mean": base.mean(axis=1), "meta_mean": meta.mean(axis=1)}
    return rows.assign(
        **members, **means, blend=members.mean(axis=1), Target=members.mean(axis=1)
    )


def assert_matches_projection(result, expected: pd.DataFrame) -> None:
    """Assert that ``result`` equals ``expected`` projected onto the result's columns."""
    assert_same_rows(result, expected[result.columns])


@pytest.fixture(scope="module")
def training_rows(awkward_dir):
    imputed = to_pandas(run_sql(awkward_dir, imputation_sql.FILLED_FEATURE_PANEL))
    rows = imputed.merge(to_pandas(run_sql(awkward_dir, PERIOD_FOLDS)))
    return expected_stub_predictions(rows.assign(sellin_target=rows["sellin_target_3"]))


@pytest.fixture(scope="module")
def scoring_rows(awkward_dir):
    rows = to_pandas(run_sql(awkward_dir, imputation_sql.SCORING_ROWS))
    return expected_stub_predictions(rows.assign(Item_ID=rows["sku_name"] + "_10_2021"))


@pytest.mark.parametrize("chained", [False, True])
def test_cross_validation_predictions_are_out_of_fold(spark, chained):
    sales = make_sales_df(spark, make_seasonal_sales())
    settings = Settings(horizon=2)
    panel = labelled_panel(sales, Spine.of(sales), settings)
    stages = horizon_stages("linear", ["sellin"], ["month", "sellout"], 2, chained)
    folders_before = list_intermediate_folders(spark)
    validation = cross_validate(panel, stages, settings)
    assert len(list_intermediate_folders(spark) - folders_before) == 1

    rows = to_pandas(validation.rows)
    forecast = to_pandas(validation.models.forecast(panel))
    for step in range(2):
        inputs = ["month", "sellout"] + ["sellin_preds_0"] * (chained and step)
        label = f"sellin_target_{step}"
        output = f"sellin_preds_{step}"
        coefs = []
        for fold, held_out in rows.groupby("fold"):
            train = rows[rows["fold"] != fold].dropna(subset=label)
            coefs.append(
                fit_reference_ridge(
                    train[inputs], train[label], chained=len(inputs) - 2
                )
            )
            np.testing.assert_allclose(
                held_out[output], held_out[inputs] @ coefs[-1], rtol=1e-6
            )
        mean_coefs = np.mean(coefs, axis=0)
        np.testing.assert_allclose(
            forecast[output], forecast[inputs] @ mean_coefs, rtol=1e-6
        )


def test_forecast_excludes_folds_without_training_labels(spark):
    sales = make_sales_df(
        spark, [(item, 2020, month, 90, 5) for item in "abc" for month in (1, 2)]
    )
    panel = labelled_panel(sales, Spine.of(sales), Settings())
    settings = Settings(round_cap=2)
    stages = horizon_stages("depthwise", ["sellin"], ["sellout"], 1)
    validation = cross_validate(panel, stages, settings)
    rows = to_pandas(validation.rows)
    assert (rows["sellin_preds_0"].isna() == (rows["month"] == 1)).all()
    assert set(to_pandas(validation.models.forecast(panel))["sellin_preds_0"]) == {90}
    with pytest.raises(ValueError, match="no row has the label sellin_target_0"):
        cross_validate(panel.where("month = 2"), stages, settings)


@pytest.mark.parametrize("family", STUB_WEIGHTS)
def test_single_family_queries(spark, awkward_dir, fits, training_rows, family):
    expected = training_rows.assign(
        preds=training_rows["sellin"] * STUB_WEIGHTS[family]
    )
    assert_matches_projection(
        getattr(boosting, f"gbt_{family}")(spark, awkward_dir), expected
    )


def test_cold_start_error_uses_only_observed_labels(
    spark, awkward_dir, fits, training_rows
):
    observed = to_pandas(run_sql(awkward_dir, features_sql.MASKED_PANEL)).dropna(
        subset="sellin_target_3"
    )
    rows = observed[[*KEY, "masked"]].merge(training_rows)
    label = rows["sellin_target"]
    by_segment = rows.assign(
        segment=rows["masked"].map({True: "cold", False: "known"}),
        baseline=(label - label.median()).abs(),
        error=(label - rows["sellin"] * STUB_WEIGHTS["depthwise"]).abs(),
    ).groupby("segment", as_index=False)
    expected = by_segment.agg(
        item_count=("sku_name", "nunique"),
        row_count=("sku_name", "size"),
        mean_label=("sellin_target", "mean"),
        baseline_mae=("baseline", "mean"),
        mae=("error", "mean"),
    )
    assert_same_rows(boosting.cold_start_error(spark, awkward_dir), expected)


def test_chained_fit_reports_each_horizon_step(spark, awkward_dir, fits, training_rows):
    rows, weight = training_rows, STUB_WEIGHTS["deep"]
    expected = pd.concat(
        rows.assign(
            time_step=h,
            chained_inputs=h,
            sellin_target=rows[f"sellin_target_{h}"],
            preds=rows["sellin"] * weight ** (h + 1),
        )
        for h in range(4)
    )
    assert_matches_projection(
        boosting.fit_chained_horizons(spark, awkward_dir), expected
    )


def test_chained_forecasts_advance_one_month_per_step(
    spark, awkward_dir, fits, scoring_rows
):
    rows = scoring_rows.rename(
        columns={"sellin": "sellin_preds", "sellout": "sellout_preds"}
    )
    expected = pd.concat(rows.assign(time_step=h, month=7 + h) for h in range(4))
    for column in ("sellin_preds", "sellout_preds"):
        expected[column] *= STUB_WEIGHTS["deep"] ** (expected["time_step"] + 1)
    assert_matches_projection(
        boosting.forecast_chained_horizons(spark, awkward_dir), expected
    )


def test_base_layer_derives_target_month_from_row_origin(
    spark, awkward_dir, fits, training_rows
):
    rows = training_rows
    target_period = training_rows["year"] * 12 + training_rows["month"] + 3
    expected = rows.assign(
        year=target_period // 12,
        month=target_period % 12 + 1,
        sellin_preds=rows["base_depthwise"],
        sellout_target=rows["sellout_target_3"],
        sellout_preds=rows["sellout"].fillna(0) * STUB_WEIGHTS["depthwise"] ** 4,
    )
    assert_matches_projection(boosting.stack_base_layer(spark, awkward_dir), expected)


def test_meta_layer_pairs_each_family_with_the_other_two(spark, awkward_dir, fits):
    rows = to_pandas(run_sql(awkward_dir, linear_sql.OUT_OF_FOLD_SLOPES))
    pairs = pd.DataFrame(
        permutations(STUB_WEIGHTS, 2), columns=["base_family", "meta_family"]
    )
    expected = rows.merge(pairs, left_on="family", right_on="base_family")
    expected["preds"] = expected["sellout_preds"] * expected["meta_family"].map(
        STUB_WEIGHTS
    )
    assert_matches_projection(boosting.stack_meta_layer(spark, awkward_dir), expected)


def test_cli_writes_backtest_report(spark, awkward_dir, location):
    sales_args = ["--sales", f"{awkward_dir}/sku_history.parquet"]
    cli.main(
        ["backtest", *sales_args, "--output", location.path, "--forecaster", "linear"]
    )
    report = StoredTable(location / "backtest").read().collect()
    assert [row.train_periods for row in report] == [9, 13]
