"""Gradient boosting tests: reference parity, Spark job counts, early stopping and resuming."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfcast import Settings
from shelfcast.models import bins, blocks, growth
from shelfcast.models.bins import BinnedInput, fit_edges
from shelfcast.models.bundles import bundle_inputs
from shelfcast.models.crossval import ModelSet, cross_validate, train_and_pause
from shelfcast.models.families import SNAPSHOTS, load_model
from shelfcast.models.summaries import Examples
from shelfcast.models.tasks import Task, horizon_stages
from shelfcast.models.trees import Tree
from shelfcast.operators.folds import with_folds
from shelfcast.queries import boosting, presets
from shelfcast.settings import DEFAULT_TREES, TreeSettings
from tests.helpers import assert_same_rows, to_pandas, list_intermediate_folders
from tests.plain_boosting import predictions_by_round

pytestmark = pytest.mark.trees

INPUTS = ["sellin", "sellout"]
LABEL = "sellin_target_0"
FAST_TREE_SETTINGS = TreeSettings("squared", rate=0.5, depth=2, bins=32, patience=2)
SMALL_TREES = {
    "penalized": replace(
        FAST_TREE_SETTINGS, depth=4, max_leaves=6, min_leaf_rows=12, l1=9.0, l2=3.0
    ),
    "plain": FAST_TREE_SETTINGS,
    "median": replace(FAST_TREE_SETTINGS, loss="absolute", depth=3),
}


def make_tasks(families, inputs=INPUTS) -> list[Task]:
    return [Task(family, "sellin", 0, inputs, family) for family in families]


def get_all_models(cv_result) -> list:
    return [
        model for fitted in cv_result.models.fitted for model in fitted.models.values()
    ]


def assert_same_models(actual, expected) -> None:
    for left, right in zip(
        get_all_models(actual), get_all_models(expected), strict=True
    ):
        assert left.val_mae == right.val_mae
        np.testing.assert_equal(left.trees, right.trees)


@pytest.fixture(scope="module")
def noisy(spark):
    """Build a noisy linear dataset that one small tree underfits and many trees overfit."""
    rng, size = np.random.default_rng(5), 600
    pdf = pd.DataFrame(
        {name: rng.integers(-3, 20, size).astype(float) for name in INPUTS}
    )
    pdf[LABEL] = 5 * pdf["sellin"] + 2 * pdf["sellout"] + rng.normal(0, 9, size)
    pdf["sellin_target_1"] = 2 * pdf[LABEL]
    pdf = pdf.mask(rng.random(pdf.shape) < 0.05)
    keys = {"sku_name": pdf.index.astype(str), "year": 2020, "month": pdf.index % 6 + 1}
    return spark.createDataFrame(pa.Table.from_pandas(pdf.assign(**keys))).coalesce(1)


@pytest.fixture
def grown(monkeypatch) -> list:
    """Record every call to ``TreeGrower.grow``."""
    calls, grow = [], growth.TreeGrower.grow
    monkeypatch.setattr(
        growth.TreeGrower, "grow", lambda *args: calls.append(args) or grow(*args)
    )
    return calls


@pytest.mark.parametrize("inputs", [INPUTS, INPUTS[:1]])
def test_predictions_and_early_stopping_match_reference(noisy, location, grown, inputs):
    settings = Settings(trees=SMALL_TREES, round_cap=10_000)
    cv_result = cross_validate(
        noisy, [make_tasks(SMALL_TREES, inputs)], settings, location
    )
    pdf = to_pandas(cv_result.rows)
    labels = pdf[LABEL].to_numpy()
    features = pdf[inputs].fillna(0).to_numpy()
    for fitted in cv_result.models.fitted:
        for fold, model in fitted.models.items():
            is_val = (pdf["fold"] == fold).to_numpy()
            is_train = ~is_val & pd.notna(labels)
            preds = predictions_by_round(
                features, labels, is_train, model.settings, model.rounds_run
            )
            errors = labels - preds
            np.testing.assert_allclose(
                model.val_mae, np.nanmean(abs(errors[:, is_val]), axis=1)
            )
            np.testing.assert_allclose(
                model.train_mse, (errors[:, is_train] ** 2).mean(axis=1)
            )
            best_preds = preds[np.argmin(model.val_mae), is_val]
            np.testing.assert_allclose(
                pdf.loc[is_val, fitted.task.output], best_preds, atol=1e-9
            )
            assert model.rounds_run == model.best_round + 2 and not model.stopped_by_cap
    assert len(grown) == sum(
        1 + model.rounds_run for model in get_all_models(cv_result)
    )
    assert_same_models(
        replace(cv_result, models=ModelSet.load(location, settings)), cv_result
    )


def test_job_count_does_not_grow_with_models_per_stage(spark, noisy):
    def count_jobs(count: int) -> int:
        families = {f"copy_{i}": FAST_TREE_SETTINGS for i in range(count)}
        spark.sparkContext.setJobGroup(f"stage of {count}", "counted")
        cross_validate(
            noisy, [make_tasks(families)], Settings(trees=families, round_cap=3)
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"stage of {count}")
        )

    assert 8 < count_jobs(12) <= count_jobs(1) < 30


def test_resumed_training_yields_same_models_without_repeating_rounds(
    noisy, location, grown
):
    families = {
        **SMALL_TREES,
        "drawn": replace(FAST_TREE_SETTINGS, input_share=0.5, rate=0.2),
    }
    families["early"] = replace(FAST_TREE_SETTINGS, round_cap=2)
    settings = Settings(trees=families, round_cap=9, snapshot_rounds=4)
    tasks = make_tasks(families)
    uninterrupted = cross_validate(noisy, [tasks], settings)
    num_trees = len(grown)

    for pause_round in (3, 3, 5):
        train_and_pause(noisy, tasks, settings, location, pause_round)
    early_path = Path(location.path, tasks[-1].model_path(0), "nodes.parquet")
    mtime = early_path.stat().st_mtime_ns
    snapshots = location / SNAPSHOTS / tasks[-2].model_path(0)
    assert [load_model(snapshots / name).rounds_run for name in snapshots.names()] == [
        3,
        4,
        5,
    ]

    assert_same_models(
        cross_validate(noisy, [tasks], settings, location), uninterrupted
    )
    assert len(grown) == 2 * num_trees and early_path.stat().st_mtime_ns == mtime


def test_models_are_unaffected_by_partitioning_and_cache_eviction(
    spark, noisy, monkeypatch
):
    settings = Settings(trees=SMALL_TREES, round_cap=3)
    stages = [make_tasks(["plain", "median"])]
    expected = cross_validate(noisy, stages, settings)
    dirs_before = list_intermediate_folders(spark)
    original_add = blocks.BlockCache.add

    def evict_cache_and_add(self, trees):
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        original_add(self, trees)

    monkeypatch.setattr(blocks.BlockCache, "add", evict_cache_and_add)
    monkeypatch.setattr(growth, "FINE_ROWS", 0)
    monkeypatch.setattr(blocks, "FAN_IN", 3)
    monkeypatch.setattr(blocks, "CHECKPOINT_ROUNDS", 2)
    actual = cross_validate(
        noisy.repartition(7), stages, replace(settings, partition_rows=70)
    )
    assert_same_models(actual, expected)
    assert_same_rows(actual.rows, expected.rows, tolerance=0)
    assert len(list_intermediate_folders(spark) - dirs_before) == 1
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_combined_fold_scoring_matches_individual_models(noisy):
    settings = Settings(trees=SMALL_TREES, round_cap=2)
    cv_result = cross_validate(noisy, [make_tasks(["plain"])], settings)
    [fitted] = cv_result.models.fitted
    two_folds = replace(fitted, models={fold: fitted.models[fold] for fold in (0, 2)})
    per_fold = {
        f"of_{fold}": model.column() for fold, model in two_folds.models.items()
    }
    combined = {"held_out": two_folds.out_of_fold(), "mean": two_folds.forecast()}
    nullable_fold_df = cv_result.rows.withColumn(
        "fold", F.expr("if(sellin = 7, null, fold)")
    )
    pdf = to_pandas(nullable_fold_df.withColumns(per_fold | combined))
    fold_masks = [pdf["fold"].isin([fold]) for fold in (0, 2)]
    expected = np.select(fold_masks, [pdf["of_0"], pdf["of_2"]], np.nan)
    np.testing.assert_array_equal(pdf["held_out"], expected)
    np.testing.assert_array_equal(pdf["mean"], (pdf["of_0"] + pdf["of_2"]) / 2)
    assert (
        nullable_fold_df.where(F.isnull(combined["held_out"])).count()
        == np.isnan(expected).sum()
    )


def test_chained_stage_bins_only_new_features(noisy, monkeypatch):
    calls = []
    monkeypatch.setattr(
        bins, "fit_edges", lambda *args: calls.append(args[1]) or fit_edges(*args)
    )
    stages = horizon_stages("plain", ["sellin"], INPUTS, 2)
    pdf = to_pandas(
        cross_validate(noisy, stages, Settings(trees=SMALL_TREES, round_cap=4)).rows
    )
    assert [[spec.column for spec in specs] for specs in calls] == [
        INPUTS,
        ["sellin_preds_0"],
    ]
    assert (
        pdf["sellin_preds_1"].corr(pdf["sellin_target_1"]) > 0.85
        and bins.BINS not in pdf
    )


def test_bins_are_equal_frequency_with_edges_between_values(spark):
    df = spark.range(10_000).selectExpr(
        "exp(id / 500) * 1e-6 AS wide",
        "2020 + id % 4 AS year",
        "sin(pi() * (id % 12) / 6) AS sine",
        "if(id % 2 = 0, null, -1D) AS gappy",
        "7 AS constant",
    )
    specs = [*(BinnedInput(name, 100) for name in df.columns), BinnedInput("wide", 256)]
    edges, pdf = fit_edges(df, specs), to_pandas(df)
    for num_bins in (100, 256):
        bin_counts = np.bincount(edges["wide", num_bins].searchsorted(pdf["wide"]))
        assert len(bin_counts) == num_bins and np.ptp(bin_counts) <= 2
    assert (
        list(edges["year", 100]) == [2020.5, 2021.5, 2022.5]
        and len(edges["sine", 100]) == 6
    )
    assert list(edges["gappy", 100]) == [-0.5] and not len(edges["constant", 100])


@pytest.mark.parametrize("size", [1, 2, 7, 20_000, 20_001])
def test_leaf_medians_are_exact_with_bounded_bucket_count(size):
    rng = np.random.default_rng(size)
    clustered = 1e3 + rng.integers(0, 1 << 30, size) / 2**40
    tied = rng.choice([0.0, -0.0, 7.0], size)
    cases = [
        rng.normal(0, 50, size).round(2),
        clustered,
        -clustered,
        tied,
        np.resize([-9, 1e3], size),
    ]
    stump = Tree(*map(np.array, ([1], [0], [np.inf], [size], [0.0])))
    one_bin = np.zeros((1, size), np.uint8)
    for values in cases:
        partitions = [
            Examples(
                one_bin,
                bundle_inputs(one_bin),
                values,
                np.zeros(size),
                indices,
                indices[:0],
            )
            for indices in np.array_split(np.arange(size), 3)
        ]
        search = growth.with_median_leaves(stump, 2.0**-60)
        merged = None
        with pytest.raises(StopIteration) as exc_info:
            for _ in range(5):
                [summary] = search.send(merged)
                merged = [summary.merge(*map(summary.of, partitions))]
                assert merged[0].shape[1] <= 1.1 * growth.MEDIAN_BUCKETS
        assert exc_info.value.value.value[0] == np.median(values)


def test_boosting_runs_to_family_round_cap_without_validation_labels(noisy):
    settings = Settings(trees={"own": replace(FAST_TREE_SETTINGS, round_cap=5)})
    model = get_all_models(
        cross_validate(noisy.where("month < 3"), [make_tasks(["own"])], settings)
    )[2]
    assert model.val_mae == [] and model.stopped_by_cap
    assert len(model.trees) - 1 == model.best_round == model.rounds_run == 5


def test_only_absolute_loss_is_robust_to_outliers(spark):
    df = spark.range(6000, numPartitions=1).selectExpr(
        "string(id) AS sku_name",
        "2020 AS year",
        "id % 3 + 1 AS month",
        "double(id DIV 600) AS sellin",
        f"if(id % 100 = 0, 100000D, 10D) AS {LABEL}",
    )
    stages = [make_tasks(["absolute", "depthwise"], ["sellin"])]
    predictions = to_pandas(cross_validate(df, stages, Settings(round_cap=8)).rows)
    np.testing.assert_allclose(predictions["absolute"], 10)
    np.testing.assert_allclose(predictions["depthwise"], 1009.9)


def test_extreme_label_does_not_degrade_median_precision(noisy):
    settings = Settings(trees=SMALL_TREES, round_cap=1)
    stages = [make_tasks(["median"])]
    outlier_df = noisy.withColumn(LABEL, F.expr(f"if(sku_name = '0', 1e18D, {LABEL})"))
    pdf = to_pandas(cross_validate(outlier_df, stages, settings).rows)
    features = pdf[INPUTS].fillna(0).to_numpy()
    labels = pdf[LABEL].to_numpy()
    is_val = (pdf["fold"] == 1).to_numpy()
    is_train = ~is_val & pd.notna(labels)
    [expected] = predictions_by_round(
        features, labels, is_train, SMALL_TREES["median"], 1
    )
    np.testing.assert_allclose(pdf.loc[is_val, "median"], expected[is_val], atol=0.01)


def test_absolute_loss_learning_curve_scales_with_labels(noisy):
    settings = Settings(
        trees={"median": replace(FAST_TREE_SETTINGS, loss="absolute", depth=1)},
        round_cap=4,
    )
    dfs = noisy, noisy.withColumn(LABEL, noisy[LABEL] * 4096)
    models, scaled_models = (
        get_all_models(cross_validate(df, [make_tasks(["median"])], settings))
        for df in dfs
    )
    for model, scaled_model in zip(models, scaled_models):
        assert model.val_mae[-1] < 0.9 * model.val_mae[0]
        np.testing.assert_allclose(
            np.multiply(model.val_mae, 4096), scaled_model.val_mae
        )


def test_learning_curves(spark, small_dir):
    curves = boosting.early_stopping_curve(spark, small_dir).collect()
    assert [curve.fold for curve in curves] == [0, 1, 2]
    for curve in curves:
        assert curve.train_rows + curve.val_rows == sum(
            other.val_rows for other in curves
        )
        assert curve.best_round == np.argmin(curve.val_mae) + 1
        assert len(curve.val_mae) == min(curve.round_cap, curve.best_round + 10)
        assert len(curve.train_mse) == len(curve.val_mae)
        assert curve.train_mse == sorted(curve.train_mse, reverse=True)


def test_resumed_models_stop_early_and_beat_median_baseline(spark, small_dir):
    models = boosting.resume_until_stall(spark, small_dir).collect()
    assert len({(model.family, model.fold) for model in models}) == 9
    assert {model.resumed_rounds > 0 for model in models} == {False, True}
    for model in models:
        assert model.best_round == np.argmin(model.val_mae) + 1
        stop_round = model.best_round + DEFAULT_TREES[model.family].patience
        assert len(model.val_mae) == model.rounds_run == stop_round
        assert model.resumed_rounds == max(stop_round - 20, 0)
        assert (
            pytest.approx(min(model.val_mae), rel=1e-10)
            == model.best_mae
            < model.baseline_mae
        )


def test_round_cap_is_not_lowered_by_presets_and_far_exceeds_patience():
    preset_settings = [
        value for value in vars(presets).values() if isinstance(value, Settings)
    ]
    assert (
        min(settings.round_cap for settings in preset_settings) == Settings().round_cap
    )
    assert all(
        Settings().round_cap >= 3 * params.patience
        for params in Settings().trees.values()
    )


def test_tree_settings_can_be_overridden_individually():
    settings = Settings.from_dict({"trees": {"deep": {"rate": 0.1, "round_cap": 500}}})
    assert settings.trees["deep"] == replace(
        Settings().trees["deep"], rate=0.1, round_cap=500
    )
    assert settings.trees["absolute"] == Settings().trees["absolute"]
    assert Settings.from_dict(settings.to_dict()) == settings
    for num_bins in (1, 257):
        with pytest.raises(ValueError, match="bins"):
            Settings.from_dict({"trees": {"deep": {"bins": num_bins}}})


def test_arrow_udfs_receive_shared_columns_instead_of_arrays(noisy):
    stages = [make_tasks(["plain"])]
    settings = Settings(trees=SMALL_TREES, round_cap=1)
    cv_result = cross_validate(noisy, stages, settings)
    df, models = cv_result.rows, cv_result.models
    binned = bins.BinnedRows(df).covering(BinnedInput(name, 8) for name in INPUTS)
    for result_df in (models.out_of_fold(df), models.forecast(df), binned.rows):
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert "ArrowEvalPython" in plan and "array(" not in plan


def test_bins_are_not_persisted_after_last_stage(spark, noisy):
    settings = Settings(trees=SMALL_TREES, round_cap=1)
    df = cross_validate(noisy, [make_tasks(["plain"])], settings).rows
    assert spark.read.parquet(*df.inputFiles()).columns == df.columns


def test_dropping_raw_inputs_preserves_chained_predictions(spark, noisy):
    families = {
        "plain": FAST_TREE_SETTINGS,
        "tall": replace(FAST_TREE_SETTINGS, depth=9, bins=200),
    }
    chains = [
        horizon_stages(name, ["sellin"], INPUTS, 2, prefix=name) for name in families
    ]
    stages = [first + second for first, second in zip(*chains)]
    pruned = cross_validate(
        noisy, stages, Settings(trees=families, round_cap=1), keep_inputs=False
    )
    assert not {*INPUTS, bins.BINS} & set(
        spark.read.parquet(*pruned.rows.inputFiles()).columns
    )
    expected_df = pruned.models.out_of_fold(with_folds(noisy, Settings().folds))
    assert_same_rows(pruned.rows, expected_df.select(pruned.rows.columns), tolerance=0)
