"""The physical plans have the properties that the jobs rely on at scale."""

import re

import pytest

from shelfcast import Settings
from shelfcast.functions.seasonal import SEASONAL_COLS, build_seasonal_features
from shelfcast.models.crossval import TASK_NO, CrossValidation, FittedTask, ModelSet
from shelfcast.models.tasks import Task
from shelfcast.operators.evaluation import block_means
from shelfcast.operators.features import build_features, with_rolling_medians
from shelfcast.operators.imputation import fit_imputation, item_medians
from shelfcast.operators.spine import Spine
from shelfcast.operators.vocabulary import fit_vocabulary
from shelfcast.plans.incremental import FeatureStore
from shelfcast.plans.preparation import filled_features
from shelfcast.queries import (
    evaluation,
    features,
    imputation,
    panel,
    predictions,
    validation,
)
from shelfcast.sources.tables import BASE_PREDICTIONS, SALES_HISTORY, read_table
from tests.helpers import assert_same_rows, to_pandas


@pytest.fixture(scope="module")
def plan_of(spark, small_dir):
    """Return a function that renders a query's physical plan with auto broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 2000)
    return (
        lambda query: query(session, small_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


@pytest.mark.parametrize(
    "query",
    [
        panel.densify_periods,
        panel.densify_items,
        features.build_features,
        features.padded_calendar_features,
        imputation.extend_context,
        validation.walk_forward_splits,
        predictions.unpivot_horizons,
        evaluation.mae_blended,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_cross_joins_or_python_udfs(plan_of, query):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|Pandas", plan_of(query)
    )


def test_build_features_shuffles_panel_once_and_prunes_columns(plan_of):
    plan = plan_of(features.build_features)
    item_shuffles = re.findall(r"Exchange hashpartitioning\(sku_name#\d+, \d+\)", plan)
    assert len(item_shuffles) == 2, "one for the panel and one for the vocabulary"
    assert plan.count("Window [") == 1
    assert plan.count("BroadcastExchange") == 1, "only the period medians"
    assert "inventory" not in plan


def test_seasonal_item_medians_are_exact_without_extra_shuffle(spark, awkward_dir):
    sales_df = read_table(spark, awkward_dir, SALES_HISTORY)
    settings = Settings()
    partial_vocabulary_df = fit_vocabulary(sales_df, settings).where(
        "hash(sku_name) % 3 <> 0"
    )
    fitted = filled_features(
        sales_df, partial_vocabulary_df, Spine.of(sales_df), settings
    )
    expected = item_medians(fitted.unfilled, SEASONAL_COLS)
    assert_same_rows(fitted.medians.items.select(expected.columns), expected)
    assert (
        "Exchange"
        not in fitted.medians.items._jdf.queryExecution().executedPlan().toString()
    )


def test_padding_adds_no_shuffle_beyond_item_partitioning(plan_of):
    assert plan_of(features.padded_calendar_features).count("Exchange") == 2


@pytest.mark.parametrize(
    "query", [imputation.extend_context, evaluation.mae_by_horizon]
)
def test_period_filters_are_pushed_down(plan_of, query):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(month,.*sellin", plan_of(query)
    )


def test_imputation_prunes_item_median_columns_and_preserves_unfilled_nulls(spark):
    dtypes = {f"value_{i}": "double" if i % 2 else "int" for i in range(35)}
    value_exprs = [
        f"{dtype}(if(hash(id, '{name}') % 4 = 0, null, id)) AS {name}"
        for name, dtype in dtypes.items()
    ]
    key_exprs = (
        "string(id DIV 4) AS sku_name",
        "2020 AS year",
        "int(id % 4 + 1) AS month",
    )
    df = spark.range(40, numPartitions=1).selectExpr(*key_exprs, *value_exprs)
    fitted = fit_imputation(df, list(dtypes), Spine.of(df))
    projected_df = fitted.filled.select("value_0")
    assert (
        "_of_item" not in projected_df._jdf.queryExecution().executedPlan().toString()
    )
    assert fitted.unfilled.dtypes == df.dtypes
    assert_same_rows(fitted.unfilled, df, tolerance=0)


def test_labelling_partition_count_scales_with_prediction_log_size(
    spark, small_dir, monkeypatch
):
    expected = evaluation.mae_pooled(spark, small_dir).toArrow()
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    rows_per_task = read_table(spark, small_dir, BASE_PREDICTIONS).count() // num_tasks
    monkeypatch.setattr("shelfcast.operators.predictions.TASK_LOG_ROWS", rows_per_task)
    assert (
        predictions.load_labelled_steps(spark, small_dir).rdd.getNumPartitions()
        >= num_tasks
    )
    assert_same_rows(evaluation.mae_pooled(spark, small_dir), expected)


def test_block_means_are_aggregated_before_exploding_by_task(spark):
    df = spark.range(60).selectExpr(
        *(
            "string(id DIV 12) AS sku_name",
            "2020 AS year",
            "id % 12 + 1 AS month",
            "0 AS fold",
        ),
        *("id % 12 DIV 3 AS lookback_ix", "nullif(id % 7, 0) * 1D AS sellin_target_0"),
        *("sqrt(id) AS first", "if(id < 4, null, -1D * id) AS second"),
    )
    tasks = [
        FittedTask(Task(name, "sellin", 0, [], name), {})
        for name in ("first", "second")
    ]
    cross_validation = CrossValidation(ModelSet(tasks), df)
    result = cross_validation.block_pairs()
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate") < plan.index("Exchange")
    expected = block_means(cross_validation.pairs(["lookback_ix"]), [TASK_NO])
    assert_same_rows(result, expected.select(result.columns))


def test_seasonal_sin_cos_use_lookup_and_match_computed_values(spark):
    months_df = spark.range(13, numPartitions=1).selectExpr(
        "int(nullif(id, 0)) AS month"
    )
    cases = [(cycle_length, fn) for cycle_length in range(13) for fn in ("sin", "cos")]
    result = months_df.select(
        [
            build_seasonal_features({n})[f"month_{fn}"].alias(f"{fn}_{n}")
            for n, fn in cases
        ]
    )
    assert not re.search(
        r"SIN\(|COS\(", result._jdf.queryExecution().executedPlan().toString()
    )
    expected_exprs = (
        f"rint({fn}(try_divide(2 * pi() * month, {n})) * 1e12) / 1e12"
        for n, fn in cases
    )
    assert result.collect() == months_df.selectExpr(*expected_exprs).collect()


def test_refreshed_features_are_read_without_join_or_shuffle(spark, location):
    reports_df = spark.range(72, numPartitions=1).selectExpr(
        *(
            "id AS report_id",
            "timestamp_seconds(id) AS sent_at",
            "string(id DIV 24) AS sku_name",
        ),
        *("int(id % 12 + 1) AS month", "int(2020 + id % 24 DIV 12) AS year"),
        *("double(id % 7) AS sellin", "double(id) AS sellout"),
    )
    vocabulary_df = spark.range(2).selectExpr(
        "id AS sku_coded", "string(id) AS sku_name"
    )
    store = FeatureStore(location, vocabulary_df, Settings())
    store.start(reports_df.where("report_id <> 22"))
    store.refresh(reports_df.where("report_id = 22"))
    stored_df = store.features.read()
    assert not re.search(
        "Join|Exchange", stored_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_same_rows(
        stored_df,
        build_features(reports_df, vocabulary_df, Spine.of(reports_df), Settings()),
    )


def test_rolling_medians_handle_gaps_without_collect_list(spark):
    value_exprs = (
        "2020 AS year",
        "int(id) AS month",
        "if(id = 10, null, double(id * 5 % 7)) AS sellin",
    )
    series_df = spark.range(1, 13).selectExpr("'a' AS sku_name", *value_exprs)
    settings = Settings(measures=("sellin",), windows=(1, 2, 3))
    result = with_rolling_medians(
        series_df.where("month <> 5"), Spine.of(series_df), settings
    )
    assert "collect_list" not in result._jdf.queryExecution().executedPlan().toString()
    expected = to_pandas(series_df)
    observed_sellin = expected["sellin"].mask(expected["month"] == 5)
    for column, window_size in zip(settings.rolling_columns, settings.windows):
        expected[column] = observed_sellin.rolling(window_size).median()
    assert_same_rows(result, expected[expected["month"] != 5].reset_index(drop=True))
