"""Tests for PCA against a NumPy reference, and for the end-to-end feature job."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast import Settings
from shelfcast.operators.selection import Components, Scaler
from shelfcast.plans import preparation
from shelfcast.plans.preparation import run_preparation
from shelfcast.queries import features_sql, imputation_sql, selection, selection_sql
from shelfcast.session import map_concurrently
from shelfcast.sources.stored_table import StoredTable
from shelfcast.sources.tables import SALES_HISTORY, read_table
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    to_pandas,
    period,
    run_sql,
)


def reference_pca(data_dir):
    """Return feature names, plus eigenvalues and eigenvectors in descending order of variance."""
    z_scores = to_pandas(run_sql(data_dir, selection_sql.STANDARDIZED_FEATURES)).filter(
        regex="^z_"
    )
    eigvals, eigvecs = np.linalg.eigh(z_scores.cov())
    return (
        [name.removeprefix("z_") for name in z_scores.columns],
        eigvals[::-1],
        eigvecs.T[::-1],
    )


def test_explained_variance_matches_numpy(spark, data_dir):
    _, eigvals, _ = reference_pca(data_dir)
    actual = to_pandas(selection.pca_explained_variance(spark, data_dir))
    assert list(actual["component"]) == list(range(1, 28))
    np.testing.assert_allclose(
        actual["variance_share"], eigvals / eigvals.sum(), atol=1e-9
    )
    np.testing.assert_allclose(
        actual["cumulative_share"], eigvals.cumsum() / eigvals.sum(), atol=1e-8
    )
    assert actual["variance_share"].is_monotonic_decreasing
    assert actual["variance_share"].iloc[-1] == 0


def test_each_component_selects_feature_with_largest_absolute_loading(
    spark, medium_dir
):
    names, _, eigvecs = reference_pca(medium_dir)
    actual = to_pandas(selection.pca_select_features(spark, medium_dir))
    abs_loadings = np.abs(eigvecs[:15])
    assert list(actual["feature"]) == [
        names[index] for index in abs_loadings.argmax(axis=1)
    ]
    np.testing.assert_allclose(
        actual["abs_loading"], abs_loadings.max(axis=1), atol=1e-8
    )
    assert list(actual["first_pick"]) == list(~actual["feature"].duplicated())


def test_tied_loadings_select_first_feature_regardless_of_scale(spark):
    df = spark.range(50).selectExpr(
        "0.1D AS flat", "id / 1e9 AS tiny", "id * -1e6 AS huge"
    )
    components = Components.fit(df, df.columns)
    assert components.nominations(1)[0].feature == "tiny"
    assert [ratio for _, ratio, _ in components.explained_variance()] == pytest.approx(
        [1, 0, 0]
    )


def test_components_can_be_fitted_concurrently(spark):
    columns = "id AS a", "id % 7 AS b", "sin(id) AS c", "id + 9 * (id % 3) AS d"
    dfs = [spark.range(size).selectExpr(*columns) for size in range(20, 140, 20)]
    fitted = map_concurrently(spark, lambda df: Components.fit(df, df.columns), dfs)
    for df, components in zip(dfs, fitted):
        eigvals = np.linalg.eigvalsh(to_pandas(df).corr())[::-1]
        np.testing.assert_allclose(components.shares, eigvals / len(columns))


@pytest.mark.parametrize("size", [0, 1, 5])
def test_constant_features_have_zero_explained_variance(spark, size):
    components = Components.fit(
        spark.range(size).selectExpr("1D AS a", "2D AS b"), ["a", "b"]
    )
    assert [ratio for _, ratio, _ in components.explained_variance()] == [0, 0]


def test_feature_job_matches_reference_sql_given_fitted_vocabulary(
    spark, small_dir, tmp_path, location, monkeypatch
):
    sales_df = read_table(spark, small_dir, SALES_HISTORY)
    training = run_preparation(sales_df, location, Settings())

    tables_dir = tmp_path / "tables"
    sales_df.write.parquet(str(tables_dir / "sku_history.parquet"))
    training.state.vocabulary.write.parquet(str(tables_dir / "sku_codes.parquet"))
    assert_matches_sql(
        training.rows, str(tables_dir), imputation_sql.FILLED_FEATURE_PANEL
    )
    assert_matches_sql(
        training.state.context, str(tables_dir), features_sql.LATEST_FEATURE_ROWS
    )
    assert_same_rows(selection.prepare_training_set(spark, small_dir), training.rows)
    assert training.state.inputs[:4] == ["month", "year", "sellin", "sellout"]
    assert not StoredTable(location / "invalid_sales").read().isEmpty()

    monkeypatch.delattr(preparation, "prepare")
    assert (
        run_preparation(sales_df, location, Settings()).state.inputs
        == training.state.inputs
    )
    with pytest.raises(ValueError, match="other settings"):
        run_preparation(sales_df, location, Settings(horizon=2))
    with pytest.raises(ValueError, match="too recent"):
        training.state.rows_to_score(training.state.vocabulary, period(2023, 1))


def test_components_are_fitted_in_single_pass(spark):
    row_counter = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda x: row_counter.add(1) or x, "long")
    df = spark.range(50).select(counting_udf("id").alias("a"), F.sin("id").alias("b"))
    Components.fit(df, df.columns)
    assert row_counter.value == 50


def test_scaler_computes_moments_in_batches_without_precision_loss(spark, monkeypatch):
    monkeypatch.delattr("pyspark.ml.stat.Summarizer.metrics")
    columns = (
        "123456.789D AS flat",
        "1e9 + id % 3 AS far",
        "if(id % 5 = 0, null, id) AS gappy",
    )
    df = spark.range(90_000, numPartitions=3).where("id < 55000").selectExpr(*columns)
    scaler = Scaler.fit(df, df.columns)
    pdf = to_pandas(df).fillna(0)
    assert scaler.moments["flat"] == (123456.789, 0)
    for name in ("far", "gappy"):
        expected = pdf[name].mean(), pdf[name].std(ddof=0)
        assert scaler.moments[name] == pytest.approx(expected, rel=1e-9)
