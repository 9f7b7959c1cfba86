"""Queries for feature scaling, feature selection and training set preparation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import KEY_COLS
from shelfcast.operators.selection import Components, Scaler
from shelfcast.plans.preparation import run_preparation
from shelfcast.queries.imputation import impute_history_panel
from shelfcast.queries.ingestion import read_dictionary
from shelfcast.queries.presets import STANDARD
from shelfcast.sources.small_tables import create_local_dataframe
from shelfcast.sources.stored_table import StoredTable
from shelfcast.sources.tables import SALES_HISTORY, read_table
from shelfcast.sources.workspace import create_workspace


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the imputed features to zero mean and unit variance."""
    imputed_df = impute_history_panel(spark, data_dir).filled
    return Scaler.fit(imputed_df, STANDARD.features).transform(
        imputed_df, keep=KEY_COLS
    )


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each principal component's individual and cumulative explained variance ratio."""
    variance_ratios = _fit_pca(spark, data_dir).explained_variance()
    schema = "component int, variance_share double, cumulative_share double"
    return create_local_dataframe(spark, variance_ratios, schema)


def pca_select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leading component's top feature by absolute loading; save the distinct names."""
    top_features = _fit_pca(spark, data_dir).nominations(STANDARD.components)
    schema = "component int, feature string, abs_loading double, first_pick boolean"
    top_features_df = create_local_dataframe(spark, top_features, schema)
    selected_df = top_features_df.filter("first_pick").select("feature")
    StoredTable(create_workspace(spark, "selected-features")).replace(selected_df)
    return top_features_df


def prepare_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full feature pipeline with a new vocabulary and return the stored training table."""
    sales_df = read_table(spark, data_dir, SALES_HISTORY)
    workspace = create_workspace(spark, "preparation")
    return run_preparation(
        sales_df, workspace, STANDARD, read_dictionary(spark, data_dir)
    ).rows


def _fit_pca(spark: SparkSession, data_dir: str) -> Components:
    return Components.fit(
        impute_history_panel(spark, data_dir).filled, STANDARD.features
    )
