"""Tests for running the forecaster as a Spark ML pipeline."""

import pytest
from pyspark.ml import Pipeline

from shelfcast import Settings
from shelfcast.estimators import DemandStack, PanelFeatures
from shelfcast.plans.preparation import prepare
from tests.helpers import assert_same_rows, make_sales_df
from tests.samples import make_seasonal_sales

pytestmark = pytest.mark.trees

SETTINGS = Settings(
    horizon=2, folds=2, components=3, round_cap=2, families=("depthwise", "linear")
)


@pytest.fixture(scope="module")
def sales(spark):
    return make_sales_df(spark, make_seasonal_sales(items=20, months=14))


@pytest.fixture(scope="module")
def model(sales, tmp_path_factory):
    """Save and reload an unfitted pipeline, then fit it with a ``predictionCol`` override."""
    path = str(tmp_path_factory.mktemp("pipeline") / "unfitted")
    Pipeline(stages=[PanelFeatures(SETTINGS), DemandStack(SETTINGS)]).save(path)
    pipeline = Pipeline.load(path)
    return pipeline.fit(sales, {pipeline.getStages()[1].predictionCol: "Target"})


def test_first_stage_output_matches_training_set(sales, model):
    training = prepare(sales, SETTINGS)
    features_df = model.stages[0].transform(sales)
    assert [
        name for name in SETTINGS.features if name in features_df.columns
    ] == training.state.inputs
    assert_same_rows(features_df, training.rows.select(features_df.columns))
