"""Item lookups in stored tables read only the buckets that contain those items."""

from pathlib import Path

import pytest

from shelfcast import Settings
from shelfcast.plans.linear_baseline import LinearBaseline, fit_baseline
from shelfcast.plans.preparation import ScoringState, prepare
from shelfcast.sources import stored_table
from shelfcast.sources.small_tables import create_local_dataframe
from shelfcast.sources.stored_table import StoredTable, item_bucket
from shelfcast.sources.tables import (
    FORECAST_REQUESTS,
    SALES_FEED,
    stream_table,
    table_path,
)
from shelfcast.streaming.reports import ContextRefresh
from shelfcast.streaming.requests import RequestScoring
from shelfcast.streaming.runtime import run_streams
from tests.helpers import assert_same_rows, period, make_sales_df
from tests.samples import make_seasonal_sales

SETTINGS = Settings(windows=(2,), components=2)
ORIGIN = period(2020, 6)


@pytest.fixture(autouse=True)
def small_buckets(monkeypatch):
    monkeypatch.setattr(stored_table, "BUCKET_ROWS", 10)


@pytest.fixture(scope="module")
def sales(spark):
    return make_sales_df(spark, make_seasonal_sales(items=300, months=6))


@pytest.fixture(scope="module")
def ten_items(spark):
    return create_local_dataframe(
        spark, [(f"item{n}",) for n in range(20, 340, 35)], "sku_name string"
    )


def corrupt_other_buckets(location, items_df) -> None:
    """Corrupt the bucket files not needed for the given items, so an unpruned read fails."""
    bucket_ids = [
        bucket_id
        for [bucket_id] in items_df.select(
            item_bucket(stored_table.MAX_BUCKETS)
        ).collect()
    ]
    files = list(Path(location.path).rglob("bucket_of_*/*.parquet"))
    num_corrupted = 0
    for file in files:
        num_buckets, file_bucket = map(
            int, file.parent.name.removeprefix("bucket_of_").split("=")
        )
        if all(bucket_id % num_buckets != file_bucket for bucket_id in bucket_ids):
            file.write_text("corrupted")
            num_corrupted += 1
    assert num_corrupted > len(files) / 2


def test_upserts_and_bucket_pruning_work_across_write_sizes(spark, location, ten_items):
    df = spark.range(400).selectExpr("0 AS version", "concat('item', id) AS sku_name")
    table = StoredTable(location, ["sku_name"], by_item=True)
    for version, size in enumerate([400, 100, 0, 21, 5]):
        table.add(df.limit(size).withColumn("version", df.version + version))
    assert dict(table.read().groupBy("version").count().collect()) == {
        0: 300,
        1: 79,
        3: 16,
        4: 5,
    }
    corrupt_other_buckets(location, ten_items)
    expected = [(3, "item20"), (1, "item55"), (1, "item90")]
    expected += [(0, f"item{n}") for n in range(125, 340, 35)]
    assert sorted(table.read(items=ten_items).collect()) == sorted(expected)
    assert table.read(items=ten_items.limit(0)).collect() == []


def test_loaded_scoring_state_prunes_buckets(sales, location, ten_items):
    state = prepare(sales, SETTINGS).state
    state.save(location)
    corrupt_other_buckets(location, ten_items)
    loaded_state = ScoringState.load(location)
    assert_same_rows(
        *(s.rows_to_score(ten_items, ORIGIN) for s in (loaded_state, state))
    )


def test_request_scoring_prunes_buckets(spark, sales, tmp_path, location, ten_items):
    baseline, _ = fit_baseline(sales, SETTINGS)
    baseline.save(location)
    job = RequestScoring(location / "job", LinearBaseline.load(location, SETTINGS))
    corrupt_other_buckets(location, ten_items)
    requests_df = ten_items.selectExpr("*", "7 AS month", "2020 AS year")
    requests_df.write.parquet(table_path(str(tmp_path), FORECAST_REQUESTS))

    run_streams(job.sinks(stream_table(spark, str(tmp_path), FORECAST_REQUESTS)))

    forecast_df = baseline.forecast(ten_items, ORIGIN).withColumnRenamed(
        "sellin_preds_0", "Target"
    )
    assert_same_rows(
        *(df.select("sku_name", "Target") for df in (job.answers.read(), forecast_df))
    )


def test_context_refresh_prunes_buckets(spark, sales, tmp_path, location, ten_items):
    report_exprs = (
        "xxhash64(sku_name) AS report_id",
        "7 AS month",
        "2020 AS year",
        "5D AS sellin",
    )
    ten_items.selectExpr("*", *report_exprs).write.parquet(
        table_path(str(tmp_path), SALES_FEED)
    )
    job = ContextRefresh(location, sales, SETTINGS)
    sinks = job.sinks(stream_table(spark, str(tmp_path), SALES_FEED))
    corrupt_other_buckets(location, ten_items)

    run_streams(sinks)

    assert (
        job.context.read(items=ten_items).select("month", "sellin").collect()
        == [(7, 5)] * 10
    )


def test_period_partitioning_writes_few_files_without_aqe(spark, location):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    key_exprs = "string(id) AS sku_name", "2020 AS year", "id % 12 + 1 AS month"
    df = session.range(0, 2400, 1, 10).selectExpr(*key_exprs)
    assert len(StoredTable(location, by_period=True).replace(df).inputFiles()) < 12 + 8
