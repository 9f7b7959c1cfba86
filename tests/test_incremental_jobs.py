"""Merge and streaming job tests: output must not depend on batching, input order or restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfcast import Settings
from shelfcast.operators.features import build_features
from shelfcast.operators.spine import Spine
from shelfcast.operators.vocabulary import fit_vocabulary
from shelfcast.plans import incremental
from shelfcast.plans.incremental import FeatureStore, PanelStore
from shelfcast.plans.linear_baseline import fit_baseline
from shelfcast.queries import updates_sql
from shelfcast.queries.common_sql import VALID_KEY_PREDICATE
from shelfcast.sources.small_tables import create_local_dataframe
from shelfcast.sources.stored_table import StoredTable
from shelfcast.sources.tables import (
    BASE_PREDICTIONS,
    FORECAST_REQUESTS,
    ITEM_CODES,
    SALES_FEED,
    SALES_HISTORY,
    read_table,
    stream_table,
)
from shelfcast.sources.workspace import materialize, release
from shelfcast.streaming.reports import (
    ContextRefresh,
    ForecastErrorTracker,
    NewItemTracker,
    PanelUpsert,
    deduplicate_reports,
)
from shelfcast.streaming.requests import RequestScoring
from shelfcast.streaming.runtime import run_streams, deduplicate_within_batches
from tests.helpers import (
    SALES_SCHEMA,
    assert_matches_sql,
    assert_same_rows,
    period,
    run_sql,
    make_sales_df,
    stopping_at,
)
from tests.samples import make_seasonal_sales

SETTINGS = Settings()


@pytest.fixture
def history(spark, awkward_dir):
    return read_table(spark, awkward_dir, SALES_HISTORY)


@pytest.fixture
def run_with_a_stop(spark, awkward_dir, tmp_path):
    """Stream a table as two files, fail after the first write to the target, then restart."""

    def run(job, name: str, target: StoredTable) -> None:
        source = pq.read_table(Path(awkward_dir, f"{name}.parquet"))
        input_dir = tmp_path / "inbox" / f"{name}.parquet"
        midpoint = source.num_rows // 2
        input_dir.mkdir(parents=True)
        pq.write_table(source[midpoint:], input_dir / "late.parquet")
        pq.write_table(source[:midpoint], input_dir / "early.parquet")
        stream_df = stream_table(spark, str(input_dir.parent), name, files_per_batch=1)
        sinks = job.sinks(stream_df)
        expect_failure = pytest.raises(StreamingQueryException, match="stopped")
        with stopping_at(target, after=True), expect_failure:
            run_streams(sinks)
        run_streams(job.sinks(stream_df))

    return run


def test_overlapping_merges_are_idempotent_after_failure(
    spark, awkward_dir, history, location
):
    feed_df = read_table(spark, awkward_dir, SALES_FEED)
    store = PanelStore(location, SETTINGS.measures)
    store.start(history)
    initial_df = store.panel()

    with stopping_at(store.totals), pytest.raises(RuntimeError, match="stopped"):
        store.merge(feed_df.filter("report_id >= 100"))
    assert_same_rows(store.panel(), initial_df)

    store.start(history)
    store.merge(feed_df.filter("report_id BETWEEN 40 AND 120"))
    store.merge(feed_df)
    store.merge(feed_df)
    assert_matches_sql(store.panel(), awkward_dir, updates_sql.MERGED_PANEL)
    assert store.quarantine.read().count() == 5


def test_reports_are_deduplicated_after_journal_compaction(
    spark, location, monkeypatch
):
    monkeypatch.setattr(incremental, "JOURNAL_BATCHES", 2)
    store = PanelStore(location, SETTINGS.measures)
    store.start(make_sales_df(spark, [("mop", 2021, 1, 0, 0)]))

    def merge(*report_ids: int) -> None:
        reports = [
            (report_id, "mop", 2021, 1, report_id, 0) for report_id in report_ids
        ]
        store.merge(
            create_local_dataframe(spark, reports, f"report_id bigint, {SALES_SCHEMA}")
        )

    merge(4)
    with stopping_at(store.totals), pytest.raises(RuntimeError, match="stopped"):
        merge(40)
    merge(4, 400)
    assert len(store.journal.read().inputFiles()) == 1
    merge(40, 400)
    assert store.panel().select("sellin", "source_rows").collect() == [(111, 4)]


@pytest.mark.parametrize("lookback", [1, 3])
def test_refresh_rewrites_only_affected_partitions(spark, location, lookback):
    settings = Settings(windows=(2, 3), horizon=2, lookback=lookback)
    rows = [
        row for row in make_seasonal_sales(items=4, months=30) if row[1:3] != (2020, 6)
    ]
    history_df = make_sales_df(spark, rows)
    vocabulary = fit_vocabulary(history_df, settings)
    store = FeatureStore(location, vocabulary, settings)
    store.start(history_df)

    def refresh_and_verify(*reports: tuple) -> None:
        store.refresh(
            create_local_dataframe(spark, reports, f"report_id bigint, {SALES_SCHEMA}")
        )
        rows.extend(report[1:] for report in reports)
        sales_df = make_sales_df(spark, rows)
        expected_df = build_features(sales_df, vocabulary, Spine.of(sales_df), settings)
        assert_same_rows(store.features.read(), expected_df)

    refresh_and_verify((1, "item01", 2021, 5, 9000, 1))
    assert len(Spine.of(store.features.read(after=0))) == 4 + lookback
    refresh_and_verify((2, "item02", 2020, 6, 5, 5), (3, "newcomer", 2022, 7, 1, 2))
    latest_periods = Spine.of(store.features.read()).periods[-lookback:]
    assert Spine.of(store.context.read()).periods == latest_periods


def test_medians_stay_exact_after_failure_without_raw_history(
    spark, awkward_dir, history, location
):
    feed_df = read_table(spark, awkward_dir, SALES_FEED)
    history_copy_df = materialize(history)
    store = FeatureStore(location, read_table(spark, awkward_dir, ITEM_CODES), SETTINGS)
    store.start(history_copy_df)
    release(history_copy_df)

    with stopping_at(store.value_counts, after=True), pytest.raises(
        RuntimeError, match="stopped"
    ):
        store.refresh(feed_df.filter("report_id >= 100"))
    store.refresh(feed_df)

    assert_matches_sql(
        store.features.read(), awkward_dir, updates_sql.REFRESHED_FEATURE_PANEL
    )


def test_refresh_prunes_unrelated_partitions(spark, location):
    settings = Settings(windows=(2, 3), horizon=2)
    history_df = make_sales_df(spark, make_seasonal_sales(items=4, months=24))
    store = FeatureStore(location, fit_vocabulary(history_df, settings), settings)
    store.start(history_df)
    schema = f"report_id bigint, {SALES_SCHEMA}"
    feed_period = period(2021, 11)
    store.refresh(create_local_dataframe(spark, [(1, "item01", 2020, 2, 7, 7)], schema))
    # Corrupt the partitions that should be pruned, so that reading any of them fails.
    files = Path(location.path).glob("*/*/period=*/*.parquet")
    pruned = [
        file
        for file in files
        if abs(int(file.parent.name.split("=")[1]) - feed_period) > 4
    ]
    assert {f.parents[2].name for f in pruned} == {
        "panel",
        "journal",
        "features",
        "value_counts",
    }
    for file in pruned:
        file.write_text("corrupted")

    store.refresh(
        create_local_dataframe(spark, [(2, "newcomer", 2021, 11, 5, 6)], schema)
    )

    assert (
        store.features.read(periods=[feed_period])
        .filter("sku_name = 'newcomer'")
        .count()
        == 1
    )


def test_state_store_holds_one_row_per_report(spark, awkward_dir, tmp_path):
    reports_df = deduplicate_reports(stream_table(spark, awkward_dir, SALES_FEED))
    writer = reports_df.writeStream.format("noop").option(
        "checkpointLocation", str(tmp_path)
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    report_ids = run_sql(
        awkward_dir,
        f"SELECT DISTINCT report_id FROM sales_feed WHERE {VALID_KEY_PREDICATE}",
    )
    assert [op.numRowsTotal for op in query.lastProgress.stateOperators] == [
        len(report_ids)
    ]


def test_hot_key_is_partially_deduplicated_before_shuffle(spark):
    skewed_df = spark.range(200_000, numPartitions=4).selectExpr(
        "if(id % 100 = 0, id, -1) AS key"
    )
    counts = dict(
        deduplicate_within_batches(skewed_df, ["key"]).groupBy("key").count().collect()
    )
    assert len(counts) == 2001 and counts[-1] == 20


def test_panel_upsert_recovers_from_failure(awkward_dir, location, run_with_a_stop):
    job = PanelUpsert(location, SETTINGS.measures)
    run_with_a_stop(job, SALES_FEED, job.panel)
    assert_matches_sql(job.panel.read(), awkward_dir, updates_sql.FEED_PANEL)
    assert "RocksDB" in Path(job.checkpoints.path, "panel", "offsets", "0").read_text()
    assert job.quarantine.read().count() == 5


def test_new_item_tracker_recovers_from_failure(
    awkward_dir, history, location, run_with_a_stop
):
    job = NewItemTracker(location, history)
    run_with_a_stop(job, SALES_FEED, job.new_items)
    assert_matches_sql(
        job.new_items.read(), awkward_dir, updates_sql.NEWLY_REPORTED_ITEMS
    )


def test_context_refresh_recovers_from_failure(
    awkward_dir, history, location, run_with_a_stop
):
    job = ContextRefresh(location, history, SETTINGS)
    run_with_a_stop(job, SALES_FEED, job.report_totals)
    assert_matches_sql(job.context.read(), awkward_dir, updates_sql.LATEST_ITEM_STATES)
    assert (
        job.history_totals.read()
        .groupBy("sku_name")
        .count()
        .filter("count > 9")
        .isEmpty()
    )


def test_error_tracker_recovers_from_failure(
    spark, awkward_dir, history, location, run_with_a_stop
):
    predictions_df = read_table(spark, awkward_dir, BASE_PREDICTIONS)
    job = ForecastErrorTracker(location, predictions_df, history, SETTINGS)
    run_with_a_stop(job, SALES_FEED, job.actuals)
    assert_matches_sql(
        job.errors.read(), awkward_dir, updates_sql.ERRORS_BY_REPORTED_MONTH
    )


def test_each_request_is_scored_or_rejected_exactly_once(
    awkward_dir, history, location, run_with_a_stop
):
    job = RequestScoring(location, fit_baseline(history, SETTINGS)[0])
    run_with_a_stop(job, FORECAST_REQUESTS, job.answers)
    is_scorable = f"coalesce({VALID_KEY_PREDICATE} AND year = 2021 AND month BETWEEN 7 AND 10, false)"
    select_ids = "SELECT DISTINCT concat_ws('_', sku_name, month, year) AS Item_ID"
    expected_ids = run_sql(
        awkward_dir, f"{select_ids} FROM forecast_requests WHERE {is_scorable}"
    )
    assert_same_rows(job.answers.read().select("Item_ID"), expected_ids)
    expected_rejected = run_sql(
        awkward_dir, f"FROM forecast_requests WHERE NOT {is_scorable}"
    )
    assert_same_rows(job.set_aside.read().drop("reason"), expected_rejected)
