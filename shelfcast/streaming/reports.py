"""Streaming jobs that consume sales reports.

Running totals are kept in Spark's state store. Each micro-batch emits the updated totals for the
keys that changed. These are upserted into the stored tables, so replaying a batch is idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import (
    FAMILY_COL,
    ITEM_COL,
    KEY_COLS,
    LABEL_COL,
    MEASURE_COL,
    MONTH_COL,
    PERIOD_COLS,
    PREDICTIONS_COL,
    TIME_STEP_COL,
    YEAR_COL,
)
from shelfcast.functions.periods import (
    in_periods,
    shift_period,
    is_on_or_after,
    period_columns,
    period_number,
)
from shelfcast.operators.cleaning import REPORT_ID, invalid_rows, valid_rows
from shelfcast.operators.context import distinct_items
from shelfcast.operators.evaluation import mean_absolute_errors
from shelfcast.operators.features import latest_state, latest_window_rows
from shelfcast.operators.joins import join_lookup
from shelfcast.operators.predictions import (
    average_log,
    log_step_column,
    value_for_measure,
    unpivot_steps,
)
from shelfcast.operators.spine import Spine
from shelfcast.operators.totals import add_totals, aggregate_totals, totals_to_means
from shelfcast.settings import Settings
from shelfcast.sources.location import Location
from shelfcast.sources.stored_table import StoredTable
from shelfcast.sources.workspace import checkpoint
from shelfcast.streaming.runtime import Sink, foreach_batch_sink, deduplicate_stream


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Filter the stream to valid reports and deduplicate them by report ID."""
    return deduplicate_stream(valid_rows(reports), [REPORT_ID])


class PanelUpsert:
    """Maintains ``panel``: the mean measures, report count and latest report time per key."""

    def __init__(self, location: Location, measures: Sequence[str]) -> None:
        self.checkpoints = location / "checkpoints"
        self.measures = measures
        self.panel = StoredTable(location / "panel", KEY_COLS)
        self.quarantine = StoredTable(location / "invalid_reports", [REPORT_ID])

    def sinks(self, reports: DataFrame) -> list[Sink]:
        """Build the sinks for ``run_streams`` from a stream of reports."""
        extra_aggs = F.count("*").alias("report_count"), F.max("sent_at").alias(
            "last_sent_at"
        )
        totals = aggregate_totals(
            deduplicate_reports(reports), self.measures, *extra_aggs
        )
        return [
            foreach_batch_sink(totals, self.checkpoints / "panel", self._upsert),
            foreach_batch_sink(
                invalid_rows(reports), self.checkpoints / "quarantine", self._set_aside
            ),
        ]

    def _upsert(self, totals: DataFrame, _batch_id: int) -> None:
        self.panel.add(totals_to_means(totals, self.measures))

    def _set_aside(self, invalid_reports: DataFrame, _batch_id: int) -> None:
        self.quarantine.add(invalid_reports.dropDuplicates([REPORT_ID]))


class NewItemTracker:
    """Maintains ``new_items``: reported items absent from the history, with first-seen times."""

    def __init__(self, location: Location, history: DataFrame) -> None:
        self.checkpoints = location / "checkpoints"
        self.history = history
        self.known_items = StoredTable(location / "known_items")
        self.new_items = StoredTable(location / "new_items", [ITEM_COL])

    def sinks(self, reports: DataFrame) -> list[Sink]:
        """Build the sinks for ``run_streams`` from a stream of reports.

        The history is read only once, and reports for known items never reach the state store.
        """
        self.known_items.add(distinct_items(self.history), version=0)
        known_items = self.known_items.read().withColumn("_known", F.lit(True))
        new_item_reports = (
            join_lookup(reports, known_items, [ITEM_COL])
            .filter("_known IS NULL")
            .drop("_known")
        )
        first_period = period_columns(F.min(period_number()))
        new_item_stats = (
            deduplicate_reports(new_item_reports)
            .groupBy(ITEM_COL)
            .agg(
                F.min("sent_at").alias("first_sent_at"),
                first_period[YEAR_COL].alias("first_year"),
                first_period[MONTH_COL].alias("first_month"),
                F.count("*").alias("report_count"),
            )
        )
        return [
            foreach_batch_sink(
                new_item_stats, self.checkpoints / "new_items", self._upsert
            )
        ]

    def _upsert(self, new_item_stats: DataFrame, _batch_id: int) -> None:
        self.new_items.add(new_item_stats)


class ContextRefresh:
    """Keeps ``context``: each item's latest measures and rolling medians over calendar months."""

    def __init__(
        self, location: Location, history: DataFrame, settings: Settings
    ) -> None:
        self.checkpoints = location / "checkpoints"
        self.history = history
        self.settings = settings
        self.history_totals = StoredTable(location / "history_totals", by_item=True)
        self.report_totals = StoredTable(
            location / "report_totals", KEY_COLS, by_item=True
        )
        self.context = StoredTable(location / "context", [ITEM_COL], by_item=True)

    def sinks(self, reports: DataFrame) -> list[Sink]:
        """Build the sinks for ``run_streams`` from a stream of reports.

        The history is read only once. An item's latest month never decreases, so only the months
        in its longest window are retained. Each batch scans only the buckets containing its items.
        """
        panel = aggregate_totals(self.history, self.settings.measures)
        self.history_totals.add(latest_window_rows(panel, self.settings), version=0)
        self.context.add(self._context_of(self.history_totals.read()), version=0)
        totals = aggregate_totals(deduplicate_reports(reports), self.settings.measures)
        return [foreach_batch_sink(totals, self.checkpoints / "context", self._upsert)]

    def _upsert(self, totals: DataFrame, _batch_id: int) -> None:
        updates = checkpoint(totals)
        self.report_totals.add(updates)
        stored_totals = (
            table.read(items=updates)
            for table in (self.history_totals, self.report_totals)
        )
        self.context.add(self._context_of(add_totals(*stored_totals)))

    def _context_of(self, totals: DataFrame) -> DataFrame:
        return latest_state(
            totals_to_means(totals, self.settings.measures), self.settings
        )


class ForecastErrorTracker:
    """Maintains ``errors``: the MAE of logged predictions for periods after the history ends."""

    GROUP = [FAMILY_COL, MEASURE_COL, TIME_STEP_COL, *PERIOD_COLS]

    def __init__(
        self,
        location: Location,
        base_log: DataFrame,
        history: DataFrame,
        settings: Settings,
    ) -> None:
        self.checkpoints = location / "checkpoints"
        self.base_log = base_log
        self.history = history
        self.settings = settings
        self.actuals = StoredTable(location / "actuals", KEY_COLS, by_period=True)
        self.errors = StoredTable(location / "errors", self.GROUP)

    def sinks(self, reports: DataFrame) -> list[Sink]:
        """Build the sinks for ``run_streams`` from a stream of reports."""
        history_periods = Spine.of(self.history).periods
        recent_reports = (
            reports.filter(is_on_or_after(history_periods[-1] + 1))
            if history_periods
            else reports
        )
        measures = self.settings.measures
        actuals = totals_to_means(
            aggregate_totals(deduplicate_reports(recent_reports), measures), measures
        )
        return [foreach_batch_sink(actuals, self.checkpoints / "errors", self._rescore)]

    def _rescore(self, actuals: DataFrame, _batch_id: int) -> None:
        """Upsert the changed actuals and recompute errors for forecasts targeting their periods."""
        updates = checkpoint(actuals)
        self.actuals.add(updates)
        periods = Spine.of(updates).periods
        steps = self.settings.steps
        origins = {period - step - 1 for period in periods for step in steps}
        wide_predictions = average_log(
            self.base_log.filter(in_periods(origins)), self.settings
        )
        labeled_predictions = (
            unpivot_steps(
                wide_predictions,
                [*KEY_COLS, FAMILY_COL, MEASURE_COL],
                {PREDICTIONS_COL: [log_step_column(h) for h in steps]},
            )
            .withColumns(shift_period(F.col(TIME_STEP_COL) + 1))
            .join(self.actuals.read(periods=periods), KEY_COLS)
            .withColumn(
                LABEL_COL, value_for_measure({m: m for m in self.settings.measures})
            )
        )
        self.errors.add(
            mean_absolute_errors(labeled_predictions, self.GROUP).filter(
                F.col("pair_count") > 0
            )
        )
