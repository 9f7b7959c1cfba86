"""Incrementally update the stored panel and features with new and late-arriving reports.

Reports are first deduplicated by ``report_id`` and appended to a journal. A derived table's version
is the number of journal batches applied to it. An interrupted run therefore leaves every table
intact, and the next run applies exactly the batches that are still pending.

All tables that scale with the item count are partitioned by period, so a feed reads only the periods
it needs. The raw history is needed only for the initial load; medians are derived from value counts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import KEY_COLS, PERIOD_COLS
from shelfcast.functions.periods import in_periods
from shelfcast.operators.cleaning import REPORT_ID, deduplicate_reports, invalid_rows
from shelfcast.operators.features import (
    compact_features,
    expand_features,
    periods_affected_by,
    periods_required_for,
)
from shelfcast.operators.medians import VALUE_KEY, medians_from_counts, value_counts
from shelfcast.operators.spine import Spine
from shelfcast.operators.totals import add_totals, aggregate_totals, totals_to_means
from shelfcast.settings import Settings
from shelfcast.sources.location import Location
from shelfcast.sources.stored_table import StoredTable

# The journal is compacted after this many batches to limit the number of files per period.
JOURNAL_BATCHES = 32

_BATCH = "journal_batch"


class PanelStore:
    """Stores the monthly panel of the initial history and all merged reports as sums and counts."""

    def __init__(self, location: Location, measures: Sequence[str]) -> None:
        self.measures = measures
        self.totals = StoredTable(location / "panel", KEY_COLS, by_period=True)
        self.journal = StoredTable(location / "journal", by_period=True)
        self.quarantine = StoredTable(location / "invalid_reports", [REPORT_ID])

    def start(self, history: DataFrame) -> None:
        """Initialize the panel from the history. No-op if already initialized."""
        if not self.totals.exists():
            self.totals.replace(self._totals_of(history, "history_rows", "feed_rows"))

    def merge(self, feed: DataFrame) -> None:
        """Merge previously unseen reports, upserting only the affected keys."""
        self.quarantine.add(invalid_rows(feed).dropDuplicates([REPORT_ID]))
        new_reports_df = deduplicate_reports(feed)
        if self.journal.exists():
            # Redelivered reports are unchanged, so only the feed's periods can contain duplicates.
            existing_df = self.journal.read(periods=Spine.of(feed).periods)
            new_reports_df = new_reports_df.join(existing_df, REPORT_ID, "left_anti")
        self._record(new_reports_df)
        self.catch_up(
            self.totals, lambda df: self._totals_of(df, "feed_rows", "history_rows")
        )

    def catch_up(
        self, table: StoredTable, agg_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Aggregate pending reports into a table of sums, upserting only the affected keys."""
        pending_df = self.reports_missing_from(table)
        increments_df = agg_fn(pending_df)
        existing_df = table.read(periods=Spine.of(pending_df).periods)
        matched_df = existing_df.join(increments_df, list(table.keys), "left_semi")
        table.add(add_totals(matched_df, increments_df, table.keys), self.batches())

    def batches(self) -> int:
        """Return the number of batches in the journal."""
        return self.journal.version() + 1

    def reports_missing_from(self, table: StoredTable) -> DataFrame:
        """Return the journal's reports that have not yet been applied to a derived table."""
        applied_batches = table.version()
        return (
            self.journal.read(after=applied_batches - 1)
            .filter(F.col(_BATCH) >= applied_batches)
            .drop(_BATCH)
        )

    def panel(self, periods: Sequence[int] | None = None) -> DataFrame:
        """Return the measure means, source row count and merge action for each key."""
        history_rows = F.col("history_rows")
        feed_rows = F.col("feed_rows")
        action = F.when(history_rows == 0, "inserted").when(feed_rows > 0, "updated")
        return totals_to_means(self.totals.read(periods=periods), self.measures).select(
            *KEY_COLS,
            *self.measures,
            (history_rows + feed_rows).alias("source_rows"),
            action.otherwise("kept").alias("merge_action"),
        )

    def _record(self, reports: DataFrame) -> None:
        batch_id = self.batches()
        batch_df = reports.withColumn(_BATCH, F.lit(batch_id))
        if batch_id and batch_id % JOURNAL_BATCHES == 0:
            existing_df = self.journal.read()
            self.journal.replace(
                existing_df.unionByName(batch_df, allowMissingColumns=True)
            )
        else:
            self.journal.add(batch_df)

    def _totals_of(self, rows: DataFrame, count_col: str, zero_col: str) -> DataFrame:
        count_exprs = F.count("*").alias(count_col), F.lit(0).cast("long").alias(
            zero_col
        )
        return aggregate_totals(rows, self.measures, *count_exprs)


class FeatureStore:
    """Stores the feature panel and context for the initial history and all merged reports."""

    def __init__(
        self, location: Location, vocabulary: DataFrame, settings: Settings
    ) -> None:
        self.vocabulary = vocabulary
        self.settings = settings
        self.sales = PanelStore(location, settings.measures)
        self.value_counts = StoredTable(
            location / "value_counts", VALUE_KEY, by_period=True
        )
        self.raw_medians = StoredTable(location / "raw_medians", PERIOD_COLS)
        self.features = StoredTable(
            location / "features", KEY_COLS, by_period=True, whole_periods=True
        )
        self.context = StoredTable(location / "context")

    def start(self, history: DataFrame) -> None:
        """Initialize the features and context from the history. No-op if already initialized."""
        if self.context.exists():
            return
        spine = Spine.of(history)
        measures = self.settings.measures
        self.sales.start(history)
        self.value_counts.add(value_counts(history, measures), 0)
        self.raw_medians.add(medians_from_counts(self.value_counts.read(), measures), 0)
        self.features.add(self._features_of(spine.periods, spine), 0)
        self._replace_context(spine)

    def refresh(self, feed: DataFrame) -> None:
        """Merge the feed and recompute features only for the periods it may have affected."""
        self.sales.merge(feed)
        measures = self.settings.measures
        version = self.sales.batches()
        changed_periods = Spine.of(
            self.sales.reports_missing_from(self.features)
        ).periods

        self.sales.catch_up(self.value_counts, lambda df: value_counts(df, measures))
        counts_df = self.value_counts.read(periods=changed_periods)
        self.raw_medians.add(medians_from_counts(counts_df, measures), version)

        spine = Spine.of_dated(self.raw_medians.read())
        self.features.add(
            self._features_of(self._stale_periods(changed_periods, spine), spine),
            version,
        )
        self._replace_context(spine)

    def _stale_periods(
        self, changed_periods: Sequence[int], spine: Spine
    ) -> Sequence[int]:
        """Return the periods whose labels or rolling windows depend on a changed period.

        A new month of the year can rescale the seasonal terms, and a new period can shift the
        lookback blocks; either invalidates all periods.
        """
        previous_spine = replace(spine, periods=tuple(self.features.periods()))
        blocks_shifted = (
            self.settings.lookback > 1 and previous_spine.periods != spine.periods
        )
        if blocks_shifted or previous_spine.months != spine.months:
            return spine.periods
        return periods_affected_by(changed_periods, spine, self.settings)

    def _features_of(self, periods: Sequence[int], spine: Spine) -> DataFrame:
        settings = self.settings
        required_periods = periods_required_for(periods, spine, settings)
        panel_df = self.sales.panel(required_periods).select(
            *KEY_COLS, *settings.measures
        )
        compact_df = compact_features(
            panel_df, self.raw_medians.read(), self.vocabulary, spine, settings
        )
        return expand_features(compact_df.filter(in_periods(periods)), spine, settings)

    def _replace_context(self, spine: Spine) -> None:
        start = spine.context_start(self.settings.lookback)
        self.context.replace(self.features.read(periods=range(start, spine.latest + 1)))
