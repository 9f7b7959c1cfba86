"""Score streaming forecast requests with a fitted linear baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import (
    FORECAST_COL,
    FORECAST_ID_COL,
    ITEM_COL,
    KEY_COLS,
    TIME_STEP_COL,
    prediction_col_name,
)
from shelfcast.functions.periods import forecast_id, period_number
from shelfcast.operators.cleaning import invalid_key_reason
from shelfcast.operators.context import distinct_items
from shelfcast.operators.spine import Spine
from shelfcast.plans.linear_baseline import LinearBaseline
from shelfcast.sources.location import Location
from shelfcast.sources.stored_table import StoredTable
from shelfcast.sources.workspace import checkpoint
from shelfcast.streaming.runtime import Sink, foreach_batch_sink, deduplicate_stream


class RequestScoring:
    """Maintains ``answers``: a demand forecast from the latest period for each distinct request."""

    def __init__(self, location: Location, baseline: LinearBaseline) -> None:
        self.checkpoints = location / "checkpoints"
        self.baseline = baseline
        self.origin = Spine.of(baseline.context).latest
        self.answers = StoredTable(location / "answers")
        self.set_aside = StoredTable(location / "unanswerable_requests")

    def sinks(self, requests: DataFrame) -> list[Sink]:
        """Build the sinks for ``run_streams`` from a stream of requests."""
        step = period_number() - self.origin - 1
        horizon_reason = F.when(
            ~step.between(0, self.baseline.settings.final_step), "outside the horizon"
        )
        with_reason = requests.withColumn(
            "reason", F.coalesce(invalid_key_reason(), horizon_reason)
        )
        valid_requests = with_reason.filter(F.isnull("reason")).select(
            *KEY_COLS, step.cast("int").alias(TIME_STEP_COL)
        )
        rejected_requests = with_reason.filter(F.isnotnull("reason"))
        unique_requests = deduplicate_stream(valid_requests, KEY_COLS)
        return [
            foreach_batch_sink(
                unique_requests, self.checkpoints / "answers", self._answer
            ),
            foreach_batch_sink(
                rejected_requests, self.checkpoints / "set_aside", self.set_aside.add
            ),
        ]

    def _answer(self, requests: DataFrame, batch_id: int) -> None:
        requests = checkpoint(requests)
        settings = self.baseline.settings
        step_predictions = F.array(
            *(prediction_col_name(settings.demand, step) for step in settings.steps)
        )
        forecasts = self.baseline.forecast(distinct_items(requests), self.origin)
        scored_requests = requests.join(
            forecasts.select(ITEM_COL, step_predictions.alias("steps")), ITEM_COL
        ).select(
            forecast_id().alias(FORECAST_ID_COL),
            ITEM_COL,
            TIME_STEP_COL,
            F.get("steps", TIME_STEP_COL).alias(FORECAST_COL),
        )
        self.answers.add(scored_requests, batch_id)
