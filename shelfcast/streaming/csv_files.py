"""Ingest sales and request CSV files exactly once as they arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.plans.ingestion import CsvIngestion
from shelfcast.session import map_concurrently
from shelfcast.sources.csv_lines import number_lines
from shelfcast.sources.location import Location
from shelfcast.streaming.runtime import Sink, foreach_batch_sink


class CsvLoader:
    """Runs the ``sales`` and ``requests`` ingestions on a stream of whole files."""

    def __init__(self, location: Location, measures: Sequence[str]) -> None:
        self.checkpoints = location / "checkpoints"
        self.sales = CsvIngestion.for_sales(location, measures)
        self.requests = CsvIngestion.for_requests(location)

    def sinks(self, files: DataFrame) -> list[Sink]:
        """Build the sinks for ``run_streams`` from ``stream_text`` or a numbered-line stream."""
        return [foreach_batch_sink(files, self.checkpoints / "files", self._load)]

    def file_records(self) -> DataFrame:
        """Return the accepted, rejected and empty line counts for each loaded file."""
        return self.sales.files.read().unionByName(self.requests.files.read())

    def _load(self, batch_df: DataFrame, batch_id: int) -> None:
        lines = batch_df if "line_no" in batch_df.columns else number_lines(batch_df)
        ingestions = [self.sales, self.requests]
        map_concurrently(
            batch_df.sparkSession,
            lambda ingestion: ingestion.load(lines, batch_id),
            ingestions,
        )
