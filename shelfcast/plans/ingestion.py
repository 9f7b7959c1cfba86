"""Ingest CSV lines into sales and request tables, quarantining invalid lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import KEY_COLS
from shelfcast.operators.csv_validation import (
    accepted_rows,
    file_records,
    validate_lines,
    rejected_lines,
)
from shelfcast.session import map_concurrently
from shelfcast.sources.csv_lines import REQUESTS_FOLDER, SALES_FOLDER
from shelfcast.sources.location import Location
from shelfcast.sources.stored_table import StoredTable


class CsvIngestion:
    """Loads one CSV folder into tables of accepted rows, rejected lines and per-file records."""

    def __init__(
        self,
        location: Location,
        folder: str,
        measures: Sequence[str],
        text_cols: Sequence[str] = (),
    ) -> None:
        self.folder = folder
        self.measures = measures
        self.texts = text_cols
        self.accepted = StoredTable(location / "accepted")
        self.quarantine = StoredTable(location / "quarantine")
        self.files = StoredTable(location / "files")

    @classmethod
    def for_sales(
        cls, location: Location, measures: Sequence[str], text_cols: Sequence[str] = ()
    ) -> CsvIngestion:
        """Configure ingestion of sales files, which require the keys, measures and ``text_cols``."""
        return cls(location / "sales", SALES_FOLDER, measures, text_cols)

    @classmethod
    def for_requests(cls, location: Location) -> CsvIngestion:
        """Configure ingestion of request files, which require only the key columns."""
        return cls(location / "requests", REQUESTS_FOLDER, ())

    def has_loaded(self, batch_id: int = 0) -> bool:
        """Return whether the batch has been written to all three tables."""
        return all(
            t.version() >= batch_id
            for t in (self.accepted, self.quarantine, self.files)
        )

    def load(self, lines: DataFrame, batch_id: int = 0) -> None:
        """Validate the lines of complete files and append the results. Idempotent per batch ID."""
        if self.has_loaded(batch_id):
            return
        validated_df = validate_lines(lines, self.folder, self.measures, self.texts)
        results = {
            self.accepted: accepted_rows(validated_df),
            self.quarantine: rejected_lines(validated_df),
            self.files: file_records(validated_df),
        }
        spark = lines.sparkSession
        map_concurrently(
            spark, lambda table: table.add(results[table], batch_id), results
        )


def deduplicate_requests(accepted_df: DataFrame) -> DataFrame:
    """Return one row per requested item and period, with its line count and first line ID."""
    return accepted_df.groupBy(KEY_COLS).agg(
        F.count("*").alias("line_count"), F.min("line_id").alias("first_line_id")
    )
