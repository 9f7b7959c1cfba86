"""Readers for the input tables, each a ``<name>.parquet`` file or folder in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SALES_HISTORY = "sku_history"
DATA_DICTIONARY = "data_dictionary"
FORECAST_REQUESTS = "forecast_requests"
ITEM_CODES = "sku_codes"
SALES_FEED = "sales_feed"
CSV_LINES = "export_lines"
UPLOADED_LINES = "upload_lines"
BASE_PREDICTIONS = "base_predictions"
META_PREDICTIONS = "meta_predictions"

# Schemas of the tables that can be read as streams.
STREAM_SCHEMAS = {
    SALES_FEED: (
        "report_id bigint, sent_at timestamp, sku_name string, month int, year int, "
        "sellin double, sellout double"
    ),
    FORECAST_REQUESTS: "sku_name string, month int, year int",
    CSV_LINES: "line_id bigint, folder string, file_name string, line_no bigint, raw_text string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table, inferring the schema from its files."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the named table as a file stream with its declared schema."""
    reader = spark.readStream.schema(STREAM_SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob because it can also match a single file; a plain path must be a directory.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
