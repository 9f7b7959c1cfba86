"""Queries that ingest, validate and profile raw input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.cleaning import DataDictionary, prune_sales
from shelfcast.operators.csv_validation import (
    file_records,
    validate_lines,
    rejected_lines,
)
from shelfcast.operators.profiling import audit_columns, correlate
from shelfcast.plans.ingestion import CsvIngestion, deduplicate_requests
from shelfcast.queries.presets import STANDARD, WITH_INVENTORY
from shelfcast.sources.csv_lines import REQUESTS_FOLDER, SALES_FOLDER, read_lines
from shelfcast.sources.forecast_csv import write_csv
from shelfcast.sources.stored_table import StoredTable
from shelfcast.sources.tables import (
    DATA_DICTIONARY,
    SALES_HISTORY,
    UPLOADED_LINES,
    read_table,
)
from shelfcast.sources.workspace import create_workspace

# Measures that the sales table also breaks down by channel, and the channel numbers.
CHANNEL_TOTALS = ("sellin", "sellout", "onhand_inventory")
CHANNELS = range(1, 10)

# Numeric and string columns of the full sales table, in schema order after the key columns.
SALES_NUMERIC_COLUMNS = (
    *WITH_INVENTORY.measures,
    *(f"{total}_channel_{channel}" for total in CHANNEL_TOTALS for channel in CHANNELS),
    "unit_price",
)
SALES_STRING_COLUMNS = ("remark", "cat_group", "cat_audience", "cat_tier", "cat_stage")


def read_dictionary(spark: SparkSession, data_dir: str) -> DataDictionary:
    """Read the data dictionary from ``data_dir``."""
    return DataDictionary.from_table(read_table(spark, data_dir, DATA_DICTIONARY))


def ingest_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid sales CSV lines into a typed table and quarantine invalid lines."""
    ingestion = CsvIngestion.for_sales(
        create_workspace(spark, "ingest"), STANDARD.measures
    )
    ingestion.load(read_lines(spark, data_dir))
    return ingestion.accepted.read()


def load_multiline_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the full sales table through CSV files with multiline remarks.

    Records without a valid key are quarantined in full, with their source file and rejection reason.
    """
    workspace = create_workspace(spark, "full-sales")
    write_csv(read_table(spark, data_dir, SALES_HISTORY), workspace / SALES_FOLDER)
    ingestion = CsvIngestion.for_sales(
        workspace, SALES_NUMERIC_COLUMNS, SALES_STRING_COLUMNS
    )
    ingestion.load(read_lines(spark, workspace.path, multiline=True))
    return ingestion.accepted.read().drop("line_id")


def ingest_requests_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the forecast request CSV files and deduplicate by item and month."""
    workspace = create_workspace(spark, "ingest")
    ingestion = CsvIngestion.for_requests(workspace)
    ingestion.load(read_lines(spark, data_dir))
    requests = deduplicate_requests(ingestion.accepted.read())
    return StoredTable(workspace / "distinct_requests").replace(requests)


def rejected_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales and request lines that ingestion would quarantine, for upstream correction."""
    return rejected_lines(
        _validate_sales_and_request_lines(read_lines(spark, data_dir))
    )


def audit_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid, invalid and empty lines in each manually edited upload."""
    return file_records(
        _validate_sales_and_request_lines(read_table(spark, data_dir, UPLOADED_LINES))
    )


def prune_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the keys and measures of every sales row, replacing non-finite values with null."""
    sales = read_table(spark, data_dir, SALES_HISTORY)
    return prune_sales(sales, STANDARD.measures, read_dictionary(spark, data_dir))


def column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sales column's role, documentation status, and null and non-finite counts."""
    sales = read_table(spark, data_dir, SALES_HISTORY)
    return audit_columns(sales, read_dictionary(spark, data_dir), STANDARD.measures)


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate demand with the other measures, and each channel with its total."""
    demand_col, *other_cols = WITH_INVENTORY.measures
    column_pairs = [(demand_col, other_col) for other_col in other_cols]
    column_pairs += [
        (total, f"{total}_channel_{n}") for total in CHANNEL_TOTALS for n in CHANNELS
    ]
    return correlate(read_table(spark, data_dir, SALES_HISTORY), column_pairs)


def _validate_sales_and_request_lines(lines: DataFrame) -> DataFrame:
    sales_lines = validate_lines(lines, SALES_FOLDER, STANDARD.measures).drop(
        *STANDARD.measures
    )
    return sales_lines.unionByName(validate_lines(lines, REQUESTS_FOLDER, ()))
