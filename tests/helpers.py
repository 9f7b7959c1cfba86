"""Helpers for building test DataFrames and comparing results regardless of row order."""

from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from shelfcast.models.linear import CHAIN_PENALTY
from shelfcast.sources.small_tables import create_local_dataframe
from shelfcast.sources.stored_table import StoredTable
from shelfcast.sources.workspace import get_shared_folder

SALES_SCHEMA = "sku_name string, year int, month int, sellin double, sellout double"
KEY = ["sku_name", "year", "month"]


def make_sales_df(spark, rows):
    """Create a sales DataFrame from (sku_name, year, month, sellin, sellout) tuples."""
    return create_local_dataframe(spark, rows, SALES_SCHEMA)


def period(year: int, month: int) -> int:
    """Convert a year and month to a sequential period index."""
    return year * 12 + month - 1


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def to_pandas(table) -> pd.DataFrame:
    """Convert a Spark, Arrow or pandas table to a pandas DataFrame."""
    if isinstance(table, pd.DataFrame):
        return table
    return (table if isinstance(table, pa.Table) else table.toArrow()).to_pandas()


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order."""
    actual, expected = to_pandas(actual), to_pandas(expected)
    assert list(actual.columns) == list(expected.columns)
    sort_columns = sorted(
        actual.columns, key=lambda name: actual[name].dtype.kind == "f"
    )
    actual, expected = (
        df.sort_values(sort_columns, ignore_index=True) for df in (actual, expected)
    )
    pd.testing.assert_frame_equal(
        actual, expected, check_dtype=False, rtol=tolerance, atol=tolerance
    )


def assert_matches_sql(result_df, data_dir: str, query: str) -> None:
    """Assert that the result matches the SQL query's, including types and null versus NaN."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, query)
    assert_same_rows(actual, expected)
    assert actual.schema.types == expected.schema.types
    assert [c.null_count for c in actual.columns] == [
        c.null_count for c in expected.columns
    ]


def fit_reference_ridge(
    features: pd.DataFrame, labels: pd.Series, chained: int = 0
) -> np.ndarray:
    """Fit least squares in NumPy, adding an L2 penalty row for each chained feature."""
    penalties = np.diag(np.sqrt(CHAIN_PENALTY * (features**2).sum()))[
        features.shape[1] - chained :
    ]
    return np.linalg.lstsq(
        np.vstack([features, penalties]), np.append(labels, [0] * chained)
    )[0]


def list_intermediate_folders(spark) -> set[Path]:
    """Return the paths of the materialized tables and checkpoints in the shared folder."""
    shared_dir = Path(get_shared_folder(spark))
    return {*shared_dir.glob("shelfcast/stage-*"), *shared_dir.glob("*/rdd-*")}


def beats_median_baseline(labels: pd.Series, predictions: pd.Series) -> bool:
    """Return whether the predictions have a lower MAE than always predicting the median label."""
    return (labels - predictions).abs().mean() < (labels - labels.median()).abs().mean()


def rank_correlation(x: pd.Series, y: pd.Series) -> float:
    """Compute Spearman's rank correlation."""
    return x.rank().corr(y.rank())


@contextmanager
def stopping_at(table: StoredTable, after: bool = False):
    """Simulate a job failure just before a write to `table`, or just after if `after` is set."""
    original_add = StoredTable.add

    def failing_add(self, *args, **kwargs):
        if self != table or after:
            original_add(self, *args, **kwargs)
        if self == table:
            raise RuntimeError("stopped")

    with patch.object(StoredTable, "add", failing_add):
        yield
