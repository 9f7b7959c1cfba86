"""Quantile binning of model inputs, fitted once on all rows and stored in a binary column."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.values import zero_filled_array, zero_filled_columns

BINS = "_bins"

# Values are pre-aggregated into log-scale cells, fine enough to separate consecutive years. The
# row count per input is then bounded by the range of a double, regardless of table size.
CELLS_PER_DOUBLING = 4096
# Smaller differences are floating-point error, e.g. between two computations of the same sine.
RELATIVE_NOISE, ABSOLUTE_NOISE = 1e-9, 1e-12


class BinnedInput(NamedTuple):
    """An input column and its maximum number of bins."""

    column: str
    bins: int


@dataclass(frozen=True)
class BinnedRows:
    """A DataFrame whose ``_bins`` column holds one byte per entry of ``edges``, in that order."""

    rows: DataFrame
    edges: Mapping[BinnedInput, np.ndarray] = field(default_factory=dict)

    def covering(self, inputs: Iterable[BinnedInput]) -> BinnedRows:
        """Return the rows with bins added for ``inputs``, skipping any that are already binned."""
        missing = [spec for spec in dict.fromkeys(inputs) if spec not in self.edges]
        if not missing:
            return self
        edges = fit_edges(self.rows, missing)
        bins = (
            F.concat(BINS, _bin_numbers(edges)) if self.edges else _bin_numbers(edges)
        )
        return BinnedRows(self.rows.withColumn(BINS, bins), {**self.edges, **edges})


def fit_edges(
    rows: DataFrame, inputs: Sequence[BinnedInput]
) -> dict[BinnedInput, np.ndarray]:
    """Compute each input's sorted bin edges, placed midway between adjacent values.

    Nulls are treated as 0. Low-cardinality inputs get one bin per value; others get approximately
    equal-frequency bins. All rows are counted in a single pass, so the edges do not depend on row
    order or file layout.
    """
    columns = list(dict.fromkeys(spec.column for spec in inputs))
    value = F.col("value")
    cell_keys = F.signum(value).alias("sign"), F.floor(
        F.log2(F.abs(value)) * CELLS_PER_DOUBLING
    )
    cells_df = (
        rows.select(F.posexplode(zero_filled_array(columns)).alias("column", "value"))
        .groupBy("column", *cell_keys)
        .agg(
            F.count("*").alias("size"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
    )
    column_window = Window.partitionBy("column")
    ordered_window = column_window.orderBy("low")
    lower = F.col("high")
    upper = F.lead("low").over(ordered_window)
    is_gap = upper - lower > F.greatest(
        F.abs(lower) * RELATIVE_NOISE, F.lit(ABSOLUTE_NOISE)
    )
    gaps_df = cells_df.select(
        "column",
        F.when(is_gap, lower / 2 + upper / 2).alias("edge"),
        (F.sum("size").over(ordered_window) / F.sum("size").over(column_window)).alias(
            "share"
        ),
    ).dropna()
    max_bins = F.lit(
        [[spec.bins for spec in inputs if spec.column == c] for c in columns]
    )
    prev_share = F.lag("share", 1, 0.0).over(column_window.orderBy("edge"))
    candidates_df = gaps_df.withColumns(
        {"gaps": F.count("*").over(column_window), "share_before": prev_share}
    )
    edges_df = (
        candidates_df.withColumn("bins", F.explode(max_bins[F.col("column")]))
        .filter("gaps < bins OR floor(share * bins) > floor(share_before * bins)")
        .groupBy("column", "bins")
        .agg(F.sort_array(F.collect_list("edge")))
    )
    edges_by_input = {
        (columns[col_idx], bins): edges for col_idx, bins, edges in edges_df.collect()
    }
    return {spec: np.array(edges_by_input.get(spec, []), float) for spec in inputs}


def _bin_numbers(edges: Mapping[BinnedInput, np.ndarray]) -> Column:
    edge_arrays = list(edges.values())

    def assign_bins(*columns: pa.Array) -> pa.Array:
        bin_ids = np.empty((len(columns[0]), len(columns)), np.uint8)
        for i, (column_edges, column) in enumerate(zip(edge_arrays, columns)):
            bin_ids[:, i] = column_edges.searchsorted(column.to_numpy())
        row_type = pa.binary(len(columns))
        buffers = [None, pa.py_buffer(bin_ids.tobytes())]
        return pa.Array.from_buffers(row_type, len(bin_ids), buffers).cast(pa.binary())

    return F.arrow_udf(assign_bins, "binary")(
        *zero_filled_columns([spec.column for spec in edges])
    )
