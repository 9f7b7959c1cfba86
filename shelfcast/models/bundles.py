"""Feature bundling: group inputs with few distinct bin combinations and aggregate them together.

Most model inputs are derived from the calendar: month, year and the seasonal terms have only as
many combinations as there are periods. Aggregating a block's rows by combination gives exact
histograms for all of these inputs at the cost of one.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each row's combination code must fit in one byte.
MAX_COMBINATIONS = 256


class Bundle(NamedTuple):
    """The inputs of a block that are aggregated together.

    Attributes:
        members: Boolean mask of the inputs in the bundle.
        combinations: Each input's bin in each combination. Only meaningful for bundled inputs.
        codes: Combination code for each row.
    """

    members: np.ndarray
    combinations: np.ndarray
    codes: np.ndarray

    def of_inputs(self, inputs: Sequence[int]) -> Bundle:
        """Return the bundle restricted to the given inputs."""
        return Bundle(self.members[inputs], self.combinations[inputs], self.codes)

    def bins_of_combinations(
        self, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bundled inputs' observed bins and a combination-by-bin indicator matrix.

        ``offsets`` gives the index of each input's first bin.
        """
        bins = (offsets[:-1, None] + self.combinations)[self.members]
        observed_bins = np.flatnonzero(np.bincount(bins.ravel()))
        num_combinations = bins.shape[1]
        indicators = np.zeros((num_combinations, len(observed_bins)))
        indicators[np.arange(num_combinations), observed_bins.searchsorted(bins)] = 1
        return observed_bins, indicators


class BundledBins:
    """A lazy view of a block's bin matrix, with only the unbundled rows materialized up front.

    Bundled inputs are run-length encoded as ``runs.codes`` and ``run_lengths``. A bundled input's
    row is decoded on first access.
    """

    def __init__(
        self, unbundled_bins: np.ndarray, runs: Bundle, run_lengths: np.ndarray
    ) -> None:
        self.shape = (len(runs.members), unbundled_bins.shape[1])
        self.dtype = unbundled_bins.dtype
        self._rows = dict(zip(np.flatnonzero(~runs.members).tolist(), unbundled_bins))
        self._runs, self._sizes = runs, run_lengths

    def __getitem__(self, place: int) -> np.ndarray:
        if place not in self._rows:
            self._rows[place] = self._runs.combinations[place, self._runs.codes].repeat(
                self._sizes
            )
        return self._rows[place]

    def ravel(self) -> np.ndarray:
        """Return the matrix flattened in row-major order."""
        return np.concatenate([self[i] for i in range(self.shape[0])])


def bundle_inputs(bins: np.ndarray) -> Bundle:
    """Greedily bundle all inputs that fit, fewest bins first. ``bins`` has one row per input."""
    num_bins = bins.max(axis=1).astype(np.intp) + 1
    members = np.zeros(len(bins), bool)
    codes = np.zeros(bins.shape[1], np.intp)
    num_combinations = 1
    for i in np.argsort(num_bins, kind="stable"):
        joint_codes = codes * num_bins[i] + bins[i]
        dense_ranks = np.cumsum(np.bincount(joint_codes) > 0)
        if dense_ranks[-1] <= MAX_COMBINATIONS:
            members[i], codes, num_combinations = (
                True,
                dense_ranks.take(joint_codes) - 1,
                dense_ranks[-1],
            )
    representative_rows = np.empty(num_combinations, np.intp)
    representative_rows[codes] = np.arange(len(codes))
    return Bundle(members, bins[:, representative_rows], codes.astype(np.uint8))
