"""Feature bundling and block tests: histograms must match a row-by-row reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.models import blocks, summaries
from shelfcast.models.bundles import MAX_COMBINATIONS, bundle_inputs
from shelfcast.models.summaries import Examples
from shelfcast.models.trees import Tree


def test_bundles_calendar_features_but_not_measures():
    rng = np.random.default_rng(0)
    period = rng.integers(0, 36, 5000)
    measures = rng.integers(0, 100, (2, 5000))
    bins = np.array(
        [period % 12, measures[0], period // 12, period % 3, measures[1]], np.uint8
    )
    bundle = bundle_inputs(bins)
    assert list(bundle.members) == [True, False, True, True, False]
    assert bundle.combinations.shape == (5, 36)
    decoded = bundle.combinations[:, bundle.codes]
    np.testing.assert_array_equal(decoded[bundle.members], bins[bundle.members])


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.sampled_from([1, 2, 5, 100, 256]), min_size=1, max_size=6),
    st.integers(1, 3000),
)
def test_histograms_match_reference_for_any_bundling(cardinalities, size):
    rng = np.random.default_rng(size)
    bins = np.array(
        [rng.integers(0, num_bins, size) for num_bins in cardinalities], np.uint8
    )
    bundle = bundle_inputs(bins)
    assert bundle.combinations.shape[1] <= MAX_COMBINATIONS

    inputs = list(rng.permutation(len(cardinalities))[:4])
    offsets = np.cumsum([0, *np.take(cardinalities, inputs)])
    labels = rng.integers(-99, 99, size) * 1.0
    train = np.flatnonzero(rng.random(size) < 0.7)
    examples = Examples(
        bins[inputs], bundle.of_inputs(inputs), labels, 0 * labels, train, train[:0]
    )
    stump = Tree(
        *map(np.array, ([1, 2, 3], [0, 0, 0], [0, np.inf, np.inf])), None, None
    )

    expected = np.zeros((2, 2, offsets[-1]))
    for row in train:
        for offset, bin_index in zip(offsets, examples.bins[:, row]):
            expected[:, int(examples.bins[0, row] > 0), offset + bin_index] += (
                1,
                labels[row],
            )
    actual = summaries.histograms(stump, np.array([1, 2]), offsets, power=1, unit=1).of(
        examples
    )
    np.testing.assert_array_equal(actual, expected)


def test_partition_yields_one_merged_result_unless_empty():
    bins = np.array([[0, 2, 2]], np.uint8)
    labels = np.array([[5.0, -1.0, 4.0]])
    block = (
        bins,
        tuple(bundle_inputs(bins)),
        labels,
        np.array([1, 1, 0]),
        {7: np.zeros(3)},
    )
    root = Tree(*map(np.array, ([1], [0], [np.inf])), None, None)
    summary = summaries.histograms(
        root, np.array([0]), np.array([0, 3]), power=1, unit=1
    )
    job_args = {7: ([0], 0, 0)}, {7: [summary.of]}, {7: [summary.merge]}
    [result] = blocks._summarize_partition(*job_args, iter([block] * 3))
    assert summaries.expanded(result[7][0]).tolist() == [[[3, 0, 3]], [[15, 0, -3]]]
    assert not list(blocks._summarize_partition(*job_args, iter([])))


def test_batches_are_coalesced_into_bounded_blocks_without_row_loss(monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 10)
    batch = pa.record_batch({"row": np.arange(27)})
    offsets = [0, 0, 4, 8, 8, 12, 25, 27]
    serialized = blocks._serialize_blocks(
        batch[start:end] for start, end in zip(offsets, offsets[1:])
    )
    actual = [
        pa.ipc.open_stream(block[0][0].as_py()).read_all()["row"]
        for block in serialized
    ]
    assert list(map(len, actual)) == [12, 13, 2]
    assert [row for block in actual for row in block.to_pylist()] == list(range(27))
