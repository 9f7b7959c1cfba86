"""The fast paths for large blocks of training rows match the naive implementations."""

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from shelfcast.models import blocks, growth, summaries, trees
from shelfcast.models.bundles import bundle_inputs
from shelfcast.models.trees import Tree
from shelfcast.settings import DEFAULT_TREES

SIZE = 45_000


def random_tree(rng, depth: int) -> Tree:
    """Build a random tree over three features, where branches may end before the maximum depth."""
    addresses, thresholds = [1], []
    for node in addresses:
        is_split = node < 2 ** depth and (node < 4 or rng.random() < 0.9)
        thresholds.append(rng.integers(20, 236) if is_split else np.inf)
        addresses += [2 * node, 2 * node + 1] * int(is_split)
    split_features = rng.integers(0, 3, len(addresses))
    return Tree(
        np.array(addresses), split_features, np.array(thresholds, float), None, None
    )


@pytest.mark.parametrize("depth", [0, 1, 7, 10])
@pytest.mark.parametrize("kind", [np.uint8, float])
def test_bitset_traversal_matches_row_wise_traversal(depth, kind):
    rng = np.random.default_rng(depth)
    splits = random_tree(rng, depth)[:3]
    inputs = (rng.integers(0, 512, (3, trees.BITSET_ROWS)) / 2).astype(kind)
    row_wise_leaves = [
        trees.find_leaves(*splits, half) for half in np.hsplit(inputs, 2)
    ]
    np.testing.assert_array_equal(
        trees.find_leaves(*splits, inputs), np.concatenate(row_wise_leaves)
    )


@pytest.mark.parametrize("power", [1, 1 / 3, 0])
@pytest.mark.parametrize("depth", [0, 5])
def test_splitting_large_block_by_fold_preserves_histograms(depth, power):
    rng = np.random.default_rng(depth)
    bins = rng.integers(0, 256, (SIZE, 3), np.uint8)
    folds = np.arange(SIZE) % 3
    labels = np.where(
        (folds == 2) & (bins[:, 0] < 9), np.nan, rng.integers(-99, 99, SIZE)
    )
    columns = list(map(bytes, bins)), list(labels[:, None]), folds, [[0.0]] * SIZE
    batch = pa.record_batch(
        dict(zip(["bins", "labels", "folds", "predictions"], columns))
    )
    [serialized] = blocks._serialize_blocks(iter([batch]))
    fold_blocks = list(blocks._deserialize_blocks((serialized[0][0].as_py(),)))
    assert [set(block[3]) for block in fold_blocks] == [{0}, {1}, {2}]

    tree = random_tree(rng, depth)
    bin_offsets = np.arange(4) * 256
    nodes = np.flatnonzero(np.isinf(tree.threshold))[::2]
    summary = summaries.histograms(tree, nodes, bin_offsets, power, unit=1)
    job_args = [([0, 1, 2], 0, 0)], {0: [summary.of]}, {0: [summary.merge]}
    [result] = blocks._summarize_partition(*job_args, iter(fold_blocks))

    train_mask = (folds != 0) & ~np.isnan(labels)
    gradients = np.sign(labels[train_mask]) * np.rint(
        np.abs(labels[train_mask]) ** power
    )
    indices = (
        trees.find_leaves(*tree[:3], bins[train_mask].T)[:, None],
        bins[train_mask] + bin_offsets[:-1],
    )
    expected = np.zeros((2, len(tree.address), bin_offsets[-1]))
    np.add.at(expected[0], indices, 1)
    np.add.at(expected[1], indices, gradients[:, None])
    np.testing.assert_array_equal(summaries.expanded(result[0][0]), expected[:, nodes])


def test_residual_bucketing_avoids_per_row_merge(monkeypatch):
    monkeypatch.delattr(summaries, "_merged_buckets")
    rng = np.random.default_rng(3)
    all_rows = np.arange(SIZE)
    splits = random_tree(rng, 5)[:3]
    bins = rng.integers(0, 256, (3, SIZE), np.uint8)
    labels = rng.integers(-999, 999, SIZE) * 1.0
    num_nodes = len(splits[0])
    examples = summaries.Examples(
        bins, None, labels, 0 * labels, all_rows, all_rows[:0]
    )
    bounds = np.repeat([[-np.inf], [np.inf]], num_nodes, axis=1)
    result = summaries._bucket_residuals(
        splits, bounds, np.full(num_nodes, 52), 1.0, examples
    )

    signed_exponents = np.sign(labels) * np.frexp(labels)[1]
    groups = pd.Series(labels).groupby(
        [trees.find_leaves(*splits, bins), signed_exponents]
    )
    np.testing.assert_array_equal(result[1:].T, groups.agg(["size", "min", "max"]))


@pytest.mark.parametrize("size", [4, 9, 2000, SIZE])
@pytest.mark.parametrize("spread", [0.01, 1e6])
def test_medians_are_exact_with_three_buckets_per_leaf(size, spread):
    all_rows = np.arange(size)
    bins = (all_rows % 4).astype(np.uint8)[None]
    labels = (
        np.rint(np.random.default_rng(size).normal(0.3, 1, size) * spread * 256) / 256
    )
    thresholds = np.array([1, 0, 2] + [np.inf] * 4)
    row_counts = [size, 0, 0, *np.bincount(bins[0])]
    tree = Tree(
        np.arange(1, 8), np.zeros(7, int), thresholds, np.array(row_counts), None
    )
    examples = summaries.Examples(
        bins, None, labels, 0 * labels, all_rows, all_rows[:0]
    )
    search = growth.with_median_leaves(tree, 1 / 256)
    results = None
    with pytest.raises(StopIteration) as exc_info:
        for _ in range(5):
            [summary] = search.send(results)
            results = [summary.trim(summary.of(examples))]
            assert results[0].shape[1] <= 3 * 4
    assert list(exc_info.value.value.value[3:]) == [
        np.median(labels[leaf::4]) for leaf in range(4)
    ]


def test_threshold_comparisons_are_cached_across_models_in_block(monkeypatch):
    monkeypatch.setattr("gc.freeze", lambda: None)
    comparisons = []

    class ComparisonSpy(np.ndarray):
        def __gt__(self, threshold):
            comparisons.append(threshold)
            return np.asarray(self) > threshold

    rng = np.random.default_rng(1)
    model_ids = range(6)
    tree, bins = random_tree(rng, 5), rng.integers(0, 256, (4, SIZE), np.uint8)
    tree = tree._replace(value=rng.random(len(tree.address)))
    block = (
        bins.view(ComparisonSpy),
        None,
        None,
        None,
        dict.fromkeys(model_ids, np.ones(SIZE)),
    )
    *_, updated_preds = blocks._update_predictions(
        [([3, 0, 2], 0, 0)] * 6, dict.fromkeys(model_ids, tree), block
    )

    assert 0 < len(comparisons) <= np.isfinite(tree.threshold).sum()
    row_wise_preds = np.concatenate(
        [tree.predict(chunk) for chunk in np.hsplit(bins[[3, 0, 2]], 9)]
    )
    np.testing.assert_array_equal(
        list(updated_preds.values()), [row_wise_preds + 1] * 6
    )


@pytest.mark.parametrize("family", ["deep", "depthwise"])
def test_speculative_splits_save_passes_without_changing_tree(family):
    rng = np.random.default_rng(2)
    all_rows = np.arange(SIZE)
    bins = rng.integers(0, 60, (7, SIZE), np.uint8)
    labels = np.rint(rng.normal(size=7) @ bins + rng.normal(0, 9, SIZE))

    def grow_tree(labels: np.ndarray, previous_tree: Tree | None) -> tuple[Tree, int]:
        examples = summaries.Examples(
            bins, bundle_inputs(bins), labels, 0 * labels, all_rows, all_rows[:0]
        )
        grower_args = (
            DEFAULT_TREES[family],
            np.arange(8) * 60,
            1,
            1,
            np.random.default_rng(0),
        )
        grower = growth.TreeGrower(*grower_args, previous_tree)
        search = grower.grow(grower.first_histograms().of(examples))
        results = None
        num_passes = 1
        try:
            while True:
                results, num_passes = [
                    search.send(results)[0].of(examples)
                ], num_passes + 1
        except StopIteration as stop:
            return stop.value, num_passes

    baseline_tree, num_passes = grow_tree(labels, None)
    assert grow_tree(labels, baseline_tree)[1] == num_passes - growth.SPECULATION_DEPTH
    for other_labels in (
        labels,
        labels + rng.integers(0, 30, SIZE),
        labels[::-1],
        0 * labels,
    ):
        np.testing.assert_equal(
            grow_tree(labels, grow_tree(other_labels, None)[0])[0], baseline_tree
        )


@pytest.mark.parametrize("size", [0, 1, 64, 3001])
@pytest.mark.parametrize("depths", [[0], [0, 8, 1, 6] * 20, [3, 10]])
def test_batched_shallow_tree_predictions_match_per_tree_predictions(
    monkeypatch, depths, size
):
    rng = np.random.default_rng(size)
    forest = [random_tree(rng, depth) for depth in depths]
    forest = [
        t._replace(rows=t.address, value=rng.normal(size=len(t.address)))
        for t in forest
    ]
    model = trees.TreeModel("model", "abc", DEFAULT_TREES["deep"], 1, 1, forest)
    inputs = rng.integers(0, 512, (3, size)) / 2
    expected = sum(tree.predict(inputs) for tree in forest)
    if max(depths) <= 8:
        monkeypatch.delattr(Tree, "predict")
    np.testing.assert_array_equal(
        trees._predict_forest(trees._build_forest(model), inputs), expected
    )


def test_absolute_loss_histograms_and_median_search_use_bounded_memory():
    rng = np.random.default_rng(4)
    all_rows = summaries.ALL_ROWS
    tree = random_tree(rng, 2)
    bins = rng.integers(0, 256, (3, 4 * SIZE), np.uint8)
    labels = rng.integers(-999, 999, 4 * SIZE) * 1.0
    num_nodes = len(tree.address)
    examples = summaries.Examples(
        bins, bundle_inputs(bins), labels, 0 * labels, all_rows, []
    )

    def summarize_and_check_memory(
        max_bytes_per_row: int, summary: summaries.Summary
    ) -> np.ndarray:
        tracemalloc.start()
        result, (_, peak_bytes) = summary.of(examples), tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert peak_bytes < max_bytes_per_row * len(labels)
        return result

    leaves = np.flatnonzero(np.isinf(tree.threshold))
    sign_histograms = summarize_and_check_memory(
        30, summaries.histograms(tree, leaves, np.arange(4) * 256, 0, 1.0)
    )
    assert list(sign_histograms[:, :, :256].sum(axis=(1, 2))) == [
        len(labels),
        np.sign(labels).sum(),
    ]
    bounds = np.repeat([[4.0], [7.0]], num_nodes, axis=1)
    buckets = summarize_and_check_memory(
        20, summaries.buckets(tree, bounds, np.full(num_nodes, 40), 1.0, None)
    )
    assert buckets[1] @ buckets[2] == labels[(labels >= 4) & (labels <= 7)].sum()
