"""Block digest tests: boosting jobs match full-block aggregates with small reads and few tasks."""

import pickle

import numpy as np
import pytest
from pyspark import RDD

from shelfcast.models import blocks, summaries
from shelfcast.models.bundles import bundle_inputs
from shelfcast.models.trees import Tree

STUMP = Tree(
    *map(
        np.array, ([1, 2, 3], [0, 0, 0], [3, np.inf, np.inf], [0, 0, 0], [0, 1.0, 2.0])
    )
)
LEAVES = np.array([1, 2])


def make_calendar_rows(spark, size: int):
    """Build a DataFrame whose twelve binned features are all determined by one of eight periods."""
    bins_expr = "unhex(repeat(lpad(id % 8, 2, '0'), 12)) AS _bins"
    return spark.range(size, numPartitions=1).selectExpr(
        bins_expr, "id % 100 AS label", "1 AS fold"
    )


@pytest.mark.parametrize("size", [1, 500, 30_000])
@pytest.mark.parametrize("folds", [[0], [1], [0, 1, 2]])
@pytest.mark.parametrize(
    ("unit", "unlabelled"), [(1.0, 0), (2.0**-10, 0.2), (2.0**-30, 0)]
)
def test_digest_summaries_match_full_block(size, folds, unit, unlabelled):
    rng = np.random.default_rng(size)
    views = [([1, 2, 0], 0, 0)]
    bins = np.array(
        [rng.integers(0, num_bins, size) for num_bins in (200, 8, 3)], np.uint8
    )
    labels = np.where(
        rng.random((1, size)) < unlabelled, np.nan, rng.normal(0, 20, size)
    )
    block = (
        bins,
        tuple(bundle_inputs(bins)),
        labels,
        rng.choice(folds, size),
        {0: rng.random(size)},
    )
    offsets = np.array([0, 8, 11, 211])
    bounds = np.repeat([[-np.inf], [np.inf]], 3, axis=1)
    aggregations = [
        *(
            summaries.histograms(STUMP, LEAVES, offsets, power, unit)
            for power in (1, 1 / 3, 0)
        ),
        summaries.buckets(STUMP, bounds, np.full(3, 50), unit, None),
        summaries.errors(unit),
    ]
    [examples] = blocks._iter_examples(views, [0], block)
    [digest] = blocks._iter_digests(
        views, [0], blocks._digest_block(views, {0: unit}, block)
    )
    for summary in aggregations * 2:
        np.testing.assert_array_equal(summary.of(digest), summary.of(examples))


def test_jobs_read_compact_digests_that_reflect_every_tree(spark, monkeypatch):
    rdds, map_partitions = [], RDD.mapPartitions
    summary = summaries.histograms(STUMP, LEAVES, np.arange(13) * 8, power=1, unit=1.0)
    labels = np.arange(8000) % 100
    sums = np.bincount(np.arange(8000) % 8 > 3, labels)
    views = [(list(range(12)), 0, 0)] * 2
    with blocks.BlockCache(
        make_calendar_rows(spark, 8000), ["label"], views, [None] * 2, 8000
    ) as cache:
        monkeypatch.setattr(
            RDD,
            "mapPartitions",
            lambda *args: rdds.append(args[0]) or map_partitions(*args),
        )
        for num_trees in range(7):
            [actual] = cache.summarize({1: [summary]})[1]
            assert list(actual[1, :, :8].sum(axis=1)) == list(
                sums - num_trees * 4000 * STUMP.value[1:]
            )
            assert len(pickle.dumps(rdds[-1].collect())) < 3 * 8000
            cache.add(dict.fromkeys([1] if num_trees else [0, 1], STUMP))
    assert not any(rdd.is_cached for rdd in rdds)


def test_partitions_are_capped_at_core_count_without_shuffle(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 50)
    monkeypatch.setattr(blocks, "core_share", lambda _: 2)
    monkeypatch.delattr(RDD, "partitionBy")
    summary = summaries.Summary(
        lambda batch: np.array([len(batch.labels), batch.labels.sum()])
    )
    df = make_calendar_rows(spark, 2000)
    with blocks.BlockCache(df, ["label"], [([0], 0, 0)] * 3, [None] * 3, 100) as cache:
        [actual] = cache.summarize(dict.fromkeys(range(3), [summary]))[2]
        assert list(actual) == [2000, 99_000] and cache._current.getNumPartitions() == 2
