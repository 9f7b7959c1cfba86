"""Tests for data transfer between the driver and executors during tree training."""

import gc
import pickle

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark import RDD, cloudpickle
from pyspark.sql import functions as F

from shelfcast.models import blocks, summaries
from shelfcast.models.summaries import compacted, expanded
from shelfcast.models.task_code import SerializedFunction
from shelfcast.models.trees import Tree
from shelfcast.session import map_concurrently

TYPE_LIMITS = [0, 127, 128, 2**15 - 1, 2**15, 2**31 - 1, 2**31, 2**52, 1e300, np.inf]


@given(st.sampled_from(TYPE_LIMITS), st.floats(0, 1), st.integers(1, 40))
def test_histogram_compaction_is_lossless(max_value, density, num_bins):
    rng = np.random.default_rng(num_bins)
    counts = rng.integers(1, 300, (3, num_bins)) * (rng.random((3, num_bins)) < density)
    gradient_sums = np.where(
        counts, rng.choice([-max_value, 0, 1, max_value], counts.shape), 0
    )
    histograms = np.array([counts, gradient_sums], float)
    np.testing.assert_array_equal(
        expanded(compacted(histograms)), histograms, strict=True
    )


def test_compaction_uses_one_bit_per_empty_bin_and_one_byte_per_sign_sum():
    histograms = np.zeros((2, 32, 1000))
    histograms[0, :, ::4], histograms[1, :, ::4] = 9, -3
    assert len(pickle.dumps(compacted(histograms))) < 32_000 // 8 + 2 * 8_000 + 500


def test_non_histogram_summaries_pass_through_unchanged():
    for result in (np.array([0.5, 2.0]), np.zeros((4, 0)), np.ones((4, 3)) / 3):
        assert expanded(compacted(result)) is result


def test_task_code_is_serialized_once_and_deserializes_to_plain_function():
    reduce_calls = []

    class Offset:
        def __reduce__(self):
            reduce_calls.append(self)
            return int, (5,)

    offset = Offset()
    add_offset = SerializedFunction(lambda value: value + offset)
    copies = [pickle.loads(cloudpickle.dumps(add_offset)) for _ in range(3)]
    assert [copy(1) for copy in copies] == [6, 6, 6] and len(reduce_calls) == 1
    assert not isinstance(copies[0], SerializedFunction)


def test_models_in_a_job_share_serialized_code():
    def serialized_size(num_models: int) -> int:
        stump = Tree(*map(np.array, ([1], [0], [np.inf], [1], [0.0])))
        args = stump, np.zeros(1, int), np.array([0, 4]), 1.0, 1.0
        return len(
            cloudpickle.dumps(
                [summaries.histograms(*args).of for _ in range(num_models)]
            )
        )

    assert serialized_size(20) < 1.5 * serialized_size(1)


def test_worker_freezes_gc_once_without_calling_get_freeze_count(monkeypatch):
    calls, freeze = [], gc.freeze
    monkeypatch.delattr(gc, "get_freeze_count")
    monkeypatch.setattr(gc, "freeze", lambda: calls.append(freeze()))
    try:
        for _ in range(3):
            gc.collect()
            blocks._freeze_worker_gc()
    finally:
        gc.unfreeze()
    assert len(calls) == 1


def test_driver_result_size_does_not_grow_with_partition_count(spark, monkeypatch):
    collected = []
    collect = RDD.collect
    num_models = 18
    monkeypatch.setattr(
        RDD, "collect", lambda rdd: collected.append(collect(rdd)) or collected[-1]
    )
    df = spark.range(6000, numPartitions=1).selectExpr(
        "unhex(hex(id % 100)) AS _bins", "1e10D AS label", "1 AS fold"
    )
    stump = Tree(*map(np.array, ([1], [0], [np.inf])), None, None)
    summary = summaries.histograms(
        stump, np.zeros(1, int), np.array([0, 100]), 1.0, 1.0
    )

    def collected_bytes(num_partitions: int) -> int:
        views = [([0], 0, 0)] * num_models
        zeros = [F.lit(0.0)] * num_models
        with blocks.BlockCache(
            df, ["label"], views, zeros, 6000 // num_partitions
        ) as cache:
            results = cache.summarize(dict.fromkeys(range(num_models), [summary]))
        assert [hist.tolist() for [hist] in results.values()] == [
            [[[60] * 100], [[6e11] * 100]]
        ] * 18
        return len(pickle.dumps(collected[-1]))

    baseline_bytes = collected_bytes(3)
    assert collected_bytes(12) < 1.2 * baseline_bytes
    monkeypatch.setattr(blocks, "FAN_IN", 2)
    assert collected_bytes(20) < 1.2 * baseline_bytes


def test_blocks_cluster_similar_rows_and_split_skewed_keys(spark):
    df = spark.range(8000, numPartitions=2).selectExpr(
        "string(id) AS sku_name",
        "unhex(hex(if(id % 2 = 0, 0, id % 199))) AS _bins",
        "1D AS label",
        "1 AS fold",
    )
    block_stats = summaries.Summary(
        lambda view: np.array([[len(view.labels), np.ptp(view.bins[0])]]),
        lambda *parts: np.vstack(parts),
    )
    with blocks.BlockCache(df, ["label"], [([0], 0, 0)], [F.lit(0.0)], 1000) as cache:
        sizes, bin_ranges = cache.summarize({0: [block_stats]})[0][0].T
    assert sizes.sum() == 8000 and sizes.max() < 1500 and bin_ranges.sum() < 199


def test_concurrent_training_stages_split_available_cores(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MIN_PARTITION_ROWS", 1)
    df = spark.range(999).selectExpr(
        "unhex(hex(id % 9)) AS _bins", "id AS label", "1 AS fold"
    )
    block_count = summaries.Summary(lambda _: np.ones(1))
    cores = spark.sparkContext.defaultParallelism

    def tasks_per_job(_stage: int) -> int:
        with blocks.BlockCache(
            df, ["label"], [([0], 0, 0)], [F.lit(0.0)], 999
        ) as cache:
            return cache.summarize({0: [block_count]})[0][0].item()

    assert map_concurrently(spark, tasks_per_job, range(2)) == [(cores + 1) // 2] * 2
    assert tasks_per_job(0) == cores


def test_untrained_models_do_not_increase_cached_block_size(spark):
    df = spark.range(5000).selectExpr(
        "unhex(hex(id % 9)) AS _bins", "id AS label", "1 AS fold"
    )
    prediction_sum = summaries.Summary(lambda view: view.predictions.sum(keepdims=True))

    def block_bytes(num_untrained: int) -> int:
        preds = [None] * num_untrained + [F.lit(2.0)]
        with blocks.BlockCache(
            df, ["label"], [([0], 0, 0)] * len(preds), preds, 5000
        ) as cache:
            sums = cache.summarize(dict.fromkeys(range(len(preds)), [prediction_sum]))
            assert [total.item() for [total] in sums.values()] == [
                0
            ] * num_untrained + [10_000]
            return len(pickle.dumps(cache._current.collect()))

    assert block_bytes(17) < 1.01 * block_bytes(1)


def test_final_shuffle_is_skipped_unless_results_need_trimming(spark, monkeypatch):
    shuffles, partition_by = [], RDD.partitionBy
    monkeypatch.setattr(
        RDD, "partitionBy", lambda *args: shuffles.append(args) or partition_by(*args)
    )
    df = spark.range(760).selectExpr(
        "unhex(hex(id % 9)) AS _bins", "id AS label", "1 AS fold"
    )
    row_count = summaries.Summary(lambda view: np.array([len(view.labels)]))
    with blocks.BlockCache(
        df, ["label"], [([0], 0, 0)] * 3, [F.lit(0.0)] * 3, 10
    ) as cache:
        assert cache.summarize(dict.fromkeys(range(3), [row_count]))[2] == [760]
        assert len(shuffles) == 1
        squared_count = row_count._replace(trim=np.square)
        assert cache.summarize(dict.fromkeys(range(3), [squared_count]))[2] == [760**2]
