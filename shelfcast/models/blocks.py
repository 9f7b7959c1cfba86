"""Block cache for a stage's binned rows and each model's running predictions.

A single Spark job aggregates the blocks for all models. Training runs a thousand or more of these
jobs in sequence, each with new trees, so query planning would take longer than execution. Like
Spark ML's iterative learners, this module therefore uses the RDD API.

Transferring blocks to Python costs more than aggregating them. Each round therefore reads them only
once and caches a compact digest with the models' residuals, which all jobs in that round reuse.
"""

from __future__ import annotations

import gc
import math
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import FOLD_COL, KEY_COLS
from shelfcast.models.bins import BINS
from shelfcast.models.bundles import Bundle, BundledBins, bundle_inputs
from shelfcast.models.summaries import (
    ALL_ROWS,
    Digest,
    Examples,
    RowIndices,
    Summary,
    compacted,
    expanded,
)
from shelfcast.models.task_code import SerializedFunction
from shelfcast.models.trees import Inputs, Tree, input_matrix
from shelfcast.session import core_share
from shelfcast.sources.workspace import release_rdd, get_shared_folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Below this partition size, scheduling overhead exceeds the aggregation time.
MIN_PARTITION_ROWS = 8_000
# Target rows per block: large enough to amortize call overhead, small enough to fit in cache.
BLOCK_ROWS = 120_000
# Blocks with this many rows per fold are split by fold, so a model trains on all or none of each.
FOLD_ROWS = 12_000
# Maximum partitions coalesced into one task when full-block partitions outnumber the cores.
TASK_PARTITIONS = 16
# A reducer merges at most as many summaries as this many partitions produce for all models.
FAN_IN = 16
# Jobs with at most this many summaries, or at most two partitions, are merged without a shuffle.
MAX_DIRECT_SUMMARIES = 48
# Rewrite the cached predictions once this many trees are pending.
MAX_PENDING_TREES = 4
# Checkpoint to the shared folder at the start and at this interval, to truncate the lineage.
CHECKPOINT_ROUNDS = 8
# Above the number of live objects a task holds, but below the number its libraries hold.
_GC_FREEZE_THRESHOLD = 20_000

# (bins with one row per input, bundle fields, labels with one row per label, folds, predictions by
# model). Executors can unpickle these without having this package installed.
Block = tuple[
    np.ndarray, tuple[np.ndarray, ...], np.ndarray, np.ndarray, dict[int, np.ndarray]
]
# The components of a block's ``BundledBins``, plus each model's ``Examples.digest``.
DigestedBlock = tuple[np.ndarray, tuple[np.ndarray, ...], np.ndarray, dict[int, tuple]]
# A model's (row indices into the bins, row index into the labels, held-out fold).
ModelView = tuple[list[int], int, int]


class BlockCache:
    """Cached training blocks. Lost blocks are rebuilt from the last checkpoint and later trees."""

    def __init__(
        self,
        rows: DataFrame,
        labels: Sequence[str],
        views: Sequence[ModelView],
        predictions: Sequence[Column | None],
        partition_rows: int,
    ) -> None:
        """Pack binned rows with folds into blocks, given each model's view and current predictions.

        Models without predictions share a single column of zeros.
        """
        self._spark = rows.sparkSession
        self._views = list(views)
        self._rounds = 0
        get_shared_folder(self._spark)
        labelled_df = rows.dropna("all", subset=list(labels))
        num_rows = labelled_df.count()
        cores = core_share(self._spark)
        num_partitions = max(
            math.ceil(num_rows / partition_rows),
            min(num_rows // MIN_PARTITION_ROWS, cores),
        )
        num_tasks = num_partitions
        if num_partitions > cores and partition_rows >= BLOCK_ROWS:
            num_tasks = cores * math.ceil(num_partitions / (cores * TASK_PARTITIONS))
            num_partitions = num_tasks * math.ceil(num_partitions / num_tasks)
        self._partitions = num_partitions
        self._tasks = num_tasks
        self._cores = cores
        label_cols = [
            F.coalesce(F.col(name).cast("double"), F.lit(math.nan)) for name in labels
        ]
        prediction_cols = {
            model: col for model, col in enumerate(predictions) if col is not None
        }
        clustered_df = _cluster_rows(
            labelled_df, label_cols, list(prediction_cols.values()), num_partitions
        )
        build_blocks = partial(_split_into_blocks, len(labels))
        serialized_rdd = clustered_df.mapInArrow(
            build_blocks, "block binary"
        ).rdd.coalesce(num_tasks)
        init_predictions = partial(_init_predictions, len(views), list(prediction_cols))
        self._current = _persist_blocks(
            serialized_rdd.flatMap(_deserialize_blocks).map(init_predictions)
        )
        self._current.checkpoint()
        self._superseded: list[RDD] = []
        self._pending: list[dict[int, tuple]] = []
        self._digests: RDD | None = None
        self._units: dict[int, float] = {}

    def __enter__(self) -> BlockCache:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._free_digests()
        for blocks in (*self._superseded, self._current):
            release_rdd(self._spark, blocks)

    def summarize(
        self, requests: Mapping[int, Sequence[Summary]]
    ) -> dict[int, list[np.ndarray]]:
        """Compute each model's requested summaries over all rows in a single Spark job."""
        steps = {
            model: [summary.of for summary in summaries]
            for model, summaries in requests.items()
        }
        merges = {
            model: [summary.merge for summary in summaries]
            for model, summaries in requests.items()
        }
        trims = {
            model: [summary.trim for summary in summaries]
            for model, summaries in requests.items()
        }
        source_rdd, read = self._source_for(requests)
        parts = source_rdd.mapPartitions(
            partial(_summarize_partition, self._views, steps, merges, read=read)
        )
        # An untrimmed result grows with the number of rows it aggregates.
        num_mappers = self._partitions if any(map(any, trims.values())) else self._tasks
        if num_mappers > max(MAX_DIRECT_SUMMARIES // len(requests), 2):
            parts = self._merged_by_model(parts, merges, trims)
        results = _merge_results(merges, parts.collect())
        self._free_superseded()
        return {model: list(map(expanded, results[model])) for model in requests}

    def _source_for(
        self, requests: Mapping[int, Sequence[Summary]]
    ) -> tuple[RDD, Callable]:
        """Return an RDD and its reader: this round's digests if sufficient, else full blocks."""
        model_units = {
            (model, summary.unit)
            for model, summaries in requests.items()
            for summary in summaries
        }
        units = dict(model_units)
        if len(units) < len(model_units) or None in units.values():
            return self._up_to_date(), _iter_examples
        if not model_units.issubset(self._units.items()):
            self._free_digests()
            self._digests = _persist_blocks(
                self._up_to_date().map(partial(_digest_block, self._views, units))
            )
            self._units = units
        return self._digests, _iter_digests

    def _up_to_date(self) -> RDD:
        blocks = self._current
        for trees in self._pending:
            active_trees = {model: trees[model] for model in self._pending[-1]}
            blocks = blocks.map(partial(_update_predictions, self._views, active_trees))
        return blocks

    def _merged_by_model(
        self, parts: RDD, merges: Mapping[int, Sequence], trims: Mapping[int, Sequence]
    ) -> RDD:
        """Tree-reduce any number of partitions to one result per model, or ``FAN_IN`` in total.

        Models are sharded across reducers. Only fully merged results can be trimmed.
        """
        target_groups = (
            1 if any(map(any, trims.values())) else max(FAN_IN // len(merges), 1)
        )
        groups, mappers_per_group = self._tasks, 1
        desired_shards = math.ceil(
            max(groups * len(merges) / MAX_DIRECT_SUMMARIES, groups / FAN_IN)
        )
        num_shards = min(desired_shards, len(merges), self._cores)
        model_shards = [list(merges)[shard::num_shards] for shard in range(num_shards)]
        while groups > target_groups:
            groups = math.ceil(groups / (FAN_IN * num_shards))
            keyed_rdd = parts.mapPartitionsWithIndex(
                partial(_key_by_reducer, model_shards, mappers_per_group, groups)
            )
            parts = keyed_rdd.partitionBy(groups * num_shards, int).mapPartitions(
                partial(_reduce_partition, merges)
            )
            mappers_per_group = num_shards
        return parts.map(partial(_trim_results, trims))

    def add(self, trees: Mapping[int, Tree]) -> None:
        """Add each tree to its model's predictions, and drop models that are not in ``trees``."""
        self._free_digests()
        self._pending.append({model: tree.for_tasks() for model, tree in trees.items()})
        self._rounds += 1
        should_checkpoint = self._rounds % CHECKPOINT_ROUNDS == 0
        if should_checkpoint or len(self._pending) == MAX_PENDING_TREES:
            self._superseded.append(self._current)
            self._current, self._pending = _persist_blocks(self._up_to_date()), []
        if should_checkpoint:
            self._current.checkpoint()

    def _free_digests(self) -> None:
        if self._digests is not None:
            self._digests.unpersist()
        self._digests, self._units = None, {}

    def _free_superseded(self) -> None:
        """Unpersist superseded blocks, but keep their checkpoint until the next one is written."""
        if self._superseded and self._superseded[-1].is_cached:
            self._superseded[-1].unpersist()
            if self._current.is_checkpointed:
                while self._superseded:
                    release_rdd(self._spark, self._superseded.pop())


def _cluster_rows(
    rows: DataFrame,
    labels: Sequence[Column],
    predictions: Sequence[Column],
    num_partitions: int,
) -> DataFrame:
    """Range-partition rows evenly by fold and bins, so that each block reaches few tree nodes.

    The key columns only break ties, so a large group of identical rows can span partitions.
    """
    tiebreaker = F.hash(*labels, *(name for name in KEY_COLS if name in rows.columns))
    value_cols = {f"value_{i}": col for i, col in enumerate([*labels, *predictions])}
    projection = {
        "bins": F.col(BINS),
        "folds": F.col(FOLD_COL),
        "tie": tiebreaker,
        **value_cols,
    }
    projected_df = rows.select(
        [column.alias(name) for name, column in projection.items()]
    )
    return projected_df.repartitionByRange(num_partitions, "folds", "bins", "tie").drop(
        "tie"
    )


def _persist_blocks(blocks: RDD) -> RDD:
    return blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def _split_into_blocks(
    labels: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sort a partition from ``_cluster_rows`` and split it into equal-sized blocks.

    ``labels`` is the number of label columns.
    """
    if not (parts := list(filter(len, batches))):
        return
    rows = pa.concat_batches(parts).sort_by(
        [("folds", "ascending"), ("bins", "ascending")]
    )
    block_size = math.ceil(len(rows) / max(round(len(rows) / BLOCK_ROWS), 1))
    for start in range(0, len(rows), block_size):
        bins, folds, *columns = rows.slice(start, block_size).columns
        values = [column.to_numpy() for column in columns]
        label_lists = _to_fixed_size_lists(values[:labels])
        prediction_lists = _to_fixed_size_lists([np.zeros(len(bins)), *values[labels:]])
        block = {
            "bins": bins,
            "labels": label_lists,
            "folds": folds,
            "predictions": prediction_lists,
        }
        yield from _serialize_blocks(iter([pa.record_batch(block)]))


def _to_fixed_size_lists(columns: Sequence[np.ndarray]) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(
        np.column_stack(columns).ravel(), len(columns)
    )


def _serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each block as one binary value to avoid row-by-row conversion to the RDD."""
    non_empty = filter(len, batches)
    for first_batch in non_empty:
        parts = [first_batch]
        while sum(map(len, parts)) < BLOCK_ROWS and (
            next_batch := next(non_empty, None)
        ):
            parts.append(next_batch)
        block = pa.concat_batches(parts)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, block.schema) as stream:
            stream.write(block)
        yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})


def _deserialize_blocks(row: tuple[bytes]) -> Iterator[Block]:
    batch = pa.ipc.open_stream(row[0]).read_next_batch()
    folds = batch["folds"].to_numpy()
    unique_folds = np.unique(folds)
    if len(unique_folds) == 1 or len(batch) < FOLD_ROWS * len(unique_folds):
        yield _batch_to_block(batch)
    else:
        yield from (
            _batch_to_block(batch.filter(folds == fold)) for fold in unique_folds
        )


def _batch_to_block(batch: pa.RecordBatch) -> Block:
    bins, labels, folds, predictions = batch.columns
    num_inputs = len(bins[0].as_py())
    bin_ids = np.frombuffer(bins.buffers()[2], np.uint8, len(bins) * num_inputs)
    bins = bin_ids.reshape(-1, num_inputs).T.copy()
    labels, predictions = (
        input_matrix(lists, len(lists[0])) for lists in (labels, predictions)
    )
    folds = folds.to_numpy()
    folds = folds.astype(np.min_scalar_type(folds.max()))
    members, combinations, codes = bundle_inputs(bins)
    # Sort by combination so digests can run-length encode the bundle, avoiding a byte per row.
    sort_by_code = partial(np.take, indices=codes.argsort(kind="stable"), axis=-1)
    bins, codes, labels, folds, predictions = map(
        sort_by_code, (bins, codes, labels, folds, predictions)
    )
    return (
        bins,
        (members, combinations, codes),
        labels,
        folds,
        dict(enumerate(predictions)),
    )


def _init_predictions(models: int, given: Sequence[int], block: Block) -> Block:
    *unchanged, columns = block
    zeros, *predictions = columns.values()
    return *unchanged, dict.fromkeys(range(models), zeros) | dict(
        zip(given, predictions)
    )


@SerializedFunction
def _iter_examples(
    views: Sequence[ModelView], models: Iterable[int], block: Block
) -> Iterator[Examples]:
    bins, bundle, labels, folds, predictions = block
    has_label = ~np.isnan(labels)
    full_bundle = Bundle(*bundle)
    comparison_cache = {}

    @cache
    def split_train_val(label: int, fold: int) -> list[RowIndices]:
        in_fold = folds == fold
        masks = has_label[label] & ~in_fold, has_label[label] & in_fold
        return [ALL_ROWS if mask.all() else np.flatnonzero(mask) for mask in masks]

    for model in models:
        inputs, label, fold = views[model]
        features = Inputs(bins, inputs, comparison_cache), full_bundle.of_inputs(inputs)
        yield Examples(
            *features, labels[label], predictions[model], *split_train_val(label, fold)
        )


@SerializedFunction
def _digest_block(
    views: Sequence[ModelView], units: Mapping[int, float], block: Block
) -> DigestedBlock:
    bins, (members, combinations, codes), *_ = block
    model_examples = zip(units, _iter_examples(views, units, block))
    digests = {
        model: examples.digest(units[model]) for model, examples in model_examples
    }
    run_bounds = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1], True])
    return (
        bins[~members],
        (members, combinations, codes[run_bounds[:-1]]),
        np.diff(run_bounds),
        digests,
    )


@SerializedFunction
def _iter_digests(
    views: Sequence[ModelView], models: Iterable[int], block: DigestedBlock
) -> Iterator[Digest]:
    unbundled_bins, bundle_fields, run_lengths, digests = block
    runs = Bundle(*bundle_fields)
    comparison_cache = {}
    bins = BundledBins(unbundled_bins, runs, run_lengths)
    bundle = runs._replace(codes=runs.codes.repeat(run_lengths))
    for model in models:
        inputs = views[model][0]
        yield Digest(
            Inputs(bins, inputs, comparison_cache),
            bundle.of_inputs(inputs),
            *digests[model],
        )


@SerializedFunction
def _summarize_partition(
    views: Sequence[ModelView],
    steps: Mapping[int, Sequence],
    merges: Mapping[int, Sequence],
    blocks: Iterator[Block | DigestedBlock],
    read: Callable = _iter_examples,
) -> Iterator[dict]:
    parts = (
        {model: [step(model_data) for step in steps[model]]}
        for block in blocks
        for model, model_data in zip(steps, read(views, steps, block))
    )
    if results := _merge_results(merges, parts):
        yield {
            model: list(map(compacted, summaries))
            for model, summaries in results.items()
        }


@SerializedFunction
def _key_by_reducer(
    hands: Sequence[Sequence[int]],
    per_group: int,
    groups: int,
    sender: int,
    parts: Iterable[dict],
) -> Iterator[tuple[int, dict]]:
    """Yield the partial results for each model shard in ``hands``, keyed by reducer ID."""
    for part in parts:
        for reducer_id, shard in enumerate(
            hands, start=sender // per_group % groups * len(hands)
        ):
            if shard_results := {
                model: part[model] for model in shard if model in part
            }:
                yield reducer_id, shard_results


@SerializedFunction
def _reduce_partition(
    merges: Mapping[int, Sequence], dealt: Iterable[tuple[int, dict]]
) -> Iterator[dict]:
    results = _merge_results(merges, (part for _, part in dealt))
    yield {
        model: list(map(compacted, summaries)) for model, summaries in results.items()
    }


@SerializedFunction
def _trim_results(trims: Mapping[int, Sequence], results: dict) -> dict:
    return {
        model: [
            trim(result) if trim else result
            for trim, result in zip(trims[model], summaries)
        ]
        for model, summaries in results.items()
    }


def _merge_results(merges: Mapping[int, Sequence], parts: Iterable[dict]) -> dict:
    """Merge partial results by model. A model may be missing from some parts."""
    results = {}
    for part in parts:
        for model, summaries in part.items():
            if model in results:
                merge_ops = zip(merges[model], results[model], summaries)
                summaries = [
                    merge(*map(expanded, operands)) for merge, *operands in merge_ops
                ]
            results[model] = summaries
    return results


@SerializedFunction
def _update_predictions(
    views: Sequence[ModelView], trees: Mapping[int, tuple], block: Block
) -> Block:
    _freeze_worker_gc()
    bins, *unchanged, old_predictions = block
    new_predictions, comparison_cache = {}, {}
    for model, tree in trees.items():
        new_predictions[model] = Tree(*tree).predict(
            Inputs(bins, views[model][0], comparison_cache)
        )
        new_predictions[model] += old_predictions[model]
    return bins, *unchanged, new_predictions


def _freeze_worker_gc() -> None:
    """Freeze the worker's loaded objects once, so garbage collection skips them after each task.

    Traversing the NumPy, pandas and PyArrow objects takes about as long as summarizing a block.
    Counting frozen objects is just as slow, so this checks the number of unfrozen ones instead.
    """
    if len(gc.get_objects(generation=2)) > _GC_FREEZE_THRESHOLD:
        gc.freeze()
