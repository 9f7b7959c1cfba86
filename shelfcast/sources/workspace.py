"""Manage intermediate results in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.location import Location, TemporaryFolder, unique_token

SHARED_FOLDER_OPTION = "spark.checkpoint.dir"

_folder_by_dataframe: WeakKeyDictionary[DataFrame, TemporaryFolder] = (
    WeakKeyDictionary()
)
_scratch_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, and default the checkpoint directory to it.

    It must be configured except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_OPTION, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SHARED_FOLDER_OPTION} to a folder that all executors share"
            )
        folder = Location(spark, tempfile.gettempdir()).new_temporary("shelfcast").path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_workspace(spark: SparkSession, prefix: str) -> Location:
    """Return a unique location in the shared folder for results that outlive the application."""
    return _get_workspace_root(spark) / f"{prefix}-{unique_token()}"


def create_temporary_workspace(spark: SparkSession, prefix: str) -> TemporaryFolder:
    """Create a shared subfolder that is deleted when its scratch scope or the application ends."""
    return _register_in_scope(_get_workspace_root(spark).new_temporary(prefix))


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to Parquet so that later reads benefit from column pruning."""
    spark = rows.sparkSession
    folder = create_temporary_workspace(spark, "stage")
    rows.write.mode("append").parquet(folder.path)
    materialized = spark.read.schema(rows.schema).parquet(folder.path)
    _folder_by_dataframe[materialized] = folder
    return materialized


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage, preserving partitioning and order."""
    get_shared_folder(rows.sparkSession)
    checkpointed = rows.checkpoint()
    checkpoint_file = (
        checkpointed._jdf.queryExecution().analyzed().rdd().getCheckpointFile()
    )
    if checkpoint_file.isDefined():
        _folder_by_dataframe[checkpointed] = _register_in_scope(
            TemporaryFolder(rows.sparkSession, checkpoint_file.get())
        )
    return checkpointed


def release(df: DataFrame) -> None:
    """Delete the files of a ``materialize`` or ``checkpoint`` result; ignore other DataFrames."""
    folder = _folder_by_dataframe.pop(df, None)
    if folder is not None:
        folder.remove()


def release_rdd(spark: SparkSession, rdd: RDD) -> None:
    """Unpersist an RDD and delete its checkpoint files, if any."""
    if rdd.is_cached:
        rdd.unpersist()
    if rdd.is_checkpointed and (folder := rdd.getCheckpointFile()):
        TemporaryFolder(spark, folder).remove()


def materialize_and_release(upstream: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize ``rows``, then release the ``upstream`` intermediate result they derive from."""
    materialized = materialize(rows)
    release(upstream)
    return materialized


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the intermediate results created inside the block when it exits.

    Yields a function that materializes a DataFrame in the parent scope, so it outlives the block.
    """
    temp_folders: list[TemporaryFolder] = []
    parent_scope = _scratch_scope.get()

    def materialize_in_parent_scope(rows: DataFrame) -> DataFrame:
        with _track_temporary_folders(parent_scope):
            return materialize(rows)

    try:
        with _track_temporary_folders(temp_folders):
            yield materialize_in_parent_scope
    finally:
        for folder in temp_folders:
            folder.remove()


@contextmanager
def _track_temporary_folders(folders: list[TemporaryFolder] | None) -> Iterator[None]:
    token = _scratch_scope.set(folders)
    try:
        yield
    finally:
        _scratch_scope.reset(token)


def _register_in_scope(folder: TemporaryFolder) -> TemporaryFolder:
    folders = _scratch_scope.get()
    if folders is not None:
        folders.append(folder)
    return folder


def _get_workspace_root(spark: SparkSession) -> Location:
    return Location(spark, get_shared_folder(spark)) / "shelfcast"
