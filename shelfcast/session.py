"""Helpers for creating a Spark session and running independent Spark jobs concurrently."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Argument = TypeVar("Argument")
Result = TypeVar("Result")

SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Capturing the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Scoring many models in one stage generates methods too large for the JVM to JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Clean up checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_concurrency: ContextVar[int] = ContextVar("side_by_side", default=1)


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for shelfcast. If unset, ``master`` comes from spark-submit."""
    builder = SparkSession.builder.appName("shelfcast")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**SESSION_OPTIONS, **(options or {})}).getOrCreate()


def core_share(spark: SparkSession) -> int:
    """Return the cores available to the caller, split evenly among ``map_concurrently`` threads."""
    return math.ceil(spark.sparkContext.defaultParallelism / _concurrency.get())


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Argument], Result],
    arguments: Collection[Argument],
    threads: int | None = None,
) -> list[Result]:
    """Apply ``func`` to each argument in a thread pool so that the Spark jobs run concurrently.

    Defaults to one thread per argument. The jobs inherit the caller's job group, tags and scratch
    scope. Pending calls are cancelled once a failure is detected.
    """
    num_workers = max(min(threads or len(arguments), len(arguments)), 1)

    def run_in_worker(argument: Argument) -> Result:
        _concurrency.set(_concurrency.get() * num_workers)
        return func(argument)

    pool = ThreadPoolExecutor(num_workers)
    try:
        futures = [
            pool.submit(
                copy_context().run,
                inheritable_thread_target(spark)(run_in_worker),
                argument,
            )
            for argument in arguments
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
