"""Spark session setup and concurrent execution of independent Spark actions."""

from __future__ import annotations

import os
import sys
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column makes building wide plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs have hundreds of stages, so the default 100-entry codegen cache causes repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # The JVM does not JIT-compile larger methods, so wide rows run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession for the CLI and tests. The library also works with any other session."""
    builder = SparkSession.builder.appName("millwright").config(map=_DEFAULT_SETTINGS)
    if master:
        builder = builder.master(master)
    if master and master.startswith("local") and os.name == "posix":
        # Over TCP, one in every few Python tasks waits 40 ms for a delayed ACK, and a model fit runs thousands.
        builder = builder.config("spark.python.unix.domain.socket.enabled", "true")
    return builder.config(map=dict(settings or {})).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the target number of shuffle tasks for this cluster."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value so executors can run its functions without installing it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
