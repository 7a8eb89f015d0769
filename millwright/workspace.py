"""Store intermediate results in the cluster's shared checkpoint folder.

A result reused by several downstream steps is written once, which truncates its lineage and lets it survive
executor loss. Input-sized tables are materialized as Parquet, which is compact and supports column pruning.
Aggregates are checkpointed, which has less setup overhead. Jobs delete their intermediate results after committing.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from millwright.sources.files import write_parquet
from millwright.sources.storage import remove_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Store = Callable[[DataFrame], DataFrame]

# Folders registered for cleanup by the innermost scratch block, or None outside of one.
_SCRATCH_FOLDERS: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar(
    "scratch_folders", default=None
)

# Per-session state for ``transient_shuffles``: the number of open blocks and the original config value.
_TRANSIENT: dict[SparkSession, tuple[int, str]] = {}
_TRANSIENT_LOCK = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local sessions fall back to a temporary folder."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        folder = _get_local_temp_folder()
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def _get_local_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="millwright-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder, grouped by application ID so that old data is easy to expire."""
    return f"{get_shared_folder(spark)}/millwright-{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch() -> Iterator[None]:
    """Delete the block's scratch folders, materialized tables and checkpoints on exit.

    A DataFrame used after the block must therefore depend only on permanent tables.
    """
    scratch_folders = []
    token = _SCRATCH_FOLDERS.set(scratch_folders)
    try:
        yield
    finally:
        _SCRATCH_FOLDERS.reset(token)
        for spark, folder in scratch_folders:
            remove_folder(spark, folder)


@contextmanager
def transient_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as soon as each action finishes, instead of waiting for garbage collection.

    The config is session-wide, so it is restored only when the last concurrent block exits.
    """
    with _TRANSIENT_LOCK:
        open_blocks, original_value = _TRANSIENT.get(spark) or (
            0,
            spark.conf.get(SHUFFLE_CLEANUP),
        )
        spark.conf.set(SHUFFLE_CLEANUP, "true")
        _TRANSIENT[spark] = open_blocks + 1, original_value
    try:
        yield
    finally:
        with _TRANSIENT_LOCK:
            if remaining_blocks := _TRANSIENT.pop(spark)[0] - 1:
                _TRANSIENT[spark] = remaining_blocks, original_value
            else:
                spark.conf.set(SHUFFLE_CLEANUP, original_value)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a :func:`new_folder_path` registered for cleanup by the enclosing :func:`scratch` block, if any."""
    folder = new_folder_path(spark, purpose)
    if (scratch_folders := _SCRATCH_FOLDERS.get()) is not None:
        scratch_folders.append((spark, folder))
    return folder


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a scratch path as Parquet and return a DataFrame that reads it back."""
    return write_parquet(frame, new_scratch_path(frame.sparkSession, "step"))


def checkpoint(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once and return a reliable checkpoint that preserves its exact partitions."""
    get_shared_folder(frame.sparkSession)
    checkpointed_df = frame.checkpoint()
    if (scratch_folders := _SCRATCH_FOLDERS.get()) is not None:
        scratch_folders.append(
            (frame.sparkSession, _get_checkpoint_folder(checkpointed_df))
        )
    return checkpointed_df


@contextmanager
def temporary_checkpoint(frame: DataFrame) -> Iterator[DataFrame]:
    """Yield a :func:`checkpoint` that leaves no shuffle files, and delete it on exit. Other stored results are kept."""
    with transient_shuffles(frame.sparkSession):
        # A DataFrame captures the shuffle cleanup config at creation, so create a new one with select("*").
        checkpointed_df = checkpoint(frame.select("*"))
    try:
        yield checkpointed_df
    finally:
        remove_folder(frame.sparkSession, _get_checkpoint_folder(checkpointed_df))


def _get_checkpoint_folder(checkpointed_df: DataFrame) -> str:
    return (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )


def store_and_observe(
    store: Store, frame: DataFrame, **figures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Store the DataFrame and compute the given aggregate metrics in the same pass."""
    observation = Observation()
    stored_df = store(
        frame.observe(
            observation, *(metric.alias(name) for name, metric in figures.items())
        )
    )
    return stored_df, observation.get


def store_and_count(store: Store, frame: DataFrame) -> tuple[DataFrame, int]:
    """Store the DataFrame and count its rows in the same pass."""
    stored_df, metrics = store_and_observe(store, frame, rows=F.count(F.lit(1)))
    return stored_df, metrics["rows"]
