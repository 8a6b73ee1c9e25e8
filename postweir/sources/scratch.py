"""Scratch tables stored in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, count

from postweir.session import is_local, temporary_settings
from postweir.sources.files import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
BROADCAST_ROWS = 500_000
_INPUT_BYTES_PER_FILE = 16 << 20
# By default, Spark keeps shuffle files until their plan is garbage collected.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# This process's scratch folders, keyed by the shared folder that contains them.
_app_scratch_folders: dict[str, TemporaryFolder] = {}
_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)
_max_files: ContextVar[int | None] = ContextVar("most_files", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not is_local(context.master):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="postweir-"))
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path, cleaned up with its scope or, if unscoped, the application."""
    shared_dir = shared_folder(spark)
    if shared_dir not in _app_scratch_folders:
        _app_scratch_folders[shared_dir] = TemporaryFolder(spark, shared_dir)
    return f"{(_scope.get() or _app_scratch_folders[shared_dir]).path}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that this thread created inside the block.

    Long-running applications should wrap each batch or job, including its final write, in a scope.
    """
    folder = TemporaryFolder(spark, shared_folder(spark))
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


class IterationCheckpoints:
    """Manages scratch tables for a loop that only reads from its last ``keep`` iterations.

    Older tables are deleted as the loop runs, so disk usage does not grow with the iteration
    count. The final ones have the same lifetime as any other scratch table.
    """

    def __init__(self, spark: SparkSession, keep: int = 1) -> None:
        self._spark, self._keep = spark, keep
        self._root = scratch_path(spark, "steps")
        self._folders: deque[TemporaryFolder] = deque()

    @contextmanager
    def step(self) -> Iterator[None]:
        """Make the block's tables the latest checkpoint. If the block fails, nothing is evicted."""
        folder = TemporaryFolder(self._spark, self._root)
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)
        self._folders.append(folder)
        if len(self._folders) > self._keep:
            self._folders.popleft().remove()


@contextmanager
def files_sized_for(spark: SparkSession, input_bytes: int) -> Iterator[None]:
    """Cap the number of files per scratch table written in the block, based on the input size.

    Write tasks have much higher startup overhead than shuffle tasks, which adds up in jobs with
    many small steps. The cap is always high enough to use all cores.
    """
    cores = spark.sparkContext.defaultParallelism
    token = _max_files.set(max(2 * cores, input_bytes // _INPUT_BYTES_PER_FILE))
    try:
        yield
    finally:
        _max_files.reset(token)


def output_folder(spark: SparkSession, out: str | None) -> str:
    """Return the job's output folder, falling back to a scratch path for trial runs."""
    return out or scratch_path(spark, "out")


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back.

    This truncates the lineage, ensures that all downstream readers see the same rows, and gives
    the planner the table's actual size for choosing join strategies.
    """
    return _write_and_read_back(df, scratch_path(df.sparkSession, "table"))


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    max_files = _max_files.get()
    (df.coalesce(max_files) if max_files else df).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and return it with an aggregate metric computed in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of a multi-step computation and clean up its intermediate files.

    Shuffle files are deleted after each step, and scratch tables once the result is written.
    """
    path = scratch_path(spark, "table")
    with scratch_scope(spark), temporary_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        return _write_and_read_back(compute(), path)


def broadcast_if_small(keys: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Materialize a narrow table and add a broadcast hint if it has at most ``max_rows`` rows.

    Larger tables are returned without the hint, falling back to a shuffle join.
    """
    materialized_df, row_count = materialize_with_metric(keys, count("*"))
    return broadcast(materialized_df) if row_count <= max_rows else materialized_df
