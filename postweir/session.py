"""SparkSession setup and helpers. The settings affect performance only, not job results."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from threading import RLock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")
_settings_lock = RLock()

# Let loop iterations and batches that generate identical code reuse the codegen cache.
_CODEGEN_CACHE_SETTINGS = {
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}

SETTINGS = _CODEGEN_CACHE_SETTINGS | {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splitting a skewed join key is worth an extra shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site costs a dozen calls into the JVM for every expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Streaming queries retain state for every key seen, so store it on disk in RocksDB.
STREAM_SETTINGS = _CODEGEN_CACHE_SETTINGS | {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# The default shuffle partition count and memory page size are too large for small local-mode tasks.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.buffer.pageSize": "2m",
    "spark.ui.showConsoleProgress": "false",
}

_COALESCE_PARTITIONS_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    local_conf = LOCAL_SETTINGS if master and is_local(master) else {}
    builder = SparkSession.builder.appName("postweir")
    builder = builder.config(
        map={**SETTINGS, **STREAM_SETTINGS, **local_conf, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(master: str) -> bool:
    """Return whether ``master`` selects local mode, where all tasks run in the driver process."""
    return master.partition("[")[0] == "local"


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    with _settings_lock:
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


@dataclass(frozen=True)
class ObjectStore:
    """S3-compatible object store config. If keys are omitted, S3A uses its credential providers."""

    endpoint: str
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)

    def connect(self, spark: SparkSession) -> None:
        """Configure S3A to use this store. Call before accessing any ``s3a://`` path."""
        settings = {
            "fs.s3a.endpoint": self.endpoint,
            "fs.s3a.path.style.access": "true",
            "fs.s3a.access.key": self.access_key,
            "fs.s3a.secret.key": self.secret_key,
        }
        for name, value in settings.items():
            if value is not None:
                spark._jsc.hadoopConfiguration().set(name, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first failure, so a retry never races
    with a write from the previous attempt.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame, *, eager: bool = True) -> Iterator[DataFrame]:
    """Cache a DataFrame for multiple writes, preserving lineage so lost blocks can be recomputed.

    If ``eager`` is false, the first write populates the cache and should not run concurrently.
    """
    with temporary_settings(rows.sparkSession, _COALESCE_PARTITIONS_SETTINGS):
        rows.persist()
    try:
        if eager:
            # Materialize the cache up front so concurrent writes do not each compute the rows.
            rows.count()
        yield rows
    finally:
        rows.unpersist()
