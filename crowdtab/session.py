"""Spark session setup and the configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_STATE_STORES = "org.apache.spark.sql.execution.streaming.state"

# Streams accept arbitrarily late data, so their state is unbounded. Store it in RocksDB rather than on the heap.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_STORES}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Data can be heavily skewed by project, subject or IP address; splitting those partitions is worth another shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Without this, shuffle files from a completed write stay on disk until JVM garbage collection runs.
SHUFFLE_CLEANUP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

# A task writes up to this many output partitions concurrently, and falls back to sorting only if it has more.
UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "64"}

# Settings that take effect only at session creation.
_STARTUP_SETTINGS = {
    # Capturing the Python call site of every column takes longer than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reuse generated code across streaming micro-batches and model iterations.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str = "crowdtab", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and the cluster configuration take precedence over ``DEFAULT_SETTINGS``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=_STARTUP_SETTINGS | dict(settings or {}))
        .getOrCreate()
    )
    for key, value in get_unset_defaults(spark, DEFAULT_SETTINGS).items():
        spark.conf.set(key, value)
    return spark


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``defaults`` that are not set in the session configuration."""
    current_settings = spark.conf.getAll
    return {
        key: value for key, value in defaults.items() if key not in current_settings
    }


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings``, restoring the previous session configuration on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in reversed(previous_settings.items()):
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a few independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle.

    Waits for all actions to finish before returning or raising.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
