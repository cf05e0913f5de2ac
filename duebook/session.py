"""Spark session setup and tuning, and concurrent execution of independent jobs."""

import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

# Static settings that must be applied before the session starts.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A nightly run generates several hundred classes, and a stream reuses the same ones in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression more than doubles the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These settings affect performance only, never results.
TUNING_SETTINGS = {
    # Use a shuffled hash join when runtime partition sizes allow it, to avoid sorting the larger side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Cap the parallelism of each micro-batch's file listing job, which would otherwise run one task per file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # The JVM never JIT-compiles generated methods above this size, so have Spark split them instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_settings_lock = threading.Lock()


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str] = TUNING_SETTINGS
) -> SparkSession:
    """Apply settings to a session without overriding values set by the cluster or the caller."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def open_stream_with_settings(
    spark: SparkSession,
    settings: Mapping[str, str],
    read_stream: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Open a stream whose source uses ``settings`` for its lifetime, without modifying the caller's session.

    A file source reads its originating session's config on every micro-batch, so it is opened from a cloned session.
    """
    clone = apply_default_settings(
        SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession()), settings
    )
    view_name = f"duebook_{uuid.uuid4().hex}"
    read_stream(clone).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings without overriding values set by the cluster or the caller.

    Contexts may overlap across threads. Each setting is reference-counted and unset when its last context exits.
    """
    with _settings_lock:
        managed_keys = [
            key
            for key in settings
            if _setting_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            _setting_ref_counts[spark, key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _settings_lock:
            for key in managed_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("duebook").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    return apply_default_settings(
        (builder.master(master) if master else builder).getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent jobs concurrently so that one job's straggler tasks do not leave the cluster idle.

    After a failure, stop submitting jobs, wait for those in flight, and then raise the first failure.
    """
    futures = []
    with ThreadPoolExecutor() as pool:
        for job in jobs:
            if any(future.done() and future.exception() for future in futures):
                break
            futures.append(pool.submit(inheritable_thread_target(spark)(job)))
    return [future.result() for future in futures]
