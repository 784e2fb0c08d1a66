"""SparkSession setup for the CLI, and helpers for sharing a session between concurrent jobs."""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 16

# None of these settings affect results.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run or micro-batch uses more generated classes than the default of 100, which would force repeated compilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No session adds its own artifacts, so all sessions can share one class loader and its generated classes.
    "spark.sql.artifact.isolation.enabled": "false",
}
_PARQUET_CODEC_SETTING = "spark.sql.parquet.compression.codec"
_TUNING_SETTINGS = {
    # Makes the fact tables a third smaller than the default codec does, with the same run time.
    _PARQUET_CODEC_SETTING: "zstd",
    # AQE uses a shuffled hash join instead of a sort-merge join when no partition exceeds this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

_settings_lock = threading.Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session on the master set by ``spark-submit``, or in local mode if none is set."""
    spark = (
        SparkSession.builder.appName("delaylens")
        .config(map={**_STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    _apply_default_settings(spark, _TUNING_SETTINGS)
    return spark


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def parquet_codec(spark: SparkSession) -> str:
    """Return the session's Parquet compression codec if set, otherwise the ``build_session`` default."""
    return spark.conf.get(
        _PARQUET_CODEC_SETTING, _TUNING_SETTINGS[_PARQUET_CODEC_SETTING]
    )


@contextmanager
def defaults_in_effect(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    with _settings_lock:
        applied_keys = _apply_default_settings(spark, settings)
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)


def parallel_map(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to independent items concurrently, so that small Spark jobs do not leave the cluster idle.

    Results are returned in the order of ``items``. All calls finish before the first error is raised.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Result]) -> list[Result]:
    """Run zero-argument callables concurrently using ``parallel_map``."""
    return parallel_map(spark, lambda func: func(), funcs)


def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys
