"""SparkSession defaults for running the jobs from the command line or a test."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import BoundedSemaphore, RLock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_FITS_SETTING = "spark.tickloom.concurrentFits"
# A model fit runs many short jobs in sequence, so several concurrent fits are needed to keep the executors busy.
CONCURRENT_FITS = 12
_semaphores_by_limit: dict[int, BoundedSemaphore] = {}
_settings_lock = RLock()

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Spark caches only 100 generated classes by default, which would force repeated jobs to recompile.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile methods above this bytecode size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Results do not depend on these defaults, so jobs can use any session."""
    builder = SparkSession.builder.appName("tickloom").config(
        map={**DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings_in_force(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override session config for an operation that has no equivalent option, and restore it on exit."""
    with _settings_lock:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    at_most: int | None = None,
) -> list[Result]:
    """Apply ``func`` to independent items in a thread pool, so that their Spark jobs share the cluster."""
    items = list(items)
    with ThreadPoolExecutor(at_most or max(1, len(items))) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def get_fit_semaphore(spark: SparkSession) -> BoundedSemaphore:
    """Return the semaphore that limits concurrent model fits, even across nested ``run_concurrently`` calls."""
    limit = int(spark.conf.get(CONCURRENT_FITS_SETTING, str(CONCURRENT_FITS)))
    if limit < 1:
        raise ValueError(f"{CONCURRENT_FITS_SETTING} must be at least 1.")
    return _semaphores_by_limit.setdefault(limit, BoundedSemaphore(limit))
