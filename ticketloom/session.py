"""Helpers for configuring the Spark session and running independent jobs concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import RLock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# These settings do not affect results; the library also works with an externally created session.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single load or batch overflows the default 100-entry codegen cache, preventing class reuse.
    "spark.sql.codegen.cache.maxEntries": "1000",
}
RECOMMENDED_SETTINGS = {
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Skip whole-stage codegen when a generated method is too large for the JVM to JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

_settings_lock = RLock()


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of `defaults` that are not explicitly set on the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def build_session(
    app_name: str = "ticketloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session and apply any recommended settings that are not already set."""
    builder = SparkSession.builder.appName(app_name).config(
        map=STARTUP_SETTINGS | dict(settings or {})
    )
    spark = builder.getOrCreate()
    for key, value in get_unset_defaults(spark, RECOMMENDED_SETTINGS).items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings and restore them on exit. A lock serializes concurrent callers."""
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
    spark: SparkSession, jobs: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent jobs concurrently so one job's small final stages don't leave cores idle."""
    with ThreadPoolExecutor(max_workers=max(1, len(jobs))) as pool:
        futures = {
            name: pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
        return {name: future.result() for name, future in futures.items()}
