"""Helpers for creating the Spark session and sharing it between concurrent steps."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_Result = TypeVar("_Result")

# None of these settings affect query results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Without this, Spark averages block sizes above 2,000 shuffle partitions, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Recording the Python call site of every column makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The queue job alone generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Maps (session, config key) to the original value, followed by each active override.
_active_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}
_OVERRIDES_LOCK = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("reviewdesk")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def held_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config value. The setting must not affect query results.

    Overrides from multiple threads may overlap in any order. The most recent active override
    takes precedence, and the last one to exit restores the original value.
    """
    with _OVERRIDES_LOCK:
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        _active_overrides.setdefault((spark, key), [previous_value]).append(value)
    try:
        yield
    finally:
        with _OVERRIDES_LOCK:
            values = _active_overrides[spark, key]
            del values[-1 - values[::-1].index(value)]
            if len(values) == 1:
                del _active_overrides[spark, key]
            if values[-1] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, values[-1])


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], _Result]
) -> list[_Result]:
    """Run independent steps concurrently to make use of idle executor slots.

    Each step inherits the caller's job group and scratch scope.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
