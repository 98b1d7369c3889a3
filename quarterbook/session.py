"""Utilities for creating a Spark session and running independent Spark jobs concurrently."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Performance tuning only. Job results do not depend on these settings.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 shuffle partitions Spark averages block sizes, which would hide skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Raw text compresses to a few bytes per row, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # Each task writes only a few quarters, so keep one writer open per quarter to avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    "spark.sql.optimizer.plannedWrite.enabled": "false",
    # Reduce per-query overhead: the jobs run many small queries with large expressions.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Active `tuned` overrides: (session, config key) -> (original value, reference count).
_CONF_OVERRIDES: dict[tuple[SparkSession, str], tuple[str | None, int]] = {}
_CONF_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("quarterbook").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def tuned(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark settings that do not affect results.

    When contexts overlap, the last one to exit restores the original values.
    """
    with _CONF_LOCK:
        for key, value in settings.items():
            original_value, ref_count = _CONF_OVERRIDES.get((spark, key)) or (
                spark.conf.get(key, None),
                0,
            )
            spark.conf.set(key, value)
            _CONF_OVERRIDES[spark, key] = original_value, ref_count + 1
    try:
        yield
    finally:
        with _CONF_LOCK:
            for key in settings:
                original_value, ref_count = _CONF_OVERRIDES.pop((spark, key))
                if ref_count > 1:
                    _CONF_OVERRIDES[spark, key] = original_value, ref_count - 1
                elif original_value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so small jobs can use the cores a large job leaves idle.

    Waits for all actions, then returns their results in order or raises the first failure.
    """
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
