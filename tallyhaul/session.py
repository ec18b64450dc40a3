"""Spark session setup and concurrent execution of independent steps."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_STARTUP_CONFIG = {
    # Loads, backfill steps and micro-batches repeat their query plans. With the default cache size
    # of 100 classes, their generated code would be evicted between runs and recompiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression slows down building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# AQE detects join skew by compressed partition size, and duplicate rows compress very well. Lower
# thresholds split skewed partitions sooner. Cluster and caller settings take precedence.
_SKEW_JOIN_CONFIG = {
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tallyhaul")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_CONFIG, **(settings or {})}).getOrCreate()
    for key, value in _SKEW_JOIN_CONFIG.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently to improve executor utilization.

    Returns their results in order. If any fail, the others finish before the first error is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
