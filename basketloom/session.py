"""Helpers for creating a Spark session and running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Performance tuning only; no job depends on these settings for correctness.
DEFAULT_SPARK_CONF = {
    # Optimize skewed joins even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Refreshes, retries and micro-batches repeat the same plans, so cache and share the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# In local mode, listing files on the driver is faster than launching a task per folder, and opening files is cheap.
LOCAL_MODE_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.sql.files.openCostInBytes": "1m",
}


def start_session(
    app_name: str = "basketloom", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. The cluster sets master, memory and partition counts."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(conf or {})})
        .getOrCreate()
    )
    if is_local_mode(spark):
        cores = str(spark.sparkContext.defaultParallelism)
        for key, value in {
            **LOCAL_MODE_CONF,
            "spark.sql.shuffle.partitions": cores,
        }.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently, so one job's straggler tasks do not leave the cluster idle.

    Returns results in submission order. If a job fails, the others run to completion before the error is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
