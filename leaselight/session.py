"""Spark session setup and concurrent execution for the billing jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Results do not depend on these settings or on the session time zone.
TUNING_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Ledger rows are narrow and fan out into many events, so even small partitions are expensive.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256KB",
    # Jobs share most of their stages; the default 100-entry codegen cache forces recompilation.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "leaselight", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions are left to the cluster."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**TUNING_CONFIG, **(settings or {})})
        .getOrCreate()
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order.

    This improves cluster utilisation, as small jobs can use the slots a large job leaves idle.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
