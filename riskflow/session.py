"""Spark session setup and concurrent submission of independent jobs."""

from __future__ import annotations

import contextvars
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The JVM won't JIT-compile larger methods, which whole-stage codegen can emit for wide tables.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(app_name: str = "riskflow", **options: str) -> SparkSession:
    """Build a session with library defaults; master and resources come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULTS | options)
        .getOrCreate()
    )


def run_concurrently(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run tasks that submit Spark jobs in a thread pool and return their results in order.

    Tree training and small writes leave most of a cluster idle between jobs, so running them
    concurrently improves utilization. If a task fails, its error is raised after all tasks finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(task)
            )
            for task in tasks
        ]
    return [future.result() for future in futures]
