"""Helpers for creating a Spark session and running jobs. Library functions accept any session."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")
R = TypeVar("R")

# None of these settings affect job results.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Loading seven tables generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile larger methods, and casting a wide table would generate one.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Capturing the call site of each Column costs several JVM calls per operator.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# For jobs that end by writing a table, after which their shuffle files only waste disk space.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# The current database is session-wide state, so threads must hold this lock to change it.
_database_lock = threading.Lock()


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("loadwright")
    builder = builder.config(map={**DEFAULT_SETTINGS, **(settings or {})})
    session = (builder.master(master) if master else builder).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def ensure_min_parallelism(
    spark: SparkSession, min_partitions: int
) -> AbstractContextManager[None]:
    """Temporarily raise file scan and shuffle parallelism to at least `min_partitions`."""
    defaults = {
        "spark.sql.shuffle.partitions": spark.conf.get("spark.sql.shuffle.partitions"),
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism),
    }
    keys_below_min = [
        key
        for key, value in defaults.items()
        if int(spark.conf.get(key, value)) < min_partitions
    ]
    return settings(spark, dict.fromkeys(keys_below_min, str(min_partitions)))


def run_statement(
    spark: SparkSession, statement: str, database: str | None = None
) -> DataFrame:
    """Run a SQL statement, resolving unqualified names against `database` if given."""
    if database is None:
        return spark.sql(statement)
    with _database_lock:
        previous_database = spark.catalog.currentDatabase()
        spark.catalog.setCurrentDatabase(database)
        try:
            return spark.sql(statement)
        finally:
            spark.catalog.setCurrentDatabase(previous_database)


def run_concurrently(
    spark: SparkSession, job: Callable[[T], R], inputs: Iterable[T]
) -> list[R]:
    """Run one Spark job per input concurrently, so that small jobs do not leave cores idle.

    Jobs inherit the caller's job group. All jobs finish before this function returns or raises.
    """
    inputs = list(inputs)
    with ThreadPoolExecutor(max(len(inputs), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in inputs
        ]
    return [future.result() for future in futures]
