"""SparkSession setup and helpers for running multiple Spark jobs from one process."""

import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 4

# Job defaults, applied only where the session has no explicit value. None of them affects results.
JOB_SETTINGS = {
    # Split skewed join partitions, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parsing a file costs far more than opening it. The default would pack the largest small files into one task.
    "spark.sql.files.openCostInBytes": "64k",
    # Marts have one partition per year, too few to justify a Spark job for partition discovery.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}

_STARTUP_SETTINGS = {
    # Capturing the Python call site of every column expression takes longer than planning a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh compiles a few hundred generated classes, and the next statement reuses many of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session configured for the jobs; `settings` extends or overrides the defaults."""
    builder = SparkSession.builder.appName("tidebook")
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    _apply_missing_settings(spark, JOB_SETTINGS)
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str] = JOB_SETTINGS
) -> Iterator[None]:
    """Temporarily apply the SQL settings that are not already set on the session."""
    applied_keys = _apply_missing_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _apply_missing_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark job per item in a thread pool, so that straggler tasks do not leave cores idle.

    Results are returned in input order. Each job inherits the caller's job group and scheduler pool.
    """
    with default_settings(spark), ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


@contextmanager
def time_limit(spark: SparkSession, seconds: float | None) -> Iterator[None]:
    """Cancel Spark jobs started by this thread within the context after `seconds`; None disables the timeout."""
    sc = spark.sparkContext
    tag = f"time-limit-{uuid.uuid4().hex}"
    finished = threading.Event()

    def cancel_on_timeout() -> None:
        wait_seconds = seconds
        # Keep cancelling: a query runs several jobs in sequence, and the timeout may expire between two of them.
        while not finished.wait(wait_seconds):
            sc.cancelJobsWithTag(tag)
            wait_seconds = 1

    sc.addJobTag(tag)
    threading.Thread(target=cancel_on_timeout, daemon=True).start()
    try:
        yield
    finally:
        finished.set()
        sc.removeJobTag(tag)


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small report DataFrame via Arrow, so that reading it requires no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
