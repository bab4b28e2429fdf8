"""Spark session configuration for the jobs. The library's results do not depend on these settings."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The legacy INT96 timestamp encoding has no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a call site for every column expression slows each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming and retraining run the same plans repeatedly. These settings let them cache and share generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # The live scorer's micro-batches must not queue behind a retraining job.
    "spark.scheduler.mode": "FAIR",
}

MAX_CONCURRENT_JOBS = 8


def object_store_settings(endpoint: str) -> dict[str, str]:
    """Return the settings for ``s3a://`` locations on an S3-compatible store.

    Access keys are resolved by Hadoop's credential providers (environment, instance role or key store), so
    they never appear in code or in the session configuration.
    """
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": "true",
    }


def build_session(
    name: str = "tillguard", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the default settings overridden by ``settings``."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def scheduler_pool(spark: SparkSession, name: str) -> Iterator[None]:
    """Assign the jobs and streams started inside the block to the fair scheduler pool ``name``."""
    sc = spark.sparkContext
    property_key = "spark.scheduler.pool"
    previous = sc.getLocalProperty(property_key)
    sc.setLocalProperty(property_key, name)
    try:
        yield
    finally:
        sc.setLocalProperty(property_key, previous)


@contextmanager
def time_statistics(spark: SparkSession) -> Iterator[None]:
    """Write Parquet timestamps as ``TIMESTAMP_MICROS`` inside the block, so that filters can skip row groups."""
    config_key = "spark.sql.parquet.outputTimestampType"
    previous = spark.conf.get(config_key)
    spark.conf.set(config_key, DEFAULT_SETTINGS[config_key])
    try:
        yield
    finally:
        # If another thread had already overridden the setting, that thread is responsible for restoring it.
        if previous != DEFAULT_SETTINGS[config_key]:
            spark.conf.set(config_key, previous)


def run_concurrently[T, R](
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run ``func`` on each item concurrently, for chains of small jobs (e.g. model fits) that underuse the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
