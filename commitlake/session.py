"""Spark session configuration and concurrent job submission."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Required for correctness, so these are always applied.
REQUIRED_SETTINGS = {
    # All day, month and year boundaries use UTC.
    "spark.sql.session.timeZone": "UTC",
    # Accept JSON objects with duplicate keys and keep the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# These only affect performance, so values already set on the session take precedence.
PREFERRED_SETTINGS = {
    # The default, INT96, has no min/max statistics, which prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Tables have a folder per batch and period. Up to this many, listing on the driver is faster than a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # One repository or bot can account for a third of a table. Its skewed join partition must be
    # split even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Batches of 10,000 long texts or their token ids use too much memory as Python worker input and output.
    "spark.sql.execution.arrow.maxBytesPerBatch": "6m",
    # Streams have no watermark, so their state is unbounded. RocksDB keeps it off-heap, and changelog
    # checkpointing uploads only each micro-batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# These can only be set when a session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One sync compiles several hundred generated classes, which the next batch reuses.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to a running session. Called automatically when opening a folder of tables."""
    missing_settings = {
        name: value
        for name, value in PREFERRED_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in (missing_settings | REQUIRED_SETTINGS).items():
        spark.conf.set(name, value)
    return spark


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a configured session. Master and resources come from spark-submit or `settings`."""
    builder = SparkSession.builder.appName("commitlake").config(
        map=STARTUP_SETTINGS | (settings or {})
    )
    return configure(builder.getOrCreate())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count before adaptive coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in input order.

    Overlapping the jobs keeps executors busy while one job's last tasks finish.
    Waits for all actions to finish before returning or raising.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        inherit_job_group = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, inherit_job_group(action))
            for action in actions
        ]
    return [future.result() for future in futures]
