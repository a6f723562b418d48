"""Spark session settings. They affect performance only, never results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RUNTIME_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows of a hot key compress well, so partition size in bytes understates the skew.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # The default, INT96, has no statistics, so filters on load timestamps cannot skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Tables have about one partition directory per month; list ten years without a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Write a task's monthly partitions concurrently instead of sorting its rows by month first.
    "spark.sql.maxConcurrentOutputFileWriters": "64",
    # Allow files of a few megabytes to be split across tasks by row group.
    "spark.sql.files.openCostInBytes": "1m",
}

STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions are left to the deployment."""
    builder = SparkSession.builder.appName("tallyhouse")
    spark = builder.config(map={**STARTUP_DEFAULTS, **(settings or {})}).getOrCreate()
    return apply_defaults(spark)


def apply_defaults(
    spark: SparkSession, defaults: Mapping[str, str] = RUNTIME_DEFAULTS
) -> SparkSession:
    """Apply runtime defaults to a running session without overriding explicitly set values."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
