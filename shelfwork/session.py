"""SparkSession creation and configuration."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings that the jobs are tuned for. All of these can be set on a running session.
JOB_SETTINGS = {
    # Split skewed join partitions, even if that adds a shuffle downstream.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows with the same key compress so well that Spark's default byte-based thresholds miss the skew.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Keep the last value of a duplicate JSON key instead of failing to parse the whole response.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Defaults for sessions that this package starts itself.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single load runs more distinct stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, use the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("shelfwork").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure_session(builder.getOrCreate())


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply `JOB_SETTINGS` without overriding explicitly set values. Called whenever a table is opened."""
    for name, value in JOB_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark
