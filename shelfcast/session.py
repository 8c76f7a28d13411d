"""Spark session setup with the configuration that the jobs expect."""

import warnings
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SKEW_SETTINGS = {
    # Joins on sale or product keys rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark tracks only the average block size, which would hide the skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
}
# Spark's defaults, where they differ from the skew settings above.
_SPARK_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.shuffle.accurateBlockSkewedFactor": "-1",
}
_SETTINGS = {
    **_SKEW_SETTINGS,
    # Stored totals are partitioned by month; listing on the driver is faster than running a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Recording the Python call site of every column expression slows down query planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resources come from ``settings`` or the cluster."""
    builder = SparkSession.builder.appName("shelfcast")
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Apply ``settings`` to the session within the block, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def warn_on_missing_skew_settings(spark: SparkSession) -> None:
    """Warn if an externally created session lacks the settings needed to handle skewed joins."""
    missing = [
        f"{name}={value}"
        for name, value in _SKEW_SETTINGS.items()
        if spark.conf.get(name, _SPARK_DEFAULTS.get(name, value)).lower() != value
    ]
    if missing:
        warnings.warn(
            f"To split hot sales and products on large data, set {', '.join(missing)}"
        )
