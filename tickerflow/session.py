"""Spark session creation and configuration.

Results never depend on these settings; the library works in any session that the caller supplies.
"""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.autoBroadcastJoinThreshold": "64MB",
    # Split join partitions skewed by a high-volume ticker, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The tables are highly compressed, so 1 MB of a file justifies its own task.
    "spark.sql.files.openCostInBytes": "1MB",
}

# These can only be set before Spark starts.
STARTUP_SETTINGS = {
    # Clean up a DataFrame's checkpoint once it is no longer referenced; long-running jobs need this.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression slows down query construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tickerflow",
    settings: Mapping[str, str] | None = None,
    hive: bool = False,
) -> SparkSession:
    """Get or create a session with the recommended settings, unless the cluster or ``settings`` overrides them.

    With ``hive``, table definitions are stored in the cluster's Hive metastore and persist across sessions.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.enableHiveSupport() if hive else builder).getOrCreate()
    for key, value in filter_unset_settings(
        spark, RECOMMENDED_SETTINGS | get_local_settings(spark)
    ).items():
        spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_local_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for one shuffle partition per core in local mode, as Spark never coalesces streaming state."""
    return (
        {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}
        if is_local(spark)
        else {}
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count. Passing it to ``repartition`` prevents AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def filter_unset_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``defaults`` that are not already set in the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` within the block. Streams started in the block retain them."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
