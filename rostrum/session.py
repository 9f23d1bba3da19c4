"""Spark session defaults and library-specific configuration.

All jobs also work with a caller-provided session.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.rostrum.broadcastBytes"
TILE_ROWS = "spark.rostrum.tileRows"
TASK_TEXT_BYTES = "spark.rostrum.taskTextBytes"

_DEFAULTS = {
    BROADCAST_BYTES: 64 * 1024 * 1024,
    TILE_ROWS: 1024,
    TASK_TEXT_BYTES: 2 * 1024 * 1024,
}

_SPARK_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Text is far more expensive to process than to read, so even small inputs benefit from more partitions.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def build_session(
    app_name: str = "rostrum", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The master and resources come from ``settings`` or ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_SPARK_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_setting(spark: SparkSession, key: str) -> int:
    """Return a library setting from the session config, falling back to its default."""
    return int(spark.conf.get(key, str(_DEFAULTS[key])))


@contextmanager
def changed_settings(
    spark: SparkSession, values: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
