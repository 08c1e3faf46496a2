"""Spark session setup for the CLI, tests and notebooks."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
_DEFAULTS = {
    _ALLOW_DUPLICATE_KEYS_CONF: "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle to the next stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike legacy INT96, microsecond timestamps have statistics for predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Cleaning and tagging are too CPU-intensive for the default minimum of 1 MB per task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A daily run compiles several hundred classes, but the default codegen cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of each column expression requires many JVM round trips.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the ``spark-submit`` setting."""
    builder = SparkSession.builder.appName("hirelake").config(
        map={**_DEFAULTS, **(conf or {})}
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    if is_local(spark) and not spark.conf.get(_SHUFFLE_PARTITIONS_CONF, None):
        spark.conf.set(_SHUFFLE_PARTITIONS_CONF, spark.sparkContext.defaultParallelism)
    return spark


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate JSON key; by default Spark rejects the whole document.

    Call this before parsing landed files in a session not created by `build_session`.
    """
    spark.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, True)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF))


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
