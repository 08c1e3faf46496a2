"""Streaming sinks that store their checkpoints in the warehouse alongside the target tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hirelake.sources.warehouse import Warehouse

_ROCKSDB_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    write_batch: Callable[[DataFrame, int], object],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``write_batch``, which must be idempotent.

    ``trigger_interval`` is a processing-time interval such as '5 minutes'. Without one, the query
    processes all available input and then stops.
    """
    warehouse.table(table_name).create_if_missing()
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", warehouse.folder(f"checkpoints.{table_name}"))
        .foreachBatch(write_batch)
        .trigger(**trigger)
        .start()
    )


def upsert_stream(
    aggregated_df: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Upsert the rows of a streaming aggregate into the table whenever they change."""
    table = warehouse.table(table_name)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.upsert(batch_df)
        table.bundle_changes()

    with _use_rocksdb_state_store(aggregated_df.sparkSession):
        return start(
            aggregated_df, warehouse, table_name, upsert_batch, trigger_interval
        )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily default to the RocksDB state store, without overriding existing settings.

    Spark's default state store uses the JVM heap, which state that never expires would exhaust.
    """
    unset_keys = [key for key in _ROCKSDB_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
