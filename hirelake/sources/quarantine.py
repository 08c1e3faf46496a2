"""Write rejected records as JSON, partitioned by batch, for manual review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.session import shuffle_partitions
from hirelake.sources.folders import escape_glob, resolve_uri

_LANDED_FILES_PER_BUCKET = 256
_SAFE_NAME_PATTERN = r"\A[\w .-]{1,128}\z"


def write_quarantine(records: DataFrame, folder: str, batch_column: str) -> None:
    """Append records under ``folder/batch=<name>``, skipping those already quarantined.

    Batch names come from the data, so unsafe names are hashed in the partition path. The records
    themselves always keep the original name. No partition is created for an empty batch.
    """
    spark = records.sparkSession
    if uri := resolve_uri(spark, str(folder)):
        key_schema = records.select("pull_batch_id", "file_id", "position").schema
        existing_keys = spark.read.json(
            escape_glob(uri), key_schema, recursiveFileLookup=True
        )
        join_conditions = [
            records[name].eqNullSafe(existing_keys[name]) for name in key_schema.names
        ]
        records = records.join(existing_keys, join_conditions, "left_anti")
    batch_name = F.col(batch_column)
    partition_value = F.when(
        batch_name.rlike(_SAFE_NAME_PATTERN), batch_name
    ).otherwise(F.md5(batch_name))
    # Bucket by file ID to write one file per batch while spreading very large batches across tasks.
    bucket = F.floor(F.col("file_id") / _LANDED_FILES_PER_BUCKET)
    (
        records.withColumn("batch", partition_value)
        .repartition(shuffle_partitions(spark), "batch", bucket)
        .write.mode("append")
        .partitionBy("batch")
        .json(str(folder), ignoreNullFields=False)
    )
