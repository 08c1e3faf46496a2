"""Read source tables from a data directory, each a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from hirelake.sources.folders import escape_glob
from hirelake.sources.schemas import SOURCE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read the table's Parquet files as a stream."""
    reader = file_stream(spark, SOURCE_SCHEMAS[name], files_per_batch)
    # The file source requires a literal path to be a directory, but a glob can also match a file.
    return reader.parquet(table_path(escape_glob(str(data_dir)), f"{{{name}}}"))


def file_stream(
    spark: SparkSession, schema: str, files_per_batch: int
) -> DataStreamReader:
    """Create a stream reader that limits files per micro-batch and accepts late-arriving files.

    By default, Spark skips files more than a week older than the newest file it has seen.
    """
    reader = spark.readStream.schema(schema)
    return reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a batch input ahead of CPU-heavy work if it has fewer partitions than cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism)
