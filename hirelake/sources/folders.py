"""File and directory helpers built on the Hadoop FileSystem API."""

import re

from pyspark.sql import SparkSession


def get_filesystem_and_path(spark: SparkSession, path):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def resolve_uri(spark: SparkSession, path: str) -> str | None:
    """Return the fully qualified URI of a file or directory, or None if it does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString() if fs.exists(hadoop_path) else None


def get_path_and_mtime(spark: SparkSession, uri: str) -> tuple[str, int]:
    """Return a file's decoded path and its modification time in epoch milliseconds."""
    fs, hadoop_path = get_filesystem_and_path(spark, spark._jvm.java.net.URI(uri))
    status = fs.getFileStatus(hadoop_path)
    return status.getPath().toString(), status.getModificationTime()


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match the glob pattern."""
    fs, hadoop_path = get_filesystem_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
