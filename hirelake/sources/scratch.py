"""Materialize intermediate results in shared storage so they survive executor loss.

Each result gets a randomly named subdirectory. This process deletes only the subdirectories it
created, either through `discard` once they are no longer needed or on exit.
"""

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from hirelake.session import is_local
from hirelake.sources.folders import get_filesystem_and_path

_CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_owned_folders: dict[str, SparkSession] = {}
_folder_by_dataframe: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may do without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_CONF, None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
            )
        checkpoint_dir = "file://" + tempfile.mkdtemp(prefix="hirelake-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory, registered for cleanup on exit."""
    path = f"{get_checkpoint_dir(spark)}/hirelake-{purpose}-{uuid.uuid4().hex}"
    _owned_folders[path] = spark
    return path


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame so multiple consumers don't recompute it."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame) -> DataFrame:
    """Like `checkpointed`, but use Parquet for column pruning and accurate join statistics."""
    path = new_scratch_folder(rows.sparkSession, "rows")
    rows.write.parquet(path)
    materialized = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _folder_by_dataframe[materialized] = path
    return materialized


def discard(*dataframes: DataFrame) -> None:
    """Delete the files backing DataFrames from `written`. They must not be read afterwards."""
    for df in dataframes:
        _remove_owned_folder(_folder_by_dataframe.pop(df))


def _remove_owned_folder(path: str) -> None:
    fs, hadoop_path = get_filesystem_and_path(_owned_folders.pop(path), path)
    fs.delete(hadoop_path, True)


@atexit.register
def _cleanup_owned_folders() -> None:
    # Best effort: the Hadoop client is unavailable if the JVM has already shut down.
    with suppress(Py4JError, ConnectionError):
        for path in list(_owned_folders):
            _remove_owned_folder(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame while a job writes it to multiple sinks, then unpersist it.

    Lineage is preserved, so Spark can recompute partitions after executor loss.
    """
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
