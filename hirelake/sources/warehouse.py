"""Warehouse tables stored as append-only Parquet directories, with merge-on-read updates.

Parquet has no transactions, but jobs must tolerate interruption at any point. Each write therefore
goes to a new numbered directory in its table and is committed once Spark adds ``_SUCCESS``::

    <root>/staging/raw_postings/000001-link      path to existing data used as the initial snapshot
    <root>/staging/raw_postings/000002-append    appended rows
    <root>/staging/raw_postings/000003-merge     inserted, updated and deleted rows
    <root>/staging/raw_postings/000004-merges    bundle of all deltas since the last snapshot
    <root>/staging/raw_postings/000005-replace   new full snapshot

Write cost scales with the change rather than the table, and a DataFrame stays pinned to the version
it was read at. This module never deletes files. Each table supports one writer at a time.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirelake.sources import folders
from hirelake.sources.schemas import STORED_TABLES, StoredTable
from hirelake.sources.scratch import new_scratch_folder
from hirelake.sources.tables import table_path

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
_SNAPSHOT_OPERATIONS = ("create", "link", "replace")
_BUNDLES = ("appends", "merges")
_FOLDERS_PER_BUNDLE = 8


class MissingTableError(LookupError):
    """Raised when a table has no committed write."""


class _Write(NamedTuple):
    number: int
    kind: str
    label: str
    path: str

    @classmethod
    def at(cls, path: str) -> "_Write":
        number, kind, *label = path.rsplit("/", 1)[1].split("-", 2)
        return cls(int(number), kind, "".join(label), path)

    @property
    def displaces(self) -> bool:
        return self.kind in ("merge", "merges")


class Table:
    """A versioned table. Writes can be labelled so a restarted job can identify its commits."""

    def __init__(self, spark: SparkSession, path: str, definition: StoredTable):
        self.spark = spark
        self.path = path
        self._declared = definition

    def exists(self) -> bool:
        return self.version() > 0

    def version(self) -> int:
        """Return the number of the latest committed write, or 0 if there is none."""
        return max((write.number for write in self._finished()), default=0)

    def labels(self) -> list[str]:
        """Return the labels of committed writes, oldest first, excluding bundles."""
        return [write.label for write in self._finished() if write.kind not in _BUNDLES]

    def with_columns(self, extra_schema: str) -> "Table":
        """Return a handle to this table with an extended schema; other readers are unaffected."""
        extended = self._declared._replace(
            schema=f"{self._declared.schema}, {extra_schema}"
        )
        return Table(self.spark, self.path, extended)

    def read(self) -> DataFrame:
        snapshot, *deltas = self._live()
        rows = self._scan_base(snapshot)
        merges = [write for write in deltas if write.displaces]
        if not merges:
            return (
                rows.union(self._scan([write.path for write in deltas]))
                if deltas
                else rows
            )

        # Rows appended after the last merge can't be superseded, so they skip the anti join.
        split_index = deltas.index(merges[-1]) + 1
        base_rows = rows.select(
            "*", F.lit(snapshot.number).alias("_write"), F.lit(INSERT).alias("_change")
        )
        merged = self._not_displaced(
            base_rows.union(self._scan_changes(deltas[:split_index])), merges
        )
        current = merged.union(self._scan_changes(deltas[split_index:])).filter(
            F.col("_change") != DELETE
        )
        return current.drop("_write", "_change")

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return self._scan([])

    def create_if_missing(self, source: str | None = None) -> None:
        """Create the table if missing, empty or linked read-only to Parquet data at ``source``."""
        if self.exists():
            return
        write = self._next("link" if source else "create", "")
        if source:
            folders.write_text(self.spark, f"{write.path}/_SOURCE", source)
        folders.write_text(self.spark, f"{write.path}/_SUCCESS", "")

    def replace(self, rows: DataFrame, label: str = "") -> None:
        self._write(rows, self._next("replace", label))

    def append(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Append the rows atomically and return them as stored."""
        return self._write_changes(rows, F.lit(INSERT), "append", label)

    def merge(self, rows: DataFrame, change_type: Column) -> DataFrame:
        """Apply each row according to its ``change_type`` and return the rows as stored.

        `UPDATE` and `DELETE` supersede all existing rows with the same key; `INSERT` only appends.
        """
        return self._write_changes(rows, change_type, "merge")

    def upsert(self, rows: DataFrame) -> DataFrame:
        return self.merge(rows, F.lit(UPDATE))

    def delete(self, rows: DataFrame) -> None:
        """Delete stored rows whose keys appear in ``rows`` by writing key-only tombstones."""
        keys = rows.select(*self._declared.key)
        self.merge(
            self.empty().unionByName(keys, allowMissingColumns=True), F.lit(DELETE)
        )

    def compact(self) -> None:
        """Rewrite the table as one snapshot if it has deltas, so readers needn't merge them."""
        if len(self._live()) > 1:
            self.replace(self.read())

    def bundle_changes(self) -> None:
        """Compact the delta directories into one bundle once there are at least eight.

        The cost scales with the changes since the last snapshot; the snapshot itself is not read.
        """
        _, *deltas = self._live()
        if len(deltas) < _FOLDERS_PER_BUNDLE:
            return
        changes = self._scan_changes(deltas)
        kind = "appends"
        if merges := [write for write in deltas if write.displaces]:
            changes = self._not_displaced(changes, merges)
            kind = "merges"
        self._write(changes, self._next(kind, ""), "_write", "_change")

    def obsolete_folders(self) -> list[str]:
        """List superseded and aborted writes for a retention job to delete once readers finish."""
        active = self._live()
        return [
            w.path
            for w in self._begun()
            if w.number < active[-1].number and w not in active
        ]

    def _not_displaced(self, rows: DataFrame, merges: Sequence[_Write]) -> DataFrame:
        superseding = self._scan_changes(merges).filter(F.col("_change") != INSERT)
        key_conditions = [
            rows[name] == superseding[name] for name in self._declared.key
        ]
        return rows.join(
            superseding,
            [*key_conditions, rows["_write"] < superseding["_write"]],
            "anti",
        )

    def _write_changes(
        self, rows: DataFrame, change_type: Column, kind: str, label: str = ""
    ) -> DataFrame:
        self.create_if_missing()
        write = self._next(kind, label)
        changes = rows.withColumn("_change", change_type)
        self._write(changes, write, f"{write.number} AS _write", "_change")
        return self._scan([write.path])

    def _write(self, rows: DataFrame, write: _Write, *extra_exprs: str) -> None:
        schema = StructType.fromDDL(self._declared.schema)
        cast_exprs = [
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema
        ]
        (
            rows.selectExpr(*cast_exprs, *extra_exprs)
            # Some clusters disable the _SUCCESS marker, but it is required to commit the write.
            .write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            ).parquet(write.path, partitionBy=list(self._declared.partition_by))
        )

    def _scan(self, paths: Sequence[str], extra_schema: str = "") -> DataFrame:
        reader = self.spark.read.schema(self._declared.schema + extra_schema)
        rows = reader.parquet(*map(folders.escape_glob, paths))
        # limit(0) marks the relation as empty, so the optimizer can eliminate joins against it.
        return rows if paths else rows.limit(0)

    def _scan_base(self, snapshot: _Write) -> DataFrame:
        if snapshot.kind == "link":
            return self._scan(
                [folders.read_text(self.spark, f"{snapshot.path}/_SOURCE")]
            )
        return (
            self.empty() if snapshot.kind == "create" else self._scan([snapshot.path])
        )

    def _scan_changes(self, writes: Sequence[_Write]) -> DataFrame:
        return self._scan(
            [write.path for write in writes], ", _write int, _change string"
        )

    def _begun(self) -> list[_Write]:
        return sorted(map(_Write.at, folders.glob(self.spark, self.path, "[0-9]*-*")))

    def _finished(self) -> list[_Write]:
        markers = folders.glob(self.spark, self.path, "[0-9]*-*/_SUCCESS")
        return sorted(_Write.at(marker.removesuffix("/_SUCCESS")) for marker in markers)

    def _live(self) -> list[_Write]:
        """Return the latest snapshot and later deltas, excluding those superseded by a bundle."""
        writes = self._finished()
        snapshot_indices = [
            i for i, write in enumerate(writes) if write.kind in _SNAPSHOT_OPERATIONS
        ]
        if not snapshot_indices:
            raise MissingTableError(f"no table has been written at {self.path}")
        snapshot, *deltas = writes[snapshot_indices[-1] :]
        bundle_indices = [i for i, write in enumerate(deltas) if write.kind in _BUNDLES]
        if not bundle_indices:
            return [snapshot, *deltas]
        # Legacy bundles are labelled with their first write number and may omit earlier deltas.
        bundle = deltas[bundle_indices[-1]]
        if bundle.label and int(bundle.label) > deltas[0].number:
            raise RuntimeError(f"compact {self.path} with the version that wrote it")
        return [snapshot, *deltas[bundle_indices[-1] :]]

    def _next(self, kind: str, label: str) -> _Write:
        number = max((write.number for write in self._begun()), default=0) + 1
        return _Write.at(f"{self.path}/{number:06}-{kind}-{label}".rstrip("-"))


class Warehouse:
    """Provides access to the tables in `STORED_TABLES`, each at ``<root>/<layer>/<table>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.staging = self.table("staging.raw_postings")
        self.runs = self.table("staging.ingest_runs")
        self.checks = self.table("monitoring.quality_checks")
        self.alerts = self.table("monitoring.run_alerts")

    @classmethod
    def at(
        cls, spark: SparkSession, root: str | None, data_dir: str | None = None
    ) -> "Warehouse":
        """Open the warehouse at ``root``, defaulting to a temporary one in shared scratch storage.

        If ``data_dir`` is given, missing staging and log tables are initialized from it.
        """
        warehouse = cls(spark, root or new_scratch_folder(spark, "warehouse"))
        if data_dir:
            warehouse.create_missing(data_dir)
        return warehouse

    def table(self, name: str) -> Table:
        return Table(self.spark, self.folder(name), STORED_TABLES[name])

    def folder(self, name: str) -> str:
        return f"{self.root}/{name.replace('.', '/')}"

    def create_missing(self, data_dir: str | None = None) -> None:
        """Create missing staging and log tables, from ``data_dir`` if available, else empty."""
        for table in (self.staging, self.runs, self.checks, self.alerts):
            source = data_dir and table_path(data_dir, table.path.rsplit("/", 1)[1])
            table.create_if_missing(source and folders.resolve_uri(self.spark, source))
