"""Parquet tables under one location with atomic multi-table commits.

Spark commits one directory at a time, but an order updates five tables and a warehouse build ten.
Jobs therefore write only to new directories, then commit a small versioned manifest listing each table's
directories. A job that fails before committing leaves the previous version intact. Files are never deleted.
"""

import json
import uuid
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.runtime import literal_dataframe
from tillhouse.sources.buckets import BUCKET, may_hold, with_buckets
from tillhouse.sources.filesystem import FileSystem
from tillhouse.sources.tables import Table

# Number of small writes to a table that triggers compaction.
COMPACT_AFTER = 16


class MissingTableError(LookupError):
    """Raised when a required table or model does not exist at the given location."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another job committed first. No changes were committed, so the job is safe to retry."""


def get_max_id(rows: DataFrame) -> int:
    """Return the maximum id, or 0 if there is none, as the offset for assigning new ids."""
    return rows.agg(F.max("id")).first()[0] or 0


@dataclass
class _TableEntry:
    """Manifest entry listing a table's data directories. `appends` holds (directory, append count) pairs."""

    base: str
    appends: list[tuple[str, int]] = field(default_factory=list)
    upserts: list[str] = field(default_factory=list)
    last_id: int | None = None

    @property
    def folders(self) -> list[str]:
        return [self.base, *(folder for folder, _ in self.appends)]


class Store:
    """A snapshot of the latest version at a location, plus this instance's uncommitted changes.

    Different tables may be written from different threads. `marks` holds small metadata values, such
    as job progress, that are committed atomically with the tables.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._files = FileSystem(spark, self.location)
        self.version = self._latest_version()
        manifest = (
            json.loads(self._files.read_text(self._manifest(self.version)))
            if self.version
            else {}
        )
        self._entries = {
            name: _TableEntry(**entry)
            for name, entry in manifest.get("entries", {}).items()
        }
        self.marks: dict[str, str] = manifest.get("marks", {})

    def __contains__(self, table: Table) -> bool:
        return table.name in self._entries

    def names(self) -> list[str]:
        """Return the sorted names of all stored tables and models."""
        return sorted(self._entries)

    def read(
        self, table: Table, missing_ok: bool = False, near: DataFrame | None = None
    ) -> DataFrame:
        """Return a table's current rows. With `missing_ok`, return an empty DataFrame for a missing table.

        `near` supplies values of the table's `looked_up_by` column, which are used for partition pruning.
        """
        table = table.as_stored()
        if missing_ok and table not in self:
            return literal_dataframe(self.spark, table.schema)
        entry = self._entry(table.name)
        df = self._rows(table, entry.folders, near)
        if table.partition_by:
            df = table.conform(df)
        if not entry.upserts:
            return df
        changes = self._scan(
            f"{table.schema}, _change int, _deleted boolean", entry.upserts
        )
        is_latest = F.col("_change") == F.max("_change").over(
            Window.partitionBy(*table.key)
        )
        latest_upserts = changes.withColumn("_newest", is_latest).filter(
            "_newest AND NOT _deleted"
        )
        return df.join(changes, list(table.key), "left_anti").unionByName(
            latest_upserts.select(df.columns)
        )

    def last_id(self, table: Table) -> int:
        """Return a table's maximum id, scanning with `get_max_id` only if no value is cached."""
        entry = self._entry(table.name)
        if entry.last_id is None:
            entry.last_id = get_max_id(self.read(table))
        return entry.last_id

    def link(self, table: Table, path: str) -> None:
        """Register existing Parquet data as a table. The source files are never copied or modified."""
        fs = FileSystem(self.spark, path)
        if not fs.exists(path):
            raise MissingTableError(f"There is no {table.name} at {path}.")
        self._entries[table.name] = _TableEntry(fs.absolute(path))

    def is_linked(self, table: Table) -> bool:
        """Return whether a table still references the external files registered by `link`."""
        return ":/" in self._entry(table.name).base

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows` and return a DataFrame backed by the written files."""
        self._entries[table.name] = _TableEntry(
            self._write(table, table.as_stored().conform(rows), in_bulk=True)
        )
        return self.read(table)

    def append(self, table: Table, rows: DataFrame, last_id: int | None = None) -> None:
        """Append rows to an unpartitioned table. `last_id` is the maximum id after the append, if known."""
        table = table.as_stored()
        if table.partition_by:
            raise ValueError(f"{table.name} is partitioned and can only be replaced.")
        if table not in self:
            self.replace(table, rows)
        else:
            appends = self._entry(table.name).appends
            appends.append((self._write(table, table.conform(rows)), 1))
            # Size-tiered compaction: merge only directories with equal append counts, for O(log n) rewrites per row.
            while (
                len(appends) >= COMPACT_AFTER
                and appends[-COMPACT_AFTER][1] == appends[-1][1]
            ):
                folders, append_counts = zip(*appends[-COMPACT_AFTER:])
                compacted_folder = self._write(
                    table, self._rows(table, folders), in_bulk=True
                )
                appends[-COMPACT_AFTER:] = [(compacted_folder, sum(append_counts))]
        self._entry(table.name).last_id = last_id

    def upsert(
        self, table: Table, rows: DataFrame, deleted: DataFrame | None = None
    ) -> None:
        """Upsert `rows` by the table's key and delete the keys in `deleted` that are not in `rows`.

        Uses merge-on-read: only the changes are written, and `read` applies them until the table is compacted.
        """
        if table not in self:
            self.replace(table, rows)
            return
        entry = self._entry(table.name)
        changes = table.as_stored().conform(rows).withColumn("_deleted", F.lit(False))
        if deleted is not None:
            tombstones = deleted.select(*table.key, F.lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        entry.upserts.append(
            self._write(table, changes.withColumn("_change", F.lit(len(entry.upserts))))
        )
        entry.last_id = None
        if len(entry.upserts) >= COMPACT_AFTER:
            self.replace(table, self.read(table))

    def withdraw(self, table: Table) -> None:
        """Drop a table from the next version without deleting its files."""
        self._entries.pop(table.name, None)

    def save_model(self, name: str, model: PipelineModel) -> None:
        """Save `model` under `name`, replacing any existing entry."""
        folder = f"{name}/{uuid.uuid4().hex}"
        model.save(self._resolve(folder))
        self._entries[name] = _TableEntry(folder)

    def load_model(self, name: str) -> PipelineModel:
        """Load the model saved under `name`."""
        return PipelineModel.load(self._resolve(self._entry(name).base))

    def commit(self) -> None:
        """Commit all changes atomically. Raises `ConcurrentWriteError` if another writer committed first."""
        entries = {name: asdict(entry) for name, entry in sorted(self._entries.items())}
        manifest = json.dumps({"entries": entries, "marks": self.marks}, indent=1)
        folder, name = self._manifest(self.version + 1).rsplit("/", 1)
        if not self._files.claim_folder(folder, name, manifest):
            raise ConcurrentWriteError(
                f"{self.location} has changed since version {self.version} was read."
            )
        self.version += 1

    def unused_folders(self) -> list[str]:
        """List data directories not referenced by this version. Delete them only while no job uses the location."""
        referenced = {
            folder
            for entry in self._entries.values()
            for folder in (*entry.folders, *entry.upserts)
        }
        data_paths = self._files.matching(f"{self.location}/*/{'[0-9a-f]' * 32}")
        return sorted(
            path
            for path in data_paths
            if "/".join(path.split("/")[-2:]) not in referenced
        )

    def _entry(self, name: str) -> _TableEntry:
        if name not in self._entries:
            raise MissingTableError(f"{self.location} does not hold {name}.")
        return self._entries[name]

    def _manifest(self, version: int) -> str:
        return f"{self.location}/_versions/{version:010d}/manifest.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        version, step = 0, 1
        while step:
            if self._files.exists(self._manifest(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def _resolve(self, folder: str) -> str:
        return folder if ":/" in folder else f"{self.location}/{folder}"

    def _scan(self, schema: str | None, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(*map(self._resolve, folders))

    def _rows(
        self, table: Table, folders: list[str], near: DataFrame | None = None
    ) -> DataFrame:
        if not table.looked_up_by:
            return self._scan(table.schema, folders)
        # Spark partition discovery supports only one root path at a time.
        df = reduce(
            DataFrame.union,
            [
                self._scan(f"{table.schema}, {BUCKET} int", [folder])
                for folder in folders
            ],
        )
        return (
            df if near is None else df.filter(may_hold(near, table.looked_up_by))
        ).drop(BUCKET)

    def _write(self, table: Table, rows: DataFrame, in_bulk: bool = False) -> str:
        """Write `rows` to a new directory and return it. Only bulk writes are bucketed, to avoid small files."""
        folder = f"{table.name}/{uuid.uuid4().hex}"
        partition_cols = table.partition_by
        if in_bulk and table.looked_up_by:
            rows = with_buckets(rows, table.looked_up_by)
            partition_cols = (*partition_cols, BUCKET)
        rows.write.partitionBy(*partition_cols).parquet(self._resolve(folder))
        return folder
