"""A directory of Parquet tables with atomic multi-table commits.

Parquet has no transactions, so data is never modified in place. An update writes new folders and
then commits a small versioned manifest listing the folders of every table. Readers use the latest
manifest, so a failed or interrupted update is never visible and needs no cleanup before a restart.
A store supports only one writer at a time.

Write cost is proportional to the changed data. Appends add a folder, and patches add one that is
merged on read until ``compact`` applies them to the base table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from ledgermatch.operators.joins import exclude_keys
from ledgermatch.schemas import Ledger
from ledgermatch.sources import filesystem
from ledgermatch.sources.scratch import scratch_path

# Compact appended folders once this many are in the same size tier. Large folders are excluded.
FOLDERS_PER_COMPACTION = 10
LARGE_FOLDER_BYTES = 1024**3

# Placeholder for the store root in manifest paths, so that a store can be moved or copied.
_CURRENT_DIR = "."

# A table's patches are stored in a separate table, named with this suffix.
_PATCHES = ".patches"


@dataclass(frozen=True)
class Snapshot:
    """A committed version of a store, which remains readable after later commits."""

    spark: SparkSession
    version: int = 0
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)
    properties: dict[str, Any] = field(default_factory=dict)

    def read(
        self, name: str, fallback_schema: StructType | str | None = None
    ) -> DataFrame:
        """Read a table. If ``fallback_schema`` is given, a missing table is read as empty."""
        if name in self.tables:
            return _read_patched(self.spark, self.tables, name)
        if fallback_schema is None:
            raise LookupError(f"The store has no table {name}")
        return _empty_dataframe(self.spark, fallback_schema)

    def ledger(self) -> Ledger:
        """Return the stored invoices and payments, which are empty before the first load."""
        return Ledger.build(lambda dataset: self.read(dataset.table, dataset.schema))


class TableStore:
    """Versioned tables under one root folder, which is created by the first update."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = filesystem.qualify_path(spark, str(root))

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> TableStore:
        """Create an empty store in the shared scratch folder."""
        return cls(spark, scratch_path(spark, "store"))

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, or the latest one by default."""
        version = self._newest_version() if version is None else version
        if version == 0:
            return Snapshot(self.spark)
        manifest = json.loads(
            filesystem.read_text(self.spark, self.manifest_path(version))
        )
        tables = _rebase_tables(manifest["tables"], _CURRENT_DIR, self.root)
        return Snapshot(self.spark, version, tables, manifest["properties"])

    def superseded_folders(self, keep_versions: int = 1) -> list[str]:
        """List the store's own folders not referenced by the last ``keep_versions`` versions.

        This includes uncommitted data from interrupted updates, so call it only when none is running.
        """
        versions = range(self._newest_version(), 0, -1)[: max(keep_versions, 1)]
        referenced_folders = {
            folder.partition("/day=")[0]
            for version in versions
            for table in _rebase_tables(
                self.snapshot(version).tables, self.root, _CURRENT_DIR
            ).values()
            for folder in table["folders"]
        }
        return [
            f"{self.root}/{table}/{folder}"
            for table in sorted(filesystem.file_sizes(self.spark, self.root))
            for folder in filesystem.file_sizes_matching(
                self.spark, f"{self.root}/{table}", "data-*"
            )
            if f"{_CURRENT_DIR}/{table}/{folder}" not in referenced_folders
        ]

    def begin(self, independent: bool = False) -> Update:
        """Start an update. Its writes are not visible until ``commit``.

        An ``independent`` update reads no stored tables. It can therefore be staged while other
        updates commit, and is applied on top of the latest snapshot at commit time.
        """
        return Update(self, independent)

    def compact(self) -> Snapshot:
        """Merge all patches into their base tables, so that reads are plain scans again."""
        with self.begin() as update:
            for name in update.before.tables:
                if name + _PATCHES in update.before.tables:
                    update.replace(name, update.read(name))
            return update.commit()

    def manifest_path(self, version: int) -> str:
        """Return a version's manifest path. The version is committed once this file exists."""
        return f"{self.root}/manifests/{version:012d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search, relying on versions being contiguous."""
        version, stride = 0, 1
        while stride:
            if filesystem.exists(self.spark, self.manifest_path(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return version


class Update:
    """A set of writes that are committed atomically. Tables can be written concurrently.

    When used as a context manager, it deletes any uncommitted data on exit.
    """

    def __init__(self, store: TableStore, independent: bool) -> None:
        self.spark = store.spark
        self.before = Snapshot(store.spark) if independent else store.snapshot()
        self.properties = dict(self.before.properties)
        self._store = store
        self._independent = independent
        # None marks a dropped table.
        self._tables: dict[str, dict | None] = dict(self.before.tables)
        self._unpublished = filesystem.FolderManager(store.spark)

    def __enter__(self) -> Update:
        return self

    def __exit__(self, *_: object) -> None:
        self.abort()

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return its new contents, read back from storage."""
        table_entry = _manifest_entry(df.schema, [self._write(name, df)])
        self._tables.update({name: table_entry, name + _PATCHES: None})
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table and return only those rows, read back from storage.

        Compaction is size-tiered, so a small batch never triggers a rewrite of a large history.
        """
        sizes = dict.fromkeys(self._folders_of(name), LARGE_FOLDER_BYTES)
        sizes |= dict(zip(sizes, (self._tables.get(name) or {}).get("bytes", ())))
        if folders_to_compact := _select_folders_to_compact(sizes):
            compacted_df = _read(
                self.spark, _manifest_entry(df.schema, folders_to_compact)
            ).hint("rebalance")
            compacted_folder = self._write(name, compacted_df)
            # Record the sum of the input sizes so the folder moves up a tier regardless of compression.
            sizes[compacted_folder] = sum(map(sizes.pop, folders_to_compact))
        new_folder = self._write(name, df)
        sizes[new_folder] = filesystem.total_bytes(self.spark, new_folder)
        self._tables[name] = _manifest_entry(df.schema, list(sizes)) | {
            "bytes": list(sizes.values())
        }
        return _read(self.spark, _manifest_entry(df.schema, [new_folder]))

    def patch(
        self,
        name: str,
        key_columns: Sequence[str],
        deletes: DataFrame,
        upserts: DataFrame,
    ) -> None:
        """Delete the rows that match ``deletes`` on ``key_columns``, then apply ``upserts``.

        The key must be unique and is compared with null-safe equality. Other rows are not rewritten.
        """
        if not self._tables.get(name):
            self._tables[name] = _manifest_entry(upserts.schema, [])
        key_struct = struct(*key_columns).alias("key")
        sequence_number = 2 * self.before.version
        upsert_patches = upserts.select(
            key_struct, lit(sequence_number + 1).alias("step"), struct("*").alias("row")
        )
        self.append(
            name + _PATCHES,
            upsert_patches.union(
                deletes.select(key_struct, lit(sequence_number), lit(None))
            ),
        )

    def replace_dates(
        self, name: str, df: DataFrame, date_column: str, days: Iterable[date]
    ) -> None:
        """Overwrite the partitions whose ``date_column`` is in ``days``, keeping all others.

        Unlike a dynamic partition overwrite, this also clears partitions that have no new rows.
        """
        folder = self._new_folder(name)
        df.withColumn("day", df[date_column]).write.partitionBy("day").parquet(folder)
        partition_suffixes = tuple(f"/day={day}" for day in days)
        retained_partitions = [
            path
            for path in self._folders_of(name)
            if not path.endswith(partition_suffixes)
        ]
        written_paths = (
            f"{folder}/{entry}" for entry in filesystem.file_sizes(self.spark, folder)
        )
        new_partitions = sorted(
            path for path in written_paths if path.endswith(partition_suffixes)
        )
        self._tables[name] = _manifest_entry(
            df.schema, retained_partitions + new_partitions
        )

    def adopt(self, name: str, path: str, schema: StructType) -> None:
        """Register existing Parquet data as a table. The source files are never modified."""
        self.drop(name)
        self._tables[name] = _manifest_entry(
            schema, [filesystem.qualify_path(self.spark, path)]
        )

    def add_folder(self, name: str) -> str:
        """Return a new folder for non-Parquet files, which is committed along with the tables."""
        folder = self._new_folder(name)
        self._tables[name] = _manifest_entry(
            StructType(), [*self._folders_of(name), folder]
        )
        return folder

    def drop(self, *names: str) -> None:
        """Drop tables from the next version, if they exist."""
        self._tables.update(
            {name + suffix: None for name in names for suffix in ("", _PATCHES)}
        )

    def read(self, name: str) -> DataFrame:
        """Read a table, including this update's uncommitted changes."""
        return _read_patched(self.spark, self._tables, name)

    def commit(self) -> Snapshot:
        """Commit the update. Fails if its base snapshot is no longer the latest."""
        base = self._store.snapshot() if self._independent else self.before
        tables = {
            name: table for name, table in (base.tables | self._tables).items() if table
        }
        new_snapshot = Snapshot(
            self.spark, base.version + 1, tables, base.properties | self.properties
        )
        relative_tables = _rebase_tables(tables, self._store.root, _CURRENT_DIR)
        manifest = {"tables": relative_tables, "properties": new_snapshot.properties}
        temp_path = f"{self._store.root}/manifests/_draft-{uuid.uuid4().hex}"
        filesystem.write_text(self.spark, temp_path, json.dumps(manifest))
        # A rename can succeed and still raise, so no data may be deleted after this point.
        self._unpublished.keep_all()
        filesystem.rename(
            self.spark, temp_path, self._store.manifest_path(new_snapshot.version)
        )
        return new_snapshot

    def abort(self) -> None:
        """Delete the uncommitted folders written by this update."""
        self._unpublished.remove_all()
        self._tables = dict(self.before.tables)

    def _write(self, name: str, df: DataFrame) -> str:
        folder = self._new_folder(name)
        df.write.parquet(folder)
        return folder

    def _new_folder(self, name: str) -> str:
        return self._unpublished.new(f"{self._store.root}/{name}", "data")

    def _folders_of(self, name: str) -> list[str]:
        return table["folders"] if (table := self._tables.get(name)) else []


def _manifest_entry(schema: StructType, folders: list[str]) -> dict[str, Any]:
    """Build a table's manifest entry."""
    return {"schema": schema.jsonValue(), "folders": folders}


def _select_folders_to_compact(sizes: dict[str, int]) -> list[str]:
    """Return the folders in the smallest size tier (order of magnitude) with enough to compact."""
    folders_by_tier: dict[int, list[str]] = {}
    for folder in sorted(sizes, key=sizes.get):
        if sizes[folder] < LARGE_FOLDER_BYTES:
            folders_by_tier.setdefault(len(str(sizes[folder])), []).append(folder)
    return next(
        (
            folders
            for folders in folders_by_tier.values()
            if len(folders) >= FOLDERS_PER_COMPACTION
        ),
        [],
    )


def _rebase_tables(
    tables: dict[str, dict], old_root: str, new_root: str
) -> dict[str, dict]:
    def rebase(folder: str) -> str:
        is_under_root = folder.startswith(f"{old_root}/")
        return new_root + folder.removeprefix(old_root) if is_under_root else folder

    return {
        name: {**table, "folders": [rebase(folder) for folder in table["folders"]]}
        for name, table in tables.items()
    }


def _read_patched(
    spark: SparkSession, tables: dict[str, dict | None], name: str
) -> DataFrame:
    base_df = _read(spark, tables[name])
    if not tables.get(name + _PATCHES):
        return base_df
    patches = _read(spark, tables[name + _PATCHES])
    keyed_df = base_df.withColumn("key", struct(*patches.schema["key"].dataType.names))
    unchanged_df = exclude_keys(keyed_df, patches.select("key"), "key").drop("key")
    latest_patches = patches.groupBy("key").agg(max_by("row", "step").alias("row"))
    return unchanged_df.unionByName(
        latest_patches.filter("row IS NOT NULL").select("row.*")
    )


def _read(spark: SparkSession, table: dict[str, Any]) -> DataFrame:
    schema = StructType.fromJson(table["schema"])
    if not table["folders"]:
        return _empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(*map(filesystem.literal, table["folders"]))


def _empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = (
        lit(None).cast(column.dataType).alias(column.name) for column in schema
    )
    return spark.range(0).select(*null_columns).limit(0)
