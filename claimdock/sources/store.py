"""A versioned Parquet store with atomic multi-table commits.

A run writes its output to new folders and then creates the manifest `versions/<n>.json`, which lists
the folders of every table. Readers resolve tables only through manifests, so they never see a partial
write, and the claim tables, the ledger and the outbox stay consistent. Nothing is
overwritten or deleted, so earlier versions stay readable.

Small updates to a large table use merge-on-read: a run writes only the changed rows and records the
replaced rows in a small tombstone table, which readers anti-join against.

A store supports one writer at a time. A concurrent writer fails on commit if the file system's rename
is atomic, as on HDFS.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimdock.runtime import run_concurrently, union_all
from claimdock.session import MAX_BROADCAST_BYTES
from claimdock.sources.files import Folder
from claimdock.tables import Table

_PARTITION_COLUMN = "_part"
#: Replaces the root path in manifests so that a store can be copied or moved.
_RELATIVE_PATH_PREFIX = "./"

#: A row address is a file path hash and a row index. It also excludes the root, to keep the store relocatable.
_ADDRESS = "_address"
_ADDRESS_TYPE = "struct<file:bigint,place:bigint>"
_ROW_ADDRESS_SQL = "(xxhash64(substring_index(_metadata.file_path, '/tables/', -1)), _metadata.row_index)"
_BYTES_PER_ADDRESS = 64


@dataclass(frozen=True)
class Version:
    """A complete snapshot of a store."""

    spark: SparkSession
    number: int
    folders: Mapping[str, Sequence[str]]
    #: Small metadata values committed together with the tables, such as streaming progress.
    notes: Mapping[str, Any]

    def has(self, table: Table) -> bool:
        return table.name in self.folders

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema. The result is empty if it was never written."""
        if self.has(_tombstone_table(table)):
            return self.read_to_amend(table).drop(_ADDRESS)
        return read_folders(self.spark, table, self.folders.get(table.name, ()))

    def read_to_amend(self, table: Table) -> DataFrame:
        """Read the table with the row address column that `Draft.amend` uses to identify rows."""
        df = read_folders(
            self.spark, table, self.folders.get(table.name, ()), addressed=True
        )
        if not self.has(_tombstone_table(table)):
            return df
        # Safe to broadcast: `Draft.amend` counts the tombstones and keeps them within the threshold.
        return df.join(
            F.broadcast(self.read(_tombstone_table(table))), _ADDRESS, "left_anti"
        )


class Store:
    """The numbered versions of a set of tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)
        self._versions = self.root / "versions"

    def version_count(self) -> int:
        """Count versions by exponential search to avoid a full listing. Numbers are contiguous from 0."""

        def is_missing(number: int) -> bool:
            return not self._versions.has(_manifest_file_name(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def version(self, number: int) -> Version:
        manifest = json.loads(self._versions.read_text(_manifest_file_name(number)))
        folders = _rebase_paths(
            manifest["folders"], _RELATIVE_PATH_PREFIX, f"{self.root.path}/"
        )
        return Version(self.spark, number, folders, manifest["notes"])

    def latest(self) -> Version:
        """Return the latest committed version, or an empty version for a new store."""
        count = self.version_count()
        return self.version(count - 1) if count else Version(self.spark, -1, {}, {})

    def draft(self) -> Draft:
        """Start a draft of the next version."""
        return Draft(self)

    def save(self, table: Table, rows: DataFrame) -> DataFrame:
        """Commit a version that replaces the table's contents with `rows`, and return the written rows."""
        draft = self.draft()
        draft.replace(table, rows)
        return draft.commit().read(table)

    def compact(self, table: Table) -> None:
        """Compact a table that gains a folder per run, such as the ledger, into fewer files."""
        self.save(table, self.latest().read(table).hint("rebalance"))

    def adopt(self, paths: Mapping[Table, str]) -> Version:
        """Register existing Parquet tables in place. Their files must not change afterwards."""
        draft = self.draft()
        for table, path in paths.items():
            draft.link(table, [Folder(self.spark, path).path])
        return draft.commit()

    def publish(self, version: Version) -> Version:
        """Write the manifest for `version`. Raises `FileExistsError` if another run committed that number."""
        folders = _rebase_paths(
            version.folders,
            f"{self.root.path}/tables/",
            f"{_RELATIVE_PATH_PREFIX}tables/",
        )
        manifest = json.dumps({"folders": folders, "notes": version.notes}, indent=1)
        self._versions.create_text(_manifest_file_name(version.number), manifest)
        return version


class Draft:
    """The uncommitted next version. Unmodified tables are carried over from the base version."""

    def __init__(self, store: Store):
        self.spark = store.spark
        self.base = store.latest()
        self.notes = dict(self.base.notes)
        self.folders = dict(self.base.folders)
        self._store = store

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with `rows` and return the written rows."""
        return self._put(table, rows, append=False)

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append `rows` to the table and return the written rows."""
        return self._put(table, rows, append=True)

    def amend(self, table: Table, outdated_df: DataFrame, rows: DataFrame) -> None:
        """Tombstone `outdated_df`, which must come from the base version's `read_to_amend`, and append `rows`.

        Existing folders are kept. The table is rewritten without the deleted rows only when the
        tombstones accumulated over all runs exceed the broadcast threshold.
        """
        tombstone_table = _tombstone_table(table)
        writes = [
            partial(self.write, tombstone_table, outdated_df),
            partial(self.append, table, rows),
        ]
        tombstone_folder, appended_df = run_concurrently(self.spark, writes)
        tombstones_df = read_folders(
            self.spark, tombstone_table, [tombstone_folder.path]
        )
        if not (tombstone_count := tombstones_df.count()):
            return
        self.link(tombstone_table, [tombstone_folder.path], append=True)
        self.notes[tombstone_table.name] = (
            self.notes.get(tombstone_table.name, 0) + tombstone_count
        )
        if self.notes[
            tombstone_table.name
        ] * _BYTES_PER_ADDRESS > MAX_BROADCAST_BYTES.of(self.spark):
            retained_df = self.base.read_to_amend(table).join(
                tombstones_df, _ADDRESS, "left_anti"
            )
            self.replace(table, union_all([retained_df, appended_df]))

    def write(
        self, table: Table, rows: DataFrame, partition_expr: Column | None = None
    ) -> Folder:
        """Write `rows` to a new folder, partitioned by `partition_expr` if given.

        The folder is not part of any table until it is registered with `link`.
        """
        write_id = f"{self.base.number + 1}-{uuid.uuid4().hex}"
        folder = self._store.root / f"tables/{table.name}/{write_id}"
        rows = table.conform(rows)
        if partition_expr is None:
            rows.write.parquet(folder.path)
        else:
            rows.withColumn(_PARTITION_COLUMN, partition_expr).write.partitionBy(
                _PARTITION_COLUMN
            ).parquet(folder.path)
        return folder

    def link(self, table: Table, folders: Sequence[str], append: bool = False) -> None:
        """Register written folders with the table, replacing its contents unless `append` is set."""
        existing_folders = self.folders.get(table.name, ()) if append else ()
        self.folders[table.name] = [*existing_folders, *folders]
        if not append:
            self.folders.pop(_tombstone_table(table).name, None)
            self.notes.pop(_tombstone_table(table).name, None)

    def commit(self) -> Version:
        """Atomically publish all linked folders as a new version."""
        version = Version(
            self.spark, self.base.number + 1, dict(self.folders), dict(self.notes)
        )
        return self._store.publish(version)

    def _put(self, table: Table, rows: DataFrame, append: bool) -> DataFrame:
        folders = [self.write(table, rows).path]
        self.link(table, folders, append)
        return read_folders(self.spark, table, folders)


def get_partition_folders(output_folder: Folder, partition_value: str) -> list[str]:
    """Return the subfolder that `Draft.write` created for a partition, or an empty list if it had no rows."""
    name = f"{_PARTITION_COLUMN}={partition_value}"
    return [f"{output_folder.path}/{name}"] if output_folder.has(name) else []


def read_folders(
    spark: SparkSession, table: Table, folders: Sequence[str], addressed: bool = False
) -> DataFrame:
    """Read `folders` as one table. The first is scanned separately, as adopted tables may be partitioned."""

    def select_columns(rows: DataFrame, address_sql: str) -> DataFrame:
        if addressed:
            return rows.select(
                *table.names,
                F.expr(f"CAST({address_sql} AS {_ADDRESS_TYPE}) AS {_ADDRESS}"),
            )
        return rows if rows.columns == table.names else rows.select(*table.names)

    if not folders:
        return select_columns(table.empty(spark), "NULL")
    scans = (
        spark.read.schema(table.schema).parquet(*paths)
        for paths in (folders[:1], folders[1:])
        if paths
    )
    return union_all(select_columns(scan, _ROW_ADDRESS_SQL) for scan in scans)


def _tombstone_table(table: Table) -> Table:
    """Define the tombstone table, which tracks rows deleted from `table` but still present in its files."""
    return Table(f"{table.name}_outdated", ((_ADDRESS, _ADDRESS_TYPE),))


def _rebase_paths(
    folders: Mapping[str, Sequence[str]], old_prefix: str, new_prefix: str
) -> dict[str, list[str]]:
    return {
        table: [
            (
                new_prefix + path.removeprefix(old_prefix)
                if path.startswith(old_prefix)
                else path
            )
            for path in paths
        ]
        for table, paths in folders.items()
    }


def _manifest_file_name(number: int) -> str:
    return f"{number:010d}.json"
