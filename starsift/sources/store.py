"""A Parquet table store with atomic multi-table commits.

Overwriting a Parquet folder deletes the old rows before the new ones exist, and an interrupted append leaves
partial output. Jobs therefore only write new folders, then commit a small versioned JSON manifest that
lists each table's folders. Readers use the latest manifest. The store assumes a single writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starsift.sources import files
from starsift.sources.tables import empty_table, write_table


def _is_external_path(folder: str) -> bool:
    return ":" in folder


class TableStore:
    """A snapshot of the tables under ``root``, as of when the store was opened or last modified by this instance.

    ``notes`` is a small metadata dictionary committed with the tables, used to track progress such as batch IDs.
    Write methods must be called inside ``with store.transaction():``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._version = 0
        self._in_transaction = False
        self._reload()

    def has(self, table: str) -> bool:
        """Return whether the table exists, even if it is empty."""
        return table in self._folders

    def paths(self, table: str) -> list[str]:
        """Return the paths of a table's Parquet folders, oldest first."""
        folders = self._folders.get(table, [])
        return [
            folder if _is_external_path(folder) else f"{self.root}/{folder}"
            for folder in folders
        ]

    def read(self, table: str, schema: str | StructType, skip: int = 0) -> DataFrame:
        """Read a table, excluding its oldest ``skip`` folders. A missing table reads as an empty DataFrame."""
        folders = self._folders.get(table, [])[skip:]
        dfs = [
            self.spark.read.schema(schema).parquet(folder)
            for folder in folders
            if _is_external_path(folder)
        ]
        # Skip partition discovery for managed data, whose subfolders only group rows.
        # External data needs it, as its subfolders may encode partition columns.
        if managed_paths := [
            f"{self.root}/{folder}"
            for folder in folders
            if not _is_external_path(folder)
        ]:
            dfs.append(
                self.spark.read.schema(schema)
                .option("recursiveFileLookup", True)
                .parquet(*managed_paths)
            )
        return (
            reduce(DataFrame.unionByName, dfs)
            if dfs
            else empty_table(self.spark, schema)
        )

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit the block's changes atomically on exit, or roll them back if it raises."""
        if self._in_transaction:
            raise RuntimeError("Transactions cannot be nested")
        self._reload()
        self._in_transaction = True
        try:
            yield
            manifest = json.dumps(
                {"tables": self._folders, "notes": self.notes}, indent=1
            )
            files.create_file_atomically(
                self.spark, self._version_path(self._version + 1), manifest.encode()
            )
        finally:
            self._in_transaction = False
            self._reload()

    def create(self, table: str) -> None:
        """Create an empty table if it does not exist."""
        self._set_folders(table, self._folders.get(table, []))

    def link(self, table: str, path: str) -> None:
        """Create a writable shallow clone of existing Parquet data, without copying or modifying the source."""
        self._set_folders(
            table,
            [
                files.qualify_path(
                    self.spark, files.find_first_existing(self.spark, path)
                )
            ],
        )

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table and return the written rows."""
        return self.replace(table, df, keep=len(self.paths(table)))

    def replace(
        self, table: str, df: DataFrame, keep: int = 0, partition_by: str | None = None
    ) -> DataFrame:
        """Replace all but the table's oldest ``keep`` folders with ``df`` and return the written rows."""
        folder = f"{table}/{uuid.uuid4().hex}"
        written_df = write_table(df, f"{self.root}/{folder}", partition_by)
        self._set_folders(table, [*self._folders.get(table, [])[:keep], folder])
        return written_df

    def unused_paths(self) -> list[str]:
        """List orphaned folders that were replaced or never committed. They can be deleted between runs."""
        return [
            f"{self.root}/{table}/{name}"
            for table, folders in self._folders.items()
            for name in files.list_child_names(self.spark, f"{self.root}/{table}")
            if f"{table}/{name}" not in folders
        ]

    def _set_folders(self, table: str, folders: list[str]) -> None:
        if not self._in_transaction:
            raise RuntimeError(
                f"The change to {table} would never be published: it is outside a transaction"
            )
        self._folders[table] = folders

    def _version_path(self, version: int) -> str:
        return f"{self.root}/_versions/{version:012d}.json"

    def _reload(self) -> None:
        # Versions are consecutive, so an exponential search finds the latest without a directory listing.
        step = 1
        while step:
            if files.exists(self.spark, self._version_path(self._version + step)):
                self._version += step
                step *= 2
            else:
                step //= 2
        manifest_json = (
            files.read_text(self.spark, self._version_path(self._version))
            if self._version
            else "{}"
        )
        manifest = json.loads(manifest_json)
        self._folders: dict[str, list[str]] = manifest.get("tables", {})
        self.notes: dict = manifest.get("notes", {})


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that supports upserts without a full rewrite each time.

    ``merge`` reduces rows of ``schema`` to one per key, and must give the same result however the rows
    are batched. Upserts append their rows, and reads merge any that have not been compacted yet.
    Each folder is sorted by ``sort_by``, so filters on the first sort column skip most files and pages.
    """

    name: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    sort_by: tuple[str, ...] = ()

    def unmerged(self, store: TableStore) -> DataFrame:
        """Read the stored rows without merging. To look up a few keys, filter these first and then merge."""
        return store.read(self.name, self.schema)

    def read(self, store: TableStore) -> DataFrame:
        """Return the current row for each key."""
        df = self.unmerged(store)
        return self.merge(df) if len(store.paths(self.name)) > 1 else df

    def upsert(self, store: TableStore, df: DataFrame) -> DataFrame:
        """Upsert ``df`` and return the written rows, one per key."""
        self._compact(store)
        return store.append(self.name, self._for_writing(df))

    def _for_writing(self, df: DataFrame) -> DataFrame:
        merged_df = self.merge(df)
        return merged_df.orderBy(*self.sort_by) if self.sort_by else merged_df

    def _compact(self, store: TableStore) -> None:
        """Compact a folder with all newer ones once their combined size reaches its own.

        Folder sizes double as a result, so the folder count and write amplification grow only
        logarithmically with table size.
        """
        paths = store.paths(self.name)
        sizes = [files.size_in_bytes(store.spark, path) for path in paths]
        for keep, size in enumerate(sizes[:-1]):
            if sum(sizes[keep + 1 :]) >= size:
                uncompacted_df = store.spark.read.schema(self.schema).parquet(
                    *paths[keep:]
                )
                store.replace(self.name, self._for_writing(uncompacted_df), keep)
                return
