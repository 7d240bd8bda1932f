"""Parquet tables with atomic multi-table commits.

Spark's overwrite mode deletes before it writes, so an interrupted job loses data, and dynamic
partition overwrite leaves stale rows in partitions that should now be empty. Instead, every write
goes to a new folder, and a small versioned manifest then lists the current folders:

    <root>/_commits/0000000007.json
    <root>/<table>/write=<id>/<column>=<value>/part-....parquet

Once the manifest is published, superseded folders are removed from the table, so that between runs
any Parquet reader sees only the current rows under `<root>/<table>`. Superseded folders written by
an earlier run are archived under `<root>/_retired`. A store supports only one writer at a time.
"""

import json
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarebook.session import batched_listing, scratch_folder, run_concurrently
from tarebook.sources.files import Location

OTHER_PARTITION = "other"

PartitionFilter = Collection[str] | Callable[[str], bool]

_MERGED_AT_ONCE = 16
_RETIRED = "_retired"


@dataclass(frozen=True)
class Table:
    """A table's name and storage layout.

    Attributes:
        partition_by: The partition column. Its exact value is also stored in the data files,
            since a folder name cannot distinguish '' from null or '01' from 1.
        partition_value: SQL expression for the partition value, if not the column itself. It must
            return only letters, digits and dashes, or null for the `other` partition.
        sort_by: Sort columns within each file, which enable data skipping on read.
    """

    name: str
    partition_by: str | None = None
    partition_value: str | None = None
    sort_by: tuple[str, ...] = ()

    @property
    def named_by(self) -> list[str]:
        return [self.partition_by] if self.partition_by else []

    def stored_name(self, column: str) -> str:
        """Return a column's physical name in the data files."""
        return f"{column}_exact" if column == self.partition_by else column

    def partition(self) -> Column:
        """Return an expression for a row's partition value."""
        partition_expr = self.partition_value or self.partition_by or "NULL"
        return F.expr(f"coalesce(string({partition_expr}), '{OTHER_PARTITION}')")

    def partitions(self) -> Column:
        """Return an aggregate expression that collects the distinct partition values."""
        return F.collect_set(self.partition())

    def write(
        self, rows: DataFrame, path: str, retained_df: DataFrame | None = None
    ) -> None:
        """Write rows to a new folder using this table's layout.

        Rows in `retained_df` come directly from the table's files and need no shuffle.
        """
        # Rebalancing coalesces small partitions into few files and splits skewed ones across tasks.
        rows = self._as_stored(rows).hint("rebalance", *self.named_by)
        if retained_df is not None:
            rows = rows.unionByName(self._as_stored(retained_df))
        if self.sort_by:
            rows = rows.sortWithinPartitions(
                *self.named_by, *map(self.stored_name, self.sort_by)
            )
        rows.write.parquet(path, partitionBy=self.named_by)

    def _as_stored(self, rows: DataFrame) -> DataFrame:
        for column in self.named_by:
            rows = rows.withColumn("_partition", self.partition()).withColumnsRenamed(
                {column: self.stored_name(column), "_partition": column}
            )
        return rows


def _all_partitions(_: str) -> bool:
    return True


def _get_write_root(folder: str) -> str:
    return "/".join(folder.split("/")[:2])


class Store:
    """The tables under one root folder, as of the latest commit.

    Attributes:
        version: The number of commits so far.
        notes: Small JSON metadata committed with the data, such as the completed batches.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(Location(spark, root))
        self._log = Location(spark, f"{self.root}/_commits")
        commits = self._commit_files()
        manifest = json.loads((self._log / commits[-1]).read_text()) if commits else {}
        self.version: int = manifest.get("version", 0)
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self._swept: set[str] = set()

    def folders(
        self,
        table: Table,
        partitions: PartitionFilter = _all_partitions,
        since: int = 0,
    ) -> list[str]:
        """List the current folders of the selected partitions, relative to the root.

        If `since` is given, include only folders written after that commit version.
        """
        is_selected = (
            partitions if callable(partitions) else set(partitions).__contains__
        )
        return [
            folder["path"]
            for folder in self._tables.get(table.name, {}).get("folders", [])
            if is_selected(folder["partition"]) and folder["version"] > since
        ]

    def read(
        self,
        table: Table,
        partitions: PartitionFilter = _all_partitions,
        since: int = 0,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """The rows in those `folders`. A table never written has the columns of `like`."""
        if table.name not in self._tables:
            if like is None:
                raise FileNotFoundError(f"{self.root} holds no table {table.name}")
            return like.limit(0)
        columns = self._tables[table.name]["columns"]
        schema = ", ".join(
            f"`{table.stored_name(name)}` {dtype}" for name, dtype in columns.items()
        )
        paths = [
            f"{self.root}/{folder}" for folder in self.folders(table, partitions, since)
        ]
        with batched_listing(self.spark):
            rows = self.spark.read.schema(schema).parquet(*paths)
        return rows.withColumnsRenamed(
            {table.stored_name(name): name for name in table.named_by}
        )

    @contextmanager
    def commit(self) -> Iterator["Commit"]:
        """Stage writes, run them concurrently and commit them atomically if all succeed."""
        commit = Commit(self, dict(self.notes))
        yield commit
        write_roots = {
            table: self._at(table.name).new_folder(f"write={commit.version:010d}")
            for table in commit.writes
        }
        write_tasks = (
            partial(self._write, t, str(write_roots[t]), *commit.writes[t])
            for t in write_roots
        )
        try:
            write_results = zip(
                commit.writes, run_concurrently(self.spark, *write_tasks)
            )
        except BaseException:
            self._retire(
                self._relative(write_root) for write_root in write_roots.values()
            )
            raise
        previous_folders = {table: set(self.folders(table)) for table in write_roots}
        tables = self._tables | {table.name: entry for table, entry in write_results}
        manifest = {"version": commit.version, "notes": commit.notes, "tables": tables}
        (self._log / f"{commit.version:010d}.json").publish([json.dumps(manifest)])
        self.version, self.notes, self._tables = commit.version, commit.notes, tables
        for table, write_root in write_roots.items():
            self._retire(
                self._superseded(
                    table, previous_folders[table] | {self._relative(write_root)}
                )
            )

    def unused_paths(self) -> list[str]:
        """List old manifests and archived folders, for cleanup while no job is running."""
        old_manifests = [f"{self._log}/{name}" for name in self._commit_files()[:-1]]
        archive_root = self._at(_RETIRED)
        return old_manifests + [
            f"{archive_root}/{name}" for name in archive_root.names()
        ]

    def _at(self, path: str) -> Location:
        return Location(self.spark, f"{self.root}/{path}")

    def _relative(self, path: Location | str) -> str:
        return str(path).removeprefix(f"{self.root}/")

    def _superseded(self, table: Table, folders: set[str]) -> set[str]:
        """Return the superseded folders, or their write root if nothing under it is current."""
        if table.name not in self._swept:
            # A killed run may have left orphaned folders that no commit references.
            self._swept.add(table.name)
            write_roots = [
                f"{table.name}/{n}"
                for n in self._at(table.name).names()
                if "write=" in n
            ]
            partition_folders = [
                f"{w}/{n}" for w in write_roots for n in self._at(w).names() if "=" in n
            ]
            folders = folders | {*write_roots, *partition_folders}
        current_folders = set(self.folders(table))
        current_roots = set(map(_get_write_root, current_folders))
        return {
            f if _get_write_root(f) in current_roots else _get_write_root(f)
            for f in folders - current_folders - current_roots
        }

    def _retire(self, folders: Iterable[str]) -> None:
        for folder in folders:
            self._at(folder).retire(
                self._at(f"{_RETIRED}/{self.version:010d}/{folder}")
            )

    def _commit_files(self) -> list[str]:
        return [name for name in self._log.names() if name.endswith(".json")]

    def _write(
        self,
        table: Table,
        path: str,
        rows: DataFrame,
        replaced_folders: Collection[str],
        retained_df: DataFrame | None,
    ) -> dict:
        previous_entry = self._tables.get(table.name, {"folders": []})
        retained_folders = [
            folder
            for folder in previous_entry["folders"]
            if folder["path"] not in replaced_folders
        ]
        columns = dict(rows.dtypes)
        if retained_folders and columns != previous_entry["columns"]:
            raise ValueError(
                f"{table.name} has the columns {previous_entry['columns']}, not {columns}"
            )

        version = self.version + 1
        write_root = self._relative(path)
        table.write(rows, path, retained_df)
        paths = {OTHER_PARTITION: write_root}
        if table.partition_by:
            names = self._at(write_root).names()
            paths = {
                name.partition("=")[2]: f"{write_root}/{name}"
                for name in names
                if "=" in name
            }
        new_folders = [
            {"path": paths[key], "partition": key, "version": version} for key in paths
        ]
        return {"columns": columns, "folders": retained_folders + new_folders}


@dataclass
class Commit:
    """Staged writes, at most one per table, and metadata to be committed atomically."""

    store: Store
    notes: dict[str, Any]
    writes: dict[Table, tuple[DataFrame, set[str], DataFrame | None]] = field(
        default_factory=dict
    )

    @property
    def version(self) -> int:
        return self.store.version + 1

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        partitions: PartitionFilter = _all_partitions,
    ) -> None:
        """Drop the selected partitions, including those with no new rows, and write `rows`."""
        self._add(table, rows, self.store.folders(table, partitions))

    def revise(
        self,
        table: Table,
        rows: DataFrame,
        retained_df: DataFrame,
        partitions: PartitionFilter,
    ) -> None:
        """Overwrite partitions with `rows` plus their existing rows in `retained_df`.

        The two go to separate files, but every 16th commit compacts them to limit the file count.
        """
        combined_df = rows.unionByName(retained_df)
        if self.version % _MERGED_AT_ONCE == 0 or combined_df.dtypes != rows.dtypes:
            self.replace(table, combined_df, partitions)
        else:
            self._add(table, rows, self.store.folders(table, partitions), retained_df)

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows, periodically compacting them with recent appends.

        Every 16th commit compacts the last 16, every 256th the last 256, and so on. Both the folder
        count and the write amplification therefore grow only logarithmically.
        """
        compaction_window = 1
        while self.version % (compaction_window * _MERGED_AT_ONCE) == 0:
            compaction_window *= _MERGED_AT_ONCE
        since = self.version - compaction_window
        recent_folders = self.store.folders(table, since=since)
        if recent_folders:
            rows = rows.unionByName(self.store.read(table, since=since))
        self._add(table, rows, recent_folders)

    def _add(
        self,
        table: Table,
        rows: DataFrame,
        replaced_folders: Collection[str],
        retained_df: DataFrame | None = None,
    ) -> None:
        if table in self.writes:
            raise ValueError(f"This commit already writes the table {table.name}")
        self.writes[table] = (rows, set(replaced_folders), retained_df)


def scratch_store(spark: SparkSession, purpose: str) -> Store:
    """Create an empty store in the session's shared scratch folder."""
    return Store(spark, scratch_folder(spark, purpose))
