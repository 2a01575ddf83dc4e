"""A multi-table store with atomic commits, so a failed job never exposes a partial write.

Spark writes each change to a new directory, ``<table>/load=<name>/``. A small JSON manifest in ``_commits/`` then
lists the paths of every table, along with the job's checkpoints (``marks``). Readers use the latest manifest, so
they see all of a commit or none of it. Files are never overwritten or deleted; :meth:`TableStore.unused_files`
lists those that are no longer referenced.
"""

from __future__ import annotations

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import ExitStack
from dataclasses import asdict, dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from crowdtab import schemas
from crowdtab.files import Location
from crowdtab.operators.positions import (
    filter_by_positions,
    position,
    preserves_partitioning,
)
from crowdtab.session import (
    SHUFFLE_CLEANUP,
    UNSORTED_WRITES,
    overridden,
    run_concurrently,
)
from crowdtab.sources.formats import get_file_format

Checkpoint = int | str | None

_log = logging.getLogger(__name__)

# Rewritten files with at most this many rows in total are merged with the new rows to avoid creating small files.
_MERGED_ROWS = 2**18


@dataclass(frozen=True)
class Table:
    """A table's name, schema and layout. ``record_name`` is the record type name for formats that require one.

    ``fold`` reduces any subset of the rows to a smaller, equivalent set. Compaction applies it to the rows it merges.
    """

    name: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    record_name: str = "Row"
    fold: Callable[[DataFrame], DataFrame] | None = None

    def arrange(self, df: DataFrame) -> DataFrame:
        """Partition rows for writing. Unlike repartition, rebalance splits a skewed partition across many tasks."""
        return df.hint("rebalance", *self.partition_by)

    def order(self, df: DataFrame) -> DataFrame:
        """Sort rows within each output partition."""
        return (
            df.sortWithinPartitions(*self.partition_by, *self.sort_by)
            if self.sort_by
            else df
        )


@dataclass(frozen=True)
class TableChange:
    """Rows to add to a table and paths to remove from it.

    ``arranged`` skips the rebalance for rows that are already partitioned for writing. ``ordered`` skips the sort.
    """

    table: Table
    rows: DataFrame
    retired: frozenset[str] = frozenset()
    arranged: bool = False
    ordered: bool = False


@dataclass(frozen=True)
class _Commit:
    version: int
    file_format: str
    paths: dict[str, list[str]] = field(default_factory=dict)
    marks: dict[str, Checkpoint] = field(default_factory=dict)


class ConflictError(RuntimeError):
    """A concurrent job changed the same files or checkpoints. Nothing was published, so it is safe to retry."""


class TableStore:
    """A snapshot of the tables under ``root``, taken when the store is opened and updated by its own commits.

    Intended for a single writer. A concurrent writer that changes the same files or checkpoints gets a
    :class:`ConflictError`. ``file_format`` applies to a new store only.
    """

    def __init__(self, spark: SparkSession, root: str, file_format: str = "parquet"):
        self.spark = spark
        self.root = Location(spark, root)
        self._commit = self._latest_commit() or _Commit(0, file_format)
        self._format = get_file_format(self._commit.file_format)

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._commit.version

    @property
    def marks(self) -> Mapping[str, Checkpoint]:
        return self._commit.marks

    def refresh(self) -> None:
        """Reload the latest commit to pick up changes from other jobs."""
        self._commit = self._latest_commit() or self._commit

    def mark(self, name: str) -> Checkpoint:
        """Return the last committed value of the checkpoint ``name``, if any."""
        return self._commit.marks.get(name)

    def read(self, table: Table) -> DataFrame:
        return self.read_with_files(table).drop("file")

    def read_with_files(
        self, table: Table, files: Iterable[str] | None = None
    ) -> DataFrame:
        """Read the table, or only the given files, adding a ``file`` column with each row's source path."""
        paths = self._paths(table) if files is None else sorted(files)
        if not paths:
            schema = schemas.build_schema(table.schema, file=schemas.STRING)
            return (
                self.spark.range(0)
                .select(F.inline(F.lit(None).cast(ArrayType(schema))))
                .limit(0)
            )
        return self._scan(table, paths).select(
            *table.schema.names, _relative_file_path()
        )

    def read_matching(
        self,
        table: Table,
        keys_df: DataFrame,
        wanted: bool = True,
        files: Iterable[str] | None = None,
    ) -> DataFrame:
        """Semi-join the table, or only the given files, with ``keys_df``. Anti-join if ``wanted`` is false.

        Parquet exposes row indexes, so only the key columns of a Parquet table are shuffled.
        """
        paths = self._paths(table) if files is None else sorted(files)
        if not paths or self._format.provider != "parquet":
            filtered_df = self.read_with_files(table, paths).join(
                keys_df, keys_df.columns, "left_semi" if wanted else "left_anti"
            )
            return filtered_df.select(*table.schema.names)
        df = self._scan(table, paths).select(*table.schema.names, position())
        return filter_by_positions(
            df, df.join(keys_df, keys_df.columns, "left_semi"), wanted
        )

    def files(self, table: Table, label: str = "") -> DataFrame:
        """List ``file`` and ``length`` for files whose commit label starts with ``label``, without opening them."""
        paths = [
            f"{self.root}/{table.name}/{path}"
            for path in self._paths(table)
            if path.startswith(f"load={label}")
        ]
        if not paths:
            return self.spark.createDataFrame([], "file string, length bigint")
        return self.spark.read.load(
            paths, "binaryFile", recursiveFileLookup=True
        ).select(_relative_file_path(), "length")

    def paths_within(self, table: Table, prefixes: Iterable[str]) -> frozenset[str]:
        """Return the paths that cover exactly the table's committed data under the given directories or files."""
        prefixes, committed_paths = set(prefixes), set(self._paths(table))
        nested_paths = {
            path
            for path in committed_paths
            if not prefixes.isdisjoint(_path_prefixes(path))
        }
        return frozenset(
            nested_paths
            | {
                prefix
                for prefix in prefixes
                if not committed_paths.isdisjoint(_path_prefixes(prefix))
            }
        )

    def replace_partition(self, table: Table, value: int, df: DataFrame) -> TableChange:
        """Build a change that overwrites one top-level partition with ``df``, without reading the existing data."""
        partition_dirs = {
            f"{path.partition('/')[0]}/{table.partition_by[0]}={value}"
            for path in self._paths(table)
        }
        existing_dirs = (
            directory
            for directory in partition_dirs
            if (self.root / f"{table.name}/{directory}").exists()
        )
        return TableChange(table, df, self.paths_within(table, existing_dirs))

    def replace_all(self, table: Table, df: DataFrame) -> TableChange:
        """Build a change that overwrites the whole table with ``df``."""
        return TableChange(table, df, frozenset(self._paths(table)))

    def replace_where(
        self, table: Table, condition: Column, df: DataFrame
    ) -> TableChange:
        """Build a change that replaces rows matching ``condition`` with ``df``, rewriting only the affected files."""
        files = _collect_file_paths(self.read_with_files(table).filter(condition))
        retained_df = self.read_with_files(table, files).filter(
            ~condition.eqNullSafe(True)
        )
        return TableChange(table, retained_df.select(*df.columns).union(df), files)

    def replace_keys(
        self, table: Table, keys_df: DataFrame, df: DataFrame, pruning_filter: Column
    ) -> TableChange:
        """Build a change that replaces rows matching ``keys_df`` with ``df``, rewriting only the affected files.

        ``pruning_filter`` must hold for every matching row. It lets the scan skip files based on their statistics.
        Rows retained from large files are already partitioned and sorted, so they are copied without a shuffle or sort.
        """
        files = _collect_file_paths(
            self.read_with_files(table)
            .filter(pruning_filter)
            .join(keys_df, keys_df.columns, "left_semi")
        )
        retained_df = self.read_matching(
            table, keys_df, wanted=False, files=files
        ).select(*df.columns)
        if not self._worth_copying(table, files):
            return TableChange(table, retained_df.union(df), files)
        return TableChange(
            table,
            retained_df.union(table.order(table.arrange(df))),
            files,
            arranged=True,
            ordered=True,
        )

    def commit(
        self,
        *changes: TableChange,
        marks: Mapping[str, Checkpoint] | None = None,
        label: str = "full",
    ) -> None:
        """Write the changes, then publish them atomically with ``marks``. ``label`` prefixes the new load's name."""
        load_dir = f"load={label}-{uuid.uuid4().hex}"
        unsorted_conf = (
            UNSORTED_WRITES if any(change.ordered for change in changes) else {}
        )
        with ExitStack() as stack:
            # Hold the overrides across all writes, so one write cannot restore the settings while another is running.
            for session in {change.rows.sparkSession for change in changes}:
                stack.enter_context(
                    overridden(
                        session, self._format.settings | SHUFFLE_CLEANUP | unsorted_conf
                    )
                )
            run_concurrently(
                self.spark, lambda change: self.write(change, load_dir), changes
            )
        self.publish(changes, load_dir, marks or {})

    def write(self, change: TableChange, load_dir: str) -> None:
        """Write one table's new files without making them visible to readers (the first phase of a commit)."""
        table = change.table
        df = change.rows.select(*table.schema.names)
        if not change.arranged:
            df = table.arrange(df)
        if not change.ordered:
            df = table.order(df)
        with self._format.writer(df, table.record_name) as writer:
            writer.partitionBy(*table.partition_by).save(
                f"{self.root}/{table.name}/{load_dir}"
            )

    def publish(
        self,
        changes: Iterable[TableChange],
        load_dir: str,
        marks: Mapping[str, Checkpoint],
    ) -> None:
        """Write the new manifest on top of any concurrent commits (the second phase of a commit)."""
        path_edits = {change.table.name: self._path_edit(change) for change in changes}
        latest = self._latest_commit() or self._commit
        if any(latest.marks.get(name) != self.mark(name) for name in marks):
            raise ConflictError(f"another job advanced {sorted(marks)} in {self.root}")
        paths = dict(latest.paths)
        for name, (removed_paths, retained_paths) in path_edits.items():
            current_paths = set(paths.get(name, ()))
            if not removed_paths <= current_paths:
                raise ConflictError(
                    f"another job rewrote files of {name} in {self.root}"
                )
            added_paths = (
                {load_dir} if (self.root / f"{name}/{load_dir}").names() else set()
            )
            paths[name] = sorted(
                current_paths - removed_paths | retained_paths | added_paths
            )
        commit = _Commit(
            latest.version + 1, latest.file_format, paths, latest.marks | dict(marks)
        )
        self._commit_file(commit.version).create_with_text(
            json.dumps(asdict(commit), indent=1)
        )
        self._commit = commit
        _log.info(
            "published %s as version %d of %s", load_dir, commit.version, self.root
        )

    def unused_files(self, table: Table) -> list[str]:
        """List data files that were replaced or never published. They are safe to delete while no job uses the store."""
        if not (self.root / table.name).exists():
            return []
        unreferenced_files = self._files_under(table, [""]) - self._files_under(
            table, self._paths(table)
        )
        return [
            f"{self.root}/{table.name}/{file}" for file in sorted(unreferenced_files)
        ]

    def _paths(self, table: Table) -> list[str]:
        return self._commit.paths.get(table.name, [])

    def _scan(self, table: Table, paths: Iterable[str]) -> DataFrame:
        base_path = f"{self.root}/{table.name}"
        reader = self._format.reader(self.spark).schema(
            schemas.build_schema(table.schema, load=schemas.STRING)
        )
        return reader.option("basePath", base_path).load(
            [f"{base_path}/{path}" for path in paths]
        )

    def _worth_copying(self, table: Table, files: frozenset[str]) -> bool:
        """Return whether the files exceed the merge threshold and :meth:`read_matching` preserves their layout."""
        if not files or self._format.provider != "parquet":
            return False
        row_count = self._scan(table, files).count()
        return row_count > _MERGED_ROWS and preserves_partitioning(row_count)

    def _files_under(self, table: Table, paths: Iterable[str]) -> set[str]:
        files = self._scan(table, paths).inputFiles() if paths else []
        return {"load=" + file.rpartition("/load=")[2] for file in files}

    def _path_edit(self, change: TableChange) -> tuple[set[str], set[str]]:
        """Return the manifest entries to remove and to add.

        A directory is a single entry until one of its files is removed; then its remaining contents are listed instead.
        """
        affected_paths = {
            path
            for retired_path in change.retired
            for path in _path_prefixes(retired_path)
        }

        def list_retained_paths(path: str) -> set[str]:
            if path in change.retired:
                return set()
            if path not in affected_paths:
                return {path}
            names = (self.root / f"{change.table.name}/{path}").names()
            return {
                retained
                for name in names
                for retained in list_retained_paths(f"{path}/{name}")
            }

        removed_paths = affected_paths.intersection(self._paths(change.table))
        return removed_paths, {
            retained for path in removed_paths for retained in list_retained_paths(path)
        }

    def _commit_file(self, version: int) -> Location:
        return self.root / f"_commits/{version:012d}.json"

    def _latest_commit(self) -> _Commit | None:
        """Find the latest commit. Versions are contiguous, so a binary search avoids listing a stream's many commits."""

        def is_missing(version: int) -> bool:
            return not self._commit_file(version).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        version = bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )
        return (
            _Commit(**json.loads(self._commit_file(version).read_text()))
            if version
            else None
        )


def _path_prefixes(path: str) -> Iterator[str]:
    """Return the ancestor directories of ``path``, outermost first, followed by ``path`` itself."""
    return accumulate(path.split("/"), lambda parent, name: f"{parent}/{name}")


def _relative_file_path() -> Column:
    """Return the source file's path relative to the table directory."""
    return F.concat(
        F.lit("load="), F.substring_index("_metadata.file_path", "/load=", -1)
    ).alias("file")


def _collect_file_paths(df: DataFrame) -> frozenset[str]:
    return frozenset(row.file for row in df.select("file").distinct().collect())
