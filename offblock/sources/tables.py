"""Parquet table definitions and storage."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from offblock.concurrency import run_concurrently
from offblock.errors import (
    MissingInputError,
    OffblockError,
    UnusableDataError,
    require_columns,
)
from offblock.operators.sieves import bloom_filter_join
from offblock.sources.files import Location
from offblock.sources.scratch import scratch_folder
from offblock.sources.task_sizes import TASK_FILE_BYTES, bounded_tasks

COMPRESSION = "zstd"
_SUCCESS_MARKER = "_SUCCESS"
_TEMPORARY_DIR = "_temporary"
_SETTLED = "_SETTLED"
_ADDS_ROWS = "_ADDS_ROWS"
# Entries that Spark writes to a table directory: markers, checksums, data files and partitions.
_TABLE_FILES_GLOB = "{_*,.*,part-*.parquet,[a-z]*=*}"
# A row group is the smallest unit that a task can read.
_PARQUET_OPTIONS = {"parquet.block.size": TASK_FILE_BYTES, "compression": COMPRESSION}


@dataclass(frozen=True)
class Table:
    """A table's name, schema and physical layout.

    ``defaults`` provides values for columns that may be missing from stored files.
    ``optional`` lists additional columns that are kept only if present in the input.
    ``partition_by`` is a calendar key, which bounds the number of partitions.
    ``sort_by`` clusters rows within a partition, so Parquet statistics can skip most files.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()
    optional: Mapping[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    @property
    def partition_columns(self) -> list[str]:
        return [self.partition_by] if self.partition_by else []

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast to the table schema. Raise if a column without a default is missing."""
        require_columns(
            df, (c for c in self.columns if c not in self.defaults), self.name
        )
        default_columns = {
            c: lit(value) for c, value in self.defaults.items() if c not in df.columns
        }
        column_types = {
            **self.columns,
            **{c: dtype for c, dtype in self.optional.items() if c in df.columns},
        }
        casts = [
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in column_types.items()
        ]
        return (df.withColumns(default_columns) if default_columns else df).selectExpr(
            *casts
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        null_exprs = [
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in self.columns.items()
        ]
        return spark.range(0).selectExpr(*null_exprs)

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the sorted, distinct partition values (days or months) in ``df``."""
        return sorted(
            row[0] for row in df.select(self.partition_by).distinct().collect()
        )

    def in_partitions(self, df: DataFrame, partitions: Sequence[int]) -> DataFrame:
        """Filter to ``partitions``, using literal values to enable partition pruning."""
        return df.filter(self.is_in_partitions(partitions))

    def is_in_partitions(self, partitions: Sequence[int]) -> str:
        """Return a SQL predicate that matches rows in any of ``partitions``."""
        values = ", ".join(str(int(value)) for value in partitions)
        return f"{self.partition_by} IN ({values})" if partitions else "false"

    def with_changes(self, existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Return ``existing_df`` with ``changes_df`` upserted by key.

        Rows whose ``merge_action`` is ``inserted`` skip the key lookup. ``existing_df`` is scanned
        twice, and only its rows that may match the remaining changes are shuffled.
        """
        has_merge_action = "merge_action" in changes_df.columns
        updates_df = (
            changes_df.filter("merge_action != 'inserted'")
            if has_merge_action
            else changes_df
        )
        unchanged_df = bloom_filter_join(
            existing_df, updates_df.select(*self.key), self.key, "left_anti"
        )
        return self.conform(unchanged_df).unionByName(self.conform(changes_df))


class Store:
    """A directory with one plain Parquet subdirectory per table. Assumes one writer at a time."""

    def __init__(self, spark: SparkSession, root: str | PathLike | Location):
        self.spark = spark
        self.root = Location(spark, str(root))
        self._reloading: Sequence[Table] = ()

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Store:
        """Create an empty temporary store that is deleted on application exit."""
        return cls(spark, scratch_folder(spark, label))

    def location(self, table: Table) -> Location:
        return self.root / table.name

    def has(self, table: Table) -> bool:
        """Return whether the table exists, ignoring partial output from aborted writes."""
        location = self.location(table)
        if (location / _SUCCESS_MARKER).exists() or self._unsettled(table):
            return True
        return self._has_files(table) and not (location / _TEMPORARY_DIR).exists()

    def require(self, table: Table) -> None:
        if not self.has(table):
            raise MissingInputError(
                f"Table {table.name} has not been written to {self.root}."
            )

    def read(self, table: Table) -> DataFrame:
        """Read the table in its declared schema. Raise if it or a required column is missing."""
        if self._unsettled(table):
            raise UnusableDataError(
                f"{table.name} has an unfinished update; let that job finish."
            )
        if table not in self._reloading and self._reload_mark(table).read_text():
            raise UnusableDataError(
                f"{table.name} is part of an unfinished load; run it again."
            )
        self.require(table)
        if not self._has_files(table):
            return table.empty(self.spark)
        return table.conform(self.spark.read.parquet(self.location(table).path))

    def write(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table. Raise without writing if its directory contains unrelated files."""
        if not self.location(table).holds_only(_TABLE_FILES_GLOB):
            raise OffblockError(
                f"{self.location(table)} holds files that are not a table's."
            )
        for staging_dir in self._unsettled(table):
            (staging_dir / _SETTLED).write_text("superseded")
        _write_parquet(table, _cluster_for_write(table, df), self.location(table))
        if table.partition_by and not self._has_files(table):
            # An empty partitioned write produces no files, leaving readers without a schema.
            empty_df = table.empty(self.spark).drop(table.partition_by)
            empty_df.write.parquet(
                (self.location(table) / f"{table.partition_by}=0").path
            )

    @contextmanager
    def reloading(self, tables: Sequence[Table]) -> Iterator[None]:
        """Reject other readers of ``tables`` until the ``with`` block has reloaded them all."""
        for table in tables:
            self._reload_mark(table).write_text("unfinished")
        self._reloading = tables
        try:
            yield
        finally:
            self._reloading = ()
        for table in tables:
            self._reload_mark(table).write_text("")

    def create_if_absent(self, table: Table) -> None:
        if not self.has(table):
            self.write(table, table.empty(self.spark))

    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        _write_parquet(
            table, _cluster_for_write(table, df), self.location(table), "dynamic"
        )

    def read_for_update(self, table: Table) -> DataFrame:
        """Recover any interrupted ``upsert`` or ``append``, then read the table."""
        for staging_dir in self._unsettled(table):
            self._settle(table, staging_dir)
        return self.read(table)

    def upsert(
        self, table: Table, changes_df: DataFrame, existing_df: DataFrame | None = None
    ) -> None:
        """Upsert ``changes_df`` by key, rewriting only the affected partitions.

        Replacing Parquet files is not atomic, and a failure could lose a partition's unchanged
        rows. The new data is therefore staged in the journal first; if the job fails after that,
        the next ``read_for_update`` recovers from the staged copy. New partitions are moved into
        the table, so only existing partitions are written twice.

        ``changes_df`` is read more than once and must not move a row to another partition. Pass
        the result of ``read_for_update`` as ``existing_df`` to avoid listing the table again.
        """
        if existing_df is None:
            existing_df = self.read_for_update(table)
        if table.partition_by:
            affected_partitions = table.partitions_of(changes_df)
            if not affected_partitions:
                return
            existing_df = table.in_partitions(existing_df, affected_partitions)
        txn_dir = self._journal.new_folder("change")
        _write_parquet(
            table,
            _cluster_for_write(table, table.with_changes(existing_df, changes_df)),
            txn_dir / table.name,
        )
        (txn_dir / _SUCCESS_MARKER).write_text("")
        self._settle(table, txn_dir / table.name)
        txn_dir.remove()

    def append(self, batches: Sequence[tuple[Table, DataFrame]]) -> None:
        """Atomically append rows to multiple existing tables.

        Files are staged in the journal, committed with a single marker and then moved into place.
        A table is unreadable until all its files are moved; ``read_for_update`` completes an
        interrupted move.
        """

        def stage_batch(table: Table, df: DataFrame) -> None:
            _write_parquet(table, _cluster_for_write(table, df), txn_dir / table.name)
            (txn_dir / table.name / _ADDS_ROWS).write_text("")

        txn_dir = self._journal.new_folder("change")
        run_concurrently(
            self.spark, *(partial(stage_batch, *batch) for batch in batches)
        )
        (txn_dir / _SUCCESS_MARKER).write_text("")
        for table, _ in batches:
            self._settle(table, txn_dir / table.name)
        txn_dir.remove()

    @property
    def _journal(self) -> Location:
        return self.root / "_journal"

    def _reload_mark(self, table: Table) -> Location:
        return self.root / "_reloads" / table.name

    def _has_files(self, table: Table) -> bool:
        location = self.location(table)
        return location.exists() and any(location.data_files())

    def _unsettled(self, table: Table) -> list[Location]:
        """Return the staging directories of changes that are committed but not fully applied."""
        committed_txns = (
            entry
            for entry in self._journal.children()
            if (entry / _SUCCESS_MARKER).exists()
        )
        staging_dirs = (entry / table.name for entry in committed_txns)
        return [
            path
            for path in staging_dirs
            if path.exists() and not (path / _SETTLED).exists()
        ]

    def _settle(self, table: Table, staging_dir: Location) -> None:
        target = self.location(table)
        if (staging_dir / _ADDS_ROWS).exists():
            _move_new_entries(staging_dir, target, merge=True)
        else:
            if table.partition_by:
                _move_new_entries(staging_dir, target, merge=False)
            if any(staging_dir.data_files()):
                self._overwrite_from(table, staging_dir)
        (staging_dir / _SETTLED).write_text("applied")

    def _overwrite_from(self, table: Table, staging_dir: Location) -> None:
        staged_df = self.spark.read.schema(table.schema).parquet(staging_dir.path)
        _write_parquet(table, staged_df, self.location(table), "dynamic")


def _cluster_for_write(table: Table, df: DataFrame) -> DataFrame:
    """Conform ``df`` to the table schema and rebalance it by the partition column, if any.

    AQE produces one file for a small partition and splits a skewed one, without sampling.
    """
    df = table.conform(df)
    return df.hint("rebalance", table.partition_by) if table.partition_by else df


def _write_parquet(
    table: Table, df: DataFrame, location: Location, overwrite_mode: str = "static"
) -> None:
    if table.partition_by:
        df = df.sortWithinPartitions(table.partition_by, *table.sort_by, *table.key)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", overwrite_mode)
    with bounded_tasks(location.spark):
        writer.options(**_PARQUET_OPTIONS).partitionBy(
            *table.partition_columns
        ).parquet(location.path)


def _move_new_entries(source: Location, target: Location, merge: bool) -> None:
    """Move entries missing from ``target``. With ``merge``, also add files to existing partitions."""
    existing_names = {entry.name for entry in target.children()}
    for entry in source.children():
        if entry.name.startswith(("_", ".")):
            continue
        if entry.name not in existing_names:
            entry.move_to(target / entry.name)
        elif merge:
            _move_new_entries(entry, target / entry.name, merge=False)
