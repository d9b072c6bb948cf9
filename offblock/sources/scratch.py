"""Materialization of intermediate results in the cluster's shared checkpoint directory."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from offblock.sources.files import Location, OwnedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def scratch_folder(spark: SparkSession, label: str) -> OwnedFolder:
    """Create a directory that all executors can access. It is deleted on application exit."""
    folder = _get_scratch_root(spark).new_folder(f"offblock-{label}")
    folder.remove_on_exit()
    return folder


def materialize(
    rows: DataFrame, label: str, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to shared scratch storage and return a DataFrame backed by those files.

    The result is computed once and survives executor loss. It also has accurate size statistics,
    so Spark broadcasts it in a join only if it is small. Otherwise both sides are shuffled and
    adaptive query execution (AQE) splits skewed partitions. Neither optimization applies to an
    aggregate that feeds a join directly. ``compression`` overrides the session's Parquet codec.
    """
    return _write_and_read(rows, scratch_folder(rows.sparkSession, label), compression)


class Workspace:
    """Storage for a job's intermediate tables, deleted on context or application exit."""

    def __init__(self, spark: SparkSession, label: str, compression: str | None = None):
        self._folder = scratch_folder(spark, label)
        self._compression = compression

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` for the lifetime of this workspace."""
        return _write_and_read(
            rows, self._folder.new_folder("table"), self._compression
        )


@contextmanager
def materialized(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block.

    The files are read through ``spark``, since a micro-batch belongs to its stream's own session.
    """
    with Workspace(spark, "batch") as workspace:
        yield workspace.keep(rows)


def _write_and_read(
    rows: DataFrame, folder: Location, compression: str | None
) -> DataFrame:
    path = (folder / "rows").path
    rows.write.parquet(path, compression=compression)
    return folder.spark.read.schema(rows.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> Location:
    """Return the checkpoint directory, falling back to a subdirectory of the SQL warehouse."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return Location(spark, checkpoint_dir)
    return Location(spark, spark.conf.get("spark.sql.warehouse.dir")) / "_scratch"
