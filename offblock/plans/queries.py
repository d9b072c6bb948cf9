"""Run the full batch pipeline on a dataset folder, writing to scratch space."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from offblock.concurrency import run_concurrently
from offblock.plans.rebuild import Rebuild
from offblock.sources.dataset import Dataset
from offblock.sources.feeds import FEEDS, write_csv
from offblock.sources.scratch import scratch_folder


def rebuilt_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four feeds as CSV, rebuild all tables from the files and return row counts."""
    return rebuild_from_csv(spark, data_dir).row_counts()


def rebuild_from_csv(spark: SparkSession, data_dir: str) -> Rebuild:
    """Run and return a rebuild from gzipped CSV feed exports. Fails if there are no flights."""
    dataset = Dataset(spark, data_dir)
    folder = scratch_folder(spark, "rebuild")
    sources = {feed.name: (folder / "raw" / feed.name).path for feed in FEEDS}
    export = partial(write_csv, compressed=True)
    export_tasks = (
        partial(export, dataset.table(f.table_name), sources[f.name]) for f in FEEDS
    )
    run_concurrently(spark, *export_tasks)
    rebuild = Rebuild(spark, sources, folder.path)
    rebuild.run()
    return rebuild
