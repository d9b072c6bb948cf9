"""File-based streaming sources and stream deduplication."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from offblock.errors import MissingInputError
from offblock.sources.feeds import CSV_DIALECT
from offblock.sources.files import Location
from offblock.sources.scratch import scratch_folder

REPLAY_BATCHES = 3


def watch(
    spark: SparkSession,
    folder: str,
    schema: str,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
    recursive: bool = False,
) -> DataFrame:
    """Read files arriving in ``folder`` as a stream with the given schema.

    CSV files must have exactly these columns. ``intake.ingest_csv`` accepts any feed's layouts.
    """
    if not Location(spark, str(folder)).exists():
        raise MissingInputError(f"There is no folder {folder} to watch.")
    reader = spark.readStream.format(file_format).schema(schema)
    reader = reader.option("recursiveFileLookup", recursive)
    if file_format == "csv":
        reader = reader.options(
            **CSV_DIALECT, header=True, enforceSchema=False, multiLine=True
        )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark ignores files over a week older than the newest, which would skip backfills.
    return reader.option("maxFileAge", "36500d").load(str(folder))


def replay(
    spark: SparkSession, path: str, schema: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Stream a stored table in about ``num_batches`` micro-batches to backfill or test a job.

    The table's files are streamed directly. If there are too few, a repartitioned copy is used.
    """
    df = spark.read.schema(schema).parquet(str(path))
    num_files = len(df.inputFiles())
    if num_files < num_batches:
        num_files = num_batches * spark.sparkContext.defaultParallelism
        path = (scratch_folder(spark, "replay") / "landing").path
        df.repartition(num_files).write.parquet(path)
    return watch(spark, path, schema, math.ceil(num_files / num_batches))


def replay_groups(
    df: DataFrame, group_cols: Sequence[str], num_batches: int = REPLAY_BATCHES
) -> Iterator[DataFrame]:
    """Write ``df`` to a landing folder in ``num_batches`` steps, hash-bucketed by ``group_cols``.

    Groups are never split. Each step yields a stream of all data written so far for a job to read.
    """
    spark = df.sparkSession
    bucket_expr = f"pmod(xxhash64({', '.join(group_cols)}), {num_batches})"
    landing_path = (scratch_folder(spark, "replay") / "landing").path
    for bucket in range(num_batches):
        df.filter(f"{bucket_expr} = {bucket}").write.mode("append").parquet(
            landing_path
        )
        yield watch(spark, landing_path, df.schema.toDDL())


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row to arrive for each ``key``, no matter how late its duplicates arrive.

    Streaming deduplication has no map-side step, so every duplicate of a hot key would be
    shuffled to the same task. To limit this skew, each Arrow batch is deduplicated locally first.
    """

    def drop_local_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return stream.mapInArrow(drop_local_duplicates, stream.schema).dropDuplicates([key])
