"""Streaming ingestion of CSV files with varying headers, using the batch parsing rules.

A stream has a fixed schema, so the raw files cannot be streamed directly. An ingestion query
streams only their paths, parses each micro-batch of files with the batch reader, and writes the
rows to one Parquet landing directory per batch. Downstream streams read these directories.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from offblock.operators.frames import derive
from offblock.sources.feeds import EXTRAS, EXTRAS_TYPE, Feed, read_csv_files
from offblock.sources.files import Location
from offblock.streaming.sinks import Sink
from offblock.streaming.sources import watch

# Called with the new file paths, the number of files in earlier batches, and the batch ID.
FileHandler = Callable[[list[str], int, int], None]

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_MAX_FILES_PER_BATCH = 10_000


def on_new_files(
    folder: str,
    query_name: str,
    handler: FileHandler,
    sink: Sink,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Call ``handler`` for each micro-batch of new files under ``folder``.

    A batch replayed after a restart is passed the same arguments.
    """
    spark = sink.store.spark
    counts_dir = sink.store.root / "_file_counts" / query_name

    def process_batch(files: DataFrame, batch_id: int) -> None:
        paths = [file.path for file in files.collect()]
        file_offset = int((counts_dir / str(batch_id - 1)).read_text() or 0)
        (counts_dir / str(batch_id)).write_text(str(file_offset + len(paths)))
        if paths:
            handler(paths, file_offset, batch_id)

    max_files = files_per_batch or _MAX_FILES_PER_BATCH
    file_stream = watch(
        spark, folder, _FILE_LISTING_SCHEMA, max_files, "binaryFile", recursive=True
    )
    return sink.for_each_batch(file_stream.select("path"), query_name, process_batch)


def ingest_csv(
    folder: str, feed: Feed, sink: Sink, files_per_batch: int | None = None
) -> tuple[DataFrame, StreamingQuery]:
    """Return a stream of a feed's CSV rows and the ingestion query that must run alongside it.

    If the sink has no trigger interval, this blocks until all available files are ingested.
    Files without a ``line_no`` are numbered in arrival order.
    """
    landing = sink.store.root / "_intake" / feed.name
    landing.create_folder()
    write_batch = partial(_write_landing_batch, feed, landing)
    ingest_query = on_new_files(
        folder, f"{feed.name}_intake", write_batch, sink, files_per_batch
    )
    if not sink.interval:
        ingest_query.awaitTermination()
    schema = f"{feed.table_schema}, {EXTRAS} {EXTRAS_TYPE}"
    return watch(landing.spark, landing.path, schema, recursive=True), ingest_query


def _write_landing_batch(
    feed: Feed, landing: Location, paths: list[str], earlier: int, batch_id: int
) -> None:
    target_dir = landing / f"batch-{batch_id}"
    if target_dir.exists():
        return
    df = read_csv_files(landing.spark, feed, paths, earlier)
    if EXTRAS not in df.columns:
        df = derive(df, extras=f"CAST(array() AS {EXTRAS_TYPE})")
    # Readers ignore names with a leading underscore, so the move publishes the batch atomically.
    temp_dir = landing.new_folder("_batch")
    renamed = df.withColumnsRenamed({field.name: field.column for field in feed.fields})
    renamed.write.mode("append").parquet(temp_dir.path)
    temp_dir.move_to(target_dir)
