"""Commands that run streaming queries on landing directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from offblock.cli.catalog import STREAMS
from offblock.model import scoring
from offblock.partners.delivery import PARTNER_FEEDS
from offblock.sources.feeds import CANCELLATIONS, FLIGHTS, Feed, Headers, ReadOptions
from offblock.sources.tables import Store, Table
from offblock.streaming.cancellations import maintain_cancellation_rates
from offblock.streaming.intake import ingest_csv
from offblock.streaming.partners import watch_partner_folder
from offblock.streaming.requests import serve_requests
from offblock.streaming.sinks import Sink, await_all
from offblock.streaming.sources import watch


class _LandingStreamReader:
    """Reads landing directories as streams and tracks the ingestion queries that CSV feeds need."""

    def __init__(self, sink: Sink, files_per_batch: int | None, file_format: str):
        self.sink = sink
        self.intakes = list[StreamingQuery]()
        self._files_per_batch = files_per_batch
        self._format = file_format

    def open(self, folder: str, source_spec: Feed | Table) -> DataFrame:
        if isinstance(source_spec, Feed) and self._format == "csv":
            stream_df, ingest_query = ingest_csv(
                folder, source_spec, self.sink, self._files_per_batch
            )
            self.intakes.append(ingest_query)
            return stream_df
        schema = (
            source_spec.table_schema
            if isinstance(source_spec, Feed)
            else source_spec.schema
        )
        return watch(
            self.sink.store.spark, folder, schema, self._files_per_batch, self._format
        )


def run_stream(
    spark: SparkSession,
    table: str,
    source: str,
    output: Store,
    interval: str | None = None,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
) -> None:
    """Incrementally update a table from files arriving in a landing directory."""
    start_queries, source_spec = STREAMS[table]
    reader = _LandingStreamReader(Sink(output, interval), files_per_batch, file_format)
    await_all(
        [*start_queries(reader.open(source, source_spec), reader.sink), *reader.intakes]
    )


def run_stream_partner_files(
    spark: SparkSession,
    source: str,
    output: Store,
    interval: str | None = None,
    files_per_batch: int | None = None,
    headers: Headers | None = None,
) -> None:
    """Incrementally update daily airport metrics from CSV files in one subdirectory per feed."""
    partner_feeds = list(map(ReadOptions(headers).adapted, PARTNER_FEEDS))
    await_all(
        watch_partner_folder(
            source, Sink(output, interval), partner_feeds, files_per_batch
        )
    )


def run_stream_cancellations(
    spark: SparkSession,
    flights: str,
    cancellations: str,
    output: Store,
    interval: str | None = None,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
) -> None:
    """Incrementally update daily airline cancellation rates from two landing directories."""
    reader = _LandingStreamReader(Sink(output, interval), files_per_batch, file_format)
    streams = reader.open(flights, FLIGHTS), reader.open(cancellations, CANCELLATIONS)
    await_all([*maintain_cancellation_rates(*streams, reader.sink), *reader.intakes])


def run_stream_requests(
    spark: SparkSession,
    source: str,
    model: Store,
    output: Store,
    interval: str | None = None,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
) -> None:
    """Score prediction requests as their files arrive in a landing directory."""
    requests = watch(
        spark, source, scoring.REQUESTS.schema, files_per_batch, file_format
    )
    await_all(serve_requests(requests, model, Sink(output, interval)))
