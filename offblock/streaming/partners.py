"""Maintain daily punctuality and weather metrics per airport from incoming partner files.

Each micro-batch of complete files is parsed with the batch import rules, and its valid rows are
added to one ledger table per feed. The affected airport-days are then recomputed from the ledgers,
so the result does not depend on arrival order. Ledgers are partitioned by batch ID, which makes
retries idempotent, and sorted by date, so recomputation can skip files for unaffected dates.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from offblock.concurrency import run_concurrently
from offblock.operators.frames import (
    aggregate,
    derive,
    filter_without_pushdown,
    union_all,
)
from offblock.operators.repeats import first_per_key
from offblock.partners import imports
from offblock.partners.delivery import PARTNER_FEEDS, Delivery, read_lines_from_files
from offblock.sources.feeds import WEATHER, Feed
from offblock.sources.scratch import Workspace
from offblock.sources.tables import Store, Table
from offblock.staging.airports import merge_airport_records
from offblock.staging.cancellations import NOTICE_KEY, flag_flights
from offblock.staging.schema import STG_WEATHER
from offblock.staging.weather import aggregate_daily_readings
from offblock.streaming.intake import on_new_files
from offblock.streaming.schema import LIVE_AIRPORT_DAYS, with_month
from offblock.streaming.sinks import Sink

_AIRPORT_DAY_KEY = list(LIVE_AIRPORT_DAYS.key)


def _ledger(table: Table, *sort_by: str) -> Table:
    columns = {**table.columns, "batch_id": "int"}
    name = f"{table.name}_ledger"
    return replace(
        table, name=name, columns=columns, partition_by="batch_id", sort_by=sort_by
    )


FLIGHTS = _ledger(
    replace(
        imports.STAGED_FLIGHTS,
        columns={**imports.STAGED_FLIGHTS.columns, "digest": "binary"},
    ),
    *_AIRPORT_DAY_KEY,
)
NOTICES = _ledger(imports.IMPORTED_NOTICES, *_AIRPORT_DAY_KEY)
READINGS = _ledger(
    Table("partner_readings", STG_WEATHER.columns), "weather_date", "airport_id"
)
AIRPORTS = _ledger(
    Table(
        "partner_airports",
        {"airport_id": "string", "line_no": "bigint", "name": "string"},
    )
)
FILE_PATHS = _ledger(imports.FILE_PATHS)
REJECTED_FILES = _ledger(imports.REJECTED_FILES)
UNREADABLE_LINES = _ledger(imports.UNREADABLE_LINES)


def maintain_airport_days(
    lines: DataFrame, sink: Sink, feeds: Sequence[Feed] = PARTNER_FEEDS
) -> list[StreamingQuery]:
    """Update daily airport metrics from a stream of partner lines. Files must not span batches."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Workspace(sink.store.spark, "partner-batch") as workspace:
            _ingest_batch(
                Delivery(workspace.keep(batch_df), feeds, workspace),
                batch_id,
                sink.store,
            )

    sink.store.create_if_absent(LIVE_AIRPORT_DAYS)
    return [sink.for_each_batch(lines, LIVE_AIRPORT_DAYS.name, process_batch)]


def watch_partner_folder(
    folder: str,
    sink: Sink,
    feeds: Sequence[Feed] = PARTNER_FEEDS,
    files_per_batch: int | None = None,
) -> list[StreamingQuery]:
    """Ingest plain CSV files from ``<folder>/<feed>/`` in arrival order."""

    def process_files(paths: list[str], file_offset: int, batch_id: int) -> None:
        with Workspace(sink.store.spark, "partner-batch") as workspace:
            lines = workspace.keep(
                read_lines_from_files(sink.store.spark, paths, file_offset)
            )
            files = imports.FILE_PATHS.conform(lines).distinct()
            _record(sink.store, FILE_PATHS, files, batch_id)
            _ingest_batch(Delivery(lines, feeds, workspace), batch_id, sink.store)

    sink.store.create_if_absent(LIVE_AIRPORT_DAYS)
    return [
        on_new_files(
            folder, LIVE_AIRPORT_DAYS.name, process_files, sink, files_per_batch
        )
    ]


def _record(store: Store, ledger: Table, rows: DataFrame, batch_id: int) -> DataFrame:
    """Write a batch to its ledger partition and return the full ledger."""
    write = store.replace_partitions if store.has(ledger) else store.write
    write(ledger, derive(rows, batch_id=str(batch_id)))
    return store.read(ledger)


def _ingest_batch(delivery: Delivery, batch_id: int, store: Store) -> None:
    readings = WEATHER.read_numbers(WEATHER.read_labels(delivery.records("weather")))
    ledger_batches = [
        (FLIGHTS, imports.merge_repeated_flights(delivery).kept()),
        (NOTICES, imports.read_notices(delivery)),
        (READINGS, filter_without_pushdown(readings, WEATHER.has_keys)),
        (AIRPORTS, merge_airport_records(delivery.records("airports")).kept()),
        (REJECTED_FILES, delivery.rejected_files()),
        (UNREADABLE_LINES, delivery.unreadable_lines()),
    ]
    write_tasks = (
        partial(_record, store, *entry, batch_id) for entry in ledger_batches
    )
    flights, notices, readings, airports, *_ = run_concurrently(
        store.spark, *write_tasks
    )
    readings = readings.withColumnsRenamed(
        dict(zip(WEATHER.keys, reversed(_AIRPORT_DAY_KEY)))
    )
    airports = airports.withColumnRenamed("airport_id", "dep_airport")

    stored = store.read_for_update(LIVE_AIRPORT_DAYS)
    in_batch = f"batch_id = {batch_id}"
    airport_names = first_per_key(airports, ["dep_airport"], "line_no")
    rows_to_rename = stored.join(
        airport_names.filter(in_batch), "dep_airport", "left_semi"
    )
    affected = [
        rows_to_rename,
        *(ledger.filter(in_batch) for ledger in (flights, notices, readings)),
    ]
    affected = delivery.work.keep(
        union_all(df[_AIRPORT_DAY_KEY] for df in affected).distinct()
    )
    dates = [
        row.flight_date for row in affected.select("flight_date").distinct().collect()
    ]

    def filter_affected(ledger: DataFrame) -> DataFrame:
        return ledger.filter(ledger.flight_date.isin(dates)).join(
            affected, _AIRPORT_DAY_KEY, "left_semi"
        )

    recomputed = _aggregate_airport_days(
        *map(filter_affected, (flights, notices, readings)), airport_names
    )
    store.upsert(LIVE_AIRPORT_DAYS, delivery.work.keep(with_month(recomputed)), stored)


def _aggregate_airport_days(
    flights: DataFrame,
    notices: DataFrame,
    readings: DataFrame,
    airport_names: DataFrame,
) -> DataFrame:
    unique_flights = flights.select(
        "digest", *NOTICE_KEY, "dep_delay", "is_delayed_15"
    ).distinct()
    daily_metrics = aggregate(
        flag_flights(unique_flights, first_per_key(notices, NOTICE_KEY, "line_no")),
        _AIRPORT_DAY_KEY,
        total_flights="count(*)",
        delayed_15_count="count_if(is_delayed_15)",
        avg_dep_delay="avg(dep_delay)",
        cancelled_count="count_if(is_cancelled)",
        diverted_count="count_if(is_diverted)",
    )
    daily_metrics = daily_metrics.join(
        aggregate_daily_readings(readings, _AIRPORT_DAY_KEY), _AIRPORT_DAY_KEY, "left"
    )
    airport_names = airport_names.selectExpr("dep_airport", "name AS dep_airport_name")
    return daily_metrics.join(airport_names, "dep_airport", "left")
