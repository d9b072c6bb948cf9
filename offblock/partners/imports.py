"""Import partner files, applying each feed's standard cleaning rules to its records."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from offblock.concurrency import run_concurrently
from offblock.functions.csv_text import extras_to_map
from offblock.functions.delays import clip_negative_delay, extract_hour, is_late
from offblock.functions.logic import hash_columns
from offblock.operators.frames import derive, filter_without_pushdown
from offblock.operators.repeats import first_per_key
from offblock.partners.delivery import PARTNER_FEEDS, Delivery, read_lines
from offblock.sources.feeds import EXTRAS, Feed
from offblock.sources.tables import Store, Table
from offblock.staging.airports import merge_airport_records
from offblock.staging.cancellations import NOTICE_KEY, clean_notices
from offblock.staging.cleaning import DeduplicatedFeed, RowLoss
from offblock.staging.schema import FLAGS, MEASURES, STG_AIRPORTS, STG_FLIGHTS
from offblock.staging.weather import daily_weather

log = logging.getLogger(__name__)

_FILE = {"feed": "string", "file_id": "bigint"}
_RECORD = {"line_no": "bigint", "file_id": "bigint"}

FILE_PATHS = Table("partner_files", {**_FILE, "file_path": "string"})
REJECTED_FILES = Table(
    "partner_rejected_files", {**_FILE, "missing_targets": "array<string>"}
)
FLAGLESS_FILES = Table("partner_flagless_files", _FILE)
UNREADABLE_LINES = Table(
    "partner_unreadable_lines",
    {**_FILE, "line_no": "bigint", "reason": "string", "line_text": "string"},
)
_LEG = {
    "flight_date": "date",
    **dict.fromkeys(("airline", "tail_number", "dep_airport", "arr_airport"), "string"),
}
_TIMES = {
    "dep_hour": "int",
    "dep_time_slot": "string",
    "dep_delay": "double",
    "arr_delay": "double",
    "is_delayed_15": "boolean",
}
IMPORTED_FLIGHTS = Table("partner_flights", {**_RECORD, **_LEG, **_TIMES})
# Unmapped columns are stored as a sorted array of name=value, and as a map for lookup by name.
STAGED_FLIGHTS = Table(
    "stg_partner_flights",
    {
        **_RECORD,
        **_LEG,
        "deptime": "double",
        "deptime_label": "string",
        **_TIMES,
        "extra_fields": "array<string>",
        "num_records": "bigint",
        "extra_columns": "map<string, string>",
    },
    key=("line_no",),
)
IMPORTED_NOTICES = Table(
    "partner_notices",
    {
        **_RECORD,
        **{key: STG_FLIGHTS.columns[key] for key in NOTICE_KEY},
        **dict.fromkeys(FLAGS, "boolean"),
    },
)
IMPORTED_WEATHER = Table(
    "partner_weather",
    {
        "airport_id": "string",
        "weather_date": "date",
        "num_readings": "bigint",
        **dict.fromkeys(MEASURES, "double"),
    },
)
IMPORTED_AIRPORTS = Table(
    "partner_airports",
    {**STG_AIRPORTS.columns, "file_id": "bigint", "num_records": "bigint"},
)


def read_flights(delivery: Delivery) -> DataFrame:
    """Return all flight records with non-null keys, including duplicates.

    ``dep_time_slot`` is the departure hour if the file has a time column, otherwise the slot label.
    This is decided per file so that a sender's slots use a consistent format.
    """
    feed = delivery.feeds["flights"]
    records = feed.read_labels(delivery.records("flights"))
    return IMPORTED_FLIGHTS.conform(
        _with_time_columns(feed, filter_without_pushdown(records, feed.has_keys))
    )


def merge_repeated_flights(delivery: Delivery) -> DeduplicatedFeed:
    """Deduplicate flights across files on all mapped and unmapped columns, keeping the first.

    The ``digest`` hash of those columns also identifies the flight across deliveries.
    """
    feed = delivery.feeds["flights"]
    extra_fields_expr = (
        f"sort_array(transform({EXTRAS}, e -> e.name || '=' || e.value))"
    )
    records = derive(
        feed.read_labels(delivery.records("flights")), extra_fields=extra_fields_expr
    )
    dedup_columns = [*feed.field_names, "extra_fields"]
    records = records.select(
        *dedup_columns, "line_no", "file_id", "has_deptime", EXTRAS
    )
    flights = derive(
        first_per_key(records, dedup_columns, "line_no"),
        digest=hash_columns(dedup_columns),
        extra_columns=extras_to_map(EXTRAS),
        num_records="num_rows",
    )
    return DeduplicatedFeed(feed, _with_time_columns(feed, flights))


def stage_flights(delivery: Delivery, store: Store) -> RowLoss:
    """Overwrite the partner flight staging table and return the row loss counts."""
    return merge_repeated_flights(delivery).write(store, STAGED_FLIGHTS)


def read_notices(delivery: Delivery) -> DataFrame:
    """Return the first notice per file and key, parsing flags in each file's own format."""
    _log_file_warnings(
        delivery.flagless_files(), "has neither flag column, so all its flags are false"
    )
    records = delivery.records("cancellations")
    return IMPORTED_NOTICES.conform(clean_notices(records, ["file_id"], delivery.work))


def read_weather(delivery: Delivery) -> DataFrame:
    """Aggregate the readings from all weather files by airport and day."""
    return daily_weather(delivery.records("weather"))


def read_airports(delivery: Delivery) -> DataFrame:
    """Return the first record per airport code across files, with its file ID and record count."""
    airports = merge_airport_records(delivery.records("airports")).kept()
    return IMPORTED_AIRPORTS.conform(
        airports.withColumnRenamed("num_rows", "num_records")
    )


def report_rejected_files(delivery: Delivery, store: Store) -> None:
    """Record and log every file that is missing a required column."""
    store.write(REJECTED_FILES, delivery.rejected_files())
    _log_file_warnings(store.read(REJECTED_FILES), "is skipped")


def quarantine_unreadable_lines(delivery: Delivery, store: Store) -> None:
    store.write(UNREADABLE_LINES, delivery.unreadable_lines())


def record_rejects(delivery: Delivery, store: Store) -> None:
    """Record rejected files, unparseable lines and files without flag columns."""
    run_concurrently(
        store.spark,
        lambda: report_rejected_files(delivery, store),
        lambda: quarantine_unreadable_lines(delivery, store),
        lambda: store.write(FLAGLESS_FILES, delivery.flagless_files()),
    )


def import_delivery(delivery: Delivery, store: Store) -> None:
    """Overwrite the partner and reject tables. Malformed files or lines do not fail the import."""
    record_rejects(delivery, store)
    run_concurrently(
        store.spark,
        lambda: store.write(IMPORTED_FLIGHTS, read_flights(delivery)),
        lambda: stage_flights(delivery, store),
        lambda: store.write(IMPORTED_NOTICES, read_notices(delivery)),
        lambda: store.write(IMPORTED_WEATHER, read_weather(delivery)),
        lambda: store.write(IMPORTED_AIRPORTS, read_airports(delivery)),
    )


def import_folder(
    folder: str, store: Store, feeds: Sequence[Feed] = PARTNER_FEEDS
) -> None:
    """Import the files at ``<folder>/<feed>/<name>`` and record the path for each file ID."""
    lines = read_lines(store.spark, folder)
    store.write(FILE_PATHS, FILE_PATHS.conform(lines).distinct())
    import_delivery(Delivery(lines, feeds), store)


def _with_time_columns(feed: Feed, flights: DataFrame) -> DataFrame:
    return derive(
        feed.read_numbers(flights),
        dep_hour=extract_hour("deptime"),
        dep_time_slot=f"if(has_deptime, string({extract_hour('deptime')}), deptime_label)",
        dep_delay=clip_negative_delay("dep_delay"),
        arr_delay=clip_negative_delay("arr_delay"),
        is_delayed_15=is_late("dep_delay"),
    )


def _log_file_warnings(files: DataFrame, message: str) -> None:
    for row in files.toLocalIterator():
        log.warning("Partner file %s %s", row.asDict(), message)
