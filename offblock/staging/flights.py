"""Clean and deduplicate the flights feed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from offblock.functions.csv_text import extras_to_map
from offblock.functions.delays import clip_negative_delay, extract_hour
from offblock.functions.fields import as_number
from offblock.operators.frames import aggregate, derive
from offblock.sources.feeds import EXTRAS, FLIGHTS, NullKeys
from offblock.sources.tables import Store
from offblock.sources.task_sizes import bounded_tasks
from offblock.staging.cleaning import DeduplicatedFeed, RowLoss
from offblock.staging.schema import DELAYS, STG_FLIGHTS, with_extras

_NUMERIC_COLUMNS = [field.name for field in FLIGHTS.fields if field.reader is as_number]


def get_dedup_columns(flights: DataFrame) -> list[str]:
    """Return the columns to deduplicate on: all feed fields and any unmapped columns."""
    return [name for name in (*FLIGHTS.field_names, EXTRAS) if name in flights.columns]


def merge_resent_flights(
    feed: DataFrame, null_keys: NullKeys = "drop"
) -> DeduplicatedFeed:
    """Deduplicate and parse flights, keeping the lowest ``line_no`` of each set of duplicates.

    Rows are compared before numeric parsing: a flight reported as 3 and then 5 minutes early
    is a correction rather than a duplicate, even though both delays are clipped to 0.
    """
    flights = FLIGHTS.read_labels(feed, null_keys)
    # One packed string takes far less space in hash tables and shuffles than eight short ones.
    flights = derive(
        flights,
        _numbers=f"concat_ws(';', {', '.join(map(_escape_text, _NUMERIC_COLUMNS))})",
    )
    dedup_columns = [
        *(name for name in get_dedup_columns(flights) if name not in _NUMERIC_COLUMNS),
        "_numbers",
    ]
    groups = aggregate(
        flights, dedup_columns, line_no="min(line_no)", num_rows="count(*)"
    )
    unpack_exprs = {
        name: f"substring_index(substring_index(_numbers, ';', {position}), ';', -1)"
        for position, name in enumerate(_NUMERIC_COLUMNS, 1)
    }
    return DeduplicatedFeed(
        FLIGHTS, parse_time_columns(derive(groups, **unpack_exprs).drop("_numbers"))
    )


def _escape_text(text: str) -> str:
    """Build SQL that percent-encodes ``%`` and ``;`` and replaces null with an empty string.

    Distinct strings remain distinct, and numeric strings are unchanged.
    """
    return f"replace(replace(coalesce({text}, ''), '%', '%25'), ';', '%3B')"


def parse_time_columns(flights: DataFrame) -> DataFrame:
    """Parse the delay columns, clip negative delays to zero and add the departure hour."""
    delay_exprs = {delay: clip_negative_delay(delay) for delay in DELAYS}
    return derive(
        FLIGHTS.read_numbers(flights), dep_hour=extract_hour("deptime"), **delay_exprs
    )


def clean_flights(feed: DataFrame) -> DataFrame:
    """Return the rows of the flights staging table without writing them."""
    return STG_FLIGHTS.conform(merge_resent_flights(feed).kept())


def distinct_flight_keys(feed: DataFrame) -> DataFrame:
    """Return the distinct (date, airline, airport) keys of the cleaned flights.

    Duplicate rows cannot introduce new keys, so only the key columns of the feed are read.
    """
    groups = aggregate(FLIGHTS.read_labels(feed), FLIGHTS.keys, num_rows="count(*)")
    return DeduplicatedFeed(FLIGHTS, groups).kept().drop("num_rows")


def ingest_flights(
    feed: DataFrame, staging: Store, null_keys: NullKeys = "drop"
) -> RowLoss:
    """Overwrite the flights staging table with the cleaned feed, in one scan and one shuffle."""
    deduplicated = merge_resent_flights(feed, null_keys)
    if EXTRAS in feed.columns:
        deduplicated = DeduplicatedFeed(
            FLIGHTS, derive(deduplicated.groups, extra_columns=extras_to_map(EXTRAS))
        )
    with bounded_tasks(feed.sparkSession, shuffled=feed):
        return deduplicated.write(staging, with_extras(STG_FLIGHTS))
