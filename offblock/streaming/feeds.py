"""Streaming queries that each clean one feed. Inputs are raw rows in the feed table's schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from offblock.functions.logic import names_where
from offblock.operators.frames import derive, filter_without_pushdown
from offblock.sources.feeds import EXTRAS, FLIGHTS, WEATHER, standardize
from offblock.staging.flights import parse_time_columns
from offblock.staging.schema import STG_FLIGHTS
from offblock.staging.weather import daily_weather
from offblock.streaming.schema import (
    KEYLESS_FLIGHTS,
    LIVE_DELAYS,
    LIVE_WEATHER,
    with_month,
)
from offblock.streaming.sinks import Sink
from offblock.streaming.sources import deduplicate_stream
from offblock.warehouse.marts import aggregate_daily_delays

_FIELDS = f"struct({', '.join(FLIGHTS.field_names)})"


def new_flights(flights: DataFrame) -> DataFrame:
    """Clean and deduplicate a stream of flights.

    The state store holds a SHA-256 digest per flight instead of its fields.
    """
    valid_flights = filter_without_pushdown(
        FLIGHTS.read_labels(standardize(flights, FLIGHTS)), FLIGHTS.has_keys
    )
    # Cleaned strings are never empty and UTF-8 never contains 0xFF, so the encoding is unambiguous.
    hash_input = " || X'FF' || ".join(
        f"binary(nvl(string({f}), ''))" for f in FLIGHTS.field_names
    )
    if EXTRAS in valid_flights.columns:
        hash_input += f" || X'FF' || binary(to_json({EXTRAS}))"
    hashed = derive(valid_flights, digest=f"unhex(sha2({hash_input}, 256))")
    return parse_time_columns(deduplicate_stream(hashed, "digest"))


def stage_flights(flights: DataFrame, sink: Sink) -> list[StreamingQuery]:
    """Append new flights to the staging table and quarantine rows with missing keys."""
    parsed = FLIGHTS.read_labels(derive(standardize(flights, FLIGHTS), raw=_FIELDS))
    missing_keys = names_where({key: f"{key} IS NULL" for key in FLIGHTS.keys})
    quarantined = filter_without_pushdown(parsed, f"NOT {FLIGHTS.has_keys}").selectExpr(
        "line_no", "raw.*", f"{missing_keys} AS missing_keys"
    )
    return [
        sink.append(new_flights(flights), STG_FLIGHTS),
        sink.append(quarantined, KEYLESS_FLIGHTS),
    ]


def maintain_delay_mart(flights: DataFrame, sink: Sink) -> list[StreamingQuery]:
    """Maintain delay metrics per day, airport and airline.

    Late-arriving flights are counted under their flight date.
    """
    return [
        sink.upsert(
            with_month(aggregate_daily_delays(new_flights(flights))), LIVE_DELAYS
        )
    ]


def maintain_daily_weather(readings: DataFrame, sink: Sink) -> list[StreamingQuery]:
    """Maintain daily weather aggregates per airport."""
    daily_measures = daily_weather(standardize(readings, WEATHER))
    return [sink.upsert(with_month(daily_measures, "weather_date"), LIVE_WEATHER)]
