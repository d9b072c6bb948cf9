"""Enrich flights with a date key, departure weather, airport attributes and a delay flag."""

from __future__ import annotations

from pyspark.sql import DataFrame

from offblock.functions.dates import to_date_id
from offblock.functions.delays import is_late
from offblock.operators.frames import derive
from offblock.sources.tables import Store
from offblock.sources.task_sizes import bounded_tasks
from offblock.staging.schema import (
    DEPARTURE_ATTRIBUTES,
    MEASURES,
    STG_AIRPORTS,
    STG_FLIGHTS_ENRICHED,
    STG_FLIGHTS_FLAGGED,
    STG_WEATHER,
    with_extras,
)


def with_date_id_and_delay_flag(flights: DataFrame) -> DataFrame:
    """Add ``date_id`` and ``is_delayed_15``, the derived columns that require no join."""
    return derive(
        flights, date_id=to_date_id("flight_date"), is_delayed_15=is_late("dep_delay")
    )


def with_departure_weather(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Add the departure airport's daily weather. ``weather_airport_id`` is null if unmatched."""
    departure_weather = weather.selectExpr(
        "airport_id AS dep_airport",
        "weather_date AS flight_date",
        "airport_id AS weather_airport_id",
        *MEASURES,
    )
    return flights.join(departure_weather, ["dep_airport", "flight_date"], "left")


def with_departure_airport(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add the departure airport's name, location and coordinates."""
    attributes = [
        f"{source} AS {alias}" for source, alias in DEPARTURE_ATTRIBUTES.items()
    ]
    departure_airports = airports.selectExpr("airport_id AS dep_airport", *attributes)
    return flights.join(departure_airports, "dep_airport", "left")


def enrich(flights: DataFrame, weather: DataFrame, airports: DataFrame) -> DataFrame:
    """Add departure weather, airport attributes, the date key and the delay flag to flights.

    The row count is preserved because staged weather and airports are unique per join key.
    """
    joined = with_departure_airport(with_departure_weather(flights, weather), airports)
    return with_date_id_and_delay_flag(joined)


def enrich_flights(staging: Store) -> None:
    """Rebuild the enriched staging table from the flagged flights, weather and airports."""
    flights = staging.read(with_extras(STG_FLIGHTS_FLAGGED))
    enriched = enrich(flights, staging.read(STG_WEATHER), staging.read(STG_AIRPORTS))
    # If the weather table is too large to broadcast, the join shuffles and sorts all flights.
    with bounded_tasks(staging.spark, shuffled=flights):
        staging.write(with_extras(STG_FLIGHTS_ENRICHED), enriched)
