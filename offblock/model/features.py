"""Model features: route, calendar, weather and departure slot congestion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from offblock.errors import require_columns
from offblock.functions.dates import day_of_week, from_date_id, is_weekend, to_date_id
from offblock.functions.delays import is_late
from offblock.functions.logic import all_not_null
from offblock.operators.frames import aggregate, derive, ensure_min_partitions
from offblock.sources.scratch import materialize
from offblock.staging.enrichment import with_departure_weather
from offblock.warehouse.facts import COPIED_COLUMN_SOURCES
from offblock.warehouse.schema import WEATHER_MEASURES

ROUTE_FEATURES = ("dep_airport_id", "arr_airport_id", "airline_id", "dep_time_label")
CATEGORICAL = (*ROUTE_FEATURES, "month", "day_of_week", "is_weekend")
NUMERIC = (*WEATHER_MEASURES, "slot_departures")
FEATURES = (*CATEGORICAL, *NUMERIC)

SLOT_KEYS = ["flight_date_id", "dep_airport_id", "dep_time_label"]


def get_complete_flights(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Join flights to weather and add ``label``, dropping rows with null route, weather or label."""
    require_columns(
        flights,
        ["flight_id", "flight_date_id", *ROUTE_FEATURES, "weather_id", "is_delayed_15"],
        "flights",
    )
    require_columns(weather, ["weather_id", *WEATHER_MEASURES], "weather")
    complete_weather = weather.filter(all_not_null(WEATHER_MEASURES)).selectExpr(
        "weather_id",
        *(f"double({measure}) AS {measure}" for measure in WEATHER_MEASURES),
    )
    return (
        flights.filter(all_not_null([*ROUTE_FEATURES, "is_delayed_15"]))
        .join(complete_weather, "weather_id")
        .selectExpr(
            "flight_id",
            "flight_date_id",
            *ROUTE_FEATURES,
            *WEATHER_MEASURES,
            "int(is_delayed_15) AS label",
        )
    )


def training_features(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Return one row of ``FEATURES`` and ``label`` per complete flight in the warehouse."""
    complete_flights = get_complete_flights(flights, weather)
    features = complete_flights.join(departure_slots(complete_flights), SLOT_KEYS)
    return features.selectExpr("flight_id", "flight_date_id", *FEATURES, "label")


def staged_features(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Build the model features from staged flights and weather that have not been loaded yet."""
    complete_flights = (
        with_departure_weather(flights, weather)
        .selectExpr(
            "line_no",
            "flight_date",
            f"{to_date_id('flight_date')} AS flight_date_id",
            *(f"{COPIED_COLUMN_SOURCES[name]} AS {name}" for name in ROUTE_FEATURES),
            *WEATHER_MEASURES,
            f"int({is_late('dep_delay')}) AS label",
        )
        .filter(all_not_null([*ROUTE_FEATURES, *WEATHER_MEASURES]))
    )
    return complete_flights.join(departure_slots(complete_flights), SLOT_KEYS)


def departure_slots(flights: DataFrame) -> DataFrame:
    """Compute calendar and congestion features per slot, to join to flights on ``SLOT_KEYS``.

    A window count would cause skew by sending all flights in a hub's slot to one task.
    """
    flight_date = from_date_id("flight_date_id")
    slots = aggregate(
        flights,
        SLOT_KEYS,
        month=f"month({flight_date})",
        day_of_week=day_of_week(flight_date),
        is_weekend=is_weekend(flight_date),
        slot_departures="count(*)",
    )
    return materialize(slots, "slots")


def aggregate_to_cells(features: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate flights into cells: one row per group with ``num_flights`` and ``delayed_flights``.

    These counts are sufficient for fitting and evaluation.
    """
    return aggregate(
        features, group_cols, num_flights="count(*)", delayed_flights="sum(label)"
    )


def as_single_flight_cells(features: DataFrame) -> DataFrame:
    """Treat each flight as its own cell. Too few share all feature values to justify a shuffle."""
    return derive(features, num_flights="1L", delayed_flights="bigint(label)")


def materialize_cells(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Materialize the training features to scratch storage and return one cell per flight."""
    features = training_features(ensure_min_partitions(flights), weather).drop(
        "flight_id"
    )
    return as_single_flight_cells(materialize(features, "cells"))
