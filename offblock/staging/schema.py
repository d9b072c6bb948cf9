"""Staging table schemas."""

from __future__ import annotations

from dataclasses import replace

from offblock.sources.tables import Table

DELAYS = (
    "dep_delay",
    "arr_delay",
    "delay_carrier",
    "delay_weather",
    "delay_nas",
    "delay_security",
    "delay_lastaircraft",
)
FLAGS = ("is_cancelled", "is_diverted")
MEASURES = ("tavg", "tmin", "tmax", "prcp", "snow", "wspd")
# Maps each airport column to its departure column name in the enriched flights table.
DEPARTURE_ATTRIBUTES = {
    "name": "dep_airport_name",
    "city": "dep_city",
    "state": "dep_state",
    "country": "dep_country",
    "latitude": "dep_latitude",
    "longitude": "dep_longitude",
}

STG_FLIGHTS = Table(
    "stg_flights",
    {
        "line_no": "bigint",
        "flight_date": "date",
        "airline": "string",
        "tail_number": "string",
        "dep_airport": "string",
        "arr_airport": "string",
        "deptime_label": "string",
        "dep_hour": "int",
        **dict.fromkeys(DELAYS, "double"),
    },
    key=("line_no",),
    defaults=dict.fromkeys(("deptime_label", "dep_hour", *DELAYS[1:])),
)
STG_FLIGHTS_FLAGGED = Table(
    "stg_flights_flagged",
    {**STG_FLIGHTS.columns, **dict.fromkeys(FLAGS, "boolean")},
    key=("line_no",),
    defaults={**STG_FLIGHTS.defaults, **dict.fromkeys(FLAGS, False)},
)
STG_AIRPORTS = Table(
    "stg_airports",
    {
        "airport_id": "string",
        "name": "string",
        "city": "string",
        "state": "string",
        "country": "string",
        "latitude": "double",
        "longitude": "double",
    },
    key=("airport_id",),
    defaults=dict.fromkeys(DEPARTURE_ATTRIBUTES),
)
STG_WEATHER = Table(
    "stg_weather",
    {
        "airport_id": "string",
        "weather_date": "date",
        **dict.fromkeys(MEASURES, "double"),
    },
    key=("airport_id", "weather_date"),
    defaults=dict.fromkeys(MEASURES),
)
STG_FLIGHTS_ENRICHED = Table(
    "stg_flights_enriched",
    {
        **STG_FLIGHTS_FLAGGED.columns,
        "date_id": "int",
        "weather_airport_id": "string",
        **dict.fromkeys(MEASURES, "double"),
        **{
            name: STG_AIRPORTS.columns[source]
            for source, name in DEPARTURE_ATTRIBUTES.items()
        },
        "is_delayed_15": "boolean",
    },
    key=("line_no",),
    defaults={
        **STG_FLIGHTS_FLAGGED.defaults,
        **dict.fromkeys(
            ("weather_airport_id", *MEASURES, *DEPARTURE_ATTRIBUTES.values())
        ),
    },
)
STAGING_TABLES = (
    STG_FLIGHTS,
    STG_FLIGHTS_FLAGGED,
    STG_AIRPORTS,
    STG_WEATHER,
    STG_FLIGHTS_ENRICHED,
)


def with_extras(table: Table) -> Table:
    """Return ``table`` with an optional map of unmapped source columns, keyed by header name."""
    return replace(table, optional={"extra_columns": "map<string, string>"})
