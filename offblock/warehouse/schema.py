"""Star schema definitions and quarantine tables for rows that violate its constraints."""

from __future__ import annotations

from offblock.functions.delays import DELAY_CAUSES
from offblock.sources.tables import Table
from offblock.staging.schema import STG_AIRPORTS, STG_FLIGHTS, STG_WEATHER

# Maximum string lengths, in characters, that downstream consumers can rely on.
MAX_ID_LENGTH = 50
MAX_TAIL_LENGTH = 20
MAX_LABEL_LENGTH = 10

DELAY_TYPE = "decimal(6,2)"
CAUSE_COLUMNS = {cause: f"{cause}_delay_min" for cause in DELAY_CAUSES}
WEATHER_MEASURES = ("tavg", "prcp", "wspd")

DIM_DATE = Table(
    "dim_date",
    {
        "date_id": "int",
        "full_date": "date",
        "year": "int",
        "month": "int",
        "day": "int",
        "day_of_week": "int",
        "day_name": "string",
        "week_of_year": "int",
        "is_weekend": "boolean",
    },
    key=("date_id",),
)
DIM_AIRPORT = Table(
    "dim_airport",
    {**STG_AIRPORTS.columns, "latitude": "decimal(9,6)", "longitude": "decimal(9,6)"},
    key=("airport_id",),
)
DIM_AIRLINE = Table(
    "dim_airline",
    {"airline_id": "string", "airline_name": "string"},
    key=("airline_id",),
)
DIM_WEATHER = Table(
    "dim_weather",
    {
        "weather_id": "bigint",
        "airport_id": "string",
        "date_id": "int",
        "tavg": "decimal(5,2)",
        "prcp": "decimal(6,2)",
        "wspd": "decimal(5,2)",
    },
    key=("airport_id", "date_id"),
)
# Reports filter by date (partition pruning) and by airport and airline (row group skipping).
FACT_FLIGHTS = Table(
    "fact_flights",
    {
        "flight_id": "bigint",
        "flight_date_id": "int",
        "dep_airport_id": "string",
        "arr_airport_id": "string",
        "airline_id": "string",
        "weather_id": "bigint",
        "tail_number": "string",
        "dep_time_label": "string",
        "dep_delay_min": DELAY_TYPE,
        "arr_delay_min": DELAY_TYPE,
        "cancelled": "boolean",
        "diverted": "boolean",
        "is_delayed_15": "boolean",
        **dict.fromkeys(CAUSE_COLUMNS.values(), DELAY_TYPE),
    },
    key=("flight_id",),
    partition_by="flight_date_id",
    sort_by=("dep_airport_id", "airline_id"),
)
STAR_TABLES = (DIM_DATE, DIM_AIRPORT, DIM_AIRLINE, DIM_WEATHER, FACT_FLIGHTS)

# Non-nullable columns.
REQUIRED_FACT_COLUMNS = (
    "flight_id",
    "flight_date_id",
    "dep_airport_id",
    "airline_id",
    "cancelled",
    "diverted",
    "is_delayed_15",
)
REQUIRED_WEATHER_COLUMNS = ("weather_id", *DIM_WEATHER.key)


def define_rejects_table(name: str, staging_table: Table) -> Table:
    """Define a quarantine table with one row for each invalid column of a staged row."""
    columns = {**staging_table.columns, "column_name": "string", "reason": "string"}
    return Table(name, columns, key=(*staging_table.key, "column_name"))


REJECTED_AIRPORTS = define_rejects_table("rejected_airports", STG_AIRPORTS)
REJECTED_WEATHER = define_rejects_table("rejected_weather", STG_WEATHER)
REJECTED_FLIGHTS = define_rejects_table("rejected_flights", STG_FLIGHTS)
UNMERGED_WEATHER = define_rejects_table("unmerged_weather", STG_WEATHER)
UNMERGED_FLIGHTS = define_rejects_table("unmerged_flights", STG_FLIGHTS)
