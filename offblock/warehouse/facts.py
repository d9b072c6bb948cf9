"""Flight facts, derived from staged flights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from offblock.sources.feeds import FLIGHTS
from offblock.warehouse.constraints import (
    Checked,
    fits,
    max_length,
    not_null,
    references,
)
from offblock.warehouse.schema import (
    DELAY_TYPE,
    MAX_ID_LENGTH,
    MAX_LABEL_LENGTH,
    MAX_TAIL_LENGTH,
)

# Maps each fact column to its source column in staging.
COPIED_COLUMN_SOURCES = {
    "flight_date_id": "date_id",
    "dep_airport_id": "dep_airport",
    "arr_airport_id": "arr_airport",
    "airline_id": "airline",
    "tail_number": "tail_number",
    "dep_time_label": "deptime_label",
    "cancelled": "is_cancelled",
    "diverted": "is_diverted",
    "is_delayed_15": "is_delayed_15",
}
ROUNDED_COLUMN_SOURCES = {
    "dep_delay_min": "dep_delay",
    "arr_delay_min": "arr_delay",
    "carrier_delay_min": "delay_carrier",
    "weather_delay_min": "delay_weather",
    "nas_delay_min": "delay_nas",
    "security_delay_min": "delay_security",
    "late_aircraft_delay_min": "delay_lastaircraft",
}
WEATHER_JOIN_KEY = ["dep_airport_id", "flight_date_id"]


def validate_flights(
    flights: DataFrame,
    dim_airport: DataFrame,
    required_cols: Sequence[str] = FLIGHTS.keys,
) -> Checked:
    """Validate staged flights against the not-null, foreign key, length and range constraints."""
    return Checked(
        flights,
        [
            *(not_null(column) for column in required_cols),
            references("dep_airport", dim_airport, "airport_id", "unknown_airport"),
            references("arr_airport", dim_airport, "airport_id", "unknown_airport"),
            max_length("airline", MAX_ID_LENGTH),
            max_length("tail_number", MAX_TAIL_LENGTH),
            max_length("deptime_label", MAX_LABEL_LENGTH),
            *(
                fits(delay_col, DELAY_TYPE)
                for delay_col in ROUNDED_COLUMN_SOURCES.values()
            ),
        ],
    )


def to_facts(valid_flights: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Map valid flights to fact columns plus ``line_no`` and ``keep``, without surrogate keys."""
    copied = [f"{source} AS {name}" for name, source in COPIED_COLUMN_SOURCES.items()]
    rounded = [
        f"{_to_minutes(source)} AS {name}"
        for name, source in ROUNDED_COLUMN_SOURCES.items()
    ]
    return valid_flights.selectExpr("line_no", *keep, *copied, *rounded)


def _to_minutes(delay_col: str) -> str:
    # Casting a double to decimal goes through its string form, which correctly rounds 1.005 up but
    # is slow. Nearly all delays are whole minutes and can use the faster integer cast.
    int_cast = f"CAST(int({delay_col}) AS {DELAY_TYPE})"
    double_cast = f"CAST({delay_col} AS {DELAY_TYPE})"
    return f"if({delay_col} = rint({delay_col}), {int_cast}, {double_cast})"


def build_weather_lookup(dim_weather: DataFrame) -> DataFrame:
    """Return a lookup from ``WEATHER_JOIN_KEY`` to ``weather_id``."""
    return dim_weather.selectExpr(
        "airport_id AS dep_airport_id", "date_id AS flight_date_id", "weather_id"
    )


def add_weather_id(facts: DataFrame, dim_weather: DataFrame) -> DataFrame:
    """Add the ``weather_id`` for the departure airport and date, or null if there is no match."""
    return facts.join(build_weather_lookup(dim_weather), WEATHER_JOIN_KEY, "left")
