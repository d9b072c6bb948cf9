"""Uniqueness, foreign key, not-null and length checks on the stored star schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from offblock.operators.frames import aggregate, union_all
from offblock.sources.scratch import materialize
from offblock.sources.tables import Table
from offblock.warehouse import schema
from offblock.warehouse.constraints import (
    Checked,
    Constraint,
    max_length,
    not_null,
    references,
)


def audit_constraints(
    flights: DataFrame,
    weather: DataFrame,
    airports: DataFrame,
    airlines: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """Count constraint violations by table, column and reason. A fresh load has no violations."""

    def foreign_key(column: str, dimension: DataFrame, entity: str) -> Constraint:
        keys = materialize(dimension.select(f"{entity}_id").distinct(), "keys")
        return references(column, keys, f"{entity}_id", f"unknown_{entity}")

    def max_id_length(column: str) -> Constraint:
        return max_length(column, schema.MAX_ID_LENGTH)

    calendar_constraints = [
        *map(not_null, schema.DIM_DATE.columns),
        max_length("day_name", schema.MAX_LABEL_LENGTH),
    ]
    weather_constraints = [
        *map(not_null, schema.REQUIRED_WEATHER_COLUMNS),
        max_id_length("airport_id"),
        foreign_key("airport_id", airports, "airport"),
        foreign_key("date_id", calendar, "date"),
    ]
    flight_constraints = [
        *map(not_null, schema.REQUIRED_FACT_COLUMNS),
        foreign_key("flight_date_id", calendar, "date"),
        foreign_key("dep_airport_id", airports, "airport"),
        foreign_key("arr_airport_id", airports, "airport"),
        foreign_key("airline_id", airlines, "airline"),
        foreign_key("weather_id", weather, "weather"),
        *map(max_id_length, ("dep_airport_id", "arr_airport_id", "airline_id")),
        max_length("tail_number", schema.MAX_TAIL_LENGTH),
        max_length("dep_time_label", schema.MAX_LABEL_LENGTH),
    ]
    return union_all(
        [
            _audit_table(schema.DIM_DATE, calendar, calendar_constraints),
            _audit_table(
                schema.DIM_AIRPORT,
                airports,
                [not_null("airport_id"), max_id_length("airport_id")],
            ),
            _audit_table(
                schema.DIM_AIRLINE,
                airlines,
                [not_null("airline_id"), max_id_length("airline_id")],
            ),
            _audit_table(
                schema.DIM_WEATHER, weather, weather_constraints, ["weather_id"]
            ),
            _audit_table(schema.FACT_FLIGHTS, flights, flight_constraints),
        ]
    )


def _audit_table(
    table: Table,
    df: DataFrame,
    constraints: Sequence[Constraint],
    *alternate_keys: Sequence[str],
) -> DataFrame:
    duplicate_counts = (
        aggregate(df, key, copies="count(*)").selectExpr(
            f"'{', '.join(key)}' AS column_name",
            "'repeated_key' AS reason",
            "coalesce(sum(copies - 1), 0) AS violations",
        )
        for key in (table.key, *alternate_keys)
    )
    results = union_all([Checked(df, constraints).violations(), *duplicate_counts])
    return results.selectExpr(
        f"'{table.name}' AS table_name", "*", "violations = 0 AS passed"
    )
