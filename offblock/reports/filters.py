"""Date range, airport and airline filters for reports, and the available filter options."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from offblock.functions.dates import date_id_of, from_date_id
from offblock.functions.fields import FIRST_YEAR, LAST_YEAR
from offblock.functions.logic import records
from offblock.operators.frames import aggregate_to_rows, derive


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``start`` to ``end``.

    The range is empty if either bound is missing, e.g. from a partially filled date picker.
    """

    start: date | None
    end: date | None

    @classmethod
    def of(cls, start: str | None, end: str | None) -> Period:
        """Create a period from two ISO date strings."""
        return cls(
            *(date.fromisoformat(bound) if bound else None for bound in (start, end))
        )

    @classmethod
    def open_ended(cls, start: date | None, end: date | None) -> Period | None:
        """Create a period, treating a missing bound as no limit. Return None if neither is set."""
        if start is None and end is None:
            return None
        return cls(start or date(FIRST_YEAR, 1, 1), end or date(LAST_YEAR, 12, 31))

    def holds(self, date_id: str) -> str:
        """Return a SQL predicate that checks whether a YYYYMMDD date key is in the period."""
        if self.start is None or self.end is None:
            return "false"
        return f"{date_id} >= {date_id_of(self.start)} AND {date_id} <= {date_id_of(self.end)}"


def filter_flights(
    flights: DataFrame,
    period: Period | None = None,
    airport: str | None = None,
    airline: str | None = None,
) -> DataFrame:
    """Filter flights by an optional period, departure airport and airline.

    The period filters on the fact table's date key, which enables partition pruning without a
    join to the date dimension. Unset filters add nothing to the query plan.
    """
    if period is not None:
        flights = flights.filter(period.holds("flight_date_id"))
    if airport is not None:
        flights = flights.filter(flights.dep_airport_id == airport)
    if airline is not None:
        flights = flights.filter(flights.airline_id == airline)
    return flights


def filter_options(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the airport, airline, time slot and date bound options, numbered within each kind."""
    option_structs = records(
        {"kind": f"'{kind}'", "option_value": column}
        for kind, column in {
            "airline": "airline_id",
            "dep_time_label": "dep_time_label",
        }.items()
    )
    categories = flights.selectExpr(f"inline({option_structs})").distinct()
    date_bounds = (
        {
            "kind": f"'{kind}'",
            "option_value": f"string({from_date_id(f'{agg}(flight_date_id)')})",
        }
        for kind, agg in {"start_date": "min", "end_date": "max"}.items()
    )
    flight_options = categories.unionByName(
        aggregate_to_rows(flights, [], date_bounds)
    ).dropna()
    options = airports.selectExpr(
        "'airport' AS kind",
        "airport_id AS option_value",
        "concat_ws(' \N{EN DASH} ', airport_id, name) AS option_label",
    ).unionByName(derive(flight_options, option_label="option_value"))
    return derive(
        options, sort_no="row_number() OVER (PARTITION BY kind ORDER BY option_value)"
    )
