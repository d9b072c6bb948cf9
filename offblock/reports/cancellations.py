"""Cancellation and diversion rates in long format, for grouped bar charts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from offblock.functions.measures import share_of
from offblock.operators.frames import aggregate_to_rows, union_all
from offblock.reports.filters import Period, filter_flights

MIN_FLIGHTS = 50
METRICS = {"Cancellation Rate": "cancelled", "Diversion Rate": "diverted"}


def rates_by_airport(
    flights: DataFrame, period: Period | None = None, airline: str | None = None
) -> DataFrame:
    """Return rates per departure airport with at least ``MIN_FLIGHTS`` flights, sorted by ID."""
    rates = _compute_rates(
        filter_flights(flights, period, airline=airline), "dep_airport_id"
    )
    return rates.orderBy("category", "metric")


def rates_by_airline(
    flights: DataFrame, period: Period | None = None, airport: str | None = None
) -> DataFrame:
    """Return rates per airline with at least ``MIN_FLIGHTS`` flights, sorted by ID."""
    rates = _compute_rates(
        filter_flights(flights, period, airport=airport), "airline_id"
    )
    return rates.orderBy("category", "metric")


def rate_charts(
    flights: DataFrame,
    period: Period | None = None,
    airport: str | None = None,
    airline: str | None = None,
) -> DataFrame:
    """Return the union of the per-airport and per-airline rates, labelled by ``chart``.

    Each chart ignores the filter on its own grouping column, which would reduce it to one category.
    """
    charts = {
        "airport": _compute_rates(
            filter_flights(flights, period, airline=airline), "dep_airport_id"
        ),
        "airline": _compute_rates(
            filter_flights(flights, period, airport=airport), "airline_id"
        ),
    }
    return union_all(
        rates.selectExpr(f"'{name}' AS chart", "*") for name, rates in charts.items()
    )


def _compute_rates(flights: DataFrame, group_key: str) -> DataFrame:
    metrics = (
        {
            "metric": f"'{metric}'",
            "num_flights": "count(*)",
            "num_affected": f"count_if({flag})",
            "rate": share_of(flag),
        }
        for metric, flag in METRICS.items()
    )
    rates = aggregate_to_rows(
        flights.withColumnRenamed(group_key, "category"), ["category"], metrics
    )
    return rates.filter(f"num_flights >= {MIN_FLIGHTS}")
