"""Enrich anomaly alerts with weather, the main delay cause and the most affected airline."""

from __future__ import annotations

from pyspark.sql import DataFrame

from offblock.anomalies.spikes import DEFAULT_RULE, SpikeRule, anomaly_days
from offblock.functions.dates import to_date_id
from offblock.operators.frames import aggregate, derive, add_pushdown_barrier
from offblock.reports.filters import Period, filter_flights
from offblock.sources.scratch import materialize
from offblock.warehouse.schema import CAUSE_COLUMNS

_AIRPORT_DAY_KEYS = ["airport_id", "date_id"]


def anomaly_context(
    flights: DataFrame,
    weather: DataFrame,
    period: Period | None = None,
    airport: str | None = None,
    rule: SpikeRule = DEFAULT_RULE,
) -> DataFrame:
    """Return anomalous days with precipitation, wind, cancellations, main cause and top airline.

    Causes and airlines are ranked by total delay minutes. Ties are broken by ``CAUSE_COLUMNS``
    order and by lowest airline id, respectively.
    """
    anomalies = anomaly_days(flights, period, airport, rule)
    alerts = materialize(derive(anomalies, date_id=to_date_id("flight_date")), "alerts")
    departures = filter_flights(flights, period).withColumnsRenamed(
        {"dep_airport_id": "airport_id", "flight_date_id": "date_id"}
    )
    airline_totals = aggregate(
        add_pushdown_barrier(
            departures.join(alerts, _AIRPORT_DAY_KEYS, "left_semi"), _AIRPORT_DAY_KEYS
        ),
        [*_AIRPORT_DAY_KEYS, "airline_id"],
        cancelled="count_if(cancelled)",
        delay_minutes="coalesce(sum(dep_delay_min), 0)",
        **{
            cause: f"coalesce(sum({column}), 0)"
            for cause, column in CAUSE_COLUMNS.items()
        },
    )
    max_minutes = f"greatest({', '.join(f'sum({cause})' for cause in CAUSE_COLUMNS)})"
    when_clauses = " ".join(
        f"WHEN sum({cause}) THEN '{cause}'" for cause in CAUSE_COLUMNS
    )
    agg_exprs = {
        "num_cancelled": "sum(cancelled)",
        "main_cause": f"if({max_minutes} > 0, CASE {max_minutes} {when_clauses} END, NULL)",
        "top_airline_id": "min_by(airline_id, struct(-delay_minutes, airline_id))",
    }
    return (
        alerts.join(weather, _AIRPORT_DAY_KEYS, "left")
        .join(
            aggregate(airline_totals, _AIRPORT_DAY_KEYS, **agg_exprs),
            _AIRPORT_DAY_KEYS,
            "left",
        )
        .select("airport_id", "flight_date", "z_score", "prcp", "wspd", *agg_exprs)
        .transform(derive, prcp="double(prcp)", wspd="double(wspd)")
    )
