"""Airline comparison reports.

Ranking windows run on aggregates for airlines with at least ``MIN_FLIGHTS`` flights, never on
flight-level rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from offblock.functions.dates import month_ordinal, to_month_id
from offblock.functions.delays import is_late
from offblock.functions.logic import all_not_null
from offblock.functions.measures import exact_mean, share_of
from offblock.operators.frames import aggregate, derive, filter_without_pushdown
from offblock.operators.numbering import with_previous_row
from offblock.reports.filters import Period, filter_flights

MIN_FLIGHTS = 200
# Maps each sort key to the metric column used for ranking.
SORT_KEYS = {
    "dep_delay": "avg_dep_delay",
    "delay_rate": "delay_rate",
    "cxl_rate": "cxl_rate",
}
DEFAULT_SORT_KEY = "dep_delay"


def airline_performance(
    flights: DataFrame,
    period: Period | None = None,
    sort_by: str = DEFAULT_SORT_KEY,
    airlines: DataFrame | None = None,
) -> DataFrame:
    """Rank airlines by mean delay, delay rate and cancellation rate, worst first by ``sort_by``.

    An unknown sort key falls back to mean delay. If the ``airlines`` dimension is provided, an
    ``airline_name`` column is added, defaulting to the airline ID when the name is missing.
    """
    stats = aggregate(
        filter_flights(flights, period),
        ["airline_id"],
        num_flights="count(*)",
        avg_dep_delay=exact_mean("dep_delay_min"),
        delayed_15="count_if(is_delayed_15)",
        num_cancelled="count_if(cancelled)",
        delay_rate=share_of("is_delayed_15"),
        cxl_rate=share_of("cancelled"),
    ).filter(f"num_flights >= {MIN_FLIGHTS}")
    if airlines is not None:
        stats = stats.join(
            airlines.select("airline_id", "airline_name"), "airline_id", "left"
        )
        stats = derive(stats, airline_name="coalesce(airline_name, airline_id)")
    rank_exprs = {f"rank_{key}": _rank(metric) for key, metric in SORT_KEYS.items()}
    sort_key = sort_by if sort_by in SORT_KEYS else DEFAULT_SORT_KEY
    return derive(stats, **rank_exprs).orderBy(f"rank_{sort_key}")


def monthly_ranking(flights: DataFrame, period: Period | None = None) -> DataFrame:
    """Rank airlines by mean delay within each month and add the month-over-month rank change."""
    monthly_stats = aggregate(
        derive(filter_flights(flights, period), month_id=to_month_id("flight_date_id")),
        ["month_id", "airline_id"],
        num_flights="count(*)",
        avg_dep_delay=exact_mean("dep_delay_min"),
        delay_rate=share_of("is_delayed_15"),
        cxl_rate=share_of("cancelled"),
    )
    eligible = (
        derive(
            monthly_stats, all_flights="sum(num_flights) OVER (PARTITION BY airline_id)"
        )
        .filter(f"all_flights >= {MIN_FLIGHTS}")
        .drop("all_flights")
    )
    ranked = derive(
        eligible, delay_rank=_rank("avg_dep_delay", "PARTITION BY month_id")
    )
    prev_month_window = (
        f"PARTITION BY airline_id ORDER BY {month_ordinal('month_id')} "
        "RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    )
    return derive(
        ranked, rank_change=f"delay_rank - max(delay_rank) OVER ({prev_month_window})"
    )


def _rank(metric: str, partition_clause: str = "") -> str:
    return f"row_number() OVER ({partition_clause} ORDER BY {metric} DESC NULLS LAST, airline_id)"


def knock_on_delays(staged_flights: DataFrame) -> DataFrame:
    """Compare each airline's departure delays after late and on-time inbound arrivals.

    A turnaround is two consecutive same-day legs of one aircraft, the second departing from the
    first's arrival airport. Requires staged flights because the fact table has no departure hour.
    """
    partition_keys = ["tail_number", "airline", "flight_date"]
    sort_keys = ["dep_hour", "line_no"]
    lag_columns = ["arr_airport", "arr_delay"]
    legs = filter_without_pushdown(
        staged_flights, all_not_null(["tail_number", "dep_hour"])
    ).select(*partition_keys, *sort_keys, *lag_columns, "dep_airport", "dep_delay")
    turnarounds = with_previous_row(
        legs, partition_keys, sort_keys, lag_columns
    ).filter(
        f"previous.arr_airport = dep_airport AND {all_not_null(['previous.arr_delay', 'dep_delay'])}"
    )
    return aggregate(
        derive(turnarounds, inbound_late=is_late("previous.arr_delay")),
        ["airline", "inbound_late"],
        num_turns="count(*)",
        avg_inbound_delay="avg(previous.arr_delay)",
        avg_next_dep_delay="avg(dep_delay)",
        next_delay_rate=share_of(is_late("dep_delay")),
    )
