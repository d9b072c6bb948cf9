"""Reports on the relationship between weather and flight delays."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from offblock.functions.dates import from_date_id
from offblock.functions.delays import LATE_THRESHOLD_MINUTES, is_late
from offblock.functions.logic import all_not_null, records
from offblock.functions.measures import correlation, mean_of_total, snap_to_whole
from offblock.operators.frames import aggregate, map_columns
from offblock.reports.filters import Period, filter_flights
from offblock.warehouse.facts import WEATHER_JOIN_KEY
from offblock.warehouse.schema import WEATHER_MEASURES

MIN_FLIGHTS_PER_DAY = 10
CORRELATED_MEASURES = ("avg_dep_delay", "delay_rate", *WEATHER_MEASURES)


def weather_impact(
    flights: DataFrame,
    weather: DataFrame,
    period: Period | None = None,
    airport: str | None = None,
    late_minutes: float = LATE_THRESHOLD_MINUTES,
) -> DataFrame:
    """Return daily delay metrics and flight-weighted weather averages, ordered by date."""
    daily_df = _aggregate_daily_weather(
        filter_flights(flights, period, airport), weather, [], late_minutes
    )
    return daily_df.orderBy("flight_date")


def weather_correlation(
    flights: DataFrame,
    weather: DataFrame,
    period: Period | None = None,
    airport: str | None = None,
    late_minutes: float = LATE_THRESHOLD_MINUTES,
) -> DataFrame:
    """Return the correlation matrix of the five ``weather_impact`` measures, one row per cell."""
    daily_df = _aggregate_daily_weather(
        filter_flights(flights, period, airport), weather, [], late_minutes
    )
    # Use the same argument order for (x, y) and (y, x) so the matrix is exactly symmetric.
    measure_pairs = records(
        {"measure_x": f"'{x}'", "measure_y": f"'{y}'", "a": min(x, y), "b": max(x, y)}
        for x, y in product(CORRELATED_MEASURES, repeat=2)
    )
    matrix_df = aggregate(
        daily_df.selectExpr(f"inline({measure_pairs})"),
        ["measure_x", "measure_y"],
        correlation=correlation("a", "b"),
    )
    return map_columns(matrix_df, ["correlation"], snap_to_whole)


def weather_sensitivity(
    flights: DataFrame,
    weather: DataFrame,
    period: Period | None = None,
    late_minutes: float = LATE_THRESHOLD_MINUTES,
) -> DataFrame:
    """Correlate the daily delay rate with each weather measure, per departure airport."""
    correlations = {f"corr_{m}": correlation("delay_rate", m) for m in WEATHER_MEASURES}
    airport_stats_df = aggregate(
        _aggregate_daily_weather(
            filter_flights(flights, period), weather, ["dep_airport_id"], late_minutes
        ),
        ["dep_airport_id"],
        num_days="count(*)",
        num_flights="sum(num_flights)",
        **correlations,
    )
    return map_columns(airport_stats_df, correlations, snap_to_whole)


def _aggregate_daily_weather(
    flights: DataFrame, weather: DataFrame, group_by: Sequence[str], late_minutes: float
) -> DataFrame:
    """Aggregate delay metrics and flight-weighted weather averages by day.

    Keeps only days that have enough flights with a known delay and all three weather averages.
    Flights are pre-aggregated per weather row, so the join cost does not grow with flight volume.
    """
    flight_totals_df = aggregate(
        flights.filter("dep_delay_min IS NOT NULL"),
        [*group_by, "flight_date_id", "weather_id"],
        flights="count(*)",
        delay_minutes="sum(dep_delay_min)",
        delayed=f"count_if({is_late('dep_delay_min', late_minutes)})",
    )
    weather_means = {
        m: mean_of_total(f"sum({m} * flights)", f"sum(if({m} IS NULL, 0, flights))")
        for m in WEATHER_MEASURES
    }
    daily_df = aggregate(
        flight_totals_df.join(
            weather.select("weather_id", *WEATHER_MEASURES), "weather_id", "left"
        ),
        [*group_by, "flight_date_id"],
        flight_date=from_date_id("flight_date_id"),
        avg_dep_delay=mean_of_total("sum(delay_minutes)", "sum(flights)"),
        num_flights="sum(flights)",
        delayed_thr="sum(delayed)",
        delay_rate="sum(delayed) / sum(flights)",
        **weather_means,
    )
    has_enough_data = (
        f"num_flights >= {MIN_FLIGHTS_PER_DAY} AND {all_not_null(WEATHER_MEASURES)}"
    )
    return daily_df.filter(has_enough_data).drop("flight_date_id")


def state_punctuality(
    flights: DataFrame, weather: DataFrame, airports: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return punctuality metrics by departure state, weekday and weather (wet, dry or unknown)."""
    airport_daily_df = aggregate(
        flights,
        [*WEATHER_JOIN_KEY, "weather_id"],
        flights="count(*)",
        delay_minutes="sum(dep_delay_min)",
        known_delays="count(dep_delay_min)",
        delayed="count_if(is_delayed_15)",
        cancelled="count_if(cancelled)",
    )
    locations_df = airports.selectExpr(
        "airport_id AS dep_airport_id", "country", "state"
    )
    weekdays_df = calendar.selectExpr("date_id AS flight_date_id", "day_name")
    weather_kinds_df = weather.selectExpr(
        "weather_id", "if(prcp > 0, 'wet', 'dry') AS weather_kind"
    )
    enriched_df = (
        airport_daily_df.join(locations_df, "dep_airport_id", "left")
        .join(weekdays_df, "flight_date_id", "left")
        .join(weather_kinds_df, "weather_id", "left")
        .fillna("unknown", "weather_kind")
    )
    return aggregate(
        enriched_df,
        ["country", "state", "day_name", "weather_kind"],
        num_flights="sum(flights)",
        avg_dep_delay=mean_of_total("sum(delay_minutes)", "sum(known_delays)"),
        delay_rate="sum(delayed) / sum(flights)",
        cxl_rate="sum(cancelled) / sum(flights)",
    )
