"""Departure delay reports by day, cause, route and time slot congestion."""

from __future__ import annotations

from pyspark.sql import DataFrame

from offblock.functions.dates import from_date_id, to_date_id, to_month_id
from offblock.functions.measures import EPSILON, exact_mean, mean_of_total, share_of
from offblock.operators.frames import aggregate, aggregate_to_rows, derive
from offblock.reports.filters import Period, filter_flights
from offblock.warehouse.schema import CAUSE_COLUMNS

HISTOGRAM_BINS = 40


def delay_overview(
    flights: DataFrame,
    period: Period | None = None,
    airport: str | None = None,
    airline: str | None = None,
) -> DataFrame:
    """Return the daily mean departure delay and delay rate, sorted by date.

    Flights with a null delay count towards the rate's denominator but are excluded from the mean.
    """
    daily_stats = aggregate(
        filter_flights(flights, period, airport, airline),
        ["flight_date_id"],
        flight_date=from_date_id("flight_date_id"),
        avg_dep_delay=exact_mean("dep_delay_min"),
        num_flights="count(*)",
        delayed_15="count_if(is_delayed_15)",
        delay_rate=share_of("is_delayed_15"),
    )
    return daily_stats.drop("flight_date_id").orderBy("flight_date")


def overview_from_cube(
    cube: DataFrame,
    period: Period | None = None,
    airport: str | None = None,
    airline: str | None = None,
) -> DataFrame:
    """Read ``delay_overview`` results from the pre-aggregated cube, avoiding a fact table scan."""
    daily_stats = cube.filter(
        cube.dep_airport_id.eqNullSafe(airport) & cube.airline_id.eqNullSafe(airline)
    )
    if period is not None:
        daily_stats = daily_stats.filter(period.holds(to_date_id("flight_date")))
    metric_columns = ("avg_dep_delay", "num_flights", "delayed_15", "delay_rate")
    return daily_stats.select("flight_date", *metric_columns).orderBy("flight_date")


def delay_histogram(
    flights: DataFrame,
    period: Period | None = None,
    airport: str | None = None,
    airline: str | None = None,
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Return an equal-width histogram of daily mean delays, omitting empty bins.

    Each bin includes its lower edge; the last bin also includes its upper edge.
    """
    if bins < 1:
        raise ValueError("A histogram needs at least one bin.")
    means = (
        delay_overview(flights, period, airport, airline)
        .select("avg_dep_delay")
        .dropna()
    )
    bin_width = f"(max(avg_dep_delay) - min(avg_dep_delay)) / {bins}"
    bin_spec = aggregate(
        means, [], axis=f"struct(min(avg_dep_delay) AS low, {bin_width} AS width)"
    )
    position = (
        f"coalesce(try_divide(avg_dep_delay - axis.low, axis.width), 0) + {EPSILON}"
    )
    binned = derive(
        means.withColumn("axis", bin_spec.scalar()),
        bin_no=f"least(int({position}), {bins - 1})",
    )
    bin_edges = {
        "bin_start": "axis.low + bin_no * axis.width",
        "bin_end": "axis.low + (bin_no + 1) * axis.width",
    }
    counts = aggregate(
        derive(binned, **bin_edges), ["bin_no", *bin_edges], num_days="count(*)"
    )
    return counts.orderBy("bin_no")


def delay_causes(flights: DataFrame, period: Period | None = None) -> DataFrame:
    """Return each airline's monthly delay minutes, broken down by the five recorded causes."""
    minutes = {
        cause: f"coalesce(sum({column}), 0)" for cause, column in CAUSE_COLUMNS.items()
    }
    total_minutes = f"double({' + '.join(minutes.values())})"
    cause_metrics = (
        {
            "cause": f"'{cause}'",
            "delay_minutes": f"double({minutes[cause]})",
            "affected_flights": f"count_if({column} > 0)",
            "minutes_share": f"try_divide(double({minutes[cause]}), {total_minutes})",
        }
        for cause, column in CAUSE_COLUMNS.items()
    )
    with_month = derive(
        filter_flights(flights, period), month_id=to_month_id("flight_date_id")
    )
    return aggregate_to_rows(with_month, ["month_id", "airline_id"], cause_metrics)


def route_performance(flights: DataFrame, period: Period | None = None) -> DataFrame:
    """Return metrics per airline and origin-destination pair, plus the route-wide delay rate."""
    airline_route_stats = aggregate(
        filter_flights(flights, period).filter("arr_airport_id IS NOT NULL"),
        ["dep_airport_id", "arr_airport_id", "airline_id"],
        num_flights="count(*)",
        avg_dep_delay=exact_mean("dep_delay_min"),
        avg_arr_delay=exact_mean("arr_delay_min"),
        delay_rate=share_of("is_delayed_15"),
        cxl_rate=share_of("cancelled"),
        div_rate=share_of("diverted"),
        delayed="count_if(is_delayed_15)",
    )
    route_window = "OVER (PARTITION BY dep_airport_id, arr_airport_id)"
    route_rate = f"sum(delayed) {route_window} / sum(num_flights) {route_window}"
    return derive(airline_route_stats, route_delay_rate=route_rate).drop("delayed")


def congestion_profile(flights: DataFrame, period: Period | None = None) -> DataFrame:
    """Aggregate delays by time slot and number of departures in the same airport, day and slot."""
    slot_stats = aggregate(
        filter_flights(flights, period).filter("dep_time_label IS NOT NULL"),
        ["flight_date_id", "dep_airport_id", "dep_time_label"],
        slot_departures="count(*)",
        delay_minutes="sum(dep_delay_min)",
        known_delays="count(dep_delay_min)",
        delayed="count_if(is_delayed_15)",
    )
    return aggregate(
        slot_stats,
        ["dep_time_label", "slot_departures"],
        num_slots="count(*)",
        num_flights="sum(slot_departures)",
        avg_dep_delay=mean_of_total("sum(delay_minutes)", "sum(known_delays)"),
        delay_rate="sum(delayed) / sum(slot_departures)",
    )
