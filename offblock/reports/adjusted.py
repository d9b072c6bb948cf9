"""Airline delays adjusted for departure airport and date.

Delay is modelled as the overall mean plus an airline effect and an airport-day effect, with a
unit ridge penalty on all effects. Given the airline effects, each airport-day effect equals its
residual sum divided by (flight count + 1). Substituting this gives a linear system with one
unknown per airline, which the conjugate gradient method solves in about ten iterations. Vectors
are stored as DataFrames, so only a few aggregates are collected to the driver, and the
airline-by-airline matrix is never built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from offblock.errors import UnusableDataError
from offblock.functions.measures import mean_of_total
from offblock.operators.frames import aggregate, cached, derive
from offblock.reports.filters import Period, filter_flights
from offblock.sources.scratch import Workspace, materialize
from offblock.warehouse.facts import WEATHER_JOIN_KEY

# Convergence threshold for the largest absolute preconditioned residual, in minutes.
_TOLERANCE = 1e-10
_AIRPORT_DAY = f"OVER (PARTITION BY {', '.join(WEATHER_JOIN_KEY)})"


def adjusted_airline_delay(
    flights: DataFrame, period: Period | None = None
) -> DataFrame:
    """Return each airline's mean delay, both unadjusted and adjusted for airport-day effects."""
    daily_totals = aggregate(
        filter_flights(flights, period).filter("dep_delay_min IS NOT NULL"),
        [*WEATHER_JOIN_KEY, "airline_id"],
        flights="count(*)",
        minutes="sum(dep_delay_min)",
    )
    # Caching after the window keeps its partitioning and order, so the solver iterations do not
    # shuffle or sort this DataFrame again.
    daily_totals = derive(
        daily_totals,
        day_flights=f"sum(flights) {_AIRPORT_DAY}",
        day_minutes=f"double(sum(minutes) {_AIRPORT_DAY})",
    )
    with cached(daily_totals), Workspace(flights.sparkSession, "effects") as workspace:
        airline_stats = workspace.keep(_aggregate_by_airline(daily_totals))
        overall_mean = _flight_weighted_mean(airline_stats, "avg_dep_delay")
        effects = _solve_airline_effects(
            daily_totals,
            derive(airline_stats, residual=f"minutes - {overall_mean} * share"),
            workspace,
        )
        adjusted_expr = f"{overall_mean} + effect - {_flight_weighted_mean(effects, 'effect')} AS adjusted_delay"
        result = effects.selectExpr(
            "airline_id", "num_flights", "avg_dep_delay", adjusted_expr
        )
        return materialize(result, "adjusted-delays")


def _aggregate_by_airline(daily_totals: DataFrame) -> DataFrame:
    return aggregate(
        derive(daily_totals, day_share="flights / (day_flights + 1)"),
        ["airline_id"],
        num_flights="sum(flights)",
        avg_dep_delay=mean_of_total("sum(minutes)", "sum(flights)"),
        minutes="sum(double(minutes) - day_share * day_minutes)",
        share="sum(day_share)",
        diagonal="1 + sum(flights * (1 - day_share))",
    )


def _flight_weighted_mean(airline_stats: DataFrame, column: str) -> str:
    """Return the mean of ``column``, weighted by flight count, as a SQL literal."""
    mean = airline_stats.selectExpr(
        f"sum({column} * num_flights) / sum(num_flights)"
    ).first()[0]
    return f"({mean or 0.0!r}D)"


def _solve_airline_effects(
    daily_totals: DataFrame, airline_stats: DataFrame, workspace: Workspace
) -> DataFrame:
    """Solve for each airline's ``effect`` using the preconditioned conjugate gradient method."""
    state = derive(airline_stats, effect="0D", direction="0D")
    prev_sq_norm = 1.0
    norms = (
        "sum(residual * residual / diagonal)",
        "coalesce(max(abs(residual / diagonal)), 0)",
    )
    # Exact arithmetic needs at most one iteration per unknown; rounding error can add a few more.
    for _ in range(10 * airline_stats.count() + 10):
        sq_norm, max_residual = state.selectExpr(*norms).first()
        if max_residual <= _TOLERANCE:
            return state
        next_direction = (
            f"residual / diagonal + {sq_norm / prev_sq_norm!r}D * direction"
        )
        state = workspace.keep(
            _with_matrix_vector_product(
                daily_totals, derive(state, direction=next_direction)
            )
        )
        step = f"{sq_norm / state.selectExpr('sum(direction * product)').first()[0]!r}D"
        state = derive(
            state,
            effect=f"effect + {step} * direction",
            residual=f"residual - {step} * product",
        ).drop("product")
        prev_sq_norm = sq_norm
    raise UnusableDataError("The airline effects did not converge.")


def _with_matrix_vector_product(daily_totals: DataFrame, state: DataFrame) -> DataFrame:
    """Add a ``product`` column: the system matrix multiplied by the ``direction`` vector."""
    day_effect = f"sum(flights * direction) {_AIRPORT_DAY} / (day_flights + 1)"
    terms = daily_totals.join(state.select("airline_id", "direction"), "airline_id")
    terms = derive(terms, term=f"flights * (direction - {day_effect})")
    sums = aggregate(terms, ["airline_id"], product="sum(term)")
    return derive(state.join(sums, "airline_id"), product="product + direction")
