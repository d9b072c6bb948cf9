"""Daily marts: small aggregate tables that dashboards query instead of scanning flights."""

from __future__ import annotations

from pyspark.sql import DataFrame

from offblock.concurrency import run_concurrently
from offblock.functions.dates import from_date_id, to_date_id
from offblock.functions.delays import is_late
from offblock.functions.measures import exact_mean, mean_of_total, share_of
from offblock.operators.frames import aggregate, derive, to_aliased_columns
from offblock.sources.tables import Store, Table
from offblock.staging.schema import STG_FLIGHTS, STG_FLIGHTS_FLAGGED
from offblock.warehouse.schema import FACT_FLIGHTS

DELAY_METRICS = {
    "total_flights": "bigint",
    "avg_dep_delay_min": "double",
    "delayed_15_count": "bigint",
    "delayed_15_rate": "double",
}
CANCELLATION_METRICS = {
    "total_flights": "bigint",
    "cancelled_count": "bigint",
    "diverted_count": "bigint",
    "cancelled_rate": "double",
    "diverted_rate": "double",
}
_AIRPORT_DAY_COLUMNS = {
    "date_id": "int",
    "flight_date": "date",
    "dep_airport": "string",
}

DELAY_MART = Table(
    "fact_delays_daily",
    {**_AIRPORT_DAY_COLUMNS, "airline": "string", **DELAY_METRICS},
    key=("date_id", "dep_airport", "airline"),
)
CANCELLATION_MART = Table(
    "fact_cancellations_daily",
    {**_AIRPORT_DAY_COLUMNS, **CANCELLATION_METRICS},
    key=("date_id", "dep_airport"),
)
HISTORY_DELAY_MART = Table(
    "history_delays_daily",
    {
        "date_id": "int",
        "dep_airport_id": "string",
        "airline_id": "string",
        **DELAY_METRICS,
        "is_restated": "boolean",
    },
    key=("date_id", "dep_airport_id", "airline_id"),
    partition_by="date_id",
)
FILTER_CUBE = Table(
    "delay_filter_cube",
    {
        "flight_date": "date",
        "dep_airport_id": "string",
        "airline_id": "string",
        "num_flights": "bigint",
        "avg_dep_delay": "double",
        "delayed_15": "bigint",
        "num_cancelled": "bigint",
        "num_diverted": "bigint",
        "delay_rate": "double",
    },
)


def aggregate_daily_delays(flights: DataFrame) -> DataFrame:
    """Aggregate departure delays by date, airport and airline for batch or streaming flights.

    Flights with a null delay count toward the total as not delayed but are excluded from the mean.
    """
    daily_metrics = aggregate(
        flights,
        ["flight_date", "dep_airport", "airline"],
        total_flights="count(*)",
        avg_dep_delay_min="avg(dep_delay)",
        delayed_15_count=f"count_if({is_late('dep_delay')})",
        delayed_15_rate=share_of(is_late("dep_delay")),
    )
    return derive(daily_metrics, date_id=to_date_id("flight_date"))


def aggregate_daily_cancellations(flights: DataFrame) -> DataFrame:
    """Aggregate cancellations and diversions by date and airport from flagged staged flights."""
    daily_metrics = aggregate(
        flights,
        ["flight_date", "dep_airport"],
        total_flights="count(*)",
        cancelled_count="count_if(is_cancelled)",
        diverted_count="count_if(is_diverted)",
        cancelled_rate=share_of("is_cancelled"),
        diverted_rate=share_of("is_diverted"),
    )
    return derive(daily_metrics, date_id=to_date_id("flight_date"))


def build_delay_mart(staging: Store, marts: Store) -> None:
    marts.write(DELAY_MART, aggregate_daily_delays(staging.read(STG_FLIGHTS)))


def build_cancellation_mart(staging: Store, marts: Store) -> None:
    marts.write(
        CANCELLATION_MART,
        aggregate_daily_cancellations(staging.read(STG_FLIGHTS_FLAGGED)),
    )


def build_daily_marts(staging: Store, marts: Store) -> None:
    """Rebuild both daily marts from the staged flights."""
    run_concurrently(
        marts.spark,
        lambda: build_delay_mart(staging, marts),
        lambda: build_cancellation_mart(staging, marts),
    )


def build_history_mart(facts: DataFrame, marts: Store) -> None:
    """Rebuild the historical daily delay mart from the full fact table."""
    marts.write(
        HISTORY_DELAY_MART, derive(_aggregate_fact_delays(facts), is_restated="false")
    )


def refresh_history_mart(
    facts: DataFrame, changes: DataFrame, marts: Store
) -> list[int]:
    """Recompute the mart partitions affected by ``changes`` and return their date IDs.

    ``facts`` is the fact table after the changes. Only the affected dates are read and rewritten.
    They are recomputed rather than incremented, so a repeated refresh cannot double-count a flight.
    """
    marts.require(HISTORY_DELAY_MART)
    date_ids = FACT_FLIGHTS.partitions_of(changes)
    recomputed = _aggregate_fact_delays(FACT_FLIGHTS.in_partitions(facts, date_ids))
    marts.replace_partitions(HISTORY_DELAY_MART, derive(recomputed, is_restated="true"))
    return date_ids


def _aggregate_fact_delays(facts: DataFrame) -> DataFrame:
    return aggregate(
        facts.withColumnRenamed("flight_date_id", "date_id"),
        HISTORY_DELAY_MART.key,
        total_flights="count(*)",
        avg_dep_delay_min=exact_mean("dep_delay_min"),
        delayed_15_count="count_if(is_delayed_15)",
        delayed_15_rate=share_of("is_delayed_15"),
    )


def compute_filter_cube(facts: DataFrame) -> DataFrame:
    """Compute daily metrics for each airport and airline combination, where null means "all".

    Flights are pre-aggregated at the finest grain, so only that small result is expanded into the
    four grouping sets.
    """
    date_col, airport_col, airline_col = grain = [
        "flight_date_id",
        "dep_airport_id",
        "airline_id",
    ]
    agg_exprs = {
        "num_flights": "count(*)",
        "known_delays": "count(dep_delay_min)",
        "delay_minutes": "sum(dep_delay_min)",
        "delayed_15": "count_if(is_delayed_15)",
        "num_cancelled": "count_if(cancelled)",
        "num_diverted": "count_if(diverted)",
    }
    cube = (
        aggregate(facts, grain, **agg_exprs)
        .groupingSets(
            [grain, [date_col, airport_col], [date_col, airline_col], [date_col]],
            *grain,
        )
        .agg(*to_aliased_columns({name: f"sum({name})" for name in agg_exprs}))
    )
    return derive(
        cube,
        flight_date=from_date_id(date_col),
        avg_dep_delay=mean_of_total("delay_minutes", "known_delays"),
        delay_rate="delayed_15 / num_flights",
    )


def build_filter_cube(facts: DataFrame, marts: Store) -> None:
    marts.write(FILTER_CUBE, compute_filter_cube(facts))
