"""Commands that run reports and queries on the warehouse or a dataset directory."""

from __future__ import annotations

import inspect
from datetime import date

from pyspark.sql import SparkSession

from offblock.anomalies.spikes import SpikeRule, anomaly_days
from offblock.cli.catalog import QUERIES, REPORTS, REPORT_INPUTS
from offblock.cli.shared import show_or_save
from offblock.errors import OffblockError
from offblock.model.split import SEED
from offblock.reports.estimates import sampled_airline_rates
from offblock.reports.filters import Period
from offblock.sources.scratch import materialize
from offblock.sources.tables import Store
from offblock.warehouse.schema import FACT_FLIGHTS


def run_show(
    spark: SparkSession,
    report: str,
    warehouse: Store,
    start: date | None = None,
    end: date | None = None,
    airport: str | None = None,
    airline: str | None = None,
    late_minutes: float | None = None,
    sort_by: str | None = None,
    save: str | None = None,
    save_format: str = "parquet",
) -> None:
    """Run a report on the warehouse."""
    report_params = inspect.signature(REPORTS[report]).parameters
    options = dict(
        airport=airport, airline=airline, late_minutes=late_minutes, sort_by=sort_by
    )
    options["period"] = Period.open_ended(start, end)
    report_kwargs = {
        name: value for name, value in options.items() if value is not None
    }
    if unsupported := [name for name in report_kwargs if name not in report_params]:
        raise OffblockError(f"The report {report} takes no {', '.join(unsupported)}.")
    tables = {
        name: warehouse.read(REPORT_INPUTS[name])
        for name in REPORT_INPUTS.keys() & report_params
    }
    show_or_save(REPORTS[report](**tables, **report_kwargs), save, save_format)


def run_sample_flights(
    spark: SparkSession,
    warehouse: Store,
    marts: Store,
    one_in: int = 10,
    seed: int = SEED,
) -> None:
    """Write a flight sample stratified by airline and show the rates estimated from it."""
    show_or_save(
        sampled_airline_rates(warehouse.read(FACT_FLIGHTS), marts, one_in, seed)
    )


def run_detect_anomalies(
    spark: SparkSession,
    warehouse: Store,
    start: date | None = None,
    end: date | None = None,
    airport: str | None = None,
    threshold: float = SpikeRule.threshold,
    window: int = SpikeRule.window,
    min_days: int = SpikeRule.min_days,
    min_flights: int = SpikeRule.min_flights,
    save: str | None = None,
    save_format: str = "parquet",
) -> None:
    """List and count the days with a delay spike."""
    rule = SpikeRule(threshold, window, min_days, min_flights)
    anomalies = anomaly_days(
        warehouse.read(FACT_FLIGHTS), Period.open_ended(start, end), airport, rule
    )
    alerts = materialize(anomalies, "alerts")
    show_or_save(alerts.orderBy("flight_date", "airport_id"), save, save_format)
    print(f"{alerts.count()} anomalous days")


def run_list_queries(spark: SparkSession) -> None:
    """List the predefined queries that run on a dataset directory."""
    for name, query in QUERIES.items():
        print(f"{name}: {query.__doc__}")


def run_query(
    spark: SparkSession,
    name: str,
    data: str,
    save: str | None = None,
    save_format: str = "parquet",
) -> None:
    """Run a predefined query on a dataset directory without retaining intermediate tables."""
    show_or_save(QUERIES[name](spark, data), save, save_format)
