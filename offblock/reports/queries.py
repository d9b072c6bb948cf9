"""Entry points that run the reports against a dataset directory.

Filtered reports default to the dataset's hub airport and main carrier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offblock.concurrency import run_concurrently
from offblock.operators.frames import add_pushdown_barrier
from offblock.reports import adjusted, airlines, cancellations, delays, filters, weather
from offblock.reports.filters import Period
from offblock.sources.dataset import Dataset
from offblock.sources.feeds import AIRPORTS, CANCELLATIONS, FLIGHTS
from offblock.sources.scratch import materialize
from offblock.sources.tables import Store
from offblock.sources.task_sizes import bounded_tasks
from offblock.staging.airports import clean_airports
from offblock.staging.cancellations import clean_notices, flag_flights
from offblock.staging.enrichment import with_date_id_and_delay_flag
from offblock.staging.flights import clean_flights
from offblock.staging.queries import stage_flights
from offblock.staging.schema import STG_FLIGHTS
from offblock.warehouse import facts
from offblock.warehouse.queries import stage_daily_weather

HUB = "QXH"
CARRIER = "Velmora Air"
HOLIDAY_SEASON = Period.of("2022-11-01", "2022-12-31")
WINTER_QUARTER = Period.of("2022-10-15", "2023-01-15")


def delay_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean departure delay and delay rate for every day of the history."""
    return delays.delay_overview(Dataset(spark, data_dir).flights())


def filtered_delay_overview(
    spark: SparkSession,
    data_dir: str,
    period: Period = HOLIDAY_SEASON,
    airport: str | None = HUB,
    airline: str | None = CARRIER,
) -> DataFrame:
    """Return daily delay metrics filtered by period, airport and airline."""
    return delays.delay_overview(
        Dataset(spark, data_dir).flights(), period, airport, airline
    )


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of daily mean delays over the full flight history."""
    return delays.delay_histogram(Dataset(spark, data_dir).flights())


def delay_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's monthly delay minutes by cause."""
    return delays.delay_causes(Dataset(spark, data_dir).flights())


def route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return performance metrics by route and airline."""
    return delays.route_performance(Dataset(spark, data_dir).flights())


def congestion_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delay metrics by the number of departures in the same time slot."""
    return delays.congestion_profile(Dataset(spark, data_dir).flights())


def weather_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily delay rate with weather measures averaged over that day's flights."""
    dataset = Dataset(spark, data_dir)
    return weather.weather_impact(dataset.flights(), dataset.weather())


def filtered_weather_impact(
    spark: SparkSession,
    data_dir: str,
    period: Period = HOLIDAY_SEASON,
    airport: str | None = HUB,
    threshold_minutes: float = 30,
) -> DataFrame:
    """Return an airport's daily weather and rate of delays of at least ``threshold_minutes``."""
    dataset = Dataset(spark, data_dir)
    return weather.weather_impact(
        dataset.flights(), dataset.weather(), period, airport, threshold_minutes
    )


def weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation matrix of daily delay and weather measures."""
    dataset = Dataset(spark, data_dir)
    return weather.weather_correlation(dataset.flights(), dataset.weather())


def weather_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlations between delay rate and weather measures for each airport."""
    dataset = Dataset(spark, data_dir)
    return weather.weather_sensitivity(dataset.flights(), dataset.weather())


def cancellation_rates_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cancellation and diversion rates per departure airport."""
    return cancellations.rates_by_airport(Dataset(spark, data_dir).flights())


def cancellation_rates_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cancellation and diversion rates per airline."""
    return cancellations.rates_by_airline(Dataset(spark, data_dir).flights())


def filtered_cancellation_rates(
    spark: SparkSession,
    data_dir: str,
    period: Period = WINTER_QUARTER,
    airport: str | None = HUB,
    airline: str | None = CARRIER,
) -> DataFrame:
    """Return per-airport rates for ``airline`` and per-airline rates for ``airport``."""
    return cancellations.rate_charts(
        Dataset(spark, data_dir).flights(), period, airport, airline
    )


def airline_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines by mean delay, delay rate and cancellation rate."""
    return airlines.airline_performance(Dataset(spark, data_dir).flights())


def airline_monthly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly airline delay rankings with the month-over-month rank change."""
    return airlines.monthly_ranking(Dataset(spark, data_dir).flights())


def knock_on_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how arrival delays in the flights feed propagate to an aircraft's next departure."""
    feed = Dataset(spark, data_dir).feed(FLIGHTS)
    with bounded_tasks(spark, shuffled=feed):
        return airlines.knock_on_delays(clean_flights(feed))


def adjusted_airline_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's mean delay, adjusted for airport-day effects."""
    return adjusted.adjusted_airline_delay(Dataset(spark, data_dir).flights())


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available values for the report filters."""
    dataset = Dataset(spark, data_dir)
    return filters.filter_options(
        dataset.flights(), clean_airports(dataset.feed(AIRPORTS))
    )
