"""Queries that replay a dataset's tables through a streaming job and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offblock.model.queries import saved_model
from offblock.model.scoring import RESPONSES, REQUESTS
from offblock.partners.delivery import FILE_KEY
from offblock.sources.dataset import FLIGHT_HISTORY, Dataset
from offblock.sources.feeds import CANCELLATIONS, FLIGHTS, WEATHER, Feed
from offblock.sources.tables import Store
from offblock.staging.schema import STG_FLIGHTS
from offblock.streaming import anomalies, cancellations, feeds, partners, requests
from offblock.streaming.schema import (
    LIVE_AIRPORT_DAYS,
    LIVE_CANCELLATION_RATES,
    LIVE_DELAYS,
    LIVE_WEATHER,
)
from offblock.streaming.sinks import Sink, await_all
from offblock.streaming.sources import replay, replay_groups
from offblock.warehouse.schema import FACT_FLIGHTS


def staged_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the flights feed and return the staging table."""
    sink = _create_temp_sink(spark)
    await_all(feeds.stage_flights(_replay_feed(spark, data_dir, FLIGHTS), sink))
    return sink.store.read(STG_FLIGHTS).drop("line_no")


def daily_delay_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the flights feed and return the daily delay mart."""
    sink = _create_temp_sink(spark)
    await_all(feeds.maintain_delay_mart(_replay_feed(spark, data_dir, FLIGHTS), sink))
    return sink.store.read(LIVE_DELAYS).drop("month_id")


def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the weather feed and return the daily weather aggregates."""
    sink = _create_temp_sink(spark)
    await_all(
        feeds.maintain_daily_weather(_replay_feed(spark, data_dir, WEATHER), sink)
    )
    return sink.store.read(LIVE_WEATHER).drop("month_id")


def cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay flights and notices and return daily cancellation and diversion rates per airline."""
    sink = _create_temp_sink(spark)
    flights, notices = (
        _replay_feed(spark, data_dir, feed) for feed in (FLIGHTS, CANCELLATIONS)
    )
    await_all(cancellations.maintain_cancellation_rates(flights, notices, sink))
    return sink.store.read(LIVE_CANCELLATION_RATES).drop("month_id")


def delay_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the flight history and return the delay anomaly scores."""
    sink = _create_temp_sink(spark)
    facts = replay(
        spark, Dataset(spark, data_dir).path(FLIGHT_HISTORY), FACT_FLIGHTS.schema
    )
    await_all(anomalies.maintain_verdicts(facts, sink))
    return anomalies.read_anomaly_scores(sink.store)


def answered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score replayed prediction requests with the saved model and return the responses."""
    sink = _create_temp_sink(spark)
    request_stream = replay(
        spark, Dataset(spark, data_dir).path(REQUESTS.name), REQUESTS.schema
    )
    await_all(
        requests.serve_requests(request_stream, saved_model(spark, data_dir), sink)
    )
    return sink.store.read(RESPONSES).drop("is_scored")


def partner_airport_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the partner files and return daily punctuality and weather metrics per airport."""
    sink = _create_temp_sink(spark)
    for lines in replay_groups(Dataset(spark, data_dir).partner_lines(), FILE_KEY):
        await_all(partners.maintain_airport_days(lines, sink))
    return sink.store.read(LIVE_AIRPORT_DAYS).drop("month_id")


def _replay_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return replay(
        spark, Dataset(spark, data_dir).path(feed.table_name), feed.table_schema
    )


def _create_temp_sink(spark: SparkSession) -> Sink:
    """Create a sink using the configured shuffle partitions, or one per core instead of 200."""
    configured_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    num_partitions = int(configured_partitions or spark.sparkContext.defaultParallelism)
    return Sink(Store.scratch(spark, "stream"), state_partitions=num_partitions)
