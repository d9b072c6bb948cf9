"""Queries that stage a dataset directory in scratch storage and return the written tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offblock.concurrency import run_concurrently
from offblock.sources.dataset import Dataset
from offblock.sources.feeds import AIRPORTS, CANCELLATIONS, FLIGHTS, WEATHER
from offblock.sources.tables import Store
from offblock.staging.airports import ingest_airports
from offblock.staging.cancellations import NOTICE_KEY, ingest_cancellations
from offblock.staging.enrichment import enrich_flights
from offblock.staging.flights import ingest_flights
from offblock.staging.schema import (
    FLAGS,
    STG_AIRPORTS,
    STG_FLIGHTS,
    STG_FLIGHTS_ENRICHED,
    STG_FLIGHTS_FLAGGED,
    STG_WEATHER,
)
from offblock.staging.weather import ingest_weather


def staged_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, deduplicated flights, excluding rows with missing keys."""
    return stage_flights(Dataset(spark, data_dir)).read(STG_FLIGHTS)


def flagged_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged flight's keys with its cancellation and diversion flags."""
    flights = stage_flagged_flights(Dataset(spark, data_dir)).read(STG_FLIGHTS_FLAGGED)
    return flights.select("line_no", *NOTICE_KEY, *FLAGS)


def staged_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per airport in the master feed."""
    staging = Store.scratch(spark, "staging")
    ingest_airports(Dataset(spark, data_dir).feed(AIRPORTS), staging)
    return staging.read(STG_AIRPORTS)


def staged_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather readings aggregated by airport and day."""
    staging = Store.scratch(spark, "staging")
    ingest_weather(Dataset(spark, data_dir).feed(WEATHER), staging)
    return staging.read(STG_WEATHER)


def enriched_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flagged flights with their date key, weather, airport attributes and delay flag."""
    return stage_all_tables(Dataset(spark, data_dir)).read(STG_FLIGHTS_ENRICHED)


def stage_flights(dataset: Dataset) -> Store:
    """Build a scratch staging store containing the dataset's cleaned flights."""
    staging = Store.scratch(dataset.spark, "staging")
    ingest_flights(dataset.feed(FLIGHTS), staging)
    return staging


def stage_flagged_flights(dataset: Dataset) -> Store:
    """Build a scratch staging store containing the dataset's cleaned and flagged flights."""
    staging = stage_flights(dataset)
    ingest_cancellations(dataset.feed(CANCELLATIONS), staging)
    return staging


def stage_all_tables(dataset: Dataset) -> Store:
    """Build a scratch staging store containing all five staging tables for the dataset."""
    staging = Store.scratch(dataset.spark, "staging")
    run_concurrently(
        dataset.spark,
        lambda: ingest_flights(dataset.feed(FLIGHTS), staging),
        lambda: ingest_weather(dataset.feed(WEATHER), staging),
        lambda: ingest_airports(dataset.feed(AIRPORTS), staging),
    )
    ingest_cancellations(dataset.feed(CANCELLATIONS), staging)
    enrich_flights(staging)
    return staging
