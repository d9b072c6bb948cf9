"""Run the data quality checks on a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offblock.concurrency import run_concurrently
from offblock.operators.frames import union_all
from offblock.quality import feeds, matching, staging, star, warehouse
from offblock.sources.dataset import Dataset
from offblock.sources.feeds import AIRPORTS, CANCELLATIONS, FEEDS, FLIGHTS
from offblock.sources.scratch import materialize
from offblock.sources.task_sizes import materialize_with_bounded_tasks
from offblock.staging.airports import clean_airports
from offblock.staging.cancellations import clean_notices, merge_notices
from offblock.staging.flights import clean_flights
from offblock.staging.queries import stage_all_tables, stage_flights
from offblock.warehouse.queries import stage_daily_weather


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable and valid values in every column of the four feeds."""
    dataset = Dataset(spark, data_dir)
    return union_all(feeds.profile_fields(feed, dataset.feed(feed)) for feed in FEEDS)


def cleaning_row_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows dropped, merged and kept when cleaning each of the four feeds."""
    dataset = Dataset(spark, data_dir)
    loss_counts = union_all(feeds.row_loss(feed, dataset.feed(feed)) for feed in FEEDS)
    return materialize_with_bounded_tasks(loss_counts, "losses")


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match rates of cleaned flights against notices, weather and airports."""
    dataset = Dataset(spark, data_dir)
    notices, weather, airports = run_concurrently(
        spark,
        lambda: clean_notices(dataset.feed(CANCELLATIONS)),
        lambda: stage_daily_weather(dataset),
        lambda: materialize(clean_airports(dataset.feed(AIRPORTS)), "airports"),
    )
    coverage = matching.join_coverage(
        clean_flights(dataset.feed(FLIGHTS)), notices, weather, airports
    )
    return materialize_with_bounded_tasks(coverage, "coverage")


def ambiguous_notice_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cancellation keys shared by multiple notices or multiple flight legs."""
    dataset = Dataset(spark, data_dir)
    notices = materialize(merge_notices(dataset.feed(CANCELLATIONS)).kept(), "notices")
    return matching.ambiguous_notice_keys(dataset.feed(FLIGHTS), notices)


def unmatched_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cancellation notices that match no flight in the feed."""
    dataset = Dataset(spark, data_dir)
    return matching.unmatched_notices(
        dataset.feed(FLIGHTS), clean_notices(dataset.feed(CANCELLATIONS))
    )


def corrected_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flight legs that have multiple distinct versions in the feed."""
    flights = clean_flights(Dataset(spark, data_dir).feed(FLIGHTS))
    return materialize_with_bounded_tasks(
        matching.corrected_flights(flights), "corrections"
    )


def flight_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate flight keys, airport codes and delays before and after cleaning."""
    dataset = Dataset(spark, data_dir)
    return staging.check_staged_flights(
        stage_flights(dataset), dataset.feed(FLIGHTS)
    ).drop("examples")


def empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the completeness of each column in the enriched flights."""
    return staging.check_staged_columns(stage_all_tables(Dataset(spark, data_dir)))


def warehouse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit unique keys, foreign keys, required values and weather links in the history tables."""
    dataset = Dataset(spark, data_dir)
    return warehouse.audit_warehouse(dataset.flights(), dataset.weather())


def star_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count uniqueness, foreign key, not-null and length violations in the stored star schema."""
    dataset = Dataset(spark, data_dir)
    return star.audit_constraints(
        dataset.flights(),
        dataset.weather(),
        dataset.airports(),
        dataset.airlines(),
        dataset.calendar(),
    )


def weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive days in the history with flights but without complete weather."""
    dataset = Dataset(spark, data_dir)
    return warehouse.weather_gaps(dataset.flights(), dataset.weather())
