"""Commands that ingest raw feeds into staging tables or run the end-to-end rebuild."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from offblock.cli.shared import all_passed, show_or_save
from offblock.partners import imports
from offblock.partners.delivery import PARTNER_FEEDS
from offblock.plans.rebuild import Rebuild
from offblock.quality import staging as staging_checks
from offblock.sources import feeds
from offblock.sources.feeds import Headers, NullKeys, ReadOptions
from offblock.sources.tables import Store
from offblock.staging import enrichment
from offblock.staging.airports import ingest_airports
from offblock.staging.cancellations import ingest_cancellations
from offblock.staging.flights import ingest_flights
from offblock.staging.weather import ingest_weather


def run_rebuild(
    spark: SparkSession,
    flights: str,
    cancellations: str,
    weather: str,
    airports: str,
    output: Store,
    stage: str | None = None,
    allow_empty: bool = False,
    headers: Headers | None = None,
    date_format: str | None = None,
) -> None:
    """Build staging, marts and warehouse from the four feeds, resuming any interrupted run."""
    sources = dict(
        flights=flights, cancellations=cancellations, weather=weather, airports=airports
    )
    pipeline = Rebuild(
        spark, sources, output.root.path, allow_empty, ReadOptions(headers, date_format)
    )
    if stage:
        pipeline.run_stage(stage)
    else:
        pipeline.run()
        show_or_save(pipeline.row_counts())


def run_ingest_flights(
    spark: SparkSession,
    source: str,
    staging: Store,
    headers: Headers | None = None,
    date_format: str | None = None,
    null_keys: NullKeys = "drop",
) -> None:
    """Clean the flights feed and load it into the flights staging table."""
    raw_df = ReadOptions(headers, date_format).read(spark, feeds.FLIGHTS, source)
    ingest_flights(raw_df, staging, null_keys)


def run_ingest_cancellations(
    spark: SparkSession,
    source: str,
    staging: Store,
    headers: Headers | None = None,
    date_format: str | None = None,
    null_keys: NullKeys = "drop",
) -> None:
    """Flag the staged flights using cancellation and diversion notices."""
    raw_df = ReadOptions(headers, date_format).read(spark, feeds.CANCELLATIONS, source)
    ingest_cancellations(raw_df, staging, null_keys)


def run_ingest_weather(
    spark: SparkSession,
    source: str,
    staging: Store,
    headers: Headers | None = None,
    date_format: str | None = None,
    null_keys: NullKeys = "drop",
) -> None:
    """Merge weather readings into the daily weather staging table."""
    raw_df = ReadOptions(headers, date_format).read(spark, feeds.WEATHER, source)
    ingest_weather(raw_df, staging, null_keys)


def run_ingest_airports(
    spark: SparkSession, source: str, staging: Store, headers: Headers | None = None
) -> None:
    """Clean the airport master data and load it into the airports staging table."""
    ingest_airports(ReadOptions(headers).read(spark, feeds.AIRPORTS, source), staging)


def run_import_partner_files(
    spark: SparkSession, source: str, output: Store, headers: Headers | None = None
) -> None:
    """Import CSV files with varying schemas from one subdirectory per feed."""
    imports.import_folder(
        source, output, list(map(ReadOptions(headers).adapted, PARTNER_FEEDS))
    )


def run_enrich(spark: SparkSession, staging: Store) -> None:
    """Join weather and airports to the flagged flights."""
    enrichment.enrich_flights(staging)


def run_check_staging(
    spark: SparkSession, staging: Store, may_be_empty: Sequence[str] = ()
) -> bool:
    """Run data quality checks on the staging tables and write the results to staging."""
    flight_checks = staging_checks.check_staged_flights(staging)
    return all_passed(
        flight_checks, staging_checks.check_staged_columns(staging, may_be_empty)
    )
