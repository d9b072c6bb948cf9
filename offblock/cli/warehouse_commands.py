"""Commands that load, update and audit the warehouse and its marts."""

from __future__ import annotations

from pyspark.sql import SparkSession

from offblock.cli.catalog import REPORT_INPUTS
from offblock.cli.shared import all_passed, show_or_save
from offblock.partners.delivery import PARTNER_FEEDS, Delivery, read_lines
from offblock.partners.loading import load_delivery
from offblock.quality import star
from offblock.quality import warehouse as audits
from offblock.sources import feeds
from offblock.sources.feeds import Headers, ReadOptions
from offblock.sources.scratch import materialize
from offblock.sources.tables import Store
from offblock.staging.cancellations import clean_notices
from offblock.staging.schema import (
    STG_AIRPORTS,
    STG_FLIGHTS,
    STG_FLIGHTS_FLAGGED,
    STG_WEATHER,
)
from offblock.warehouse import load, maintenance
from offblock.warehouse import marts as mart_jobs
from offblock.warehouse.dimensions import airport_dimension
from offblock.warehouse.schema import (
    DIM_AIRPORT,
    DIM_WEATHER,
    FACT_FLIGHTS,
    REJECTED_FLIGHTS,
)


def run_build_marts(spark: SparkSession, staging: Store, marts: Store) -> None:
    """Build the daily delay and cancellation marts from the staged flights."""
    mart_jobs.build_daily_marts(staging, marts)


def run_setup_warehouse(spark: SparkSession, warehouse: Store) -> None:
    """Create the five star schema tables, truncating any that already exist."""
    load.setup_warehouse(warehouse)


def run_list_rejects(spark: SparkSession, staging: Store, output: Store) -> None:
    """Quarantine the flights that a load would reject and count them by reason."""
    airports = materialize(airport_dimension(staging.read(STG_AIRPORTS)), "airports")
    load.quarantine_flights(staging.read(STG_FLIGHTS), airports, output)
    show_or_save(output.read(REJECTED_FLIGHTS).groupBy("column_name", "reason").count())


def run_load_warehouse(
    spark: SparkSession, staging: Store, warehouse: Store, allow_empty: bool = False
) -> None:
    """Run a full refresh of the star schema from staging."""
    load.load_warehouse(staging, warehouse, allow_empty)


def run_audit_warehouse(spark: SparkSession, warehouse: Store) -> bool:
    """Validate the warehouse's constraints, weather foreign keys and delay flags."""
    tables = {name: warehouse.read(table) for name, table in REPORT_INPUTS.items()}
    audit_results = audits.audit_warehouse(tables["flights"], tables["weather"])
    return all_passed(star.audit_constraints(**tables), audit_results)


def run_build_history_marts(
    spark: SparkSession, warehouse: Store, marts: Store
) -> None:
    """Build the refreshable daily delay mart and the filter cube from the fact table."""
    facts = warehouse.read(FACT_FLIGHTS)
    mart_jobs.build_history_mart(facts, marts)
    mart_jobs.build_filter_cube(facts, marts)


def run_merge_flights(
    spark: SparkSession, staging: Store, warehouse: Store, marts: Store | None = None
) -> None:
    """Merge the flagged flights into the fact table; with --marts, refresh the affected dates."""
    flights = staging.read(STG_FLIGHTS_FLAGGED)
    changes = maintenance.merge_flights(flights, warehouse.read(DIM_AIRPORT), warehouse)
    if marts:
        mart_jobs.refresh_history_mart(warehouse.read(FACT_FLIGHTS), changes, marts)
    show_or_save(changes.groupBy("merge_action").count())


def run_upsert_weather(spark: SparkSession, staging: Store, warehouse: Store) -> None:
    """Upsert the staged weather into the weather dimension."""
    weather = staging.read(STG_WEATHER)
    changes = maintenance.upsert_weather(
        weather, warehouse.read(DIM_AIRPORT), warehouse
    )
    show_or_save(changes.groupBy("merge_action").count())


def run_relink_weather(spark: SparkSession, warehouse: Store) -> None:
    """Backfill the fact table's foreign keys to late-arriving weather records."""
    changes = maintenance.relink_weather(
        warehouse.read_for_update(DIM_WEATHER), warehouse
    )
    print(f"Relinked {changes.count()} flights")


def run_apply_notices(
    spark: SparkSession,
    source: str,
    warehouse: Store,
    headers: Headers | None = None,
    date_format: str | None = None,
) -> None:
    """Apply late-arriving cancellation and diversion notices to the fact table."""
    notices = ReadOptions(headers, date_format).read(spark, feeds.CANCELLATIONS, source)
    changes = maintenance.apply_late_notices(clean_notices(notices), warehouse)
    print(f"Changed {changes.count()} flights")


def run_load_partner_files(
    spark: SparkSession, source: str, warehouse: Store, headers: Headers | None = None
) -> None:
    """Append partner CSV files to the warehouse from one subdirectory per feed."""
    partner_feeds = list(map(ReadOptions(headers).adapted, PARTNER_FEEDS))
    load_delivery(Delivery(read_lines(spark, source), partner_feeds), warehouse)
