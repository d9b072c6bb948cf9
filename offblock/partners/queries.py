"""Run the partner file jobs on a dataset folder. Rejects are written to scratch space."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from offblock.concurrency import run_concurrently
from offblock.partners import imports, loading
from offblock.partners.delivery import PARTNER_FEEDS, PARTNER_FLIGHTS, Delivery
from offblock.sources.dataset import Dataset
from offblock.sources.feeds import AIRPORTS, CANCELLATIONS, WEATHER, Feed
from offblock.sources.tables import Store
from offblock.warehouse.schema import DIM_WEATHER, STAR_TABLES, WEATHER_MEASURES


def header_mapping(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed] = PARTNER_FEEDS
) -> DataFrame:
    """Return the position of each standard column per file, and whether the file is accepted."""
    delivery = Delivery(Dataset(spark, data_dir).partner_lines(), feeds)
    imports.report_rejected_files(delivery, Store.scratch(spark, "partners"))
    return delivery.header_mapping()


def line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's blank, badly quoted, too long, too short and complete lines."""
    delivery = Delivery(Dataset(spark, data_dir).partner_lines())
    imports.quarantine_unreadable_lines(delivery, Store.scratch(spark, "partners"))
    return delivery.line_audit()


def partner_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flights from all accepted flight files in a common schema."""
    return imports.read_flights(_read_delivery(spark, data_dir, PARTNER_FLIGHTS))


def staged_partner_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and return partner flights with their unmapped columns, dropping exact duplicates."""
    store = Store.scratch(spark, "partners")
    imports.stage_flights(_read_delivery(spark, data_dir, PARTNER_FLIGHTS), store)
    return store.read(imports.STAGED_FLIGHTS).drop("extra_columns")


def loaded_partner_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load partner files into a copy of the star schema and return the new facts with weather."""
    dataset = Dataset(spark, data_dir)
    warehouse = Store.scratch(spark, "warehouse")
    star_dfs = (
        dataset.calendar(),
        dataset.airports(),
        dataset.airlines(),
        dataset.weather(),
        dataset.flights(),
    )
    copy_tasks = (
        partial(warehouse.write, *args) for args in zip(STAR_TABLES, star_dfs)
    )
    delivery, *_ = run_concurrently(
        spark, partial(Delivery, dataset.partner_lines()), *copy_tasks
    )
    loading.load_delivery(delivery, warehouse)
    weather = warehouse.read(DIM_WEATHER).select("weather_id", *WEATHER_MEASURES)
    new_facts = loading.read_loaded_flights(warehouse).join(
        weather, "weather_id", "left"
    )
    return new_facts.select(
        *("line_no", "flight_id", "flight_date_id", "dep_airport_id", "arr_airport_id"),
        *(
            "airline_id",
            "tail_number",
            "dep_time_label",
            "dep_delay_min",
            "arr_delay_min",
        ),
        *("cancelled", "diverted", "is_delayed_15", *WEATHER_MEASURES),
    )


def partner_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notices from all accepted cancellation files in a common schema."""
    return imports.read_notices(_read_delivery(spark, data_dir, CANCELLATIONS))


def partner_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily weather from all accepted weather files."""
    return imports.read_weather(_read_delivery(spark, data_dir, WEATHER))


def partner_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deduplicated master list from all accepted airport files."""
    return imports.read_airports(_read_delivery(spark, data_dir, AIRPORTS))


def _read_delivery(spark: SparkSession, data_dir: str, feed: Feed) -> Delivery:
    lines = Dataset(spark, data_dir).partner_lines()
    delivery = Delivery(lines.filter(lines.feed == feed.name), [feed])
    imports.record_rejects(delivery, Store.scratch(spark, "partners"))
    return delivery
