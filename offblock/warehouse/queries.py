"""Warehouse jobs that read a dataset directory and write to temporary storage.

Maintenance jobs update a temporary copy of the history tables, never the source dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offblock.concurrency import run_concurrently
from offblock.operators.sieves import bloom_filter_join
from offblock.sources.dataset import Dataset
from offblock.sources.feeds import AIRPORTS, CANCELLATIONS, FLIGHTS, WEATHER
from offblock.sources.scratch import materialize
from offblock.sources.tables import Store, Table
from offblock.staging.airports import clean_airports
from offblock.staging.cancellations import clean_notices, flag_flights
from offblock.staging.flights import clean_flights, distinct_flight_keys
from offblock.staging.queries import (
    stage_all_tables,
    stage_flagged_flights,
    stage_flights,
)
from offblock.staging.schema import STG_FLIGHTS
from offblock.staging.weather import daily_weather
from offblock.warehouse import maintenance, marts
from offblock.warehouse.schema import DIM_WEATHER, FACT_FLIGHTS, REJECTED_FLIGHTS


def daily_delay_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate departure delays by day, airport and airline."""
    store = stage_flights(Dataset(spark, data_dir))
    marts.build_delay_mart(store, store)
    return store.read(marts.DELAY_MART)


def daily_cancellation_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cancellations and diversions by day and airport."""
    store = stage_flagged_flights(Dataset(spark, data_dir))
    marts.build_cancellation_mart(store, store)
    return store.read(marts.CANCELLATION_MART)


def delay_filter_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the flight history into daily metrics for every airport and airline filter."""
    store = Store.scratch(spark, "marts")
    marts.build_filter_cube(Dataset(spark, data_dir).flights(), store)
    return store.read(marts.FILTER_CUBE)


def relinked_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fix missing or incorrect weather IDs and return the changed flights with old and new IDs."""
    dataset = Dataset(spark, data_dir)
    changes_df = maintenance.relink_weather(
        dataset.weather(), _copy_to_temp_store(FACT_FLIGHTS, dataset.flights())
    )
    return changes_df.select("flight_id", "old_weather_id", "weather_id")


def late_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply late-arriving notices and return the changed flights with old and new flags."""
    dataset = Dataset(spark, data_dir)
    warehouse, notices_df = run_concurrently(
        spark,
        lambda: _copy_to_temp_store(FACT_FLIGHTS, dataset.flights()),
        lambda: clean_notices(dataset.feed(CANCELLATIONS)),
    )
    changes_df = maintenance.apply_late_notices(notices_df, warehouse)
    return changes_df.select(
        "flight_id", "was_cancelled", "was_diverted", "cancelled", "diverted"
    )


def stage_daily_weather(dataset: Dataset) -> DataFrame:
    """Compute daily weather from the weather feed and materialize it in temporary storage."""
    return materialize(daily_weather(dataset.feed(WEATHER)), "weather")


def _copy_to_temp_store(table: Table, df: DataFrame) -> Store:
    warehouse = Store.scratch(df.sparkSession, "warehouse")
    warehouse.write(table, df)
    return warehouse


def _with_merge_action(
    target_df: DataFrame, changes_df: DataFrame, id_col: str
) -> DataFrame:
    """Add ``merge_action``. Inserted rows have the highest IDs, so only updates need a join."""
    min_inserted_id = (
        changes_df.filter("merge_action = 'inserted'")
        .selectExpr(f"min({id_col})")
        .scalar()
    )
    updates_df = changes_df.filter("merge_action = 'updated'").select(
        id_col, "merge_action"
    )
    action_expr = (
        f"if({id_col} >= first_new, 'inserted', coalesce(merge_action, 'kept'))"
    )
    joined_df = bloom_filter_join(target_df, updates_df, [id_col], "left").withColumn(
        "first_new", min_inserted_id
    )
    return joined_df.selectExpr(*target_df.columns, f"{action_expr} AS merge_action")
