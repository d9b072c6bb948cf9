"""Incremental warehouse updates that avoid a full reload.

Each job computes its changes as complete rows, materializes them in scratch space, upserts them
and returns them as its change log. The upsert rewrites only the affected dates. Changes are
computed against the stored data, so jobs are idempotent: rerunning a completed or interrupted job
produces the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from offblock.functions.dates import from_date_id, to_date_id
from offblock.operators.frames import derive
from offblock.operators.numbering import DenseRankIndex
from offblock.operators.repeats import last_per_key
from offblock.operators.sieves import bloom_filter_join, split_duplicate_candidates
from offblock.sources.scratch import Workspace, materialize
from offblock.sources.tables import COMPRESSION, Store, Table
from offblock.sources.task_sizes import bounded_tasks
from offblock.staging.enrichment import with_date_id_and_delay_flag
from offblock.staging.schema import STG_FLIGHTS_FLAGGED
from offblock.warehouse import dimensions, facts
from offblock.warehouse.constraints import Checked
from offblock.warehouse.schema import (
    DIM_AIRLINE,
    DIM_DATE,
    DIM_WEATHER,
    FACT_FLIGHTS,
    UNMERGED_FLIGHTS,
    UNMERGED_WEATHER,
)

_NOTICE_KEY = ["flight_date_id", "airline_id", "dep_airport_id", "tail_number"]
# Natural key of a flight leg across deliveries: an aircraft departs an airport once per time slot.
MERGE_KEY = [*_NOTICE_KEY, "dep_time_label"]


def merge_flights(
    flights: DataFrame, dim_airport: DataFrame, warehouse: Store
) -> DataFrame:
    """Merge staged flights into the fact table, quarantining those that fail validation.

    New dates and airlines are added to their dimensions first to preserve referential integrity.
    """
    stored = warehouse.read_for_update(FACT_FLIGHTS)
    incoming = validate_incoming_flights(flights, dim_airport)
    warehouse.write(UNMERGED_FLIGHTS, incoming.rejected())
    changes = compute_flight_changes(stored, incoming.accepted())
    _extend_date_dimension(warehouse, changes, "flight_date_id")
    if warehouse.has(DIM_AIRLINE):
        airlines = dimensions.airline_dimension(
            changes.selectExpr("airline_id AS airline")
        )
        warehouse.upsert(DIM_AIRLINE, airlines)
    warehouse.upsert(FACT_FLIGHTS, changes, stored)
    return changes


def validate_incoming_flights(flights: DataFrame, dim_airport: DataFrame) -> Checked:
    """Validate flights against the full-load constraints and require non-null merge key columns."""
    flights = with_date_id_and_delay_flag(STG_FLIGHTS_FLAGGED.conform(flights))
    return facts.validate_flights(
        flights, dim_airport, [facts.COPIED_COLUMN_SOURCES[c] for c in MERGE_KEY]
    )


def compute_flight_changes(stored: DataFrame, valid_flights: DataFrame) -> DataFrame:
    """Return the fact rows to update or insert for ``valid_flights``, with their ``merge_action``.

    The latest record per merge key updates the delays of every stored flight with that key. If none
    matches, it is inserted with the next available ID and a null ``weather_id`` until relinked.
    The result is materialized, so it stays valid while the table behind ``stored`` is rewritten.
    """
    update_cols = [*facts.ROUNDED_COLUMN_SOURCES, "is_delayed_15"]
    spark = stored.sparkSession
    # The entire input is written to scratch space twice, so use the same compression as tables.
    with Workspace(spark, "merge", COMPRESSION) as workspace, bounded_tasks(
        spark, shuffled=valid_flights
    ):
        incoming = workspace.keep(facts.to_facts(valid_flights))
        duplicate_candidates, unique_rows = split_duplicate_candidates(
            incoming, MERGE_KEY, workspace
        )
        latest = workspace.keep(
            last_per_key(duplicate_candidates, MERGE_KEY, "line_no").drop("num_rows")
        )
        deduplicated = unique_rows.unionByName(latest)

        match_candidates = FACT_FLIGHTS.in_partitions(
            stored, FACT_FLIGHTS.partitions_of(incoming)
        )
        # Most incoming rows are for new dates. Only late-arriving rows, often very few, can match.
        is_late_arriving = FACT_FLIGHTS.is_in_partitions(
            FACT_FLIGHTS.partitions_of(match_candidates)
        )
        late_rows = workspace.keep(deduplicated.filter(is_late_arriving))
        corrections = late_rows.select(*MERGE_KEY, *update_cols, "line_no")
        updated = bloom_filter_join(
            match_candidates.drop(*update_cols), corrections, MERGE_KEY, "inner"
        )
        updated = workspace.keep(updated)

        unmatched = late_rows.join(updated.select("line_no"), "line_no", "left_anti")
        inserted = deduplicated.filter(f"({is_late_arriving}) IS NOT TRUE").unionByName(
            unmatched
        )
        inserted = DenseRankIndex(inserted, "line_no", workspace).number(
            inserted, "flight_id", next_id(stored, "flight_id")
        )
        changes = _label_changes(
            FACT_FLIGHTS, updated, derive(inserted, weather_id="NULL")
        )
        return materialize(changes, "changes", COMPRESSION)


def upsert_weather(
    weather: DataFrame, dim_airport: DataFrame, warehouse: Store
) -> DataFrame:
    """Upsert staged weather into its dimension, preserving the IDs that facts reference."""
    stored = warehouse.read_for_update(DIM_WEATHER)
    incoming = dimensions.check_weather(weather, dim_airport)
    warehouse.write(UNMERGED_WEATHER, incoming.rejected())

    join_key = list(DIM_WEATHER.key)
    members = dimensions.weather_members(incoming.accepted())
    updated = members.join(stored.select(*join_key, "weather_id"), join_key)
    inserted = dimensions.with_weather_ids(
        members.join(stored, join_key, "left_anti"), next_id(stored, "weather_id")
    )
    _extend_date_dimension(warehouse, members, "date_id")
    return _apply(
        warehouse, DIM_WEATHER, stored, _label_changes(DIM_WEATHER, updated, inserted)
    )


def relink_weather(dim_weather: DataFrame, warehouse: Store) -> DataFrame:
    """Update ``weather_id`` where airport and date match; return changes with ``old_weather_id``."""

    def compute_weather_id_changes(df: DataFrame) -> DataFrame:
        return (
            df.withColumnRenamed("weather_id", "old_weather_id")
            .join(facts.build_weather_lookup(dim_weather), facts.WEATHER_JOIN_KEY)
            .filter("weather_id IS DISTINCT FROM old_weather_id")
        )

    stored = warehouse.read_for_update(FACT_FLIGHTS)
    # Find the affected dates from the distinct keys, then read only those partitions in full.
    weather_keys = stored.select(*facts.WEATHER_JOIN_KEY, "weather_id").distinct()
    affected = FACT_FLIGHTS.in_partitions(
        stored, FACT_FLIGHTS.partitions_of(compute_weather_id_changes(weather_keys))
    )
    return _apply(warehouse, FACT_FLIGHTS, stored, compute_weather_id_changes(affected))


def apply_late_notices(notices: DataFrame, warehouse: Store) -> DataFrame:
    """Update flight flags from cleaned notices; return changes with old flags as ``was_<flag>``."""
    stored = warehouse.read_for_update(FACT_FLIGHTS)
    columns = (*_NOTICE_KEY, "cancelled", "diverted")
    flags = derive(notices, date_id=to_date_id("flight_date")).selectExpr(
        *(f"{facts.COPIED_COLUMN_SOURCES[name]} AS {name}" for name in columns)
    )
    affected = FACT_FLIGHTS.in_partitions(stored, FACT_FLIGHTS.partitions_of(flags))
    previous = affected.withColumnsRenamed(
        {"cancelled": "was_cancelled", "diverted": "was_diverted"}
    )
    matched = bloom_filter_join(previous, flags, _NOTICE_KEY, "inner")
    changes = matched.filter("cancelled != was_cancelled OR diverted != was_diverted")
    return _apply(warehouse, FACT_FLIGHTS, stored, changes)


def _extend_date_dimension(warehouse: Store, df: DataFrame, date_id: str) -> None:
    """Extend the date dimension, if it exists, to cover the dates referenced by ``df``."""
    if warehouse.has(DIM_DATE):
        stored = warehouse.read_for_update(DIM_DATE)
        dates = stored.select("full_date").union(df.selectExpr(from_date_id(date_id)))
        warehouse.upsert(
            DIM_DATE, dimensions.date_dimension(dates.toDF("flight_date")), stored
        )


def next_id(stored: DataFrame, column: str) -> int:
    """Return the highest stored ID plus one, or 1 if the table is empty."""
    return stored.selectExpr(f"coalesce(max({column}), 0) + 1").first()[0]


def _label_changes(table: Table, updated: DataFrame, inserted: DataFrame) -> DataFrame:
    return derive(table.conform(updated), merge_action="'updated'").unionByName(
        derive(table.conform(inserted), merge_action="'inserted'")
    )


def _apply(
    warehouse: Store, table: Table, stored: DataFrame, changes: DataFrame
) -> DataFrame:
    with bounded_tasks(warehouse.spark, shuffled=stored):
        changes = materialize(changes, "changes")
        warehouse.upsert(table, changes, stored)
    return changes
