"""Load partner files into the warehouse, inserting missing dimension rows and new flights.

Loads are append-only. All new rows are committed together with a ledger of loaded flights, so a
load is atomic even if interrupted, and idempotent if a file is redelivered.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from offblock.concurrency import run_concurrently
from offblock.functions.dates import to_date_id
from offblock.operators.frames import derive
from offblock.operators.numbering import DenseRankIndex
from offblock.operators.repeats import first_per_key
from offblock.partners import imports
from offblock.partners.delivery import Delivery
from offblock.sources.scratch import Workspace
from offblock.sources.tables import Store, Table
from offblock.staging.cancellations import NOTICE_KEY, flag_flights
from offblock.staging.enrichment import with_date_id_and_delay_flag
from offblock.staging.schema import DELAYS, STG_AIRPORTS, STG_FLIGHTS, STG_WEATHER
from offblock.warehouse import dimensions, facts
from offblock.warehouse.maintenance import next_id
from offblock.warehouse.schema import (
    DIM_AIRLINE,
    DIM_AIRPORT,
    DIM_DATE,
    DIM_WEATHER,
    FACT_FLIGHTS,
    STAR_TABLES,
    define_rejects_table,
)

LOADED_FLIGHTS = Table(
    "partner_loaded_flights",
    {
        "flight_id": "bigint",
        "digest": "binary",
        "file_id": "bigint",
        "line_no": "bigint",
    },
    key=("flight_id",),
)
REJECTED_AIRPORTS = define_rejects_table("partner_refused_airports", STG_AIRPORTS)
REJECTED_WEATHER = define_rejects_table("partner_refused_weather", STG_WEATHER)
REJECTED_FLIGHTS = define_rejects_table("partner_refused_flights", STG_FLIGHTS)

_TABLES = (*STAR_TABLES, LOADED_FLIGHTS)


def load_delivery(delivery: Delivery, warehouse: Store) -> None:
    """Append a delivery to the warehouse, creating the warehouse if it does not exist.

    Rejected files, unparseable lines and rows that violate a constraint overwrite the previous
    delivery's rejects in the ``partner_*`` tables.
    """
    with Workspace(warehouse.spark, "partner-load") as workspace:
        _DeliveryLoader(warehouse, workspace).run(delivery)


def read_loaded_flights(warehouse: Store) -> DataFrame:
    """Return the fact rows loaded from partner files, with their ``file_id`` and ``line_no``."""
    lineage = warehouse.read(LOADED_FLIGHTS).drop("digest")
    return warehouse.read(FACT_FLIGHTS).join(lineage, "flight_id")


class _DeliveryLoader:
    """Loads one delivery by computing each table's new rows and appending them in one commit."""

    def __init__(self, warehouse: Store, workspace: Workspace):
        def prepare_table(table: Table) -> tuple[str, DataFrame]:
            warehouse.create_if_absent(table)
            return table.name, warehouse.read_for_update(table)

        self._warehouse, self._work = warehouse, workspace
        self._stored = dict(
            run_concurrently(
                warehouse.spark, *(partial(prepare_table, t) for t in _TABLES)
            )
        )
        self._new: dict[str, DataFrame] = {}

    def run(self, delivery: Delivery) -> None:
        spark = self._warehouse.spark
        materialize = self._work.keep
        (flights, _), notices, weather, *_ = run_concurrently(
            spark,
            lambda: imports.merge_repeated_flights(delivery).write_with(materialize),
            lambda: materialize(
                first_per_key(imports.read_notices(delivery), NOTICE_KEY, "line_no")
            ),
            lambda: materialize(imports.read_weather(delivery)),
            lambda: self._add_airports(materialize(imports.read_airports(delivery))),
            lambda: imports.record_rejects(delivery, self._warehouse),
        )
        self._add_missing(DIM_DATE, dimensions.date_dimension(flights))
        self._add_missing(DIM_AIRLINE, dimensions.airline_dimension(flights))
        airport_keys = self._keys(DIM_AIRPORT, "airport_id")
        self._add_weather(weather, airport_keys)
        self._add_flights(flag_flights(flights, notices), airport_keys)
        self._warehouse.append([(table, self._new[table.name]) for table in _TABLES])

    def _missing(self, table: Table, df: DataFrame) -> DataFrame:
        return df.join(self._stored[table.name], list(table.key), "left_anti")

    def _add_missing(self, table: Table, df: DataFrame) -> None:
        self._new[table.name] = self._missing(table, df)

    def _extended(self, table: Table) -> DataFrame:
        return self._stored[table.name].unionByName(
            table.conform(self._new[table.name])
        )

    def _keys(self, table: Table, key_expr: str) -> DataFrame:
        """Return the distinct existing and new keys; the stored dimension may have duplicates."""
        return self._work.keep(self._extended(table).selectExpr(key_expr).distinct())

    def _add_airports(self, airports: DataFrame) -> None:
        validation = dimensions.check_airports(self._missing(DIM_AIRPORT, airports))
        self._warehouse.write(REJECTED_AIRPORTS, validation.rejected())
        self._new[DIM_AIRPORT.name] = validation.accepted()

    def _add_weather(self, weather: DataFrame, airport_keys: DataFrame) -> None:
        dates = self._keys(
            DIM_DATE, "try_to_date(string(date_id), 'yyyyMMdd') AS full_date"
        )
        new_weather = self._missing(
            DIM_WEATHER, derive(weather, date_id=to_date_id("weather_date"))
        )
        validation = dimensions.check_weather(new_weather, airport_keys, dates)
        # Existing facts may have orphaned weather IDs, which new weather rows must not reuse.
        _, *next_ids = run_concurrently(
            self._warehouse.spark,
            partial(self._warehouse.write, REJECTED_WEATHER, validation.rejected()),
            partial(next_id, self._stored[DIM_WEATHER.name], "weather_id"),
            partial(next_id, self._stored[FACT_FLIGHTS.name], "weather_id"),
        )
        members = dimensions.weather_members(validation.accepted())
        self._new[DIM_WEATHER.name] = dimensions.with_weather_ids(
            members, max(next_ids)
        )

    def _add_flights(self, flights: DataFrame, airport_keys: DataFrame) -> None:
        new_flights = flights.join(
            self._stored[LOADED_FLIGHTS.name], "digest", "left_anti"
        )
        null_delays = {
            column: "double(NULL)" for column in DELAYS if column not in flights.columns
        }
        validation = facts.validate_flights(
            with_date_id_and_delay_flag(derive(new_flights, **null_delays)),
            airport_keys,
        )
        valid_facts = facts.to_facts(validation.accepted(), keep=("digest", "file_id"))
        _, line_index, first_id = run_concurrently(
            self._warehouse.spark,
            partial(self._warehouse.write, REJECTED_FLIGHTS, validation.rejected()),
            partial(DenseRankIndex, valid_facts, "line_no", self._work),
            partial(next_id, self._stored[FACT_FLIGHTS.name], "flight_id"),
        )
        facts_with_ids = line_index.number(valid_facts, "flight_id", first_id)
        new_facts = self._work.keep(
            facts.add_weather_id(facts_with_ids, self._extended(DIM_WEATHER))
        )
        self._new[FACT_FLIGHTS.name] = self._new[LOADED_FLIGHTS.name] = new_facts
