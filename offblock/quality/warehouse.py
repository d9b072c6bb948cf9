"""Integrity audits for the warehouse, since its file storage does not enforce constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from offblock.functions.dates import from_date_id
from offblock.functions.delays import is_late
from offblock.functions.logic import all_not_null
from offblock.operators.frames import aggregate, aggregate_to_rows, derive, union_all
from offblock.sources.scratch import materialize
from offblock.warehouse.facts import WEATHER_JOIN_KEY, build_weather_lookup
from offblock.warehouse.schema import (
    DIM_WEATHER,
    FACT_FLIGHTS,
    REQUIRED_FACT_COLUMNS,
    REQUIRED_WEATHER_COLUMNS,
    WEATHER_MEASURES,
)


def audit_warehouse(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Return one row per check with the number of rows that violate it.

    Checks are independent. For example, duplicate weather keys do not inflate the violation
    counts of the referential integrity checks.
    """
    flight_columns = [name for name in FACT_FLIGHTS.columns if name != "flight_id"]
    flight_rules = {
        "required_not_null": f"count_if(NOT {all_not_null(REQUIRED_FACT_COLUMNS)})",
        "delay_flag": f"count_if(is_delayed_15 != {is_late('dep_delay_min')})",
    }
    weather_rules = {
        "required_not_null": f"count_if(NOT {all_not_null(REQUIRED_WEATHER_COLUMNS)})"
    }
    results = union_all(
        [
            _count_duplicates("flight_id_unique", flights, FACT_FLIGHTS.key),
            _count_duplicates(
                "repeated_flight",
                _find_duplicate_candidates(flights, flight_columns),
                flight_columns,
            ),
            _count_duplicates("weather_id_unique", weather, ["weather_id"]),
            _count_duplicates("weather_airport_day_unique", weather, DIM_WEATHER.key),
            _count_violations(flights, flight_rules),
            _count_violations(weather, weather_rules),
            _check_weather_references(flights, weather),
        ]
    )
    totals = aggregate(results, ["check_name"], violations="coalesce(sum(found), 0)")
    return derive(totals, passed="violations = 0")


def _count_violations(df: DataFrame, checks: Mapping[str, str]) -> DataFrame:
    row_exprs = (
        {"check_name": f"'{name}'", "found": expr} for name, expr in checks.items()
    )
    return aggregate_to_rows(df, [], row_exprs)


def _count_duplicates(check_name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
    return _count_violations(
        aggregate(df, key, copies="count(*)"), {check_name: "sum(copies - 1)"}
    )


def _find_duplicate_candidates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with a non-unique hash, so only these need all their columns shuffled."""
    hashed = derive(df, _hash=f"xxhash64({', '.join(columns)})")
    duplicate_hashes = aggregate(hashed, ["_hash"], copies="count(*)").filter(
        "copies > 1"
    )
    return hashed.join(
        materialize(duplicate_hashes, "shared-hashes"), "_hash", "left_semi"
    )


def _check_weather_references(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Count invalid weather references, pre-aggregating by key to avoid joining every flight."""
    ref_key = [*WEATHER_JOIN_KEY, "weather_id"]
    ref_counts = aggregate(flights, ref_key, num_flights="count(*)")
    for flag, join_key in {
        "has_row": ["weather_id"],
        "has_day": WEATHER_JOIN_KEY,
        "fits": ref_key,
    }.items():
        lookup = (
            build_weather_lookup(weather)
            .selectExpr(*join_key, f"true AS {flag}")
            .distinct()
        )
        ref_counts = ref_counts.join(lookup, join_key, "left").fillna(False, flag)
    failure_conditions = {
        "weather_reference": "weather_id IS NOT NULL AND NOT has_row",
        "weather_link_wrong": "has_row AND NOT fits",
        "weather_link_missing": "weather_id IS NULL AND has_day",
    }
    return _count_violations(
        ref_counts,
        {
            name: f"sum(if({condition}, num_flights, 0))"
            for name, condition in failure_conditions.items()
        },
    )


def weather_gaps(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Find consecutive days on which an airport had flights but missing or incomplete weather.

    The delay model cannot use these flights. Days are grouped with the gaps-and-islands technique:
    within a contiguous date range, the date minus its per-airport row number is constant.
    """
    complete_weather = build_weather_lookup(
        weather.filter(all_not_null(WEATHER_MEASURES))
    )
    gap_days = (
        aggregate(flights, WEATHER_JOIN_KEY, flights="count(*)")
        .join(complete_weather, WEATHER_JOIN_KEY, "left")
        .filter("weather_id IS NULL")
        .selectExpr(
            "dep_airport_id AS airport_id",
            f"{from_date_id('flight_date_id')} AS day",
            "flights",
        )
    )
    island_key = (
        "date_sub(day, row_number() OVER (PARTITION BY airport_id ORDER BY day))"
    )
    return aggregate(
        derive(gap_days, run=island_key),
        ["airport_id", "run"],
        first_date="min(day)",
        last_date="max(day)",
        num_days="int(count(*))",
        num_flights="sum(flights)",
    ).drop("run")
