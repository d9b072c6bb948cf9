"""Join quality checks across flights, notices, weather and airports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from offblock.functions.delays import is_late
from offblock.functions.logic import all_not_null
from offblock.functions.measures import share_of
from offblock.operators.frames import (
    aggregate,
    aggregate_to_rows,
    derive,
    filter_without_pushdown,
    add_pushdown_barrier,
)
from offblock.sources.feeds import FLIGHTS
from offblock.staging.cancellations import NOTICE_KEY, flag_flights
from offblock.staging.enrichment import enrich
from offblock.staging.flights import get_dedup_columns
from offblock.staging.schema import FLAGS

# For each join, the condition that is true when a flight has a match.
_MATCH_CONDITIONS = {
    "cancellations": "has_notice",
    "weather": "weather_airport_id IS NOT NULL",
    "airports": "dep_airport_name IS NOT NULL",
}


def join_coverage(
    flights: DataFrame, notices: DataFrame, weather: DataFrame, airports: DataFrame
) -> DataFrame:
    """Count staged flights matched per join: notice, departure weather, departure airport name."""
    join_metrics = (
        {
            "join_name": f"'{name}'",
            "total_flights": "count(*)",
            "matched_flights": f"count_if({condition})",
            "match_rate": share_of(condition),
        }
        for name, condition in _MATCH_CONDITIONS.items()
    )
    return aggregate_to_rows(
        enrich(flag_flights(flights, notices), weather, airports), [], join_metrics
    )


def ambiguous_notice_keys(raw_flights: DataFrame, notices: DataFrame) -> DataFrame:
    """Return join keys with multiple notices (only the first is used) or multiple flight legs.

    A notice does not identify a leg, so it flags every flight of the aircraft from that airport
    that day. Both sides have one row per key before the join, so duplicates cannot cause fan-out.
    """
    non_key_feed = FLIGHTS.only(set(FLIGHTS.field_names) - set(NOTICE_KEY))
    flights = non_key_feed.read_labels(
        add_pushdown_barrier(
            _filter_flights_with_notices(raw_flights, notices), NOTICE_KEY
        )
    )
    flights = flights.select(*get_dedup_columns(flights)).distinct()
    leg_counts = aggregate(
        add_pushdown_barrier(flights, NOTICE_KEY), NOTICE_KEY, legs="count(*)"
    )
    key_counts = notices.join(leg_counts, NOTICE_KEY, "left").selectExpr(
        *NOTICE_KEY,
        "num_rows AS num_notices",
        "coalesce(legs, 0) AS num_flights",
        "line_no AS first_line_no",
    )
    return key_counts.filter("num_notices > 1 OR num_flights > 1")


def unmatched_notices(raw_flights: DataFrame, notices: DataFrame) -> DataFrame:
    """Return cleaned notices that match no flight in the feed, so are excluded from all rates."""
    matched_keys = (
        add_pushdown_barrier(
            _filter_flights_with_notices(raw_flights, notices), NOTICE_KEY
        )
        .select(*NOTICE_KEY)
        .distinct()
    )
    return notices.join(matched_keys, NOTICE_KEY, "left_anti").select(
        "line_no", *NOTICE_KEY, *FLAGS
    )


def _filter_flights_with_notices(
    raw_flights: DataFrame, notices: DataFrame
) -> DataFrame:
    """Return the small subset of raw flights that have a notice, with only the join keys parsed."""
    keyed_flights = add_pushdown_barrier(
        FLIGHTS.only(NOTICE_KEY).read_labels(raw_flights), NOTICE_KEY
    )
    return keyed_flights.join(notices, NOTICE_KEY, "left_semi")


def corrected_flights(flights: DataFrame) -> DataFrame:
    """Return legs staged in multiple versions, with their first and last departure delay.

    A full load counts each version as a flight, while a merge keeps only the last, so these rows
    explain the difference between the two.
    """
    leg_key = [*NOTICE_KEY, "deptime_label"]
    legs = aggregate(
        filter_without_pushdown(flights, all_not_null(leg_key)),
        leg_key,
        num_versions="count(*)",
        last_line_no="max(line_no)",
        first_dep_delay="min_by(dep_delay, line_no)",
        last_dep_delay="max_by(dep_delay, line_no)",
    )
    lateness_changed = f"{is_late('first_dep_delay')} != {is_late('last_dep_delay')}"
    return derive(legs.filter("num_versions > 1"), lateness_changed=lateness_changed)
