"""Tests that the data quality checks detect injected defects."""

from datetime import date

import pytest

from offblock.errors import MissingColumnError
from offblock.quality import feeds, matching, staging
from offblock.quality.star import audit_constraints
from offblock.quality.warehouse import audit_warehouse, weather_gaps
from offblock.sources.feeds import AIRPORTS, CANCELLATIONS, FLIGHTS, WEATHER
from offblock.staging.airports import clean_airports
from offblock.staging.cancellations import clean_notices, merge_notices
from offblock.staging.flights import clean_flights, ingest_flights
from offblock.staging.schema import STG_FLIGHTS
from offblock.staging.weather import daily_weather
from offblock.warehouse.schema import (
    DIM_AIRLINE,
    DIM_AIRPORT,
    DIM_DATE,
    DIM_WEATHER,
    FACT_FLIGHTS,
)
from tests.support import (
    day_id,
    facts,
    make_feed_df,
    make_table_df,
    values,
    make_weather_df,
)


def test_profile_counts_missing_unparseable_and_valid_values(spark):
    feed_df = make_feed_df(
        spark, WEATHER, [{"prcp": value} for value in (None, " n/a", "T", "0.5")]
    )
    profile_df = feeds.profile_fields(WEATHER, feed_df).filter(
        "column_name IN ('prcp', 'station')"
    )
    assert values(profile_df.drop("table_name")) == [
        ("prcp", 2, 1, 1),
        ("station", 0, 0, 4),
    ]


def test_flight_checks_report_sample_violations_for_raw_and_staged_data(spark, store):
    rows = [
        {"arr_airport": "b2"},
        {"arr_airport": "b2"},
        {"airline": None, "dep_delay": "-4"},
    ]
    feed_df = make_feed_df(spark, FLIGHTS, rows)
    ingest_flights(feed_df, store)
    report_df = staging.check_staged_flights(store, feed_df)
    assert report_df.count() == 24
    assert values(report_df.filter("NOT passed").drop("passed")) == [
        ("raw", "airport_code", "arr_airport", 2, ["B2"]),
        ("raw", "non_negative", "dep_delay", 1, ["-4.0"]),
        ("raw", "not_null", "airline", 1, ["line 3"]),
        ("staged", "airport_code", "arr_airport", 1, ["B2"]),
    ]


def test_staged_flight_checks_raise_on_missing_optional_column(spark, store):
    STG_FLIGHTS.empty(spark).drop("arr_delay").write.parquet(
        store.location(STG_FLIGHTS).path
    )
    with pytest.raises(MissingColumnError, match="arr_delay"):
        staging.check_staged_flights(store)


def test_empty_column_check_fails_only_for_unprotected_columns(spark):
    flights_df = make_table_df(spark, STG_FLIGHTS, [{"delay_nas": 0}])
    flights_df = flights_df.select("line_no", "dep_delay", "delay_nas", "dep_hour")
    results = values(staging.column_checks(flights_df), "column_name", "passed")
    assert results == [("delay_nas", True), ("dep_delay", True), ("dep_hour", False)]
    assert (
        staging.column_checks(flights_df, ["dep_hour"]).filter("NOT passed").isEmpty()
    )
    assert (
        staging.column_checks(flights_df.filter("false")).filter("NOT passed").isEmpty()
    )


def test_reports_ambiguous_keys_unmatched_notices_and_corrected_flights(spark):
    flight_rows = [{"dep_delay": "20"}, {"arr_delay": "1"}, {"tail_number": "T3"}]
    flights_df = make_feed_df(spark, FLIGHTS, flight_rows)
    notice_rows = [{"tail_number": tail} for tail in ("T1", "T2", "T2", "T3")]
    notices_df = clean_notices(make_feed_df(spark, CANCELLATIONS, notice_rows))
    ambiguous_df = matching.ambiguous_notice_keys(flights_df, notices_df)
    assert [row[3:] for row in values(ambiguous_df)] == [
        ("T1", 1, 2, 1),
        ("T2", 2, 0, 2),
    ]
    assert values(matching.unmatched_notices(flights_df, notices_df), "line_no") == [
        (2,)
    ]
    corrected_df = matching.corrected_flights(clean_flights(flights_df))
    assert [row[5:] for row in values(corrected_df)] == [(2, 2, 20, None, True)]


def test_warehouse_audit_counts_each_violation_once(spark):
    weather_rows = [{}, {"weather_id": 1}, {"weather_id": 5, "airport_id": "BBB"}]
    flight_rows = [
        {"weather_id": 1},
        {"weather_id": 1},
        {"weather_id": 1, "flight_id": 1, "tail_number": "T2"},
        {"weather_id": 1, "airline_id": None},
        {"weather_id": 1, "is_delayed_15": True},
        {"weather_id": 99},
        {"weather_id": 5},
        {"weather_id": None},
    ]
    audit_df = audit_warehouse(
        facts(spark, flight_rows), make_weather_df(spark, weather_rows)
    )
    assert values(audit_df, "violations", "passed") == [(1, False)] * 9
    empty_audit_df = audit_warehouse(facts(spark, []), make_weather_df(spark, []))
    assert values(empty_audit_df, "violations", "passed") == [(0, True)] * 9


def test_normalized_airport_code_is_not_reparsed_as_null_marker(spark):
    flights_df = make_feed_df(
        spark, FLIGHTS, [{"dep_airport": "na", "deptime": t} for t in "122"]
    )
    notices_df = merge_notices(
        make_feed_df(spark, CANCELLATIONS, [{"dep_airport": "na"}])
    ).kept()
    keys_df = matching.ambiguous_notice_keys(flights_df, notices_df)
    assert values(keys_df, "dep_airport", "num_notices", "num_flights") == [
        ("NA", 1, 2)
    ]


def test_join_coverage_counts_matched_flights_per_source(spark):
    rows = [
        {},
        {"tail_number": None},
        {"flight_date": "2023-03-02"},
        {"dep_airport": "CCC"},
    ]
    coverage_df = matching.join_coverage(
        clean_flights(make_feed_df(spark, FLIGHTS, rows)),
        clean_notices(make_feed_df(spark, CANCELLATIONS, [{"is_cancelled": "0"}] * 2)),
        daily_weather(make_feed_df(spark, WEATHER, [{}, {}])),
        clean_airports(
            make_feed_df(spark, AIRPORTS, [{"name": "Aton"}, {"airport_id": "CCC"}])
        ),
    )
    assert values(coverage_df) == [
        ("airports", 4, 3, 0.75),
        ("cancellations", 4, 1, 0.25),
        ("weather", 4, 2, 0.5),
    ]


def test_weather_gaps_span_months_and_end_on_days_without_flights(spark):
    flights_df = facts(
        spark, [{"flight_date_id": day_id(n)} for n in (29, 30, 30, 31, 33)]
    )
    weather_df = make_weather_df(
        spark, [{"date_id": day_id(29)}, {"date_id": day_id(31), "wspd": None}]
    )
    assert values(weather_gaps(flights_df, weather_df)) == [
        ("AAA", date(2023, 1, 31), date(2023, 2, 1), 2, 3),
        ("AAA", date(2023, 2, 3), date(2023, 2, 3), 1, 1),
    ]
