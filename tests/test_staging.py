"""Tests for cleaning and joining the feeds, using synthetic dirty data."""

from datetime import date

import pytest

from offblock.errors import MissingInputError
from offblock.sources.feeds import AIRPORTS, CANCELLATIONS, FLIGHTS, WEATHER, read_feed
from offblock.staging.airports import clean_airports, ingest_airports
from offblock.staging.cancellations import (
    FlagReport,
    clean_notices,
    ingest_cancellations,
)
from offblock.staging.cleaning import RowLoss
from offblock.staging.enrichment import enrich, enrich_flights
from offblock.staging.flights import clean_flights, ingest_flights
from offblock.staging.schema import (
    STG_AIRPORTS,
    STG_FLIGHTS,
    STG_FLIGHTS_ENRICHED,
    STG_FLIGHTS_FLAGGED,
    STG_WEATHER,
    with_extras,
)
from offblock.staging.weather import daily_weather, ingest_weather
from tests.support import make_feed_df, values


def test_flights_are_deduplicated_as_strings_before_numeric_parsing(spark, store):
    rows = [
        {"dep_delay": "-3"},
        {
            "dep_delay": " -3",
            "dep_airport": "aaa\t",
            "flight_date": "2023-03-01 08:00:00",
        },
        {"dep_delay": "-3", "arr_delay": "N/A"},
        {"dep_delay": "-5"},
        {"dep_delay": "7"},
        {"dep_delay": "7.0"},
        {"dep_delay": "7", "airline": "TEST AIR"},
        {"airline": " "},
        {"dep_airport": "NA"},
        {"flight_date": "2023-02-30"},
    ]
    assert ingest_flights(make_feed_df(spark, FLIGHTS, rows), store) == RowLoss(
        10, 3, 2, 5
    )
    expected = [(1, 0), (4, 0), (5, 7), (6, 7), (7, 7)]
    assert values(store.read(STG_FLIGHTS), "line_no", "dep_delay") == expected


def test_empty_feeds_produce_empty_tables(spark, store):
    zero_counts = RowLoss(0, 0, 0, 0)
    assert ingest_flights(make_feed_df(spark, FLIGHTS, []), store) == zero_counts
    report = ingest_cancellations(make_feed_df(spark, CANCELLATIONS, []), store)
    assert report == FlagReport(zero_counts, 0, 0)
    assert store.read(STG_FLIGHTS_FLAGGED).isEmpty()


@pytest.mark.parametrize(
    ("flags", "expected"),
    [
        (["Y", "1", "0", "x", "-0", "2.5"], [False, True, False, False, False, True]),
        (
            ["Y", "no", None, " TRUE ", "t", "yes"],
            [True, False, False, True, True, True],
        ),
    ],
)
def test_flag_column_is_parsed_as_either_numeric_or_text(spark, flags, expected):
    rows = [
        {"tail_number": f"T{n}", "is_cancelled": flag} for n, flag in enumerate(flags)
    ]
    notices_df = clean_notices(make_feed_df(spark, CANCELLATIONS, rows))
    assert values(notices_df, "line_no", "is_cancelled") == list(enumerate(expected, 1))


def test_first_notice_flags_all_matching_flights_and_dropped_notices_are_ignored(
    spark, store
):
    legs = [
        {"deptime": "800"},
        {"deptime": "1800"},
        {"tail_number": None},
        {"tail_number": "t1"},
    ]
    notice_rows = [
        {"is_cancelled": "yes", "dep_airport": " aaa"},
        {"is_cancelled": "0", "is_diverted": "yes"},
        {"is_cancelled": "1", "tail_number": None},
    ]
    ingest_flights(make_feed_df(spark, FLIGHTS, legs), store)
    report = ingest_cancellations(
        make_feed_df(spark, CANCELLATIONS, notice_rows), store
    )
    assert report == FlagReport(RowLoss(3, 1, 1, 1), total_flights=4, matched_flights=2)
    flags = values(
        store.read(STG_FLIGHTS_FLAGGED), "line_no", "is_cancelled", "is_diverted"
    )
    assert flags == [
        (1, True, False),
        (2, True, False),
        (3, False, False),
        (4, False, False),
    ]


def test_literal_mode_replaces_missing_identifiers_with_placeholder(spark, store):
    row = {"dep_airport": None, "tail_number": "NA", "is_cancelled": "1"}
    ingest_flights(
        make_feed_df(spark, FLIGHTS, [row, {"flight_date": None}]), store, "literal"
    )
    ingest_cancellations(make_feed_df(spark, CANCELLATIONS, [row]), store, "literal")
    flights_df = store.read(STG_FLIGHTS_FLAGGED)
    assert values(flights_df, "dep_airport", "tail_number", "is_cancelled") == [
        ("NAN", "nan", True)
    ]


def test_airport_deduplication_keeps_first_record_including_nulls(spark, store):
    rows = [
        {"line_no": 9, "name": "Later", "city": "Aton", "latitude": "1"},
        {"line_no": 4, "airport_id": " aaa", "name": "First", "latitude": "north"},
        {"line_no": 1, "airport_id": ""},
    ]
    assert ingest_airports(make_feed_df(spark, AIRPORTS, rows), store) == RowLoss(
        3, 1, 1, 1
    )
    assert values(store.read(STG_AIRPORTS)) == [
        ("AAA", "First", None, None, None, None, None)
    ]


def test_weather_readings_are_aggregated_without_precision_loss(spark, store):
    rows = [
        {
            "weather_date": "2023-03-01 06:00:00",
            "tavg": "10.27",
            "prcp": "0.1",
            "tmax": "1e300",
        },
        {
            "weather_date": "2023-03-01 18:00:00",
            "tavg": "10.28",
            "prcp": "0.2",
            "tmax": "0",
        },
        {"airport_id": "aaa", "prcp": "T", "wspd": "calm"},
        {"weather_date": "tbd"},
    ]
    assert ingest_weather(make_feed_df(spark, WEATHER, rows), store) == RowLoss(
        4, 1, 2, 1
    )
    expected_row = ("AAA", date(2023, 3, 1), 10.275, None, 5e299, 0.3, 0, None)
    assert values(store.read(STG_WEATHER)) == [expected_row]


def test_enrichment_does_not_drop_or_duplicate_flights(spark):
    flight_rows = [{"dep_delay": "15"}, {"dep_airport": "ZZZ"}]
    flights_df = clean_flights(make_feed_df(spark, FLIGHTS, flight_rows))
    weather_df = daily_weather(
        make_feed_df(spark, WEATHER, [{"tavg": "1"}, {"tavg": "3"}])
    )
    airports_df = clean_airports(
        make_feed_df(spark, AIRPORTS, [{"city": "Aton"}, {"city": "Other"}])
    )
    columns = (
        "line_no",
        "date_id",
        "weather_airport_id",
        "tavg",
        "dep_city",
        "is_delayed_15",
    )
    assert values(enrich(flights_df, weather_df, airports_df), *columns) == [
        (1, 20230301, "AAA", 2, "Aton", True),
        (2, 20230301, None, None, None, False),
    ]


def test_jobs_raise_on_missing_staging_tables(spark, store):
    with pytest.raises(MissingInputError, match="stg_flights "):
        ingest_cancellations(make_feed_df(spark, CANCELLATIONS, []), store)
    with pytest.raises(MissingInputError, match="stg_flights_flagged"):
        enrich_flights(store)


@pytest.mark.parametrize("last_column", ["Gate", "Tail_Number"])
def test_unmapped_columns_propagate_to_enriched_flights(
    spark, store, tmp_path, last_column
):
    csv_path = tmp_path / "flights.csv"
    csv_path.write_text(
        f"FlightDate,Airline,Dep_Airport,{last_column}\n2023-03-01,Air,AAA,B7\n"
    )
    ingest_flights(read_feed(spark, FLIGHTS, csv_path), store)
    ingest_cancellations(make_feed_df(spark, CANCELLATIONS, [{}]), store)
    ingest_weather(make_feed_df(spark, WEATHER, [{}]), store)
    ingest_airports(make_feed_df(spark, AIRPORTS, [{}]), store)
    enrich_flights(store)

    (flight,) = store.read(with_extras(STG_FLIGHTS_ENRICHED)).collect()
    extras = {
        name: flight[name]
        for name in flight.asDict().keys() - STG_FLIGHTS_ENRICHED.columns
    }
    assert extras == (
        {"extra_columns": {"Gate": "B7"}} if last_column == "Gate" else {}
    )
    assert store.read(STG_FLIGHTS_ENRICHED).columns == list(
        STG_FLIGHTS_ENRICHED.columns
    )
