"""Tests for star schema loading and incremental updates."""

from pathlib import Path

import pytest
from offblock.quality.star import audit_constraints
from offblock.sources.feeds import AIRPORTS, CANCELLATIONS, FLIGHTS, WEATHER
from offblock.sources.tables import Store
from offblock.staging.airports import ingest_airports
from offblock.staging.cancellations import clean_notices, ingest_cancellations
from offblock.staging.enrichment import enrich_flights
from offblock.staging.flights import clean_flights, ingest_flights
from offblock.staging.schema import (
    STG_FLIGHTS_FLAGGED,
)
from offblock.staging.weather import daily_weather, ingest_weather
from offblock.warehouse import maintenance, marts, schema
from offblock.warehouse.schema import DIM_AIRPORT, DIM_WEATHER, FACT_FLIGHTS
from tests.support import facts, make_feed_df, make_table_df, values, make_weather_df


@pytest.fixture(scope="module")
def staging(spark, tmp_path_factory):
    store = Store(spark, tmp_path_factory.mktemp("staging"))
    flight_rows = [
        {
            "line_no": 70,
            "dep_delay": "14.996",
            "arr_airport": None,
            "flight_date": "2023-01-01",
        },
        {
            "line_no": 10,
            "dep_delay": "1.005",
            "arr_delay": "9999.994",
            "tail_number": "é" * 20,
        },
        {
            "line_no": 20,
            "dep_delay": "9999.995",
            "arr_airport": "FAR",
            "airline": "Other Air",
        },
        {"line_no": 30, "airline": "x" * 51, "deptime_label": "x" * 11},
    ]
    airport_rows = [
        {"latitude": "-1.0000005"},
        {"airport_id": "BBB"},
        {"airport_id": "FAR", "longitude": "999.9999995"},
    ]
    weather_rows = [
        {"airport_id": "BBB", "tavg": "-0.005"},
        {"tavg": "10.27"},
        {"tavg": "10.28"},
        {"weather_date": "2023-03-02"},
        {"weather_date": "2023-02-01", "wspd": "99999"},
        {"airport_id": "FAR"},
    ]
    ingest_flights(make_feed_df(spark, FLIGHTS, flight_rows), store)
    ingest_cancellations(make_feed_df(spark, CANCELLATIONS, []), store)
    ingest_airports(make_feed_df(spark, AIRPORTS, airport_rows), store)
    ingest_weather(make_feed_df(spark, WEATHER, weather_rows), store)
    enrich_flights(store)
    return store


@pytest.fixture
def airports(spark):
    return make_table_df(
        spark, DIM_AIRPORT, [{"airport_id": "AAA"}, {"airport_id": "BBB"}]
    )


def test_marts_count_null_delays_and_treat_missing_flags_as_false(spark, store):
    feed_df = make_feed_df(
        spark, FLIGHTS, [{"dep_delay": "30"}, {"dep_delay": "-9"}, {}]
    )
    ingest_flights(feed_df, store)
    clean_flights(feed_df).write.parquet(store.location(STG_FLIGHTS_FLAGGED).path)
    marts.build_daily_marts(store, store)
    assert values(store.read(marts.DELAY_MART), *marts.DELAY_METRICS) == [
        (3, 15, 1, 1 / 3)
    ]
    cancellations_df = store.read(marts.CANCELLATION_MART)
    assert values(cancellations_df, *marts.CANCELLATION_METRICS) == [(3, 0, 0, 0, 0)]


def test_merge_flights_upserts_idempotently(spark, store, airports):
    history_rows = [
        {"dep_delay_min": 5, "arr_delay_min": 5, "cancelled": True, "weather_id": 3},
        {"dep_delay_min": 6},
        {"flight_id": 50, "flight_date_id": 20230101, "dep_delay_min": 1},
    ]
    feed_rows = [
        {"dep_delay": "99"},
        {"tail_number": "T3", "dep_delay": "2"},
        {"tail_number": "T2", "dep_delay": "3"},
        {"dep_delay": "20", "arr_airport": "AAA"},
        {"tail_number": None},
        {"dep_delay": "10000"},
    ]
    flights_df = clean_flights(make_feed_df(spark, FLIGHTS, feed_rows))
    store.write(FACT_FLIGHTS, facts(spark, history_rows))
    marts.build_history_mart(store.read(FACT_FLIGHTS), store)
    unaffected_partition = Path(
        store.location(marts.HISTORY_DELAY_MART).path, "date_id=20230101"
    )
    unaffected_files = sorted(unaffected_partition.iterdir())

    for expected_inserts in (2, 0):
        changes_df = maintenance.merge_flights(flights_df, airports, store)
        assert (
            changes_df.filter("merge_action = 'inserted'").count() == expected_inserts
        )
        merged_df = store.read(FACT_FLIGHTS)
        columns = (
            "flight_id",
            "arr_airport_id",
            "dep_delay_min",
            "arr_delay_min",
            "weather_id",
        )
        assert values(merged_df, *columns, "cancelled", "is_delayed_15") == [
            (1, "BBB", 20, None, 3, True, True),
            (2, "BBB", 20, None, None, False, True),
            (50, "BBB", 1, None, None, False, False),
            (51, "BBB", 2, None, None, False, False),
            (52, "BBB", 3, None, None, False, False),
        ]
        assert marts.refresh_history_mart(merged_df, changes_df, store) == [20230301]
        mart_df = store.read(marts.HISTORY_DELAY_MART)
        metrics = values(mart_df, "total_flights", "avg_dep_delay_min", "is_restated")
        assert metrics == [(1, 1, False), (4, 11.25, True)]
    assert sorted(unaffected_partition.iterdir()) == unaffected_files
    unmerged_rows = values(store.read(schema.UNMERGED_FLIGHTS), "line_no", "reason")
    assert unmerged_rows == [(5, "missing_key"), (6, "out_of_range")]


def test_upsert_weather_preserves_surrogate_keys(spark, store, airports):
    store.write(
        DIM_WEATHER, make_weather_df(spark, [{"weather_id": 7}, {"date_id": 20230101}])
    )
    feed_rows = [
        {"airport_id": "BBB"},
        {"weather_date": "2030-01-01"},
        {},
        {"airport_id": "ZZZ"},
    ]
    for _ in range(2):
        maintenance.upsert_weather(
            daily_weather(make_feed_df(spark, WEATHER, feed_rows)), airports, store
        )
        assert values(
            store.read(DIM_WEATHER), "weather_id", "airport_id", "date_id", "tavg"
        ) == [
            (2, "AAA", 20230101, 10),
            (7, "AAA", 20230301, None),
            (8, "AAA", 20300101, None),
            (9, "BBB", 20230301, None),
        ]
    assert values(store.read(schema.UNMERGED_WEATHER), "airport_id") == [("ZZZ",)]


def test_relink_weather_fixes_null_and_incorrect_foreign_keys_idempotently(
    spark, store
):
    rows = [
        {},
        {"weather_id": 9},
        {"weather_id": 1},
        {"weather_id": 9, "dep_airport_id": "aaa"},
    ]
    store.write(FACT_FLIGHTS, facts(spark, rows))
    weather_df = make_weather_df(spark, [{"tavg": None}])
    changes_df = maintenance.relink_weather(weather_df, store)
    assert values(changes_df, "flight_id", "old_weather_id", "weather_id") == [
        (1, None, 1),
        (2, 9, 1),
    ]
    assert maintenance.relink_weather(weather_df, store).isEmpty()
    expected_df = facts(spark, [{"weather_id": 1}] * 3 + rows[3:])
    assert values(store.read(FACT_FLIGHTS)) == values(expected_df)


def test_late_notices_set_and_clear_flags_idempotently(spark, store):
    history_rows = [{"cancelled": True}, {"diverted": True}, {"tail_number": None}]
    store.write(FACT_FLIGHTS, facts(spark, history_rows))
    notices_df = clean_notices(
        make_feed_df(spark, CANCELLATIONS, [{"is_diverted": "yes"}])
    )
    changes_df = maintenance.apply_late_notices(notices_df, store)
    assert values(changes_df, "flight_id", "was_cancelled", "cancelled") == [
        (1, True, False)
    ]
    assert maintenance.apply_late_notices(notices_df, store).isEmpty()
    assert values(store.read(FACT_FLIGHTS)) == values(
        facts(spark, [history_rows[1], *history_rows[1:]])
    )
