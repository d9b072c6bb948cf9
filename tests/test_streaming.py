"""Tests for streaming queries with restarts, failures, and late or duplicate records."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from offblock.anomalies.spikes import SpikeRule, detect_anomalies
from offblock.errors import MissingInputError
from offblock.model import queries as model_queries
from offblock.model.delay_model import DelayModel
from offblock.model.features import materialize_cells
from offblock.model.scoring import RESPONSES, REQUESTS
from offblock.sources.feeds import CANCELLATIONS, FLIGHTS, WEATHER
from offblock.sources.tables import Store
from offblock.staging.schema import STG_FLIGHTS
from offblock.streaming import (
    anomalies,
    cancellations,
    feeds,
    partners,
    queries,
    schema,
)
from offblock.streaming.requests import serve_requests
from offblock.streaming.sinks import Sink, await_all
from offblock.streaming.sources import replay, watch
from offblock.warehouse.schema import FACT_FLIGHTS
from tests.support import (
    assert_same_rows,
    data_dir,
    day_id,
    facts,
    make_raw_feed_df,
    make_table_df,
    values,
    make_weather_df,
)


@pytest.fixture(autouse=True)
def little_state(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that adds a file to a feed's landing directory and returns a new stream."""

    def append_feed_file(feed, *rows):
        landing_dir = str(tmp_path / feed.name)
        make_raw_feed_df(spark, feed, rows).coalesce(1).write.mode("append").parquet(
            landing_dir
        )
        return watch(spark, landing_dir, feed.table_schema)

    return append_feed_file


def test_deduplicates_flights_across_restarts(store, deliver):
    stream = deliver(
        FLIGHTS, {"dep_delay": "-3"}, {"dep_delay": "-3"}, {"flight_date": "tbd"}
    )
    await_all(feeds.stage_flights(stream, Sink(store)))
    new_stream = deliver(
        FLIGHTS, {"dep_delay": "-3 "}, {"dep_delay": "-5"}, {"arr_delay": "-3"}
    )
    await_all(feeds.stage_flights(new_stream, Sink(store)))
    assert values(store.read(STG_FLIGHTS), "dep_delay") == [(None,), (0,), (0,)]
    missing_keys_df = store.read(schema.KEYLESS_FLIGHTS)
    assert values(missing_keys_df, "flight_date", "missing_keys") == [
        ("tbd", ["flight_date"])
    ]


def test_batch_retry_after_upsert_is_idempotent(store, deliver, monkeypatch):
    def upsert_and_fail(*args):
        original_upsert(*args)
        raise InterruptedError

    original_upsert = Store.upsert
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "upsert", upsert_and_fail)
        await_all(
            feeds.maintain_delay_mart(
                deliver(FLIGHTS, {"dep_delay": "30"}), Sink(store)
            )
        )
    late_stream = deliver(
        FLIGHTS, {"dep_delay": "30"}, {"dep_delay": "10"}, {"flight_date": "2001-01-01"}
    )
    await_all(feeds.maintain_delay_mart(late_stream, Sink(store)))
    mart_df = store.read(schema.LIVE_DELAYS)
    assert values(mart_df, "total_flights", "avg_dep_delay_min") == [(1, None), (2, 20)]


def test_daily_weather_aggregates_all_batches_including_backdated_files(
    store, deliver, tmp_path
):
    weather_stream = deliver(
        WEATHER, {"tavg": "1", "prcp": "1"}, {"tavg": "1", "prcp": "1"}
    )
    await_all(feeds.maintain_daily_weather(weather_stream, Sink(store)))
    processed_files = set(Path(tmp_path, WEATHER.name).iterdir())
    weather_stream = deliver(WEATHER, {"tavg": "7"})
    for file in set(Path(tmp_path, WEATHER.name).iterdir()) - processed_files:
        os.utime(file, (1e9, 1e9))
    await_all(feeds.maintain_daily_weather(weather_stream, Sink(store)))
    assert values(store.read(schema.LIVE_WEATHER), "num_readings", "tavg", "prcp") == [
        (3, 3, 2)
    ]


def test_keeps_notice_with_lowest_line_number_regardless_of_arrival_order(
    store, deliver
):
    def ingest_and_get_counts(flights, notices):
        streams = deliver(FLIGHTS, *flights), deliver(CANCELLATIONS, *notices)
        await_all(cancellations.maintain_cancellation_rates(*streams, Sink(store)))
        rates_df = store.read(schema.LIVE_CANCELLATION_RATES)
        return values(rates_df, "total_flights", "cancelled_count", "diverted_count")

    next_day_notice = {"line_no": 7, "flight_date": "2023-03-02"}
    assert (
        ingest_and_get_counts(
            [],
            [{"line_no": 5, "is_cancelled": "Y", "is_diverted": "0"}, next_day_notice],
        )
        == []
    )
    unaffected_files = list(
        Path(store.location(schema.NOTICE_LEDGER).path).glob("*=20230302/*.parquet")
    )
    assert ingest_and_get_counts(
        [{}, {"deptime": "900"}, {"tail_number": None}], [{"line_no": 6}]
    ) == [(3, 2, 0)]
    assert ingest_and_get_counts([{}], [{"line_no": 4, "is_diverted": "2"}]) == [
        (3, 0, 2)
    ]
    assert unaffected_files and all(file.exists() for file in unaffected_files)


def test_late_arriving_flight_retracts_alert_for_later_day(spark, store, tmp_path):
    rule = SpikeRule(min_flights=1)

    def ingest_and_get_alerts(delays):
        rows = [
            {"flight_date_id": day_id(day), "dep_delay_min": delays[day]}
            for day in delays
        ]
        facts(spark, rows).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "facts")
        )
        stream = watch(spark, tmp_path / "facts", FACT_FLIGHTS.schema)
        await_all(anomalies.maintain_verdicts(stream, Sink(store), rule))
        return values(
            anomalies.read_anomaly_scores(store, rule).filter("is_anomaly"),
            "avg_dep_delay",
        )

    assert ingest_and_get_alerts({**dict.fromkeys(range(35), 10), 35: 60}) == [(60,)]
    assert ingest_and_get_alerts({20: 1990}) == [(1000,)]


def test_late_arriving_flights_rescore_only_nearby_days(
    spark, store, tmp_path, monkeypatch
):
    rule = SpikeRule(threshold=1, window=5, min_days=3, min_flights=1)
    facts_dir = tmp_path / "facts"
    original_score = anomalies.with_rolling_scores
    scored_day_counts = []

    def count_and_score(daily_df, rule):
        scored_day_counts.append(daily_df.count())
        return original_score(daily_df, rule)

    def ingest_delays(delays):
        rows = [
            {"flight_date_id": day_id(day), "dep_delay_min": delays[day]}
            for day in delays
        ]
        facts(spark, rows).coalesce(1).write.mode("append").parquet(str(facts_dir))
        stream = watch(spark, facts_dir, FACT_FLIGHTS.schema)
        await_all(anomalies.maintain_verdicts(stream, Sink(store), rule))

    monkeypatch.setattr(anomalies, "with_rolling_scores", count_and_score)
    # Daily flights, followed by data so sparse that one rolling window spans years.
    ingest_delays(
        {day: day * day % 47 for day in [*range(400), *range(600, 2600, 200)]}
    )
    ingest_delays({30: 500, 1300: 300})
    assert scored_day_counts[0] == 410 and scored_day_counts[1] < 110
    expected_df = detect_anomalies(spark.read.parquet(str(facts_dir)), rule=rule)
    assert_same_rows(anomalies.read_anomaly_scores(store, rule), expected_df)


@pytest.mark.parametrize("num_files", [1, 4])
def test_replay_produces_multiple_micro_batches(spark, store, tmp_path, num_files):
    weather_df = make_raw_feed_df(spark, WEATHER, [{"prcp": "1"}] * 100)
    weather_df.repartition(num_files).write.parquet(str(tmp_path / "readings"))
    weather_stream = replay(spark, tmp_path / "readings", WEATHER.table_schema)
    [query] = feeds.maintain_daily_weather(weather_stream, Sink(store))
    await_all([query])
    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert max(batch_sizes) < sum(batch_sizes) == 100
    assert values(store.read(schema.LIVE_WEATHER), "prcp") == [(100,)]


def test_serve_requests_raises_when_model_is_missing(spark, store, tmp_path):
    with pytest.raises(MissingInputError, match="no delay model"):
        serve_requests(watch(spark, tmp_path, REQUESTS.schema), store, Sink(store))


def test_serves_each_request_exactly_once_across_restarts(spark, store, tmp_path):
    history_df = facts(
        spark, [{"weather_id": 1, "is_delayed_15": n == 0} for n in range(4)]
    )
    DelayModel.train(materialize_cells(history_df, make_weather_df(spark, [{}]))).save(
        store
    )
    features = {
        "airport_id": "AAA",
        "airline_id": "Test Air",
        "dep_time_label": "Morning",
    }
    features |= {"tavg": 1, "prcp": 1, "wspd": 1, "num_departures": 1}
    for ids in ([1, 2, 2], [2, 3]):
        requests_df = make_table_df(
            spark, REQUESTS, [{"request_id": n, **features} for n in ids]
        )
        requests_df.write.mode("append").parquet(str(tmp_path / "in"))
        request_stream = watch(spark, tmp_path / "in", REQUESTS.schema)
        await_all(serve_requests(request_stream, store, Sink(store)))
    responses = values(store.read(RESPONSES), "request_id", "probability")
    assert responses == [(n, pytest.approx(1 / 4)) for n in (1, 2, 3)]


def test_late_partner_files_update_airport_days_after_failure(
    store, tmp_path, monkeypatch
):
    def ingest_files(filename, **content_by_feed):
        for feed, content in content_by_feed.items():
            (tmp_path / "in" / feed).mkdir(parents=True, exist_ok=True)
            (tmp_path / "in" / feed / filename).write_text(content)
        await_all(partners.watch_partner_folder(tmp_path / "in", Sink(store)))

    def fail_upsert(*_):
        raise InterruptedError

    key_header = "FlightDate,Airline,Dep_Airport,Tail_Number"
    row_prefix = "2023-03-01,Test Air,AAA"
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "upsert", fail_upsert)
        # The last CSV row is intentionally malformed (unclosed quote).
        flights_csv = f'{key_header},Dep_Delay\n{row_prefix},T1,30\n2023-04-02,Test Air,AAA\n{row_prefix},"T9\n'
        ingest_files(
            "1.csv", flights=flights_csv, weather="station,dt,rain\nAAA,2023-03-01,1\n"
        )
    ingest_files(
        "2.csv",
        flights=f"Dep_Delay,{key_header}\n30,{row_prefix},T1\n10,{row_prefix},T2\n",
        cancellations=f"{key_header},Cancelled\n{row_prefix},T1,1\n",
        weather="station,rain\nAAA,5\n",
        airports="IATA,name\nAAA,Aton\n",
    )
    columns = (
        "dep_airport_name",
        "total_flights",
        "avg_dep_delay",
        "cancelled_count",
        "prcp",
    )
    airport_days = values(store.read(schema.LIVE_AIRPORT_DAYS), *columns)
    assert airport_days == [("Aton", 1, None, 0, None), ("Aton", 2, 20, 1, 1)]
    assert values(store.read(partners.REJECTED_FILES), "feed") == [("weather",)]
    assert values(store.read(partners.UNREADABLE_LINES), "reason") == [("bad_quote",)]


@pytest.mark.dataset
def test_streaming_responses_match_batch_responses(spark):
    dataset_dir = data_dir("sf0.001")
    batch_df = model_queries.validated_requests(spark, dataset_dir).join(
        model_queries.scored_requests(spark, dataset_dir), "request_id"
    )
    streamed_df = queries.answered_requests(spark, dataset_dir).drop("requested_at")
    assert_same_rows(streamed_df, batch_df.select(*streamed_df.columns))
