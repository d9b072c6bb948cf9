"""Tests for physical plan properties that determine whether jobs scale on a large cluster."""

import re

import pytest

from offblock.anomalies.spikes import detect_anomalies
from offblock.model.features import training_features
from offblock.operators import frames
from offblock.partners.delivery import Delivery
from offblock.quality.matching import unmatched_notices
from offblock.reports.delays import delay_histogram, delay_overview
from offblock.reports.filters import Period
from offblock.sources.feeds import CANCELLATIONS, FLIGHTS, WEATHER
from offblock.sources.scratch import materialize
from offblock.staging.cancellations import clean_notices, flag_flights
from offblock.staging.flights import clean_flights
from offblock.staging.weather import daily_weather
from offblock.warehouse.schema import FACT_FLIGHTS
from tests.support import (
    day_id,
    facts,
    make_feed_df,
    get_physical_plan,
    make_weather_df,
)

# The JVM interprets methods larger than this instead of JIT-compiling them.
JIT_LIMIT_BYTES = 8000


@pytest.fixture
def stored_facts(spark, store):
    store.write(
        FACT_FLIGHTS, facts(spark, [{"flight_date_id": day_id(n)} for n in range(3)])
    )
    return store.read(FACT_FLIGHTS)


@pytest.fixture
def skew_shows_early(as_if_large, configure):
    """Lower the AQE skew size thresholds to a few kilobytes, keeping other skew defaults."""
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.shuffle.partitions": "64",
        }
    )


def skewed_flights(spark):
    """Generate flights where a third of the rows share one departure airport and time slot."""
    defaults = (
        facts(spark, [{"weather_id": 1}])
        .drop("flight_id", "dep_airport_id")
        .first()
        .asDict()
    )
    literal_exprs = [
        f"{value!r} AS {name}" for name, value in defaults.items() if value is not None
    ]
    return spark.range(60_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS flight_id",
        "if(id % 3 = 0, 'HUB', string(id)) AS dep_airport_id",
        *literal_exprs,
    )


def test_report_scan_pushes_down_filters_and_prunes_columns(stored_facts):
    report_df = delay_overview(
        stored_facts, Period.of("2023-01-02", "2023-01-02"), "AAA", "Test Air"
    )
    scan = report_df._jdf.queryExecution().sparkPlan().collectLeaves().head().metadata()
    assert ">= 20230102" in scan.apply("PartitionFilters")
    pushed_filters = scan.apply("PushedFilters")
    assert "EqualTo(dep_airport_id,AAA), EqualTo(airline_id,Test Air)" in pushed_filters
    columns = re.findall(r"(\w+):", scan.apply("ReadSchema"))
    assert columns == ["dep_airport_id", "airline_id", "dep_delay_min", "is_delayed_15"]


@pytest.mark.parametrize(
    ("feed", "clean"), [(FLIGHTS, clean_flights), (WEATHER, daily_weather)]
)
def test_cleaning_shuffles_once_and_stays_under_jit_limit(
    spark, configure, capsys, feed, clean
):
    configure({"spark.sql.adaptive.enabled": "false"})
    cleaned_df = clean(materialize(make_feed_df(spark, feed, [{}]), "feed"))
    plan = get_physical_plan(cleaned_df)
    assert (plan.count("Exchange"), plan.count("FileScan"), plan.count("Python")) == (
        1,
        1,
        0,
    )
    cleaned_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert len(method_sizes) == 2 and max(map(int, method_sizes)) < JIT_LIMIT_BYTES


def test_global_aggregates_avoid_cross_joins_and_windows(spark, stored_facts):
    notices_df = clean_notices(make_feed_df(spark, CANCELLATIONS, [{}]))
    flagged_df = flag_flights(
        clean_flights(make_feed_df(spark, FLIGHTS, [{}])), notices_df
    )
    for df in (flagged_df, delay_histogram(stored_facts)):
        assert not re.search("Cartesian|NestedLoop|Window", get_physical_plan(df))


def test_anomaly_detection_aggregates_by_day_before_windowing(stored_facts):
    operators = re.findall(
        r"Window|HashAggregate", get_physical_plan(detect_anomalies(stored_facts))
    )
    assert operators == ["Window", "HashAggregate", "HashAggregate"]


def test_training_features_use_skew_join_when_broadcast_is_disabled(
    spark, skew_shows_early
):
    features_df = training_features(skewed_flights(spark), make_weather_df(spark, [{}]))
    assert max(features_df.toArrow()["slot_departures"].to_pylist()) == 20_000
    assert re.search(
        r"Join\(skew=true\) \[[^\]]*dep_airport_id", get_physical_plan(features_df)
    )


def test_line_audit_uses_skew_join_for_large_partner_file(spark, skew_shows_early):
    lines_df = spark.range(60_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS line_no",
        "'airports' AS feed",
        "if(id % 3 = 0, 0, id % 2000) AS file_id",
        "'IATA' AS line_text",
    )
    audit_df = Delivery(materialize(lines_df, "lines")).line_audit()
    assert len(audit_df.collect()) == 2000
    assert "skew=true" in get_physical_plan(audit_df)


def test_notice_matching_uses_skew_join_for_hot_key(spark, skew_shows_early):
    defaults = make_feed_df(spark, FLIGHTS, [{}]).select(*FLIGHTS.keys).first().asDict()
    feed_df = spark.range(120_000, numPartitions=8).selectExpr(
        *(f"{value!r} AS {name}" for name, value in defaults.items()),
        "if(id % 100 = 0, string(id), 'T1') AS tail_number",
    )
    notices_df = clean_notices(
        make_feed_df(spark, CANCELLATIONS, [{}, {"tail_number": "T2"}])
    )
    unmatched_df = unmatched_notices(materialize(feed_df, "feed"), notices_df)
    assert [notice.tail_number for notice in unmatched_df.collect()] == ["T2"]
    assert "skew=true" in get_physical_plan(unmatched_df)


def test_skewed_date_partition_is_written_by_multiple_tasks(
    spark, store, skew_shows_early
):
    flights_df = skewed_flights(spark).unionByName(
        facts(spark, []), allowMissingColumns=True
    )
    store.write(FACT_FLIGHTS, flights_df)
    assert len(store.read(FACT_FLIGHTS).inputFiles()) >= 8


def test_lookup_above_row_limit_is_not_broadcast(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 2)
    for num_rows, expected_join in {2: "BroadcastHashJoin", 3: "SortMergeJoin"}.items():
        lookup_df = frames.create_lookup_df(spark, zip(range(num_rows)), "id bigint")
        assert expected_join in get_physical_plan(spark.range(9).join(lookup_df, "id"))
