"""Tests for shuffle volume and per-task data size. All test data is synthetic."""

from itertools import groupby
from pathlib import Path

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import collect_set, input_file_name, spark_partition_id

from offblock.operators import numbering, sieves
from offblock.operators.frames import create_local_df
from offblock.plans.queries import rebuild_from_csv
from offblock.plans.rebuild import Rebuild
from offblock.quality.queries import empty_columns
from offblock.quality.staging import check_staged_columns
from offblock.sources import scratch, task_sizes
from offblock.sources.dataset import Dataset
from offblock.sources.feeds import AIRPORTS, CANCELLATIONS, FLIGHTS, WEATHER, read_feed
from offblock.sources.scratch import Workspace
from offblock.staging.airports import ingest_airports
from offblock.staging.cancellations import (
    clean_notices,
    flag_flights,
    ingest_cancellations,
)
from offblock.staging.enrichment import enrich_flights
from offblock.staging.flights import clean_flights, ingest_flights
from offblock.staging.queries import enriched_flights, staged_flights
from offblock.staging.schema import STG_FLIGHTS_ENRICHED, STG_FLIGHTS_FLAGGED
from offblock.staging.weather import ingest_weather
from offblock.warehouse import maintenance
from offblock.warehouse.marts import aggregate_daily_cancellations
from offblock.warehouse.queries import daily_cancellation_mart
from offblock.warehouse.schema import FACT_FLIGHTS
from tests.support import (
    day_id,
    facts,
    make_feed_df,
    make_raw_feed_df,
    values,
    make_weather_df,
)

DISTINCT_TAIL_FLIGHTS = [{"tail_number": f"T{n}"} for n in range(200)]
NUM_FEED_FILES = 4


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write two days of one flight per aircraft, with a correction and cancellation on day two."""
    root = tmp_path_factory.mktemp("data") / "March 100%"
    flights = make_raw_feed_df(
        spark, FLIGHTS, [*DISTINCT_TAIL_FLIGHTS, {"dep_delay": "20"}]
    )
    tables = {
        "flights_feed": flights.repartition(NUM_FEED_FILES),
        "cancellations_feed": make_raw_feed_df(
            spark, CANCELLATIONS, [{"is_cancelled": "1"}]
        ),
        "weather_feed": make_raw_feed_df(spark, WEATHER, [{"prcp": "2"}]),
        "airports_feed": make_raw_feed_df(spark, AIRPORTS, [{}, {"airport_id": "BBB"}]),
        "flight_history": facts(
            spark,
            [{**row, "flight_date_id": day_id(0)} for row in DISTINCT_TAIL_FLIGHTS],
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(root / f"{name}.parquet"))
    return str(root)


@pytest.fixture
def files_fill_tasks(configure, monkeypatch):
    """Give each small file its own task. By default Spark would pack them all into one."""
    configure({"spark.sql.files.minPartitionNum": "1"})
    monkeypatch.setattr(task_sizes, "TASK_FILE_BYTES", 6 << 10)


@pytest.fixture
def feed_tasks(files_fill_tasks, monkeypatch):
    """Return a function that counts the tasks that read the flights feed. Call it after a job."""
    observation = Observation()
    original_feed = Dataset.feed

    def read_observed_feed(dataset, feed):
        if feed is not FLIGHTS:
            return original_feed(dataset, feed)
        df = original_feed(dataset, feed).withColumn("task", spark_partition_id())
        return df.observe(observation, collect_set("task").alias("tasks")).drop("task")

    monkeypatch.setattr(Dataset, "feed", read_observed_feed)
    return lambda: len(observation.get["tasks"])


def measure_shuffle(df, column, metric="shuffleRecordsWritten"):
    """Execute ``df`` and sum ``metric`` over the shuffle exchanges that include ``column``."""

    def sum_metric(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_metric(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_metric(node.plan())
        is_match = node.nodeName() == "Exchange" and column in list(
            node.schema().fieldNames()
        )
        value = node.metrics().apply(metric).value() if is_match else 0
        children = node.children()
        return value + sum(
            sum_metric(children.apply(n)) for n in range(children.size())
        )

    df.collect()
    return sum_metric(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_saturated_bloom_filter_join_matches_regular_join(spark, monkeypatch, how):
    monkeypatch.setattr(sieves, "WORD_INDEX_BITS", 1)
    large_df = spark.range(300).selectExpr("id", "nullif(id % 100, 7) AS k")
    small_df = spark.range(40).selectExpr("nullif(id % 30, 3) AS k", "id AS other")
    for right_df in (small_df, small_df.selectExpr("int(k) AS k", "other")):
        expected = large_df.join(right_df, "k", how)
        assert values(
            sieves.bloom_filter_join(large_df, right_df, ["k"], how)
        ) == values(expected)


def test_applying_changes_shuffles_only_updated_facts(spark, as_if_large):
    updated = FACT_FLIGHTS.with_changes(
        facts(spark, DISTINCT_TAIL_FLIGHTS), facts(spark, [{"cancelled": True}])
    )
    assert measure_shuffle(updated, "tail_number") == 1 and updated.count() == len(
        DISTINCT_TAIL_FLIGHTS
    )


def test_overlapping_jobs_restore_session_config(spark):
    config_key = "spark.sql.files.maxPartitionBytes"
    original_value = spark.conf.get(config_key)
    first_context = task_sizes.bounded_tasks(spark)
    first_context.__enter__()
    with task_sizes.bounded_tasks(spark):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(config_key) == str(task_sizes.TASK_FILE_BYTES)
    assert spark.conf.get(config_key) == original_value


def test_rebuild_exports_gzip_files_without_data_loss(spark, folder, monkeypatch):
    monkeypatch.setattr(Rebuild, "run", lambda _: [])
    path = rebuild_from_csv(spark, folder).sources[FLIGHTS]
    assert {Path(file).suffix for file in spark.read.text(path).inputFiles()} == {".gz"}
    assert values(read_feed(spark, FLIGHTS, path)) == values(
        Dataset(spark, folder).feed(FLIGHTS)
    )


def test_dense_rank_does_not_shuffle_input_rows(spark, as_if_large):
    sort_keys = [-(2**63), *range(-2100, 2100, 3), *range(5000, 5200), 2**63 - 1]
    df = create_local_df(
        spark, list(enumerate(sort_keys, 1))[::-1], "wanted bigint, line_no bigint"
    )
    with Workspace(spark, "test") as workspace:
        ranked = numbering.DenseRankIndex(df, "line_no", workspace).number(df, "n")
        assert values(ranked, "n", "line_no") == list(enumerate(sort_keys, 1))
        assert measure_shuffle(ranked, "wanted") == 0


@pytest.mark.parametrize("orders", [[5, 6, 9000], [5, 5, 9000]])
def test_ranks_are_consecutive_with_ties_and_above_broadcast_threshold(
    spark, as_if_large, monkeypatch, orders
):
    monkeypatch.setattr(numbering, "MAX_BROADCAST_BLOCKS", 1)
    df = create_local_df(spark, zip(orders), "line_no bigint")
    with Workspace(spark, "test") as workspace:
        ranked = numbering.DenseRankIndex(df, "line_no", workspace).number(df, "n")
        assert values(ranked, "n", "line_no") == list(enumerate(orders, 1))
        assert measure_shuffle(ranked, "line_no") == len(orders)


def test_notice_join_shuffles_only_matching_flights(spark, folder, as_if_large):
    notices = clean_notices(Dataset(spark, folder).feed(CANCELLATIONS))
    flagged = flag_flights(staged_flights(spark, folder), notices)
    assert measure_shuffle(flagged, "dep_delay") == 2
    assert values(flagged.groupBy("is_cancelled").count()) == [(False, 199), (True, 2)]


def test_enrichment_limits_input_partition_size(spark, folder, feed_tasks):
    assert values(enriched_flights(spark, folder).groupBy("prcp").count()) == [(2, 201)]
    assert feed_tasks() == NUM_FEED_FILES


def test_empty_column_check_limits_input_partition_size(spark, folder, feed_tasks):
    delay_counts = empty_columns(spark, folder).filter("column_name = 'dep_delay'")
    assert values(delay_counts, "non_null_rows", "null_rows") == [(1, 200)]
    assert feed_tasks() == NUM_FEED_FILES


def test_cancellation_mart_limits_input_partition_size(spark, folder, feed_tasks):
    mart = daily_cancellation_mart(spark, folder)
    assert values(mart, "total_flights", "cancelled_count") == [(201, 2)]
    assert feed_tasks() == NUM_FEED_FILES


def test_late_notices_shuffle_only_matching_flights(
    spark, store, as_if_large, monkeypatch
):
    monkeypatch.setattr(maintenance, "_apply", lambda *args: args[-1])
    store.write(FACT_FLIGHTS, facts(spark, DISTINCT_TAIL_FLIGHTS))
    notices = clean_notices(
        make_feed_df(spark, CANCELLATIONS, [{"is_diverted": "yes"}])
    )
    changes = maintenance.apply_late_notices(notices, store)
    assert measure_shuffle(changes, "flight_id") == 1
    assert values(changes, "tail_number", "diverted") == [("T1", True)]


def test_relink_weather_rewrites_days_in_bounded_tasks(spark, store, files_fill_tasks):
    days = [day_id(n) for n in range(6)]
    store.write(FACT_FLIGHTS, facts(spark, [{"flight_date_id": day} for day in days]))
    maintenance.relink_weather(
        make_weather_df(spark, [{"date_id": day} for day in days]), store
    )
    relinked = store.read(FACT_FLIGHTS)
    assert values(relinked, "flight_id", "weather_id") == [(n, n) for n in range(1, 7)]
    assert len(
        {Path(file).name.split("-")[1] for file in relinked.inputFiles()}
    ) == len(days)


def test_flight_deduplication_shuffles_compact_rows(spark):
    delay_fields = {name: "0" for name in FLIGHTS.field_names if "delay" in name}
    flights = clean_flights(
        make_feed_df(spark, FLIGHTS, [{"deptime": "0745", **delay_fields}])
    )
    assert 0 < measure_shuffle(flights, "tail_number", "dataSize") <= 160


def test_delimiters_in_numeric_fields_do_not_cause_false_duplicates(spark):
    pairs = [
        ("1;2", "3"),
        ("1", "2;3"),
        ("1%3B2", "3"),
        ("4", None),
        (None, "4"),
        ("1;2", "3"),
    ]
    feed = make_feed_df(
        spark, FLIGHTS, [{"dep_delay": dep, "arr_delay": arr} for dep, arr in pairs]
    )
    assert values(clean_flights(feed), "line_no", "dep_delay", "arr_delay") == [
        (1, None, 3),
        (2, 1, None),
        (3, None, 3),
        (4, 4, None),
        (5, None, 4),
    ]


def test_enriched_flights_are_clustered_by_date_and_airport(spark, store):
    flights = [
        {
            **row,
            "flight_date": f"2023-01-0{n % 3 + 1}",
            "dep_airport": ["AAA", "BBB"][n % 2],
        }
        for n, row in enumerate(DISTINCT_TAIL_FLIGHTS)
    ]
    stage_for_enrichment(store, flights)
    enrich_flights(store)
    enriched = store.read(STG_FLIGHTS_ENRICHED)
    departures = enriched.select(
        input_file_name(), "flight_date", "dep_airport"
    ).collect()
    assert len(list(groupby(departures))) == len(set(departures))
    assert values(enriched, "line_no") == list(
        zip(range(1, len(DISTINCT_TAIL_FLIGHTS) + 1))
    )


def stage_for_enrichment(store, flights, notices=({},)):
    ingest_flights(make_feed_df(store.spark, FLIGHTS, flights), store)
    ingest_weather(make_feed_df(store.spark, WEATHER, [{"prcp": "2"}]), store)
    ingest_airports(make_feed_df(store.spark, AIRPORTS, [{}]), store)
    ingest_cancellations(make_feed_df(store.spark, CANCELLATIONS, notices), store)


@pytest.fixture
def too_few_partitions(as_if_large, configure, monkeypatch):
    """Configure one shuffle partition and a task size limit that requires several."""
    monkeypatch.setattr(task_sizes, "TASK_FILE_BYTES", 1 << 10)
    configure(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.adaptive.coalescePartitions.enabled": "true",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64",
        }
    )


def test_weather_shuffle_join_uses_multiple_tasks(store, too_few_partitions):
    stage_for_enrichment(store, [{}, *({"dep_airport": f"A{n}"} for n in range(99))])
    enrich_flights(store)
    assert len(store.read(STG_FLIGHTS_ENRICHED).inputFiles()) > 1
    prcp_counts = check_staged_columns(store).filter("column_name = 'prcp'")
    assert values(prcp_counts, "non_null_rows", "null_rows") == [(1, 99)]


def test_notice_shuffle_join_uses_multiple_tasks(store, too_few_partitions):
    stage_for_enrichment(
        store,
        DISTINCT_TAIL_FLIGHTS,
        [{**row, "is_cancelled": "1"} for row in DISTINCT_TAIL_FLIGHTS[:50]],
    )
    flagged = store.read(STG_FLIGHTS_FLAGGED)
    assert (
        flagged.filter("is_cancelled").select(input_file_name()).distinct().count() > 1
    )
    assert values(
        aggregate_daily_cancellations(flagged), "total_flights", "cancelled_count"
    ) == [(200, 50)]


def test_relink_weather_shuffle_join_uses_multiple_tasks(
    spark, store, too_few_partitions
):
    airports = [f"A{n}" for n in range(50)]
    store.write(
        FACT_FLIGHTS, facts(spark, [{"dep_airport_id": code} for code in airports])
    )
    weather = make_weather_df(spark, [{"airport_id": code} for code in airports])
    changes = maintenance.relink_weather(weather, store)
    assert len(changes.inputFiles()) > 1
    relinked = store.read(FACT_FLIGHTS)
    assert values(relinked, "flight_id", "weather_id") == [(n, n) for n in range(1, 51)]


def test_skewed_date_partition_is_sorted_in_bounded_tasks(spark, store, monkeypatch):
    monkeypatch.setattr(task_sizes, "TASK_SHUFFLE_BYTES", 16 << 10, raising=False)
    ids = spark.range(40_000, numPartitions=8).toDF("flight_id")
    store.write(FACT_FLIGHTS, ids.crossJoin(facts(spark, [{}]).drop("flight_id")))
    rows_per_file = values(
        store.read(FACT_FLIGHTS).groupBy(input_file_name()).count(), "count"
    )
    assert rows_per_file == [(5000,)] * 8
