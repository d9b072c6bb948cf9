"""Tests for feed readers, table storage and scratch space."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest

from offblock.errors import MissingColumnError, MissingInputError, OffblockError
from offblock.operators.frames import create_local_df
from offblock.sources import feeds
from offblock.sources.feeds import AIRPORTS, FLIGHTS, WEATHER, read_feed, write_csv
from offblock.sources.scratch import CHECKPOINT_SETTING, Workspace, materialize
from offblock.sources.tables import Store, Table
from offblock.staging.flights import ingest_flights
from offblock.staging.schema import STG_FLIGHTS, with_extras
from tests.support import make_feed_df, make_raw_feed_df, values

COUNTS = Table(
    "counts",
    {"id": "int", "day": "int", "n": "int", "note": "string"},
    key=("id",),
    defaults={"note": "none"},
    partition_by="day",
)


def counts(spark, *rows):
    return create_local_df(spark, rows, "id int, day int, n int")


def list_partition_files(store, day):
    return sorted(Path(store.location(COUNTS).path, f"day={day}").glob("*.parquet"))


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    # Synthetic names that exercise CSV quoting, escaping and encoding.
    names = [
        "a,b",
        'say "hi"',
        '"',
        "two\nlines",
        "cr\r\nlf",
        "lone\rcr",
        " pad\t",
        "\\",
    ]
    names += ["é€\N{AIRPLANE DEPARTURE}", 'nul\0"', None]
    feed_df = make_raw_feed_df(
        spark, AIRPORTS, [{"name": name, "longitude": name} for name in names]
    )
    write_csv(feed_df, str(tmp_path / "airports"))
    assert values(read_feed(spark, AIRPORTS, tmp_path / "airports")) == values(feed_df)


def test_headers_are_mapped_by_priority_and_missing_fields_are_null(
    spark, tmp_path, caplog
):
    path = tmp_path / "weather.csv"
    path.write_bytes(
        b'\xef\xbb\xbforigin,station,day,temp,rain\r\nxxx,aaa,2023-03-01,4,"2"\r\n'
    )
    feed_df = read_feed(spark, WEATHER, path)
    assert values(feed_df, "airport_id", "tavg", "prcp", "wspd") == [
        ("aaa", "4", "2", None)
    ]
    assert "tmin, tmax, snow, wspd" in caplog.text


def test_distinguishes_headers_that_differ_only_in_case(spark, tmp_path):
    (tmp_path / "weather.csv").write_text(
        "STATION,station,dt,TAVG,tavg\nx,y,2023-03-01,1,2\n"
    )
    feed_df = read_feed(spark, WEATHER, tmp_path / "weather.csv")
    assert values(feed_df, "airport_id", "tavg") == [("y", "2")]


def test_supports_custom_header_aliases(spark, tmp_path):
    (tmp_path / "weather.csv").write_text(",station,obs.date\n0,AAA,2023-03-01\n")
    with pytest.raises(MissingColumnError, match="weather_date"):
        read_feed(spark, WEATHER, tmp_path)
    feed_df = read_feed(
        spark, WEATHER.with_headers({"weather_date": ["obs.date"]}), tmp_path
    )
    assert values(feed_df, "weather_date") == [("2023-03-01",)]
    with pytest.raises(ValueError, match="no fields named humidity"):
        WEATHER.with_headers({"humidity": ["RH"]})


def test_supports_additional_date_format(spark):
    rows = [
        {"flight_date": day}
        for day in (" 3/7/2023", "2023-03-08", "2/30/2023", "3/7/23")
    ]
    feed_df = feeds.with_date_format(
        make_feed_df(spark, FLIGHTS, rows), FLIGHTS, "M/d/yyyy"
    )
    parsed = values(FLIGHTS.read_labels(feed_df), "line_no", "flight_date")
    assert parsed == [
        (1, date(2023, 3, 7)),
        (2, date(2023, 3, 8)),
        (3, None),
        (4, None),
    ]


@pytest.mark.parametrize("split_bytes", ["300", "128m"])
def test_reads_same_rows_regardless_of_split_size(
    spark, tmp_path, configure, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    cities = ["Plain"] * 100 + ["Two\nlines", "Plain", 'Four\r\n\n""li,nes""\r'] * 30
    line_endings = ["\n", "\r\n", "\r", "\n\n"]
    records = [
        f'{code},"{city}"{line_endings[code % 4]}' for code, city in enumerate(cities)
    ]
    for name, file_records in {"b.csv": records[100:], "a.csv": records[:100]}.items():
        (tmp_path / name).write_bytes("".join(["IATA,CITY\r", *file_records]).encode())
    actual = values(
        read_feed(spark, AIRPORTS, tmp_path), "line_no", "airport_id", "city"
    )
    expected = [
        (str(code), city.replace('""', '"')) for code, city in enumerate(cities)
    ]
    assert [row[1:] for row in actual] == expected
    assert len({row[0] for row in actual}) == len(cities)


def test_multiline_csv_does_not_prevent_splitting_other_files(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "10k"})
    (tmp_path / "a.csv").write_text("IATA,CITY\n" + "AAA,Plain\n" * 8000)
    (tmp_path / "b.csv").write_text('IATA,CITY\nBBB,"Two\nlines"\n')
    df = read_feed(spark, AIRPORTS, tmp_path).selectExpr("city", "spark_partition_id()")
    assert (
        len({partition_id for city, partition_id in df.collect() if city == "Plain"})
        > 5
    )


# Synthetic records that are deliberately malformed.
@pytest.mark.parametrize(
    "broken", ['"T10', '"T10\nAAA,x\nAAA,"T12', 'T"1"0', "T10,surplus"]
)
def test_malformed_record_raises_with_file_name_instead_of_dropping_rows(
    spark, tmp_path, broken
):
    (tmp_path / "sent.csv").write_text(
        f"IATA,CITY\nAAA,{broken}\n" + "BBB,Beton\n" * 999
    )
    with pytest.raises(
        Exception, match=r"sent\.csv( has a quote that is never closed|: AAA)"
    ):
        read_feed(spark, AIRPORTS, tmp_path).count()


def test_headers_are_resolved_per_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text("station,dt,TAVG,tavg,prcp\nAAA,2023-03-01,0,1,2\n")
    (tmp_path / "b.csv").write_text(
        "station,dt,prcp,TAVG,tavg\nBBB,2023-03-01,50,1,2\n"
    )
    feed_df = read_feed(spark, WEATHER, tmp_path)
    assert values(feed_df, "airport_id", "tavg", "prcp") == [
        ("AAA", "1", "2"),
        ("BBB", "2", "50"),
    ]
    (tmp_path / "c.csv").write_text("station,tavg\nCCC,3\n")
    with pytest.raises(MissingColumnError, match=r"weather_date.*c\.csv"):
        read_feed(spark, WEATHER, tmp_path)


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_deduplication_keeps_flights_that_differ_only_in_unmapped_column(
    spark, store, tmp_path, file_format
):
    rows = [
        ("2023-03-01", "Test Air", "AAA", number)
        for number in ("10", "11", " 10", None)
    ]
    schema = (
        "FlightDate string, Airline string, Dep_Airport string, Flight_Number string"
    )
    path = str(tmp_path / "flights")
    create_local_df(spark, rows, schema).write.option("header", True).save(
        path, file_format
    )
    assert ingest_flights(read_feed(spark, FLIGHTS, path), store).merged_rows == 1
    flight_numbers_df = store.read(with_extras(STG_FLIGHTS)).select(
        "extra_columns.Flight_Number"
    )
    assert values(flight_numbers_df) == [(None,), ("10",), ("11",)]


def test_missing_or_empty_input_directory_raises(spark, tmp_path):
    for path in (tmp_path, tmp_path / "nothing"):
        with pytest.raises(MissingInputError, match="flights feed"):
            read_feed(spark, FLIGHTS, path)


def test_table_fills_defaults_and_enforces_required_columns(spark, store):
    with pytest.raises(MissingInputError, match="counts"):
        store.read(COUNTS)
    with pytest.raises(MissingColumnError, match="counts lacks required columns: n"):
        store.write(COUNTS, counts(spark).drop("n"))
    store.write(COUNTS, counts(spark, (1, 1, 10)))
    assert values(store.read(COUNTS)) == [(1, 1, 10, "none")]


def test_write_overwrites_all_partitions_even_in_dynamic_mode(spark, store, configure):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    store.write(COUNTS, counts(spark, (1, 1, 10)))
    store.write(COUNTS, counts(spark))
    assert (store.read(COUNTS).dtypes, store.read(COUNTS).count()) == (
        [*COUNTS.columns.items()],
        0,
    )


@pytest.mark.parametrize("leftovers", [[], ["_temporary", "part-00000.parquet"]])
def test_aborted_write_is_treated_as_missing_table(store, leftovers):
    table_dir = Path(store.location(COUNTS).path)
    table_dir.mkdir(parents=True)
    for name in leftovers:
        (table_dir / name).touch()
    with pytest.raises(MissingInputError):
        store.read(COUNTS)


def test_upsert_rewrites_only_affected_partitions(spark, store):
    store.write(COUNTS, counts(spark, (1, 1, 10), (2, 2, 20), (3, 2, 30)))
    original_files = list_partition_files(store, 1)
    store.upsert(COUNTS, counts(spark, (2, 2, 21), (4, 3, 40)))
    assert values(store.read(COUNTS), "id", "n") == [(1, 10), (2, 21), (3, 30), (4, 40)]
    assert list_partition_files(store, 1) == original_files


@pytest.fixture
def broken_upsert(spark, store, monkeypatch):
    """Simulate an upsert interrupted after deleting a partition's existing files."""

    def delete_partition_and_fail(*_):
        for file in list_partition_files(store, 2):
            file.unlink()
        raise InterruptedError

    store.write(COUNTS, counts(spark, (2, 2, 20), (3, 2, 30)))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "_overwrite_from", delete_partition_and_fail)
        store.upsert(COUNTS, counts(spark, (2, 2, 21), (4, 3, 40)))


def test_interrupted_upsert_is_recovered_on_next_update(store, broken_upsert):
    with pytest.raises(OffblockError, match="unfinished"):
        store.read(COUNTS)
    store.create_if_absent(COUNTS)
    assert values(store.read_for_update(COUNTS), "id", "n") == [
        (2, 21),
        (3, 30),
        (4, 40),
    ]


def test_full_reload_discards_interrupted_upsert(spark, store, broken_upsert):
    store.write(COUNTS, counts(spark, (9, 2, 90)))
    assert values(store.read_for_update(COUNTS), "id", "n") == [(9, 90)]


def test_interrupted_append_does_not_expose_partial_results(spark, store, monkeypatch):
    def commit_counts_only(self, table, change):
        if table is not COUNTS:
            raise InterruptedError
        original_commit(self, table, change)

    original_commit = Store._settle
    totals_table = replace(COUNTS, name="totals", partition_by=None)
    batches = [
        (table, counts(spark, (2, 1, 20), (3, 2, 30)))
        for table in (COUNTS, totals_table)
    ]
    for table, _ in batches:
        store.write(table, counts(spark, (1, 1, 10)))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "_settle", commit_counts_only)
        store.append(batches)
    with pytest.raises(OffblockError, match="unfinished"):
        store.read(totals_table)
    for table, _ in batches:
        assert values(store.read_for_update(table), "n") == [(10,), (20,), (30,)]


def test_write_does_not_overwrite_non_table_directory(spark, store):
    unrelated_file = Path(store.location(COUNTS).path, "notes.txt")
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("not a table")
    with pytest.raises(OffblockError, match="not a table"):
        store.write(COUNTS, counts(spark, (1, 1, 10)))
    assert unrelated_file.exists()


@pytest.mark.parametrize("setting", [CHECKPOINT_SETTING, "spark.sql.warehouse.dir"])
def test_scratch_tables_use_shared_directory(
    spark, configure, monkeypatch, tmp_path, setting
):
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure(
        {CHECKPOINT_SETTING: str(tmp_path) if setting == CHECKPOINT_SETTING else ""}
    )
    df = materialize(spark.range(3), "test")
    root = urlparse(spark.conf.get(setting)).path
    assert all(urlparse(file).path.startswith(root) for file in df.inputFiles())
    assert df.count() == 3


def test_workspace_deletes_scratch_tables_on_exit(spark):
    with Workspace(spark, "test") as workspace:
        files = [
            Path(urlparse(file).path)
            for file in workspace.keep(spark.range(3)).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
