"""Tests for partner file ingestion. The malformed lines are synthetic."""

import pytest

from offblock.errors import MissingInputError
from offblock.operators.frames import create_local_df
from offblock.partners import imports, loading
from offblock.partners.delivery import Delivery, read_lines
from offblock.quality.star import audit_constraints
from offblock.sources.feeds import AIRPORTS
from offblock.warehouse import schema
from tests.support import values

FLIGHT_KEYS = "FlightDate,Airline,Dep_Airport"
A_FLIGHT = "2023-03-01,Test Air,AAA"


def lines(spark, feed, *files):
    file_lines = (
        (feed, file_id, line) for file_id, file in enumerate(files, 1) for line in file
    )
    rows = [(3 * line_no, *line) for line_no, line in enumerate(file_lines)]
    schema = "line_no bigint, feed string, file_id bigint, line_text string"
    return create_local_df(spark, reversed(rows), schema)


def test_header_aliases_are_matched_exactly_in_priority_order(spark):
    files = [['code,"IATA",name,name, CITY'], ["iata,name"], ['IATA,na"me']]
    delivery = Delivery(
        lines(spark, "airports", *files).union(lines(spark, "Airports", ["IATA"]))
    )
    matched = delivery.header_mapping().filter("source_name IS NOT NULL")
    assert values(
        matched, "file_id", "source_name", "source_position", "file_accepted"
    ) == [
        (1, "IATA", 2, True),
        (1, "name", 3, True),
        (2, "name", 2, False),
    ]
    rejected = [("airports", file_id, ["airport_id"]) for file_id in (2, 3)]
    assert values(delivery.rejected_files()) == rejected


def test_supports_custom_header_aliases(spark):
    feed = AIRPORTS.with_headers({"airport_id": ["Code d'aéroport"], "city": []})
    delivery = Delivery(
        lines(spark, "airports", ["city,Code d'aéroport", "Aton,aaa"]), [feed]
    )
    assert values(imports.read_airports(delivery), "airport_id", "city") == [
        ("AAA", None)
    ]


def test_line_audit_assigns_each_line_one_category(spark):
    file = ["IATA,name", 'A,"x, ""y"""', "B", "B", "C,x,", 'D,"x', " \t", ""]
    delivery = Delivery(lines(spark, "airports", file, ['bad"', "A"], ["IATA"]))
    assert values(delivery.line_audit().drop("feed")) == [
        (1, 2, 2, 1, 1, 2, 1),
        (2, 0, 0, 0, 1, 0, 0),
        (3, 1, 0, 0, 0, 0, 0),
    ]
    malformed = values(delivery.unreadable_lines(), "line_text", "reason")
    assert malformed == [("A", "long"), ("C,x,", "long"), ('D,"x', "bad_quote")]
    airports = values(
        imports.read_airports(delivery), "airport_id", "name", "num_records"
    )
    assert airports == [("A", 'x, "y"', 1), ("B", None, 2)]


def test_time_slot_source_column_is_resolved_per_file(spark):
    time_file = [f"{FLIGHT_KEYS},CRSDepTime,DepTime,DepTime_label"]
    time_file += [f"{A_FLIGHT},700,0905,Morning", f"{A_FLIGHT},700,,Morning"]
    label_file = [
        f"{FLIGHT_KEYS},DepTime_label",
        f"{A_FLIGHT}, Night",
        "never,Test Air,AAA,Night",
    ]
    flights = imports.read_flights(
        Delivery(lines(spark, "flights", time_file, label_file))
    )
    assert values(flights, "file_id", "dep_time_slot") == [
        (1, None),
        (1, "9"),
        (2, "Night"),
    ]


def test_flag_format_is_resolved_per_file(spark, caplog):
    header = f"{FLIGHT_KEYS},Tail_Number"
    numeric_file = [f"{header},Cancelled", f"{A_FLIGHT},T1,Y", f"{A_FLIGHT},T2,1"]
    text_file = [f"{header},IsCancelled", f"{A_FLIGHT},T1,Y", f"{A_FLIGHT},T1,0"]
    delivery = Delivery(
        lines(
            spark, "cancellations", numeric_file, text_file, [header, f"{A_FLIGHT},T1"]
        )
    )
    notices = values(
        imports.read_notices(delivery), "file_id", "tail_number", "is_cancelled"
    )
    assert notices == [
        (1, "T1", False),
        (1, "T2", True),
        (2, "T1", True),
        (3, "T1", False),
    ]
    assert caplog.text.count("neither flag column") == 1


def test_folder_import_quarantines_invalid_files_and_lines(store, tmp_path):
    with pytest.raises(MissingInputError):
        imports.import_folder(tmp_path / "in", store)
    (tmp_path / "in/weather").mkdir(parents=True)
    files = {
        "a.csv": 'station,dt,rain\r\nAAA,2023-03-01,1\r\nAAA,"2023-03-01,1\r\n',
        "b.csv": "\N{ZERO WIDTH NO-BREAK SPACE}PRCP,DATE,STATION\n2,2023-03-01,aaa\n",
        "c.csv": "airport_id,date\nAAA,2023-03-01\n",
    }
    for name, content in files.items():
        (tmp_path / "in/weather" / name).write_bytes(content.encode())
    imports.import_folder(tmp_path / "in", store)

    assert values(store.read(imports.IMPORTED_WEATHER), "num_readings", "prcp") == [
        (2, 3)
    ]
    assert values(store.read(imports.UNREADABLE_LINES), "reason") == [("bad_quote",)]
    paths = store.read(imports.FILE_PATHS)
    [rejected] = store.read(imports.REJECTED_FILES).join(paths, "file_id").collect()
    assert rejected.file_path.endswith("c.csv") and rejected.missing_targets == [
        "weather_date"
    ]


def test_all_files_missing_flag_columns_are_logged_and_recorded(spark, store, caplog):
    delivery = Delivery(
        lines(spark, "cancellations", *[[f"{FLIGHT_KEYS},Tail_Number"]] * 25)
    )
    imports.record_rejects(delivery, store)
    imports.read_notices(delivery)
    assert (
        store.read(imports.FLAGLESS_FILES).count()
        == 25
        == caplog.text.count("neither flag")
    )


def test_deduplication_compares_all_columns(spark, store):
    file_a = [
        f"{FLIGHT_KEYS},Gate,Note",
        f"{A_FLIGHT},7,",
        f"{A_FLIGHT},7,late",
        f"{A_FLIGHT},8",
    ]
    file_b = [f"Gate,{FLIGHT_KEYS}", f" 7,{A_FLIGHT.replace('AAA', 'aaa')}", "7,never"]
    drop_counts = imports.stage_flights(
        Delivery(lines(spark, "flights", file_a, file_b)), store
    )
    assert (drop_counts.missing_key_rows, drop_counts.merged_rows) == (1, 1)
    staged = store.read(imports.STAGED_FLIGHTS)
    assert values(staged, "extra_fields", "extra_columns.Gate", "num_records") == [
        (["Gate=7"], "7", 2),
        (["Gate=7", "Note=late"], "7", 1),
        (["Gate=8"], "8", 1),
    ]


def test_load_delivery_creates_valid_warehouse_and_is_idempotent(
    spark, store, tmp_path
):
    files = {
        "flights": f"{FLIGHT_KEYS},Tail_Number\n{A_FLIGHT},T1\n2023-03-03,Test Air,XXX,T2\n",
        "cancellations": f"{FLIGHT_KEYS},Tail_Number,Cancelled\n{A_FLIGHT},T1,yes\n",
        "weather": "station,dt,rain\nAAA,2023-03-01,2\nAAA,2023-03-09,2\n",
        "airports": "IATA\nAAA\n",
    }
    for feed, content in files.items():
        (tmp_path / "in" / feed).mkdir(parents=True)
        (tmp_path / "in" / feed / "b.csv").write_text(content)
    loading.load_delivery(Delivery(read_lines(spark, tmp_path / "in")), store)
    (tmp_path / "in/flights/a.csv").write_text(
        f"{FLIGHT_KEYS}\n2023-03-01,New Air,AAA\n"
    )
    loading.load_delivery(Delivery(read_lines(spark, tmp_path / "in")), store)

    columns = ("flight_id", "airline_id", "cancelled", "weather_id")
    loaded = values(store.read(schema.FACT_FLIGHTS), *columns)
    assert loaded == [(1, "Test Air", True, 1), (2, "New Air", False, 1)]
    assert values(store.read(loading.REJECTED_FLIGHTS), "reason") == [
        ("unknown_airport",)
    ]
    assert values(store.read(loading.REJECTED_WEATHER), "reason") == [("unknown_date",)]
    calendar, airports, airlines, weather, flights = map(store.read, schema.STAR_TABLES)
    audit = audit_constraints(flights, weather, airports, airlines, calendar)
    assert calendar.count() == 3 and audit.filter("NOT passed").isEmpty()
