"""Tests for field-level parsing rules. The malformed values are synthetic."""

import csv
import io
import random
from datetime import date

import pytest

from offblock.functions import dates, delays, fields
from offblock.functions.csv_text import split_fields, unquote
from offblock.operators.frames import create_local_df


def evaluate(spark, expression, inputs, data_type="string"):
    df = create_local_df(spark, ([value] for value in inputs), f"x {data_type}")
    return dict(df.repartition(1).selectExpr("x", expression).collect())


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(configure, request):
    configure({"spark.sql.ansi.enabled": request.param})


def test_text_is_trimmed_and_missing_markers_are_null(spark):
    cases = {
        "plain": "plain",
        "\t two words\N{NO-BREAK SPACE}": "two words",
        "\N{IDEOGRAPHIC SPACE}à\N{LINE SEPARATOR}": "à",
        "\N{ZERO WIDTH SPACE}x": "\N{ZERO WIDTH SPACE}x",
        "~": "~",
        "na": "na",
        " NA ": None,
        fields.WHITE_SPACE: None,
        None: None,
        **dict.fromkeys(fields.MISSING_MARKERS),
        **{f"x{space}": "x" for space in fields.WHITE_SPACE},
        **{f"{space}x": "x" for space in fields.WHITE_SPACE},
    }
    assert evaluate(spark, fields.text_of("x"), cases) == cases


def test_parses_only_finite_decimal_numbers(spark, any_ansi_mode):
    invalid = [
        "5d",
        "7f",
        "1,5",
        "0x1F",
        "Infinity",
        "inf",
        "1e999",
        "-1e999",
        ".",
        "1e",
        "--",
    ]
    cases = {
        "7": 7,
        "+7.": 7,
        "-.5": -0.5,
        "1.5E1": 15,
        "1e-999": 0,
        "5\n": None,
        "٣": None,
    }
    cases |= dict.fromkeys(invalid)
    assert evaluate(spark, fields.as_number("x"), cases) == cases


def test_parses_only_valid_dates_in_supported_formats(spark, any_ansi_mode):
    cases = {
        "2024-02-29": date(2024, 2, 29),
        "2023-09-24 02:30:00": date(2023, 9, 24),
        "1678-01-01": date(1678, 1, 1),
        "2261-12-31 23:59:59": date(2261, 12, 31),
    }
    cases |= dict.fromkeys(
        ["2023-02-29", "2023-3-7", "1677-12-31", "2262-01-01", "03/14/2023"]
    )
    cases |= dict.fromkeys(
        ["2023-04-02 24:00:00", "2023-04-02T10:00:00", "2023-04-02 10:00"]
    )
    assert evaluate(spark, fields.as_day("x"), cases) == cases


def test_extract_hour_rounds_down_without_validating_minutes(spark):
    cases = {
        0.0: 0,
        99.0: 0,
        1575.0: 15,
        2399.9: 23,
        2400.0: None,
        -50.0: None,
        1e300: None,
    }
    assert evaluate(spark, delays.extract_hour("x"), cases, "double") == cases


def test_negative_delays_are_clipped_and_null_delays_are_not_late(spark):
    cases = {
        -3.0: (0, False),
        14.996: (14.996, False),
        15.0: (15, True),
        None: (None, False),
    }
    expression = f"struct({delays.clip_negative_delay('x')}, {delays.is_late('x')})"
    assert evaluate(spark, expression, cases, "double") == cases


def test_date_keys_round_trip(spark):
    days = [date(1678, 1, 1), date(2022, 12, 31), date(2024, 2, 29)]
    assert evaluate(spark, dates.to_date_id("x"), days, "date")[days[1]] == 20221231
    round_trip = dates.from_date_id(dates.to_date_id("x"))
    assert evaluate(spark, round_trip, days, "date") == {day: day for day in days}


def test_csv_parsing_round_trips_csv_writer_output(spark):
    rng, cases = random.Random(1), {}
    for _ in range(300):
        record = ["".join(rng.choices('a ,"é', k=rng.randrange(4))) for _ in range(4)]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(record)
        cases[buffer.getvalue()] = record
    cases |= {"": [""], "a,": ["a", ""], '"' + 'x""' * 50_000 + '"': ['x"' * 50_000]}
    cases |= dict.fromkeys(['a"b', '"a', '"a"b', ' "a"', '"a" ,b', '"a""'])
    assert (
        evaluate(spark, f"transform({split_fields('x')}, f -> {unquote('f')})", cases)
        == cases
    )
