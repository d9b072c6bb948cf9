"""Generate a small dataset of adversarial values that the table schemas allow.

All data, including the corrupted text, is synthetic.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from offblock.model.scoring import REQUESTS
from offblock.operators.frames import create_local_df
from offblock.partners.delivery import PARTNER_FEEDS
from offblock.sources.feeds import FEEDS, Feed
from tests.support import (
    day_id,
    facts,
    make_raw_feed_df,
    make_table_df,
    make_weather_df,
)

_CODES = [
    "QXH",
    "QXH",
    "qxh",
    "AAA",
    "BBB",
    "ñÑé",
    "A'\"",
    "X" * 51,
    "\N{AIRPLANE DEPARTURE}",
    "ｚ",
]
_AIRLINES = ["Velmora Air"] * 4 + [
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
    "a,\r\n\\b",
    "\0",
    "y" * 51,
]
_DAYS = ["2023-01-01", "2023-01-02 23:59:59", "2022-12-31", "2024-02-29"] * 4
_BAD_DAYS = ["2023-02-29", "2023-01-01 24:00:00", "1677-12-31", "2023-1-1"]
_NUMBERS = "0 -0 15 15.0 +1.5e1 14.995 1.005 -2.675 .1 905 1e-12".split() * 9
_BAD_NUMBERS = ["9999.995", "9999.9949", "1e300", "1e999", "5d", "٣", "0x1p3", "2400"]
_VALUES_BY_FIELD = {
    "flight_date": _DAYS + _BAD_DAYS,
    "weather_date": _DAYS + _BAD_DAYS + [f"2023-05-{day}" for day in range(10, 31)],
    **dict.fromkeys(["dep_airport", "arr_airport", "airport_id"], _CODES),
    **dict.fromkeys(["airline", "name", "city", "state", "country"], _AIRLINES),
    "tail_number": ["T1", "T1", "t1", "T2", "\N{AIRPLANE DEPARTURE}" * 20, "t" * 21],
    "deptime_label": ["Morning", "Morning", "morning", "Night", "l" * 11],
    "is_cancelled": ["1", "0", "-0", "0.5", "Y"],
    "is_diverted": ["Y", "no", "TRUE", "t", "1e999"],
    **dict.fromkeys(["latitude", "longitude"], ["1.0000005", "-999.9999994", "north"]),
}
_PADDING = [""] * 12 + [" ", "\t", "\N{NO-BREAK SPACE}", "\N{IDEOGRAPHIC SPACE}\x85"]


def write_adversarial_dataset(
    spark: SparkSession, folder: Path, seed: int, scale: int = 1
) -> str:
    """Write the feed, partner, history and request tables. ``scale=0`` writes empty tables."""
    rng = random.Random(seed)
    row_counts = {"flights": 1500, "cancellations": 200, "weather": 400, "airports": 40}
    tables = {
        feed.table_name: make_raw_feed_df(
            spark, feed, _feed(rng, feed, row_counts[feed.name] * scale)
        )
        for feed in FEEDS
    }
    line_schema = "line_no bigint, feed string, file_id bigint, line_text string"
    weather_rows = _generate_weather(rng, 90 * scale)
    tables |= {
        "partner_csv_lines": create_local_df(
            spark, _generate_partner_lines(rng, 8 * scale), line_schema
        ),
        "weather_history": make_weather_df(spark, weather_rows),
        "flight_history": facts(
            spark, _generate_history(rng, 9000 * scale, len(weather_rows))
        ),
        "delay_requests": make_table_df(
            spark, REQUESTS, _generate_requests(rng, 200 * scale) * 2
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def _generate_field(rng: random.Random, name: str) -> str | None:
    if rng.random() < 0.05:
        return rng.choice([None, "", " ", "NA", " <NA>"])
    value = rng.choice(_VALUES_BY_FIELD.get(name, _NUMBERS + _BAD_NUMBERS))
    return rng.choice(_PADDING) + value + rng.choice(_PADDING)


def _feed(rng: random.Random, feed: Feed, n_rows: int) -> list[dict]:
    rows = [
        {name: _generate_field(rng, name) for name in feed.field_names}
        for _ in range(n_rows)
    ]
    rows += rows[:1] * (n_rows // 2) + rows[::10]
    return [{**row, "line_no": rng.randrange(-(2**62), 2**62)} for row in rows]


def _generate_partner_lines(rng: random.Random, files_per_feed: int) -> list[tuple]:
    def format_csv_line(fields: list[str | None]) -> str:
        values = [(field or "").replace("\r\n", "") for field in fields]
        return ",".join(
            rng.choice([v, '"' + v.replace('"', '""') + '"']) for v in values
        )

    rows = []
    for feed in PARTNER_FEEDS:
        for file_id in range(files_per_feed):
            fields = [field for field in feed.fields * 2 if rng.random() < 0.7]
            rng.shuffle(fields)
            lines = [format_csv_line([rng.choice(field.headers) for field in fields])]
            for _ in range(40):
                text = format_csv_line(
                    [_generate_field(rng, field.name) for field in fields]
                )
                lines.append(rng.choice([text] * 6 + [text[:-9], text + ",", "\t"]))
            rows += [
                (feed.name if file_id else feed.name.upper(), file_id, line)
                for line in lines
            ]
    return [(7 * line_no - 50, *row) for line_no, row in enumerate(rows)][::-1]


def _generate_weather(rng: random.Random, n_days: int) -> list[dict]:
    return [
        {
            "airport_id": airport,
            "date_id": day_id(day - 70),
            "tavg": rng.choice([None, -999.99, -5, 0.01, 20]),
            "prcp": rng.choice([0, 0, 5, 9999.99]),
            "wspd": 0.1,
        }
        for airport in dict.fromkeys(_CODES)
        for day in range(n_days)
        if rng.random() < 0.8
    ]


def _generate_history(
    rng: random.Random, n_rows: int, n_weather_rows: int
) -> list[dict]:
    def generate_delay() -> float | None:
        return (
            9999.99
            if rng.random() < 0.001
            else rng.choice([None, 0, 0.1, 14.99, 15, -3])
        )

    return [
        {
            "flight_id": 1000 * n - 2**40,
            "flight_date_id": day_id(
                rng.randrange(*rng.choice([(0, 1), (-90, 30), (-60, 0)]))
            ),
            "dep_airport_id": rng.choice([*_CODES, "", *["QXH"] * 8]),
            "arr_airport_id": rng.choice([None, *_CODES]),
            "airline_id": rng.choice(["", *_AIRLINES]),
            "weather_id": rng.choice(
                [None, -1, *rng.choices(range(n_weather_rows), k=8)]
            ),
            "tail_number": rng.choice([None, "", "T1", "t1"]),
            "dep_time_label": rng.choice([None, "", "Morning", " Morning"]),
            **{
                f"{kind}_delay_min": generate_delay()
                for kind in ("dep", "arr", "carrier", "nas")
            },
            **{
                flag: rng.random() < 0.3
                for flag in ("cancelled", "diverted", "is_delayed_15")
            },
        }
        for n in range(n_rows)
    ]


def _generate_requests(rng: random.Random, n_rows: int) -> list[dict]:
    measure_values = [None, math.nan, math.inf, 1e300, *[-0.0, 3.5] * 8]
    return [
        {
            "request_id": n,
            "requested_at": datetime(2023, 9, 24)
            + timedelta(minutes=n, microseconds=1),
            "airport_id": _generate_field(rng, "airport_id"),
            "airline_id": _generate_field(rng, "airline"),
            "dep_time_label": _generate_field(rng, "deptime_label"),
            **{
                measure: rng.choice(measure_values)
                for measure in ("tavg", "prcp", "wspd")
            },
            "num_departures": rng.choice([None, -(2**31), 0, 1, 5, 2**31 - 1]),
        }
        for n in range(n_rows)
    ]
