"""Streaming table definitions. Daily summaries are small, so they are partitioned by month."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from offblock.functions.dates import to_date_id, to_month_id
from offblock.operators.frames import derive
from offblock.sources.feeds import CANCELLATIONS, FLIGHTS
from offblock.sources.tables import Table
from offblock.staging.schema import FLAGS, MEASURES, STG_FLIGHTS
from offblock.warehouse.marts import CANCELLATION_METRICS, DELAY_METRICS
from offblock.warehouse.schema import WEATHER_MEASURES


def with_month(df: DataFrame, date_col: str = "flight_date") -> DataFrame:
    """Add the ``month_id`` partition column used by the daily tables."""
    return derive(df, month_id=to_month_id(to_date_id(date_col)))


def _define_daily_table(
    name: str, key_cols: Mapping[str, str], value_cols: Mapping[str, str]
) -> Table:
    columns = {**key_cols, **value_cols, "month_id": "int"}
    return Table(name, columns, key=tuple(key_cols), partition_by="month_id")


KEYLESS_FLIGHTS = Table(
    "keyless_flights",
    {
        "line_no": "bigint",
        **dict.fromkeys(FLIGHTS.field_names, "string"),
        "missing_keys": "array<string>",
    },
)
LIVE_DELAYS = _define_daily_table(
    "live_delays_daily",
    {"flight_date": "date", "dep_airport": "string", "airline": "string"},
    DELAY_METRICS,
)
LIVE_WEATHER = _define_daily_table(
    "live_weather_daily",
    {"airport_id": "string", "weather_date": "date"},
    {"num_readings": "bigint", **dict.fromkeys(MEASURES, "double")},
)
LIVE_CANCELLATION_RATES = _define_daily_table(
    "live_cancellation_rates",
    {"flight_date": "date", "airline": "string"},
    CANCELLATION_METRICS,
)
# This table grows with the feed, so partition by date to limit a late notice's rewrite to one day.
NOTICE_LEDGER = Table(
    "live_notice_ledger",
    {
        **{key: STG_FLIGHTS.columns[key] for key in CANCELLATIONS.keys},
        "num_flights": "bigint",
        **dict.fromkeys(FLAGS, "boolean"),
        "date_id": "int",
    },
    key=CANCELLATIONS.keys,
    partition_by="date_id",
)
LIVE_AIRPORT_DAYS = _define_daily_table(
    "live_airport_days",
    {"flight_date": "date", "dep_airport": "string"},
    {
        "dep_airport_name": "string",
        **dict.fromkeys(("total_flights", "delayed_15_count"), "bigint"),
        "avg_dep_delay": "double",
        **dict.fromkeys(("cancelled_count", "diverted_count"), "bigint"),
        **dict.fromkeys(WEATHER_MEASURES, "double"),
    },
)
LIVE_VERDICTS = _define_daily_table(
    "live_delay_verdicts",
    {"airport_id": "string", "flight_date": "date"},
    {
        "avg_dep_delay": "double",
        "num_flights": "bigint",
        "z_score": "double",
        "is_anomaly": "boolean",
    },
)
