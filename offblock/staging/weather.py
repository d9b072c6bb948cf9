"""Aggregate station readings into daily weather."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from offblock.functions.measures import snap_to_zero
from offblock.operators.frames import aggregate, map_columns
from offblock.sources.feeds import WEATHER, NullKeys
from offblock.sources.tables import Store
from offblock.staging.cleaning import DeduplicatedFeed, RowLoss
from offblock.staging.schema import MEASURES, STG_WEATHER

# Precipitation and snow are summed per day; the other measures are averaged.
ADDITIVE_MEASURES = ("prcp", "snow")


def merge_readings(feed: DataFrame, null_keys: NullKeys = "drop") -> DeduplicatedFeed:
    """Aggregate batch or streaming readings by airport and day, including duplicate readings."""
    readings = WEATHER.read_numbers(WEATHER.read_labels(feed, null_keys))
    return DeduplicatedFeed(WEATHER, aggregate_daily_readings(readings))


def aggregate_daily_readings(
    readings: DataFrame, group_keys: Sequence[str] = WEATHER.keys
) -> DataFrame:
    """Compute daily measures and ``num_rows`` from typed readings."""
    measure_exprs = {measure: _daily_aggregate_expr(measure) for measure in MEASURES}
    daily_measures = aggregate(
        readings, group_keys, num_rows="count(*)", **measure_exprs
    )
    return map_columns(daily_measures, MEASURES, snap_to_zero)


def _daily_aggregate_expr(measure: str) -> str:
    """Build SQL for the exact daily sum (0 if no readings) or mean (null if no readings).

    Floating-point summation depends on row order, so a mean of exactly 10.275 could be stored in
    the warehouse as 10.28 in one run and 10.27 in the next. To keep results deterministic, whole
    units and trillionths are summed separately as whole numbers, and only the totals are cast to
    decimal. Invalid sensor values that overflow the decimal type fall back to double.
    """
    units = f"coalesce(sum(rint({measure})), 0)"
    trillionths = f"coalesce(sum(rint(({measure} - rint({measure})) * 1e12)), 0)"
    total = f"try_cast({units} AS DECIMAL(16)) + try_cast({trillionths} AS DECIMAL(24)) * 1e-12BD"
    divisor = "1" if measure in ADDITIVE_MEASURES else f"count({measure})"
    decimal_result = f"try_divide(try_cast({total} AS DECIMAL(28, 12)), {divisor})"
    return f"coalesce(double({decimal_result}), try_divide({units}, {divisor}))"


def daily_weather(feed: DataFrame) -> DataFrame:
    """Return the rows of the weather staging table, plus ``num_readings``, without writing them."""
    daily_measures = merge_readings(feed).kept()
    return daily_measures.selectExpr(
        *WEATHER.keys, "num_rows AS num_readings", *MEASURES
    )


def ingest_weather(
    feed: DataFrame, staging: Store, null_keys: NullKeys = "drop"
) -> RowLoss:
    """Overwrite the weather staging table."""
    return merge_readings(feed, null_keys).write(staging, STG_WEATHER)
