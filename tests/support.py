"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Mapping
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path
from types import ModuleType

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from offblock.functions.dates import date_id_of
from offblock.operators.frames import create_local_df
from offblock.sources.feeds import Feed
from offblock.sources.tables import Table
from offblock.warehouse.schema import DIM_WEATHER, FACT_FLIGHTS

INPUT_TABLES = (
    "flights_feed",
    "cancellations_feed",
    "weather_feed",
    "airports_feed",
    "partner_csv_lines",
    "flight_history",
    "weather_history",
    "date_history",
    "airport_history",
    "airline_history",
    "delay_requests",
)
# Airlines, airports and aircraft in the tests are fictional.
_DEFAULT_FIELDS = {
    "flight_date": "2023-03-01",
    "airline": "Test Air",
    "dep_airport": "AAA",
    "arr_airport": "BBB",
    "tail_number": "T1",
    "deptime_label": "Morning",
    "airport_id": "AAA",
    "weather_date": "2023-03-01",
}
_DEFAULT_FACT = {
    "flight_date_id": 20230301,
    "dep_airport_id": "AAA",
    "arr_airport_id": "BBB",
    "airline_id": "Test Air",
    "tail_number": "T1",
    "dep_time_label": "Morning",
    "cancelled": False,
    "diverted": False,
}
_DEFAULT_WEATHER = {
    "airport_id": "AAA",
    "date_id": 20230301,
    "tavg": 10,
    "prcp": 0,
    "wspd": 5,
}


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def day_id(offset: int) -> int:
    """Return the date key for ``offset`` days after 1 January 2023."""
    return date_id_of(date(2023, 1, 1) + timedelta(days=offset))


def make_raw_feed_df(
    spark: SparkSession, feed: Feed, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a raw feed DataFrame. Each row overrides the defaults by canonical field name."""
    records = (
        {"line_no": n, **_DEFAULT_FIELDS, **row} for n, row in enumerate(rows, 1)
    )
    data = (
        [row.get(name) for name in ("line_no", *feed.field_names)] for row in records
    )
    return create_local_df(spark, data, feed.table_schema)


def make_feed_df(spark: SparkSession, feed: Feed, rows: Iterable[Mapping]) -> DataFrame:
    """Like ``make_raw_feed_df``, but with the canonical column names that ``read_feed`` returns."""
    return make_raw_feed_df(spark, feed, rows).toDF("line_no", *feed.field_names)


def make_table_df(
    spark: SparkSession, table: Table, rows: Iterable[Mapping]
) -> DataFrame:
    def coerce_value(value: object, dtype: str) -> object:
        return (
            Decimal(str(value))
            if value is not None and dtype.startswith("decimal")
            else value
        )

    data = (
        [coerce_value(row.get(name), dtype) for name, dtype in table.columns.items()]
        for row in rows
    )
    return create_local_df(spark, data, table.schema)


def facts(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build flight facts with sequential IDs and a delay flag derived from the departure delay."""
    records = (
        {"flight_id": n, "is_delayed_15": (row.get("dep_delay_min") or 0) >= 15}
        | _DEFAULT_FACT
        | row
        for n, row in enumerate(rows, 1)
    )
    return make_table_df(spark, FACT_FLIGHTS, records)


def make_weather_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    records = (
        {"weather_id": n, **_DEFAULT_WEATHER, **row} for n, row in enumerate(rows, 1)
    )
    return make_table_df(spark, DIM_WEATHER, records)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def pair_queries_with_sql(
    query_module: ModuleType, sql_module: ModuleType
) -> dict[str, tuple[Callable, str]]:
    """Return ``{name: (query, sql)}`` for each query function with a matching SQL constant."""
    return {
        name: (query, getattr(sql_module, name.upper()))
        for name, query in vars(query_module).items()
        if getattr(query, "__module__", None) == query_module.__name__
        and hasattr(sql_module, name.upper())
    }


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            if (path := Path(folder, f"{table}.parquet")).exists():
                connection.read_parquet(str(path)).create_view(table)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats may differ by ``tolerance``."""
    assert actual.column_names == expected.column_names
    assert _get_column_types(actual) == _get_column_types(expected), (
        actual.schema,
        expected.schema,
    )
    assert len(actual) == len(expected), (len(actual), len(expected))
    for name, actual_col, expected_col in zip(
        actual.column_names, _get_sorted_columns(actual), _get_sorted_columns(expected)
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=tolerance, atol=tolerance, err_msg=name
            )
        else:
            actual_col = actual_col.cast(expected_col.type)
            assert actual_col.equals(expected_col), (
                name,
                next(p for p in zip(actual_col, expected_col) if p[0] != p[1]),
            )


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert actual.dtypes == expected.dtypes
    assert_same_table(actual.toArrow(), expected.toArrow())


def _get_column_types(table: pa.Table) -> list:
    return [
        [dtype.value_type] if pa.types.is_list(dtype) else dtype
        for dtype in table.schema.types
    ]


def _get_sorted_columns(table: pa.Table) -> list[pa.ChunkedArray]:
    scalar_cols = [
        column for column in table.columns if not pa.types.is_nested(column.type)
    ]
    non_float_cols = [
        column for column in scalar_cols if not pa.types.is_floating(column.type)
    ]
    float_cols = [
        column.cast(pa.float32())
        for column in scalar_cols
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {str(n): column for n, column in enumerate([*non_float_cols, *float_cols])}
    )
    sorted_indices = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    return table.take(sorted_indices).columns
