"""Data quality checks for the staging tables, with results reported as DataFrames."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame

from offblock.errors import require_columns
from offblock.functions.logic import any_true, records
from offblock.operators.frames import (
    aggregate,
    aggregate_to_rows,
    derive,
    filter_without_pushdown,
    create_local_df,
)
from offblock.sources.feeds import FLIGHTS
from offblock.sources.tables import Store, Table
from offblock.staging.schema import (
    DELAYS,
    FLAGS,
    STAGING_TABLES,
    STG_FLIGHTS,
    STG_FLIGHTS_ENRICHED,
)

log = logging.getLogger(__name__)

MAX_EXAMPLES = 5
# Each entry is (check name, column, SQL condition that matches invalid rows).
FLIGHT_TESTS = (
    *(("not_null", key, f"{key} IS NULL") for key in FLIGHTS.keys),
    *(
        ("airport_code", column, rf"{column} NOT RLIKE r'\A[A-Z]{{3}}\z'")
        for column in ("dep_airport", "arr_airport")
    ),
    *(("non_negative", column, f"{column} < 0") for column in DELAYS),
)
# Columns the enriched table must retain even if they are entirely null in a batch.
PROTECTED_COLUMNS = (
    "flight_date",
    "date_id",
    "dep_airport",
    "arr_airport",
    "airline",
    "dep_delay",
    "arr_delay",
    *FLAGS,
    "is_delayed_15",
)

FLIGHT_CHECKS = Table(
    "quality_flight_checks",
    {
        "stage": "string",
        "check_name": "string",
        "column_name": "string",
        "violations": "bigint",
        "passed": "boolean",
        "examples": "array<string>",
    },
)
COLUMN_CHECKS = Table(
    "quality_column_checks",
    {
        "column_name": "string",
        "non_null_rows": "bigint",
        "null_rows": "bigint",
        "is_protected": "boolean",
        "passed": "boolean",
    },
)


def flight_checks(flights: DataFrame, stage: str) -> DataFrame:
    """Return the violation count and sample invalid values for each check in ``FLIGHT_TESTS``.

    Invalid values are hashed into ``MAX_EXAMPLES`` buckets and each bucket's minimum is kept, so
    sampling is deterministic and needs no sort. Null values are reported by line number.
    """
    check_keys = ["check_name", "column_name"]
    check_structs = records(
        {
            "check_name": f"'{name}'",
            "column_name": f"'{column}'",
            "example": f"if({condition}, coalesce(string({column}), 'line ' || line_no), NULL)",
        }
        for name, column, condition in FLIGHT_TESTS
    )
    violations = (
        filter_without_pushdown(
            flights, any_true(condition for _, _, condition in FLIGHT_TESTS)
        )
        .selectExpr(f"inline({check_structs})")
        .filter("example IS NOT NULL")
    )
    buckets = aggregate(
        derive(violations, bucket=f"pmod(hash(example), {MAX_EXAMPLES})"),
        [*check_keys, "bucket"],
        num_rows="count(*)",
        example="min(example)",
    )
    failures = aggregate(
        buckets, check_keys, found="sum(num_rows)", shown="collect_list(example)"
    )
    all_checks = create_local_df(
        flights.sparkSession,
        [(stage, name, column) for name, column, _ in FLIGHT_TESTS],
        "stage string, check_name string, column_name string",
    )
    return all_checks.join(failures, check_keys, "left").selectExpr(
        "stage",
        *check_keys,
        "coalesce(found, 0) AS violations",
        "found IS NULL AS passed",
        "coalesce(sort_array(shown), array()) AS examples",
    )


def column_checks(
    enriched: DataFrame, optional_columns: Collection[str] = ()
) -> DataFrame:
    """Count null and non-null rows per column. All-null columns fail unless protected."""
    column_stats = (
        {
            "column_name": f"'{name}'",
            "non_null_rows": f"count({name})",
            "null_rows": f"count(*) - count({name})",
            "is_protected": str(name in PROTECTED_COLUMNS or name in optional_columns),
        }
        for name in enriched.columns
        if name != "line_no"
    )
    counts = aggregate_to_rows(enriched, [], column_stats)
    return derive(counts, passed="is_protected OR non_null_rows > 0 OR null_rows = 0")


def require_expected_columns(
    staging: Store, tables: Iterable[Table] = STAGING_TABLES
) -> None:
    """Raise if a table's Parquet files lack a declared column, even one that has a default."""
    for table in tables:
        staging.require(table)
        stored_df = staging.spark.read.parquet(staging.location(table).path)
        require_columns(stored_df, table.columns, table.name)


def check_staged_flights(staging: Store, feed: DataFrame | None = None) -> DataFrame:
    """Check the staged flights and optional raw feed, then write, log and return the results."""
    require_expected_columns(staging, [STG_FLIGHTS])
    results = flight_checks(staging.read(STG_FLIGHTS), "staged")
    if feed is not None:
        raw_flights = FLIGHTS.read_numbers(FLIGHTS.read_labels(feed))
        results = flight_checks(raw_flights, "raw").unionByName(results)
    return _publish_checks(staging, FLIGHT_CHECKS, results)


def check_staged_columns(
    staging: Store, optional_columns: Collection[str] = ()
) -> DataFrame:
    """Validate all staging schemas, then write, log and return the all-null column checks.

    ``optional_columns`` exempts additional columns that the source is known not to populate.
    """
    require_expected_columns(staging)
    results = column_checks(staging.read(STG_FLIGHTS_ENRICHED), optional_columns)
    return _publish_checks(staging, COLUMN_CHECKS, results)


def _publish_checks(staging: Store, table: Table, results: DataFrame) -> DataFrame:
    staging.write(table, results)
    report = staging.read(table)
    for failure in report.filter("NOT passed").collect():
        log.warning("Failed check: %s", failure.asDict())
    return report
