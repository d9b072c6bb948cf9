"""Measure data loss during cleaning: unparseable values and dropped or deduplicated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from offblock.functions.fields import text_of
from offblock.operators.frames import aggregate_to_rows, map_columns
from offblock.sources.feeds import Feed
from offblock.staging.airports import merge_airport_records
from offblock.staging.cancellations import merge_notices
from offblock.staging.flights import merge_resent_flights
from offblock.staging.weather import merge_readings

_DEDUPLICATORS = {
    "flights": merge_resent_flights,
    "cancellations": merge_notices,
    "weather": merge_readings,
    "airports": merge_airport_records,
}


def profile_fields(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Count missing, unparseable and valid values per field of a raw feed in a single scan."""
    field_metrics = (
        {
            "table_name": f"'{feed.table_name}'",
            "column_name": f"'{field.column}'",
            "missing_values": f"count(*) - count({field.name})",
            "unreadable_values": f"count({field.name}) - count({field.reader(field.name)})",
            "valid_values": f"count({field.reader(field.name)})",
        }
        for field in feed.fields
    )
    return aggregate_to_rows(
        map_columns(raw_df, feed.field_names, text_of), [], field_metrics
    )


def row_loss(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Return one row reconciling the raw row count: dropped for a missing key, merged or kept."""
    loss_counts = _DEDUPLICATORS[feed.name](raw_df).row_loss()
    return loss_counts.selectExpr(f"'{feed.table_name}' AS table_name", "*")
