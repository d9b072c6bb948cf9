"""Clean and deduplicate the airport master feed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from offblock.operators.repeats import first_per_key
from offblock.sources.feeds import AIRPORTS
from offblock.sources.tables import Store
from offblock.staging.cleaning import DeduplicatedFeed, RowLoss
from offblock.staging.schema import STG_AIRPORTS


def merge_airport_records(feed: DataFrame) -> DeduplicatedFeed:
    """Keep the first record per airport code, without filling its nulls from later records."""
    deduplicated = first_per_key(AIRPORTS.read_labels(feed), AIRPORTS.keys, "line_no")
    return DeduplicatedFeed(AIRPORTS, AIRPORTS.read_numbers(deduplicated))


def clean_airports(feed: DataFrame) -> DataFrame:
    """Return the rows of the airports staging table without writing them."""
    return STG_AIRPORTS.conform(merge_airport_records(feed).kept())


def ingest_airports(feed: DataFrame, staging: Store) -> RowLoss:
    """Overwrite the airports staging table.

    Blank codes are counted in ``missing_key_rows`` and duplicates in ``merged_rows``.
    """
    return merge_airport_records(feed).write(staging, STG_AIRPORTS)
