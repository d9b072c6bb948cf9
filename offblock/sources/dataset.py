"""Input tables for the built-in queries, stored as ``<name>.parquet`` in one directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offblock.errors import MissingInputError
from offblock.sources.feeds import Feed, read_feed
from offblock.sources.files import Location

FLIGHT_HISTORY = "flight_history"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    if not Location(spark, path).exists():
        raise MissingInputError(f"There is no table at {path}.")
    return spark.read.parquet(path)


class Dataset:
    """A directory of raw feeds, partner files, warehouse history and prediction requests."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, str(folder))

    def path(self, name: str) -> str:
        return (self.folder / f"{name}.parquet").path

    def table(self, name: str) -> DataFrame:
        return read_parquet(self.spark, self.path(name))

    def feed(self, feed: Feed) -> DataFrame:
        return read_feed(self.spark, feed, self.path(feed.table_name))

    def flights(self) -> DataFrame:
        """Read the previously loaded flight facts."""
        return self.table(FLIGHT_HISTORY)

    def weather(self) -> DataFrame:
        """Read the previously loaded weather dimension."""
        return self.table("weather_history")

    def airports(self) -> DataFrame:
        return self.table("airport_history").drop("row_no")

    def airlines(self) -> DataFrame:
        return self.table("airline_history").drop("row_no")

    def calendar(self) -> DataFrame:
        return self.table("date_history").drop("row_no")

    def requests(self) -> DataFrame:
        return self.table("delay_requests")

    def partner_lines(self) -> DataFrame:
        return self.table("partner_csv_lines")
