"""Schemas, header aliases and readers for the four raw feeds."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, expr, lit, struct, try_to_date

from offblock.errors import MissingColumnError, MissingInputError
from offblock.functions import csv_text
from offblock.functions.fields import (
    FieldParser,
    as_code,
    as_day,
    as_number,
    as_text,
    text_of,
    trim_whitespace,
)
from offblock.functions.logic import all_not_null
from offblock.operators.frames import derive, map_columns
from offblock.sources.csv_files import CsvFiles, with_line_numbers
from offblock.sources.files import Location

log = logging.getLogger(__name__)

# "drop" leaves a missing identifier null, so its row is dropped or unmatched in joins. "literal"
# fills it with "nan" as pandas does, for reconciliation with tools that kept such rows.
NullKeys = Literal["drop", "literal"]
Headers = Mapping[str, Mapping[str, Sequence[str]]]
_PLACEHOLDER = "nan"
_IDENTIFIERS = ("airline", "tail_number", "dep_airport", "arr_airport", "airport_id")

# RFC 4180, with whitespace preserved.
CSV_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Gzip is not splittable, so cap each file at a size suitable for a single task.
_GZIP_FILES = {"compression": "gzip", "maxRecordsPerFile": 250_000}
# Column that holds the names and values of unmapped source columns.
EXTRAS = "extras"
EXTRAS_TYPE = "array<struct<name: string, value: string>>"


@dataclass(frozen=True)
class Field:
    """A field's standard name, parser, feed table column and CSV header aliases.

    ``headers`` is in priority order.
    """

    name: str
    reader: FieldParser
    column: str
    headers: tuple[str, ...]

    @property
    def accepted_names(self) -> tuple[str, ...]:
        return (*self.headers, self.column)


@dataclass(frozen=True)
class Feed:
    """A feed's schema: its fields and the keys required in every input and row.

    If ``keeps_extras`` is set, unmapped columns are preserved and used in deduplication.
    """

    name: str
    keys: tuple[str, ...]
    fields: tuple[Field, ...]
    keeps_extras: bool = False

    @property
    def table_name(self) -> str:
        return f"{self.name}_feed"

    @property
    def table_schema(self) -> str:
        return ", ".join(
            ["line_no bigint", *(f"{f.column} string" for f in self.fields)]
        )

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def has_keys(self) -> str:
        """SQL predicate that is true when all key columns are non-null."""
        return all_not_null(self.keys)

    def with_headers(self, headers: Mapping[str, Sequence[str]]) -> Feed:
        """Return a copy of this feed with the header aliases of the given fields overridden."""
        unknown_fields = sorted(set(headers) - set(self.field_names))
        if unknown_fields:
            raise ValueError(
                f"The {self.name} feed has no fields named {', '.join(unknown_fields)}."
            )
        fields = (
            replace(f, headers=tuple(headers.get(f.name, f.headers)))
            for f in self.fields
        )
        return replace(self, fields=tuple(fields))

    def only(self, names: Iterable[str]) -> Feed:
        """Return a copy of this feed with only the named fields."""
        selected_names = set(names)
        return replace(
            self, fields=tuple(f for f in self.fields if f.name in selected_names)
        )

    def read_labels(self, rows: DataFrame, null_keys: NullKeys = "drop") -> DataFrame:
        """Parse text, code and date fields. Numeric fields stay strings for deduplication."""
        if null_keys not in get_args(NullKeys):
            raise ValueError(
                f"null_keys must be one of {get_args(NullKeys)}, not {null_keys!r}."
            )
        text_df = map_columns(rows, self.field_names, text_of)
        if null_keys == "literal":
            text_df = text_df.fillna(
                _PLACEHOLDER, [n for n in _IDENTIFIERS if n in self.field_names]
            )
        return _apply_readers(
            text_df, [f for f in self.fields if f.reader in (as_code, as_day)]
        )

    def read_numbers(self, rows: DataFrame) -> DataFrame:
        """Parse the numeric fields that ``read_labels`` left as strings."""
        return _apply_readers(
            rows, [field for field in self.fields if field.reader is as_number]
        )


def _apply_readers(rows: DataFrame, fields: Sequence[Field]) -> DataFrame:
    return derive(rows, **{field.name: field.reader(field.name) for field in fields})


# Feed definitions, with the header aliases that providers are known to use for each field.
FLIGHTS = Feed(
    "flights",
    keys=("flight_date", "airline", "dep_airport"),
    fields=(
        Field("flight_date", as_day, "flightdate", ("FlightDate",)),
        Field("airline", as_text, "airline", ("Airline",)),
        Field("tail_number", as_text, "tail_number", ("Tail_Number",)),
        Field("dep_airport", as_code, "dep_airport", ("Dep_Airport",)),
        Field("arr_airport", as_code, "arr_airport", ("Arr_Airport",)),
        Field("deptime_label", as_text, "deptime_label", ("DepTime_label",)),
        Field("deptime", as_number, "deptime", ("DepTime", "CRSDepTime")),
        Field("dep_delay", as_number, "dep_delay", ("Dep_Delay",)),
        Field("arr_delay", as_number, "arr_delay", ("Arr_Delay",)),
        Field("delay_carrier", as_number, "delay_carrier", ("Delay_Carrier",)),
        Field("delay_weather", as_number, "delay_weather", ("Delay_Weather",)),
        Field("delay_nas", as_number, "delay_nas", ("Delay_NAS",)),
        Field("delay_security", as_number, "delay_security", ("Delay_Security",)),
        Field(
            "delay_lastaircraft",
            as_number,
            "delay_lastaircraft",
            ("Delay_LastAircraft",),
        ),
    ),
    keeps_extras=True,
)
CANCELLATIONS = Feed(
    "cancellations",
    keys=("flight_date", "airline", "dep_airport", "tail_number"),
    fields=(
        Field("flight_date", as_day, "flightdate", ("FlightDate",)),
        Field("airline", as_text, "airline", ("Airline",)),
        Field("dep_airport", as_code, "dep_airport", ("Dep_Airport",)),
        Field("tail_number", as_text, "tail_number", ("Tail_Number",)),
        Field(
            "is_cancelled",
            as_text,
            "cancelled",
            ("Cancelled", "IsCancelled", "is_cancelled"),
        ),
        Field(
            "is_diverted",
            as_text,
            "diverted",
            ("Diverted", "IsDiverted", "is_diverted"),
        ),
    ),
)
WEATHER = Feed(
    "weather",
    keys=("airport_id", "weather_date"),
    fields=(
        Field(
            "airport_id",
            as_code,
            "station",
            (
                "airport_id",
                "AIRPORT_ID",
                "IATA_CODE",
                "iata_code",
                "station",
                "STATION",
                "Dep_Airport",
                "origin",
            ),
        ),
        Field("weather_date", as_day, "dt", ("time", "DATE", "dt", "day")),
        Field(
            "tavg",
            as_number,
            "tavg",
            ("tavg", "TAVG", "temp_avg", "temperature", "temp"),
        ),
        Field("tmin", as_number, "tmin", ("tmin", "TMIN", "temp_min")),
        Field("tmax", as_number, "tmax", ("tmax", "TMAX", "temp_max")),
        Field(
            "prcp",
            as_number,
            "prcp",
            ("prcp", "PRCP", "precip", "precipitation", "rain"),
        ),
        Field("snow", as_number, "snow", ("snow", "SNOW")),
        Field("wspd", as_number, "wspd", ("wspd", "WSPD", "w_speed", "wind_speed")),
    ),
)
AIRPORTS = Feed(
    "airports",
    keys=("airport_id",),
    fields=(
        Field(
            "airport_id",
            as_code,
            "iata_code",
            ("IATA_CODE", "IATA", "airport_code", "code", "iata_code"),
        ),
        Field("name", as_text, "airport_name", ("AIRPORT", "name", "airport_name")),
        Field("city", as_text, "city", ("CITY", "city", "metro_area")),
        Field("state", as_text, "state", ("STATE", "state", "region", "province")),
        Field(
            "country",
            as_text,
            "country",
            ("COUNTRY", "country", "country_name", "COUNTRY_NAME"),
        ),
        Field("latitude", as_number, "latitude", ("LATITUDE", "lat", "latitude")),
        Field(
            "longitude",
            as_number,
            "longitude",
            ("LONGITUDE", "lon", "lng", "longitude"),
        ),
    ),
)
FEEDS = (FLIGHTS, CANCELLATIONS, WEATHER, AIRPORTS)


@dataclass(frozen=True)
class ReadOptions:
    """Per-provider options: ``headers`` overrides by feed and field, and an extra ``date_format``."""

    headers: Headers | None = None
    date_format: str | None = None

    def adapted(self, feed: Feed) -> Feed:
        return feed.with_headers((self.headers or {}).get(feed.name, {}))

    def read(self, spark: SparkSession, feed: Feed, path: str) -> DataFrame:
        rows = read_feed(spark, self.adapted(feed), path)
        return (
            with_date_format(rows, feed, self.date_format) if self.date_format else rows
        )


def read_feed(spark: SparkSession, feed: Feed, path: str) -> DataFrame:
    """Read ``feed`` as ``line_no`` plus one raw string column per field, with standard names.

    ``path`` is a Parquet table, a CSV file or a directory of CSV files, each with its own header.
    Input without a ``line_no`` column is numbered by file name and position in the file. Raises
    if the files or any key columns are missing.
    """
    location = Location(spark, str(path))
    candidate_paths = (location.path.rstrip("/"), first_file(feed, location).path)
    if not any(candidate.endswith(".parquet") for candidate in candidate_paths):
        return read_csv_files(spark, feed, [location.path])
    raw_df = spark.read.parquet(location.path)
    if "line_no" not in raw_df.columns:
        raw_df = with_line_numbers(raw_df).drop("_file")
    return standardize(raw_df, feed)


def first_file(feed: Feed, location: Location) -> Location:
    """Return the first data file found at ``location``, or raise ``MissingInputError``."""
    data_file = next(location.data_files(), None) if location.exists() else None
    if data_file is None:
        raise MissingInputError(f"No files of the {feed.name} feed at {location}.")
    return data_file


def read_csv_files(
    spark: SparkSession, feed: Feed, paths: list[str], first_file_no: int = 0
) -> DataFrame:
    """Read CSV files like ``read_feed``, offsetting line numbers by ``first_file_no`` files."""
    csv_files = CsvFiles(spark, paths, first_file_no)
    has_extras = False
    for names, file in csv_files.layouts().toLocalIterator():
        has_extras |= bool(
            _get_unmapped_columns(
                names, feed, _resolve_source_columns(names, feed, file)
            )
        )

    aliases = [("line_no",), *(field.accepted_names for field in feed.fields)]
    positions = f"array({', '.join(map(csv_text.position_of, aliases))})"
    records_df = csv_files.records(
        positions=positions, unmapped=csv_text.unmapped(positions)
    )
    raw_values = (csv_text.value_at(f"positions[{i}]") for i in range(len(aliases)))
    source_line_no, *values = (f"nullif({value}, '')" for value in raw_values)
    return records_df.selectExpr(
        f"coalesce(bigint({source_line_no}), line_no) AS line_no",
        *(f"{value} AS {name}" for value, name in zip(values, feed.field_names)),
        *([f"{csv_text.extras_at('unmapped')} AS {EXTRAS}"] if has_extras else []),
    )


def with_date_format(rows: DataFrame, feed: Feed, pattern: str) -> DataFrame:
    """Convert dates matching a Spark datetime ``pattern``, such as ``M/d/yyyy``, to ISO format."""

    def to_iso_date(name: str) -> Column:
        return coalesce(
            try_to_date(expr(trim_whitespace(name)), pattern).cast("string"), name
        )

    date_columns = [field.name for field in feed.fields if field.reader is as_day]
    return rows.withColumns({name: to_iso_date(name) for name in date_columns})


def standardize(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Map batch or streaming input to the feed's standard column names. Missing fields are null."""
    names = raw_df.columns
    column_mapping = _resolve_source_columns(names, feed, "The delivery")

    def get_source_expr(source: str | None) -> str:
        return "NULL" if source is None else f"_c{names.index(source)}"

    df = raw_df.toDF(*(f"_c{position}" for position in range(len(names))))
    select_exprs = [f"bigint({get_source_expr('line_no')}) AS line_no"]
    select_exprs += [
        f"string({get_source_expr(source)}) AS {name}"
        for name, source in column_mapping.items()
    ]
    if dict(raw_df.dtypes).get(EXTRAS, "").startswith("array<struct"):
        select_exprs.append(f"{get_source_expr(EXTRAS)} AS {EXTRAS}")
    elif unmapped_columns := _get_unmapped_columns(names, feed, column_mapping):
        values = (
            col(get_source_expr(name)).cast("string").alias("value")
            for name in unmapped_columns
        )
        entries = map(
            struct, (lit(name).alias("name") for name in unmapped_columns), values
        )
        df = df.withColumn(EXTRAS, array(*entries))
        select_exprs.append(f"{csv_text.normalize_extras(EXTRAS)} AS {EXTRAS}")
    return df.selectExpr(*select_exprs)


def write_csv(rows: DataFrame, path: str, compressed: bool = False) -> None:
    """Write a new directory of CSV files with headers that round-trips through ``read_feed``."""
    options = CSV_DIALECT | (_GZIP_FILES if compressed else {})
    rows.write.options(**options).csv(path, header=True, quoteAll=True)


def _resolve_source_columns(
    names: Sequence[str], feed: Feed, input_name: str
) -> dict[str, str | None]:
    """Map fields to source columns. Raise on missing keys and warn on other missing fields."""
    column_mapping = {
        field.name: next((name for name in field.accepted_names if name in names), None)
        for field in feed.fields
    }
    missing_fields = [name for name, source in column_mapping.items() if source is None]
    if missing_keys := [key for key in feed.keys if key in missing_fields]:
        raise MissingColumnError(
            f"The {feed.name} feed has no column for {', '.join(missing_keys)}. "
            f"{input_name} has the columns: {', '.join(names)}"
        )
    if missing_fields:
        log.warning(
            "%s of the %s feed has no column for: %s",
            input_name,
            feed.name,
            ", ".join(missing_fields),
        )
    return column_mapping


def _get_unmapped_columns(
    names: Sequence[str], feed: Feed, column_mapping: Mapping[str, str | None]
) -> list[str]:
    unmapped_columns = Counter(names) - Counter({"line_no", *column_mapping.values()})
    return list(unmapped_columns) if feed.keeps_extras else []
