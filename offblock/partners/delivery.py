"""Header mapping for partner files and classification of their lines into records and rejects.

A delivery is a table of lines (``line_no``, ``feed``, ``file_id``, ``line_text``); a file's
lowest-numbered line is its header. Headers are found by aggregation and joined back to the lines,
so a file never has to fit into one task and there is no limit on the number of files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from offblock.errors import MissingInputError
from offblock.functions import csv_text
from offblock.functions.fields import trim_whitespace
from offblock.operators.frames import (
    aggregate,
    derive,
    filter_without_pushdown,
    create_local_df,
    add_pushdown_barrier,
)
from offblock.operators.repeats import first_per_key
from offblock.sources.csv_files import with_line_numbers
from offblock.sources.feeds import (
    AIRPORTS,
    CANCELLATIONS,
    EXTRAS,
    FLIGHTS,
    WEATHER,
    Feed,
)
from offblock.sources.files import Location
from offblock.sources.scratch import Workspace

FILE_KEY = ["feed", "file_id"]
# Partners do not report delay causes.
PARTNER_FLIGHTS = FLIGHTS.only(
    n for n in FLIGHTS.field_names if not n.startswith("delay_")
)
PARTNER_FEEDS = (PARTNER_FLIGHTS, CANCELLATIONS, WEATHER, AIRPORTS)

# Order matters: each line is assigned the first class whose condition matches.
LINE_CLASSES = {
    "blank": f"size(fields) = 1 AND {trim_whitespace('line_text')} = ''",
    "bad_quote": "fields IS NULL",
    "long": "size(fields) > header_fields",
    "short": "size(fields) < header_fields",
    "full": "true",
}
RECORD_CLASSES = ("short", "full")
UNREADABLE_CLASSES = ("bad_quote", "long")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files at ``<folder>/<feed>/<name>`` into a table of lines with their ``file_path``."""
    location = Location(spark, str(folder))
    if not (location.exists() and any(location.data_files())):
        raise MissingInputError(f"No partner files in {folder}.")
    return Workspace(spark, "partner-lines").keep(
        read_lines_from_files(spark, [location.path])
    )


def read_lines_from_files(
    spark: SparkSession, paths: list[str], first_file_no: int = 0
) -> DataFrame:
    """Read lines from ``paths``. Materialize the result, as line numbers may vary between scans."""
    text_df = spark.read.text(paths, recursiveFileLookup=True)
    return with_line_numbers(text_df, first_file_no).selectExpr(
        "line_no",
        "split_part(_file, '/', -2) AS feed",
        "xxhash64(_file) AS file_id",
        "value AS line_text",
        "_file AS file_path",
    )


class Delivery:
    """A batch of partner files with their headers resolved.

    Pass ``feeds`` built with ``Feed.with_headers`` to accept other header names. Intermediate
    tables are written to ``workspace``, which by default lasts as long as the application.
    """

    def __init__(
        self,
        lines: DataFrame,
        feeds: Sequence[Feed] = PARTNER_FEEDS,
        workspace: Workspace | None = None,
    ):
        self.work = workspace or Workspace(lines.sparkSession, "delivery")
        self.feeds = {feed.name: feed for feed in feeds}
        self._lines = lines.select(*FILE_KEY, "line_no", "line_text")
        self._headers = self.work.keep(_resolve_headers(self._lines, feeds))

    def header_mapping(self) -> DataFrame:
        """Return each target column's source header name and position, per file of a known feed."""
        return self._headers.selectExpr(*FILE_KEY, "inline(sources)", "file_accepted")

    def rejected_files(self) -> DataFrame:
        """Return files that lack required columns, with those columns in ``missing_targets``."""
        return self._headers.filter("NOT file_accepted").select(
            *FILE_KEY, "missing_targets"
        )

    def flagless_files(self) -> DataFrame:
        """The accepted files of notices that have neither flag column."""
        has_flag = (
            "exists(sources, s -> NOT s.is_required AND s.source_name IS NOT NULL)"
        )
        cancellation_files = self._headers.filter(
            f"feed = '{CANCELLATIONS.name}' AND file_accepted"
        )
        return cancellation_files.filter(f"NOT {has_flag}").select(*FILE_KEY)

    def line_audit(self) -> DataFrame:
        """Return each file's header field count and its number of non-header lines per class."""
        counts = {
            f"{name}_lines": f"count_if(line_class = '{name}')" for name in LINE_CLASSES
        }
        lines = add_pushdown_barrier(self._classify(self._headers), FILE_KEY)
        return aggregate(lines, [*FILE_KEY, "header_fields"], **counts)

    def unreadable_lines(self) -> DataFrame:
        """Return malformed lines whose fields cannot be mapped to columns, with the ``reason``."""
        lines = filter_without_pushdown(
            self._classify(self._headers), f"line_class IN {UNREADABLE_CLASSES}"
        )
        return lines.selectExpr(
            *FILE_KEY, "line_no", "line_class AS reason", "line_text"
        )

    def records(self, feed_name: str) -> DataFrame:
        """Return ``line_no``, ``file_id`` and raw fields for each record in a feed's accepted files.

        A field is null if missing from the file or a short line; ``has_<field>`` distinguishes these.
        If the feed keeps extras, ``extras`` holds the text values of the unmapped columns.
        """
        files = self._headers.filter(self._headers.feed == feed_name).filter(
            "file_accepted"
        )
        files = derive(files, positions="sources.source_position")
        lines = self._classify(derive(files, unmapped=csv_text.unmapped("positions")))
        feed = self.feeds[feed_name]
        columns = ["line_no", "file_id"]
        if feed.keeps_extras:
            columns.append(f"{csv_text.extras_at('unmapped')} AS {EXTRAS}")
        for index, name in enumerate(feed.field_names):
            value = csv_text.value_at(f"positions[{index}]")
            columns += [
                f"{value} AS {name}",
                f"positions[{index}] IS NOT NULL AS has_{name}",
            ]
        return filter_without_pushdown(
            lines, f"line_class IN {RECORD_CLASSES}"
        ).selectExpr(*columns)

    def _classify(self, headers: DataFrame) -> DataFrame:
        lines = derive(
            self._lines.join(headers, FILE_KEY),
            fields=csv_text.split_fields("line_text"),
        )
        cases = " ".join(
            f"WHEN {condition} THEN '{name}'"
            for name, condition in LINE_CLASSES.items()
        )
        line_class = f"CASE WHEN line_no = header_line_no THEN 'header' {cases} END"
        return derive(lines, line_class=line_class)


def _resolve_headers(lines: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return each file's column mapping as ``sources``, in field order (null for unknown feeds)."""
    targets_df = create_local_df(
        lines.sparkSession,
        [
            (
                feed.name,
                [(f.name, list(f.headers), f.name in feed.keys) for f in feed.fields],
            )
            for feed in feeds
        ],
        "feed string, targets array<struct<name string, headers array<string>, required boolean>>",
    )
    headers = first_per_key(lines, FILE_KEY, "line_no").selectExpr(
        *FILE_KEY,
        "line_no AS header_line_no",
        f"{csv_text.parse_header('line_text')} AS names",
    )
    source_name = "get(filter(t.headers, name -> array_contains(names, name)), 0)"
    sources = f"""transform(targets, t -> struct(
        t.name AS target,
        {source_name} AS source_name,
        int(array_position(names, {source_name})) AS source_position,
        t.required AS is_required
    ))"""
    missing_targets = (
        "filter(sources, s -> s.is_required AND s.source_name IS NULL).target"
    )
    return derive(headers.join(targets_df, "feed", "left"), sources=sources).selectExpr(
        *FILE_KEY,
        "header_line_no",
        "names",
        "size(names) AS header_fields",
        "sources",
        f"{missing_targets} AS missing_targets",
        f"array_size({missing_targets}) = 0 AS file_accepted",
    )
