"""Clean cancellation and diversion notices and join their flags to flights."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from offblock.functions.fields import as_number, is_nonzero_number, is_true_word
from offblock.operators.frames import aggregate, derive, to_aliased_columns
from offblock.operators.repeats import first_per_key
from offblock.operators.sieves import bloom_filter_join
from offblock.sources.feeds import CANCELLATIONS, NullKeys
from offblock.sources.scratch import Workspace
from offblock.sources.tables import Store
from offblock.sources.task_sizes import bounded_tasks
from offblock.staging.cleaning import DeduplicatedFeed, RowLoss
from offblock.staging.schema import FLAGS, STG_FLIGHTS, STG_FLIGHTS_FLAGGED, with_extras

log = logging.getLogger(__name__)

NOTICE_KEY = list(CANCELLATIONS.keys)


@dataclass(frozen=True)
class FlagReport:
    """Row counts from cleaning the notices and matching them to flights."""

    notices: RowLoss
    total_flights: int
    matched_flights: int


def merge_notices(
    feed: DataFrame, within: Sequence[str] = (), null_keys: NullKeys = "drop"
) -> DeduplicatedFeed:
    """Keep the first notice per key in each ``within`` group, leaving its flags as strings."""
    notices = CANCELLATIONS.read_labels(feed, null_keys)
    return DeduplicatedFeed(
        CANCELLATIONS, first_per_key(notices, [*within, *NOTICE_KEY], "line_no")
    )


def parse_flags(
    notices: DataFrame, workspace: Workspace, within: Sequence[str] = ()
) -> DataFrame:
    """Parse flag strings as booleans, inferring each column's format per ``within`` group.

    Senders encode a flag as either numbers or words. If a column contains any numeric value,
    only nonzero numbers are true and words are false. Otherwise, truthy words are true.
    """
    has_number = ", ".join(
        f"bool_or({as_number(flag)} IS NOT NULL) AS {flag}" for flag in FLAGS
    )
    flag_formats = aggregate(notices, within, _is_numeric=f"struct({has_number})")
    if within:
        notices = notices.join(workspace.keep(flag_formats), list(within))
    else:
        notices = notices.withColumn("_is_numeric", flag_formats.scalar())
    flag_exprs = {
        f: f"if(_is_numeric.{f}, {is_nonzero_number(f)}, {is_true_word(f)})"
        for f in FLAGS
    }
    return derive(notices, **flag_exprs).drop("_is_numeric")


def clean_notices(
    feed: DataFrame, within: Sequence[str] = (), workspace: Workspace | None = None
) -> DataFrame:
    """Return one notice per complete key, with boolean flags and its ``line_no``."""
    workspace = workspace or Workspace(feed.sparkSession, "notices")
    return parse_flags(
        workspace.keep(merge_notices(feed, within).kept()), workspace, within
    )


def flag_flights(flights: DataFrame, notices: DataFrame) -> DataFrame:
    """Add the cancellation, diversion and ``has_notice`` flags to every flight.

    Notices are unique per join key, so the join cannot duplicate flights. Flights with a null
    tail number never match. Most flights have no notice and bypass the shuffle.
    """
    flags = notices.selectExpr(*NOTICE_KEY, *FLAGS, "true AS has_notice")
    joined = bloom_filter_join(flights, flags, NOTICE_KEY, "left")
    return joined.fillna(False, [*FLAGS, "has_notice"])


def ingest_cancellations(
    feed: DataFrame, staging: Store, null_keys: NullKeys = "drop"
) -> FlagReport:
    """Join staged flights to the notices in ``feed`` and overwrite the flagged staging table."""
    flights = staging.read(with_extras(STG_FLIGHTS))
    observation = Observation()
    counts = to_aliased_columns(
        {"total_flights": "count(*)", "matched_flights": "count_if(has_notice)"}
    )
    with (
        Workspace(staging.spark, "notices") as workspace,
        bounded_tasks(feed.sparkSession, shuffled=feed),
        bounded_tasks(staging.spark, shuffled=flights),
    ):
        notices, row_loss = merge_notices(feed, null_keys=null_keys).write_with(
            workspace.keep
        )
        flagged = flag_flights(flights, parse_flags(notices, workspace)).observe(
            observation, *counts
        )
        staging.write(
            with_extras(STG_FLIGHTS_FLAGGED), _sort_partitions_by_departure(flagged)
        )
    report = FlagReport(row_loss, **observation.get)
    log.info(
        "%d of %d flights have a notice", report.matched_flights, report.total_flights
    )
    return report


def _sort_partitions_by_departure(flights: DataFrame) -> DataFrame:
    """Cluster flights by date and departure airport within each partition, without a shuffle.

    The weather and airport attributes joined later then benefit from run-length encoding.
    """
    # Sorting on a single numeric key is several times faster than on a date and a string.
    sort_key = "shiftleft(bigint(unix_date(flight_date)), 32) + hash(dep_airport)"
    return flights.sortWithinPartitions(expr(sort_key))
