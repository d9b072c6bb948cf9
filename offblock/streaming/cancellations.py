"""Match a stream of flights to a stream of cancellation and diversion notices.

A stream-stream join would pair every flight with every notice for the same key, and could not
retract a match when an earlier notice arrives late. Instead, both streams feed one aggregation
that tracks, per key, the flight count and the flags of the notice with the lowest ``line_no`` so
far. Only keys with a notice (a few percent) and daily airline totals are written to a ledger
table, from which the rates are recomputed. Flights are never reread.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from offblock.functions.dates import to_date_id
from offblock.functions.fields import is_nonzero_number, is_true_word
from offblock.functions.logic import records
from offblock.operators.frames import aggregate, derive, filter_without_pushdown
from offblock.sources.feeds import CANCELLATIONS, standardize
from offblock.sources.scratch import materialized
from offblock.sources.tables import Store
from offblock.staging.schema import FLAGS
from offblock.streaming.feeds import new_flights
from offblock.streaming.schema import LIVE_CANCELLATION_RATES, NOTICE_LEDGER, with_month
from offblock.streaming.sinks import Sink

# Cleaned keys are never empty, so empty strings are a safe sentinel for an airline's daily total.
_WHOLE_DAY = {"dep_airport": "''", "tail_number": "''"}
_IS_WHOLE_DAY = "dep_airport = ''"


def maintain_cancellation_rates(
    flights: DataFrame, notices: DataFrame, sink: Sink
) -> list[StreamingQuery]:
    """Maintain daily cancellation and diversion rates per airline."""
    events = _build_flight_events(flights).unionByName(
        _build_notice_events(notices), allowMissingColumns=True
    )
    ledger = aggregate(
        events,
        NOTICE_LEDGER.key,
        num_flights="count_if(notice_no IS NULL)",
        **{flag: f"min_by({flag}, notice_no)" for flag in FLAGS},
    )
    ledger_updates = ledger.filter(f"{_IS_WHOLE_DAY} OR is_cancelled IS NOT NULL")
    ledger_updates = derive(ledger_updates, date_id=to_date_id("flight_date"))
    tables = [LIVE_CANCELLATION_RATES, NOTICE_LEDGER]
    return [
        sink.on_change(ledger_updates, tables, partial(_recompute_rates, sink.store))
    ]


def _build_flight_events(flights: DataFrame) -> DataFrame:
    grouping_levels = records([{name: name for name in _WHOLE_DAY}, _WHOLE_DAY])
    events = new_flights(flights).selectExpr(
        "flight_date", "airline", f"inline({grouping_levels})"
    )
    return events.filter("tail_number IS NOT NULL")


def _build_notice_events(notices: DataFrame) -> DataFrame:
    """Parse notices into events, treating both nonzero numbers and truthy words as true flags.

    A stream cannot scan a whole column to infer its format.
    """
    parsed = CANCELLATIONS.read_labels(standardize(notices, CANCELLATIONS))
    flag_exprs = (
        f"{is_nonzero_number(flag)} OR {is_true_word(flag)} AS {flag}" for flag in FLAGS
    )
    valid_notices = filter_without_pushdown(parsed, CANCELLATIONS.has_keys)
    return valid_notices.selectExpr(
        *CANCELLATIONS.keys, "line_no AS notice_no", *flag_exprs
    )


def _recompute_rates(store: Store, changes: DataFrame) -> None:
    store.upsert(NOTICE_LEDGER, changes)
    changed_partitions = NOTICE_LEDGER.partitions_of(changes)
    ledger = NOTICE_LEDGER.in_partitions(store.read(NOTICE_LEDGER), changed_partitions)
    key_columns = list(LIVE_CANCELLATION_RATES.key)
    counts = aggregate(
        ledger.join(changes.select(*key_columns).distinct(), key_columns, "left_semi"),
        key_columns,
        total_flights=f"sum(if({_IS_WHOLE_DAY}, num_flights, 0))",
        cancelled_count="sum(if(is_cancelled, num_flights, 0))",
        diverted_count="sum(if(is_diverted, num_flights, 0))",
    )
    rates = derive(
        counts.filter("total_flights > 0"),
        cancelled_rate="cancelled_count / total_flights",
        diverted_rate="diverted_count / total_flights",
    )
    with materialized(with_month(rates), store.spark) as updated_rates:
        store.upsert(LIVE_CANCELLATION_RATES, updated_rates)
