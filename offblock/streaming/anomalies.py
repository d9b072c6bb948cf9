"""Update anomaly scores incrementally as flights are loaded."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from offblock.anomalies.spikes import (
    DEFAULT_RULE,
    SpikeRule,
    aggregate_daily_delays,
    with_rolling_scores,
)
from offblock.operators.frames import aggregate, derive
from offblock.sources.scratch import Workspace
from offblock.sources.tables import Store
from offblock.streaming.schema import LIVE_VERDICTS, with_month
from offblock.streaming.sinks import Sink

_AIRPORT_MONTH = ["airport_id", "month_id"]


def maintain_verdicts(
    facts: DataFrame, sink: Sink, rule: SpikeRule = DEFAULT_RULE
) -> list[StreamingQuery]:
    """Maintain daily z-scores per airport. Late-arriving flights can raise or clear an alert."""
    daily_delays = with_month(aggregate_daily_delays(facts))
    return [
        sink.on_change(
            daily_delays,
            [LIVE_VERDICTS],
            partial(_upsert_anomaly_scores, sink.store, rule),
        )
    ]


def read_anomaly_scores(store: Store, rule: SpikeRule = DEFAULT_RULE) -> DataFrame:
    """Read the scores for days with enough flights to be assessed.

    Days with fewer flights are stored only as input to the rolling windows.
    """
    return store.read(LIVE_VERDICTS).filter(rule.is_assessed).drop("month_id")


def _upsert_anomaly_scores(
    store: Store, rule: SpikeRule, changed_days: DataFrame
) -> None:
    """Rescore and upsert the days whose rolling window contains a changed day.

    For months more than one window away from every change, only the key columns are read.
    """
    existing = store.read_for_update(LIVE_VERDICTS)
    changed = derive(changed_days, is_changed="true")
    unchanged = derive(existing.select(*changed_days.columns), is_changed="false")
    series = unchanged.join(changed, list(LIVE_VERDICTS.key), "left_anti").unionByName(
        changed
    )
    with Workspace(store.spark, "verdicts") as workspace:
        affected_months = workspace.keep(_find_affected_months(series, rule))
        pruned = LIVE_VERDICTS.in_partitions(
            series, LIVE_VERDICTS.partitions_of(affected_months)
        )
        scored = with_rolling_scores(
            pruned.join(affected_months, _AIRPORT_MONTH, "left_semi"), rule
        )
        scored = derive(
            scored, is_anomaly=rule.is_spike, is_due=f"max(is_changed) {rule.frame}"
        )
        store.upsert(LIVE_VERDICTS, workspace.keep(scored.filter("is_due")), existing)


def _find_affected_months(series: DataFrame, rule: SpikeRule) -> DataFrame:
    """Return the (airport, month) pairs with a day that could share a window with a changed day.

    Like the windows, distances count only days with data, so they can span gaps of years.
    """
    window_spec = "PARTITION BY airport_id ORDER BY month_id"
    months = aggregate(
        series, _AIRPORT_MONTH, num_days="count(*)", is_changed="max(is_changed)"
    )
    months = derive(months, last_place=f"sum(num_days) OVER ({window_spec})")
    months = derive(months, first_place="last_place - num_days + 1")
    months = derive(
        months,
        since=f"first_place - max(if(is_changed, last_place, NULL)) OVER ({window_spec})",
        ahead=f"min(if(is_changed, first_place, NULL)) OVER ({window_spec} DESC) - last_place",
    )
    return months.filter(f"least(since, ahead) < {rule.window}").select(*_AIRPORT_MONTH)
