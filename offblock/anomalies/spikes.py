"""Rolling z-scores of daily mean delays per airport.

Flights are aggregated to one row per airport and day before any window function is applied, so
window partitions are bounded by the number of days, even for the busiest hub.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame

from offblock.functions.dates import from_date_id, to_date_id
from offblock.functions.fields import WHITE_SPACE
from offblock.functions.measures import (
    exact_mean,
    divide_or_zero,
    snap_to_whole,
    snap_to_zero,
)
from offblock.operators.frames import aggregate, derive, map_columns
from offblock.reports.filters import Period, filter_flights

SCORE_COLUMNS = ("airport_id", "flight_date", "avg_dep_delay", "num_flights", "z_score")


@dataclass(frozen=True)
class SpikeRule:
    """Rule that flags days more than ``threshold`` standard deviations from the rolling mean.

    The window covers the airport's last ``window`` days with data, including the current day, and
    requires at least ``min_days`` days. Days with fewer than ``min_flights`` flights are too noisy
    to assess, but still contribute to the rolling statistics.
    """

    threshold: float = 3.0
    window: int = 30
    min_days: int = 10
    min_flights: int = 20

    def __post_init__(self) -> None:
        if self.window < 1:
            raise ValueError("The window must hold at least one day.")

    @property
    def frame(self) -> str:
        """The SQL ``OVER`` clause for the rolling window."""
        frame_spec = f"ROWS {self.window - 1} PRECEDING"
        return f"OVER (PARTITION BY airport_id ORDER BY flight_date {frame_spec})"

    @property
    def is_assessed(self) -> str:
        return f"num_flights >= {int(self.min_flights)}"

    @property
    def is_spike(self) -> str:
        return f"{self.is_assessed} AND abs(z_score) > {float(self.threshold)}"


DEFAULT_RULE = SpikeRule()


def aggregate_daily_delays(flights: DataFrame) -> DataFrame:
    """Compute the mean and count of non-null delays per airport-day, in batch or streaming mode."""
    daily_delays = aggregate(
        flights.filter("dep_delay_min IS NOT NULL"),
        ["dep_airport_id", "flight_date_id"],
        flight_date=from_date_id("flight_date_id"),
        avg_dep_delay=exact_mean("dep_delay_min"),
        num_flights="count(*)",
    )
    return daily_delays.drop("flight_date_id").withColumnRenamed(
        "dep_airport_id", "airport_id"
    )


def with_rolling_scores(days: DataFrame, rule: SpikeRule = DEFAULT_RULE) -> DataFrame:
    """Add ``rolling_mean``, ``rolling_std`` and ``z_score`` (0 if ``rolling_std`` is 0 or null)."""
    has_min_days = f"count(*) {rule.frame} >= {int(rule.min_days)}"
    rolling_exprs = {
        "rolling_mean": f"if({has_min_days}, avg(avg_dep_delay) {rule.frame}, NULL)",
        "rolling_std": f"if({has_min_days}, stddev_pop(avg_dep_delay) {rule.frame}, NULL)",
    }
    baseline = map_columns(derive(days, **rolling_exprs), rolling_exprs, snap_to_zero)
    z_score = divide_or_zero("avg_dep_delay - rolling_mean", "rolling_std")
    return derive(baseline, z_score=snap_to_whole(z_score))


def detect_anomalies(
    flights: DataFrame,
    period: Period | None = None,
    airport: str | None = None,
    rule: SpikeRule = DEFAULT_RULE,
) -> DataFrame:
    """Return the period's airport-days with enough flights, with ``z_score`` and ``is_anomaly``.

    Reads a lookback of ``rule.window`` days so that the start of the period has a baseline.
    """
    scan_period = period
    if period is not None and period.start is not None:
        scan_period = replace(period, start=period.start - timedelta(days=rule.window))
    if airport is not None:
        airport = airport.strip(WHITE_SPACE).upper()
    scores = with_rolling_scores(
        aggregate_daily_delays(filter_flights(flights, scan_period, airport)), rule
    )
    if period is not None:
        scores = scores.filter(period.holds(to_date_id("flight_date")))
    eligible_days = scores.filter(rule.is_assessed)
    return eligible_days.selectExpr(*SCORE_COLUMNS, f"{rule.is_spike} AS is_anomaly")


def anomaly_days(
    flights: DataFrame,
    period: Period | None = None,
    airport: str | None = None,
    rule: SpikeRule = DEFAULT_RULE,
) -> DataFrame:
    """Return the days flagged by ``detect_anomalies`` as alert records."""
    return (
        detect_anomalies(flights, period, airport, rule)
        .filter("is_anomaly")
        .drop("is_anomaly")
    )
