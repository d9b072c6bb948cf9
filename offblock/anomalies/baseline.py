"""Per-airport delay baselines that are robust to outlier days."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from offblock.anomalies.spikes import DEFAULT_RULE, SpikeRule, aggregate_daily_delays
from offblock.functions.measures import EPSILON, snap_to_zero
from offblock.operators.frames import derive

_SCHEMA = (
    "airport_id string, num_days bigint, removed_days bigint, num_rounds bigint, "
    "baseline_mean double, baseline_std double"
)


class Baseline(NamedTuple):
    num_days: int
    removed_days: int
    num_rounds: int
    baseline_mean: float
    baseline_std: float


def robust_baseline(flights: DataFrame, rule: SpikeRule = DEFAULT_RULE) -> DataFrame:
    """Compute the sigma-clipped mean and standard deviation of each airport's daily delays.

    Airports with fewer than ``rule.min_days`` days are excluded. The iteration count varies by
    airport, so each is clipped within a single task. That task receives only the daily means, so
    its input is one value per calendar day regardless of flight volume.
    """

    def compute_airport_baseline(key: tuple, daily_delays: pa.Table) -> pa.Table:
        baseline = sigma_clip(daily_delays["avg_dep_delay"].to_numpy(), rule.threshold)
        return pa.Table.from_pylist(
            [{"airport_id": key[0].as_py(), **baseline._asdict()}]
        )

    grouped = (
        aggregate_daily_delays(flights)
        .select("airport_id", "avg_dep_delay")
        .groupBy("airport_id")
    )
    return derive(
        grouped.applyInArrow(compute_airport_baseline, _SCHEMA).filter(
            f"num_days >= {int(rule.min_days)}"
        ),
        num_rounds="int(num_rounds)",
        baseline_mean=snap_to_zero("baseline_mean"),
        baseline_std=snap_to_zero("baseline_std"),
    )


def sigma_clip(values: np.ndarray, threshold: float) -> Baseline:
    """Iteratively remove values beyond ``threshold`` standard deviations until convergence."""
    inliers, num_rounds = np.sort(values), 0
    while inliers[0] != inliers[-1]:
        is_inlier = (
            np.abs(inliers - inliers.mean()) <= (threshold + EPSILON) * inliers.std()
        )
        if is_inlier.all() or not is_inlier.any():
            break
        inliers = inliers[is_inlier]
        num_rounds = num_rounds + 1
    return Baseline(
        len(values),
        len(values) - len(inliers),
        num_rounds,
        inliers.mean(),
        inliers.std(),
    )
