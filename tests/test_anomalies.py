"""Tests for rolling and robust baselines on time series with injected spikes."""

import math
import random
import statistics
from datetime import date

import pytest

from offblock.anomalies.baseline import robust_baseline
from offblock.anomalies.context import anomaly_context
from offblock.anomalies.spikes import SpikeRule, anomaly_days, detect_anomalies
from offblock.reports.filters import Period
from tests.support import day_id, facts, values, make_weather_df

EVERY_DAY = SpikeRule(min_flights=1)


def make_delay_series(means, airport="AAA", step=1):
    return [
        {
            "dep_airport_id": airport,
            "flight_date_id": day_id(n * step),
            "dep_delay_min": mean,
        }
        for n, mean in enumerate(means)
    ]


@pytest.mark.parametrize("step", [1, 3])
def test_detects_single_spike_with_or_without_date_gaps(spark, step):
    means = [10.1] * 40 + [60] + [10.1] * 19
    daily_df = detect_anomalies(
        facts(spark, make_delay_series(means, step=step)), rule=EVERY_DAY
    )
    scores = values(daily_df, "flight_date", "z_score", "is_anomaly")
    assert [z for _, z, _ in scores[:41]] == [0] * 40 + [pytest.approx(math.sqrt(29))]
    assert [n for n, (_, _, is_anomaly) in enumerate(scores) if is_anomaly] == [40]


def test_z_score_equal_to_threshold_is_not_anomalous(spark):
    rows = make_delay_series([0.1] * 9 + [7.3]) + make_delay_series(
        [0.1] * 8 + [7.3], "BBB"
    )
    daily_df = detect_anomalies(facts(spark, rows), rule=EVERY_DAY).filter(
        "avg_dep_delay > 1"
    )
    scores = values(daily_df, "airport_id", "z_score", "is_anomaly")
    assert scores == [("AAA", 3, False), ("BBB", 0, False)]


def test_selected_airport_window_includes_low_volume_and_pre_period_days(spark):
    spike_rows = [{"flight_date_id": day_id(35), "dep_delay_min": 60}] * 20
    flights_df = facts(
        spark,
        make_delay_series([10] * 35)
        + spike_rows
        + make_delay_series([1] * 35 + [99], "BBB") * 20,
    )
    alerts_df = anomaly_days(
        flights_df, Period.of("2023-02-05", "2023-02-28"), airport=" aaa\t"
    )
    assert values(alerts_df) == [
        ("AAA", date(2023, 2, 5), 60, 20, pytest.approx(math.sqrt(29)))
    ]
    unknown_airport_df = anomaly_days(flights_df, airport="ZZZ")
    assert (
        unknown_airport_df.isEmpty() and unknown_airport_df.dtypes == alerts_df.dtypes
    )


def test_context_breaks_ties_by_cause_order_and_airline_id(spark):
    spike_day = {"flight_date_id": day_id(20)}
    spike_rows = [
        {**spike_day, "airline_id": "b", "dep_delay_min": 50, "nas_delay_min": 9},
        {**spike_day, "airline_id": "C", "dep_delay_min": 50},
        {**spike_day, "airline_id": "A", "cancelled": True, "weather_delay_min": 9},
    ]
    flights_df = facts(
        spark,
        make_delay_series([1] * 20)
        + spike_rows
        + make_delay_series([1] * 20 + [50], "BBB"),
    )
    weather_df = make_weather_df(spark, [{"date_id": day_id(20), "prcp": 30}])
    context_df = anomaly_context(flights_df, weather_df, rule=EVERY_DAY).drop(
        "flight_date", "z_score"
    )
    assert values(context_df) == [
        ("AAA", 30, 5, 1, "weather", "C"),
        ("BBB", None, None, 0, None, "Test Air"),
    ]


def reference_sigma_clip(means):
    remaining, iterations = means, 0
    while True:
        center, stddev = statistics.mean(remaining), statistics.pstdev(remaining)
        inliers = [
            mean for mean in remaining if abs(mean - center) <= (3 + 1e-9) * stddev
        ]
        if inliers == remaining:
            return len(means), len(means) - len(remaining), iterations, center, stddev
        remaining, iterations = inliers, iterations + 1


def test_robust_baseline_clips_outliers_until_convergence(spark):
    rng = random.Random(5)
    means_by_airport = {
        "peeled": [0] * 60 + [round(0.01 * 4**n, 2) for n in range(10)],
        "heavy tail": [round(rng.paretovariate(1.5), 2) for _ in range(200)],
        "constant": [0.1] * 12,
        "on the edge": [0.1] * 9 + [7.3],
    }
    rows = [
        row
        for airport, means in means_by_airport.items()
        for row in make_delay_series(means, airport)
    ]
    result = robust_baseline(
        facts(spark, rows + make_delay_series([1] * 9 + [None], "short"))
    ).collect()
    assert {row[0]: row[1:] for row in result} == {
        airport: pytest.approx(reference_sigma_clip(means))
        for airport, means in means_by_airport.items()
    }
    assert reference_sigma_clip(means_by_airport["peeled"])[2] == 10
