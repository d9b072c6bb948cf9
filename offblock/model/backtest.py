"""Out-of-time validation: a monthly model backtest and a historical delay rate baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame

from offblock.functions.dates import to_month_id
from offblock.model.delay_model import DelayModel
from offblock.model.features import materialize_cells, aggregate_to_cells
from offblock.model.metrics import (
    DEFAULT_PREDICTION_RULE,
    PredictionRule,
    count_outcomes,
)
from offblock.operators.frames import aggregate, derive, union_all
from offblock.sources.scratch import materialize
from offblock.sources.tables import Table

# Delays are rare, so the baseline predicts one at a historical delay rate of just 30 percent.
BASELINE_PREDICTION = PredictionRule.at_least(30)

BACKTEST = Table(
    "monthly_backtest",
    {
        "month_id": "int",
        "n_train": "bigint",
        "n_test": "bigint",
        **dict.fromkeys(
            ("delay_rate", "mean_probability", "accuracy", "roc_auc"), "double"
        ),
    },
    key=("month_id",),
)
_TOTAL_AGGREGATES = {
    "num_flights": "sum(num_flights)",
    "delayed_flights": "sum(delayed_flights)",
}


def monthly_backtest(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Evaluate each month with a model trained on all earlier months (expanding window).

    Features are materialized once, and each fit is warm-started from the previous month's weights.
    """
    cells = derive(
        materialize_cells(flights, weather), month_id=to_month_id("flight_date_id")
    )
    model, scores = None, []
    for month_id in _find_trainable_months(cells):
        model = DelayModel.train(
            cells.filter(f"flight_date_id < {month_id}00"), like=model
        )
        scored = model.score(
            cells.filter(f"flight_date_id BETWEEN {month_id}01 AND {month_id}31")
        )
        n_train_expr = f"{model.encoding.num_flights}L AS n_train"
        scores.append(
            scored.selectExpr(
                "month_id", n_train_expr, "probability", *_TOTAL_AGGREGATES
            )
        )
    if not scores:
        return BACKTEST.empty(flights.sparkSession)
    results = derive(
        count_outcomes(
            union_all(scores), ["month_id", "n_train"], [DEFAULT_PREDICTION_RULE]
        ),
        n_test="delayed + punctual",
        delay_rate="delayed / (delayed + punctual)",
        **DEFAULT_PREDICTION_RULE.measures,
    )
    return BACKTEST.conform(results)


def _find_trainable_months(cells: DataFrame) -> list[int]:
    """Return the months whose prior history contains both delayed and on-time flights."""
    months, past_flights, past_delayed = [], 0, 0
    for month_id, flights, delayed in sorted(
        aggregate(cells, ["month_id"], **_TOTAL_AGGREGATES).collect()
    ):
        if 0 < past_delayed < past_flights:
            months.append(month_id)
        past_flights = past_flights + flights
        past_delayed = past_delayed + delayed
    return months


def baseline_metrics(flights: DataFrame) -> DataFrame:
    """Evaluate the baseline on the latest month and return metrics per airline.

    The baseline is the historical delay rate per airport and time slot. Combinations with no
    history fall back to the overall historical rate.
    """
    slot_keys = ["dep_airport_id", "dep_time_label"]
    labelled = derive(
        flights, month_id=to_month_id("flight_date_id"), label="int(is_delayed_15)"
    )
    cells = materialize(
        aggregate_to_cells(labelled, ["month_id", "airline_id", *slot_keys]), "cells"
    )
    latest_month = cells.selectExpr("coalesce(max(month_id), 0)").first()[0]

    history = cells.filter(f"month_id < {latest_month}")
    rate_expr = "sum(delayed_flights) / sum(num_flights)"
    scored = (
        cells.filter(f"month_id = {latest_month}")
        .join(aggregate(history, slot_keys, slot_rate=rate_expr), slot_keys, "left")
        .withColumn("overall_rate", history.selectExpr(rate_expr).scalar())
        .transform(derive, probability="coalesce(slot_rate, overall_rate)")
        .filter("probability IS NOT NULL")
    )
    outcomes = count_outcomes(scored, ["airline_id"], [BASELINE_PREDICTION])
    return derive(outcomes, **BASELINE_PREDICTION.measures).selectExpr(
        "airline_id",
        "delayed + punctual AS num_flights",
        "delayed AS delayed_flights",
        "roc_auc",
        *BASELINE_PREDICTION.measures,
    )
