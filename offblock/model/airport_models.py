"""Per-airport delay models trained on weather features only."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from offblock.model.features import get_complete_flights, aggregate_to_cells
from offblock.model.newton import (
    LossDerivatives,
    base_rate_weights,
    compute_loss_terms,
    minimize,
)
from offblock.operators.frames import derive
from offblock.warehouse.schema import WEATHER_MEASURES

MIN_FLIGHTS = 200

_WEIGHT_COLUMNS = [*(f"weight_{measure}" for measure in WEATHER_MEASURES), "intercept"]
_SCHEMA = (
    "dep_airport_id string, num_flights bigint, delayed_flights bigint, "
    "intercept double, weight_tavg double, weight_prcp double, weight_wspd double"
)


def airport_weather_models(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Fit a logistic regression of delays on weather for each airport.

    Each weight is the change in log odds of a delay per standard deviation of its measure.
    Flights are pre-aggregated by distinct weather values, so the task that fits a hub receives
    one row per day of weather rather than one per flight.
    """
    airport_window = "OVER (PARTITION BY dep_airport_id)"
    cells = derive(
        aggregate_to_cells(
            get_complete_flights(flights, weather),
            ["dep_airport_id", *WEATHER_MEASURES],
        ),
        flights=f"sum(num_flights) {airport_window}",
        delayed=f"sum(delayed_flights) {airport_window}",
    )
    trainable_cells = cells.filter(
        f"flights >= {MIN_FLIGHTS} AND delayed > 0 AND delayed < flights"
    )
    return trainable_cells.groupBy("dep_airport_id").applyInArrow(_fit_airport, _SCHEMA)


def _fit_airport(key: tuple, cells: pa.Table) -> pa.Table:
    flights = cells["num_flights"].to_numpy()
    delayed = cells["delayed_flights"].to_numpy()
    features = [
        _standardize(cells[measure].to_numpy(), flights) for measure in WEATHER_MEASURES
    ]
    design_matrix = np.column_stack([*features, np.ones(len(cells))])

    def evaluate_loss(weights: np.ndarray) -> LossDerivatives:
        loss, gradient, curvature = compute_loss_terms(
            design_matrix @ weights, flights, delayed
        )
        return LossDerivatives(
            loss,
            gradient @ design_matrix,
            (design_matrix.T * curvature) @ design_matrix,
        )

    fit = minimize(
        evaluate_loss,
        base_rate_weights(len(_WEIGHT_COLUMNS), flights.sum(), delayed.sum()),
    )
    totals = {"num_flights": flights.sum(), "delayed_flights": delayed.sum()}
    weights = dict(zip(_WEIGHT_COLUMNS, fit.weights))
    return pa.Table.from_pylist(
        [{"dep_airport_id": key[0].as_py(), **totals, **weights}]
    )


def _standardize(values: np.ndarray, flights: np.ndarray) -> np.ndarray:
    if values.min() == values.max():
        return np.zeros_like(values)
    centered = values - np.average(values, weights=flights)
    return centered / np.sqrt(np.average(centered**2, weights=flights))
