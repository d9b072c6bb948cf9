"""Training, validation and quality gate for the delay model."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from offblock.concurrency import run_concurrently
from offblock.model import metrics, versions
from offblock.model.delay_model import MODEL_TERMS, DelayModel, SingleClassError
from offblock.model.features import (
    CATEGORICAL,
    NUMERIC,
    SLOT_KEYS,
    as_single_flight_cells,
    get_complete_flights,
    departure_slots,
    materialize_cells,
)
from offblock.model.split import SEED, VALIDATION_SHARE, stratified_split
from offblock.operators.frames import derive, ensure_min_partitions
from offblock.operators.sampling import flag_stratified_sample
from offblock.sources.scratch import Workspace, materialize, materialized
from offblock.sources.tables import Store, Table

log = logging.getLogger(__name__)

# Quality gate: both metrics must meet their thresholds after training on up to this many flights.
GATE_MAX_FLIGHTS = 200_000
GATE_THRESHOLDS = {"roc_auc": 0.60, "accuracy": 0.60}

_METRIC_COLUMNS = dict.fromkeys(
    ("accuracy", "precision_delayed", "recall_delayed", "roc_auc"), "double"
)
VALIDATION_SUMMARY = Table(
    "validation_summary",
    {
        "categorical_features": "array<string>",
        "numeric_features": "array<string>",
        "n_train": "bigint",
        "n_validation": "bigint",
        **_METRIC_COLUMNS,
    },
)
THRESHOLD_METRICS = Table(
    "threshold_metrics",
    {
        "threshold_pct": "int",
        **dict.fromkeys(("n_validation", "tp", "fp", "tn", "fn"), "bigint"),
        **_METRIC_COLUMNS,
    },
)
CLASS_REPORT = Table(
    "class_report",
    {
        "class_name": "string",
        **dict.fromkeys(("precision_value", "recall_value", "f1"), "double"),
        "support": "bigint",
    },
)


@dataclass(frozen=True)
class Training:
    """A fitted model and its materialized flights, split by the ``is_validation`` column."""

    model: DelayModel
    flights: DataFrame

    def outcomes(self) -> DataFrame:
        """Return the single-row ``metrics.count_outcomes`` result for the validation set."""
        validation_cells = as_single_flight_cells(self.flights.filter("is_validation"))
        return metrics.count_outcomes(self.model.score(validation_cells))

    def calibration(self) -> DataFrame:
        return metrics.calibration(
            self.model.score(self.flights.filter("is_validation"))
        )


@dataclass(frozen=True)
class GateResult:
    """Quality gate result. Metrics are None if the training or validation set lacks a class."""

    n_loaded: int
    n_complete: int
    roc_auc: float | None
    accuracy: float | None

    @property
    def missed_floors(self) -> list[str]:
        return [
            f"{name} is {getattr(self, name)}, the floor is {threshold}"
            for name, threshold in GATE_THRESHOLDS.items()
            if (getattr(self, name) or 0) < threshold
        ]

    @property
    def passed(self) -> bool:
        return not self.missed_floors


def train(
    flights: DataFrame,
    weather: DataFrame,
    validation_fraction: float = VALIDATION_SHARE,
    seed: int = SEED,
    limit: int | None = None,
) -> Training:
    """Split the warehouse's complete flights, optionally sampled to ``limit``, and fit the model.

    Congestion is computed before sampling. Otherwise, departure slots would look less congested
    in training than at inference time. The fact table is scanned once.
    """
    with Workspace(flights.sparkSession, "training") as workspace:
        complete_df = workspace.keep(
            get_complete_flights(ensure_min_partitions(flights), weather)
        )
        sampled_df = (
            complete_df if limit is None else _sample_flights(complete_df, limit, seed)
        )
        split_df, slots_df = run_concurrently(
            flights.sparkSession,
            partial(stratified_split, sampled_df, validation_fraction, seed),
            partial(departure_slots, complete_df),
        )
        features = materialize(split_df.join(slots_df, SLOT_KEYS), "features")
    return Training(
        DelayModel.train(as_single_flight_cells(features.filter("NOT is_validation"))),
        features,
    )


def save_with_metrics(training: Training, store: Store) -> Store:
    """Evaluate the model, save it with its metrics, then activate and return the new version."""
    version = save_version(training.model, training.outcomes(), store)
    versions.activate_version(store, version)
    return version


def save_version(model: DelayModel, outcomes: DataFrame, store: Store) -> Store:
    """Save the model, validation summary, threshold metrics and class report as a new version."""
    version = versions.create_version(store)
    with materialized(outcomes, store.spark) as outcome_counts:
        summary = derive(
            outcome_counts,
            categorical_features=f"array{CATEGORICAL}",
            numeric_features=f"array{NUMERIC}",
            n_train=f"{model.encoding.num_flights}L",
            n_validation="delayed + punctual",
            **metrics.DEFAULT_PREDICTION_RULE.measures,
        )
        run_concurrently(
            store.spark,
            partial(version.write, MODEL_TERMS, model.terms),
            partial(version.write, VALIDATION_SUMMARY, summary),
            partial(
                version.write,
                THRESHOLD_METRICS,
                metrics.threshold_metrics(outcome_counts),
            ),
            partial(version.write, CLASS_REPORT, metrics.class_report(outcome_counts)),
        )
    return version


def explain_delays(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Fit a model on all complete flights and return its terms, or no rows if a class is missing."""
    try:
        return DelayModel.train(materialize_cells(flights, weather)).terms
    except SingleClassError:
        return MODEL_TERMS.empty(flights.sparkSession)


def quality_gate(
    flights: DataFrame,
    weather: DataFrame,
    limit: int = GATE_MAX_FLIGHTS,
    seed: int = SEED,
) -> GateResult:
    """Train on a deterministic sample of at most ``limit`` flights and log each failed threshold."""
    sampled_df = _sample_flights(flights, limit, seed)
    n_complete = get_complete_flights(sampled_df, weather).count()
    result = GateResult(
        sampled_df.count(),
        n_complete,
        *_compute_gate_metrics(sampled_df, weather, seed),
    )
    for failure in result.missed_floors:
        log.warning("The delay model fails its acceptance test: %s", failure)
    return result


def _compute_gate_metrics(
    flights: DataFrame, weather: DataFrame, seed: int
) -> tuple[float | None, float | None]:
    try:
        outcomes = train(flights, weather, seed=seed).outcomes()
    except SingleClassError:
        return None, None
    accuracy = metrics.DEFAULT_PREDICTION_RULE.measures["accuracy"]
    return outcomes.selectExpr(
        "roc_auc", f"if(roc_auc IS NULL, NULL, {accuracy})"
    ).first()


def _sample_flights(flights: DataFrame, limit: int, seed: int) -> DataFrame:
    """Sample at most ``limit`` flights. ``DataFrame.limit`` would return only the earliest days."""
    if flights.count() <= limit:
        return flights
    flagged_df = flag_stratified_sample(
        flights, "flight_id", f"{int(limit)}L", seed=seed, flag="is_drawn"
    )
    return materialize(flagged_df.filter("is_drawn").drop("is_drawn"), "drawn-flights")
