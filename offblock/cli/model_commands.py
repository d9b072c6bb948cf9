"""Commands for delay model training, evaluation and inference."""

from __future__ import annotations

from pyspark.sql import SparkSession

from offblock.cli.shared import show_or_save
from offblock.model import promotion, scoring, training
from offblock.model.delay_model import DelayModel
from offblock.model.features import staged_features
from offblock.model.split import SEED, VALIDATION_SHARE
from offblock.sources.dataset import read_parquet
from offblock.sources.tables import Store
from offblock.staging.schema import STG_FLIGHTS, STG_WEATHER
from offblock.warehouse.schema import DIM_WEATHER, FACT_FLIGHTS


def run_train_model(
    spark: SparkSession,
    warehouse: Store,
    model: Store,
    validation_share: float = VALIDATION_SHARE,
    seed: int = SEED,
    limit: int | None = None,
) -> None:
    """Train, validate and save the delay model."""
    flights = warehouse.read(FACT_FLIGHTS)
    weather = warehouse.read(DIM_WEATHER)
    training_result = training.train(flights, weather, validation_share, seed, limit)
    version_store = training.save_with_metrics(training_result, model)
    show_or_save(version_store.read(training.THRESHOLD_METRICS))
    show_or_save(version_store.read(training.CLASS_REPORT))


def run_promote_model(
    spark: SparkSession, warehouse: Store, staging: Store, model: Store
) -> None:
    """Retrain with the staged flights and promote the new model if it performs better."""
    new_features = staged_features(staging.read(STG_FLIGHTS), staging.read(STG_WEATHER))
    flights = warehouse.read(FACT_FLIGHTS)
    weather = warehouse.read(DIM_WEATHER)
    show_or_save(promotion.promote_best_model(flights, weather, new_features, model))


def run_quality_gate(
    spark: SparkSession,
    warehouse: Store,
    limit: int = training.GATE_MAX_FLIGHTS,
    seed: int = SEED,
) -> bool:
    """Run the delay model's acceptance test."""
    flights = warehouse.read(FACT_FLIGHTS)
    weather = warehouse.read(DIM_WEATHER)
    result = training.quality_gate(flights, weather, limit, seed)
    print(result)
    return result.passed


def run_predict(
    spark: SparkSession,
    model: Store,
    airport: str,
    airline: str,
    slot: str,
    tavg: float,
    prcp: float,
    wspd: float,
    departures: int = 1,
) -> None:
    """Print the probability that a flight departs at least 15 minutes late."""
    inputs = (airport, airline, slot, tavg, prcp, wspd, departures)
    print(f"{scoring.predict_delay(spark, DelayModel.load(model), *inputs):.1%}")


def run_score_requests(
    spark: SparkSession, source: str, model: Store, output: Store
) -> None:
    """Score a Parquet table of prediction requests with the saved model."""
    scoring.score_requests(read_parquet(spark, source), model, output)


def run_score_flights(
    spark: SparkSession, staging: Store, model: Store, output: Store
) -> None:
    """Score the staged flights with the saved model."""
    scoring.score_staged_flights(staging, model, output)
