"""Model jobs that run on a dataset directory. Each trains any model it needs in scratch storage."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from offblock.concurrency import run_concurrently
from offblock.model import (
    airport_models,
    backtest,
    drift,
    features,
    metrics,
    promotion,
    scoring,
    split,
    training,
)
from offblock.model.delay_model import DelayModel
from offblock.model.encoding import Encoding
from offblock.operators.frames import filter_without_pushdown, create_local_df
from offblock.sources.dataset import Dataset
from offblock.sources.feeds import FLIGHTS, WEATHER
from offblock.sources.tables import Store
from offblock.staging.flights import ingest_flights
from offblock.staging.schema import STG_FLIGHTS, STG_WEATHER
from offblock.staging.weather import ingest_weather


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features and label of every complete historical flight."""
    return features.training_features(*_load_history(spark, data_dir))


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    validation_share: float = split.VALIDATION_SHARE,
    seed: int = split.SEED,
) -> DataFrame:
    """Flag the complete flights that are held out for validation."""
    labels = features.get_complete_flights(*_load_history(spark, data_dir)).select(
        "flight_id", "label"
    )
    return split.stratified_split(labels, validation_share, seed)


def trained_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, validate and save the model, then reload it and score all complete flights."""
    trained = training.train(*_load_history(spark, data_dir))
    store = Store.scratch(spark, "model")
    training.save_with_metrics(trained, store)
    scored = DelayModel.load(store).score(trained.flights)
    return scored.select("flight_id", "label", "is_validation", "probability")


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation metrics at three thresholds, as saved with the model."""
    trained = training.train(*_load_history(spark, data_dir))
    store = Store.scratch(spark, "model")
    return training.save_with_metrics(trained, store).read(training.THRESHOLD_METRICS)


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision, recall and F1 per class on the validation set."""
    return metrics.class_report(
        training.train(*_load_history(spark, data_dir)).outcomes()
    )


def calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed delay rates per decile of the validation set."""
    return training.train(*_load_history(spark, data_dir)).calibration()


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the model quality gate and return the result as a single row."""
    result = training.quality_gate(*_load_history(spark, data_dir))
    schema = "n_loaded bigint, n_complete bigint, roc_auc double, accuracy double, passed boolean"
    return create_local_df(spark, [(*astuple(result), result.passed)], schema)


def coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weights fitted on all complete flights; empty unless both classes are present."""
    terms = training.explain_delays(*_load_history(spark, data_dir))
    return terms.select("feature", "category", "num_flights", "weight")


def validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each prediction request and list its missing fields."""
    requests = scoring.deduplicate_requests(Dataset(spark, data_dir).requests())
    return scoring.validate_requests(requests).select(
        "request_id", "missing_fields", "is_valid"
    )


def encoded_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each valid request's features with the encoding fitted on all complete flights."""
    encoding = Encoding.learn(
        features.materialize_cells(*_load_history(spark, data_dir))
    )
    requests = scoring.deduplicate_requests(Dataset(spark, data_dir).requests())
    valid_requests = filter_without_pushdown(
        scoring.validate_requests(requests), "is_valid"
    )
    return encoding.explain(
        scoring.build_request_features(valid_requests), "request_id"
    )


def scored_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each prediction request with the saved model."""
    store = saved_model(spark, data_dir)
    scoring.score_requests(Dataset(spark, data_dir).requests(), store, store)
    return store.read(scoring.RESPONSES).select(
        "request_id", "is_scored", "probability"
    )


def scored_new_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each complete flight in the flights feed with the saved model."""
    model_store, staging = run_concurrently(
        spark,
        lambda: saved_model(spark, data_dir),
        lambda: _stage_new_flights(spark, data_dir),
    )
    scoring.score_staged_flights(staging, model_store, staging)
    return staging.read(scoring.FLIGHT_SCORES)


def promoted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved model with one retrained with the feed's flights and flag the active one."""
    model_store, staging = run_concurrently(
        spark,
        lambda: saved_model(spark, data_dir),
        lambda: _stage_new_flights(spark, data_dir),
    )
    new_features = features.staged_features(
        staging.read(STG_FLIGHTS), staging.read(STG_WEATHER)
    )
    return promotion.promote_best_model(
        *_load_history(spark, data_dir), new_features, model_store
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each feature between historical and newly ingested flights."""
    historical_features, staging = run_concurrently(
        spark,
        lambda: training_features(spark, data_dir),
        lambda: _stage_new_flights(spark, data_dir),
    )
    new_features = features.staged_features(
        staging.read(STG_FLIGHTS), staging.read(STG_WEATHER)
    )
    return drift.feature_drift(historical_features, new_features)


def weather_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each (airport, airline, slot) in average and worst-case weather with the saved model."""
    model = DelayModel.load(saved_model(spark, data_dir))
    return scoring.weather_scenarios(*_load_history(spark, data_dir), model)


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model on each month after training it on the preceding months."""
    return backtest.monthly_backtest(*_load_history(spark, data_dir))


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the historical delay rate by airport and slot as a baseline, per airline."""
    return backtest.baseline_metrics(Dataset(spark, data_dir).flights())


def airport_weather_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of temperature, precipitation and wind on delays at each airport."""
    return airport_models.airport_weather_models(*_load_history(spark, data_dir))


def saved_model(spark: SparkSession, data_dir: str) -> Store:
    """Train a model on the historical data and return the scratch store it is saved in."""
    store = Store.scratch(spark, "model")
    training.train(*_load_history(spark, data_dir)).model.save(store)
    return store


def _stage_new_flights(spark: SparkSession, data_dir: str) -> Store:
    dataset = Dataset(spark, data_dir)
    staging = Store.scratch(spark, "staging")
    run_concurrently(
        spark,
        lambda: ingest_flights(dataset.feed(FLIGHTS), staging),
        lambda: ingest_weather(dataset.feed(WEATHER), staging),
    )
    return staging


def _load_history(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    dataset = Dataset(spark, data_dir)
    return dataset.flights(), dataset.weather()
