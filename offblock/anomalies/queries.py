"""Anomaly detection queries over the flight history in a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offblock.anomalies import baseline, context, spikes
from offblock.reports.filters import Period
from offblock.sources.dataset import Dataset

WINTER_PERIOD = Period.of("2022-11-01", "2023-01-31")


def delay_anomalies(
    spark: SparkSession, data_dir: str, period: Period = WINTER_PERIOD
) -> DataFrame:
    """Score each airport-day in the period against the airport's rolling delay baseline."""
    return spikes.detect_anomalies(Dataset(spark, data_dir).flights(), period)


def anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomalous airport-days across the full history."""
    return spikes.anomaly_days(Dataset(spark, data_dir).flights())


def rolling_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's daily delays with rolling mean, standard deviation and z-score."""
    return spikes.with_rolling_scores(
        spikes.aggregate_daily_delays(Dataset(spark, data_dir).flights())
    )


def anomaly_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomalous airport-days with weather, main delay cause and most affected airline."""
    dataset = Dataset(spark, data_dir)
    return context.anomaly_context(dataset.flights(), dataset.weather())


def robust_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's delay baseline, excluding outlier days."""
    return baseline.robust_baseline(Dataset(spark, data_dir).flights())
