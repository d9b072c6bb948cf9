"""Retrain with newly ingested flights and promote the candidate only if it performs better."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, Row

from offblock.concurrency import run_concurrently
from offblock.functions.dates import to_month_id
from offblock.model import metrics, versions
from offblock.model.delay_model import DelayModel
from offblock.model.features import FEATURES, as_single_flight_cells, training_features
from offblock.model.training import GATE_THRESHOLDS, VALIDATION_SUMMARY, save_version
from offblock.operators.frames import create_local_df
from offblock.sources.scratch import Workspace
from offblock.sources.tables import Store, Table

log = logging.getLogger(__name__)

MODEL_COMPARISON = Table(
    "model_comparison",
    {
        "model_name": "string",
        "n_train": "bigint",
        "n_test": "bigint",
        "accuracy": "double",
        "roc_auc": "double",
        "is_chosen": "boolean",
    },
    key=("model_name",),
)


def promote_best_model(
    flights: DataFrame, weather: DataFrame, staged: DataFrame, model_store: Store
) -> DataFrame:
    """Compare the active model with a retrained one on the latest month and activate the better.

    ``staged`` is the output of ``staged_features``; rows after the warehouse's last date are new.
    Their latest month is held out as the test set. The candidate is trained on the warehouse and
    the remaining new flights, and is always saved as a version. It is promoted if it meets the
    quality gate thresholds and has a higher ROC AUC. With no new flights, this is a no-op that
    returns an empty DataFrame.
    """
    spark = model_store.spark
    current_model = DelayModel.load(model_store)
    max_date_id = flights.selectExpr("coalesce(max(flight_date_id), 0)").first()[0]
    with Workspace(spark, "promotion") as workspace:
        new_features = workspace.keep(staged.filter(f"flight_date_id > {max_date_id}"))
        latest_month = new_features.selectExpr(
            to_month_id("max(flight_date_id)")
        ).first()[0]
        if latest_month is None:
            return MODEL_COMPARISON.empty(spark)
        is_test = f"{to_month_id('flight_date_id')} = {latest_month}"
        train_cols = [*FEATURES, "label"]
        test = as_single_flight_cells(new_features.filter(is_test))

        def retrain() -> Store:
            historical_features = training_features(flights, weather).select(train_cols)
            train_df = historical_features.unionByName(
                new_features.filter(f"NOT {is_test}").select(train_cols)
            )
            candidate = DelayModel.train(
                as_single_flight_cells(workspace.keep(train_df)), like=current_model
            )
            return save_version(
                candidate, metrics.count_outcomes(candidate.score(test)), model_store
            )

        version, current_metrics = run_concurrently(
            spark, retrain, partial(_evaluate_model, current_model, test)
        )

    summary = version.read(VALIDATION_SUMMARY)
    candidate_metrics = summary.select(
        "n_train", "n_validation", "accuracy", "roc_auc"
    ).first()
    passes_gate = all(
        (candidate_metrics[name] or 0) >= threshold
        for name, threshold in GATE_THRESHOLDS.items()
    )
    should_promote = passes_gate and candidate_metrics.roc_auc > current_metrics.roc_auc
    rows = [
        ("current", *current_metrics, not should_promote),
        ("candidate", *candidate_metrics, should_promote),
    ]
    version.write(
        MODEL_COMPARISON, create_local_df(spark, rows, MODEL_COMPARISON.schema)
    )
    if should_promote:
        versions.activate_version(model_store, version)
    log.info(
        "The candidate in %s is %s",
        version.root,
        "now in use" if should_promote else "kept unused",
    )
    return version.read(MODEL_COMPARISON)


def _evaluate_model(model: DelayModel, test: DataFrame) -> Row:
    accuracy = metrics.DEFAULT_PREDICTION_RULE.measures["accuracy"]
    outcomes = metrics.count_outcomes(
        model.score(test), predictions=[metrics.DEFAULT_PREDICTION_RULE]
    )
    sample_sizes = (f"{model.encoding.num_flights}L", "delayed + punctual")
    return outcomes.selectExpr(*sample_sizes, accuracy, "roc_auc").first()
