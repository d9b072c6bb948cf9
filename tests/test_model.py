"""Tests that compare the delay model and its metrics with in-memory reference implementations."""

import math
from dataclasses import astuple, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from offblock.errors import MissingColumnError, MissingInputError
from offblock.model import expected_sql, metrics, queries, scoring, training, versions
from offblock.model.backtest import baseline_metrics, monthly_backtest
from offblock.model.delay_model import DelayModel, SingleClassError
from offblock.model.drift import feature_drift
from offblock.model.encoding import Encoding
from offblock.model.features import (
    CATEGORICAL,
    FEATURES,
    NUMERIC,
    as_single_flight_cells,
    materialize_cells,
    aggregate_to_cells,
    training_features,
)
from offblock.model.promotion import promote_best_model
from offblock.model.split import stratified_split
from offblock.operators.frames import derive, create_local_df
from offblock.warehouse.schema import WEATHER_MEASURES
from tests.support import (
    data_dir,
    facts,
    run_sql,
    make_table_df,
    values,
    make_weather_df,
)

REQUEST_CALENDAR = {"month": 1, "day_of_week": 1, "is_weekend": False}


class DenseModel:
    """Reference L2-regularised logistic regression, fitted on a dense design matrix."""

    def __init__(self, pdf, categorical=CATEGORICAL, numeric=NUMERIC):
        self.levels = [
            (name, value) for name in categorical for value in pdf[name].unique()
        ]
        self.measures = pdf[list(numeric)]
        x, y = self.design(pdf), pdf.label.to_numpy()
        penalty = np.diag([1.0] * (x.shape[1] - 1) + [0.0])
        self.weights = np.zeros(x.shape[1])
        for _ in range(12):
            p = 1 / (1 + np.exp(-x @ self.weights))
            gradient = x.T @ (p - y) + penalty @ self.weights
            self.weights -= np.linalg.solve(x.T * (p * (1 - p)) @ x + penalty, gradient)
        assert np.abs(gradient).max() < 1e-8

    def design(self, pdf):
        std = self.measures.std(ddof=0).replace(0, 1)
        scaled = (pdf[self.measures.columns] - self.measures.mean()) / std
        indicators = [pdf[name].to_numpy() == value for name, value in self.levels]
        return np.column_stack([*indicators, scaled, np.ones(len(pdf))])

    def score(self, pdf):
        return 1 / (1 + np.exp(-self.design(pdf) @ self.weights))


def pairwise_auc(scores, labels):
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return (
        np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0])).mean() + 1
    ) / 2


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def features(small):
    return run_sql(expected_sql.TRAINING_FEATURES, small).to_pandas()


@pytest.fixture(scope="module")
def scored(spark, small, features):
    return features.merge(queries.trained_model_scores(spark, small).toPandas())


@pytest.fixture(scope="module")
def validation(scored):
    return scored[scored.is_validation]


@pytest.fixture(scope="module")
def optimum(scored):
    return DenseModel(scored[~scored.is_validation])


@pytest.mark.dataset
class TestOnTheDataset:
    def test_saved_model_matches_reference_fit_on_training_set(
        self, features, scored, optimum
    ):
        assert len(scored) == len(features)
        np.testing.assert_allclose(scored.probability, optimum.score(scored), atol=1e-6)

    def test_split_query_matches_model_validation_set(self, spark, small, validation):
        holdout = (
            queries.stratified_split(spark, small).where("is_validation").toPandas()
        )
        assert set(holdout.flight_id) == set(validation.flight_id)

    def test_threshold_metrics_match_reference(self, spark, small, validation):
        late = validation.label == 1
        auc = pairwise_auc(validation.probability, late)
        result = values(queries.threshold_metrics(spark, small))
        assert [row[0] for row in result] == [30, 50, 70]
        for threshold_pct, *actual in result:
            predicted = validation.probability >= threshold_pct / 100
            tp = sum(predicted & late)
            fp = sum(predicted & ~late)
            fn = sum(~predicted & late)
            expected = [
                len(late),
                tp,
                fp,
                len(late) - tp - fp - fn,
                fn,
                (predicted == late).mean(),
            ]
            expected += [tp / max(tp + fp, 1), tp / (tp + fn), auc]
            assert actual == pytest.approx(expected)

    def test_classification_report_matches_reference(self, spark, small, validation):
        report = {
            row[0]: row[1:] for row in queries.class_report(spark, small).collect()
        }
        predicted = (validation.probability > 0.5).astype(int)
        is_correct = predicted == validation.label
        for label in (0, 1):
            precision = is_correct[predicted == label].mean()
            recall = is_correct[validation.label == label].mean()
            f1 = 2 / (1 / precision + 1 / recall)
            support = sum(validation.label == label)
            assert report[str(label)] == pytest.approx((precision, recall, f1, support))
        assert report["macro avg"][2] == pytest.approx(
            (report["0"][2] + report["1"][2]) / 2
        )
        assert report["weighted avg"][1::2] == pytest.approx(
            (is_correct.mean(), len(validation))
        )

    def test_calibration_bins_validation_set_into_deciles(
        self, spark, small, validation
    ):
        ordered = validation.sort_values(["probability", "flight_id"])
        deciles = ordered.groupby(1 + 10 * np.arange(len(ordered)) // len(ordered))
        aggregations = {
            "probability": ["size", "min", "mean", "max"],
            "label": ["sum", "mean"],
        }
        expected = deciles.agg(aggregations).reset_index()
        np.testing.assert_allclose(values(queries.calibration(spark, small)), expected)

    def test_coefficients_match_reference_fit_on_full_dataset(
        self, spark, small, features
    ):
        reference = DenseModel(features)
        names = [
            (name, v if isinstance(v, str) else str(v).lower())
            for name, v in reference.levels
        ]
        names += [(name, "") for name in (*NUMERIC, "intercept")]
        result = {
            row[:2]: row[2:] for row in queries.coefficients(spark, small).collect()
        }
        assert len(result) == len(names)
        np.testing.assert_allclose(
            [result[name][1] for name in names], reference.weights, atol=1e-5
        )
        assert result["is_weekend", "true"][0] == features.is_weekend.sum()
        assert result["intercept", ""][0] == len(features)

    def test_new_flights_are_scored_on_staged_features(self, spark, small, optimum):
        expected = run_sql(expected_sql.STAGED_FEATURES, small).to_pandas()
        result = queries.scored_new_flights(spark, small).toPandas()
        joined = expected.merge(result)
        assert len(joined) == len(expected) == len(result)
        np.testing.assert_allclose(joined.probability, optimum.score(joined), atol=1e-6)

    def test_scenarios_use_mean_and_extreme_weather(
        self, spark, small, features, optimum
    ):
        result = queries.weather_scenarios(spark, small).toPandas()
        services = features.groupby(["dep_airport_id", "airline_id", "dep_time_label"])
        assert len(result) == 2 * services.ngroups
        by_airport = features.groupby("dep_airport_id")[list(WEATHER_MEASURES)]
        worst_weather = by_airport.agg({"tavg": "min", "prcp": "max", "wspd": "max"})
        for scenario, weather in {
            "usual": by_airport.mean(),
            "worst": worst_weather,
        }.items():
            scenario_rows = result[result.scenario == scenario]
            expected = weather.loc[scenario_rows.dep_airport_id]
            np.testing.assert_allclose(
                scenario_rows[weather.columns], expected, atol=1e-9
            )
        inputs = result.assign(arr_airport_id=result.dep_airport_id, slot_departures=1)
        expected = optimum.score(inputs.assign(**REQUEST_CALENDAR))
        np.testing.assert_allclose(result.probability, expected, atol=1e-6)

    def test_backtest_trains_only_on_prior_months(self, spark, small, features):
        months = features.flight_date_id // 100
        expected = []
        for month in sorted(set(months))[1:]:
            train = features[months < month]
            test = features[months == month]
            p = DenseModel(train).score(test)
            scores = (((p > 0.5) == test.label).mean(), pairwise_auc(p, test.label))
            expected.append(
                (month, len(train), len(test), test.label.mean(), p.mean(), *scores)
            )
        result = values(queries.monthly_backtest(spark, small))
        np.testing.assert_allclose(result, expected, rtol=0, atol=1e-4)

    def test_candidate_trains_on_all_but_latest_month(
        self, spark, small, features, optimum
    ):
        staged = run_sql(expected_sql.STAGED_FEATURES, small).to_pandas()
        date_ids = pd.to_datetime(staged.flight_date).dt.strftime("%Y%m%d").astype(int)
        is_test = date_ids // 100 == date_ids.max() // 100
        train = pd.concat(
            [features, staged[(date_ids > features.flight_date_id.max()) & ~is_test]]
        )
        test, expected = staged[is_test], []
        for reference in (DenseModel(train), optimum):
            p = reference.score(test)
            accuracy = ((p > 0.5) == test.label).mean()
            expected.append(
                (
                    len(reference.measures),
                    len(test),
                    accuracy,
                    pairwise_auc(p, test.label),
                )
            )
        candidate, current = values(queries.promoted_model(spark, small))
        np.testing.assert_allclose(
            [candidate[1:5], current[1:5]], expected, rtol=0, atol=1e-4
        )
        should_promote = min(candidate[3:5]) >= 0.6 and candidate[4] > current[4]
        assert (candidate[5], current[5]) == (should_promote, not should_promote)

    def test_large_airport_models_match_reference_fits(self, spark):
        flights = run_sql(
            expected_sql.TRAINING_FEATURES, data_dir("sf0.01")
        ).to_pandas()
        result = queries.airport_weather_models(spark, data_dir("sf0.01")).collect()
        eligible = {
            name: pdf
            for name, pdf in flights.groupby("dep_airport_id")
            if len(pdf) >= 200
        }
        assert {row[0] for row in result} == set(eligible)
        for airport, *actual in result:
            pdf = eligible[airport]
            *weights, intercept = DenseModel(pdf, (), WEATHER_MEASURES).weights
            expected = [len(pdf), pdf.label.sum(), intercept, *weights]
            assert actual == pytest.approx(expected, abs=1e-6)

    def test_model_passes_quality_gate_on_sampled_flights(self, spark):
        gate_result = queries.quality_gate(spark, data_dir("sf0.1")).first()
        assert gate_result.n_complete < gate_result.n_loaded == 200_000
        assert (
            gate_result.roc_auc >= 0.6
            and gate_result.accuracy >= 0.6
            and gate_result.passed
        )


@pytest.fixture(scope="module")
def weather(spark):
    return make_weather_df(spark, [{"prcp": 0}, {"prcp": 20}, {"prcp": None}])


@pytest.fixture(scope="module")
def rainy_history(spark):
    """Build a flight history where rain and the airline Late Air each raise the delay rate."""
    rows = (
        {
            "weather_id": weather_id,
            "airline_id": airline,
            "is_delayed_15": n < weather_id * risk,
        }
        for weather_id in (1, 2)
        for airline, risk in (("Test Air", 3), ("Late Air", 8))
        for n in range(20)
    )
    return facts(spark, rows)


@pytest.fixture(scope="module")
def cells(rainy_history, weather):
    return materialize_cells(rainy_history, weather)


@pytest.fixture(scope="module")
def model(cells):
    return DelayModel.train(cells)


def test_incomplete_flights_are_excluded_from_features_and_slot_counts(spark, weather):
    incomplete = [
        {"weather_id": 3},
        {"weather_id": 9},
        {"weather_id": 1, "arr_airport_id": None},
    ]
    flights = facts(
        spark, [{"weather_id": 1}, {"weather_id": 2, "cancelled": True}, *incomplete]
    )
    df = training_features(flights, weather)
    assert values(df, "flight_id", "slot_departures", "day_of_week") == [
        (1, 2, 3),
        (2, 2, 3),
    ]
    with pytest.raises(MissingColumnError, match="is_delayed_15"):
        training_features(flights.drop("is_delayed_15"), weather)


@pytest.mark.parametrize(
    ("rows", "delayed", "share", "expected"),
    [
        (1001, 300, 0.2, (201, 60)),
        (10, 5, 0.3, (3, 2)),
        (100, 0, 0.07, (7, 0)),
        (0, 0, 0.2, (0, 0)),
    ],
)
def test_stratified_split_has_exact_holdout_counts(
    spark, rows, delayed, share, expected
):
    flights = spark.range(rows).selectExpr(
        "id AS flight_id", f"int(id < {delayed}) AS label"
    )
    holdout = stratified_split(flights, share).where("is_validation")
    assert holdout.selectExpr("count(*)", "count_if(label = 1)").first() == expected


def test_training_reaches_optimum_with_high_cardinality_features(spark):
    rng = np.random.default_rng(3)
    sizes = dict(zip(CATEGORICAL, (1500, 1500, 30, 4, 3, 7, 2)))
    pdf = pd.DataFrame(
        {name: rng.integers(size, size=12_000) for name, size in sizes.items()}
    )
    pdf = pdf.assign(**{name: rng.normal(size=len(pdf)) for name in NUMERIC})
    pdf["label"] = (
        rng.logistic(size=len(pdf)) < pdf.dep_airport_id % 3 - pdf.prcp
    ).astype(int)
    cells = as_single_flight_cells(spark.createDataFrame(pa.table(pdf)))
    model = DelayModel.train(cells)
    weights = model.terms.toPandas().set_index(["feature", "category"]).weight
    assert model.converged and len(weights) > 3000

    # At the optimum, each category's weight equals the summed residuals of its flights.
    scored = model.score(cells).toPandas()
    for name in CATEGORICAL:
        residuals = (
            (scored.label - scored.probability).groupby(scored[name].astype(str)).sum()
        )
        np.testing.assert_allclose(weights[name][residuals.index], residuals, atol=1e-5)


def test_warm_start_reduces_iterations(cells, model):
    assert DelayModel.train(cells, like=model).iterations == 1 < model.iterations


def test_bad_warm_start_adds_at_most_two_iterations(cells, model):
    cells, count_columns = aggregate_to_cells(cells, FEATURES), (
        "num_flights",
        "delayed_flights",
    )
    scaled = cells.withColumns({name: cells[name] * 10**6 for name in count_columns})
    overconfident = replace(model, dense_weights={**model.dense_weights, "prcp": 20.0})
    cold_start = DelayModel.train(scaled)
    warm_start = DelayModel.train(scaled, like=overconfident)
    assert warm_start.converged and warm_start.iterations <= cold_start.iterations + 2
    assert warm_start.dense_weights == pytest.approx(cold_start.dense_weights, abs=1e-5)


def test_training_is_independent_of_arrow_batch_size(cells, model, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    assert DelayModel.train(cells).dense_weights == pytest.approx(
        model.dense_weights, abs=1e-7
    )


def test_training_converges_on_trillions_of_flights(cells):
    cells, count_columns = aggregate_to_cells(cells, FEATURES), (
        "num_flights",
        "delayed_flights",
    )
    scaled = cells.withColumns({name: cells[name] * 10**11 for name in count_columns})
    model = DelayModel.train(scaled)
    assert model.converged and model.iterations < 10
    rates = (
        model.score(scaled)
        .selectExpr("probability", "delayed_flights / num_flights")
        .collect()
    )
    np.testing.assert_allclose(*zip(*rates), atol=0.06)


def test_training_reports_non_convergence_at_max_iterations(cells, caplog):
    assert not DelayModel.train(cells, max_iterations=1).converged
    assert "did not converge" in caplog.text


def test_requests_are_normalised_validated_and_deduplicated(
    spark, store, model, rainy_history, weather
):
    defaults = {
        "airport_id": "AAA",
        "airline_id": "Late Air",
        "dep_time_label": "Morning",
    }
    defaults |= {"tavg": 10, "prcp": 20, "wspd": 5, "num_departures": 80}
    variants = [
        {},
        {"airport_id": " aaa\N{NO-BREAK SPACE}", "airline_id": "\tLate Air"},
        {"airline_id": "NA"},
        {
            "airport_id": " ",
            "prcp": math.nan,
            "wspd": -math.inf,
            "num_departures": None,
        },
    ]
    rows = [
        {"request_id": n, **defaults, **variant} for n, variant in enumerate(variants)
    ]
    requests = make_table_df(spark, scoring.REQUESTS, rows * 2)
    with pytest.raises(MissingInputError, match="train one first"):
        scoring.score_requests(requests, store, store)
    model.save(store)
    scoring.score_requests(requests, store, store)

    inputs = pd.DataFrame([rows[0], rows[2]]).assign(
        **REQUEST_CALENDAR, slot_departures=80
    )
    reference = DenseModel(training_features(rainy_history, weather).toPandas())
    p_known, p_unseen = reference.score(
        inputs.assign(dep_airport_id="AAA", arr_airport_id="AAA")
    )
    assert values(store.read(scoring.RESPONSES).drop("requested_at")) == [
        (0, [], True, pytest.approx(p_known)),
        (1, [], True, pytest.approx(p_known)),
        (2, [], True, pytest.approx(p_unseen)),
        (3, ["airport_id", "prcp", "wspd", "num_departures"], False, None),
    ]


def test_auc_is_exact_with_ties_across_range_partitions(spark, as_if_large):
    rng = np.random.default_rng(2)
    scores = np.where(rng.random(900) < 1 / 3, 0.5, rng.random(900).round(2))
    labels = (rng.random(900) < scores).astype(int)
    groups = rng.integers(2, size=900)
    rows = [*zip(groups, scores, [1] * 900, labels), (2, 0.3, 4, 4)]
    schema = "g bigint, probability double, num_flights bigint, delayed_flights bigint"
    outcomes = metrics.count_outcomes(create_local_df(spark, rows, schema), ["g"])
    expected = [pairwise_auc(scores[groups == g], labels[groups == g]) for g in (0, 1)]
    assert [auc for _, auc in values(outcomes, "g", "roc_auc")] == pytest.approx(
        [*expected, None]
    )


def test_single_class_data_yields_no_model_or_metrics(spark, weather, caplog):
    flights = facts(spark, [{"weather_id": 1}] * 9 + [{}])
    with pytest.raises(SingleClassError):
        training.train(flights, weather)
    assert training.explain_delays(flights, weather).isEmpty()
    assert monthly_backtest(flights, weather).isEmpty()
    assert baseline_metrics(flights).isEmpty()
    gate_result = training.quality_gate(flights, weather)
    assert (astuple(gate_result), gate_result.passed) == ((10, 9, None, None), False)
    assert "roc_auc is None" in caplog.text


def test_metric_below_threshold_is_reported_with_its_value():
    result = training.GateResult(10, 10, roc_auc=0.55, accuracy=0.6)
    assert result.missed_floors == ["roc_auc is 0.55, the floor is 0.6"]


def test_encoding_fitted_on_empty_history_yields_no_features(spark, weather, cells):
    encoding = Encoding.learn(materialize_cells(facts(spark, []), weather))
    assert encoding.explain(cells, "num_flights").isEmpty()


def test_candidate_is_promoted_only_if_better(spark, store, rainy_history, weather):
    def run_promotion(new_features):
        comparison = promote_best_model(rainy_history, weather, new_features, store)
        return [name for (name,) in values(comparison.where("is_chosen"), "model_name")]

    history_df = training_features(rainy_history, weather)
    april_df = derive(history_df, flight_date_id="20230401")
    with pytest.raises(MissingInputError, match="no delay model"):
        run_promotion(april_df)
    DelayModel.train(
        as_single_flight_cells(derive(history_df, label="1 - label"))
    ).save(store)
    initial_root = versions.get_active_version(store).root
    assert (
        run_promotion(history_df) == []
        and versions.get_active_version(store).root == initial_root
    )
    assert run_promotion(april_df) == ["candidate"]
    promoted_root = versions.get_active_version(store).root
    assert promoted_root != initial_root and initial_root.exists()
    assert (
        run_promotion(april_df) == ["current"]
        and versions.get_active_version(store).root == promoted_root
    )


def test_request_encoding_uses_training_categories_and_scaling(spark, cells):
    request = {"request_id": 1, "airport_id": " aaa", "airline_id": "New Air"}
    request |= {
        "dep_time_label": "Morning",
        "tavg": 12,
        "prcp": 25,
        "wspd": 5,
        "num_departures": 1,
    }
    inputs = scoring.build_request_features(
        make_table_df(spark, scoring.REQUESTS, [request])
    )
    # The history is 80 flights from AAA to BBB on a Wednesday in March, with rain of 10 ± 10 mm.
    assert values(
        Encoding.learn(cells).explain(inputs, "request_id").drop("request_id")
    ) == [
        ("dep_airport_id", "AAA", 1),
        ("dep_time_label", "Morning", 1),
        ("is_weekend", "false", 1),
        ("prcp", None, 1.5),
        ("slot_departures", None, -79),
        ("tavg", None, 2),
        ("wspd", None, 0),
    ]


def test_baseline_predicts_latest_month_from_historical_rates(spark):
    history = [("AAA", True), ("AAA", False), ("BBB", False), ("BBB", False)]
    # Historical rates are 1/2 at AAA and 0 at BBB; CCC falls back to the overall 1/4, below 0.3.
    latest = [("AAA", True), ("AAA", False), ("BBB", False), ("CCC", True)]
    flights = (
        {"flight_date_id": date_id, "dep_airport_id": airport, "is_delayed_15": late}
        for date_id, outcomes in {20230201: history, 20230301: latest}.items()
        for airport, late in outcomes
    )
    assert values(baseline_metrics(facts(spark, flights))) == [
        ("Test Air", 4, 2, 2.5 / 4, 1 / 2, 1 / 2, 1 / 2)
    ]


def test_drift_compares_bin_proportions_including_outliers(spark):
    def make_features_df(*prcp_values):
        constants = [
            f"1 AS {name}" for name in (*CATEGORICAL, *NUMERIC) if name != "prcp"
        ]
        return create_local_df(spark, zip(prcp_values), "prcp double").selectExpr(
            "prcp", *constants
        )

    drift = feature_drift(
        make_features_df(0, 4.9, 5, 600), make_features_df(1, 9.9, 5, 900)
    )
    psi = 0.25 * math.log(2) * 2 + (0.25 - 1e-6) * math.log(0.25 / 1e-6) * 2
    assert values(drift.where("has_drifted")) == [
        ("prcp", 4, 4, 0.25, pytest.approx(psi), True)
    ]
