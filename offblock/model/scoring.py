"""Model scoring for prediction requests, newly ingested flights and what-if weather scenarios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offblock.errors import UnusableDataError
from offblock.functions.fields import as_code, trim_whitespace
from offblock.functions.logic import names_where, records
from offblock.functions.measures import mean_of_total
from offblock.model.delay_model import DelayModel
from offblock.model.features import get_complete_flights, staged_features
from offblock.operators.frames import aggregate, derive, create_local_df
from offblock.sources.tables import Store, Table
from offblock.staging.schema import STG_FLIGHTS, STG_WEATHER
from offblock.warehouse.schema import WEATHER_MEASURES

_TEXT_INPUTS = ("airport_id", "airline_id", "dep_time_label")
_NUMBER_INPUTS = (*WEATHER_MEASURES, "num_departures")
# Requests have no destination or date, so default to the departure airport and a Monday in January.
REQUEST_DEFAULTS = {
    "arr_airport_id": "dep_airport_id",
    "month": "1",
    "day_of_week": "1",
    "is_weekend": "false",
}

REQUESTS = Table(
    "delay_requests",
    {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        **dict.fromkeys(_TEXT_INPUTS, "string"),
        **dict.fromkeys(WEATHER_MEASURES, "double"),
        "num_departures": "int",
    },
    defaults={"requested_at": None, "num_departures": 1},
)
RESPONSES = Table(
    "delay_answers",
    {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "missing_fields": "array<string>",
        "is_scored": "boolean",
        "probability": "double",
    },
    key=("request_id",),
)
FLIGHT_SCORES = Table(
    "flight_scores",
    {
        "line_no": "bigint",
        "flight_date": "date",
        "dep_airport": "string",
        "slot_departures": "bigint",
        "label": "int",
        "probability": "double",
    },
    key=("line_no",),
)


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Drop duplicate requests. Retries are identical rows, so it does not matter which is kept."""
    return REQUESTS.conform(requests).distinct()


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``missing_fields`` (the names of null, blank or non-finite inputs) and ``is_valid``."""
    blank_checks = {
        name: f"coalesce({trim_whitespace(name)}, '') = ''" for name in _TEXT_INPUTS
    }
    non_finite_checks = {
        name: f"(abs(double({name})) < double('inf')) IS NOT TRUE"
        for name in _NUMBER_INPUTS
    }
    validated = derive(
        requests, missing_fields=names_where(blank_checks | non_finite_checks)
    )
    return derive(validated, is_valid="size(missing_fields) = 0")


def build_request_features(requests: DataFrame) -> DataFrame:
    """Map request fields to the model's feature columns and fill in the rest with defaults."""
    normalized = derive(
        requests,
        dep_airport_id=as_code(trim_whitespace("airport_id")),
        airline_id=trim_whitespace("airline_id"),
        dep_time_label=trim_whitespace("dep_time_label"),
        slot_departures="num_departures",
    )
    return derive(normalized, **REQUEST_DEFAULTS)


def build_responses(requests: DataFrame, model: DelayModel) -> DataFrame:
    """Build one response per batch or streaming request; invalid ones get a null probability."""
    scored = model.score(build_request_features(validate_requests(requests)))
    responses = derive(
        scored, is_scored="is_valid", probability="if(is_valid, probability, NULL)"
    )
    return RESPONSES.conform(responses)


def predict_delay(
    spark: SparkSession,
    model: DelayModel,
    airport: str,
    airline: str,
    slot: str,
    tavg: float,
    prcp: float,
    wspd: float,
    departures: int = 1,
) -> float:
    """Return the delay probability for one request, or raise an error listing its missing inputs."""
    request = (0, None, airport, airline, slot, tavg, prcp, wspd, departures)
    response = build_responses(
        create_local_df(spark, [request], REQUESTS.schema), model
    ).first()
    if not response.is_scored:
        raise UnusableDataError(f"Missing inputs: {', '.join(response.missing_fields)}")
    return response.probability


def score_requests(
    requests: DataFrame, model_store: Store, output_store: Store
) -> None:
    """Score a batch of requests with the saved model and overwrite the responses table."""
    output_store.write(
        RESPONSES,
        build_responses(deduplicate_requests(requests), DelayModel.load(model_store)),
    )


def score_staged_flights(
    staging: Store, model_store: Store, output_store: Store
) -> None:
    """Score the staged flights with the saved model. Actual delays are used only as the label."""
    model = DelayModel.load(model_store)
    scored = model.score(
        staged_features(staging.read(STG_FLIGHTS), staging.read(STG_WEATHER))
    )
    output_store.write(
        FLIGHT_SCORES, scored.withColumnRenamed("dep_airport_id", "dep_airport")
    )


def weather_scenarios(
    flights: DataFrame, weather: DataFrame, model: DelayModel
) -> DataFrame:
    """Score every observed (airport, airline, slot) in average and worst-case weather.

    The ``usual`` scenario uses the mean weather over the airport's flights. The ``worst`` scenario
    combines their minimum temperature, maximum precipitation and maximum wind speed.
    """
    service_keys = ["dep_airport_id", "airline_id", "dep_time_label"]
    worst_case_aggs = {"tavg": "min", "prcp": "max", "wspd": "max"}
    service_stats = aggregate(
        get_complete_flights(flights, weather),
        service_keys,
        flights="count(*)",
        **{
            f"total_{m}": f"sum(bigint(rint({m} * 100))) * 0.01"
            for m in worst_case_aggs
        },
        **{f"worst_{m}": f"{agg_fn}({m})" for m, agg_fn in worst_case_aggs.items()},
    )
    airport_window = "OVER (PARTITION BY dep_airport_id)"
    airport_flights = f"sum(flights) {airport_window}"
    usual_exprs = {
        m: mean_of_total(f"sum(total_{m}) {airport_window}", airport_flights)
        for m in worst_case_aggs
    }
    worst_exprs = {
        m: f"{agg_fn}(worst_{m}) {airport_window}"
        for m, agg_fn in worst_case_aggs.items()
    }
    scenarios = records(
        [{"scenario": "'usual'", **usual_exprs}, {"scenario": "'worst'", **worst_exprs}]
    )
    scenarios_df = derive(service_stats, scenarios=scenarios).selectExpr(
        *service_keys, "inline(scenarios)"
    )
    scored = model.score(derive(scenarios_df, slot_departures="1", **REQUEST_DEFAULTS))
    return scored.select(*scenarios_df.columns, "probability")
