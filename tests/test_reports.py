"""Edge case tests for reports, with brute-force checks for those without a SQL equivalent."""

import math
import random
from datetime import date
from itertools import product

import numpy as np
import pandas as pd
import pytest

from offblock.reports import airlines, cancellations, delays, weather
from offblock.reports.adjusted import adjusted_airline_delay
from offblock.reports.filters import Period, filter_options
from offblock.staging.schema import STG_FLIGHTS
from offblock.warehouse.marts import FILTER_CUBE, build_filter_cube
from offblock.warehouse.schema import DIM_AIRLINE, DIM_AIRPORT, DIM_DATE
from tests.support import (
    data_dir,
    day_id,
    facts,
    make_table_df,
    values,
    make_weather_df,
)


def make_daily_facts(spark, means):
    rows = (
        {"flight_date_id": day_id(n), "dep_delay_min": mean}
        for n, mean in enumerate(means)
    )
    return facts(spark, rows)


def test_delay_overview_includes_period_bounds_and_sorts_by_date(spark):
    flights_df = make_daily_facts(spark, [1, 2, None, 4])
    report_df = delays.delay_overview(flights_df, Period.of("2023-01-02", "2023-01-03"))
    assert report_df.collect() == [
        (date(2023, 1, 2), 2, 1, 0, 0),
        (date(2023, 1, 3), None, 1, 0, 0),
    ]


def test_period_with_missing_bound_returns_empty_result_with_same_schema(spark):
    flights_df = facts(spark, [{"dep_delay_min": 1, "weather_id": 1}] * 200)
    weather_df = make_weather_df(spark, [{}])
    reports = [
        lambda period: delays.delay_overview(flights_df, period),
        lambda period: delays.delay_histogram(flights_df, period),
        lambda period: weather.weather_impact(flights_df, weather_df, period),
        lambda period: weather.weather_correlation(flights_df, weather_df, period),
        lambda period: cancellations.rate_charts(flights_df, period),
        lambda period: airlines.airline_performance(flights_df, period),
    ]
    for report in reports:
        full_df = report(None)
        empty_df = report(Period.of("2023-01-01", None))
        assert (
            full_df.collect()
            and not empty_df.collect()
            and full_df.dtypes == empty_df.dtypes
        )


def test_cube_matches_fact_table_for_all_filter_combinations(spark, store):
    rows = [
        {
            "dep_airport_id": "AB"[n % 2],
            "airline_id": "XYZ"[n % 3],
            "dep_delay_min": n or None,
        }
        | {"flight_date_id": day_id(n % 5)}
        for n in range(90)
    ]
    flights_df = facts(spark, rows)
    period = Period.of("2023-01-01", "2023-01-03")
    build_filter_cube(flights_df, store)
    for filters in product([period], ["A", None], ["X", None]):
        cube_rows = delays.overview_from_cube(
            store.read(FILTER_CUBE), *filters
        ).collect()
        assert cube_rows == delays.delay_overview(flights_df, *filters).collect() != []


def test_histogram_assigns_edge_values_to_upper_bin(spark):
    histogram_df = delays.delay_histogram(
        make_daily_facts(spark, [None, *(n * 7 / 100 for n in range(1, 42))])
    )
    assert values(histogram_df, "bin_no", "num_days") == [(n, 1) for n in range(39)] + [
        (39, 2)
    ]
    assert values(delays.delay_histogram(make_daily_facts(spark, [3, 3]))) == [
        (0, 3, 3, 2)
    ]


def test_weather_is_weighted_by_flights_and_constant_measures_have_null_correlation(
    spark,
):
    weather_df = make_weather_df(spark, [{"tavg": 0}, {"tavg": 9}, {"tavg": None}])
    first_day = [
        {"weather_id": n, "dep_delay_min": 20}
        for n in (1, 1, 2, 3, 3, 3, 3, 3, 3, None)
    ]
    second_day = [
        {"flight_date_id": 20230302, "weather_id": 2, "dep_delay_min": 40}
    ] * 10
    low_volume_day = [
        {"flight_date_id": 20230303, "weather_id": 2, "dep_delay_min": 0}
    ] * 9
    flights_df = facts(spark, first_day + second_day + low_volume_day)
    impact_df = weather.weather_impact(flights_df, weather_df, late_minutes=30)
    assert values(impact_df, "tavg", "num_flights", "delayed_thr") == [
        (3, 10, 0),
        (9, 10, 10),
    ]
    matrix = {
        (x, y): r
        for x, y, r in weather.weather_correlation(flights_df, weather_df).collect()
    }
    varying = ("avg_dep_delay", "tavg")
    assert len(matrix) == 25
    assert matrix == {
        (x, y): 1 if x in varying and y in varying else None for x, y in matrix
    }


def test_each_cancellation_chart_ignores_filter_on_its_own_dimension(spark):
    pairs = [("AAA", "One"), ("BBB", "One"), ("AAA", "Two"), ("CCC", "Two")] * 50 + [
        ("DDD", "One")
    ]
    flights_df = facts(
        spark,
        [
            {"dep_airport_id": airport, "airline_id": airline}
            for airport, airline in pairs
        ],
    )
    charts_df = cancellations.rate_charts(flights_df, airport="AAA", airline="One")
    expected = {
        ("airport", "AAA"),
        ("airport", "BBB"),
        ("airline", "One"),
        ("airline", "Two"),
    }
    assert set(values(charts_df, "chart", "category")) == expected


def test_airlines_are_sorted_with_nulls_last_and_ties_by_id(spark):
    eligible_rows = [
        {"airline_id": "b", "dep_delay_min": 5},
        {"airline_id": "C", "dep_delay_min": 5},
        {"airline_id": "A", "cancelled": True},
    ]
    flights_df = facts(
        spark,
        eligible_rows * 200 + [{"airline_id": "small", "dep_delay_min": 99}] * 199,
    )
    airlines_df = make_table_df(
        spark, DIM_AIRLINE, [{"airline_id": "b", "airline_name": "Bee"}]
    )

    def get_sorted_names(sort_by):
        ranked_df = airlines.airline_performance(
            flights_df, sort_by=sort_by, airlines=airlines_df
        )
        return [row.airline_name for row in ranked_df.collect()]

    assert (
        get_sorted_names("dep_delay")
        == get_sorted_names("unheard of")
        == ["C", "Bee", "A"]
    )
    assert get_sorted_names("cxl_rate") == ["A", "C", "Bee"]


def test_rank_change_spans_year_boundary_but_not_missing_month(spark):
    monthly_delays = [
        ("A", 20221201, 9),
        ("B", 20221201, 1),
        ("A", 20230101, 1),
        ("B", 20230101, 9),
    ]
    rows = [
        {"airline_id": airline, "flight_date_id": day, "dep_delay_min": delay}
        for airline, day, delay in [*monthly_delays, ("A", 20230301, 1)] * 100
    ]
    ranking_df = airlines.monthly_ranking(facts(spark, rows)).where("airline_id = 'A'")
    changes = values(ranking_df, "month_id", "rank_change")
    assert changes == [(202212, None), (202301, 1), (202303, None)]


def test_filter_options_list_only_airports_when_fact_table_is_empty(spark):
    airport_rows = [{"airport_id": "B"}, {"airport_id": "A", "name": "Aton"}]
    airports_df = make_table_df(spark, DIM_AIRPORT, airport_rows)
    options = values(
        filter_options(facts(spark, []), airports_df), "sort_no", "option_label"
    )
    assert options == [(1, "A \N{EN DASH} Aton"), (2, "B")]


def test_adjusted_delays_match_dense_ridge_solution(spark):
    rng = random.Random(3)
    rows = [
        {
            "airline_id": f"L{(airport + rng.randrange(3)) % 7}",
            "dep_airport_id": f"P{airport}",
            "flight_date_id": day_id(rng.randrange(5)),
            "dep_delay_min": 4 * airport + rng.randrange(30),
        }
        for airport in rng.choices(range(6), [5, 1, 1, 1, 1, 1], k=600)
    ]
    rows.append(
        {
            **rows[0],
            "airline_id": "Alone",
            "dep_airport_id": "Far",
            "dep_delay_min": 500,
        }
    )
    pdf = pd.DataFrame(rows)
    airline_dummies = pd.get_dummies(pdf.airline_id)
    airport_day_dummies = pd.get_dummies(
        pdf.dep_airport_id + pdf.flight_date_id.astype(str)
    )
    design = np.hstack([airline_dummies, airport_day_dummies]).astype(float)
    global_mean = pdf.dep_delay_min.mean()
    regularized_gram = design.T @ design + np.eye(design.shape[1])
    effects = np.linalg.solve(
        regularized_gram, design.T @ (pdf.dep_delay_min - global_mean)
    )[:8]
    expected = (
        global_mean + effects - np.average(effects, weights=airline_dummies.sum())
    )

    result_df = adjusted_airline_delay(
        facts(spark, [*rows, {"airline_id": "No delay known"}])
    )
    adjusted = dict(values(result_df, "airline_id", "adjusted_delay"))
    assert adjusted == pytest.approx(
        dict(zip(airline_dummies.columns, expected)), abs=1e-8
    )
    assert adjusted_airline_delay(facts(spark, [{}])).isEmpty()


@pytest.fixture
def many_flights(spark):
    """Generate enough flights and distinct aircraft to force sketches to approximate."""
    return spark.range(300_000, numPartitions=8).selectExpr(
        "if(id % 100 = 0, 'BBB', 'AAA') AS dep_airport_id",
        "if(id % 3 = 0, 20230105, 20230205) AS flight_date_id",
        "CAST(pow(pmod(hash(id), 10000) / 100, 2) AS DECIMAL(6, 2)) AS dep_delay_min",
        "if(id % 11 = 0, NULL, 'T' || pmod(hash(id, 1), 90000)) AS tail_number",
        "id % 100 > 80 AS is_delayed_15",
    )


def test_delay_causes_report_share_of_monthly_delay_minutes(spark):
    march_rows = [
        {"carrier_delay_min": 10, "nas_delay_min": 0},
        {"carrier_delay_min": 20},
    ]
    flights_df = facts(
        spark, [*march_rows, {"nas_delay_min": 10}, {"flight_date_id": 20230401}]
    )
    causes_df = delays.delay_causes(flights_df).drop("airline_id")
    assert values(causes_df.where("cause IN ('carrier', 'nas', 'weather')")) == [
        (202303, "carrier", 30, 2, 0.75),
        (202303, "nas", 10, 1, 0.25),
        (202303, "weather", 0, 0, 0),
        *((202304, cause, 0, 0, None) for cause in ("carrier", "nas", "weather")),
    ]
    assert causes_df.count() == 10


def test_route_performance_includes_airline_and_route_level_metrics(spark):
    test_air = [
        {"dep_delay_min": 30, "arr_delay_min": 8},
        {"dep_delay_min": 0, "diverted": True},
    ]
    other_air = [{"airline_id": "Other Air", "cancelled": True}] * 2
    other_routes = [
        {"dep_airport_id": "BBB", "arr_airport_id": "AAA"},
        {"arr_airport_id": None},
    ]
    assert values(
        delays.route_performance(facts(spark, test_air + other_air + other_routes))
    ) == [
        ("AAA", "BBB", "Other Air", 2, None, None, 0, 1, 0, 0.25),
        ("AAA", "BBB", "Test Air", 2, 15, 8, 0.5, 0, 0.5, 0.25),
        ("BBB", "AAA", "Test Air", 1, None, None, 0, 0, 0, 0),
    ]


def test_congestion_profile_groups_slots_by_departure_count(spark):
    two_flight_slots = [
        {"dep_delay_min": 30},
        {},
        *[{"dep_airport_id": "BBB", "dep_delay_min": 0}] * 2,
    ]
    other_rows = [
        {"flight_date_id": 20230302, "dep_delay_min": 5},
        {"dep_time_label": None},
    ]
    assert values(
        delays.congestion_profile(facts(spark, two_flight_slots + other_rows))
    ) == [
        ("Morning", 1, 1, 1, 5, 0),
        ("Morning", 2, 2, 4, 10, 0.25),
    ]


def test_state_punctuality_groups_by_wet_dry_and_unknown_weather(spark):
    wet_rows = [
        {"weather_id": 1, "dep_delay_min": 20},
        {"weather_id": 1, "cancelled": True},
    ]
    flights_df = facts(
        spark,
        [*wet_rows, {"weather_id": 2, "dep_delay_min": 4}, {"dep_airport_id": "BBB"}],
    )
    airport_rows = [
        {"airport_id": "AAA", "country": "X", "state": "S"},
        {"airport_id": "BBB"},
    ]
    report_df = weather.state_punctuality(
        flights_df,
        make_weather_df(spark, [{"prcp": 0.01}, {"prcp": None}]),
        make_table_df(spark, DIM_AIRPORT, airport_rows),
        make_table_df(spark, DIM_DATE, [{"date_id": 20230301, "day_name": "Wed"}]),
    )
    assert values(report_df) == [
        (None, None, "Wed", "unknown", 1, None, 0, 0),
        ("X", "S", "Wed", "dry", 1, 4, 0, 0),
        ("X", "S", "Wed", "wet", 2, 20, 0.5, 0.5),
    ]


def test_turnaround_requires_consecutive_legs_connecting_at_same_airport(spark):
    # (hour, route, dep_delay, arr_delay). The 14:00 leg's origin is not the previous destination.
    legs = [(10, "BC", 20, 5), (8, "AB", 0, 15), (12, "CD", 0, 40), (14, "XE", 50, 45)]
    legs += [(16, "EF", 10, 0), (None, "FG", 99, 0)]
    base_row = {
        "flight_date": date(2023, 3, 1),
        "airline": "Test Air",
        "tail_number": "T1",
    }
    columns = (
        "line_no",
        "dep_hour",
        "dep_airport",
        "arr_airport",
        "dep_delay",
        "arr_delay",
    )
    rows = (
        base_row | dict(zip(columns, (n, hour, *route, *delay_minutes)))
        for n, (hour, route, *delay_minutes) in enumerate(legs)
    )
    assert values(
        airlines.knock_on_delays(make_table_df(spark, STG_FLIGHTS, rows))
    ) == [
        ("Test Air", False, 1, 5, 0, 0),
        ("Test Air", True, 2, 30, 15, 0.5),
    ]


def test_weather_sensitivity_correlations_exclude_low_volume_days(spark):
    # The first three days have 0, 2 and 4 of 10 flights delayed. The fourth has too few flights.
    weather_df = make_weather_df(
        spark, [{"tavg": -n, "prcp": prcp} for n, prcp in enumerate([0, 2, 1, 0])]
    )
    flight_rows = (
        {
            "flight_date_id": day_id(day),
            "weather_id": day + 1,
            "dep_delay_min": 15 * (n < 2 * day),
        }
        for day, num_flights in enumerate([10, 10, 10, 9])
        for n in range(num_flights)
    )
    sensitivity = values(
        weather.weather_sensitivity(facts(spark, flight_rows), weather_df)
    )
    assert sensitivity == [("AAA", 3, 30, pytest.approx(-1), pytest.approx(0.5), None)]
