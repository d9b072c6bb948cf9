"""DuckDB SQL that computes the warehouse queries' expected results from the dataset's tables."""

from offblock.functions.expected_sql import (
    count_where,
    date_id,
    date_from_key,
    mean,
    round_to_decimal,
    share,
)
from offblock.staging.expected_sql import (
    CLEAN_NOTICES,
    DELAYS,
    ENRICHED_FLIGHTS,
    FLAGGED_FLIGHTS,
    READINGS,
    STAGED_AIRPORTS,
    STAGED_FLIGHTS,
)

CANCELLATION_METRICS = f"""count(*) AS total_flights,
    {count_where("is_cancelled")} AS cancelled_count,
    {count_where("is_diverted")} AS diverted_count,
    {share("is_cancelled")} AS cancelled_rate, {share("is_diverted")} AS diverted_rate"""
_MINUTES = "DECIMAL(6,2)"
_MERGE_KEY = "flight_date_id, airline_id, dep_airport_id, tail_number, dep_time_label"

DAILY_DELAY_MART = f"""
SELECT {date_id("flight_date")} AS date_id, flight_date, dep_airport, airline,
    count(*) AS total_flights, avg(dep_delay) AS avg_dep_delay_min,
    {count_where("dep_delay >= 15")} AS delayed_15_count,
    {share("dep_delay >= 15")} AS delayed_15_rate
FROM ({STAGED_FLIGHTS}) GROUP BY ALL
"""

DAILY_CANCELLATION_MART = f"""
SELECT {date_id("flight_date")} AS date_id, flight_date, dep_airport, {CANCELLATION_METRICS}
FROM ({FLAGGED_FLIGHTS}) GROUP BY ALL
"""

DELAY_FILTER_CUBE = f"""
SELECT {date_from_key("flight_date_id")} AS flight_date, dep_airport_id, airline_id,
    count(*) AS num_flights, {mean("dep_delay_min")} AS avg_dep_delay,
    {count_where("is_delayed_15")} AS delayed_15, {count_where("cancelled")} AS num_cancelled,
    {count_where("diverted")} AS num_diverted, {share("is_delayed_15")} AS delay_rate
FROM flight_history GROUP BY flight_date_id, CUBE (dep_airport_id, airline_id)
"""

DATE_DIMENSION = f"""
SELECT {date_id("d")} AS date_id, d AS full_date, year(d)::INT AS year, month(d)::INT AS month,
    day(d)::INT AS day, isodow(d)::INT AS day_of_week, strftime(d, '%a') AS day_name,
    week(d)::INT AS week_of_year, isodow(d) > 5 AS is_weekend
FROM (
    SELECT unnest(generate_series(min(flight_date), max(flight_date), INTERVAL 1 DAY))::DATE AS d
    FROM ({STAGED_FLIGHTS})
)
"""

AIRLINE_DIMENSION = f"""
SELECT DISTINCT airline AS airline_id, airline AS airline_name FROM ({STAGED_FLIGHTS})
WHERE length(airline) <= 50
"""


def build_airport_dimension_sql(staged_sql: str) -> str:
    """Return SQL selecting the staged airports that satisfy the dimension's constraints."""
    return f"""
    SELECT * REPLACE ({round_to_decimal("latitude", "DECIMAL(9,6)")} AS latitude,
        {round_to_decimal("longitude", "DECIMAL(9,6)")} AS longitude)
    FROM ({staged_sql}) a
    WHERE length(airport_id) <= 50
        AND (a.latitude IS NULL OR {round_to_decimal("a.latitude", "DECIMAL(9,6)")} IS NOT NULL)
        AND (a.longitude IS NULL OR {round_to_decimal("a.longitude", "DECIMAL(9,6)")} IS NOT NULL)
    """


def _mean_in_hundredths(measure: str, count_expr: str) -> str:
    """Return integer SQL for ``sum / count_expr`` in hundredths, rounding half away from zero."""
    total = f"sum(({round_to_decimal(measure, 'DECIMAL(28,9)')} * 1000000000)::HUGEINT)"
    divisor = f"({count_expr} * 10000000)"
    return f"sign({total}) * ((2 * abs({total}) + {divisor}) // (2 * {divisor}))"


def weather_members(readings_sql: str, airports_sql: str) -> str:
    """Return SQL for daily weather at known airports that satisfies the dimension's constraints."""
    return f"""
    SELECT airport_id, {date_id("weather_date")} AS date_id,
        (t::INT * 0.01)::DECIMAL(5,2) AS tavg, (p::INT * 0.01)::DECIMAL(6,2) AS prcp,
        (w::INT * 0.01)::DECIMAL(5,2) AS wspd
    FROM (
        SELECT airport_id, weather_date, {_mean_in_hundredths("tavg", "count(tavg)")} AS t,
            coalesce({_mean_in_hundredths("prcp", "1")}, 0) AS p, {_mean_in_hundredths("wspd", "count(wspd)")} AS w
        FROM ({readings_sql}) GROUP BY ALL
        HAVING coalesce(max(greatest(abs(tavg), abs(prcp), abs(wspd))), 0) < 1e18
    )
    WHERE airport_id IN (SELECT airport_id FROM ({airports_sql}))
        AND coalesce(abs(t), 0) < 100000 AND abs(p) < 1000000 AND coalesce(abs(w), 0) < 100000
    """


AIRPORT_DIMENSION = build_airport_dimension_sql(STAGED_AIRPORTS)
_WEATHER_MEMBERS = weather_members(READINGS, AIRPORT_DIMENSION)

WEATHER_DIMENSION = f"""
SELECT row_number() OVER (ORDER BY airport_id, date_id) AS weather_id, * FROM ({_WEATHER_MEMBERS})
WHERE date_id IN (SELECT date_id FROM ({DATE_DIMENSION}))
"""

_CONSTRAINTS = [
    ("dep_airport", "unknown_airport", "dep_airport NOT IN (FROM known)"),
    ("arr_airport", "unknown_airport", "arr_airport NOT IN (FROM known)"),
    ("airline", "too_long", "length(airline) > 50"),
    ("tail_number", "too_long", "length(tail_number) > 20"),
    ("deptime_label", "too_long", "length(deptime_label) > 10"),
    *((name, "out_of_range", f"{name} >= 9999.995") for name in DELAYS.split()),
]
_VIOLATIONS = " UNION ALL ".join(
    f"SELECT line_no, '{column}' AS column_name, '{reason}' AS reason FROM flights "
    f"WHERE {column} IS NOT NULL AND {violation_expr}"
    for column, reason, violation_expr in _CONSTRAINTS
)
REJECTED_FLIGHTS = f"""
WITH flights AS MATERIALIZED ({STAGED_FLIGHTS}),
    known AS (SELECT airport_id FROM ({AIRPORT_DIMENSION}))
{_VIOLATIONS}
"""

FLIGHT_FACTS = f"""
SELECT row_number() OVER (ORDER BY line_no) AS flight_id, f.date_id AS flight_date_id,
    dep_airport AS dep_airport_id, arr_airport AS arr_airport_id, airline AS airline_id,
    weather_id, tail_number, deptime_label AS dep_time_label,
    {round_to_decimal("dep_delay", _MINUTES)} AS dep_delay_min,
    {round_to_decimal("arr_delay", _MINUTES)} AS arr_delay_min,
    is_cancelled AS cancelled, is_diverted AS diverted, is_delayed_15,
    {round_to_decimal("delay_carrier", _MINUTES)} AS carrier_delay_min,
    {round_to_decimal("delay_weather", _MINUTES)} AS weather_delay_min,
    {round_to_decimal("delay_nas", _MINUTES)} AS nas_delay_min,
    {round_to_decimal("delay_security", _MINUTES)} AS security_delay_min,
    {round_to_decimal("delay_lastaircraft", _MINUTES)} AS late_aircraft_delay_min
FROM ({ENRICHED_FLIGHTS}) f
LEFT JOIN ({WEATHER_DIMENSION}) w ON w.airport_id = dep_airport AND w.date_id = f.date_id
WHERE line_no NOT IN (SELECT line_no FROM ({REJECTED_FLIGHTS}))
"""

MERGED_FLIGHTS = f"""
WITH winners AS MATERIALIZED (
    SELECT * FROM ({FLIGHT_FACTS}) WHERE tail_number IS NOT NULL AND dep_time_label IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {_MERGE_KEY} ORDER BY flight_id DESC) = 1
)
SELECT flight_id, {_MERGE_KEY}, arr_airport_id, dep_delay_min, arr_delay_min, cancelled, diverted,
    is_delayed_15, 'kept' AS merge_action
FROM flight_history ANTI JOIN winners USING ({_MERGE_KEY})
UNION ALL
SELECT h.flight_id, {_MERGE_KEY}, h.arr_airport_id, w.dep_delay_min, w.arr_delay_min, h.cancelled,
    h.diverted, w.is_delayed_15, 'updated'
FROM flight_history h JOIN winners w USING ({_MERGE_KEY})
UNION ALL
SELECT (SELECT coalesce(max(flight_id), 0) FROM flight_history)
        + row_number() OVER (ORDER BY flight_id),
    {_MERGE_KEY}, arr_airport_id, dep_delay_min, arr_delay_min, cancelled, diverted,
    is_delayed_15, 'inserted'
FROM winners ANTI JOIN flight_history USING ({_MERGE_KEY})
"""

UPSERTED_WEATHER = f"""
WITH incoming AS MATERIALIZED ({_WEATHER_MEMBERS})
SELECT *, 'kept' AS merge_action FROM weather_history ANTI JOIN incoming USING (airport_id, date_id)
UNION ALL
SELECT weather_id, i.*, 'updated' FROM weather_history JOIN incoming i USING (airport_id, date_id)
UNION ALL
SELECT (SELECT coalesce(max(weather_id), 0) FROM weather_history)
    + row_number() OVER (ORDER BY airport_id, date_id), *, 'inserted'
FROM incoming ANTI JOIN weather_history USING (airport_id, date_id)
"""

RELINKED_FLIGHTS = """
SELECT flight_id, f.weather_id AS old_weather_id, w.weather_id
FROM flight_history f
JOIN weather_history w ON airport_id = dep_airport_id AND date_id = flight_date_id
WHERE f.weather_id IS DISTINCT FROM w.weather_id
"""

LATE_CANCELLATIONS = f"""
SELECT flight_id, f.cancelled AS was_cancelled, f.diverted AS was_diverted,
    is_cancelled AS cancelled, is_diverted AS diverted
FROM flight_history f JOIN ({CLEAN_NOTICES}) n
    ON {date_id("flight_date")} = flight_date_id AND airline = airline_id
    AND dep_airport = dep_airport_id AND n.tail_number = f.tail_number
WHERE f.cancelled <> is_cancelled OR f.diverted <> is_diverted
"""

REFRESHED_DELAY_MART = f"""
SELECT flight_date_id AS date_id, dep_airport_id, airline_id, count(*) AS total_flights,
    {mean("dep_delay_min")} AS avg_dep_delay_min,
    {count_where("is_delayed_15")} AS delayed_15_count, {share("is_delayed_15")} AS delayed_15_rate,
    bool_or(bool_or(merge_action <> 'kept')) OVER (PARTITION BY flight_date_id) AS is_restated
FROM ({MERGED_FLIGHTS}) GROUP BY flight_date_id, dep_airport_id, airline_id
"""
