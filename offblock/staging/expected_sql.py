"""Expected results of the staging queries, as DuckDB SQL over the dataset's tables."""

from offblock.functions.expected_sql import (
    date_id,
    day,
    delay,
    build_select_list,
    parse_flag,
    hour,
    number,
    text,
)

DELAYS = "dep_delay arr_delay delay_carrier delay_weather delay_nas delay_security delay_lastaircraft"
MEASURES = "tavg tmin tmax prcp snow wspd"
NOTICE_KEY = "flight_date, airline, dep_airport, tail_number"
DAILY_MEASURES = """avg(tavg) AS tavg, avg(tmin) AS tmin, avg(tmax) AS tmax,
    coalesce(sum(prcp), 0) AS prcp, coalesce(sum(snow), 0) AS snow, avg(wspd) AS wspd"""

FLIGHT_TEXTS = f"""
SELECT line_no, {day(text("flightdate"))} AS flight_date, {build_select_list("airline tail_number", text)},
    upper({text("dep_airport")}) AS dep_airport, upper({text("arr_airport")}) AS arr_airport,
    {build_select_list(f"deptime_label deptime {DELAYS}", text)}
FROM flights_feed
"""

STAGED_FLIGHTS = f"""
WITH distinct_rows AS (
    SELECT min(line_no) AS line_no, * EXCLUDE (line_no) FROM ({FLIGHT_TEXTS})
    WHERE flight_date IS NOT NULL AND airline IS NOT NULL AND dep_airport IS NOT NULL
    GROUP BY ALL
), typed AS (SELECT * REPLACE ({build_select_list(f"deptime {DELAYS}", number)}) FROM distinct_rows)
SELECT line_no, flight_date, airline, tail_number, dep_airport, arr_airport, deptime_label,
    {hour("deptime")} AS dep_hour, {build_select_list(DELAYS, delay)}
FROM typed
"""

KEYED_NOTICES = f"""
SELECT * FROM (
    SELECT line_no, {day(text("flightdate"))} AS flight_date,
        upper({text("dep_airport")}) AS dep_airport,
        {build_select_list("airline tail_number cancelled diverted", text)}
    FROM cancellations_feed
)
WHERE flight_date IS NOT NULL AND airline IS NOT NULL AND dep_airport IS NOT NULL
    AND tail_number IS NOT NULL
"""

FIRST_NOTICES = f"""
SELECT * FROM ({KEYED_NOTICES})
QUALIFY row_number() OVER (PARTITION BY {NOTICE_KEY} ORDER BY line_no) = 1
"""

CLEAN_NOTICES = f"""
SELECT line_no, {NOTICE_KEY}, {parse_flag("cancelled")} AS is_cancelled, {parse_flag("diverted")} AS is_diverted
FROM ({FIRST_NOTICES})
"""

_FLIGHTS_WITH_FLAGS = f"""
SELECT f.*, coalesce(is_cancelled, false) AS is_cancelled,
    coalesce(is_diverted, false) AS is_diverted
FROM ({STAGED_FLIGHTS}) f LEFT JOIN ({CLEAN_NOTICES}) n USING ({NOTICE_KEY})
"""

FLAGGED_FLIGHTS = f"""
SELECT line_no, {NOTICE_KEY}, is_cancelled, is_diverted FROM ({_FLIGHTS_WITH_FLAGS})
"""

AIRPORT_RECORDS = f"""
SELECT line_no, upper({text("iata_code")}) AS airport_id, {text("airport_name")} AS name,
    {build_select_list("city state country", text)},
    {number(text("latitude"))} AS latitude, {number(text("longitude"))} AS longitude
FROM airports_feed WHERE airport_id IS NOT NULL
"""

STAGED_AIRPORTS = f"""
SELECT * EXCLUDE (line_no) FROM ({AIRPORT_RECORDS})
QUALIFY row_number() OVER (PARTITION BY airport_id ORDER BY line_no) = 1
"""

READINGS = f"""
SELECT upper(station) AS airport_id, {day("dt")} AS weather_date, {build_select_list(MEASURES, number)}
FROM (SELECT {build_select_list(f"station dt {MEASURES}", text)} FROM weather_feed)
WHERE airport_id IS NOT NULL AND weather_date IS NOT NULL
"""

STAGED_WEATHER = f"""
SELECT airport_id, weather_date, {DAILY_MEASURES} FROM ({READINGS}) GROUP BY ALL
"""

ENRICHED_FLIGHTS = f"""
SELECT f.*, {date_id("flight_date")} AS date_id, w.airport_id AS weather_airport_id,
    tavg, tmin, tmax, prcp, snow, wspd, a.name AS dep_airport_name, city AS dep_city,
    state AS dep_state, country AS dep_country, latitude AS dep_latitude,
    longitude AS dep_longitude, coalesce(dep_delay >= 15, false) AS is_delayed_15
FROM ({_FLIGHTS_WITH_FLAGS}) f
LEFT JOIN ({STAGED_WEATHER}) w ON w.airport_id = dep_airport AND weather_date = flight_date
LEFT JOIN ({STAGED_AIRPORTS}) a ON a.airport_id = dep_airport
"""
