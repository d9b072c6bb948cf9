"""DuckDB reference queries that compute the expected report results from the dataset's tables."""

from itertools import product

from offblock.functions.expected_sql import count_where, date_from_key, mean, share
from offblock.staging.expected_sql import STAGED_AIRPORTS, STAGED_FLIGHTS
from offblock.warehouse.expected_sql import (
    AIRPORT_DIMENSION,
    FLIGHT_FACTS,
    WEATHER_DIMENSION,
)

_DAY = date_from_key("flight_date_id")
_DELAY = mean("dep_delay_min")
_RATES = f"{share('is_delayed_15')} AS delay_rate, {share('cancelled')} AS cxl_rate"


def _overview_sql(condition: str) -> str:
    return f"""
    SELECT {_DAY} AS flight_date, {_DELAY} AS avg_dep_delay, count(*) AS num_flights,
        {count_where("is_delayed_15")} AS delayed_15, {share("is_delayed_15")} AS delay_rate
    FROM flight_history WHERE {condition} GROUP BY flight_date_id"""


DELAY_OVERVIEW = _overview_sql("true")
FILTERED_DELAY_OVERVIEW = _overview_sql(
    "flight_date_id BETWEEN 20221101 AND 20221231 "
    "AND dep_airport_id = 'QXH' AND airline_id = 'Velmora Air'"
)

DELAY_HISTOGRAM = f"""
WITH days AS (
    SELECT avg_dep_delay AS v, min(avg_dep_delay) OVER () AS low,
        (max(avg_dep_delay) OVER () - low) / 40 AS width
    FROM ({DELAY_OVERVIEW}) WHERE avg_dep_delay IS NOT NULL
)
SELECT bin_no, low + bin_no * width AS bin_start, low + (bin_no + 1) * width AS bin_end,
    count(*) AS num_days
FROM (
    SELECT *, if(width = 0, 0, least(floor(round((v - low) / width, 9)), 39))::INT AS bin_no
    FROM days
) GROUP BY ALL
"""

_CAUSE_ROWS = " UNION ALL ".join(
    f"""SELECT flight_date_id // 100 AS month_id, airline_id, '{cause}' AS cause,
        coalesce(sum({cause}_delay_min), 0)::DOUBLE AS delay_minutes,
        {count_where(f"{cause}_delay_min > 0")} AS affected_flights
    FROM flight_history GROUP BY ALL"""
    for cause in ("carrier", "weather", "nas", "security", "late_aircraft")
)
DELAY_CAUSES = f"""
SELECT *, delay_minutes / nullif(sum(delay_minutes) OVER (PARTITION BY month_id, airline_id), 0)
    AS minutes_share
FROM ({_CAUSE_ROWS})
"""

ROUTE_PERFORMANCE = f"""
SELECT dep_airport_id, arr_airport_id, airline_id, count(*) AS num_flights,
    {_DELAY} AS avg_dep_delay, {mean("arr_delay_min")} AS avg_arr_delay, {_RATES},
    {share("diverted")} AS div_rate, route_delay_rate
FROM flight_history JOIN (
    SELECT dep_airport_id, arr_airport_id, {share("is_delayed_15")} AS route_delay_rate
    FROM flight_history GROUP BY ALL
) USING (dep_airport_id, arr_airport_id)
GROUP BY ALL
"""

CONGESTION_PROFILE = f"""
SELECT dep_time_label, slot_departures, count(*) // slot_departures AS num_slots,
    count(*) AS num_flights, {_DELAY} AS avg_dep_delay, {share("is_delayed_15")} AS delay_rate
FROM (
    SELECT *, count(*) OVER (PARTITION BY flight_date_id, dep_airport_id, dep_time_label)
        AS slot_departures
    FROM flight_history WHERE dep_time_label IS NOT NULL
) GROUP BY dep_time_label, slot_departures
"""


def _daily_weather_sql(
    leading_columns: str, condition: str = "true", threshold_minutes: int = 15
) -> str:
    is_late = f"dep_delay_min >= {threshold_minutes}"
    return f"""
    SELECT {leading_columns} {_DAY} AS flight_date, {_DELAY} AS avg_dep_delay,
        count(*) AS num_flights, {count_where(is_late)} AS delayed_thr,
        {share(is_late)} AS delay_rate,
        {mean("w.tavg")} AS tavg, {mean("w.prcp")} AS prcp, {mean("w.wspd")} AS wspd
    FROM flight_history LEFT JOIN weather_history w USING (weather_id)
    WHERE dep_delay_min IS NOT NULL AND {condition} GROUP BY ALL
    HAVING count(*) >= 10 AND least(count(w.tavg), count(w.prcp), count(w.wspd)) > 0"""


def _pearson(x: str, y: str) -> str:
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


WEATHER_IMPACT = _daily_weather_sql("")
FILTERED_WEATHER_IMPACT = _daily_weather_sql(
    "", "flight_date_id BETWEEN 20221101 AND 20221231 AND dep_airport_id = 'QXH'", 30
)

WEATHER_CORRELATION = f"WITH days AS MATERIALIZED ({WEATHER_IMPACT}) " + " UNION ALL ".join(
    f"""SELECT '{x}' AS measure_x, '{y}' AS measure_y, {_pearson(x, y)} AS correlation
    FROM days HAVING count(*) > 0"""
    for x, y in product(
        ("avg_dep_delay", "delay_rate", "tavg", "prcp", "wspd"), repeat=2
    )
)

WEATHER_SENSITIVITY = f"""
SELECT dep_airport_id, count(*) AS num_days, sum(num_flights)::BIGINT AS num_flights,
    {_pearson("delay_rate", "tavg")} AS corr_tavg, {_pearson("delay_rate", "prcp")} AS corr_prcp,
    {_pearson("delay_rate", "wspd")} AS corr_wspd
FROM ({_daily_weather_sql("dep_airport_id,")}) GROUP BY dep_airport_id
"""

STATE_PUNCTUALITY = f"""
SELECT country, state, strftime({_DAY}, '%a') AS day_name,
    CASE WHEN f.weather_id IS NULL THEN 'unknown' WHEN prcp > 0 THEN 'wet' ELSE 'dry' END
        AS weather_kind,
    count(*) AS num_flights, {_DELAY} AS avg_dep_delay, {_RATES}
FROM ({FLIGHT_FACTS}) f
JOIN ({AIRPORT_DIMENSION}) a ON a.airport_id = dep_airport_id
LEFT JOIN ({WEATHER_DIMENSION}) w ON w.weather_id = f.weather_id
GROUP BY ALL
"""


def _cancellation_rates_sql(group_key: str, condition: str = "true") -> str:
    return " UNION ALL ".join(
        f"""SELECT {group_key} AS category, '{metric}' AS metric, count(*) AS num_flights,
            {count_where(flag)} AS num_affected, {share(flag)} AS rate
        FROM flight_history WHERE {condition} GROUP BY {group_key} HAVING count(*) >= 50"""
        for metric, flag in (
            ("Cancellation Rate", "cancelled"),
            ("Diversion Rate", "diverted"),
        )
    )


CANCELLATION_RATES_BY_AIRPORT = _cancellation_rates_sql("dep_airport_id")
CANCELLATION_RATES_BY_AIRLINE = _cancellation_rates_sql("airline_id")

_QUARTER = "flight_date_id BETWEEN 20221015 AND 20230115"
_CARRIER_RATES = _cancellation_rates_sql(
    "dep_airport_id", f"{_QUARTER} AND airline_id = 'Velmora Air'"
)
_HUB_RATES = _cancellation_rates_sql(
    "airline_id", f"{_QUARTER} AND dep_airport_id = 'QXH'"
)
FILTERED_CANCELLATION_RATES = f"""
SELECT 'airport' AS chart, * FROM ({_CARRIER_RATES})
UNION ALL SELECT 'airline', * FROM ({_HUB_RATES})
"""

AIRLINE_PERFORMANCE = f"""
SELECT *,
    row_number() OVER (ORDER BY avg_dep_delay DESC NULLS LAST, airline_id)::INT AS rank_dep_delay,
    row_number() OVER (ORDER BY delay_rate DESC, airline_id)::INT AS rank_delay_rate,
    row_number() OVER (ORDER BY cxl_rate DESC, airline_id)::INT AS rank_cxl_rate
FROM (
    SELECT airline_id, count(*) AS num_flights, {_DELAY} AS avg_dep_delay,
        {count_where("is_delayed_15")} AS delayed_15, {count_where("cancelled")} AS num_cancelled,
        {_RATES}
    FROM flight_history GROUP BY airline_id HAVING count(*) >= 200
)
"""

AIRLINE_MONTHLY_RANKING = f"""
WITH months AS (
    SELECT flight_date_id // 100 AS month_id, airline_id, count(*) AS num_flights,
        {_DELAY} AS avg_dep_delay, {_RATES}
    FROM flight_history SEMI JOIN ({AIRLINE_PERFORMANCE}) USING (airline_id) GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY month_id ORDER BY avg_dep_delay DESC NULLS LAST, airline_id
    )::INT AS delay_rank
    FROM months
)
SELECT r.*, r.delay_rank - p.delay_rank AS rank_change
FROM ranked r LEFT JOIN ranked p ON p.airline_id = r.airline_id
    AND p.month_id = r.month_id - if(r.month_id % 100 = 1, 89, 1)
"""

KNOCK_ON_DELAYS = f"""
SELECT airline, inbound_delay >= 15 AS inbound_late, count(*) AS num_turns,
    avg(inbound_delay) AS avg_inbound_delay, avg(dep_delay) AS avg_next_dep_delay,
    {share("dep_delay >= 15")} AS next_delay_rate
FROM (
    SELECT *, lag(arr_airport) OVER legs AS inbound_airport,
        lag(arr_delay) OVER legs AS inbound_delay
    FROM ({STAGED_FLIGHTS}) WHERE tail_number IS NOT NULL AND dep_hour IS NOT NULL
    WINDOW legs AS (PARTITION BY airline, tail_number, flight_date ORDER BY dep_hour, line_no)
)
WHERE inbound_airport = dep_airport AND inbound_delay IS NOT NULL AND dep_delay IS NOT NULL
GROUP BY ALL
"""

FILTER_OPTIONS = f"""
SELECT kind, option_value, option_value || coalesce(' ' || chr(8211) || ' ' || name, '')
        AS option_label,
    row_number() OVER (PARTITION BY kind ORDER BY option_value)::INT AS sort_no
FROM (
    SELECT 'airport' AS kind, airport_id AS option_value, name FROM ({STAGED_AIRPORTS})
    UNION SELECT 'airline', airline_id, NULL FROM flight_history
    UNION SELECT 'dep_time_label', dep_time_label, NULL FROM flight_history
    UNION SELECT 'start_date', min({_DAY})::VARCHAR, NULL FROM flight_history
    UNION SELECT 'end_date', max({_DAY})::VARCHAR, NULL FROM flight_history
) WHERE option_value IS NOT NULL
"""
