"""DuckDB reference SQL that computes the anomaly queries' expected results from dataset tables."""

from offblock.functions.expected_sql import count_where, date_from_key, mean


def _rolling_baseline_sql(predicate: str) -> str:
    return f"""
    SELECT *, coalesce((avg_dep_delay - rolling_mean) / nullif(rolling_std, 0), 0) AS z_score
    FROM (
        SELECT *, if(count(*) OVER w >= 10, avg(avg_dep_delay) OVER w, NULL) AS rolling_mean,
            CASE WHEN count(*) OVER w < 10 THEN NULL
                WHEN min(avg_dep_delay) OVER w = max(avg_dep_delay) OVER w THEN 0
                ELSE stddev_pop(avg_dep_delay) OVER w END AS rolling_std
        FROM (
            SELECT dep_airport_id AS airport_id, {date_from_key("flight_date_id")} AS flight_date,
                {mean("dep_delay_min")} AS avg_dep_delay, count(*) AS num_flights
            FROM flight_history WHERE dep_delay_min IS NOT NULL AND {predicate} GROUP BY ALL
        ) WINDOW w AS (PARTITION BY airport_id ORDER BY flight_date ROWS 29 PRECEDING)
    )"""


def _anomaly_flags_sql(scores_sql: str) -> str:
    return f"""
    SELECT * EXCLUDE (rolling_mean, rolling_std), abs(z_score) > 3 + 1e-9 AS is_anomaly
    FROM ({scores_sql}) WHERE num_flights >= 20"""


ROLLING_BASELINE = _rolling_baseline_sql("true")
ALL_ANOMALY_FLAGS = _anomaly_flags_sql(ROLLING_BASELINE)
ANOMALY_DAYS = (
    f"SELECT * EXCLUDE (is_anomaly) FROM ({ALL_ANOMALY_FLAGS}) WHERE is_anomaly"
)

DELAY_ANOMALIES = f"""
SELECT * FROM ({_anomaly_flags_sql(_rolling_baseline_sql("flight_date_id BETWEEN 20221002 AND 20230131"))})
WHERE flight_date >= DATE '2022-11-01'
"""

_CAUSES = ["carrier", "weather", "nas", "security", "late_aircraft"]
_CAUSE_MINUTES = ", ".join(f"coalesce(sum({cause}_delay_min), 0)" for cause in _CAUSES)
ANOMALY_CONTEXT = f"""
WITH flights AS (
    SELECT *, dep_airport_id AS airport_id, {date_from_key("flight_date_id")} AS flight_date
    FROM flight_history
), days AS (
    SELECT airport_id, flight_date, {count_where("cancelled")} AS num_cancelled,
        [{_CAUSE_MINUTES}] AS by_cause
    FROM flights GROUP BY airport_id, flight_date
), airlines AS (
    SELECT airport_id, flight_date, airline_id AS top_airline_id
    FROM flights GROUP BY airport_id, flight_date, airline_id
    QUALIFY row_number() OVER (PARTITION BY airport_id, flight_date
        ORDER BY coalesce(sum(dep_delay_min), 0) DESC, airline_id) = 1
), weather AS (SELECT *, {date_from_key("date_id")} AS flight_date FROM weather_history)
SELECT airport_id, flight_date, z_score, prcp::DOUBLE AS prcp, wspd::DOUBLE AS wspd, num_cancelled,
    if(list_max(by_cause) > 0, ({_CAUSES})[list_position(by_cause, list_max(by_cause))], NULL)
        AS main_cause,
    top_airline_id
FROM ({ANOMALY_DAYS})
JOIN days USING (airport_id, flight_date)
JOIN airlines USING (airport_id, flight_date)
LEFT JOIN weather USING (airport_id, flight_date)
"""
