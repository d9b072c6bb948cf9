"""Expected final output of the streaming queries, as DuckDB SQL over the dataset's tables."""

from offblock.anomalies.expected_sql import ALL_ANOMALY_FLAGS
from offblock.functions.expected_sql import count_where, number
from offblock.partners import expected_sql as partners
from offblock.staging import expected_sql as staged
from offblock.warehouse import expected_sql as warehouse

STAGED_FLIGHTS = f"SELECT * EXCLUDE (line_no) FROM ({staged.STAGED_FLIGHTS})"
DAILY_DELAY_MART = f"SELECT * EXCLUDE (date_id) FROM ({warehouse.DAILY_DELAY_MART})"
DELAY_ANOMALIES = ALL_ANOMALY_FLAGS

DAILY_WEATHER = f"""
SELECT airport_id, weather_date, count(*) AS num_readings, {staged.DAILY_MEASURES}
FROM ({staged.READINGS}) GROUP BY ALL
"""

_FLAGS = ", ".join(
    f"{number(flag)} <> 0 OR lower({flag}) IN ('y', 'yes', 'true', 't') AS is_{flag}"
    for flag in ("cancelled", "diverted")
)
CANCELLATION_RATES = f"""
SELECT flight_date, airline, {warehouse.CANCELLATION_METRICS}
FROM ({staged.STAGED_FLIGHTS})
LEFT JOIN (SELECT *, {_FLAGS} FROM ({staged.FIRST_NOTICES})) USING ({staged.NOTICE_KEY})
GROUP BY ALL
"""

PARTNER_AIRPORT_DAYS = f"""
SELECT flight_date, dep_airport, name AS dep_airport_name,
    days.* EXCLUDE (flight_date, dep_airport), tavg, prcp, wspd
FROM (
    SELECT flight_date, dep_airport, count(*) AS total_flights,
        {count_where("is_delayed_15")} AS delayed_15_count, avg(dep_delay) AS avg_dep_delay,
        {count_where("cancelled")} AS cancelled_count, {count_where("diverted")} AS diverted_count
    FROM ({partners.FLAGGED_PARTNER_FLIGHTS}) GROUP BY ALL
) days
LEFT JOIN ({partners.PARTNER_AIRPORTS}) a ON a.airport_id = dep_airport
LEFT JOIN ({partners.PARTNER_WEATHER}) w
    ON w.airport_id = dep_airport AND weather_date = flight_date
"""
