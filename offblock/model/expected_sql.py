"""DuckDB SQL for the expected results of the model queries that do not require training."""

from offblock.functions.expected_sql import (
    count_where,
    date_from_key,
    build_select_list,
    share,
    trim,
)
from offblock.staging.expected_sql import STAGED_FLIGHTS, STAGED_WEATHER

TRAINING_FEATURES = f"""
SELECT flight_id, flight_date_id, dep_airport_id, arr_airport_id, airline_id, dep_time_label,
    flight_date_id // 100 % 100 AS month, isodow({date_from_key("flight_date_id")})::INT AS day_of_week,
    day_of_week > 5 AS is_weekend, tavg::DOUBLE AS tavg, prcp::DOUBLE AS prcp, wspd::DOUBLE AS wspd,
    count(*) OVER (PARTITION BY flight_date_id, dep_airport_id, dep_time_label) AS slot_departures,
    is_delayed_15::INT AS label
FROM flight_history JOIN weather_history w USING (weather_id)
WHERE arr_airport_id IS NOT NULL AND dep_time_label IS NOT NULL
    AND w.tavg IS NOT NULL AND w.prcp IS NOT NULL AND w.wspd IS NOT NULL
"""

STAGED_FEATURES = f"""
SELECT line_no, flight_date, dep_airport AS dep_airport_id, arr_airport AS arr_airport_id,
    airline AS airline_id, deptime_label AS dep_time_label, month(flight_date) AS month,
    isodow(flight_date) AS day_of_week, day_of_week > 5 AS is_weekend, tavg, prcp, wspd,
    count(*) OVER (PARTITION BY flight_date, dep_airport, deptime_label) AS slot_departures,
    coalesce(dep_delay >= 15, false)::INT AS label
FROM ({STAGED_FLIGHTS}) JOIN ({STAGED_WEATHER})
    ON airport_id = dep_airport AND weather_date = flight_date
WHERE arr_airport IS NOT NULL AND deptime_label IS NOT NULL AND tavg IS NOT NULL
    AND wspd IS NOT NULL
"""

_WEATHER_BINS = build_select_list(
    "tavg prcp wspd", lambda measure: f"floor(round({measure} / 5, 9)) + 0"
)
_BINS = f"""dep_airport_id, arr_airport_id, airline_id, dep_time_label, month, day_of_week,
    is_weekend, {_WEATHER_BINS}, length(bin(slot_departures)) AS slot_departures"""
FEATURE_DRIFT = f"""
WITH binned AS (
    SELECT is_new, COLUMNS(* EXCLUDE (is_new))::VARCHAR FROM (
        SELECT false AS is_new, {_BINS} FROM ({TRAINING_FEATURES})
        UNION ALL SELECT true, {_BINS} FROM ({STAGED_FEATURES})
    )
), shares AS (
    SELECT feature, {count_where("NOT is_new")} AS n, {count_where("is_new")} AS m,
        greatest(n / sum(n) OVER (PARTITION BY feature), 1e-6) AS p,
        greatest(m / sum(m) OVER (PARTITION BY feature), 1e-6) AS q
    FROM (UNPIVOT binned ON COLUMNS(* EXCLUDE (is_new)) INTO NAME feature VALUE bin)
    GROUP BY feature, bin
)
SELECT feature, sum(n)::BIGINT AS known_flights, sum(m)::BIGINT AS new_flights,
    sum(if(n = 0, m, 0)) / sum(m) AS unseen_share, sum((q - p) * ln(q / p)) AS stability_index,
    stability_index > 0.25 AS has_drifted
FROM shares GROUP BY feature HAVING sum(n) > 0 AND sum(m) > 0
"""

_PRESENCE_CHECKS = {
    **{
        name: f"{trim(name)} <> ''"
        for name in ("airport_id", "airline_id", "dep_time_label")
    },
    **{
        name: f"isfinite({name})" for name in ("tavg", "prcp", "wspd", "num_departures")
    },
}
_MISSING_FIELD_EXPRS = ", ".join(
    f"if({is_present}, NULL, '{name}')" for name, is_present in _PRESENCE_CHECKS.items()
)
_CHECKED_REQUESTS = f"""
SELECT *, [name FOR name IN [{_MISSING_FIELD_EXPRS}] IF name IS NOT NULL] AS missing_fields
FROM (SELECT DISTINCT ON (request_id) * FROM delay_requests)
"""

VALIDATED_REQUESTS = f"""
SELECT request_id, missing_fields, len(missing_fields) = 0 AS is_valid FROM ({_CHECKED_REQUESTS})
"""

_CATEGORICAL_FEATURES = {
    "dep_airport_id": f"upper({trim('airport_id')})",
    "arr_airport_id": f"upper({trim('airport_id')})",
    "airline_id": trim("airline_id"),
    "dep_time_label": trim("dep_time_label"),
    "month": "'1'",
    "day_of_week": "'1'",
    "is_weekend": "'false'",
}
_NUMERIC_FEATURES = {
    "tavg": "tavg",
    "prcp": "prcp",
    "wspd": "wspd",
    "slot_departures": "num_departures",
}
_ONE_HOT_FEATURES = " UNION ALL ".join(
    f"""SELECT request_id, '{feature}' AS feature, {value} AS category, 1::DOUBLE AS encoded
    FROM requests WHERE {value} IN (SELECT f.{feature}::VARCHAR FROM features f)"""
    for feature, value in _CATEGORICAL_FEATURES.items()
)
_SCALED_FEATURES = " UNION ALL ".join(
    f"""SELECT request_id, '{feature}', NULL, ({value} - (SELECT avg({feature}) FROM features))
        / (SELECT if(min({feature}) = max({feature}), 1, stddev_pop({feature})) FROM features)
    FROM requests WHERE EXISTS (FROM features)"""
    for feature, value in _NUMERIC_FEATURES.items()
)
ENCODED_REQUESTS = f"""
WITH features AS MATERIALIZED ({TRAINING_FEATURES}),
    requests AS MATERIALIZED (SELECT * FROM ({_CHECKED_REQUESTS}) WHERE len(missing_fields) = 0)
{_ONE_HOT_FEATURES} UNION ALL {_SCALED_FEATURES}
"""

BASELINE_METRICS = f"""
WITH flights AS (
    SELECT *, is_delayed_15 AS late,
        flight_date_id // 100 = max(flight_date_id // 100) OVER () AS is_test
    FROM flight_history
), slots AS (
    SELECT dep_airport_id, dep_time_label, {share("late")} AS rate
    FROM flights WHERE NOT is_test GROUP BY ALL
), scored AS (
    SELECT airline_id, late,
        coalesce(rate, (SELECT {share("late")} FROM flights WHERE NOT is_test)) AS score
    FROM flights LEFT JOIN slots USING (dep_airport_id, dep_time_label) WHERE is_test
), ranked AS (
    SELECT *, score >= 0.3 AS predicted, rank() OVER (PARTITION BY airline_id ORDER BY score)
        + (count(*) OVER (PARTITION BY airline_id, score) - 1) / 2 AS mid_rank
    FROM scored WHERE score IS NOT NULL
)
SELECT airline_id, count(*) AS num_flights, {count_where("late")} AS delayed_flights,
    (sum(mid_rank) FILTER (WHERE late) - delayed_flights * (delayed_flights + 1) / 2)
        / nullif(delayed_flights * (num_flights - delayed_flights), 0) AS roc_auc,
    {share("late = predicted")} AS accuracy,
    coalesce(avg(late::INT) FILTER (WHERE predicted), 0) AS precision_delayed,
    coalesce(avg(predicted::INT) FILTER (WHERE late), 0) AS recall_delayed
FROM ranked GROUP BY airline_id
"""
