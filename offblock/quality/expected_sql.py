"""Expected results of the data quality queries, as DuckDB SQL over the dataset's tables."""

from offblock.functions.expected_sql import (
    count_where,
    date_from_key,
    day,
    build_select_list,
    number,
    share,
    text,
)
from offblock.staging import expected_sql as staged

_FEED_COLUMNS = {
    "flights_feed": {
        day: "flightdate",
        str: "airline tail_number dep_airport arr_airport deptime_label",
        number: f"deptime {staged.DELAYS}",
    },
    "cancellations_feed": {
        day: "flightdate",
        str: "airline dep_airport tail_number cancelled diverted",
    },
    "weather_feed": {day: "dt", str: "station", number: staged.MEASURES},
    "airports_feed": {
        str: "iata_code airport_name city state country",
        number: "latitude longitude",
    },
}
FEED_FIELD_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
        count(*) - count(t) AS missing_values, count(t) - count({parser("t")}) AS unreadable_values,
        count({parser("t")}) AS valid_values
    FROM (SELECT {text(column)} AS t FROM {table})"""
    for table, columns_by_parser in _FEED_COLUMNS.items()
    for parser, columns in columns_by_parser.items()
    for column in columns.split()
)

_KEYED_FLIGHTS = f"""
SELECT * FROM ({staged.FLIGHT_TEXTS})
WHERE flight_date IS NOT NULL AND airline IS NOT NULL AND dep_airport IS NOT NULL
"""
CLEANING_ROW_LOSS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, raw_rows, raw_rows - keyed AS missing_key_rows,
        keyed - kept_rows AS merged_rows, kept_rows
    FROM (SELECT (SELECT count(*) FROM {table}) AS raw_rows,
        (SELECT count(*) FROM ({keyed_sql})) AS keyed, (SELECT count(*) FROM ({deduplicated_sql})) AS kept_rows)"""
    for table, keyed_sql, deduplicated_sql in (
        ("flights_feed", _KEYED_FLIGHTS, staged.STAGED_FLIGHTS),
        ("cancellations_feed", staged.KEYED_NOTICES, staged.FIRST_NOTICES),
        ("weather_feed", staged.READINGS, staged.STAGED_WEATHER),
        ("airports_feed", staged.AIRPORT_RECORDS, staged.STAGED_AIRPORTS),
    )
)

JOIN_COVERAGE = f"""
WITH matches AS MATERIALIZED (
    SELECT n.line_no IS NOT NULL AS cancellations, weather_airport_id IS NOT NULL AS weather,
        dep_airport_name IS NOT NULL AS airports
    FROM ({staged.ENRICHED_FLIGHTS})
    LEFT JOIN ({staged.FIRST_NOTICES}) n USING ({staged.NOTICE_KEY})
)
""" + " UNION ALL ".join(
    f"""SELECT '{name}' AS join_name, count(*) AS total_flights,
        {count_where(name)} AS matched_flights, {share(name)} AS match_rate FROM matches"""
    for name in ("cancellations", "weather", "airports")
)

AMBIGUOUS_NOTICE_KEYS = f"""
SELECT {staged.NOTICE_KEY}, num_notices, coalesce(legs, 0) AS num_flights, first_line_no
FROM (
    SELECT {staged.NOTICE_KEY}, count(*) AS num_notices, min(line_no) AS first_line_no
    FROM ({staged.KEYED_NOTICES}) GROUP BY ALL
) LEFT JOIN (
    SELECT {staged.NOTICE_KEY}, count(*) AS legs FROM ({staged.STAGED_FLIGHTS}) GROUP BY ALL
) USING ({staged.NOTICE_KEY})
WHERE num_notices >= 2 OR legs >= 2
"""

UNMATCHED_NOTICES = f"""
SELECT * FROM ({staged.CLEAN_NOTICES})
ANTI JOIN ({staged.STAGED_FLIGHTS}) USING ({staged.NOTICE_KEY})
"""

CORRECTED_FLIGHTS = f"""
SELECT {staged.NOTICE_KEY}, deptime_label, count(*) AS num_versions, max(line_no) AS last_line_no,
    first(dep_delay ORDER BY line_no) AS first_dep_delay,
    last(dep_delay ORDER BY line_no) AS last_dep_delay,
    (coalesce(first_dep_delay, 0) >= 15) <> (coalesce(last_dep_delay, 0) >= 15) AS lateness_changed
FROM ({staged.STAGED_FLIGHTS}) WHERE tail_number IS NOT NULL AND deptime_label IS NOT NULL
GROUP BY {staged.NOTICE_KEY}, deptime_label HAVING count(*) > 1
"""

_FLIGHT_TESTS = (
    ("not_null", "flight_date dep_airport airline", "IS NULL"),
    ("airport_code", "dep_airport arr_airport", "NOT SIMILAR TO '[A-Z]{3}'"),
    ("non_negative", staged.DELAYS, "< 0"),
)
FLIGHT_CHECKS = f"""
WITH staged AS MATERIALIZED ({staged.STAGED_FLIGHTS}), raw AS MATERIALIZED (
    SELECT * REPLACE ({build_select_list(staged.DELAYS, number)}) FROM ({staged.FLIGHT_TEXTS})
)
""" + " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, '{name}' AS check_name, '{column}' AS column_name,
        count(*) AS violations, count(*) = 0 AS passed FROM {stage} WHERE {column} {violation_condition}"""
    for stage in ("raw", "staged")
    for name, columns, violation_condition in _FLIGHT_TESTS
    for column in columns.split()
)

EMPTY_COLUMNS = f"""
SELECT column_name, non_null_rows, line_no - non_null_rows AS null_rows,
    column_name IN ('flight_date', 'date_id', 'dep_airport', 'arr_airport', 'airline', 'dep_delay',
        'arr_delay', 'is_cancelled', 'is_diverted', 'is_delayed_15') AS is_protected,
    is_protected OR non_null_rows > 0 OR null_rows = 0 AS passed
FROM (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM ({staged.ENRICHED_FLIGHTS}))
    ON COLUMNS(* EXCLUDE (line_no)) INTO NAME column_name VALUE non_null_rows
)
"""

_VIOLATING_ROWS = {
    "flight_id_unique": (
        "FROM flight_history QUALIFY row_number() OVER (PARTITION BY flight_id) > 1"
    ),
    "weather_id_unique": (
        "FROM weather_history QUALIFY row_number() OVER (PARTITION BY weather_id) > 1"
    ),
    "weather_airport_day_unique": (
        "FROM weather_history QUALIFY row_number() OVER (PARTITION BY airport_id, date_id) > 1"
    ),
    "required_not_null": """
        SELECT 1 FROM flight_history WHERE flight_id IS NULL OR flight_date_id IS NULL
            OR dep_airport_id IS NULL OR airline_id IS NULL OR cancelled IS NULL
            OR diverted IS NULL OR is_delayed_15 IS NULL
        UNION ALL SELECT 1 FROM weather_history
        WHERE weather_id IS NULL OR airport_id IS NULL OR date_id IS NULL""",
    "weather_reference": """
        FROM flight_history ANTI JOIN weather_history USING (weather_id)
        WHERE weather_id IS NOT NULL""",
    "weather_link_wrong": """
        FROM flight_history JOIN weather_history USING (weather_id)
        WHERE airport_id <> dep_airport_id OR date_id <> flight_date_id""",
    "weather_link_missing": """
        FROM flight_history f SEMI JOIN weather_history
            ON airport_id = dep_airport_id AND date_id = flight_date_id
        WHERE f.weather_id IS NULL""",
    "delay_flag": "FROM flight_history WHERE is_delayed_15 <> coalesce(dep_delay_min >= 15, false)",
    "repeated_flight": """
        SELECT * EXCLUDE (flight_id) FROM flight_history
        EXCEPT ALL SELECT DISTINCT * EXCLUDE (flight_id) FROM flight_history""",
}
WAREHOUSE_AUDIT = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, count(*) AS violations, count(*) = 0 AS passed FROM ({violations_sql})"
    for name, violations_sql in _VIOLATING_ROWS.items()
)

WEATHER_GAPS = f"""
WITH gap_days AS (
    SELECT dep_airport_id AS airport, {date_from_key("flight_date_id")} AS d, count(*) AS flights
    FROM flight_history ANTI JOIN weather_history
        ON airport_id = dep_airport_id AND date_id = flight_date_id
        AND tavg IS NOT NULL AND prcp IS NOT NULL AND wspd IS NOT NULL
    GROUP BY ALL
), starts AS (
    SELECT *, lag(d) OVER (PARTITION BY airport ORDER BY d) IS DISTINCT FROM d - 1 AS is_start
    FROM gap_days
), runs AS (SELECT *, sum(is_start::INT) OVER (PARTITION BY airport ORDER BY d) AS run FROM starts)
SELECT airport AS airport_id, min(d) AS first_date, max(d) AS last_date, count(*)::INT AS num_days,
    sum(flights)::BIGINT AS num_flights
FROM runs GROUP BY airport, run
"""

_STAR_KEYS = (
    ("dim_date", "date_id"),
    ("dim_airport", "airport_id"),
    ("dim_airline", "airline_id"),
    ("dim_weather", "weather_id"),
    ("dim_weather", "airport_id, date_id"),
    ("fact_flights", "flight_id"),
)
_IS_MISSING = ("missing_key", "t.? IS NULL")


def _max_length_rule(max_length: int) -> tuple[str, str]:
    return "too_long", f"length(t.?) > {max_length}"


def _foreign_key_rule(dimension: str) -> tuple[str, str]:
    key_exists = f"EXISTS (FROM dim_{dimension} d WHERE d.{dimension}_id = t.?)"
    return f"unknown_{dimension}", f"t.? IS NOT NULL AND NOT {key_exists}"


_STAR_RULES = (
    ("dim_date", "date_id full_date year month day day_of_week day_name", _IS_MISSING),
    ("dim_date", "week_of_year is_weekend", _IS_MISSING),
    ("dim_date", "day_name", _max_length_rule(10)),
    ("dim_airport", "airport_id", _IS_MISSING),
    ("dim_airport", "airport_id", _max_length_rule(50)),
    ("dim_airline", "airline_id", _IS_MISSING),
    ("dim_airline", "airline_id", _max_length_rule(50)),
    ("dim_weather", "weather_id airport_id date_id", _IS_MISSING),
    ("dim_weather", "airport_id", _max_length_rule(50)),
    ("dim_weather", "airport_id", _foreign_key_rule("airport")),
    ("dim_weather", "date_id", _foreign_key_rule("date")),
    ("fact_flights", "flight_id flight_date_id dep_airport_id airline_id", _IS_MISSING),
    ("fact_flights", "cancelled diverted is_delayed_15", _IS_MISSING),
    ("fact_flights", "flight_date_id", _foreign_key_rule("date")),
    ("fact_flights", "dep_airport_id arr_airport_id", _foreign_key_rule("airport")),
    ("fact_flights", "airline_id", _foreign_key_rule("airline")),
    ("fact_flights", "weather_id", _foreign_key_rule("weather")),
    ("fact_flights", "dep_airport_id arr_airport_id airline_id", _max_length_rule(50)),
    ("fact_flights", "tail_number", _max_length_rule(20)),
    ("fact_flights", "dep_time_label", _max_length_rule(10)),
)
_STAR_COUNTS = [
    f"SELECT '{table}', '{key}', 'repeated_key', count(*) - count(DISTINCT row({key})) FROM {table}"
    for table, key in _STAR_KEYS
] + [
    f"SELECT '{table}', '{column}', '{reason}', count(*) FROM {table} t "
    f"WHERE {violation_condition.replace('?', column)}"
    for table, columns, (reason, violation_condition) in _STAR_RULES
    for column in columns.split()
]
STAR_CONSTRAINTS = f"""
WITH fact_flights AS (FROM flight_history), dim_weather AS (FROM weather_history),
    dim_airport AS (FROM airport_history), dim_airline AS (FROM airline_history),
    dim_date AS (FROM date_history)
SELECT *, violations = 0 AS passed
FROM ({" UNION ALL ".join(_STAR_COUNTS)}) t(table_name, column_name, reason, violations)
"""
