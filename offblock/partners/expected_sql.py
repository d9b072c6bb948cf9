"""Expected results of the partner queries, as DuckDB SQL over the dataset's tables."""

from offblock.functions.expected_sql import (
    count_where,
    date_id,
    day,
    delay,
    build_select_list,
    parse_flag,
    hour,
    number,
    round_to_decimal,
    text,
    trim,
)
from offblock.partners.delivery import PARTNER_FEEDS
from offblock.staging.expected_sql import DAILY_MEASURES, MEASURES, NOTICE_KEY
from offblock.warehouse.expected_sql import build_airport_dimension_sql, weather_members

_FIELD = '("([^"]|"")*"|[^",]*)'
_FEEDS = {feed.name: feed for feed in PARTNER_FEEDS}
_TARGETS = ", ".join(
    f"('{feed.name}', '{field.name}', {field.name in feed.keys}, {list(field.headers)})"
    for feed in PARTNER_FEEDS
    for field in feed.fields
)

_LINES = f"""
SELECT *, line_no = min(line_no) OVER (PARTITION BY feed, file_id) AS is_header,
    CASE WHEN regexp_full_match(line_text, '{_FIELD}(,{_FIELD})*') THEN [
        CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all(line_text || ',', '{_FIELD},', 1)
    ] END AS fields
FROM partner_csv_lines
"""

_CLASSIFIED_LINES = f"""
WITH lines AS ({_LINES})
SELECT l.*, h.fields AS names, coalesce(len(h.fields), 0)::INT AS header_fields,
    CASE WHEN l.is_header THEN 'header'
        WHEN {trim("l.line_text")} = '' THEN 'blank'
        WHEN l.fields IS NULL THEN 'bad_quote'
        WHEN len(l.fields) > header_fields THEN 'long'
        WHEN len(l.fields) < header_fields THEN 'short'
        ELSE 'full' END AS kind
FROM lines l JOIN lines h ON h.feed = l.feed AND h.file_id = l.file_id AND h.is_header
"""

HEADER_MAPPING = f"""
WITH mapped AS (
    SELECT feed, file_id, target,
        ([n FOR n IN candidates IF list_contains(fields, n)])[1] AS source_name,
        list_position(fields, source_name) AS source_position, is_required
    FROM ({_LINES}) JOIN (VALUES {_TARGETS}) t(feed, target, is_required, candidates) USING (feed)
    WHERE is_header
)
SELECT *, bool_and(NOT is_required OR source_name IS NOT NULL) OVER (PARTITION BY feed, file_id)
    AS file_accepted
FROM mapped
"""

_LINE_COUNTS = ", ".join(
    f"{count_where(f'kind = {kind!r}')} AS {kind}_lines"
    for kind in ("blank", "bad_quote", "long", "short", "full")
)
LINE_AUDIT = f"""
SELECT feed, file_id, header_fields, {_LINE_COUNTS} FROM ({_CLASSIFIED_LINES}) GROUP BY ALL
"""


def _records(feed_name: str) -> str:
    """Build SQL for a feed's text records. Rows of rejected files lack a key and are dropped later."""
    columns = {field.name: field.headers for field in _FEEDS[feed_name].fields}
    positions = {
        target: f"coalesce({', '.join(f'list_position(names, {n!r})' for n in header_names)})"
        for target, header_names in columns.items()
    }
    select_list = ", ".join(
        f"fields[{position}] AS {target}" for target, position in positions.items()
    )
    return f"""
    SELECT line_no, file_id, names, extra_fields, {build_select_list(" ".join(columns), text)} FROM (
        SELECT line_no, file_id, names, {select_list}, list_sort([
            names[p] || '=' || {text("fields[p]")} FOR p IN range(1, len(names) + 1)
            IF NOT list_contains([{", ".join(positions.values())}], p)
                AND {text("fields[p]")} IS NOT NULL
        ]) AS extra_fields
        FROM ({_CLASSIFIED_LINES}) WHERE feed = '{feed_name}' AND kind IN ('short', 'full')
    )"""


PARTNER_FLIGHTS = f"""
WITH typed AS (
    SELECT * REPLACE ({day("flight_date")} AS flight_date,
        {build_select_list("deptime dep_delay arr_delay", number)})
    FROM ({_records("flights")})
)
SELECT line_no, file_id, flight_date, airline, tail_number, upper(dep_airport) AS dep_airport,
    upper(arr_airport) AS arr_airport, {hour("deptime")} AS dep_hour,
    CASE WHEN list_has_any(names, ['DepTime', 'CRSDepTime']) THEN dep_hour::VARCHAR
        ELSE deptime_label END AS dep_time_slot,
    {build_select_list("dep_delay arr_delay", delay)}, coalesce(dep_delay >= 15, false) AS is_delayed_15
FROM typed WHERE flight_date IS NOT NULL AND airline IS NOT NULL AND dep_airport IS NOT NULL
"""

PARTNER_NOTICES = f"""
WITH typed AS (
    SELECT * REPLACE ({day("flight_date")} AS flight_date, upper(dep_airport) AS dep_airport)
    FROM ({_records("cancellations")})
), kept AS (
    SELECT * FROM typed
    WHERE flight_date IS NOT NULL AND airline IS NOT NULL AND dep_airport IS NOT NULL
        AND tail_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_id, {NOTICE_KEY} ORDER BY line_no) = 1
)
SELECT line_no, file_id, {NOTICE_KEY},
    {parse_flag("is_cancelled", "PARTITION BY file_id")} AS is_cancelled,
    {parse_flag("is_diverted", "PARTITION BY file_id")} AS is_diverted
FROM kept
"""

_READINGS = f"""
FROM (
    SELECT upper(airport_id) AS airport_id, {day("weather_date")} AS weather_date,
        {build_select_list(MEASURES, number)}
    FROM ({_records("weather")})
) WHERE airport_id IS NOT NULL AND weather_date IS NOT NULL
"""

PARTNER_WEATHER = f"""
SELECT airport_id, weather_date, count(*) AS num_readings, {DAILY_MEASURES}
FROM ({_READINGS}) GROUP BY ALL
"""

PARTNER_AIRPORTS = f"""
SELECT code AS airport_id, name, city, state, country, {build_select_list("latitude longitude", number)},
    file_id, count(*) OVER (PARTITION BY code) AS num_records
FROM (SELECT *, upper(airport_id) AS code FROM ({_records("airports")})) WHERE code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code ORDER BY line_no) = 1
"""

STAGED_PARTNER_FLIGHTS = f"""
WITH firsts AS (
    SELECT min(line_no) AS line_no, {number("deptime")} AS time, deptime_label, extra_fields,
        count(*) AS num_records
    FROM ({_records("flights")})
    GROUP BY {day("flight_date")}, airline, tail_number, upper(dep_airport), upper(arr_airport),
        deptime, deptime_label, dep_delay, arr_delay, extra_fields
)
SELECT line_no, file_id, flight_date, airline, tail_number, dep_airport, arr_airport,
    time AS deptime, deptime_label, dep_hour, dep_time_slot, dep_delay, arr_delay, is_delayed_15,
    extra_fields, num_records
FROM ({PARTNER_FLIGHTS}) JOIN firsts USING (line_no)
"""

FLAGGED_PARTNER_FLIGHTS = f"""
SELECT f.*, coalesce(is_cancelled, false) AS cancelled, coalesce(is_diverted, false) AS diverted
FROM ({STAGED_PARTNER_FLIGHTS}) f LEFT JOIN (
    FROM ({PARTNER_NOTICES})
    QUALIFY row_number() OVER (PARTITION BY {NOTICE_KEY} ORDER BY line_no) = 1
) USING ({NOTICE_KEY})
"""

LOADED_PARTNER_FLIGHTS = f"""
WITH flights AS MATERIALIZED (
    SELECT *, {date_id("flight_date")} AS flight_date_id FROM ({FLAGGED_PARTNER_FLIGHTS})
), airports AS MATERIALIZED (
    SELECT airport_id FROM airport_history
    UNION SELECT airport_id FROM ({build_airport_dimension_sql(PARTNER_AIRPORTS)})
), weather AS (
    SELECT * EXCLUDE (weather_id) FROM weather_history
    UNION ALL
    FROM ({weather_members(_READINGS, "FROM airports")})
    ANTI JOIN weather_history USING (airport_id, date_id)
)
SELECT line_no,
    (SELECT coalesce(max(flight_id), 0) FROM flight_history) + row_number() OVER (ORDER BY line_no)
        AS flight_id,
    flight_date_id, dep_airport AS dep_airport_id, arr_airport AS arr_airport_id,
    airline AS airline_id, tail_number, deptime_label AS dep_time_label,
    {round_to_decimal("dep_delay", "DECIMAL(6,2)")} AS dep_delay_min,
    {round_to_decimal("arr_delay", "DECIMAL(6,2)")} AS arr_delay_min,
    cancelled, diverted, is_delayed_15, tavg, prcp, wspd
FROM flights LEFT JOIN weather ON airport_id = dep_airport AND date_id = flight_date_id
WHERE dep_airport IN (FROM airports) AND (arr_airport IS NULL OR arr_airport IN (FROM airports))
    AND length(airline) <= 50 AND coalesce(length(tail_number), 0) <= 20
    AND coalesce(length(deptime_label), 0) <= 10
    AND coalesce(greatest(dep_delay, arr_delay), 0) < 9999.995
"""
