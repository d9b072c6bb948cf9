"""Field parsing rules in DuckDB SQL, used by the ``expected_sql`` modules.

Those modules are plain SQL reference implementations of each query and are not designed to scale.
They share no logic with the Spark jobs, so the tests compare two independent implementations.
"""

from __future__ import annotations

from collections.abc import Callable

_WHITESPACE_PATTERN = r"[\t-\r \x{85}\p{Z}]"
_MISSING_MARKERS = (
    "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')"
)


def build_select_list(columns: str, transform: Callable[[str], str]) -> str:
    """Build a select list that applies ``transform`` to each space-separated column name."""
    return ", ".join(f"{transform(name)} AS {name}" for name in columns.split())


def trim(field: str) -> str:
    return f"regexp_replace({field}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def text(field: str) -> str:
    return f"CASE WHEN {trim(field)} NOT IN {_MISSING_MARKERS} THEN {trim(field)} END"


def number(value: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    parsed = f"try_cast({value} AS DOUBLE)"
    is_valid = f"regexp_full_match({value}, '{pattern}') AND isfinite({parsed})"
    return f"CASE WHEN {is_valid} THEN {parsed} END"


def day(value: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
    parsed = f"try_cast(left({value}, 10) AS DATE)"
    is_valid = f"regexp_full_match({value}, '{pattern}') AND year({parsed}) BETWEEN 1678 AND 2261"
    return f"CASE WHEN {is_valid} THEN {parsed} END"


def delay(minutes: str) -> str:
    return f"CASE WHEN {minutes} <= 0 THEN 0 ELSE {minutes} END"


def hour(hhmm: str) -> str:
    return f"CASE WHEN floor({hhmm} / 100) BETWEEN 0 AND 23 THEN floor({hhmm} / 100)::INT END"


def parse_flag(value: str, window: str = "") -> str:
    """Parse a boolean flag as a number if any value in the window is numeric, otherwise as text."""
    return f"""coalesce(CASE WHEN count({number(value)}) OVER ({window}) > 0
        THEN {number(value)} <> 0 ELSE lower({value}) IN ('y', 'yes', 'true', 't') END, false)"""


def date_id(date: str) -> str:
    return f"strftime({date}, '%Y%m%d')::INT"


def date_from_key(key: str) -> str:
    return f"make_date({key} // 10000, {key} // 100 % 100, {key} % 100)"


def round_to_decimal(value: str, decimal_type: str) -> str:
    """Round a double to a decimal via its string representation. Return null on overflow."""
    return f"try_cast({value}::VARCHAR AS {decimal_type})"


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def share(condition: str) -> str:
    return f"{count_where(condition)} / nullif(count(*), 0)"


def mean(column: str) -> str:
    """Average a scale-2 decimal column, dividing once so equal means give identical doubles."""
    return f"(sum({column}) * 100)::DOUBLE / nullif(100 * count({column}), 0)"
