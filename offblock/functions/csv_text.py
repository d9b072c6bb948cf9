"""SQL expressions for parsing CSV records with per-file schemas and resolving fields by name.

The expressions read two array columns: ``fields`` (the record's values) and ``names`` (the header).
"""

from __future__ import annotations

from collections.abc import Iterable

from offblock.functions.fields import text_of

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_FIELD_CONTENT_PATTERN = r'"?((?<=")(?:[^"]++|"")*+|[^",]*+)"?,'


def split_fields(line: str) -> str:
    """Split a line into fields and strip enclosing quotes. Return null if quoting is malformed.

    A valid field either has no double quotes or is fully quoted, with inner quotes doubled.
    """
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {line} RLIKE r'{_LINE_PATTERN}' THEN regexp_extract_all({line} || ',', r'{_FIELD_CONTENT_PATTERN}', 1)
    END"""


def unquote(field: str) -> str:
    """Unescape the doubled quotes in a field returned by ``split_fields``."""
    return f"""replace({field}, '""', '"')"""


def parse_header(line: str) -> str:
    """Parse a header line into column names. Return an empty array if quoting is malformed."""
    return (
        f"coalesce(transform({split_fields(line)}, name -> {unquote('name')}), array())"
    )


def position_of(accepted: Iterable[str]) -> str:
    """Return the 1-based position of the first ``accepted`` name found in the header, or null."""
    literals = (f"string(X'{name.encode().hex()}')" for name in accepted)
    positions = (f"nullif(array_position(names, {literal}), 0)" for literal in literals)
    return f"int(coalesce({', '.join([*positions, 'NULL'])}))"


def value_at(position: str) -> str:
    """Return the field value at ``position``, or null if the position does not exist."""
    return unquote(f"try_element_at(fields, {position})")


def unmapped(positions: str) -> str:
    """Return the header positions that are not in the ``positions`` array."""
    return f"array_except(transform(names, (name, index) -> index + 1), {positions})"


def normalize_extras(entries: str) -> str:
    """Normalize raw ``(name, value)`` entries as text, drop null values and sort the result."""
    normalized = f"transform({entries}, e -> struct(e.name AS name, {text_of('e.value')} AS value))"
    return f"sort_array(filter({normalized}, e -> e.value IS NOT NULL))"


def extras_at(positions: str) -> str:
    """Apply ``normalize_extras`` to the fields selected by the ``positions`` array."""
    entry = f"struct(names[p - 1] AS name, {value_at('p')} AS value)"
    return normalize_extras(f"transform({positions}, p -> {entry})")


def extras_to_map(extras: str) -> str:
    """Convert sorted extras to a map, keeping the lowest value for duplicate column names."""
    is_first = f"get({extras}, index - 1).name IS DISTINCT FROM e.name"
    return f"map_from_entries(filter({extras}, (e, index) -> {is_first}))"
