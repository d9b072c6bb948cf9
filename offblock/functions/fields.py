"""Field parsing rules shared by all feeds and CSV files.

A raw field is first normalized to *text* (trimmed, null if blank or a missing-value marker). Codes,
numbers and dates are then parsed from that text. Invalid values become null and never raise,
whether or not ANSI mode is enabled.
"""

from __future__ import annotations

from collections.abc import Callable

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Missing-value markers written by spreadsheets and data tools.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
    "#N/A",
    "<NA>",
)
# Lowercase strings that parse as true.
TRUE_WORDS = ("y", "yes", "true", "t")
# Dates outside these years are sentinel values such as 9999-12-31, not real flight dates.
FIRST_YEAR, LAST_YEAR = 1678, 2261

_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_DATE_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
)

FieldParser = Callable[[str], str]


def trim_whitespace(field: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    # Trimming a custom character set allocates per character. Most fields start and end with
    # visible ASCII, so a few byte comparisons provide a fast path that skips the trim.
    last_byte = f"substring(binary({field}), -1)"
    is_trimmed = f"{field} >= '!' AND {field} < '~' AND {last_byte} >= X'21' AND {last_byte} <= X'7E'"
    return f"if({is_trimmed}, {field}, btrim({field}, '{WHITE_SPACE}'))"


def text_of(field: str) -> str:
    """Return the trimmed field, or null if it is blank or a missing-value marker."""
    # Referencing the value twice in the condition triggers subexpression elimination. Spark
    # evaluates it once in a separate method, keeping wide projections small enough to JIT-compile.
    value = trim_whitespace(field)
    return f"if({value} IS NULL OR {value} IN {MISSING_MARKERS}, NULL, {value})"


def as_text(text: str) -> str:
    """Return the text unchanged (the identity parser for plain text fields)."""
    return text


def as_code(text: str) -> str:
    """Normalize an airport code to uppercase."""
    return f"upper({text})"


def as_number(text: str) -> str:
    """Parse a finite decimal or scientific number. Unlike a cast, reject ``5d`` and ``inf``."""
    # Most per-cause delay values are exactly '0', so skip the regex and the cast for those.
    number = f"if({text} = '0', 0D, if({text} RLIKE r'{_NUMBER_PATTERN}', double({text}), NULL))"
    return f"if({number} > double('-inf') AND {number} < double('inf'), {number}, NULL)"


def as_day(text: str) -> str:
    """Parse a valid ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` as a date, ignoring time zones."""
    in_range = f"{text} >= '{FIRST_YEAR}' AND {text} < '{LAST_YEAR + 1}'"
    return f"if({in_range} AND {text} RLIKE r'{_DATE_PATTERN}', try_cast({text} AS DATE), NULL)"


def is_true_word(text: str) -> str:
    """Check whether the text is in ``TRUE_WORDS``, ignoring case. Return false for null."""
    return f"coalesce(lower({text}) IN {TRUE_WORDS}, false)"


def is_nonzero_number(text: str) -> str:
    """Check whether the text is a nonzero number. Return false for null or non-numeric text."""
    return f"coalesce({as_number(text)} != 0, false)"
