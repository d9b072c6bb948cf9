"""Date key helpers. Tables store dates as YYYYMMDD integers, which sort and prune like dates."""

from __future__ import annotations

from datetime import date


def date_id_of(day: date) -> int:
    """Convert a Python date to a YYYYMMDD key, for use as a literal in pushed-down filters."""
    return day.year * 10000 + day.month * 100 + day.day


def to_date_id(day: str) -> str:
    """Convert a date expression to a YYYYMMDD key."""
    return f"(year({day}) * 10000 + month({day}) * 100 + day({day}))"


def from_date_id(date_id: str) -> str:
    """Convert a YYYYMMDD key to a date."""
    return f"make_date(int({date_id} div 10000), {to_month_id(date_id)} % 100, {date_id} % 100)"


def to_month_id(date_id: str) -> str:
    """Convert a YYYYMMDD key to a YYYYMM key."""
    return f"int({date_id} div 100)"


def month_ordinal(month_id: str) -> str:
    """Convert a YYYYMM key to a month index that is consecutive across year boundaries."""
    return f"({month_id} div 100 * 12 + {month_id} % 100)"


def day_of_week(day: str) -> str:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return f"(weekday({day}) + 1)"


def is_weekend(day: str) -> str:
    """Check whether the date is a Saturday or Sunday."""
    return f"({day_of_week(day)} >= 6)"
