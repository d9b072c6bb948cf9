"""Shared definitions for on-time performance: the lateness threshold and delay causes."""

from __future__ import annotations

# Industry-standard on-time threshold, in minutes.
LATE_THRESHOLD_MINUTES = 15
# Arrival delay causes. Each has a corresponding fact column named <cause>_delay_min.
DELAY_CAUSES = ("carrier", "weather", "nas", "security", "late_aircraft")


def is_late(delay: str, threshold: float = LATE_THRESHOLD_MINUTES) -> str:
    """Check whether a delay is at or above the threshold. A null delay is not late."""
    return f"coalesce({delay} >= {float(threshold)}, false)"


def clip_negative_delay(delay: str) -> str:
    """Clip negative delays (early flights) to zero. Unlike ``greatest``, this preserves nulls."""
    return f"if({delay} <= 0, 0D, {delay})"


def extract_hour(hhmm: str) -> str:
    """Return the hour of a numeric HHMM time, or null if the hour is outside 0 to 23."""
    return f"if({hhmm} >= 0 AND {hhmm} < 2400, int({hhmm} / 100), NULL)"
