"""User-facing exceptions that jobs raise to fail fast instead of producing unreliable results."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


class OffblockError(Exception):
    """Base class for errors caused by a job's input or configuration."""


class MissingInputError(OffblockError, FileNotFoundError):
    """A feed, table or model does not exist at the given path."""


class MissingColumnError(OffblockError, ValueError):
    """An input is missing a required column."""


class UnusableDataError(OffblockError, ValueError):
    """An input is readable but contains no usable data."""


def require_columns(df: DataFrame, columns: Iterable[str], input_name: str) -> None:
    """Raise ``MissingColumnError`` listing all ``columns`` missing from ``df``, if any."""
    present = set(df.columns)
    missing = [column for column in columns if column not in present]
    if missing:
        raise MissingColumnError(
            f"{input_name} lacks required columns: {', '.join(missing)}"
        )
