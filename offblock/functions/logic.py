"""SQL expressions for multi-column predicates, structs and hashes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

Record = Mapping[str, str]


def all_not_null(columns: Iterable[str]) -> str:
    """Check whether all ``columns`` are non-null."""
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"


def any_true(conditions: Iterable[str]) -> str:
    """Check whether at least one condition is true. The result is never null."""
    return (
        "coalesce("
        + " OR ".join(f"({condition})" for condition in conditions)
        + ", false)"
    )


def names_where(conditions: Mapping[str, str]) -> str:
    """Return an array of the names whose condition is true, in mapping order."""
    # Avoid array_compact, which disables code generation for the whole projection.
    names = ", ".join(
        f"if({condition}, '{name}', '')" for name, condition in conditions.items()
    )
    return f"array_remove(array({names}), '')"


def records(items: Iterable[Record]) -> str:
    """Build an array with one struct per item. Each item maps field names to expressions."""
    structs = (
        ", ".join(f"{value} AS {name}" for name, value in item.items())
        for item in items
    )
    return "array(" + ", ".join(f"struct({fields})" for fields in structs) + ")"


def hash_columns(columns: Iterable[str]) -> str:
    """Return a null-safe, 32-byte SHA-256 hash of ``columns`` for comparing rows."""
    return f"unhex(sha2(to_json(struct({', '.join(columns)})), 256))"
