"""Deduplication by key.

These functions use aggregates rather than ranking windows, so partial aggregation reduces a skewed
key to one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from offblock.operators.frames import aggregate, derive


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the lowest ``order_by`` per key, plus the key's count as ``num_rows``."""
    return _deduplicate_by_key(df, keys, order_by, "min_by")


def last_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the highest ``order_by`` per key, plus the key's count as ``num_rows``."""
    return _deduplicate_by_key(df, keys, order_by, "max_by")


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: str, agg_func: str
) -> DataFrame:
    value_columns = ", ".join(column for column in df.columns if column not in keys)
    # Spark uses a sort-based aggregate here. A leading hash resolves nearly every comparison.
    deduplicated_df = aggregate(
        derive(df, _hash=f"xxhash64({', '.join(keys)})"),
        ["_hash", *keys],
        _row=f"{agg_func}(struct({value_columns}), {order_by})",
        num_rows="count(*)",
    )
    return deduplicated_df.select(*keys, "_row.*", "num_rows")
