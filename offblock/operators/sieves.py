"""Bloom filters that avoid shuffling rows unaffected by a join or deduplication."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from offblock.operators.frames import aggregate, derive
from offblock.sources.scratch import Workspace

# The Bloom filter is a table of at most 2^20 64-bit words and has no false negatives.
# Its false positive rate is about 7% at ten million keys and increases beyond that.
WORD_INDEX_BITS = 20
_BITS_OF_HASH = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))" for n in range(4)
)


def bloom_filter_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left", "left_anti"],
) -> DataFrame:
    """Join with a Bloom pre-filter. Use when few left rows match, however large ``right_df`` is.

    Only rows that may match are joined. Both sides are read twice.
    """
    if left_df.select(*keys).dtypes != right_df.select(*keys).dtypes:
        # Fall back to a regular join: equal values of different types have different hashes.
        return left_df.join(right_df, list(keys), how)
    candidates_df, unmatched_df = _split_by_bloom_filter(
        left_df, keys, _build_bloom_filter(_with_key_hash(right_df, keys))
    )
    joined_df = candidates_df.join(right_df, list(keys), how)
    return (
        joined_df
        if how == "inner"
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Split a materialized DataFrame into possible duplicates and rows with known-unique keys.

    Only key hashes are shuffled. Rows with the same key always end up in the same output.
    """
    hash_counts = aggregate(_with_key_hash(df, keys), ["_hash"], _rows="count(*)")
    return _split_by_bloom_filter(
        df, keys, workspace.keep(_build_bloom_filter(hash_counts.filter("_rows > 1")))
    )


def _with_key_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return derive(df, _hash=f"xxhash64({', '.join(keys)})")


def _with_bloom_bits(hashed_df: DataFrame) -> DataFrame:
    word_index = f"shiftrightunsigned(_hash, {64 - WORD_INDEX_BITS})"
    return derive(hashed_df, _word=word_index, _bits=_BITS_OF_HASH)


def _build_bloom_filter(hashed_df: DataFrame) -> DataFrame:
    return aggregate(_with_bloom_bits(hashed_df), ["_word"], _set_bits="bit_or(_bits)")


def _split_by_bloom_filter(
    df: DataFrame, keys: Sequence[str], bloom_filter: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in the Bloom filter and all remaining rows."""
    probed_df = _with_bloom_bits(_with_key_hash(df, keys)).join(
        broadcast(bloom_filter), "_word", "left"
    )
    might_match = expr("(coalesce(_set_bits, 0L) & _bits) = _bits")
    candidates_df = probed_df.filter(might_match)
    unmatched_df = probed_df.filter(~might_match)
    return candidates_df.select(*df.columns), unmatched_df.select(*df.columns)
