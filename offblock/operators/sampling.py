"""Deterministic, exact-size random sampling that is independent of row order and storage layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from offblock.operators.frames import aggregate, derive
from offblock.sources.scratch import materialize

# A histogram has 2^12 buckets per stratum, few enough for map-side aggregation.
BUCKET_BITS = 12
# Maximum number of rows per stratum to rank in a single task.
MAX_RANKED_ROWS = 1_000_000


def flag_stratified_sample(
    df: DataFrame,
    id_column: str,
    size_expr: str,
    *,
    strata: Sequence[str] = (),
    seed: int,
    flag: str,
) -> DataFrame:
    """Add a boolean column ``flag`` that is true for exactly ``size_expr`` rows per stratum.

    ``size_expr`` is a SQL expression over ``strata`` and ``stratum_rows``, the stratum's row count.
    ``id_column`` must be unique and the strata must not be null. The flag name is part of the seed,
    so samples taken for different purposes are independent.

    The rows with the lowest ID hashes are selected. The input is neither sorted nor shuffled:
    each row's hash is only compared with the cutoff for its stratum.
    """
    hashed_df = derive(df, _lot=f"xxhash64('{flag}', {int(seed)}L, {id_column})")
    cutoffs = materialize(
        _find_sample_cutoffs(hashed_df, id_column, size_expr, strata), "draw-limits"
    )
    if strata:
        hashed_df = hashed_df.join(cutoffs, list(strata), "left")
    else:
        hashed_df = hashed_df.withColumn("_last", cutoffs.scalar())
    flag_expr = f"coalesce(struct(_lot, {id_column}) <= _last, false) AS {flag}"
    return hashed_df.selectExpr(*df.columns, flag_expr)


def _find_sample_cutoffs(
    hashed_df: DataFrame, id_column: str, size_expr: str, strata: Sequence[str]
) -> DataFrame:
    """Find each stratum's cutoff by locating the hash bucket that holds it and ranking that bucket.

    One histogram pass is enough for four billion rows per stratum, and two for sixteen trillion.
    """
    bucket_keys = [*strata, "_bucket"]
    candidates = hashed_df.selectExpr(
        *strata, "_lot", id_column, "bigint(NULL) AS _wanted"
    )
    for shift in range(64 - BUCKET_BITS, -1, -BUCKET_BITS):
        candidates = derive(candidates, _bucket=f"shiftright(_lot, {shift})")
        cutoff_buckets = materialize(
            _find_cutoff_buckets(candidates, size_expr, strata), "draw-buckets"
        )
        candidates = candidates.drop("_wanted").join(
            cutoff_buckets.drop("_size"), bucket_keys
        )
        if cutoff_buckets.filter(f"_size > {MAX_RANKED_ROWS}").isEmpty():
            break
        candidates = materialize(candidates, "draw-candidates")
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(bucket_keys)} ORDER BY _lot, {id_column})"
    cutoffs = derive(candidates, _rank=rank_expr).filter("_rank = _wanted")
    return cutoffs.selectExpr(*strata, f"struct(_lot, {id_column}) AS _last")


def _find_cutoff_buckets(
    candidates: DataFrame, size_expr: str, strata: Sequence[str]
) -> DataFrame:
    """Return each stratum's cutoff bucket and the number of rows to sample from it (``_wanted``)."""
    partition_clause = f"PARTITION BY {', '.join(strata)}" if strata else ""
    histogram = derive(
        aggregate(candidates, [*strata, "_wanted", "_bucket"], _size="count(*)"),
        stratum_rows=f"sum(_size) OVER ({partition_clause})",
        _before=f"sum(_size) OVER ({partition_clause} ORDER BY _bucket) - _size",
    )
    return (
        derive(
            histogram,
            _wanted=f"coalesce(_wanted, least({size_expr}, stratum_rows)) - _before",
        )
        .filter("_wanted BETWEEN 1 AND _size")
        .select(*strata, "_bucket", "_size", "_wanted")
    )
