"""Distributed model fitting with Newton's method, for categorical features of any cardinality.

Newton's method converges to the exact optimum in about six passes over the data, so the model is
reproducible across runs. The Hessian is sparse: it only has entries for categories that co-occur,
so it grows with the number of routes rather than quadratically with the number of airports.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from io import BytesIO
from itertools import batched, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from offblock.model.encoding import FEATURE_TERM_ID_EXPRS, Encoding
from offblock.model.features import CATEGORICAL, NUMERIC
from offblock.model.newton import (
    LossDerivatives,
    FitResult,
    SparseSymmetricMatrix,
    compute_loss_terms,
    minimize,
)
from offblock.operators.frames import cached, to_aliased_columns

_BATCHES_PER_BLOCK = 5
# Category pairs are summed in a dense grid if it has at most this many entries per input row.
_GRID_ENTRIES_PER_ROW = 4
_COUNT_COLUMNS = ("num_flights", "delayed_flights")

# The Hessian's upper triangle in COO format (rows, columns, values). An extra column holds the
# gradient, followed by the loss.
SparseEntries = tuple[np.ndarray | int, np.ndarray | int, np.ndarray | float]
# A dictionary-encoded column of a block: its distinct values and each row's index into them.
EncodedColumn = tuple[np.ndarray, np.ndarray]


def fit_weights(
    cells: DataFrame,
    encoding: Encoding,
    terms: np.ndarray,
    initial_weights: np.ndarray,
    max_iterations: int,
    warm_start: np.ndarray | None = None,
) -> FitResult:
    """Fit the weights, ordered as the sorted ``terms``, the numeric features, then the intercept."""
    design = cells.select(
        *to_aliased_columns(FEATURE_TERM_ID_EXPRS | encoding.scaled), *_COUNT_COLUMNS
    )
    with cached(
        design.mapInArrow(partial(_encode_partition, terms), "block binary")
    ) as blocks:
        return minimize(
            partial(_compute_loss_derivatives, blocks),
            initial_weights,
            max_iterations,
            warm_start,
        )


def _encode_partition(
    terms: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode the cells into blocks once, to avoid row-by-row conversion on each pass."""
    for batch_group in batched(batches, _BATCHES_PER_BLOCK):
        cells = pa.Table.from_batches(batch_group)
        arrays = {}
        buffer = BytesIO()
        for name in cells.column_names:
            encoded = cells[name].combine_chunks().dictionary_encode("encode")
            distinct_values = encoded.dictionary.to_numpy(zero_copy_only=False)
            arrays[name] = (
                np.searchsorted(terms, distinct_values)
                if name in CATEGORICAL
                else distinct_values
            )
            arrays[f"{name}.index"] = np.array(
                encoded.indices, np.min_scalar_type(len(distinct_values))
            )
        np.savez(buffer, **arrays)
        yield pa.record_batch([[buffer.getvalue()]], ["block"])


def _deserialize_block(block: bytes) -> dict[str, EncodedColumn]:
    with np.load(BytesIO(block)) as arrays:
        names = (name for name in arrays if not name.endswith(".index"))
        return {
            name: (arrays[name], arrays[f"{name}.index"].astype(np.int64))
            for name in names
        }


def _compute_loss_derivatives(
    blocks: DataFrame, weights: np.ndarray
) -> LossDerivatives:
    """Compute the loss, gradient and Hessian in one pass by combining per-partition sums."""
    partial_sums = blocks.mapInArrow(
        partial(_aggregate_partition, weights), "slot long, value double"
    )
    flat_indices, values = map(
        np.array, partial_sums.groupBy("slot").sum("value").toArrow()
    )
    num_weights = len(weights)
    rows, columns = np.divmod(flat_indices, num_weights + 1)
    is_hessian = columns < num_weights
    gradient_and_loss = np.bincount(
        rows[~is_hessian], values[~is_hessian], num_weights + 1
    )
    hessian = SparseSymmetricMatrix(
        rows[is_hessian], columns[is_hessian], values[is_hessian], num_weights
    )
    return LossDerivatives(gradient_and_loss[-1], gradient_and_loss[:-1], hessian)


def _aggregate_partition(
    weights: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.empty(0, np.int64), np.empty(0)
    for block in (block for batch in batches for block in batch["block"]):
        partial_sums = [sums]
        for row, column, value in _compute_sparse_entries(
            _deserialize_block(block.as_py()), weights
        ):
            flat_index = np.minimum(row, column) * (len(weights) + 1) + np.maximum(
                row, column
            )
            partial_sums.append((np.ravel(flat_index), np.ravel(value)))
        sums = _sum_by_key(*map(np.concatenate, zip(*partial_sums)))
    yield pa.record_batch(list(sums), ["slot", "value"])


def _compute_sparse_entries(
    cells: Mapping[str, EncodedColumn], weights: np.ndarray
) -> Iterator[SparseEntries]:
    """Yield a block's loss, gradient and Hessian entries without building one-hot vectors."""
    categorical = [cells[name] for name in CATEGORICAL]
    num_flights, num_delayed = (np.take(*cells[name]) for name in _COUNT_COLUMNS)
    values = np.array(
        [*(np.take(*cells[f"x_{name}"]) for name in NUMERIC), np.ones(len(num_flights))]
    )
    extra_index = len(weights)
    dense_indices = np.arange(len(weights) - len(values), len(weights))
    categorical_effects = sum(
        weights[term_indices][codes] for term_indices, codes in categorical
    )
    log_odds = (
        np.einsum("i,in->n", weights[dense_indices], values) + categorical_effects
    )
    loss, residuals, curvature = compute_loss_terms(log_odds, num_flights, num_delayed)
    weighted_values = values * curvature
    upper = np.triu_indices(len(dense_indices))

    yield extra_index, extra_index, loss
    yield dense_indices, extra_index, np.einsum("in,n->i", values, residuals)
    yield dense_indices[upper[0]], dense_indices[upper[1]], np.einsum(
        "in,jn->ij", weighted_values, values
    )[upper]
    for term_indices, codes in categorical:
        for column, summands in (
            (extra_index, residuals),
            (term_indices, curvature),
            *zip(dense_indices, weighted_values),
        ):
            yield term_indices, column, np.bincount(codes, summands)
    for first, second in combinations(categorical, 2):
        yield _sum_by_pair(first, second, curvature)


def _sum_by_pair(
    first: EncodedColumn, second: EncodedColumn, values: np.ndarray
) -> SparseEntries:
    (rows, row_codes), (columns, column_codes) = first, second
    flat_indices = row_codes * len(columns) + column_codes
    if len(rows) * len(columns) <= _GRID_ENTRIES_PER_ROW * len(values):
        grid = np.bincount(flat_indices, values)
        pair_indices = np.flatnonzero(grid)
        pair_sums = grid[pair_indices]
    else:
        pair_indices, pair_sums = _sum_by_key(flat_indices, values)
    return (
        rows[pair_indices // len(columns)],
        columns[pair_indices % len(columns)],
        pair_sums,
    )


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    encoded = pa.array(keys).dictionary_encode()
    return np.array(encoded.dictionary), np.bincount(encoded.indices, values)
