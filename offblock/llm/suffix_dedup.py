"""Remove every occurrence of long duplicate byte substrings using suffix arrays.

``window_shards`` co-locates identical substrings from across the corpus in the same shard. A suffix
array is built for each shard by induced sorting. A substring is duplicated if and only if its
suffix shares a long enough prefix with an adjacent suffix in that array.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from offblock.llm.arrays import Bytes, flatten_texts, concat_ranges, find_true_runs
from offblock.llm.batches import Columns, map_text_batches
from offblock.llm.documents import select_keyed_texts
from offblock.llm.induced_sorting import permuted_lcp, suffix_array
from offblock.llm.window_shards import (
    MAX_SHARD_BYTES,
    Windows,
    covered_spans,
    find_duplicate_windows,
)

_BLOCK_BYTES = 4096
_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
_RESULT_SCHEMA = (
    "doc_id bigint, n_bytes bigint, n_removed bigint, "
    "spans array<struct<start: int, end: int>>, kept binary"
)


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, max_shard_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs elsewhere.

    The other occurrence may be in the same document and may overlap, but substrings never cross
    document boundaries. All occurrences are removed, including the first. ``max_shard_bytes``
    limits memory per task and does not affect the result.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed
    ``spans`` (UTF-8 offsets, end exclusive) and the ``kept`` bytes, which may contain partial
    characters. A null text is treated as empty, and long texts are not truncated. Duplicate rows
    count as separate occurrences. Rows with null or duplicate ids are preserved, an empty corpus
    gives no rows, and other columns are ignored.
    """
    texts = select_keyed_texts(docs)
    windows = Windows(Bytes, min_bytes, seed=(min_bytes + 3) // 4, block=_BLOCK_BYTES)
    duplicates = find_duplicate_windows(
        texts, windows, partial(_find_unique_substrings, min_bytes), max_shard_bytes
    )
    return map_text_batches(
        texts.join(duplicates, "doc_key", "left"),
        partial(_remove_byte_spans, min_bytes),
        _RESULT_SCHEMA,
    )


def _find_unique_substrings(
    length: int, pieces: pa.RecordBatch
) -> tuple[np.ndarray, ...]:
    """Return the ranges of start offsets in a shard's ``pieces`` whose substrings occur only once."""
    data, offsets = flatten_texts(pieces["text"])
    text = np.insert(data.astype(np.int16) + _FIRST_BYTE, offsets[1:], _SEPARATOR)
    text[-1] = _END
    adjacent_suffix, lcp = permuted_lcp(text, suffix_array(text))

    row_starts = offsets[:-1] + np.arange(len(pieces))
    is_single_copy = pieces["copies"].to_numpy() == 1
    is_unique = np.zeros(len(text), bool)
    is_unique[
        concat_ranges(
            row_starts[is_single_copy], np.diff(offsets)[is_single_copy] - length + 1
        )
    ] = True
    is_unique[lcp >= length] = is_unique[adjacent_suffix[lcp >= length]] = False
    start, end = find_true_runs(is_unique)
    row_idx = np.searchsorted(row_starts, start, "right") - 1
    return row_idx, start - row_starts[row_idx], end - row_starts[row_idx]


def _remove_byte_spans(length: int, batch: pa.RecordBatch) -> Columns:
    rows = []
    for text, edges in zip(
        batch["text"].cast(pa.binary()).to_pylist(), batch["edges"].to_pylist()
    ):
        spans = covered_spans(edges, length)
        bounds = [0, *(offset for span in spans for offset in span), len(text)]
        kept_text = b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        rows.append((len(text), len(text) - len(kept_text), spans, kept_text))
    return batch["doc_id"], *zip(*rows)
