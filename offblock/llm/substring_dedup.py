"""Deduplicate long passages by word-level relative Lempel-Ziv parsing, keeping first occurrences.

``window_shards`` co-locates each document segment with every corpus block that could contain one of
its passages. The blocks in a shard are indexed, and each is greedily factorised against all
preceding text (Kuruppu, Puglisi and Zobel, 2010). Long factors are duplicates. A greedy parse can
split a duplicate passage, so the words around each factor boundary are checked as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from offblock.llm.arrays import Words, lengths_to_offsets, concat_ranges, find_true_runs
from offblock.llm.batches import Columns, map_text_batches
from offblock.llm.documents import select_keyed_texts
from offblock.llm.induced_sorting import suffix_array
from offblock.llm.window_shards import (
    MAX_SHARD_BYTES,
    Windows,
    covered_spans,
    find_duplicate_windows,
)

_BLOCK_WORDS = 1024
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, "
    "spans array<struct<start: int, end: int>>, text string"
)


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 20,
    keep_layout: bool = True,
    max_shard_bytes: int = MAX_SHARD_BYTES,
) -> DataFrame:
    """Remove every word covered by a window of ``min_words`` words that also occurs earlier.

    An earlier occurrence starts in a document with a smaller id or at a lower offset in the same
    document, so a passage's first occurrence is kept. ``max_shard_bytes`` limits memory per task
    and does not affect the result.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the maximal removed
    ``spans`` (word offsets, end exclusive) and the remaining ``text``, with whitespace collapsed to
    single spaces unless ``keep_layout`` is set. A null text has no words, and long texts are not
    truncated. Ties in ``doc_id`` are broken by key and null ids sort last. Duplicate rows count as
    one document, so each gets the same result. An empty corpus gives no rows, and other columns
    are ignored.
    """
    texts = select_keyed_texts(docs)
    windows = Windows(Words, min_words, seed=(min_words + 2) // 3, block=_BLOCK_WORDS)
    duplicates = find_duplicate_windows(
        texts, windows, partial(_find_first_occurrences, min_words), max_shard_bytes
    )
    remove_spans = partial(_remove_word_spans, min_words, keep_layout)
    return map_text_batches(
        texts.join(duplicates, "doc_key", "left"), remove_spans, _RESULT_SCHEMA
    )


class BlockIndex:
    """Index for finding the longest previous factor (LPF) at any position in a text.

    Among the suffixes that start earlier, the longest match is the nearest one on either side in
    the suffix array.
    """

    def __init__(self, text: np.ndarray):
        self._text = text.tolist()
        self._below = [-1] * len(text)
        self._above = [-1] * len(text)
        stack_top = -1
        for suffix in suffix_array(text).tolist():
            while stack_top > suffix:
                self._above[stack_top] = suffix
                stack_top = self._below[stack_top]
            self._below[suffix], stack_top = stack_top, suffix

    def reach(self, start: int) -> int:
        """Return the end of the longest previous factor at ``start``, or ``start`` if none exists."""
        text, max_end = self._text, start
        for source_pos in (self._below[start], self._above[start]):
            end = start
            while text[source_pos] == text[end]:
                source_pos += 1
                end += 1
            if end > max_end:
                max_end = end
        return max_end

    def long_factors(
        self, start: int, end: int, length: int
    ) -> Iterator[tuple[int, int]]:
        """Yield matches of at least ``length`` words that cover all duplicate windows in a block."""
        while start + length <= end:
            factor_end = self.reach(start)
            if factor_end - start >= length:
                yield start, factor_end
            # A match that starts earlier cannot end later, so most candidate starts can be skipped.
            candidate_start = factor_end - 1
            while candidate_start > start and candidate_start + length > factor_end:
                match_end = self.reach(candidate_start)
                if match_end - candidate_start >= length:
                    yield candidate_start, match_end
                candidate_start = min(candidate_start - 1, match_end - length)
            start = max(factor_end, start + 1)


def _find_first_occurrences(
    length: int, blocks: pa.RecordBatch
) -> tuple[np.ndarray, ...]:
    """Return the ranges of windows in a shard's blocks that have no earlier occurrence."""
    order = np.lexsort((blocks["first"], *reversed(blocks["doc_key"].flatten())))
    words = pc.split_pattern(blocks["text"].take(order), " ")
    word_counts = words.value_lengths().to_numpy()
    # End each block with a unique sentinel so that matches cannot cross blocks. The last one is 0.
    symbols = words.flatten().dictionary_encode().indices.to_numpy() + len(order)
    index = BlockIndex(
        np.insert(symbols, np.cumsum(word_counts), np.arange(len(order))[::-1])
    )

    block_starts = lengths_to_offsets(word_counts + 1)
    is_first_occurrence = np.zeros(block_starts[-1], bool)
    is_first_occurrence[concat_ranges(block_starts[:-1], word_counts - length + 1)] = (
        True
    )
    for block_start, n_words in zip(block_starts.tolist(), word_counts.tolist()):
        for start, end in index.long_factors(
            block_start, block_start + n_words, length
        ):
            is_first_occurrence[start : end - length + 1] = False
    start, end = find_true_runs(is_first_occurrence)
    block_idx = np.searchsorted(block_starts, start, "right") - 1
    return (
        order[block_idx],
        start - block_starts[block_idx],
        end - block_starts[block_idx],
    )


def _remove_word_spans(
    length: int, keep_layout: bool, batch: pa.RecordBatch
) -> Columns:
    words, rows, text_offset = Words.of(batch["text"]), [], 0
    texts = batch["text"].cast(pa.binary()).to_pylist()
    all_edges = batch["edges"].to_pylist()
    for text, edges, first_word, n_words in zip(
        texts, all_edges, words.bounds, words.counts
    ):
        spans = covered_spans(edges, length)
        word_starts, word_ends = words.starts[first_word:], words.ends[first_word:]
        byte_spans = ((word_starts[start], word_ends[end - 1]) for start, end in spans)
        bounds = [
            0,
            *(offset - text_offset for span in byte_spans for offset in span),
            len(text),
        ]
        kept_text = b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        n_removed = sum(end - start for start, end in spans)
        rows.append(
            (
                n_words,
                n_removed,
                spans,
                kept_text if keep_layout else b" ".join(kept_text.split()),
            )
        )
        text_offset += len(text)
    return batch["doc_id"], *zip(*rows)
