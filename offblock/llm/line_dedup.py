"""Remove near-duplicates of earlier lines using a self-join on deletion neighbourhoods.

Two lines within k word edits become equal when at most k words are deleted from each (FastSS;
Bocek, Hunt and Stiller, 2007). The hashes of these deletion variants serve as join keys, and the
resulting candidate pairs are verified by edit distance. Three optimisations keep the work linear
without losing any matches:

- k edits leave one of a line's k + 1 segments intact. A line that shares no segment with a
  different line therefore needs no variants.
- Identical lines are deduplicated first, keeping the earliest occurrence.
- Lines that produce a variant by deleting the same positions have the same distance to any other
  line via that variant, so only the earliest is used as a match candidate. This avoids an all-pairs
  comparison within each group.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from offblock.llm.arrays import Words, mix, lengths_to_run_ids, concat_ranges
from offblock.llm.batches import Columns, map_text_batches
from offblock.llm.documents import DOC_KEY, KEY_TYPE, select_keyed_texts, stored_steps
from offblock.operators.frames import aggregate
from offblock.sources.scratch import Workspace, materialize

_HASH_BASE = 0x9E3779B97F4A7C15
_LOCATION_FIELD = f"place struct<doc_key: {KEY_TYPE}, line: int>"
_LINES_SCHEMA = f"{_LOCATION_FIELD}, near boolean, text string"
_RESULT_SCHEMA = "doc_id bigint, n_lines bigint, removed_lines array<int>, text string"


@dataclass(frozen=True)
class LineMatchSettings:
    """Lines match if they are within ``max_edits`` word insertions, deletions or substitutions.

    A short line is one edit away from many unrelated lines, so lines with fewer than ``min_words``
    words match only exact duplicates. Differences in whitespace between words are always ignored.
    """

    max_edits: int = 1
    min_words: int = 6

    def __post_init__(self) -> None:
        if not 0 <= self.max_edits < self.min_words:
            raise ValueError("A line needs more words than it may have edits.")


def remove_repeated_lines(
    docs: DataFrame, match: LineMatchSettings = LineMatchSettings()
) -> DataFrame:
    """Drop each line that matches an earlier input line, even if that line is also dropped.

    Lines are ordered by document id, then by line number. Blank lines are always kept.

    Returns one row per input row: ``doc_id``, ``n_lines``, ``removed_lines`` (zero-based line
    numbers) and the remaining ``text``. A null or empty text counts as one blank line, and long
    texts and lines are not truncated. Ties in ``doc_id`` are broken by key, and null ids sort last.
    Duplicate rows count as one document and get the same result. An empty corpus returns no rows,
    and other columns are ignored.
    """
    texts = select_keyed_texts(docs)
    with stored_steps(docs.sparkSession, "lines") as work:
        candidates = work.keep(_find_candidate_lines(texts, match, work))
        lines = map_text_batches(
            texts.join(candidates, "doc_key"), _extract_candidate_lines, _LINES_SCHEMA
        )
        unique_lines = work.keep(
            aggregate(lines, ["text"], place="min(place)", near="max(near)")
        )
        near_duplicates = _find_near_duplicates(
            unique_lines.filter("near"), match, work
        )
        retained_lines = unique_lines.join(
            near_duplicates, "place", "left_anti"
        ).select("place.*")
        retained_lines = aggregate(
            retained_lines, ["doc_key"], stay="collect_list(line)"
        )
        removed_expr = "array_except(suspects.line, coalesce(stay, array())) AS removed"
        removed_lines = candidates.join(retained_lines, "doc_key", "left").selectExpr(
            "doc_key", removed_expr
        )
        removed_lines = materialize(removed_lines, "lines")
    return map_text_batches(
        texts.join(removed_lines, "doc_key", "left"), _remove_lines, _RESULT_SCHEMA
    )


def within_edit_distance(left: Sequence, right: Sequence, edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``edits``."""
    if abs(len(left) - len(right)) > edits:
        return False
    mismatch = next((i for i, (a, b) in enumerate(zip(left, right)) if a != b), None)
    return mismatch is None or any(
        within_edit_distance(
            left[mismatch + skip_left :], right[mismatch + skip_right :], edits - 1
        )
        for skip_left, skip_right in ((1, 1), (1, 0), (0, 1))
    )


class _PolynomialHasher:
    """Computes the polynomial hash of any contiguous span of words in constant time."""

    def __init__(self, words: Words):
        def compute_powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(words.starts) + 1, base, np.uint64))

        self._sums = np.cumulative_sum(
            words.hashes() * compute_powers(_HASH_BASE)[1:], include_initial=True
        )
        self._inverse = compute_powers(pow(_HASH_BASE, -1, 2**64))

    def of(
        self, start: np.ndarray, end: np.ndarray, offset: np.ndarray | int = 0
    ) -> np.ndarray:
        """Return the hash contribution of the words in ``[start, end)`` when placed at ``offset``."""
        return (self._sums[end] - self._sums[start]) * self._inverse[start - offset]


def _split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all lines and the line count of each text."""
    lines = pc.split_pattern(texts, "\n")
    return lines.flatten(), lines.value_lengths().to_numpy()


def _find_candidate_lines(
    texts: DataFrame, match: LineMatchSettings, work: Workspace
) -> DataFrame:
    """Find each document's lines that share a segment, setting ``near`` if the contents differ."""
    schema = f"{DOC_KEY}, line int, content bigint, segment bigint"
    segments = work.keep(
        map_text_batches(texts, partial(_hash_segments, match), schema)
    )
    shared_segments = aggregate(
        segments, ["segment"], n="count(*)", near="min(content) != max(content)"
    )
    shared_segments = work.keep(shared_segments.filter("n > 1").drop("n"))
    lines = aggregate(
        segments.join(shared_segments, "segment"), ["doc_key", "line"], near="max(near)"
    )
    return aggregate(
        lines, ["doc_key"], suspects="sort_array(collect_list((line, near)))"
    )


def _hash_segments(match: LineMatchSettings, batch: pa.RecordBatch) -> Columns:
    lines, counts = _split_lines(batch["text"])
    words = Words.of(lines)
    hasher = _PolynomialHasher(words)
    line_idx, segment_idx, start, size = map(
        np.concatenate, zip(*_segment_spans(words.counts, match))
    )
    start = start + words.bounds[line_idx]
    segment_hash = mix(
        hasher.of(start, start + size) + segment_idx.view(np.uint64)
    ).view(np.int64)
    line_hash = hasher.of(words.bounds[line_idx], words.bounds[line_idx + 1]).view(
        np.int64
    )
    return (
        batch["doc_key"].take(lengths_to_run_ids(counts)[line_idx]),
        concat_ranges(0, counts)[line_idx],
        line_hash,
        segment_hash,
    )


def _segment_spans(
    lengths: np.ndarray, match: LineMatchSettings
) -> Iterator[Sequence[np.ndarray]]:
    """Yield the line index, segment index, offset and size of each segment used as a blocking key.

    Segments are sized for the shorter line of a pair. The first and last are anchored to the ends
    of the line, and interior segments may be shifted by edits. A short line is a single segment.
    """
    edits = match.max_edits
    short_lines = np.flatnonzero((lengths > 0) & (lengths < match.min_words))
    yield np.broadcast_arrays(short_lines, edits + 1, 0, lengths[short_lines])

    prev_sizes = np.zeros_like(lengths)
    for shorter_lengths in (lengths - n for n in range(edits + 1)):
        # Round sizes down to two significant bits so lines of similar length usually share a size.
        sizes = shorter_lengths // (edits + 1)
        dropped_bits = np.maximum(np.frexp(sizes)[1] - 2, 0)
        sizes = sizes >> dropped_bits << dropped_bits
        line_idx = np.flatnonzero(
            (shorter_lengths >= match.min_words) & (sizes != prev_sizes)
        )
        size = sizes[line_idx]
        last_offset = (lengths - sizes)[line_idx]
        prev_sizes = sizes
        yield np.broadcast_arrays(line_idx, edits, last_offset, size)
        for segment_idx in range(edits):
            for shift in range(-edits, edits + 1) if segment_idx else [0]:
                yield np.broadcast_arrays(
                    line_idx,
                    segment_idx,
                    np.clip(segment_idx * size + shift, 0, last_offset),
                    size,
                )


def _extract_candidate_lines(batch: pa.RecordBatch) -> Columns:
    lines, counts = _split_lines(batch["text"])
    line_numbers, near_flags = batch["suspects"].flatten().flatten()
    row_idx = lengths_to_run_ids(batch["suspects"].value_lengths().to_numpy())
    candidates = lines.take(
        (np.cumsum(counts) - counts)[row_idx] + line_numbers.to_numpy()
    ).cast(pa.binary())
    locations = pa.StructArray.from_arrays(
        [batch["doc_key"].take(row_idx), line_numbers], ["doc_key", "line"]
    )
    return (
        locations,
        near_flags,
        [b" ".join(line.split()) for line in candidates.to_pylist()],
    )


def _find_near_duplicates(
    lines: DataFrame, match: LineMatchSettings, work: Workspace
) -> DataFrame:
    """Return the ``place`` of each line that matches an earlier one. ``lines`` must be distinct."""

    @arrow_udf("boolean")
    def is_near_duplicate(left: pa.Array, right: pa.Array) -> pa.Array:
        words = (
            (line.split(" ") for line in side.to_pylist()) for side in (left, right)
        )
        return pa.array(
            [within_edit_distance(*pair, match.max_edits) for pair in zip(*words)],
            pa.bool_(),
        )

    schema = f"{_LOCATION_FIELD}, variant bigint, deleted bigint"
    variants = work.keep(
        map_text_batches(
            lines, partial(_hash_deletion_variants, match.max_edits), schema
        )
    )
    shared_variants = work.keep(
        aggregate(variants, ["variant"], n="count(*)").filter("n > 1")
    )
    variants = work.keep(variants.join(shared_variants, "variant", "left_semi"))
    representatives = work.keep(
        aggregate(variants, ["variant", "deleted"], leader="min(place)")
    )
    pairs = variants.join(representatives, "variant").filter("leader < place")
    pairs = pairs.select("place", "leader").distinct().join(lines, "place")
    pairs = pairs.join(lines.selectExpr("place AS leader", "text AS earlier"), "leader")
    return work.keep(
        pairs.select("place", is_near_duplicate("text", "earlier").alias("hit"))
    ).filter("hit")


def _hash_deletion_variants(edits: int, batch: pa.RecordBatch) -> Columns:
    """Hash every variant with up to ``edits`` words deleted, and separately its deleted positions."""
    words = Words.of(batch["text"])
    hasher = _PolynomialHasher(words)
    line_idx = np.arange(len(batch))
    start = words.bounds[:-1]
    variants = []
    prefix_hash, deletion_hash = np.zeros((2, len(batch)), np.uint64)
    for n_deleted in range(edits + 1):
        offset = start - words.bounds[line_idx] - n_deleted
        end = words.bounds[line_idx + 1]
        variants.append(
            (line_idx, mix(prefix_hash + hasher.of(start, end, offset)), deletion_hash)
        )
        if n_deleted < edits:
            parent = lengths_to_run_ids(end - start)
            deleted_idx = concat_ranges(start, end - start)
            prefix_hash = prefix_hash[parent] + hasher.of(
                start[parent], deleted_idx, offset[parent]
            )
            line_idx = line_idx[parent]
            start = deleted_idx + 1
            deletion_hash = deletion_hash[parent] * _HASH_BASE + (
                start - words.bounds[line_idx]
            ).view(np.uint64)
    line_idx, variant_hash, deletion_hash = map(np.concatenate, zip(*variants))
    return (
        batch["place"].take(line_idx),
        variant_hash.view(np.int64),
        deletion_hash.view(np.int64),
    )


def _remove_lines(batch: pa.RecordBatch) -> Columns:
    rows = []
    for text, removed_lines in zip(
        batch["text"].to_pylist(), batch["removed"].to_pylist()
    ):
        lines, removed_set = text.split("\n"), set(removed_lines or ())
        deduplicated_text = "\n".join(
            line
            for line_number, line in enumerate(lines)
            if line_number not in removed_set
        )
        rows.append((len(lines), removed_lines or [], deduplicated_text))
    return batch["doc_id"], *zip(*rows)
