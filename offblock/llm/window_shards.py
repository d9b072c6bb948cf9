"""Partition a corpus into small shards so that identical text windows are always co-located.

A per-shard index only finds duplicates within its shard, so the corpus is partitioned by content:

1. Each window's anchor is its minimizer: the seed (a shorter n-gram) with the lowest hash.
   Identical windows have the same anchor, and adjacent windows usually do too. If an anchor
   occurs once in the corpus, its windows are unique and their text is never sent to a shard.
2. All windows with a shared anchor go to the shard of one text block containing that anchor. A
   repeated passage is therefore shuffled as a few long chunks, not many short overlapping ones.
3. Identical chunks are deduplicated, map-side too, keeping the earliest one and a copy count.
4. Oversized shards are re-anchored with longer seeds, up to the full window length. This splits
   a hot passage by its surrounding context without dropping data.

Hashes are only used for partitioning. The caller's ``judge`` compares windows by their text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from offblock.llm.arrays import (
    Bytes,
    Words,
    flatten_texts,
    hash_ngrams,
    lengths_to_run_ids,
    concat_ranges,
    find_run_starts,
)
from offblock.llm.batches import Columns, map_partitions, map_text_batches
from offblock.llm.documents import DOC_KEY, stored_steps
from offblock.operators.frames import aggregate, union_all
from offblock.sources.scratch import Workspace, materialize

MAX_SHARD_BYTES = 2 << 20
_SHARD_BATCH_BYTES = 512 << 10
_POSITION_MASK = np.uint64(2**32 - 1)
_ANCHORS_SCHEMA = f"{DOC_KEY}, first int, end int, anchor bigint, hits int"
_CHUNKS_SCHEMA = f"shard bigint, {DOC_KEY}, first int, copies bigint, text binary"
_RANGES_SCHEMA = f"{DOC_KEY}, first int, end int"

# Takes a batch of chunks (doc_key, first window, copy count and text). Returns the window ranges
# to retain, as the chunk's row index and the start and end offsets within that chunk.
WindowFilter = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Windows:
    """Window ``length``, anchor ``seed`` length and sharding ``block`` size, in ``units``."""

    units: type[Bytes] | type[Words]
    length: int
    seed: int
    block: int


def find_duplicate_windows(
    texts: DataFrame,
    windows: Windows,
    judge: WindowFilter,
    max_shard_bytes: int = MAX_SHARD_BYTES,
) -> DataFrame:
    """Return ``doc_key`` and ``edges`` for each document with windows that ``judge`` rejects.

    ``edges`` holds the start and end offsets of each rejected range, in ascending order.
    """
    if not 0 < windows.seed <= windows.length:
        raise ValueError("A window must be at least one unit long.")
    with stored_steps(texts.sparkSession, "windows") as workspace:
        shared_runs = workspace.keep(_find_shared_runs(texts, windows, workspace))
        chunks = map_text_batches(
            texts.join(shared_runs, "doc_key"),
            partial(_extract_run_chunks, windows),
            _CHUNKS_SCHEMA,
        )
        chunks = _split_oversized_shards(chunks, windows, max_shard_bytes, workspace)
        by_shard = chunks.repartition("shard").sortWithinPartitions("shard")
        retained = map_partitions(
            by_shard, partial(_filter_shard_windows, judge), _RANGES_SCHEMA
        )

        # Retained ranges lie within shared runs, so edges with an odd count bound the difference.
        ranges = (
            shared_runs.selectExpr("doc_key", "inline(runs)")
            .drop("shard")
            .unionByName(retained)
        )
        edges = ranges.selectExpr("doc_key", "explode(array(first, end)) AS edge")
        edges = aggregate(edges, ["doc_key", "edge"], n="count(*)").filter("n % 2 = 1")
        edges = aggregate(edges, ["doc_key"], edges="sort_array(collect_list(edge))")
        return materialize(edges, "repeats")


def covered_spans(edges: list[int] | None, window_length: int) -> list[tuple[int, int]]:
    """Convert the window ranges in ``edges`` to unit spans, merging any that overlap or touch."""
    spans: list[tuple[int, int]] = []
    for start, end in zip(edges[::2], edges[1::2]) if edges else ():
        if spans and start <= spans[-1][1]:
            start = spans.pop()[0]
        spans.append((start, end + window_length - 1))
    return spans


def _find_shared_runs(
    texts: DataFrame, windows: Windows, workspace: Workspace
) -> DataFrame:
    """Return each document's ``runs`` of windows with a repeated anchor, each with its shard."""

    def find_anchors(batch: pa.RecordBatch) -> Columns:
        row, *run_columns = _find_anchor_runs(
            windows.units.of(batch["text"]), windows.length, windows.seed
        )
        return batch["doc_key"].take(row), *run_columns

    anchors = workspace.keep(map_text_batches(texts, find_anchors, _ANCHORS_SCHEMA))
    block_expr = f"xxhash64(doc_key, first div {windows.block})"
    anchor_shards = aggregate(
        anchors, ["anchor"], n="sum(hits)", shard=f"min({block_expr})"
    )
    anchor_shards = workspace.keep(anchor_shards.filter("n > 1").drop("n"))
    runs_expr = "sort_array(collect_set(struct(first, end, shard)))"
    return aggregate(anchors.join(anchor_shards, "anchor"), ["doc_key"], runs=runs_expr)


def _find_anchor_runs(
    units: Bytes | Words, window_length: int, seed: int
) -> tuple[np.ndarray, ...]:
    """Return the row, start, end, anchor and occurrence count of each same-anchor window run."""
    seed_hashes = hash_ngrams(units.hashes(), seed)
    minimizers = seed_hashes & ~_POSITION_MASK | np.arange(
        len(seed_hashes), dtype=np.uint64
    )
    covered = 1
    seeds_per_window = window_length - seed + 1
    while covered < seeds_per_window:
        step = min(covered, seeds_per_window - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step

    doc_starts = units.bounds[:-1]
    doc_ends = units.bounds[1:] - window_length + 1
    is_boundary = np.zeros(len(minimizers) + 1, bool)
    is_boundary[1:-1] = minimizers[1:] != minimizers[:-1]
    is_boundary[doc_starts[doc_ends > doc_starts]] = is_boundary[
        doc_ends[doc_ends > doc_starts]
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    row = np.searchsorted(units.bounds, boundaries[:-1], "right") - 1
    valid_runs = np.flatnonzero(boundaries[:-1] < doc_ends[row])
    row = row[valid_runs]
    start = boundaries[valid_runs]
    end = boundaries[valid_runs + 1]
    anchor = seed_hashes[minimizers[start] & _POSITION_MASK].view(np.int64)
    return _merge_adjacent_runs(
        row, start - doc_starts[row], end - doc_starts[row], anchor
    )


def _merge_adjacent_runs(
    row: np.ndarray, start: np.ndarray, end: np.ndarray, key: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge adjacent runs with the same row and key, and append a count of the runs merged."""
    gap_counts = np.cumsum(start != np.roll(end, 1))
    group_starts = find_run_starts(row, key, gap_counts)
    sizes = np.diff(group_starts, append=len(row))
    return (
        row[group_starts],
        start[group_starts],
        end[group_starts + sizes - 1],
        key[group_starts],
        sizes,
    )


def _extract_run_chunks(windows: Windows, batch: pa.RecordBatch) -> Columns:
    runs = (batch["runs"].value_lengths(), *batch["runs"].flatten().flatten())
    counts, *runs = (column.to_numpy() for column in runs)
    runs = _merge_adjacent_runs(lengths_to_run_ids(counts), *runs)[:4]
    row, start, shard, text = _build_chunks(
        windows.units.of(batch["text"]), windows, *runs
    )
    return shard, batch["doc_key"].take(row), start, np.ones(len(row), np.int64), text


def _reshard_chunks(windows: Windows, seed: int, batch: pa.RecordBatch) -> Columns:
    units = windows.units.of(batch["text"])
    runs = _find_anchor_runs(units, windows.length, seed)[:4]
    row, start, shard, text = _build_chunks(units, windows, *runs)
    start = start + batch["first"].to_numpy()[row]
    return shard, batch["doc_key"].take(row), start, batch["copies"].take(row), text


def _build_chunks(
    units: Bytes | Words,
    windows: Windows,
    row: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    shard: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """Split runs into chunks of up to ``block`` windows and return (row, start, shard, text)."""
    chunk_counts = -((start - end) // windows.block)
    run_ids = lengths_to_run_ids(chunk_counts)
    start = start[run_ids] + windows.block * concat_ranges(0, chunk_counts)
    end = np.minimum(start + windows.block, end[run_ids]) + windows.length - 1
    offset = units.bounds[row[run_ids]]
    return (
        row[run_ids],
        start,
        shard[run_ids],
        units.passages(offset + start, offset + end),
    )


def _split_oversized_shards(
    chunks: DataFrame, windows: Windows, max_bytes: int, workspace: Workspace
) -> DataFrame:
    """Deduplicate chunks and split shards over ``max_bytes`` using progressively longer seeds."""

    def deduplicate(df: DataFrame) -> DataFrame:
        earliest_expr = "min(struct(doc_key, first))"
        df = aggregate(
            df, ["shard", "text"], earliest=earliest_expr, copies="sum(copies)"
        )
        return workspace.keep(df.select("shard", "earliest.*", "copies", "text"))

    within_limit, chunks = [], deduplicate(chunks)
    for seed in (
        (2 * windows.length + 2) // 3,
        (9 * windows.length + 9) // 10,
        windows.length,
    ):
        shard_sizes = aggregate(chunks, ["shard"], size="sum(length(text))")
        oversized_shards = workspace.keep(
            shard_sizes.filter(f"size > {max_bytes}").drop("size")
        )
        if oversized_shards.isEmpty():
            break
        within_limit.append(chunks.join(oversized_shards, "shard", "left_anti"))
        to_reshard = chunks.join(oversized_shards, "shard", "left_semi")
        chunks = deduplicate(
            map_text_batches(
                to_reshard, partial(_reshard_chunks, windows, seed), _CHUNKS_SCHEMA
            )
        )
    return union_all([*within_limit, chunks])


def _filter_shard_windows(
    judge: WindowFilter, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for chunks in _rebatch_by_shard(batches):
        row, start, end = judge(chunks)
        offset = chunks["first"].to_numpy()[row]
        yield chunks["doc_key"].take(row), offset + start, offset + end


def _rebatch_by_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch chunks sorted by shard so small shards share an index and no shard is split."""
    pending = []
    for batch in filter(len, batches):
        chunks = pa.concat_batches([*pending, batch])
        shard_starts = find_run_starts(chunks["shard"].to_numpy())
        boundaries = shard_starts[
            find_run_starts(
                flatten_texts(chunks["text"])[1][shard_starts] // _SHARD_BATCH_BYTES
            )
        ].tolist()
        yield from (chunks[start:end] for start, end in zip(boundaries, boundaries[1:]))
        pending = [chunks[boundaries[-1] :]]
    yield from pending
