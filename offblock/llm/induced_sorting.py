"""Suffix arrays by induced sorting (SA-IS; Nong, Zhang and Chan, 2009) for one shard of text.

A text is an array of small non-negative integers terminated by a unique sentinel, 0.
"""

from __future__ import annotations

import numpy as np

from offblock.llm.arrays import lengths_to_offsets, concat_ranges, find_run_starts

# Induction is vectorised per bucket for alphabets up to this size. Larger alphabets have such
# small buckets that a plain loop is faster. Both implementations produce the same result.
_SMALL_ALPHABET_SIZE = 512
_COMPARISON_BATCH_SIZE = 1 << 21


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order, in linear time."""
    if len(text) == 1:
        return np.zeros(1, np.int64)
    is_s_type = _classify(text)
    is_lms = is_s_type & ~np.roll(is_s_type, 1)
    lms_positions = np.flatnonzero(is_lms)

    substring_order = _induced_sort(
        text, is_s_type, lms_positions[np.argsort(text[lms_positions], kind="stable")]
    )
    sorted_lms = substring_order[is_lms[substring_order]]
    ranks = _rank_lms_substrings(text, lms_positions, sorted_lms)
    if ranks.max() + 1 < len(ranks):
        sorted_lms = lms_positions[suffix_array(ranks)]
    suffixes = _induced_sort(text, is_s_type, sorted_lms)
    return suffixes[np.argsort(text[suffixes], kind="stable")]


def permuted_lcp(
    text: np.ndarray, suffixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's suffix array predecessor and their longest common prefix (LCP) length.

    If a position and its predecessor both continue the matching pair to their left, the LCP is one
    less than that pair's. Only the remaining, irreducible pairs are compared (Kärkkäinen et al., 2009).
    """
    predecessors = np.empty_like(suffixes)
    predecessors[suffixes] = np.roll(suffixes, 1)
    is_reducible = (predecessors[1:] == predecessors[:-1] + 1) & (
        text[:-1] == text[predecessors[:-1]]
    )
    irreducible = np.flatnonzero(~np.append(False, is_reducible)[:-1])
    match_ends = np.full(len(text), 0)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        text, irreducible, predecessors[irreducible]
    )
    match_ends[-1] = len(text) - 1
    return predecessors, np.maximum.accumulate(match_ends) - np.arange(len(text))


def _classify(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next suffix). A run of equal symbols has one type."""
    run_starts = find_run_starts(text)
    is_s_type_run = np.append(text[run_starts[:-1]] < text[run_starts[1:]], True)
    return np.repeat(is_s_type_run, np.diff(run_starts, append=len(text)))


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Return the sentinel, L-type and S-type suffixes, each type in the order induced by ``seeds``."""
    l_suffixes = _scan_buckets(text, ~is_s_type, seeds)
    s_suffixes = _scan_buckets(
        text.max() - text, np.append(is_s_type[:-1], False), l_suffixes[::-1]
    )
    return np.concatenate([[len(text) - 1], l_suffixes, s_suffixes[::-1]])


def _scan_buckets(
    text: np.ndarray, is_target_type: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Scan buckets in ascending order, enqueuing each preceding suffix that has the target type.

    Each bucket has slots for its suffixes of the target type, followed by its seeds.
    """
    alphabet_size = int(text.max()) + 1
    n_targets = np.bincount(text[is_target_type], minlength=alphabet_size)
    n_seeds = np.bincount(text[seeds], minlength=alphabet_size)
    bounds = lengths_to_offsets(n_targets + n_seeds)
    slots = np.zeros(bounds[-1], np.int64)
    slots[concat_ranges(bounds[:-1] + n_targets, n_seeds)] = seeds
    bucket_before = np.roll(np.where(is_target_type, text.astype(np.int32), -1), 1)
    fill = _fill_by_bucket if alphabet_size <= _SMALL_ALPHABET_SIZE else _fill_by_suffix
    slots = fill(slots, bounds, bucket_before)
    return slots[is_target_type[slots]]


def _fill_by_suffix(
    slots: np.ndarray, bounds: np.ndarray, bucket_before: np.ndarray
) -> np.ndarray:
    queue = memoryview(slots)
    tails = memoryview(bounds)
    buckets = memoryview(bucket_before)
    for suffix in queue:
        bucket = buckets[suffix]
        if bucket >= 0:
            tail = tails[bucket]
            queue[tail] = suffix - 1
            tails[bucket] = tail + 1
    return slots


def _fill_by_bucket(
    slots: np.ndarray, bounds: np.ndarray, bucket_before: np.ndarray
) -> np.ndarray:
    tails = bounds[:-1].copy()
    bucket_before = bucket_before.astype(np.int16)
    run_starts = find_run_starts(bucket_before)
    for bucket in np.flatnonzero(np.diff(bounds)):
        # Runs of one symbol induce into the same bucket, ordered by distance from the queued suffix.
        queued = slots[bounds[bucket] : tails[bucket]]
        run_ends = queued[bucket_before[queued] == bucket]
        lengths = (
            run_ends
            + 1
            - run_starts[np.searchsorted(run_starts, run_ends, "right") - 1]
        )
        offsets = concat_ranges(1, lengths)
        induced = (np.repeat(run_ends, lengths) - offsets)[
            np.argsort(offsets, kind="stable")
        ]
        slots[tails[bucket] : tails[bucket] + len(induced)] = induced

        suffixes = slots[bounds[bucket] : bounds[bucket + 1]]
        targets = bucket_before[suffixes]
        suffixes = suffixes[targets > bucket]
        targets = targets[targets > bucket]
        counts = np.bincount(targets, minlength=len(tails))
        slots[concat_ranges(tails, counts)] = (
            suffixes[np.argsort(targets, kind="stable")] - 1
        )
        tails += counts
    return slots


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Build the reduced text by ranking the substrings between leftmost S-type (LMS) positions."""
    lms_index = np.empty(len(text), np.int64)
    lms_index[lms_positions] = np.arange(len(lms_positions))
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[
        lms_index[sorted_lms]
    ]
    pairs = np.flatnonzero(lengths[1:] == lengths[:-1])
    left, right = (
        concat_ranges(sorted_lms[side], lengths[pairs]) for side in (pairs, pairs + 1)
    )
    differs = np.ones(len(lms_positions) - 1, bool)
    differs[pairs] = False
    differs[np.repeat(pairs, lengths[pairs])[text[left] != text[right]]] = True
    ranks = np.empty(len(lms_positions), np.int32)
    ranks[lms_index[sorted_lms]] = lengths_to_offsets(differs)
    return ranks


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute LCP lengths for pairs of distinct suffixes, comparing blocks of increasing width."""
    lengths = np.zeros(len(left), np.int64)
    pending = np.arange(len(left))
    width = 4
    padded = np.concatenate([text, np.zeros(len(text) + 8, text.dtype)])
    while len(pending):
        width = max(
            8, min(2 * width, len(text), _COMPARISON_BATCH_SIZE // len(pending))
        )
        blocks = np.lib.stride_tricks.sliding_window_view(padded, width)
        offsets = lengths[pending]
        differs = blocks[left[pending] + offsets] != blocks[right[pending] + offsets]
        first_mismatch = differs.argmax(axis=1)
        block_matches = (first_mismatch == 0) & ~differs[:, 0]
        lengths[pending] += np.where(block_matches, width, first_mismatch)
        pending = pending[block_matches]
    return lengths
