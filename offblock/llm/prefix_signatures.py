"""Prefix signatures with token combinations for a Jaccard similarity join (Wang et al., 2016).

Tokens are ordered by corpus frequency and split into frequency classes. Rare tokens are signatures
on their own, while frequent tokens are combined into pairs and the most frequent into triples,
which are far more selective. Each class is hash-partitioned into groups, and combinations are only
formed within a group.

A set that shares none of another set's k-combinations in a group contains at most k - 1 of that
set's tokens in the group. The prefix is therefore extended until any set sharing none of its
signatures would be missing too many tokens to reach the threshold.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from offblock.llm.arrays import mix, lengths_to_run_ids, concat_ranges, find_run_starts

# Maximum token frequency for single-token signatures and for pair signatures, respectively.
CLASS_LIMITS = (64, 1024)


def compute_signatures(
    tokens: np.ndarray,
    frequencies: np.ndarray,
    threshold: Fraction,
    class_limits: tuple[int, ...] = CLASS_LIMITS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the signatures of a sorted set of token hashes, and a mismatch count for each.

    Two sets with Jaccard similarity of at least ``threshold`` share a signature. At their first
    shared signature, each set's mismatch count is a lower bound on its tokens absent from the other.
    """
    size = len(tokens)
    min_overlap = _min_overlap(len(tokens), threshold)
    prefix_length = min(size, size - min_overlap + 1)
    order = np.argsort(frequencies, kind="stable")
    if not size or frequencies[order[prefix_length - 1]] <= class_limits[0]:
        return tokens[order[:prefix_length]], np.arange(prefix_length)

    # Both sets in a pair must use the grouping of the smaller one, which has >= `min_overlap` tokens.
    arities = 1 + np.searchsorted(class_limits, frequencies[order])
    min_bits, max_bits = (
        _group_bits(n, threshold, len(class_limits)) for n in (min_overlap, size)
    )
    results = [
        _combine_tokens(tokens[order], arities, bits, prefix_length)
        for bits in range(min_bits, max_bits + 1)
    ]
    signatures, mismatches = map(np.concatenate, zip(*results))
    order = np.lexsort((mismatches, signatures))
    distinct_idx = order[find_run_starts(signatures[order])]
    return signatures[distinct_idx], mismatches[distinct_idx]


def parity_bitmap(tokens: np.ndarray) -> bytes:
    """Build a bitmap of the token count parity per hash bucket, using two to four bits per token."""
    n_bits = max(64, 1 << (2 * len(tokens)).bit_length())
    counts = np.bincount((tokens & n_bits - 1).view(np.int64), minlength=n_bits)
    return np.packbits(counts & 1, bitorder="little").tobytes()


def symmetric_difference_lower_bound(left: bytes, right: bytes) -> int:
    """Return a lower bound on the size of two sets' symmetric difference, given their bitmaps."""
    shorter, longer = sorted((left, right), key=len)
    diff_bits = int.from_bytes(shorter)
    for start in range(0, len(longer), len(shorter)):
        diff_bits ^= int.from_bytes(longer[start : start + len(shorter)])
    return diff_bits.bit_count()


def _min_overlap(size: int, threshold: Fraction) -> int:
    return -(-size * threshold.numerator // threshold.denominator)


def _group_bits(size: int, threshold: Fraction, n_combination_classes: int) -> int:
    """Return log2 of the groups per class, or -1 if the set is too small to extend its prefix.

    The number of groups grows with the prefix length, so each group holds only a few tokens.
    """
    min_overlap = _min_overlap(size, threshold)
    extension_per_group = n_combination_classes * (n_combination_classes + 1) // 2
    return (
        min(
            size - min_overlap + 1, (min_overlap - 1) // extension_per_group
        ).bit_length()
        - 1
    )


def _combine_tokens(
    tokens: np.ndarray, arities: np.ndarray, group_bits: int, prefix_length: int
) -> tuple[np.ndarray, np.ndarray]:
    if group_bits < 0:
        return tokens[:prefix_length], np.arange(prefix_length)
    groups = arities << group_bits | (tokens & (1 << group_bits) - 1).view(np.int64)
    group_order = np.argsort(groups, kind="stable")
    rank_in_group = concat_ranges(
        0, np.diff(find_run_starts(groups[group_order]), append=len(tokens))
    )
    completes_signature = np.empty(len(tokens), bool)
    completes_signature[group_order] = rank_in_group >= arities[group_order] - 1
    mismatches = (np.cumsum(completes_signature) - completes_signature)[group_order]

    # Build combinations from each prefix token, adding one earlier token of its group per iteration.
    tokens = tokens[group_order]
    arities = arities[group_order]
    last_idx = current_idx = np.flatnonzero(mismatches < prefix_length)
    signatures, results = tokens[current_idx], []
    for arity in range(1, arities.max() + 1):
        is_complete = arities[last_idx] == arity
        results.append((signatures[is_complete], mismatches[last_idx[is_complete]]))
        n_choices = np.where(is_complete, 0, rank_in_group[current_idx])
        parent_idx = lengths_to_run_ids(n_choices)
        current_idx = concat_ranges(current_idx - n_choices, n_choices)
        signatures = mix(signatures[parent_idx]) ^ tokens[current_idx]
        last_idx = last_idx[parent_idx]
    return tuple(map(np.concatenate, zip(*results)))
