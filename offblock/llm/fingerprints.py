"""Document fingerprinting with context-triggered piecewise hashing (Kornblum, 2006).

A rolling hash over the last seven bytes triggers a chunk boundary on average once per
``block size`` positions, so an edit only affects nearby boundaries. Each chunk adds one character
to a signature. A fingerprint is ``block size:signature:signature at twice the block size``. Two
fingerprints are compared by the edit distance of their signatures at a common block size.
"""

from __future__ import annotations

import re
import string
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from offblock.llm.arrays import flatten_texts, hash_ngrams, iter_text_slices
from offblock.llm.batches import SLICE_BYTES
from offblock.llm.documents import select_keyed_texts

_ROLLING_WINDOW_BYTES = 7
_MIN_BLOCK_SIZE = 3
_SIGNATURE_LENGTH = 64
# Require a common substring of this length to rule out chance matches between signatures.
_MIN_COMMON_SUBSTRING = 4
_ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
_FINGERPRINT_PATTERN = re.compile(r"([0-9]{1,18}):([^:]*):([^:]*)")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for every row, including duplicates and null ids.

    An empty corpus returns no rows, and extra columns are ignored.
    """
    return select_keyed_texts(docs).select(
        "doc_id", fingerprint("text").alias("fingerprint")
    )


def fingerprint(text: Column | str) -> Column:
    """Fingerprint the full text without truncation. Null and empty texts both return ``3::``."""

    @arrow_udf("string")
    def piecewise_hash(texts: pa.Array) -> pa.Array:
        slices = iter_text_slices(texts, SLICE_BYTES)
        return pa.array(
            [digest for row_slice in slices for digest in hash_texts(texts[row_slice])],
            pa.string(),
        )

    return piecewise_hash(text)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the similarity (0 to 1) of two fingerprints, or null if either is null or malformed."""

    @arrow_udf("double")
    def compare_hashes(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return pa.array(
            list(map(compare, left_batch.to_pylist(), right_batch.to_pylist())),
            pa.float64(),
        )

    return compare_hashes(left, right)


def hash_texts(texts: pa.Array) -> list[str]:
    data, offsets = flatten_texts(texts)
    rolling_hashes = hash_ngrams(data, _ROLLING_WINDOW_BYTES)
    content = data.tobytes()
    return [
        _hash_text(
            content[start:end],
            rolling_hashes[start : max(start, end - _ROLLING_WINDOW_BYTES)],
        )
        for start, end in pairwise(offsets.tolist())
    ]


def compare(left: str | None, right: str | None) -> float | None:
    """Score the similarity of two fingerprints: 1 if identical, 0 if they share no block size."""
    left_sigs = _parse_fingerprint(left)
    right_sigs = _parse_fingerprint(right)
    if not left_sigs or not right_sigs:
        return None
    if left == right:
        return 1.0
    shared_sizes = left_sigs.keys() & right_sigs.keys()
    return max(
        (
            _signature_similarity(left_sigs[size], right_sigs[size])
            for size in shared_sizes
        ),
        default=0.0,
    )


def edit_distance(left: str, right: str) -> int:
    """Compute the insertion/deletion edit distance using a bit-parallel LCS algorithm."""
    char_masks: dict[str, int] = {}
    for position, character in enumerate(left):
        char_masks[character] = char_masks.get(character, 0) | 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for character in right:
        matches = unmatched & char_masks.get(character, 0)
        unmatched = (unmatched + matches) | (unmatched - matches)
    return len(right) - len(left) + 2 * (unmatched & full_mask).bit_count()


def _hash_text(text: bytes, rolling_hashes: np.ndarray) -> str:
    """Choose a block size for the target signature length, then hash at that size and double it.

    Signatures are not truncated, so the end of a text contributes as much as its start.
    """

    def find_triggers(block_size: int) -> np.ndarray:
        return (rolling_hashes < 2**64 // block_size).nonzero()[0]

    size = _MIN_BLOCK_SIZE
    while size * _SIGNATURE_LENGTH < len(text):
        size *= 2
    while size > _MIN_BLOCK_SIZE and len(find_triggers(size)) < _SIGNATURE_LENGTH // 2:
        size //= 2
    while len(triggers := find_triggers(size)) >= 2 * _SIGNATURE_LENGTH:
        size *= 2
    return f"{size}:{_compute_signature(text, triggers)}:{_compute_signature(text, find_triggers(2 * size))}"


def _compute_signature(text: bytes, triggers: np.ndarray) -> str:
    boundaries = (
        [0, *(triggers + _ROLLING_WINDOW_BYTES).tolist(), len(text)] if text else []
    )
    return "".join(
        [
            _ALPHABET[zlib.crc32(text[start:end]) & 63]
            for start, end in pairwise(boundaries)
        ]
    )


def _parse_fingerprint(value: str | None) -> dict[int, str]:
    parts = _FINGERPRINT_PATTERN.fullmatch(value or "")
    return {int(parts[1]): parts[2], 2 * int(parts[1]): parts[3]} if parts else {}


def _signature_similarity(left: str, right: str) -> float:
    min_overlap = max(1, min(_MIN_COMMON_SUBSTRING, max(len(left), len(right)) // 4))
    if not any(
        left[i : i + min_overlap] in right for i in range(len(left) - min_overlap + 1)
    ):
        return 0.0
    return 1 - edit_distance(left, right) / (len(left) + len(right))
