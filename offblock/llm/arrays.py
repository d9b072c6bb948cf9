"""NumPy building blocks that work on a whole batch of texts at once inside a task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_A = 0xBF58476D1CE4E5B9
_MIX_B = 0x94D049BB133111EB
_UINT64_MASK = np.uint64(2**64 - 1)


def mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of integers into evenly spread unsigned 64-bit values."""
    mixed = values.astype(np.uint64)
    mixed += _GOLDEN
    mixed ^= mixed >> 30
    mixed *= _MIX_A
    mixed ^= mixed >> 27
    mixed *= _MIX_B
    mixed ^= mixed >> 31
    return mixed


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs begins, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of some consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` of every pair, concatenated."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The first position and those at which any column differs from the position before."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and exclusive ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def hash_ngrams(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` values from each position on that has so many left."""
    hashes, covered = values.astype(np.uint64), 1
    while covered < width:
        step = min(covered, width - covered)
        longer = hashes[:-step] * pow(_GOLDEN, covered, 2**64)
        longer += hashes[step:]
        hashes, covered = longer, covered + step
    return mix(hashes)


def pack_uint64(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Up to the first eight bytes of some stretches of ``data``, as little-endian integers."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight_bytes = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return eight_bytes[starts] & _UINT64_MASK >> (8 * np.maximum(8 - lengths, 0)).view(
        np.uint64
    )


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and each text's offset in them. Null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_text_slices(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    """Consecutive slices of about ``slice_bytes``. A text is never cut, however long it is."""
    _, offsets = flatten_texts(texts)
    cuts = find_run_starts(offsets[:-1] // slice_bytes).tolist()
    return map(slice, cuts, [*cuts[1:], len(texts)])


@dataclass(frozen=True)
class Words:
    """The words of some texts, a word being a maximal run of anything but ASCII white space.

    Word ``w`` is ``data[starts[w]:ends[w]]``, and text ``t`` has the words from ``bounds[t]`` up
    to ``bounds[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> Words:
        """Split ``texts``; ``lower`` turns A-Z into a-z first."""
        data, offsets = flatten_texts(texts)
        if lower:
            data = data | ((data - ord("A") < 26).view(np.uint8) * 32)
        in_word = (data != ord(" ")) & (data - ord("\t") > 4)
        joined = np.zeros(len(data) + 1, bool)
        joined[1:-1] = in_word[1:] & in_word[:-1]
        joined[offsets] = False
        starts = np.flatnonzero(in_word & ~joined[:-1])
        ends = np.flatnonzero(in_word & ~joined[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, taken eight bytes at a time."""

        def load(at: np.ndarray, left: np.ndarray) -> np.ndarray:
            return mix(pack_uint64(self.data, at, left) + left.view(np.uint64) * _MIX_A)

        lengths = self.ends - self.starts
        hashes = load(self.starts, lengths)
        long = np.flatnonzero(lengths > 8)
        extra = (lengths[long] - 1) // 8
        word = np.repeat(long, extra)
        skipped = 8 * concat_ranges(1, extra)
        np.add.at(
            hashes, word, load(self.starts[word] + skipped, lengths[word] - skipped)
        )
        return hashes

    def passages(self, firsts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Non-empty ranges of words, each joined by single spaces."""
        content = self.data.tobytes()
        spans = zip(self.starts[firsts].tolist(), self.ends[ends - 1].tolist())
        return [b" ".join(content[start:end].split()) for start, end in spans]


@dataclass(frozen=True)
class Bytes:
    """The bytes of some texts, with the interface of ``Words``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Bytes:
        return cls(*flatten_texts(texts))

    def hashes(self) -> np.ndarray:
        return self.data

    def passages(self, firsts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        content = self.data.tobytes()
        return [
            content[first:end] for first, end in zip(firsts.tolist(), ends.tolist())
        ]
