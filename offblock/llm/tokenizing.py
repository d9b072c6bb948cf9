"""Batch tokenization with a word-level cache, so each distinct word is encoded only once."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from offblock.llm.arrays import to_binary_array, flatten_texts, lengths_to_offsets

_WORD_CACHE_SIZE = 1 << 20
_WORDS_PER_CALL = 256
# Latin letters with an optional leading space, which the byte-level pre-tokenizer never splits.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"
# A byte-level vocabulary maps visible Latin-1 bytes to themselves and the rest to U+0100 onward.
_IS_VISIBLE = np.array(
    [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
)
_BYTE_TO_UNICODE = np.where(
    _IS_VISIBLE, range(256), 0xFF + np.cumsum(~_IS_VISIBLE)
).astype("<u2")
_NUL = chr(_BYTE_TO_UNICODE[0])
# Characters that terminate a run of letters.
_WORD_TERMINATORS = ",.!\n"


class BatchEncoder:
    """Batch encoder that exactly matches ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges a visible character with a following space, so texts are
    split at those boundaries and token ids are cached per word. Other tokenizers fall back to
    encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merger = Tokenizer(self._tokenizer.model)
        vocabulary = self._tokenizer.get_vocab()
        self._by_word = (
            _splits_at_spaces(self._tokenizer) and "".join(vocabulary).count(_NUL) == 1
        )
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._words = pa.array([], pa.large_binary())
        self._word_ids = _to_token_id_lists([0], [])

    @property
    def highest_id(self) -> int:
        return len(self._token_bytes) - 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        if not self._by_word:
            encoded = [
                _encode_text(self._tokenizer, text or "") for text in texts.to_pylist()
            ]
            return np.concatenate(encoded), lengths_to_offsets(list(map(len, encoded)))

        data, offsets = flatten_texts(texts)
        boundaries = _find_word_boundaries(data, offsets)
        num_cached = len(self._words)
        dict_array = pa.concat_arrays(
            [self._words, to_binary_array(data, boundaries)]
        ).dictionary_encode()
        word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(dict_array.dictionary[num_cached:])]
        )
        self._words = dict_array.dictionary[:_WORD_CACHE_SIZE]
        self._word_ids = word_ids[:_WORD_CACHE_SIZE]
        ids = word_ids.take(dict_array.indices[num_cached:])
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, using token byte lengths to recover word boundaries."""
        is_plain = pc.match_substring_regex(
            words.cast(pa.large_string()), _PLAIN_WORD_PATTERN
        )
        order = np.argsort(is_plain, kind="stable")
        words = words.take(order)
        plain_start = is_plain.false_count
        chunks = [
            *self._encode_fully(words[:plain_start]),
            *self._only_merge(words[plain_start:]),
        ]
        ids = np.concatenate([np.empty(0, np.uint32), *chunks])
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), flatten_texts(words)[1]
        )
        return _to_token_id_lists(offsets, ids).take(np.argsort(order))

    def _encode_fully(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Run the full tokenizer, batching adjacent words that cannot merge with each other."""
        data, offsets = flatten_texts(words)
        is_split = ~_is_word_boundary(data)[offsets]
        is_split[::_WORDS_PER_CALL] = True
        for text in (
            to_binary_array(data, offsets[is_split]).cast(pa.large_string()).to_pylist()
        ):
            yield _encode_text(self._tokenizer, text)

    def _only_merge(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Encode plain words joined by NUL bytes, skipping the slower pre-tokenization step."""
        data, offsets = flatten_texts(words)
        mapped_text = (
            _BYTE_TO_UNICODE[np.insert(data, offsets[1:], 0)]
            .tobytes()
            .decode("utf-16-le")
        )
        batch_starts = (offsets + np.arange(len(offsets)))[::_WORDS_PER_CALL].tolist()
        separator_id = self._tokenizer.token_to_id(_NUL)
        for start, end in pairwise([*batch_starts, len(mapped_text)]):
            ids = _encode_text(self._merger, mapped_text[start:end])
            yield ids[ids != separator_id]


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return np.array(encoding.ids, np.uint32)


def _to_token_id_lists(offsets: np.ndarray | list, ids: np.ndarray | list) -> pa.Array:
    return pa.LargeListArray.from_arrays(offsets, pa.array(ids, pa.uint32()))


def _splits_at_spaces(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer encodes words independently and preserves every byte."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(getattr(model, option, True) for option in unsupported_options)
        and all(
            tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
        )
        and all(
            token.content.isascii()
            and set(token.content).isdisjoint(" " + _WORD_TERMINATORS)
            and not (token.lstrip or token.rstrip)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _is_word_boundary(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets where the pre-tokenizer is guaranteed to split.

    It splits before a space that follows visible ASCII or U+00C0 to U+07FF, and before any of
    ``_WORD_TERMINATORS`` that follows an ASCII letter. False negatives only affect performance.
    """
    after_visible = np.zeros(len(data) + 1, bool)
    after_visible[1:] = (data > 0x20) & (data < 0x7F)
    after_visible[2:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = after_visible & np.append(data == ord(" "), False)
    is_terminator = np.any(
        [data[1:] == byte for byte in _WORD_TERMINATORS.encode()], axis=0
    )
    is_boundary[1:-1] |= is_terminator & ((data[:-1] | 0x20) - ord("a") < 26)
    return is_boundary


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_boundary = _is_word_boundary(data)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
