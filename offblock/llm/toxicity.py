"""A toxicity classifier: a bidirectional GRU with attention pooling over overlapping windows.

Each word is represented by the sum of its own embedding and those of its prefix and suffix
character n-grams, so the model generalises to inflections missing from the training data.
A text's score is the maximum over its windows. Labels apply to whole texts, so training
backpropagates each text's error through its highest-scoring window.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from offblock.llm import gru
from offblock.llm.arrays import (
    Words,
    to_binary_array,
    flatten_texts,
    mix,
    lengths_to_offsets,
    lengths_to_run_ids,
    pack_uint64,
    concat_ranges,
    find_run_starts,
    sigmoid,
    iter_text_slices,
)
from offblock.llm.batches import SLICE_BYTES
from offblock.llm.labelled import LabelledSample, fit_on_sample

_AFFIX_BYTES = range(3, 9)
_WINDOWS_PER_PASS = 512
_KEY_RANGES = 16
# About 1 in 5,000 features exceeds this critical value by chance.
_G_TEST_THRESHOLD = 13.7


@dataclass(frozen=True)
class ToxicitySettings:
    """Training sample limits (``max_rows``, ``max_bytes``) and model hyperparameters.

    A window spans about a paragraph, so it can combine weak signals that alone would be noise.
    """

    max_rows: int = 6_000
    max_bytes: int = 16 << 20
    window: int = 128
    stride: int = 96
    vocabulary: int = 20_000
    embedding: int = 8
    hidden: int = 8
    steps: int = 200
    batch: int = 24
    learning_rate: float = 0.015
    embedding_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class _Windows:
    """Sliding windows for a batch of texts. Text ``t`` has windows ``bounds[t]:bounds[t + 1]``.

    ``inputs`` has one column of embedding indices per distinct word, plus a final padding column.
    ``words`` has one column per window, holding column indices into ``inputs``.
    """

    inputs: np.ndarray
    words: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A sliding-window toxicity classifier.

    ``embeddings`` has one row per ``vocabulary`` key, then a zero row for unknown features.
    """

    vocabulary: np.ndarray
    embeddings: np.ndarray
    network: gru.Parameters
    window: int
    stride: int

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum window probability. Texts without words score as padding."""
        windows = self._windows(texts)
        logits = self._logits(self._embed(windows.inputs), windows.words)
        return sigmoid(
            np.maximum.reduceat(logits, windows.bounds[:-1]).astype(np.float64)
        )

    def learn(
        self, texts: pa.Array, labels: np.ndarray, learning_rate: float
    ) -> gru.Parameters:
        """Update the embeddings by SGD on the mean loss and return the network's gradients."""
        windows = self._windows(texts)
        vectors = self._embed(windows.inputs)
        logits = self._logits(vectors, windows.words)
        top_windows = [
            start + logits[start:end].argmax()
            for start, end in pairwise(windows.bounds)
        ]
        word_ids = windows.words[:, top_windows]
        trace = gru.forward(self.network, vectors[word_ids].mT, training=True)
        d_logits = (sigmoid(trace.logits) - labels) / len(labels)
        gradients, d_vectors = gru.backward(self.network, trace, d_logits)
        np.subtract.at(
            self.embeddings, windows.inputs[:, word_ids], learning_rate * d_vectors.mT
        )
        self.embeddings[-1] = 0
        return gradients

    def _windows(self, texts: pa.Array) -> _Windows:
        keys, word_ids, bounds = _extract_word_features(texts)
        oov_id = len(self.vocabulary)
        feature_ids = (
            pc.index_in(keys.ravel(), pa.array(self.vocabulary))
            .fill_null(oov_id)
            .to_numpy()
        )
        inputs = np.pad(
            feature_ids.reshape(keys.shape), ((0, 0), (0, 1)), constant_values=oov_id
        )

        counts = 1 + -(-np.maximum(np.diff(bounds) - self.window, 0) // self.stride)
        text_ids = lengths_to_run_ids(counts)
        positions = (
            bounds[text_ids]
            + self.stride * concat_ranges(0, counts)
            + np.arange(self.window)[:, None]
        )
        words = np.append(word_ids, keys.shape[1])[
            np.where(positions < bounds[text_ids + 1], positions, -1)
        ]
        return _Windows(inputs, words, lengths_to_offsets(counts))

    def _embed(self, inputs: np.ndarray) -> np.ndarray:
        return sum(self.embeddings.take(feature_ids, axis=0) for feature_ids in inputs)

    def _logits(self, vectors: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        batches = np.array_split(
            word_ids, 1 + word_ids.shape[1] // _WINDOWS_PER_PASS, axis=1
        )
        sequences = (
            np.ascontiguousarray(vectors.take(batch, axis=0).mT) for batch in batches
        )
        return np.concatenate(
            [gru.forward(self.network, batch).logits for batch in sequences]
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train on a bounded sample of the labelled documents (see ``labelled.fit_on_sample``).

    If either class is missing, the model predicts the smoothed positive rate for every text, or
    0.5 if there are no labels. Apply the model with ``score_documents``.
    """
    fit_fn = partial(fit, settings=settings)
    limits = (settings.max_rows, settings.max_bytes)
    return ToxicityModel(
        **fit_on_sample(fit_fn, docs, labels, label, *limits, settings.seed)
    )


def fit(
    sample: LabelledSample, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    if not 0 < settings.stride <= settings.window:
        raise ValueError("Windows must advance, and leave no gaps.")
    rng = np.random.default_rng(settings.seed)
    vocabulary, log_ratios = _select_significant_features(sample, settings.vocabulary)
    embeddings = np.zeros((len(vocabulary) + 1, settings.embedding), np.float32)
    embeddings[:-1, 0] = log_ratios
    network = gru.init_parameters(settings.embedding, settings.hidden, rng)
    model = ToxicityModel(
        vocabulary, embeddings, network, settings.window, settings.stride
    )

    num_clean, num_toxic = np.bincount(sample.labels, minlength=2)
    network["bias"] += np.log((num_toxic + 1) / (num_clean + 1))
    if not num_clean or not num_toxic:
        network["output"] *= 0
        return model

    optimiser = gru.Adam(network)
    batches = np.resize(
        np.arange(num_clean + num_toxic), (settings.steps, settings.batch)
    )
    for indices, lr_scale in zip(batches, np.linspace(1, 0.1, settings.steps).tolist()):
        texts = sample.texts.take(indices)
        labels = sample.labels[indices]
        gradients = model.learn(texts, labels, lr_scale * settings.embedding_rate)
        optimiser.step(gradients, lr_scale * settings.learning_rate)
    network["bias"] += sample.prior_shift
    return model


def _extract_word_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowercase texts, split on whitespace and punctuation, and hash each word and its affixes.

    Returns one column of feature keys per distinct word, the column index of each word
    occurrence, and the word offsets of each text.
    """
    translation_table = np.arange(256, dtype=np.uint8)
    translation_table[list(string.punctuation.encode())] = ord(" ")
    data, offsets = flatten_texts(pc.utf8_lower(texts))
    words = Words.of(to_binary_array(translation_table.take(data), offsets))
    dict_array = pa.array(words.hashes()).dictionary_encode()
    word_ids = dict_array.indices.to_numpy()
    occurrence_idx = np.empty(len(dict_array.dictionary), np.int64)
    occurrence_idx[word_ids] = np.arange(len(word_ids))

    starts = words.starts[occurrence_idx]
    ends = words.ends[occurrence_idx]
    lengths = np.minimum(ends - starts, 8)
    prefixes = pack_uint64(words.data, starts, lengths)
    suffixes = pack_uint64(words.data, ends - lengths, lengths) << (
        64 - 8 * lengths
    ).view(np.uint64)
    keys = [dict_array.dictionary.to_numpy()]
    for size in _AFFIX_BYTES:
        keys += [prefixes << (64 - 8 * size), suffixes >> (64 - 8 * size)]
    return (
        mix(np.stack(keys) ^ mix(np.arange(len(keys)))[:, None]),
        word_ids,
        words.bounds,
    )


def _select_significant_features(
    sample: LabelledSample, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select features with a G-test and return their keys and scaled log-count ratios.

    Dropping insignificant features keeps the network from overfitting to rare words, which would
    cause false positives on long texts. The ratio compares a feature's observed and expected
    counts in toxic texts, less a margin for sampling noise. Using it to initialise one embedding
    dimension (Li et al., 2017) lets training select the relevant windows from the first step.
    """
    keys, toxic_counts, total_counts = _count_document_frequencies(sample)
    toxic_rate = (toxic_counts.sum() + 1) / (total_counts.sum() + 2)
    clean_counts = total_counts - toxic_counts
    g_statistic = sum(
        2 * observed * np.log(np.maximum(observed, 1) / (rate * total_counts))
        for observed, rate in (
            (toxic_counts, toxic_rate),
            (clean_counts, 1 - toxic_rate),
        )
    )
    selected = np.argsort(-g_statistic, kind="stable")[:max_features]
    selected = selected[g_statistic[selected] > _G_TEST_THRESHOLD]
    expected = (clean_counts[selected] + 1) * toxic_rate / (1 - toxic_rate)
    lower_bound = toxic_counts[selected] - 1.5 * np.sqrt(toxic_counts[selected])
    return keys[selected], 0.1 * np.log(np.maximum(lower_bound / (2 * expected), 1))


def _count_document_frequencies(sample: LabelledSample) -> tuple[np.ndarray, ...]:
    """Return feature keys found in multiple texts, with their toxic and total document counts."""
    range_bounds = np.arange(1, _KEY_RANGES, dtype=np.uint64) * (2**64 // _KEY_RANGES)
    keys_by_doc = []
    for text_slice in iter_text_slices(sample.texts, SLICE_BYTES):
        keys, word_ids, bounds = _extract_word_features(sample.texts[text_slice])
        for start, end in pairwise(bounds):
            doc_keys = np.sort(keys[:, word_ids[start:end]], axis=None)
            doc_keys = doc_keys[find_run_starts(doc_keys)]
            keys_by_doc.append(np.split(doc_keys, doc_keys.searchsorted(range_bounds)))

    frequencies = [(np.empty(0, np.uint64), np.empty(0), np.empty(0))]
    for range_keys in zip(*keys_by_doc):
        dict_array = pa.array(np.concatenate(range_keys)).dictionary_encode()
        labels = np.repeat(sample.labels, list(map(len, range_keys)))
        toxic_counts, total_counts = np.bincount(
            dict_array.indices, labels
        ), np.bincount(dict_array.indices)
        frequencies.append(
            [
                col[total_counts > 1]
                for col in (np.array(dict_array.dictionary), toxic_counts, total_counts)
            ]
        )
    return tuple(map(np.concatenate, zip(*frequencies)))
