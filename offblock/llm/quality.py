"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

N-grams are extracted from both words and word shapes. A shape encodes the case of the first letter,
any trailing punctuation, and whether the word repeats the previous one. Shape features let signals
such as all-caps text, symbol noise and repeated words generalise to out-of-vocabulary words.
Feature counts are normalised by word count, so text length does not affect the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from offblock.llm.arrays import (
    Words,
    mix,
    lengths_to_run_ids,
    sigmoid,
    iter_text_slices,
)
from offblock.llm.batches import SLICE_BYTES
from offblock.llm.labelled import LabelledSample, fit_on_sample


@dataclass(frozen=True)
class QualitySettings:
    """Limits on the labelled sample (``max_rows``, ``max_bytes``) and model hyperparameters."""

    max_rows: int = 8_000
    max_bytes: int = 32 << 20
    max_gram: int = 2
    buckets: int = 1 << 20
    epochs: int = 3
    alpha: float = 2.0
    beta: float = 0.5
    l1: float = 0.05
    l2: float = 0.01


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float
    max_gram: int

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return each text's predicted probability. A text with no words uses only the bias."""
        words = Words.of(texts)
        word_scores = self.weights[
            _hash_features(words, self.max_gram, len(self.weights))
        ].sum(axis=0)
        totals = np.bincount(lengths_to_run_ids(words.counts), word_scores, len(texts))
        return sigmoid(self.bias + totals / np.maximum(words.counts, 1))


class FtrlProximal:
    """Online logistic regression using follow-the-regularised-leader (McMahan et al., 2013)."""

    def __init__(self, size: int, settings: QualitySettings):
        self._settings = settings
        self._pull = np.zeros(size)
        self._squares = np.zeros(size)

    def weights(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the weights that minimise the regularised loss so far; most are exactly zero."""
        settings, z = self._settings, self._pull[indices]
        denominator = (
            settings.beta + np.sqrt(self._squares[indices])
        ) / settings.alpha + settings.l2
        return (np.clip(z, -settings.l1, settings.l1) - z) / denominator

    def learn(self, indices: np.ndarray, values: np.ndarray, label: int) -> None:
        """Update the model with one sparse example, given as ``values`` at unique ``indices``."""
        weights = self.weights(indices)
        old_sum_squares = self._squares[indices]
        gradient = (sigmoid(np.sum(weights * values)) - label) * values
        new_sum_squares = old_sum_squares + gradient**2
        sigma = (
            np.sqrt(new_sum_squares) - np.sqrt(old_sum_squares)
        ) / self._settings.alpha
        self._pull[indices] += gradient - sigma * weights
        self._squares[indices] = new_sum_squares


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Train on a bounded sample of the labelled documents, drawn by ``labelled.fit_on_sample``.

    If there are no usable labels, every text scores 0.5. Apply the model with ``score_documents``.
    """
    fit_fn = partial(fit, settings=settings)
    sample_limits = (settings.max_rows, settings.max_bytes)
    return QualityModel(**fit_on_sample(fit_fn, docs, labels, label, *sample_limits))


def fit(
    sample: LabelledSample, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    learner = FtrlProximal(settings.buckets + 1, settings)
    vectors = list(_sparse_vectors(sample.texts, settings))
    for _ in range(settings.epochs):
        for (indices, values), label in zip(vectors, sample.labels):
            learner.learn(indices.astype(np.intp), values, label)
    weights = learner.weights().astype(np.float32)
    return QualityModel(
        weights[:-1], float(weights[-1]) + sample.prior_shift, settings.max_gram
    )


def _sparse_vectors(
    texts: pa.Array, settings: QualitySettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's feature indices and values. The index after the last bucket is the bias."""
    for text_slice in iter_text_slices(texts, SLICE_BYTES):
        words = Words.of(texts[text_slice])
        features = _hash_features(words, settings.max_gram, settings.buckets).astype(
            np.int32
        )
        for start, end in pairwise(words.bounds):
            indices, counts = np.unique(features[:, start:end], return_counts=True)
            values = np.append(counts / max(end - start, 1), 1).astype(np.float32)
            yield np.append(indices, np.int32(settings.buckets)), values


def _hash_features(words: Words, max_gram: int, n_buckets: int) -> np.ndarray:
    """Return one column per word with the hash buckets of the word and shape n-grams ending there."""
    hashes = words.hashes()
    text_starts = words.bounds[:-1][words.counts > 0]

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[text_starts] = 0
        return shifted

    byte_classes = _build_byte_classes()
    shapes = (
        byte_classes[words.data[words.starts]] << 9
        | byte_classes[words.data[words.ends - 1]] << 1
    )
    ngram_hashes = []
    for tokens in (hashes, mix(shapes | (hashes == lag(hashes)))):
        ngram_hashes.append(tokens)
        for _ in range(1, max_gram):
            ngram_hashes.append(mix(lag(ngram_hashes[-1])) ^ tokens)
    return ((np.stack(ngram_hashes) >> 32) * n_buckets >> 32).view(np.int64)


def _build_byte_classes() -> np.ndarray:
    """Map bytes to digit, uppercase or other-letter classes; punctuation maps to itself."""
    byte_classes = np.arange(256)
    byte_classes[ord("0") : ord("9") + 1] = ord("0")
    byte_classes[ord("A") : ord("Z") + 1] = ord("A")
    byte_classes[ord("a") : ord("z") + 1] = byte_classes[0x80:] = ord("a")
    return byte_classes
