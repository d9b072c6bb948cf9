"""Shared text classifier utilities: training on a bounded sample and scoring on the executors."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import zip_longest
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, octet_length, xxhash64

from offblock.errors import require_columns
from offblock.llm.arrays import iter_text_slices
from offblock.llm.batches import Columns, map_partitions
from offblock.llm.documents import select_keyed_texts, stored_steps
from offblock.operators.frames import aggregate, create_lookup_df

_SCORING_BATCH_BYTES = 1 << 20


class TextModel(Protocol):
    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, without truncation."""


@dataclass(frozen=True)
class LabelledSample:
    """Untruncated labelled texts in a reproducible random order.

    The minority class is over-represented. Add ``prior_shift`` to the log-odds of a model fitted
    on the sample to correct for this.
    """

    texts: pa.Array
    labels: np.ndarray
    prior_shift: float = 0.0


def fit_on_sample(
    fit: Callable[[LabelledSample], Any],
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_rows: int,
    max_bytes: int,
    seed: int = 0,
) -> dict[str, Any]:
    """Run ``fit`` on an executor with a stratified sample and return the fitted model's fields.

    The sample has at most ``max_rows`` texts, up to half per class, and ``max_bytes`` in total.
    ``labels`` must contain ``doc_id`` and the 0/1 column named by ``label``. Documents are
    deduplicated by id. Null ids, other label values and documents with conflicting labels are ignored.
    """
    require_columns(labels, ("doc_id", label), "The labels")
    spark = docs.sparkSession
    texts = select_keyed_texts(docs)
    doc_labels = labels.select(
        labels["doc_id"].cast("bigint"), labels[label].cast("int").alias("label")
    )
    doc_labels = aggregate(
        doc_labels.filter("label IN (0, 1)"), ["doc_id"], label="avg(label)"
    )
    with stored_steps(spark, "sample") as work:
        doc_labels = work.keep(
            doc_labels.filter("label IN (0, 1)").join(texts, "doc_id", "left_semi")
        )
        class_counts = dict(doc_labels.groupBy("label").count().collect())
        shuffled = doc_labels.orderBy(xxhash64(lit(seed), "doc_id"), "doc_id")
        class_samples = [
            shuffled.filter(f"label = {value}").take(max_rows // 2) for value in (0, 1)
        ]
        interleaved = [
            row for pair in zip_longest(*class_samples) for row in pair if row
        ]

        sampled_labels = create_lookup_df(
            spark, interleaved, "doc_id bigint, label double"
        )
        sampled_docs = aggregate(
            texts.join(sampled_labels, "doc_id"), ["doc_id", "label"], text="min(text)"
        )
        sampled_docs = work.keep(sampled_docs)
        byte_sizes = dict(sampled_docs.select("doc_id", octet_length("text")).collect())
        selected_ids = _select_within_budget(
            [row.doc_id for row in interleaved], byte_sizes, max_bytes
        )
        training_docs = sampled_docs.join(
            create_lookup_df(spark, zip(selected_ids), "doc_id bigint"), "doc_id"
        )

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            yield [
                [pickle.dumps(vars(fit(_build_sample(batches, class_counts, seed))))]
            ]

        model_rows = map_partitions(
            training_docs.coalesce(1), train, "fields binary"
        ).collect()
    return (
        pickle.loads(model_rows[0].fields)
        if model_rows
        else vars(fit(_build_sample([], class_counts, seed)))
    )


def score_column(model: TextModel, text: Column | str) -> Column:
    """Score a text column with an Arrow UDF. The fixed-size model is serialised in its closure."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for batch_slice in iter_text_slices(texts, _SCORING_BATCH_BYTES):
            scores[batch_slice] = model.score(texts[batch_slice])
        return pa.array(scores)

    return score(text)


def score_documents(
    docs: DataFrame, model: TextModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``) for every row.

    No shuffle is required. Null texts are scored as empty strings, and long texts are not truncated.
    Duplicate rows and rows with null ids are scored normally. An empty corpus returns no rows, and
    other columns are ignored.
    """
    scored = select_keyed_texts(docs).select(
        "doc_id", score_column(model, "text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _build_sample(
    batches: Iterable[pa.RecordBatch], class_counts: dict[float, int], seed: int
) -> LabelledSample:
    """Shuffle the sampled rows and compute the prior shift from the corpus-wide ``class_counts``."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    rows.sort(key=lambda row: row["doc_id"])
    np.random.default_rng(seed).shuffle(rows)
    texts = pa.array([row["text"] for row in rows], pa.string())
    labels = np.array([row["label"] for row in rows], np.int8)
    sampling_rates = [
        (np.sum(labels == value) + 1) / (class_counts.get(value, 0) + 1)
        for value in (0, 1)
    ]
    return LabelledSample(
        texts, labels, math.log(sampling_rates[0] / sampling_rates[1])
    )


def _select_within_budget(
    doc_ids: list[int], byte_sizes: dict[int, int], budget: int
) -> list[int]:
    """Greedily select ``doc_ids`` in order, skipping any that exceed the remaining ``budget``."""
    selected_ids = []
    for doc_id in doc_ids:
        if byte_sizes[doc_id] <= budget:
            selected_ids.append(doc_id)
            budget -= byte_sizes[doc_id]
    return selected_ids
