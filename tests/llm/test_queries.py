"""Validate the built-in corpus queries on sample tables against brute-force results and held-out labels."""

import zlib
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

from offblock.llm import queries
from tests.llm import brute_force
from tests.llm.corpus import sort_rows
from tests.llm.test_token_files import BYTE_LEVEL_TOKENIZER, encode_reference_ids
from tests.support import data_dir

pytestmark = pytest.mark.dataset


def read_doc_values(scale, table_name, column):
    table = pq.read_table(f"{data_dir(scale)}/{table_name}.parquet").sort_by("doc_id")
    return list(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))


def digests_without_repeated_bytes(docs):
    rows = brute_force.without_repeated_bytes(docs, 200)
    return [(*row[:-1], sha256(row[-1]).hexdigest()) for row in rows]


def digests_without_repeated_passages(docs):
    rows = brute_force.without_repeated_passages(docs, 20)
    return [(*row[:-1], sha256(row[-1].encode()).hexdigest()) for row in rows]


def token_digests(docs):
    start = 0
    for (doc_id, _), ids in zip(
        docs, encode_reference_ids(BYTE_LEVEL_TOKENIZER, [text for _, text in docs])
    ):
        yield doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 0], "<u4"))
        start += len(ids) + 1


@pytest.mark.parametrize(
    "query, expected",
    [
        (queries.repeated_bytes, digests_without_repeated_bytes),
        (queries.repeated_passages, digests_without_repeated_passages),
        (
            queries.near_duplicates,
            lambda docs: brute_force.find_near_duplicate_groups(docs, 3, "0.9"),
        ),
        (queries.token_digests, token_digests),
    ],
)
def test_query_matches_brute_force(spark, query, expected):
    docs = read_doc_values("sf0.001", "documents", "text")
    assert sort_rows(query(spark, data_dir("sf0.001")).collect()) == sort_rows(
        expected(docs)
    )


@pytest.mark.parametrize(
    "query, label, folds, held_out",
    [
        (queries.quality_scores, "quality", 4, 2),
        (queries.toxicity_scores, "toxic", 3, 1),
    ],
)
def test_classifier_accuracy_on_held_out_documents(
    spark, query, label, folds, held_out
):
    labels = dict(read_doc_values("sf0.01", "labels", label))
    scored_rows = query(spark, data_dir("sf0.01")).collect()
    for row in scored_rows:
        assert row.held_out == (
            zlib.crc32(str(row.doc_id).encode()) % folds == held_out
        )
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    held_out_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in labels
    ]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) >= 0.93
    )
