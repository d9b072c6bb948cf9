"""Tests for piecewise hash fingerprints and their similarity scores."""

import random

import pyarrow as pa
import pytest

from offblock.llm.fingerprints import (
    compare,
    edit_distance,
    fingerprint_documents,
    hash_texts,
    fingerprint_similarity,
)
from offblock.operators.frames import create_local_df
from tests.llm.brute_force import levenshtein
from tests.llm.corpus import (
    make_corpus_df,
    replace_words,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)


def compute_similarity(left: str, right: str) -> float:
    return compare(*hash_texts(pa.array([left, right])))


def test_edit_distance_matches_brute_force():
    rng = random.Random(0)
    for _ in range(300):
        left, right = (
            "".join(rng.choices("abc", k=rng.randint(0, 70))) for _ in range(2)
        )
        assert edit_distance(left, right) == levenshtein(left, right, replacement=2)


@pytest.mark.parametrize("n_words", [60, 400, 20_000])
def test_similarity_decreases_as_more_text_changes(n_words):
    text = generate_text(n_words, "text")
    unrelated_text = generate_text(n_words, "other")
    half_replaced = text[: len(text) // 2] + unrelated_text[len(unrelated_text) // 2 :]
    assert compute_similarity(text, text) == 1
    assert (
        compute_similarity(text, f"A new opening {replace_words(text, n_words // 2)}")
        > 0.8
    )
    assert (
        0.3
        < compute_similarity(text, half_replaced)
        == compute_similarity(half_replaced, text)
        < 0.75
    )
    assert compute_similarity(text, unrelated_text) == 0


def test_compares_only_adjacent_block_sizes():
    assert compare("3:xxxxxxxx:abcdefgh", "6:abcdefgX:yyyy") == 1 - 2 / 16
    assert compare("3:abcdefgh:abcdefgh", "12:abcdefgh:abcdefgh") == 0


def test_signature_length_is_bounded_for_repetitive_text():
    texts = [f"{word} " * 5000 for word in generate_text(100, "motifs").split()]
    assert max(map(len, hash_texts(pa.array(texts)))) < 280


def test_fingerprint_depends_only_on_document_text(spark):
    expected = [
        (n, *hash_texts(pa.array([text or ""])))
        for n, text in make_edge_case_documents()
    ]
    assert (9001, "3::") in expected
    fingerprints_df = fingerprint_documents(
        make_corpus_df(spark, make_edge_case_documents())
    )
    assert sort_rows(fingerprints_df.collect()) == sort_rows(expected)
    assert fingerprint_documents(make_corpus_df(spark, [])).collect() == []


def test_similarity_is_null_for_null_or_malformed_fingerprints(spark):
    pairs = [("3::", "3::"), ("3::", "3:a:a"), (None, "3::"), ("3::", "nonsense")]
    similarity_df = create_local_df(spark, pairs, "a string, b string").select(
        fingerprint_similarity("a", "b")
    )
    assert [row[0] for row in similarity_df.collect()] == [1, 0, None, None]
