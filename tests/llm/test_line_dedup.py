"""Tests for line deduplication by word-level edit distance."""

import random

import pytest

from offblock.llm.line_dedup import (
    LineMatchSettings,
    remove_repeated_lines,
    within_edit_distance,
)
from tests.llm import brute_force
from tests.llm.corpus import make_corpus_df, sort_rows, make_edge_case_documents, words


def test_within_edit_distance_matches_levenshtein():
    rng = random.Random(0)
    for _ in range(2000):
        left, right = (rng.choices("ab", k=rng.randint(0, 6)) for _ in range(2))
        max_edits = rng.randint(0, 3)
        assert within_edit_distance(left, right, max_edits) == (
            brute_force.levenshtein(left, right) <= max_edits
        )


def test_removes_near_duplicate_lines_and_keeps_first_occurrence(spark):
    docs = [
        (2, "a b c d e f g\nfresh line\n\nshort one"),
        (1, "a b c d e f g\n\n a  b c\td e f g\nshort one\n"),
        (3, "a b c X e f g\na b c d e f\nY a b c d e f g\nshort two"),
        # Matches the first line once "b" is deleted from both, but the edit distance is 2.
        (4, "a c d e f g b"),
    ]
    result = remove_repeated_lines(
        make_corpus_df(spark, [*docs, *make_edge_case_documents()])
    ).collect()
    unchanged_rows = [
        (n, (text or "").count("\n") + 1, [], text or "")
        for n, text in make_edge_case_documents()
    ]
    assert sort_rows(result) == sort_rows(
        [
            (1, 5, [2], "a b c d e f g\n\nshort one\n"),
            (2, 4, [0, 3], "fresh line\n"),
            (3, 4, [0, 1, 2], "short two"),
            (4, 1, [], "a c d e f g b"),
            *unchanged_rows,
        ]
    )


@pytest.mark.parametrize("max_edits", [1, 2])
def test_random_line_variants_match_brute_force(spark, as_if_large, max_edits):
    rng = random.Random(max_edits)

    def generate_variant() -> str:
        line = words(rng.choice([3, 5, 6, 8, 12, 17, 24]), rng.randint(0, 2))
        for _ in range(rng.randint(0, 4)):
            i = rng.randint(0, len(line))
            line[i : i + rng.randint(0, 1)] = rng.choices("xyz", k=rng.randint(0, 1))
        return " ".join(line)

    docs = [(n, "\n".join(generate_variant() for _ in range(5))) for n in range(100)]
    result_df = remove_repeated_lines(
        make_corpus_df(spark, docs), LineMatchSettings(max_edits, min_words=4)
    )
    expected = brute_force.find_repeated_lines(docs, max_edits, min_words=4)
    assert sort_rows(
        result_df.select("doc_id", "removed_lines").collect()
    ) == sort_rows(expected)


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeated_lines(make_corpus_df(spark, [])).collect() == []
