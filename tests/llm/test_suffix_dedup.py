"""Tests for induced suffix sorting and the byte-level deduplication built on it."""

import random
from os.path import commonprefix

import numpy as np
import pytest

from offblock.llm.induced_sorting import permuted_lcp, suffix_array
from offblock.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.corpus import (
    make_corpus_df,
    replace_words,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)


@pytest.mark.parametrize("symbols", [1, 2, 3, 250, 5000])
def test_suffix_array_and_lcp_match_naive_sort(symbols):
    rng = random.Random(symbols)
    for length in [*range(12), 40, 41, 150, 400]:
        alphabet = rng.choices(range(1, symbols + 1), k=rng.choice([2, 3, 30]))
        pattern = rng.choices(alphabet, k=rng.choice([3, 17, 400]))
        text = [*(pattern * length)[:length], 0]
        expected = sorted(range(len(text)), key=lambda pos: text[pos:])
        suffixes = suffix_array(np.array(text))
        assert suffixes.tolist() == expected

        predecessors, lcp = permuted_lcp(np.array(text), suffixes)
        for prev_pos, pos in zip(expected, expected[1:]):
            assert predecessors[pos] == prev_pos
            assert lcp[pos] == len(commonprefix([text[prev_pos:], text[pos:]]))


def removed(spark, docs, *args):
    result_df = remove_repeated_bytes(make_corpus_df(spark, docs), *args)
    summary_df = result_df.selectExpr(
        "doc_id", "n_bytes", "n_removed", "size(spans)", "kept"
    )
    return sort_rows(summary_df.collect())


def test_removes_all_occurrences_of_long_repeated_substrings(spark):
    passage = generate_text(60, "passage")
    ascii_text = generate_text(80, "edge").encode("ascii", "ignore").decode()
    docs = [
        (1, f"{generate_text(30, 1)} {passage} {generate_text(30, 2)}"),
        (2, f"{passage}|{generate_text(50, 3)}|{passage}"),
        (3, f"<{ascii_text[:200]}>"),
        (4, f"[{ascii_text[:200]}]"),
        (5, f"({ascii_text[:199]})"),
        (6, "a" * 200),
        (7, "b" * 201),
        (8, "xyz" * 5000),
        (9, generate_text(3000, "copy")),
        (10, replace_words(generate_text(3000, "copy"), 10, 700, 720, 2990)),
        # These two documents reach the minimum match length only when concatenated.
        (11, passage[:190]),
        (12, passage[190:300]),
        *make_edge_case_documents(),
    ]
    result = removed(spark, docs)
    assert result == sort_rows(brute_force.without_repeated_bytes(docs, 200))
    n_removed = {row[0]: row[2] for row in result}
    assert [n_removed[doc_id] for doc_id in (3, 4, 5, 6, 7)] == [200, 200, 0, 0, 201]


def test_sharding_hot_passage_does_not_change_result(spark, as_if_large):
    hot_passage = generate_text(25, "hot")
    docs = [
        (
            n,
            f"{generate_text(6, n)} {replace_words(hot_passage, n % 40)} {generate_text(6, -n)}",
        )
        for n in range(1, 150)
    ]
    assert removed(spark, docs, 40, 300) == sort_rows(
        brute_force.without_repeated_bytes(docs, 40)
    )


def test_empty_corpus_returns_no_rows(spark):
    assert removed(spark, []) == []
