"""Tests for relative Lempel-Ziv parsing and the passage deduplication built on it."""

import random

import numpy as np
import pytest

from offblock.llm.substring_dedup import BlockIndex, remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpus import (
    make_corpus_df,
    replace_words,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    words,
)


@pytest.mark.parametrize("length", [1, 2, 3, 6])
def test_long_factors_cover_exactly_the_repeated_windows(length):
    rng = random.Random(length)
    for _ in range(60):
        text = rng.choices(range(1, rng.randint(2, 5)), k=rng.randint(1, 80))
        factors = BlockIndex(np.array([*text, 0])).long_factors(0, len(text), length)
        covered_positions = {
            pos for start, end in factors for pos in range(start, end - length + 1)
        }
        windows = [text[pos : pos + length] for pos in range(len(text) - length + 1)]
        assert covered_positions == {
            pos for pos, window in enumerate(windows) if window in windows[:pos]
        }


def removed(spark, docs, min_words=20, **options):
    result_df = remove_repeated_passages(
        make_corpus_df(spark, docs), min_words, **options
    )
    return sort_rows(result_df.drop("spans").collect())


def test_keeps_only_first_occurrence_of_repeated_passages(spark):
    chain_words = words(60, "chain")
    docs = [
        (2, f"{generate_text(30, 1)} {generate_text(55, 'passage')}"),
        (
            1,
            f"{generate_text(55, 'passage').replace(' ', ' \n\t')} {generate_text(30, 2)}",
        ),
        (3, f"{generate_text(19, 'passage')} {generate_text(30, 3)}"),
        (4, generate_text(55, "passage").upper()),
        # The greedy factor from doc 5 ends inside the passage that doc 7 shares with doc 6.
        (5, " ".join(chain_words[:30])),
        (6, " ".join(chain_words[15:40])),
        (7, " ".join(chain_words)),
        (8, "again " * 3000),
        (9, generate_text(2500, "copy")),
        (10, replace_words(generate_text(2500, "copy"), 10, 700, 715, 2490)),
        *make_edge_case_documents(),
    ]
    result = removed(spark, docs, keep_layout=False)
    assert result == sort_rows(brute_force.without_repeated_passages(docs, 20))
    n_removed = {row[0]: row[2] for row in result}
    assert [n_removed[doc_id] for doc_id in range(1, 9)] == [
        0,
        55,
        0,
        0,
        0,
        0,
        40,
        2999,
    ]


def test_sharding_hot_passage_does_not_change_result(spark, as_if_large):
    hot_passage = generate_text(30, "hot")
    docs = [
        (
            n,
            f"{generate_text(6, n)}\n{replace_words(hot_passage, n % 40)}\n\n{generate_text(6, -n)}",
        )
        for n in range(1, 150)
    ]
    result = removed(spark, docs, 10, max_shard_bytes=400)
    normalized_rows = [(*row[:3], " ".join(row[3].split())) for row in result]
    assert normalized_rows == sort_rows(brute_force.without_repeated_passages(docs, 10))
    assert (
        79,
        42,
        30,
        f"{generate_text(6, 79)}\n\n\n{generate_text(6, -79)}",
    ) in result


def test_empty_corpus_returns_no_rows(spark):
    assert removed(spark, []) == []
