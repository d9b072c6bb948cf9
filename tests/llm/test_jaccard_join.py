"""Tests for prefix signatures, connected components and near-duplicate grouping."""

import random
from fractions import Fraction

import numpy as np
import pytest

from offblock.llm import documents, jaccard_join
from offblock.llm.arrays import mix
from offblock.llm.components import connected_components
from offblock.llm.jaccard_join import (
    SimilaritySettings,
    drop_near_duplicates,
    near_duplicate_groups,
)
from offblock.llm.prefix_signatures import (
    symmetric_difference_lower_bound,
    parity_bitmap,
    compute_signatures,
)
from offblock.operators.frames import create_local_df
from offblock.sources.scratch import Workspace
from tests.llm import brute_force
from tests.llm.corpus import (
    make_corpus_df,
    replace_words,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    words,
)


def signed(elements, threshold, frequencies):
    tokens = np.sort(mix(np.array(list(elements))))
    counts = np.array(frequencies)[(tokens >> 40) % len(frequencies)]
    keys, mismatch_counts = compute_signatures(tokens, counts, threshold)
    return tokens, dict(zip(keys.tolist(), mismatch_counts.tolist()))


@pytest.mark.parametrize(
    "frequencies", [[1], [100], [5000], [1, *[100] * 9, *[5000] * 30]]
)
@pytest.mark.parametrize(
    "threshold", [Fraction(tenths, 10) for tenths in (5, 8, 9, 10)]
)
def test_filters_have_no_false_negatives_at_threshold(threshold, frequencies):
    rng = random.Random(0)
    for union_size in [*range(1, 90), 160, 170, 330, 700]:
        elements = rng.sample(range(10**6), union_size)
        diff_size = int(union_size * (1 - threshold))
        n_left_only = rng.choice([0, diff_size // 2, diff_size])
        left, right = set(elements[: union_size - diff_size + n_left_only]), set(
            elements[n_left_only:]
        )
        (left_tokens, left_keys), (right_tokens, right_keys) = (
            signed(side, threshold, frequencies) for side in (left, right)
        )
        assert any(
            left_keys[key] <= len(left - right) and right_keys[key] <= len(right - left)
            for key in left_keys.keys() & right_keys.keys()
        )
        assert (
            symmetric_difference_lower_bound(
                parity_bitmap(left_tokens), parity_bitmap(right_tokens)
            )
            <= diff_size
        )


def test_signatures_use_single_rare_tokens_and_combine_frequent_tokens():
    tokens, single_signatures = signed(range(100), Fraction(9, 10), [1])
    assert len(single_signatures) == 11 and single_signatures.keys() <= set(
        tokens.tolist()
    )
    tokens, combined_signatures = signed(range(100), Fraction(9, 10), [100])
    assert len(combined_signatures) >= 11 and not combined_signatures.keys() & set(
        tokens.tolist()
    )


def test_connected_components_of_path_and_star_graphs(spark):
    edges = [(n, n + 1) for n in range(60)] + [(500, n) for n in range(100, 200)]
    with Workspace(spark, "test") as workspace:
        labels_df = connected_components(
            create_local_df(spark, edges, "left int, right int"), workspace
        )
        assert dict(labels_df.collect()) == {
            n: 100 * (n > 60) for edge in edges for n in edge
        }


def groups(spark, docs, settings):
    result_df = near_duplicate_groups(make_corpus_df(spark, docs), settings)
    return sort_rows(result_df.select("doc_id", "n_shingles", "component_id").collect())


def test_groups_exact_and_transitive_near_duplicates(spark):
    base_text = generate_text(100, "base")
    numbered_words = [f"w{n}" for n in range(22)]
    docs = [
        (5, base_text),
        (3, base_text.replace("b", "B").replace(" ", "\t\n")),
        (7, replace_words(base_text, 20)),
        (8, replace_words(base_text, 20, 50)),
        (9, replace_words(base_text, 5, 35, 65, 95)),
        # Sharing 18 of 20 shingles meets the threshold exactly; 17 falls below it.
        (10, " ".join(numbered_words)),
        (11, " ".join(numbered_words[:20])),
        (12, " ".join(numbered_words[3:])),
        (13, "Two words"),
        (14, "two WORDS"),
        (15, "Él"),
        (16, "él"),
        (None, base_text),
        *make_edge_case_documents(),
    ]
    result = groups(spark, docs, SimilaritySettings(3, 0.9))
    assert result == sort_rows(brute_force.find_near_duplicate_groups(docs, 3, "0.9"))
    component_by_id = {row[0]: row[2] for row in result}
    assert [component_by_id[n] for n in (5, 8, 9, 11, 12, 14, 16)] == [
        3,
        3,
        9,
        10,
        12,
        13,
        16,
    ]
    assert [component_by_id[n] for n in (9001, 9002, 9003)] == [9001, 9002, 9003]


def test_large_clusters_near_threshold_match_brute_force(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_FEW_STRAYS", 8)
    monkeypatch.setattr(jaccard_join, "_STRAYS_PER_BLOCK", 3)
    rng = random.Random(1)
    base_text = " ".join(words(80, "crowd"))
    variants = [
        replace_words(base_text, *rng.sample(range(80), 3), mark=n) for n in range(6)
    ]
    docs = [
        (
            n,
            replace_words(
                rng.choice(variants), *rng.sample(range(80), rng.randint(0, 5))
            ),
        )
        for n in range(240)
    ]
    expected = brute_force.find_near_duplicate_groups(docs, 3, "0.8")
    assert 20 < len({row[2] for row in expected}) < 200
    assert groups(spark, docs, SimilaritySettings(3, 0.8, 12, (4, 60))) == sort_rows(
        expected
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_keeps_one_complete_row_per_group(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(documents, "MAX_BROADCAST_ROWS", broadcast_rows)
    base_text = generate_text(200, "base")
    expected = [
        (1, base_text, "a"),
        (4, generate_text(50, 4), None),
        (5, None, "a"),
        (None, "", "a"),
    ]
    duplicates = [
        (1, base_text, "b"),
        (2, replace_words(base_text, 90), "a"),
        (3, base_text, "a"),
        (3, base_text, "a"),
    ]
    docs_df = make_corpus_df(
        spark, [*duplicates, (5, None, "a"), *expected], ", source string"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sort_rows(
        deduplicated_df.select("doc_id", "text", "source").collect()
    ) == sort_rows(expected)


def test_empty_corpus_returns_no_rows(spark):
    assert groups(spark, [], SimilaritySettings()) == []
