"""Tests for resampling sources to their target mixture weights."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

from offblock.llm.mixing import apply_mix, plan_mix
from tests.llm.corpus import make_corpus_df, sort_rows, make_edge_case_documents


def totals(plan_rows, value_fn):
    sums = Counter()
    for row in plan_rows:
        sums[row.source] += value_fn(row)
    return sums


def compute_reference_targets(sizes, weights, volume):
    """Cap each source's target at twice its size, redistributing the excess until convergence."""
    capped = set()
    while True:
        remaining_budget = volume * sizes.total() - sum(
            2 * sizes[source] for source in capped
        )
        scale = remaining_budget / sum(
            weight for source, weight in weights.items() if source not in capped
        )
        over_cap = {
            source for source in sizes if scale * weights[source] > 2 * sizes[source]
        }
        if over_cap == capped:
            return {
                source: min(scale * weights[source], 2 * sizes[source])
                for source in sizes
            }
        capped = over_cap


def test_sampled_size_approximates_capped_target_per_source(spark, as_if_large):
    rng = random.Random(0)
    sources = ["", "B", "a", "tiny", "é", "😀", None]
    large_sources = rng.choices(["B", "B", "a", "é", None], k=900)
    rows = [
        (n, "w " * rng.randint(1, 400), source)
        for n, source in enumerate(large_sources)
    ]
    rows += [
        (900, "a b\tc", "tiny"),
        (901, None, "😀"),
        *((*doc, "") for doc in make_edge_case_documents()),
    ]
    docs_df = make_corpus_df(spark, rows, ", source string")
    plan_df = plan_mix(docs_df, (3, 1, 2), volume=1.5)
    plan_rows = plan_df.collect()

    expected_sizes = [
        (n, len((text or "").encode().split()), source) for n, text, source in rows
    ]
    assert sort_rows(
        (row.doc_id, row.size, row.source) for row in plan_rows
    ) == sort_rows(expected_sizes)
    sizes = totals(plan_rows, lambda row: row.size)
    sampled_sizes = totals(plan_rows, lambda row: row.taken)
    targets = compute_reference_targets(sizes, dict(zip(sources, [3, 1, 2] * 3)), 1.5)
    assert {row.source: row.target for row in plan_rows} == pytest.approx(targets)
    assert {row.source: row.source_size for row in plan_rows} == sizes
    for source in sources:
        source_rows = [row for row in plan_rows if row.source == source]
        assert (
            abs(sampled_sizes[source] - targets[source])
            <= max(row.size for row in source_rows) / 2
        )
        assert len({row.copies for row in source_rows if row.size}) <= 2
    assert all(row.taken == row.copies * row.size <= 2 * row.size for row in plan_rows)

    mixed_df = apply_mix(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    expected = [(row.doc_id,) for row in plan_rows for _ in range(row.copies)]
    assert sort_rows(mixed_df.select("doc_id").collect()) == sort_rows(expected)
    reversed_plan_df = plan_mix(
        make_corpus_df(spark, reversed(rows), ", source string"), (3, 1, 2), volume=1.5
    )
    assert sort_rows(reversed_plan_df.collect()) == sort_rows(plan_rows)


def test_samples_documents_in_proportion_to_priority(spark):
    priorities = [1.0, 3.0, 100.0, None]
    rows = [(n, "one two", "web", priorities[n % 4]) for n in range(4000)]
    docs_df = make_corpus_df(
        spark, [*rows, (-1, "", "unnamed", 1.0)], ", source string, merit double"
    )
    plan_df = plan_mix(docs_df, {"web": 1}, volume=0.45, priority=col("merit")).filter(
        "doc_id >= 0"
    )
    priority_stats_df = plan_df.groupBy(col("doc_id") % 4).agg(
        avg("inclusion"), avg("copies")
    )
    _, inclusion_probs, sample_rates = zip(*sorted(priority_stats_df.collect()))
    assert inclusion_probs == pytest.approx([0.2, 0.6, 1, 0])
    assert sample_rates == pytest.approx(inclusion_probs, abs=0.04) and sample_rates[
        2:
    ] == (1, 0)
    assert sum(sample_rates) == pytest.approx(1.8)


def test_empty_corpus_returns_empty_plan(spark):
    assert plan_mix(make_corpus_df(spark, [], ", source string"), (1,)).collect() == []
