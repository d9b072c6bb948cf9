"""Tests for detecting benchmark contamination in documents."""

import math
import random
import re
from collections import Counter

import pytest

from offblock.llm import documents
from offblock.llm.decontamination import (
    OverlapSettings,
    find_benchmark_passages,
    flag_contaminated,
)
from offblock.operators.frames import create_local_df
from tests.llm.corpus import (
    make_corpus_df,
    replace_words,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id bigint, text string").selectExpr(
        "*", "1 AS words"
    )


def test_flags_only_documents_containing_benchmark_items(spark):
    short_item = generate_text(14, "short")
    long_item = generate_text(60, "item")
    items = [
        (1, short_item),
        (2, long_item),
        (2, long_item),
        (3, long_item.upper()),
        (None, generate_text(20, "anonymous")),
    ]
    items += [(4, None), (5, ""), (6, "one")]
    contaminated_docs = [
        (1, short_item),
        (2, f"{generate_text(20_000, 2)} {long_item}"),
        (
            3,
            f"{short_item.upper().replace(' ', '!!\n')} {generate_text(9, 3)} {long_item}",
        ),
        (
            4,
            f"{generate_text(40, 4)} {replace_words(long_item, 30)} {generate_text(40, 5)}",
        ),
        (5, f"{long_item} {long_item}"),
        (5, f"{long_item} {long_item}"),
        (None, generate_text(20, "anonymous")),
    ]
    clean_docs = [
        (6, generate_text(30, "item")),
        (7, " ".join(reversed(long_item.split()))),
        *make_edge_case_documents(),
    ]
    flags = flag_contaminated(
        make_corpus_df(spark, contaminated_docs + clean_docs), benchmark(spark, items)
    ).collect()
    assert sort_rows(flags) == sort_rows(
        [
            (n, True, 2 if n == 3 else 1, 51 / 61 if n == 4 else 1.0)
            for n, _ in contaminated_docs
        ]
        + [(n, False, 0, 0.0) for n, _ in clean_docs]
    )


def test_benchmark_passages_match_brute_force(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(documents, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(0)
    settings = OverlapSettings(shingle_words=2, threshold=0.6, radius=11, blocks=4)
    items = {
        n: f"which of these is {generate_text(rng.choice([8, 8, 15, 26]), n)}"
        for n in range(8)
    }
    passages = [
        replace_words(items[n % 8], *rng.sample(range(30), n % 6)) for n in range(90)
    ]
    docs = {
        n: f"{generate_text(n % 7, -n)} {passage} {generate_text(n % 3, 0)}"
        for n, passage in enumerate(passages)
    }

    def get_shingles(text):
        words = re.findall(r"\w+", text)
        return list(zip(words, words[1:]))

    all_shingles = {
        shingle
        for text in (*items.values(), *docs.values())
        for shingle in get_shingles(text)
    }
    hashed_df = create_local_df(spark, all_shingles, "a string, b string").selectExpr(
        "*", "xxhash64(a, b)"
    )
    hashes = {(a, b): value for a, b, value in hashed_df.collect()}
    item_counts = Counter(
        shingle for text in items.values() for shingle in set(get_shingles(text))
    )

    def weight_shingles(shingles):
        weights = {
            s: math.ceil(1000 / (1 + math.log(item_counts[s] or 1))) for s in shingles
        }
        return Counter({s: n * weights[s] for s, n in Counter(shingles).items()})

    def simhash(weights):
        votes = (
            sum(weights[s] for s in weights if hashes[s] >> bit & 1)
            for bit in range(64)
        )
        return sum(
            (2 * vote > weights.total()) << bit for bit, vote in enumerate(votes)
        )

    def find_matches(text, item):
        doc_shingles = get_shingles(text)
        item_weights = weight_shingles(get_shingles(item))
        window_size = len(get_shingles(item))
        for start in range(len(doc_shingles) - window_size + 1):
            window_weights = weight_shingles(doc_shingles[start : start + window_size])
            similarity = (window_weights & item_weights).total() / (
                window_weights | item_weights
            ).total()
            if similarity >= settings.threshold:
                distance = (simhash(window_weights) ^ simhash(item_weights)).bit_count()
                if distance <= settings.radius:
                    yield start, window_size + 1, distance, similarity

    expected = [
        (doc_id, item_id, *max(matches, key=lambda match: match[-1]))
        for doc_id, text in docs.items()
        for item_id, item in items.items()
        if (matches := list(find_matches(text, item)))
    ]
    assert {0, settings.radius} <= {row[4] for row in expected} and len(expected) < len(
        docs
    )
    matches = find_benchmark_passages(
        make_corpus_df(spark, docs.items()), benchmark(spark, items.items()), settings
    )
    matches = matches.selectExpr("doc_key.id", "* EXCEPT (doc_key)")
    assert sort_rows(matches.collect()) == sort_rows(expected)


@pytest.mark.parametrize("n_docs, n_items", [(0, 1), (1, 0)])
def test_empty_inputs_return_no_matches(spark, n_docs, n_items):
    rows = [(1, generate_text(20, 1))]
    flags_df = flag_contaminated(
        make_corpus_df(spark, rows * n_docs), benchmark(spark, rows * n_items)
    )
    assert sort_rows(flags_df.collect()) == [(1, False, 0, 0.0)] * n_docs
