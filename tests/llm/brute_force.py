"""Brute-force reference implementations of the deduplication operators."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations, groupby

from tests.llm.corpus import Document


def without_repeated_bytes(docs: Sequence[Document], length: int) -> list[tuple]:
    """Return (ID, byte count, removed byte count, removed span count, kept bytes) per document."""
    texts = [(text or "").encode() for _, text in docs]
    counts = Counter(
        t[i : i + length] for t in texts for i in range(len(t) - length + 1)
    )
    rows = []
    for (doc_id, _), text in zip(docs, texts):
        duplicate_mask = [False] * len(text)
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                duplicate_mask[i : i + length] = [True] * length
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        rows.append(
            (
                doc_id,
                len(text),
                sum(duplicate_mask),
                sum(flag for flag, _ in groupby(duplicate_mask)),
                deduplicated,
            )
        )
    return rows


def without_repeated_passages(docs: Sequence[Document], length: int) -> list[tuple]:
    """Return (ID, word count, removed word count, space-joined remaining words) per document."""
    seen, results = set(), {}
    for doc in _deduplicate_and_sort(docs):
        words, removed_indices = (doc[1] or "").encode().split(), set()
        for i in range(len(words) - length + 1):
            window = tuple(words[i : i + length])
            if window in seen:
                removed_indices.update(range(i, i + length))
            seen.add(window)
        deduplicated = b" ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        results[doc] = (doc[0], len(words), len(removed_indices), deduplicated.decode())
    return [results[doc] for doc in docs]


def find_repeated_lines(
    docs: Sequence[Document], max_edits: int, min_words: int
) -> list[tuple]:
    """Return each document's ID and the indices of its lines that match an earlier line."""

    def is_match(line: tuple, other: tuple) -> bool:
        is_candidate = min(len(line), len(other)) >= min_words
        is_candidate &= len(set(line) - set(other)) <= max_edits
        return line == other or is_candidate and levenshtein(line, other) <= max_edits

    seen, results = set(), {}
    for doc in _deduplicate_and_sort(docs):
        results[doc] = (doc[0], [])
        for line_no, text in enumerate((doc[1] or "").encode().split(b"\n")):
            line = tuple(text.split())
            if line and any(is_match(line, other) for other in seen):
                results[doc][1].append(line_no)
            seen.add(line)
    return [results[doc] for doc in docs]


def find_near_duplicate_groups(
    docs: Sequence[Document], shingle_size: int, threshold: str
) -> list[tuple]:
    """Return (ID, shingle count, smallest ID in the connected component) per document."""
    distinct_docs = _deduplicate_and_sort(docs)
    min_similarity = Fraction(threshold)
    shingles = {doc: _shingles(doc[1], shingle_size) for doc in distinct_docs}
    labels = {doc: label for label, doc in enumerate(distinct_docs)}
    for left, right in combinations(distinct_docs, 2):
        overlap = len(shingles[left] & shingles[right])
        if (
            overlap
            and Fraction(overlap, len(shingles[left] | shingles[right]))
            >= min_similarity
        ):
            new_label, old_label = sorted((labels[left], labels[right]))
            labels = {
                doc: new_label if label == old_label else label
                for doc, label in labels.items()
            }
    return [(doc[0], len(shingles[doc]), distinct_docs[labels[doc]][0]) for doc in docs]


def levenshtein(left: Sequence, right: Sequence, replacement: int = 1) -> int:
    row = list(range(len(right) + 1))
    for left_item in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_item in enumerate(right):
            substitution_cost = prev_row[i] + replacement * (left_item != right_item)
            row.append(min(row[-1] + 1, prev_row[i + 1] + 1, substitution_cost))
    return row[-1]


def _shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
    return {tuple(words[i : i + shingle_size]) for i in starts}


def _deduplicate_and_sort(docs: Sequence[Document]) -> list[Document]:
    return sorted(dict.fromkeys(docs), key=lambda doc: (doc[0] is None, doc[0] or 0))
