"""Group near-duplicate documents using an exact Jaccard similarity self-join on shingle sets.

1. Count shingle frequencies across all documents in a fixed-size table to get a global ordering.
2. Deduplicate identical shingle sets and compute ``prefix_signatures`` for one representative each.
3. Compare the documents in each signature bucket with one pivot, which connects most of a group in
   linear time. Then compare only the outliers (documents outside their bucket's largest group) with
   the other members, in blocks. Pairs that are already connected are skipped, which does not affect
   the connected components.
4. Prune candidate pairs with size, signature position and bitmap filters before fetching their
   texts and comparing the exact shingles.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from offblock.llm import prefix_signatures
from offblock.llm.arrays import Words, hash_ngrams, lengths_to_offsets, find_run_starts
from offblock.llm.batches import (
    Columns,
    map_partitions,
    map_text_batches,
    slice_batches,
)
from offblock.llm.components import (
    connected_components,
    label_neighbourhoods,
    relabel_nodes,
)
from offblock.llm.documents import (
    DOC_KEY,
    KEY_TYPE,
    semi_join_keys,
    broadcast_if_small,
    select_keyed_texts,
    deduplicate_by_key,
    stored_steps,
    anti_join_keys,
)
from offblock.operators.frames import aggregate, derive
from offblock.sources.scratch import Workspace, materialize

_CELLS_PER_STRIPE = 1 << 16
# Buckets with more outliers than this get another pivot before outliers are joined to all members.
_FEW_STRAYS = 64
_STRAYS_PER_BLOCK = 1024
_PROFILES = (
    f"{DOC_KEY}, doc_id bigint, size bigint, digest binary, bitmap binary, "
    "postings array<struct<signature: bigint, missed: int>>"
)
_PAIRS = f"left {KEY_TYPE}, right {KEY_TYPE}, sizes bigint"


@dataclass(frozen=True)
class SimilaritySettings:
    """Documents match if the Jaccard similarity of their shingle sets is at least ``threshold``.

    Each shingle has ``shingle_words`` words. The other fields affect only performance:
    ``2 ** counter_bits`` two-byte counters are broadcast, and ``class_limits`` sets the maximum
    token frequencies for single-token and token-pair signatures.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    counter_bits: int = 23
    class_limits: tuple[int, ...] = prefix_signatures.CLASS_LIMITS

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must lie in (0, 1]."
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Label each document with the smallest id in its connected component of near-duplicates.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text with fewer words than the
    shingle width forms a single shingle. A null or blank text has no shingles and never matches.

    Returns one row per input row: ``doc_key``, ``doc_id``, ``n_shingles``, ``component_id`` and
    ``is_first``, which marks the component's smallest key. Long texts are not truncated, and the
    threshold is inclusive. Duplicate rows get the same result. Null ids sort last, so
    ``component_id`` is null only if every id in the component is null. An empty corpus returns no
    rows, and other columns are ignored.
    """
    texts = select_keyed_texts(docs)
    with stored_steps(docs.sparkSession, "jaccard") as work:
        counts = docs.sparkSession.sparkContext.broadcast(
            _count_shingles(texts, similarity)
        )
        profiles = work.keep(
            map_text_batches(
                texts, partial(_profile_documents, similarity, counts), _PROFILES
            )
        )
        counts.destroy()

        roots = work.keep(
            aggregate(profiles.filter("size > 0"), ["digest"], root="min(doc_key)")
        )
        duplicate_keys = work.keep(
            profiles.join(roots, "digest").filter("doc_key != root").select("doc_key")
        )
        unique_profiles = profiles.join(
            broadcast_if_small(duplicate_keys), "doc_key", "left_anti"
        )
        verify = partial(_verify_pairs, profiles, texts, similarity, work)
        edges = _find_spanning_edges(
            _build_shared_postings(unique_profiles, work),
            similarity.ratio,
            verify,
            work,
        )

        roots = work.keep(
            relabel_nodes(roots, "root", connected_components(edges, work))
        )
        groups = derive(
            profiles.join(roots, "digest", "left"), root="coalesce(root, doc_key)"
        )
        groups = groups.selectExpr(
            *("doc_key", "doc_id", "size AS n_shingles"),
            "if(root.id = doc_key.id, doc_id, root.id) AS component_id",
            "root = doc_key AS is_first",
        )
        return materialize(groups, "groups")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the first row of each group from ``near_duplicate_groups``, preserving all columns.

    Only rows with duplicate keys are sorted to break ties. All other rows are just filtered by key.
    """
    groups = near_duplicate_groups(docs, similarity)
    key_counts = aggregate(groups, ["doc_key", "is_first"], n_rows="count(*)")
    duplicate_keys = materialize(
        key_counts.filter("n_rows > 1 OR NOT is_first"), "surplus"
    )
    return anti_join_keys(docs, duplicate_keys).union(
        deduplicate_by_key(docs, duplicate_keys.filter("is_first"))
    )


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    words = Words.of(texts, lower=True)
    hashes = words.hashes()
    shingles = hash_ngrams(hashes, width)
    for start, end in pairwise(words.bounds.tolist()):
        if end - start < width:
            yield hash_ngrams(hashes[start:end], end - start)
        else:
            doc_shingles = np.sort(shingles[start : end - width + 1])
            yield doc_shingles[find_run_starts(doc_shingles)]


def _counter_indices(tokens: np.ndarray, similarity: SimilaritySettings) -> np.ndarray:
    return (tokens >> 64 - similarity.counter_bits).view(np.int64)


def _count_shingles(texts: DataFrame, similarity: SimilaritySettings) -> np.ndarray:
    """Count shingle document frequencies in hashed counters, merging partial counts by stripe."""
    n_counters = max(1 << similarity.counter_bits, _CELLS_PER_STRIPE)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(n_counters, np.uint32)
        for batch in slice_batches(batches):
            tokens = np.concatenate(
                list(_shingle_sets(batch["text"], similarity.shingle_words))
            )
            np.add.at(counts, _counter_indices(tokens, similarity), np.uint32(1))
        for stripe_id, stripe in enumerate(counts.reshape(-1, _CELLS_PER_STRIPE)):
            if stripe.any():
                yield [stripe_id], [_to_saturated_uint16(stripe)]

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for stripe_id, parts in groupby(rows, lambda row: row["stripe"]):
            total = sum(
                np.frombuffer(part["counts"], np.uint16).astype(np.int64)
                for part in parts
            )
            yield [stripe_id], [_to_saturated_uint16(total)]

    schema = "stripe int, counts binary"
    partial_counts = map_partitions(texts.select("text"), count_partition, schema)
    partial_counts = partial_counts.repartition("stripe").sortWithinPartitions("stripe")
    totals = np.zeros(n_counters, np.uint16).reshape(-1, _CELLS_PER_STRIPE)
    for stripe_id, stripe in map_partitions(
        partial_counts, merge_counts, schema
    ).collect():
        totals[stripe_id] = np.frombuffer(stripe, np.uint16)
    return totals.ravel()


def _to_saturated_uint16(counts: np.ndarray) -> bytes:
    return np.minimum(counts, np.iinfo(np.uint16).max).astype(np.uint16).tobytes()


def _profile_documents(
    similarity: SimilaritySettings, counts: Broadcast, batch: pa.RecordBatch
) -> Columns:
    shingle_sets = list(_shingle_sets(batch["text"], similarity.shingle_words))
    threshold = similarity.ratio

    def build_signatures(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        frequencies = counts.value[_counter_indices(tokens, similarity)]
        return prefix_signatures.compute_signatures(
            tokens, frequencies, threshold, similarity.class_limits
        )

    signatures, missed = zip(*map(build_signatures, shingle_sets))
    fields = [np.concatenate(signatures).view(np.int64), np.concatenate(missed)]
    postings = pa.StructArray.from_arrays(fields, ["signature", "missed"])
    return (
        batch["doc_key"],
        batch["doc_id"],
        list(map(len, shingle_sets)),
        [hashlib.blake2b(tokens, digest_size=16).digest() for tokens in shingle_sets],
        list(map(prefix_signatures.parity_bitmap, shingle_sets)),
        pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, signatures))), postings
        ),
    )


def _build_shared_postings(profiles: DataFrame, work: Workspace) -> DataFrame:
    """Return one row per document and signature, for signatures shared by multiple documents."""
    postings = profiles.selectExpr("doc_key", "size", "inline(postings)")
    buckets = aggregate(postings, ["signature"], n="count(*)", smallest="min(size)")
    return work.keep(
        postings.join(work.keep(buckets.filter("n > 1").drop("n")), "signature")
    )


def _find_spanning_edges(
    postings: DataFrame,
    threshold: Fraction,
    verify: Callable[[DataFrame], DataFrame],
    work: Workspace,
) -> DataFrame:
    """Find enough verified edges to span each connected component of the full similarity graph."""
    postings = postings.filter(
        _meets_jaccard_threshold("size - missed", "size + smallest", threshold)
    )
    postings = derive(postings.drop("smallest"), label="doc_key")
    edges = verify(
        _find_candidate_pairs(
            work.keep(_select_pivots(postings, "missed")), postings, threshold
        )
    )
    prev_n_outliers = math.inf
    while True:
        members = work.keep(
            relabel_nodes(postings, "label", label_neighbourhoods(edges, work))
        )
        mixed_members, n_outliers = _find_mixed_buckets(members, work)
        if not 0 < n_outliers < 0.9 * prev_n_outliers:
            return edges.unionByName(
                verify(
                    _find_candidate_pairs(
                        *_salt_skewed_buckets(mixed_members, work), threshold
                    )
                )
            )
        pivots = _select_pivots(
            mixed_members.filter("is_stray"), f"xxhash64(doc_key, {n_outliers})"
        )
        edges = edges.unionByName(
            verify(_find_candidate_pairs(work.keep(pivots), members, threshold))
        )
        prev_n_outliers = n_outliers


def _select_pivots(members: DataFrame, order_by: str) -> DataFrame:
    pivot_expr = f"min(struct({order_by} AS rank, doc_key, size, missed, label))"
    return aggregate(members, ["signature"], pivot=pivot_expr).select(
        "signature", "pivot.*"
    )


def _find_mixed_buckets(members: DataFrame, work: Workspace) -> tuple[DataFrame, int]:
    """Return the members of buckets with multiple labels, and the outlier count of skewed buckets.

    ``is_stray`` flags outliers: members whose label is not the most common in their bucket. ``n`` is
    the bucket's outlier count, and a bucket is skewed if it exceeds ``_FEW_STRAYS``.
    """
    label_counts = aggregate(members, ["signature", "label"], n="count(*)")
    mixed_buckets = aggregate(
        label_counts, ["signature"], main="max((n, label)).label", n="sum(n) - max(n)"
    )
    mixed_buckets = work.keep(mixed_buckets.filter("n > 0"))
    n_outliers = (
        mixed_buckets.filter(f"n > {_FEW_STRAYS}")
        .selectExpr("coalesce(sum(n), 0)")
        .first()[0]
    )
    return (
        derive(members.join(mixed_buckets, "signature"), is_stray="label != main"),
        n_outliers,
    )


def _salt_skewed_buckets(
    mixed_members: DataFrame, work: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Salt outliers into blocks and replicate all members of their bucket once per block.

    Spark sizes join tasks by their input, which does not reflect how many pairs a skewed bucket
    produces. Joining each row to a single block bounds the number of pairs per row.
    """
    n_blocks_expr = f"1 + n div {_STRAYS_PER_BLOCK}"
    outliers = derive(
        mixed_members.filter("is_stray"),
        block=f"pmod(xxhash64(doc_key), {n_blocks_expr})",
    )
    replicated = derive(
        mixed_members, block=f"explode(sequence(0, {n_blocks_expr} - 1))"
    )
    salted_columns = (
        "signature ^ block AS signature",
        "doc_key",
        "size",
        "missed",
        "label",
    )
    return work.keep(outliers.selectExpr(*salted_columns)), replicated.selectExpr(
        *salted_columns
    ).hint("merge")


def _find_candidate_pairs(
    probes: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return distinct probe-member pairs that are not yet connected and could meet the threshold."""
    max_overlap = "least(a.size - a.missed, b.size - b.missed)"
    pairs = (
        probes.alias("a")
        .join(members.alias("b"), "signature")
        .filter("a.label != b.label")
    )
    pairs = pairs.filter(
        _meets_jaccard_threshold(max_overlap, "a.size + b.size", threshold)
    )
    key_columns = (
        "least(a.doc_key, b.doc_key) AS left",
        "greatest(a.doc_key, b.doc_key) AS right",
    )
    return pairs.selectExpr(*key_columns, "a.size + b.size AS sizes").distinct()


def _meets_jaccard_threshold(overlap: str, total_size: str, threshold: Fraction) -> str:
    return f"({overlap}) * {threshold.numerator + threshold.denominator} >= ({total_size}) * {threshold.numerator}"


def _verify_pairs(
    profiles: DataFrame,
    texts: DataFrame,
    similarity: SimilaritySettings,
    work: Workspace,
    pairs: DataFrame,
) -> DataFrame:
    numerator, denominator = similarity.ratio.as_integer_ratio()

    def passes_bitmap_filter(total_size: int, left: bytes, right: bytes) -> bool:
        min_difference = prefix_signatures.symmetric_difference_lower_bound(left, right)
        return (total_size - min_difference) * denominator >= (
            total_size + min_difference
        ) * numerator

    def meets_threshold(_: int, left: str, right: str) -> bool:
        left_shingles, right_shingles = (
            _exact_shingles(text, similarity.shingle_words) for text in (left, right)
        )
        overlap = len(left_shingles & right_shingles)
        return (
            overlap * denominator
            >= (len(left_shingles) + len(right_shingles) - overlap) * numerator
        )

    candidates = work.keep(
        _filter_pairs(pairs, profiles.select("doc_key", "bitmap"), passes_bitmap_filter)
    )
    candidate_texts = semi_join_keys(
        texts.drop("doc_id"), candidates.selectExpr("stack(2, left, right) AS doc_key")
    )
    return work.keep(_filter_pairs(candidates, candidate_texts, meets_threshold)).drop(
        "sizes"
    )


def _filter_pairs(
    pairs: DataFrame, doc_values: DataFrame, predicate: Callable[..., bool]
) -> DataFrame:
    """Join pairs to ``doc_values`` and filter by ``predicate(sizes, left_value, right_value)``."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            mask = map(predicate, *(column.to_pylist() for column in batch.columns[2:]))
            yield batch.select([0, 1, 2]).filter(pa.array(mask, pa.bool_())).columns

    joined = pairs.join(doc_values.toDF("left", "ours"), "left")
    joined = joined.join(doc_values.toDF("right", "theirs"), "right")
    joined = joined.select("left", "right", "sizes", "ours", "theirs")
    return map_partitions(joined, filter_batches, _PAIRS)


def _exact_shingles(text: str, width: int) -> set[tuple[bytes, ...]]:
    words = text.encode().lower().split()
    return set(zip(*(words[shift:] for shift in range(min(width, len(words))))))
