"""Detect benchmark contamination in training text using SimHash, entirely in Spark SQL.

Documents are scanned with sliding windows of the same lengths as the benchmark items. Windows and
items get 64-bit SimHash fingerprints of their weighted shingles (Charikar, 2002). Multi-index
hashing over bit blocks finds every candidate pair within a Hamming radius (Norouzi, Punjani and
Fleet, 2012). Candidates are then verified by the exact weighted Jaccard similarity of the shingles.

Fingerprinting every position at every item length would cost thousands of operations per word.
Instead, a single pass over the corpus locates benchmark shingles, and windows with too little
matching weight to pass verification are pruned. Pruning does not affect the results.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from offblock.errors import require_columns
from offblock.llm.documents import (
    semi_join_keys,
    broadcast_if_small,
    select_keyed_texts,
    stored_steps,
    anti_join_keys,
)
from offblock.operators.frames import aggregate, derive
from offblock.sources.scratch import Workspace, materialize

_SIMHASH_BITS = 64
_MAX_SHINGLE_WEIGHT = 1000
_WORDS_EXPR = r"regexp_extract_all(lower(text), r'[\p{L}\p{M}\p{N}]+', 0)"
_WINDOW_KEYS = ["doc_key", "start", "size"]


@dataclass(frozen=True)
class OverlapSettings:
    """Settings for matching document windows to benchmark items.

    A match requires a Hamming distance of at most ``radius`` and a similarity of at least
    ``threshold``. Fingerprints are split into ``blocks``. Any pair within the radius has a block
    that differs in at most ``radius // blocks`` bits, and the index lists all such neighbours.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 17
    blocks: int = 6

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.blocks - 1, self.radius + 1) < 1
            or self.threshold <= 0
        ):
            raise ValueError(
                "Matching needs words, two blocks, a radius and a positive threshold."
            )


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Find the best matching window for each document and ``benchmark`` item (item_id, text).

    Text is tokenized into lowercase alphanumeric words, so matching ignores case, punctuation and
    whitespace. Shingles that appear in more items get lower weights.

    Returns ``doc_key``, ``item_id``, the window's ``start`` and ``n_words``, its Hamming
    ``distance`` and its ``similarity``. Ties go to the earliest window. Items with identical words
    are deduplicated, keeping the smallest id. Null items and items shorter than one shingle never
    match, since they provide no evidence of leakage.
    """
    require_columns(benchmark, ("item_id", "text"), "The benchmark")
    texts = select_keyed_texts(docs).drop("doc_id")
    with stored_steps(docs.sparkSession, "overlap") as workspace:
        item_bags, weights = _build_item_bags(benchmark, settings, workspace)
        items = workspace.keep(
            _compute_simhashes(item_bags, ["item", "item_id", "size"])
        )
        windows = workspace.keep(
            _find_candidate_windows(texts, item_bags, items, settings, workspace)
        )
        candidate_docs = semi_join_keys(texts, windows).join(windows, "doc_key")
        window_bags = workspace.keep(
            _build_window_bags(candidate_docs, weights, settings)
        )
        candidate_pairs = workspace.keep(
            _join_within_hamming_radius(
                _compute_simhashes(window_bags, _WINDOW_KEYS),
                items,
                settings,
                workspace,
            )
        )

        item_shingles = item_bags.selectExpr("item", "shingle", "mass AS item_mass")
        shared_shingles = candidate_pairs.join(window_bags, _WINDOW_KEYS).join(
            item_shingles, ["item", "shingle"]
        )
        pairs = aggregate(
            shared_shingles,
            candidate_pairs.columns,
            shared="sum(least(mass, item_mass))",
        )
        pairs = derive(pairs, similarity="shared / (masses - shared)")
        best_match_expr = "max((similarity, -start AS back, size, distance))"
        matches = pairs.filter(col("similarity") >= settings.threshold)
        matches = aggregate(matches, ["doc_key", "item"], best=best_match_expr).join(
            items, "item"
        )
        n_words = f"best.size + {settings.shingle_words - 1} AS n_words"
        columns = ("-best.back AS start", n_words, "best.distance", "best.similarity")
        return materialize(
            matches.selectExpr("doc_key", "item_id", *columns), "passages"
        )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and max ``similarity`` for each input row.

    Long texts are not truncated. Null and empty texts are uncontaminated with similarity 0, as are
    all rows if the benchmark is empty. Duplicate rows and null ids are evaluated normally. An empty
    corpus returns no rows, and extra columns are ignored.
    """
    matches = find_benchmark_passages(docs, benchmark, settings)
    match_stats = aggregate(
        matches, ["doc_key"], n_items="count(*)", similarity="max(similarity)"
    )
    return (
        select_keyed_texts(docs)
        .join(match_stats, "doc_key", "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "coalesce(similarity, 0) AS similarity",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, preserving all columns."""
    return anti_join_keys(docs, find_benchmark_passages(docs, benchmark, settings))


def _shingle_hash_expr(position: str, settings: OverlapSettings) -> str:
    return f"xxhash64({', '.join(f'words[{position} + {n}]' for n in range(settings.shingle_words))})"


def _explode_shingles(df: DataFrame, settings: OverlapSettings) -> DataFrame:
    """Explode ``words`` into one row per ``shingle``, with its position in ``at``."""
    last_start = f"size(words) - {settings.shingle_words}"
    positions = derive(
        df, at=f"explode(if({last_start} >= 0, sequence(0, {last_start}), NULL))"
    )
    return derive(positions, shingle=_shingle_hash_expr("at", settings))


def _build_item_bags(
    benchmark: DataFrame, settings: OverlapSettings, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return each item's shingles with their ``mass`` (count * weight), and the shingle weights."""
    items = benchmark.selectExpr("item_id", f"{_WORDS_EXPR} AS words")
    items = aggregate(items, ["words"], item_id="min(item_id)")
    items = derive(
        items,
        item="xxhash64(words)",
        size=f"size(words) - {settings.shingle_words - 1}",
    )
    group_keys = ["item", "item_id", "size", "shingle"]
    counts = aggregate(_explode_shingles(items, settings), group_keys, n="count(*)")
    weights = aggregate(
        counts, ["shingle"], weight=f"ceil({_MAX_SHINGLE_WEIGHT} / (1 + ln(count(*))))"
    )
    weights = broadcast_if_small(workspace.keep(weights))
    return (
        workspace.keep(derive(counts.join(weights, "shingle"), mass="n * weight")),
        weights,
    )


def _compute_simhashes(bags: DataFrame, group_keys: list[str]) -> DataFrame:
    """Compute each bag's total ``mass`` and SimHash, setting bits by weighted majority vote."""
    votes = {
        f"vote_{bit}": f"sum(mass * (shiftright(shingle, {bit}) & 1))"
        for bit in range(_SIMHASH_BITS)
    }
    bits = (
        f"shiftleft(bigint(2 * vote_{bit} > mass), {bit})"
        for bit in range(_SIMHASH_BITS)
    )
    vote_totals = aggregate(bags, group_keys, mass="sum(mass)", **votes)
    return vote_totals.selectExpr(
        *group_keys, "mass", f"{' | '.join(bits)} AS fingerprint"
    )


def _find_candidate_windows(
    texts: DataFrame,
    item_bags: DataFrame,
    items: DataFrame,
    settings: OverlapSettings,
    workspace: Workspace,
) -> DataFrame:
    """Find each document's ``windows`` with enough shingle weight to match an item of equal size.

    A match must share at least ``threshold`` times the item's mass. Each shingle occurrence adds
    its weight to a range of start positions, so a running sum of the deltas finds all candidates.
    """
    min_mass_by_size = aggregate(
        items, ["size"], needed=f"floor(min(mass) * {settings.threshold}D)"
    )
    item_shingles = (
        item_bags.select("shingle", "size", "weight")
        .distinct()
        .join(min_mass_by_size, "size")
    )
    item_shingles = broadcast_if_small(workspace.keep(item_shingles))
    doc_shingles = _explode_shingles(
        texts.selectExpr("doc_key", f"{_WORDS_EXPR} AS words"), settings
    )
    hits = doc_shingles.select("doc_key", "at", "shingle").join(
        item_shingles, "shingle"
    )

    deltas = "stack(2, greatest(at - size + 1, 0), weight, at + 1, -weight) AS (start, change)"
    deltas = hits.distinct().selectExpr("doc_key", "size", "needed", deltas)
    over_clause = "OVER (PARTITION BY doc_key, size ORDER BY start)"
    running_totals = derive(
        deltas, level=f"sum(change) {over_clause}", end=f"lead(start) {over_clause}"
    )
    running_totals = running_totals.filter(
        "level >= greatest(needed, 1) AND end > start"
    )
    starts = derive(running_totals, start="explode(sequence(start, end - 1))")
    return aggregate(starts, ["doc_key"], windows="collect_list((start, size))")


def _build_window_bags(
    texts: DataFrame, weights: DataFrame, settings: OverlapSettings
) -> DataFrame:
    """Build each window's shingle bag. Shingles not in the benchmark get the maximum weight."""
    words = texts.dropDuplicates(["doc_key"]).selectExpr(
        "doc_key", "windows", f"{_WORDS_EXPR} AS words"
    )
    windows = words.selectExpr("doc_key", "words", "inline(windows)")
    windows = windows.filter(
        f"start + size + {settings.shingle_words - 1} <= size(words)"
    )
    shingles = derive(windows, at="explode(sequence(start, start + size - 1))")
    shingles = derive(shingles, shingle=_shingle_hash_expr("at", settings)).drop(
        "words"
    )
    weighted = shingles.join(weights, "shingle", "left")
    return aggregate(
        weighted,
        [*_WINDOW_KEYS, "shingle"],
        mass=f"sum(coalesce(weight, {_MAX_SHINGLE_WEIGHT}))",
    )


def _join_within_hamming_radius(
    windows: DataFrame,
    items: DataFrame,
    settings: OverlapSettings,
    workspace: Workspace,
) -> DataFrame:
    """Join windows to items of the same size whose fingerprints are within the Hamming radius."""
    block_width = -(-_SIMHASH_BITS // settings.blocks)
    boundaries = [
        block_id * _SIMHASH_BITS // settings.blocks
        for block_id in range(settings.blocks + 1)
    ]
    block_keys = ", ".join(
        f"(shiftright(fingerprint, {low}) & {2 ** (high - low) - 1}L) | {block_id << block_width}L"
        for block_id, (low, high) in enumerate(pairwise(boundaries))
    )
    flip_masks = ", ".join(
        f"{sum(1 << bit for bit in bits)}L"
        for n_flips in range(settings.radius // settings.blocks + 1)
        for bits in combinations(range(block_width), n_flips)
    )
    index = derive(items, block=f"explode(array({block_keys}))")
    index = derive(index, flip=f"explode(array({flip_masks}))").selectExpr(
        "size",
        "block ^ flip AS block",
        "item",
        "mass AS item_mass",
        "fingerprint AS item_print",
    )
    pairs = derive(workspace.keep(windows), block=f"explode(array({block_keys}))")
    pairs = pairs.join(broadcast_if_small(workspace.keep(index)), ["size", "block"])
    pairs = derive(
        pairs, distance="bit_count(fingerprint ^ item_print)", masses="mass + item_mass"
    )
    candidate_pairs = pairs.filter(f"distance <= {settings.radius}")
    return candidate_pairs.select(
        *_WINDOW_KEYS, "item", "distance", "masses"
    ).distinct()
