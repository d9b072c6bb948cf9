"""Mix sources to target weights with Pareto order sampling (Rosén, 1997), entirely in Spark SQL.

The texts are scanned once to count words. Every later step works on a few numeric columns per
document, and no step collects a whole source into a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    get,
    inline,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    struct,
    try_divide,
    try_element_at,
    when,
)

from offblock.errors import require_columns
from offblock.llm.documents import doc_key, select_keyed_texts, stored_steps
from offblock.operators.frames import aggregate, derive
from offblock.operators.running_sums import with_prefix_sums
from offblock.sources.scratch import Workspace, materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_copies: int = 2,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count for a mix of ``volume`` times the corpus word count.

    ``weights`` maps each ``source`` to its weight (0 if missing), or is a sequence cycled over the
    sources in code point order, nulls last. A source's target is capped at ``max_copies`` times its
    size, and the excess is redistributed by weight.

    Every document first gets one copy per full pass over its source that fits in the target. Its
    ``inclusion`` probability for an extra copy is proportional to ``priority`` (by default the
    square root of its size) and capped at 1, which guarantees selection. The remaining documents
    are ranked by the ratio of random odds to inclusion odds and selected until the sample size is
    reached. That size is measured in words, so a source misses its target by at most half a
    document. The result is deterministic for a given ``seed``.

    Returns one row per input row: ``doc_key``, ``doc_id``, ``source``, ``size``, ``source_size``,
    ``target``, ``inclusion``, ``copies`` and ``taken`` (words sampled). Null and empty texts have
    size 0 and no copies. Null sources and ids are treated as regular values. A document with a null
    or non-positive priority gets no extra copy. Duplicate rows are all counted and are sampled
    together; ties are broken by key. An empty corpus gives an empty plan, and other columns are
    ignored.
    """
    require_columns(docs, ["source"], "The corpus")
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or volume < 0 or max_copies < 1:
        raise ValueError(
            "A mix needs non-negative weights and volume, and max_copies from 1 up."
        )

    with stored_steps(docs.sparkSession, "mix") as workspace:
        units = workspace.keep(_build_sampling_units(docs, priority))
        sources = workspace.keep(
            aggregate(units, ["stratum"], source_size="sum(words)")
        )
        targets = workspace.keep(
            _compute_source_targets(
                _add_source_weights(sources, weights, workspace),
                volume,
                max_copies,
                workspace,
            )
        )
        sampled = _draw_pareto_sample(
            _add_inclusion_probabilities(units.join(targets, "stratum"), workspace),
            seed,
            workspace,
        )
        plan = derive(sampled, _row="explode(sequence(1, n_rows))").selectExpr(
            *("doc_key", "doc_id", "stratum.source", "size", "source_size", "target"),
            *("inclusion", "copies", "copies * size AS taken"),
        )
        return materialize(plan, "mix")


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` by its copy count from ``plan_mix``, keeping all columns."""
    selected = aggregate(
        plan.filter("copies > 0"), ["doc_key", "source"], copies="max(copies)"
    )
    same_source = docs["source"].cast("string").eqNullSafe(selected["source"])
    joined = docs.join(selected, (doc_key(docs) == selected["doc_key"]) & same_source)
    return joined.select(inline(array_repeat(struct(docs["*"]), selected["copies"])))


def _build_sampling_units(docs: DataFrame, priority: Column | None) -> DataFrame:
    """Return one row per distinct document. ``stratum`` wraps its source as a non-null join key."""
    source = docs["source"].cast("string")
    stratum = struct(source.isNull().alias("is_null"), source.alias("source")).alias(
        "stratum"
    )
    priority_cols = (
        [] if priority is None else [priority.cast("double").alias("priority")]
    )
    texts = select_keyed_texts(docs, stratum, *priority_cols)
    texts = texts.withColumn(
        "size", regexp_count("text", lit(WORD_PATTERN)).cast("bigint")
    )
    texts = derive(
        texts,
        priority="greatest(nanvl(priority, 0), 0)" if priority_cols else "sqrt(size)",
    )
    group_cols = ["stratum", "doc_key", "doc_id", "size"]
    return aggregate(
        texts,
        group_cols,
        priority="max(priority)",
        n_rows="count(*)",
        words="sum(size)",
    )


def _add_source_weights(
    sources: DataFrame, weights: Weights, workspace: Workspace
) -> DataFrame:
    if isinstance(weights, Mapping):
        by_source = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        lookup = map_from_arrays(lit(list(by_source)), lit(list(by_source.values())))
        source_weight = try_element_at(
            lookup.cast("map<string, double>"), col("stratum.source")
        )
        null_weight = when(col("stratum.is_null"), float(weights.get(None, 0)))
        return sources.withColumn(
            "weight", coalesce(null_weight, source_weight, lit(0.0))
        )
    ranked = with_prefix_sums(sources, [], ["stratum"], workspace, place="1")
    pattern = lit([float(weight) for weight in weights])
    return ranked.withColumn(
        "weight", get(pattern, (col("place") % len(weights)).cast("int"))
    )


def _compute_source_targets(
    sources: DataFrame, volume: float, max_copies: int, workspace: Workspace
) -> DataFrame:
    """Compute each source's target word count, split into ``whole`` copies and ``remainder`` words.

    Uses water-filling: sources reach their caps in order of cap / weight. Assuming that all earlier
    sources are saturated gives a lower bound on the words per unit of weight, and the maximum of
    these bounds is the exact value.
    """
    capped = derive(sources, cap=f"double(source_size) * {max_copies}")
    capped = derive(capped, full_at="try_divide(cap, weight)")
    sum_exprs = {"caps_before": "if(weight > 0, cap, 0)", "weight_before": "weight"}
    capped = workspace.keep(
        with_prefix_sums(capped, [], ["full_at", "stratum"], workspace, **sum_exprs)
    )

    total_words, total_weight = capped.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    remaining_words = volume * float(total_words or 0) - col("caps_before")
    lower_bound = try_divide(
        remaining_words, (total_weight or 0.0) - col("weight_before")
    )
    words_per_weight = (
        capped.filter("weight > 0").agg(F.max(lower_bound)).first()[0] or 0.0
    )

    targets = capped.withColumn(
        "target", least("cap", col("weight") * words_per_weight)
    )
    targets = derive(targets, whole="int(coalesce(try_divide(target, source_size), 0))")
    return targets.selectExpr(
        "stratum",
        "source_size",
        "target",
        "whole",
        "target - whole * source_size AS remainder",
    )


def _add_inclusion_probabilities(units: DataFrame, workspace: Workspace) -> DataFrame:
    """Add probabilities ``min(1, scale * priority)`` that sample ``remainder`` words on average.

    As with the source targets, assuming that all higher-priority units have probability 1 gives a
    lower bound on the scale. The sums use decimals because double addition is order-dependent.
    """
    sum_exprs = {
        "words_below": "words",
        "mass_below": "CAST(words * priority AS DECIMAL(38, 12))",
    }
    units = workspace.keep(
        with_prefix_sums(
            units, ["stratum"], ["priority", "doc_key"], workspace, **sum_exprs
        )
    )
    remaining_words = "remainder - (source_size - words_below - words)"
    scale = f"coalesce(max(try_divide({remaining_words}, mass_below + words * priority)), 0)"
    scaled = units.join(
        workspace.keep(aggregate(units, ["stratum"], scale=scale)), "stratum"
    )
    return derive(scaled, inclusion="least(1D, scale * priority)").drop(
        "scale", *sum_exprs
    )


def _draw_pareto_sample(units: DataFrame, seed: int, workspace: Workspace) -> DataFrame:
    """Add ``copies``: the ``whole`` count, plus one for the units with the lowest Pareto ranks."""
    uniform = f"(shiftrightunsigned(xxhash64({seed}L, doc_key), 12) + 0.5D) / {2**52}"
    rank = "try_divide(uniform * (1 - inclusion), (1 - uniform) * inclusion)"
    ranked = derive(
        derive(units, uniform=uniform), rank=f"coalesce({rank}, double('Infinity'))"
    )
    ranked = with_prefix_sums(
        ranked, ["stratum"], ["rank", "doc_key"], workspace, ahead="words"
    )
    is_sampled = "inclusion > 0 AND ahead + words / 2 < remainder"
    return derive(ranked, copies=f"if(size = 0, 0, whole + int({is_sampled}))")
