"""Exact evaluation metrics for predicted delay probabilities."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from offblock.functions.logic import records
from offblock.functions.measures import divide_or_zero
from offblock.operators.frames import aggregate, derive
from offblock.operators.numbering import add_row_numbers

THRESHOLDS_PCT = (30, 50, 70)


@dataclass(frozen=True)
class PredictionRule:
    """A rule for predicting a delay, with metrics as SQL expressions over ``count_outcomes``."""

    name: str
    condition: str

    @classmethod
    def at_least(cls, percent: int) -> PredictionRule:
        return cls(f"from_{percent}", f"probability >= {percent / 100}D")

    @property
    def counts(self) -> dict[str, str]:
        tp, fp = f"tp_{self.name}", f"fp_{self.name}"
        return {
            "tp": tp,
            "fp": fp,
            "tn": f"(punctual - {fp})",
            "fn": f"(delayed - {tp})",
        }

    @property
    def measures(self) -> dict[str, str]:
        tp, fp, tn, _ = self.counts.values()
        return {
            "accuracy": divide_or_zero(f"{tp} + {tn}", "delayed + punctual"),
            "precision_delayed": divide_or_zero(tp, f"{tp} + {fp}"),
            "recall_delayed": divide_or_zero(tp, "delayed"),
        }


DEFAULT_PREDICTION_RULE = PredictionRule("likely", "probability > 0.5D")
STANDARD_PREDICTION_RULES = (
    DEFAULT_PREDICTION_RULE,
    *map(PredictionRule.at_least, THRESHOLDS_PCT),
)


def count_outcomes(
    scored: DataFrame,
    group_cols: Sequence[str] = (),
    predictions: Sequence[PredictionRule] = STANDARD_PREDICTION_RULES,
) -> DataFrame:
    """Compute class counts, ``mean_probability``, ``roc_auc`` and each rule's TP and FP per group.

    ``scored`` must have ``probability``, ``num_flights`` and ``delayed_flights``. Class counts are
    returned as ``delayed`` and ``punctual``. The AUC is the fraction of concordant (delayed,
    on-time) pairs, with ties counting half. To avoid enumerating pairs or sorting a group in one
    task, the distinct scores are range-partitioned: pairs within a partition are counted with a
    running sum, and pairs across partitions are derived from the partition totals.
    """
    scores = aggregate(
        scored,
        [*group_cols, "probability"],
        delayed="sum(delayed_flights)",
        punctual="sum(num_flights - delayed_flights)",
    )
    scores = derive(
        scores.repartitionByRange(*group_cols, "probability"),
        _range="spark_partition_id()",
    )
    confusion_exprs = {
        f"{outcome}_{rule.name}": f"if({rule.condition}, {count_col}, 0)"
        for rule in predictions
        for outcome, count_col in {"tp": "delayed", "fp": "punctual"}.items()
    }
    scores = derive(
        scores,
        ordered=f"delayed * ({_cumulative_on_time_count([*group_cols, '_range'], 'probability')} - punctual / 2)",
        expected="probability * (delayed + punctual)",
        **confusion_exprs,
    )
    sum_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for name in ("delayed", "punctual", "ordered", "expected", *confusion_exprs)
    }
    partition_totals = derive(
        aggregate(scores, [*group_cols, "_range"], **sum_exprs),
        ordered=f"ordered + double(delayed) * ({_cumulative_on_time_count(group_cols, '_range')} - punctual)",
    )
    return derive(
        aggregate(partition_totals, group_cols, **sum_exprs),
        roc_auc="try_divide(ordered, double(delayed) * punctual)",
        mean_probability="try_divide(expected, delayed + punctual)",
    ).drop("ordered", "expected")


def _cumulative_on_time_count(partition_cols: Sequence[str], order_col: str) -> str:
    partition_clause = (
        f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    )
    return f"sum(punctual) OVER ({partition_clause} ORDER BY {order_col} ROWS UNBOUNDED PRECEDING)"


def threshold_metrics(outcomes: DataFrame) -> DataFrame:
    """Return one row per threshold with confusion counts, accuracy, precision, recall and AUC."""
    rules = {percent: PredictionRule.at_least(percent) for percent in THRESHOLDS_PCT}
    rows = records(
        {
            "threshold_pct": str(percent),
            "n_validation": "delayed + punctual",
            **rule.counts,
            **rule.measures,
        }
        for percent, rule in rules.items()
    )
    return outcomes.selectExpr(f"inline({rows})", "roc_auc")


def class_report(outcomes: DataFrame) -> DataFrame:
    """Return precision, recall and F1 per class, with macro and support-weighted averages."""
    tp, fp, tn, fn = DEFAULT_PREDICTION_RULE.counts.values()
    on_time_metrics = _class_metrics(tn, fn, fp)
    delayed_metrics = _class_metrics(tp, fp, fn)
    macro_avg = {
        name: f"({on_time_metrics[name]} + {delayed_metrics[name]}) / 2"
        for name in delayed_metrics
    }
    weighted_avg = {
        name: divide_or_zero(
            f"{on_time_metrics[name]} * punctual + {delayed_metrics[name]} * delayed",
            "punctual + delayed",
        )
        for name in delayed_metrics
    }
    rows = [
        {"class_name": "'0'", **on_time_metrics, "support": "punctual"},
        {"class_name": "'1'", **delayed_metrics, "support": "delayed"},
        {"class_name": "'macro avg'", **macro_avg, "support": "punctual + delayed"},
        {
            "class_name": "'weighted avg'",
            **weighted_avg,
            "support": "punctual + delayed",
        },
    ]
    return outcomes.selectExpr(f"inline({records(rows)})")


def _class_metrics(tp: str, fp: str, fn: str) -> Mapping[str, str]:
    return {
        "precision_value": divide_or_zero(tp, f"{tp} + {fp}"),
        "recall_value": divide_or_zero(tp, f"{tp} + {fn}"),
        "f1": divide_or_zero(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    }


def calibration(scored_flights: DataFrame) -> DataFrame:
    """Compare predicted and observed delay rates per decile of predicted probability."""
    flights = scored_flights.select("probability", "flight_id", "label")
    ranked = add_row_numbers(flights, ["probability", "flight_id"], "position", start=0)
    return aggregate(
        derive(ranked, decile=f"int(1 + 10 * position div {max(ranked.count(), 1)}L)"),
        ["decile"],
        num_flights="count(*)",
        min_probability="min(probability)",
        mean_probability="avg(probability)",
        max_probability="max(probability)",
        delayed_flights="sum(label)",
        observed_rate="avg(label)",
    )
