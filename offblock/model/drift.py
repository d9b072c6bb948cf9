"""Feature drift detection between the training data and new flights."""

from __future__ import annotations

from pyspark.sql import DataFrame

from offblock.functions.logic import records
from offblock.functions.measures import EPSILON
from offblock.model.features import CATEGORICAL
from offblock.operators.frames import aggregate, derive
from offblock.warehouse.schema import WEATHER_MEASURES

# By a common rule of thumb, a population stability index (PSI) above this calls for retraining.
DRIFT_THRESHOLD = 0.25
# Keeps the logarithm finite when a bin is empty in one dataset.
_MIN_BIN_SHARE = 1e-6
# Weather uses a bin width of 5 degrees, millimetres or km/h, and congestion uses log2 bins.
# Bin indices stay doubles so that even extreme outliers get their own bins.
_SCALED_MEASURES = {
    measure: f"({measure} / 5 + {EPSILON})" for measure in WEATHER_MEASURES
}
_BIN_EXPRS = {
    **{name: name for name in CATEGORICAL},
    **{
        measure: f"rint({expr} - pmod({expr}, 1))"
        for measure, expr in _SCALED_MEASURES.items()
    },
    "slot_departures": "length(bin(slot_departures))",
}


def feature_drift(reference_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Compute each feature's PSI and the fraction of new flights in unseen bins.

    The model silently ignores unseen categories, such as a new month, so scores can go stale
    without raising an error. Returns no rows if either input is empty.
    """
    bins = records(
        {"feature": f"'{name}'", "bin": f"string({expr})"}
        for name, expr in _BIN_EXPRS.items()
    )
    binned_df = reference_df.selectExpr(
        f"inline({bins})", "false AS is_new"
    ).unionByName(current_df.selectExpr(f"inline({bins})", "true AS is_new"))
    count_exprs = {"known": "count_if(NOT is_new)", "new": "count_if(is_new)"}
    share_exprs = {
        f"{side}_share": (
            f"greatest(try_divide({side}, sum({side}) OVER (PARTITION BY feature)), {_MIN_BIN_SHARE})"
        )
        for side in count_exprs
    }
    feature_stats = aggregate(
        derive(aggregate(binned_df, ["feature", "bin"], **count_exprs), **share_exprs),
        ["feature"],
        known_flights="sum(known)",
        new_flights="sum(new)",
        unseen_share="try_divide(sum(if(known = 0, new, 0)), sum(new))",
        stability_index="sum((new_share - known_share) * ln(new_share / known_share))",
    )
    valid_stats = feature_stats.filter("known_flights > 0 AND new_flights > 0")
    return derive(valid_stats, has_drifted=f"stability_index > {DRIFT_THRESHOLD}")
