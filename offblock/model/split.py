"""Stratified train/validation split."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame

from offblock.operators.sampling import flag_stratified_sample

VALIDATION_SHARE = 0.2
SEED = 42


def stratified_split(
    features: DataFrame, validation_share: float = VALIDATION_SHARE, seed: int = SEED
) -> DataFrame:
    """Flag exactly ``validation_share`` of the rows, rounded up, as ``is_validation``.

    The sample is stratified by label to preserve the delay rate. It depends only on the seed and
    the flight ids, not on row order or partitioning.
    """
    if not 0 < validation_share < 1:
        raise ValueError("The validation share must lie between 0 and 1.")
    num_flights, num_delayed = features.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    num_validation = math.ceil(num_flights * Fraction(str(validation_share)))
    num_validation_delayed = math.floor(
        Fraction(num_validation * num_delayed, num_flights or 1) + Fraction(1, 2)
    )
    sample_size = f"if(label = 1, {num_validation_delayed}L, {num_validation - num_validation_delayed}L)"
    return flag_stratified_sample(
        features,
        "flight_id",
        sample_size,
        strata=["label"],
        seed=seed,
        flag="is_validation",
    )
