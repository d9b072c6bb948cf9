"""Feature encoding: one-hot encode categories seen in training and standardize numeric features.

Categories are kept in a lookup table and resolved with joins, regardless of cardinality.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from offblock.functions.logic import records
from offblock.model.features import CATEGORICAL, FEATURES, NUMERIC
from offblock.operators.frames import aggregate, derive
from offblock.sources.scratch import materialize


def term_id(feature: str, category: str) -> str:
    """Return a SQL expression that hashes a feature and category to a fixed-size 64-bit id."""
    return f"xxhash64({feature}, string({category}))"


# The term id expression for each categorical feature column.
FEATURE_TERM_ID_EXPRS = {name: term_id(f"'{name}'", name) for name in CATEGORICAL}
LOOKUP_TERM_ID_EXPR = term_id("feature", "category")


class Scaling(NamedTuple):
    """A numeric feature's mean and population standard deviation (1 for a constant feature)."""

    center: float
    scale: float


@dataclass(frozen=True)
class Encoding:
    """Categories and scaling parameters fitted on ``num_flights`` flights.

    ``categories`` is a materialized table with one row per ``feature`` and ``category``.
    """

    categories: DataFrame
    scalings: Mapping[str, Scaling]
    num_flights: int

    @classmethod
    def learn(cls, cells: DataFrame) -> Encoding:
        """Fit the encoding, weighting each cell by its flight count.

        Uses two passes because the one-pass formula loses precision when the variance is small
        relative to the mean. The second pass also sums ``num_flights`` and ``delayed_flights``
        per category.
        """
        totals = cells.selectExpr("sum(num_flights)", *map(_mean_expr, NUMERIC))
        num_flights, *centers = totals.first()

        category_structs = records(
            {"feature": f"'{n}'", "category": f"string({n})"} for n in CATEGORICAL
        )
        count_columns = ("num_flights", "delayed_flights")
        deviations = {
            name: f"({name} - {center!r}D)" for name, center in zip(NUMERIC, centers)
        }
        squared = derive(
            cells,
            **{n: f"{dev} * {dev} * num_flights" for n, dev in deviations.items()},
        )
        sum_exprs = {name: f"sum({name})" for name in (*count_columns, *NUMERIC)}
        categories = squared.selectExpr(f"inline({category_structs})", *sum_exprs)
        categories = materialize(
            aggregate(categories, ["feature", "category"], **sum_exprs), "categories"
        )

        variances = categories.selectExpr(
            *(f"sum({n}) / sum(num_flights)" for n in NUMERIC)
        ).first()
        scalings = {
            name: Scaling(center, math.sqrt(variance or 0) or 1.0)
            for name, center, variance in zip(NUMERIC, centers, variances)
        }
        return cls(categories.drop(*NUMERIC), scalings, num_flights or 0)

    @property
    def scaled(self) -> dict[str, str]:
        """SQL expressions that standardize each numeric feature, keyed by ``x_<feature>``."""
        return {
            f"x_{name}": f"({name} - {center!r}D) / {scale!r}D"
            for name, (center, scale) in self.scalings.items()
        }

    def apply(self, df: DataFrame, value_expr: str) -> DataFrame:
        """Add an ``x_<feature>`` column for every feature to a batch or streaming DataFrame.

        Numeric features are standardized. Categorical features get ``value_expr`` evaluated on
        ``categories``, or null for categories unseen in training. All joins use the same lookup
        table, so Spark broadcasts it once if it is small enough.
        """
        lookup_df = self.categories.selectExpr(LOOKUP_TERM_ID_EXPR, value_expr)
        for name, term_expr in FEATURE_TERM_ID_EXPRS.items():
            df = derive(df, _term=term_expr).join(
                lookup_df.toDF("_term", f"x_{name}"), "_term", "left"
            )
        return derive(df, **self.scaled).drop("_term")

    def explain(self, df: DataFrame, id_column: str) -> DataFrame:
        """Unpivot to one ``encoded`` value per row and feature, omitting unseen categories."""
        feature_structs = records(
            {
                "feature": f"'{name}'",
                "category": f"string({name if name in CATEGORICAL else 'NULL'})",
                "encoded": f"x_{name}",
            }
            for name in FEATURES
        )
        is_known = "encoded IS NOT NULL" if self.num_flights else "false"
        return (
            self.apply(df, "1D")
            .selectExpr(id_column, f"inline({feature_structs})")
            .filter(is_known)
        )


def _mean_expr(measure: str) -> str:
    """Return a SQL expression for the flight-weighted mean, exact for a constant column."""
    mean = f"sum(double({measure}) * num_flights) / sum(num_flights)"
    return f"coalesce(if(min({measure}) = max({measure}), double(min({measure})), {mean}), 0)"
