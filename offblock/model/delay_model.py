"""The fitted delay model, stored as a table of terms that is joined to score and copied to save."""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from offblock.errors import MissingInputError, UnusableDataError
from offblock.model import versions
from offblock.model.encoding import LOOKUP_TERM_ID_EXPR, Encoding, Scaling
from offblock.model.features import CATEGORICAL, NUMERIC
from offblock.model.fitting import fit_weights
from offblock.model.newton import MAX_ITERATIONS, FitResult, base_rate_weights
from offblock.operators.frames import derive, create_local_df
from offblock.sources.scratch import materialize
from offblock.sources.tables import Store, Table

log = logging.getLogger(__name__)

INTERCEPT = "intercept"
_DENSE_TERMS = (*NUMERIC, INTERCEPT)
# Weights, encodings and feature names share one table, so they are always replaced together.
MODEL_TERMS = Table(
    "model_terms",
    {
        "feature": "string",
        "category": "string",
        "num_flights": "bigint",
        "weight": "double",
        "center": "double",
        "scale": "double",
        "iterations": "int",
        "converged": "boolean",
    },
    key=("feature", "category"),
    defaults={"center": None, "scale": None},
)


class SingleClassError(UnusableDataError):
    """Raised when the training flights are all delayed or all on time."""


@dataclass(frozen=True)
class DelayModel:
    """A ridge logistic regression on the one-hot and standardized features of an ``Encoding``.

    ``terms`` is a materialized table with the ``MODEL_TERMS`` schema. Only the five
    ``dense_weights`` (numeric features and intercept) are held in memory.
    """

    terms: DataFrame
    encoding: Encoding
    dense_weights: dict[str, float]
    iterations: int
    converged: bool

    @classmethod
    def train(
        cls,
        cells: DataFrame,
        max_iterations: int = MAX_ITERATIONS,
        like: DelayModel | None = None,
    ) -> DelayModel:
        """Fit the encoding and weights. Materialize ``cells`` first, as it is read repeatedly.

        Warm-starting from a similar model, ``like``, saves passes without changing the result.
        """
        encoding = Encoding.learn(cells)
        categories = derive(encoding.categories, term=LOOKUP_TERM_ID_EXPR)
        if like:
            previous_weights = like.terms.select(*MODEL_TERMS.key, "weight")
            categories = categories.join(
                previous_weights, list(MODEL_TERMS.key), "left"
            ).fillna(0.0, "weight")
        term_table = categories.drop(*MODEL_TERMS.key).toArrow().sort_by("term")
        num_flights = encoding.num_flights
        num_delayed = term_table["delayed_flights"].to_numpy().sum() // len(CATEGORICAL)
        if not 0 < num_delayed < num_flights:
            raise SingleClassError("Training needs both delayed and punctual flights.")

        initial_weights = base_rate_weights(
            len(term_table) + len(_DENSE_TERMS), num_flights, num_delayed
        )
        warm_start = (
            np.append(term_table["weight"], list(like.dense_weights.values()))
            if like
            else None
        )
        term_ids = term_table["term"].to_numpy()
        fit = fit_weights(
            cells, encoding, term_ids, initial_weights, max_iterations, warm_start
        )
        if fit.converged:
            log.info(
                "The fit on %d flights converged in %d iterations",
                num_flights,
                fit.iterations,
            )
        else:
            log.warning("The fit did not converge within %d iterations", fit.iterations)
        return cls.from_terms(
            materialize(_build_term_rows(encoding, term_ids, fit), "model")
        )

    @classmethod
    def from_terms(cls, terms: DataFrame) -> DelayModel:
        dense = {
            row.feature: row
            for row in terms.filter(f"feature IN {_DENSE_TERMS}").collect()
        }
        scalings = {
            name: Scaling(dense[name].center, dense[name].scale) for name in NUMERIC
        }
        weights = {name: dense[name].weight for name in _DENSE_TERMS}
        intercept = dense[INTERCEPT]
        encoding = Encoding(terms, scalings, intercept.num_flights)
        return cls(terms, encoding, weights, intercept.iterations, intercept.converged)

    @classmethod
    def load(cls, store: Store) -> DelayModel:
        """Load the active model version from ``store``."""
        version = versions.get_active_version(store)
        if not version.has(MODEL_TERMS):
            raise MissingInputError(
                f"There is no delay model in {store.root}; train one first."
            )
        return cls.from_terms(version.read(MODEL_TERMS))

    def save(self, store: Store) -> None:
        """Save this model to ``store`` as a new version and activate it."""
        version = versions.create_version(store)
        version.write(MODEL_TERMS, self.terms)
        versions.activate_version(store, version)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` to a batch or streaming DataFrame. Unseen categories are ignored."""
        logit_terms = [f"{self.dense_weights[INTERCEPT]!r}D"]
        logit_terms += [f"coalesce(x_{name}, 0)" for name in CATEGORICAL]
        logit_terms += [f"{self.dense_weights[name]!r}D * x_{name}" for name in NUMERIC]
        probability_expr = f"1 / (1 + exp(-({' + '.join(logit_terms)}))) AS probability"
        return self.encoding.apply(df, "weight").selectExpr(
            *df.columns, probability_expr
        )


def _build_term_rows(
    encoding: Encoding, term_ids: np.ndarray, fit: FitResult
) -> DataFrame:
    spark, (weights, iterations, converged) = encoding.categories.sparkSession, fit
    weights_df = spark.createDataFrame(
        pa.table({"term": term_ids, "weight": weights[: len(term_ids)]})
    )
    indicators = derive(encoding.categories, term=LOOKUP_TERM_ID_EXPR).join(
        weights_df, "term"
    )
    indicators = derive(
        indicators, iterations=str(iterations), converged=str(converged)
    )
    scalings = {**encoding.scalings, INTERCEPT: (None, None)}
    dense_rows = (
        (name, "", encoding.num_flights, weight, *scalings[name], iterations, converged)
        for name, weight in zip(_DENSE_TERMS, weights[len(term_ids) :])
    )
    dense_df = create_local_df(spark, dense_rows, MODEL_TERMS.schema).coalesce(1)
    return MODEL_TERMS.conform(indicators).unionByName(dense_df)
