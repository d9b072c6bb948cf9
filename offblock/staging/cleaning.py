"""The intermediate representation and row count metrics shared by all four feeds."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Observation

from offblock.operators.frames import filter_without_pushdown, to_aliased_columns
from offblock.sources.feeds import Feed
from offblock.sources.tables import Store, Table

log = logging.getLogger(__name__)

T = TypeVar("T")


@dataclass(frozen=True)
class RowLoss:
    """A feed's row counts by cleaning outcome. The last three fields sum to ``raw_rows``."""

    raw_rows: int
    missing_key_rows: int
    merged_rows: int
    kept_rows: int


@dataclass(frozen=True)
class DeduplicatedFeed:
    """A feed after deduplication and before rows with missing keys are dropped.

    Each row of ``groups`` carries its source row count in ``num_rows``, so a single aggregation
    produces both the cleaned rows and the row loss metrics.
    """

    feed: Feed
    groups: DataFrame

    def kept(self) -> DataFrame:
        """Return the deduplicated rows that have complete keys."""
        return self._keep(self.groups)

    def row_loss(self) -> DataFrame:
        """Return a single-row DataFrame with the fields of ``RowLoss``."""
        return self.groups.agg(*self._loss_counts())

    def write(self, store: Store, table: Table) -> RowLoss:
        """Overwrite ``table`` with the cleaned rows."""
        return self.write_with(partial(store.write, table))[1]

    def write_with(self, write_fn: Callable[[DataFrame], T]) -> tuple[T, RowLoss]:
        """Pass the cleaned rows to ``write_fn`` and collect row loss metrics in the same action."""
        observation = Observation()
        result = write_fn(
            self._keep(self.groups.observe(observation, *self._loss_counts()))
        )
        row_loss = RowLoss(**observation.get)
        log.info("Cleaned the %s feed: %s", self.feed.name, row_loss)
        return result, row_loss

    def _keep(self, groups: DataFrame) -> DataFrame:
        return filter_without_pushdown(groups, self.feed.has_keys)

    def _loss_counts(self) -> list[Column]:
        raw_count = "coalesce(sum(num_rows), 0)"
        valid_count = f"coalesce(sum(if({self.feed.has_keys}, num_rows, 0)), 0)"
        output_count = f"count_if({self.feed.has_keys})"
        return to_aliased_columns(
            {
                "raw_rows": raw_count,
                "missing_key_rows": f"{raw_count} - {valid_count}",
                "merged_rows": f"{valid_count} - {output_count}",
                "kept_rows": output_count,
            }
        )
