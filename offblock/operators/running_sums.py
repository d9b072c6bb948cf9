"""Running sums over groups of any size, without a window's one-task-per-group bottleneck."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, spark_partition_id

from offblock.sources.scratch import Workspace


def with_prefix_sums(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    workspace: Workspace,
    /,
    **sums: str,
) -> DataFrame:
    """Add an exclusive prefix sum within each group for every named expression in ``sums``.

    Rows are range-partitioned, which also splits skewed groups, and materialized so the boundaries
    stay fixed even if executors are lost. One window then runs within each partition and another
    over the partition totals. ``group_by`` columns must not be null.
    """
    partitioned_df = df.repartitionByRange(*group_by, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned_df = workspace.keep(partitioned_df)
    range_keys = [*group_by, "_range"]

    totals = partitioned_df.groupBy(*range_keys).agg(
        *(F.sum(expr(sums[name])).alias(name) for name in sums)
    )
    group_window = Window.partitionBy(*group_by).orderBy("_range")
    offsets = totals.select(
        *range_keys,
        *(_sum_preceding(name, group_window).alias(f"_{name}") for name in sums),
    )

    partition_window = Window.partitionBy(*range_keys).orderBy(*order_by)
    prefix_sums = {
        name: col(f"_{name}") + _sum_preceding(sums[name], partition_window)
        for name in sums
    }
    return (
        partitioned_df.join(offsets, range_keys)
        .withColumns(prefix_sums)
        .select(*df.columns, *sums)
    )


def _sum_preceding(expression: str, window: WindowSpec) -> Column:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(expr(expression)).over(preceding_window), lit(0))
