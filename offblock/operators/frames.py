"""Helpers for projections and aggregations written as named SQL expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offblock.functions.logic import Record, records

MAX_BROADCAST_ROWS = 250_000


def to_aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Convert a mapping of names to SQL expressions into aliased columns."""
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]


def derive(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns in one projection."""
    return rows.withColumns(
        {name: expr(expression) for name, expression in columns.items()}
    )


def map_columns(
    rows: DataFrame, columns: Iterable[str], rule: Callable[[str], str]
) -> DataFrame:
    """Replace each of ``columns`` with the SQL expression that ``rule`` returns for its name."""
    return derive(rows, **{name: rule(name) for name in columns})


def filter_without_pushdown(rows: DataFrame, condition: str) -> DataFrame:
    """Filter without predicate pushdown, for conditions on columns that are expensive to compute.

    Catalyst pushes a filter below the projections it depends on by inlining their expressions.
    For parsed fields, this prunes nothing at the scan and parses each value a dozen more times.
    A generator that yields zero or one row gives the same result and is not pushed down.
    """
    return derive(rows, _kept=f"explode(if({condition}, array(0), NULL))").drop("_kept")


def add_pushdown_barrier(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pass ``columns`` unchanged through a generator to hide their lineage from the optimizer.

    Before a join, this stops Catalyst from pushing inferred null checks below join key parsing.
    Between a join and an aggregation on its keys, it stops the aggregation from reusing the join's
    partitioning, which would prevent adaptive query execution from splitting skewed partitions.
    """
    column_list = ", ".join(columns)
    return rows.selectExpr(
        f"* EXCEPT ({column_list})", f"inline(array(struct({column_list})))"
    )


def aggregate(
    rows: DataFrame, group_by: Sequence[str], /, **measures: str
) -> DataFrame:
    """Compute the named aggregates for each ``group_by`` group."""
    return rows.groupBy(*group_by).agg(*to_aliased_columns(measures))


def aggregate_to_rows(
    rows: DataFrame, group_by: Sequence[str], row_specs: Iterable[Record]
) -> DataFrame:
    """Return one row per group and row spec, where a spec maps names to literals or aggregates.

    ``rows`` is scanned and aggregated once, regardless of the number of specs.
    """
    return aggregate(rows, group_by, _items=records(row_specs)).selectExpr(
        *group_by, "inline(_items)"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it has fewer partitions than that."""
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= min_partitions
        else df.repartition(min_partitions)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of known size that Spark can read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )


def create_lookup_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a numeric lookup table for joins: broadcast if small enough, otherwise shuffled."""
    rows = list(rows)
    lookup_df = create_local_df(spark, rows, schema)
    return broadcast(lookup_df) if len(rows) <= MAX_BROADCAST_ROWS else lookup_df
