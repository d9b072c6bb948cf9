"""Document keys, join helpers and Spark settings shared by all corpus operators.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. They read no other
columns unless documented, so extra columns cannot collide with internal ones. Ids should be unique,
but duplicates are tolerated: rows are identified by ``doc_key``, a composite of the id and a hash
of the text. Keys sort by id, with nulls last. Rows with the same id and text share a key.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, to_json

from offblock.errors import require_columns
from offblock.session import temporarily
from offblock.sources.scratch import Workspace

KEY_TYPE = "struct<id: bigint, variant: int>"
DOC_KEY = f"doc_key {KEY_TYPE}"
# Limit how much text a task holds in memory at once. These settings do not affect results.
TEXT_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# Assumes narrow numeric rows, so the row limit also bounds the broadcast size in bytes.
MAX_BROADCAST_ROWS = 1_000_000
_LAST_ID = 2**63 - 1


def tune_for_text(spark: SparkSession) -> None:
    """Apply ``TEXT_SETTINGS``, since Spark's defaults assume rows far smaller than documents."""
    for name, value in TEXT_SETTINGS.items():
        spark.conf.set(name, value)


@contextmanager
def stored_steps(spark: SparkSession, label: str) -> Iterator[Workspace]:
    """Yield a workspace with forced skew join optimization and shuffle cleanup after each step."""
    with temporarily(spark, _STEP_SETTINGS), Workspace(spark, label) as workspace:
        yield workspace


def doc_key(docs: DataFrame) -> Column:
    doc_id = docs["doc_id"].cast("bigint")
    text = docs["text"].cast("string")
    return struct(
        coalesce(doc_id, lit(_LAST_ID)).alias("id"),
        F.hash(doc_id.isNull(), text).alias("variant"),
    )


def select_keyed_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_key``, ``doc_id``, ``text`` and ``extra_columns``. Null text becomes empty."""
    require_columns(docs, ("doc_id", "text"), "The corpus")
    return docs.select(
        doc_key(docs).alias("doc_key"),
        docs["doc_id"].cast("bigint").alias("doc_id"),
        coalesce(docs["text"].cast("string"), lit("")).alias("text"),
        *extra_columns,
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized, narrow numeric DataFrame if it is small enough."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def semi_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep rows whose ``doc_key`` is in the materialized ``keys``.

    Small key sets are broadcast to avoid shuffling ``df``.
    """
    return df.join(broadcast_if_small(keys.select("doc_key")), "doc_key", "left_semi")


def anti_join_keys(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Drop rows whose key is in the materialized ``excluded_keys``, preserving all columns."""
    keys = broadcast_if_small(excluded_keys.select("doc_key"))
    return docs.join(keys, doc_key(docs) == keys["doc_key"], "left_anti")


def deduplicate_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Deterministically select one full row of ``docs`` per key in the materialized ``keys``."""
    matched_docs = semi_join_keys(
        docs.select(doc_key(docs).alias("doc_key"), struct("*").alias("row")), keys
    )
    tiebreaker = to_json(col("row").dropFields("text"))
    row_number = F.row_number().over(Window.partitionBy("doc_key").orderBy(tiebreaker))
    return (
        matched_docs.withColumn("place", row_number).filter("place = 1").select("row.*")
    )
