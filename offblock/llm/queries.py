"""Predefined queries that run the corpus operators on a data directory with production parameters.

The directory contains the tables ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality,
toxic) and ``benchmark`` (item_id, text), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from offblock.errors import MissingInputError
from offblock.llm.decontamination import flag_contaminated
from offblock.llm.documents import tune_for_text
from offblock.llm.jaccard_join import SimilaritySettings, near_duplicate_groups
from offblock.llm.labelled import TextModel, score_documents
from offblock.llm.line_dedup import remove_repeated_lines
from offblock.llm.mixing import plan_mix
from offblock.llm.quality import train_quality_model
from offblock.llm.substring_dedup import remove_repeated_passages
from offblock.llm.suffix_dedup import remove_repeated_bytes
from offblock.llm.token_files import MANIFEST_FILE, read_token_files, write_token_files
from offblock.llm.toxicity import train_toxicity_model
from offblock.sources.dataset import Dataset
from offblock.sources.files import Location
from offblock.sources.scratch import scratch_folder

MIX_SETTINGS = {"weights": (3, 1, 2), "volume": 1.5, "max_copies": 2}
SCORE_THRESHOLD = 0.7
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 0


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    tune_for_text(spark)
    return Dataset(spark, data_dir).table("documents")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a 150% mix, cycling source weights 3, 1, 2."""
    plan = plan_mix(read_documents(spark, data_dir), **MIX_SETTINGS)
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
        "inclusion",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing every copy of any duplicated 200-byte substring."""
    return remove_repeated_bytes(
        read_documents(spark, data_dir), min_bytes=200
    ).selectExpr(
        *("doc_id", "n_bytes", "n_removed"),
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 20-word passages that occur earlier in the corpus."""
    deduped = remove_repeated_passages(
        read_documents(spark, data_dir), 20, keep_layout=False
    )
    return deduped.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that differ from an earlier line by at most one word."""
    deduped = remove_repeated_lines(read_documents(spark, data_dir))
    n_removed_expr = "bigint(size(removed_lines)) AS n_removed"
    return deduped.selectExpr(
        "doc_id", "n_lines", n_removed_expr, "removed_lines", "text"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linked by 90% Jaccard similarity of three-word shingles."""
    groups = near_duplicate_groups(
        read_documents(spark, data_dir), SimilaritySettings(3, 0.9)
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item."""
    benchmark = Dataset(spark, data_dir).table("benchmark")
    return flag_contaminated(read_documents(spark, data_dir), benchmark)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels from training."""
    return _train_and_score(spark, data_dir, train_toxicity_model, _in_fold(1, of=3))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out a quarter of the labels from training."""
    return _train_and_score(spark, data_dir, train_quality_model, _in_fold(2, of=4))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files and read back each document's offset, token count and checksum."""
    return tokenize_and_verify(read_documents(spark, data_dir))


def tokenize_and_verify(
    docs: DataFrame, folder: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write ``docs`` as token files, by default to scratch space, and checksum each document's ids.

    If ``folder`` already has a manifest, the write is skipped and the existing files are read.
    """
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise MissingInputError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}."
        )
    folder = folder or scratch_folder(docs.sparkSession, "token-files").path
    if not (Location(docs.sparkSession, folder) / MANIFEST_FILE).exists():
        write_token_files(
            docs, folder, Path(tokenizer_dir) / TOKENIZER_FILE, EOS_TOKEN_ID
        )
    tokenized = read_token_files(docs.sparkSession, folder)
    return tokenized.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


def _train_and_score(
    spark: SparkSession,
    data_dir: str,
    train_fn: Callable[[DataFrame, DataFrame], TextModel],
    is_held_out: Column,
) -> DataFrame:
    docs = read_documents(spark, data_dir)
    model = train_fn(
        docs, Dataset(spark, data_dir).table("labels").filter(~is_held_out)
    )
    scored = score_documents(docs, model, SCORE_THRESHOLD)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")
