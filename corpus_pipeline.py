"""Corpus pipeline: filter, deduplicate, decontaminate, mix and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last returns rows of ``docs`` with all
columns unchanged, including any extra columns. Empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse
from functools import partial
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession

from offblock.llm.decontamination import drop_contaminated
from offblock.llm.documents import tune_for_text
from offblock.llm.jaccard_join import drop_near_duplicates
from offblock.llm.labelled import score_column
from offblock.llm.mixing import apply_mix, plan_mix
from offblock.llm.queries import (
    MIX_SETTINGS,
    SCORE_THRESHOLD,
    read_documents,
    tokenize_and_verify,
)
from offblock.llm.toxicity import train_toxicity_model
from offblock.session import build_session
from offblock.sources.dataset import Dataset
from offblock.sources.files import Location
from offblock.sources.scratch import scratch_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop documents scored as toxic.

    Null text is scored as empty text, and duplicate rows get the same score. If there are no
    labels, all rows are kept.
    """
    tune_for_text(spark)
    model = train_toxicity_model(docs, Dataset(spark, sf_dir).table("labels"))
    return docs.filter(
        score_column(model, docs["text"].cast("string")) < SCORE_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates.

    Documents match at 80% Jaccard similarity of five-word shingles. Duplicate rows are kept once.
    Null and blank texts never match, so they are kept.
    """
    tune_for_text(spark)
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Null and empty texts are kept."""
    tune_for_text(spark)
    return drop_contaminated(docs, Dataset(spark, sf_dir).table("benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights, emitting each row at most twice with its original id.

    A null source is treated as its own source. Null and blank texts have no words and are excluded.
    """
    tune_for_text(spark)
    return apply_mix(docs, plan_mix(docs, **MIX_SETTINGS))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token files and read them back for a per-row report.

    Files are written to ``folder``, which defaults to a scratch directory. Null or empty text is
    encoded as just the end-of-sequence token.
    """
    tune_for_text(spark)
    return tokenize_and_verify(docs, folder)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each stage reads the previous stage's Parquet output.

    Stage tables and the ``tokens`` directory are written under ``output``, which defaults to a
    scratch directory. Rerunning with the same ``output`` resumes after the last completed stage
    and never deletes existing files.
    """
    root = Location(spark, str(output)) if output else scratch_folder(spark, "pipeline")
    stages = dict(
        STAGES, token_files=partial(write_tokens, folder=(root / "tokens").path)
    )
    docs = read_documents(spark, sf_dir)
    for name, stage in stages.items():
        location = _resolve_stage_location(root, name)
        if not location.exists():
            stage(spark, docs, sf_dir).write.parquet(location.path)
        docs = spark.read.parquet(location.path)
    return docs


def _resolve_stage_location(root: Location, name: str) -> Location:
    """Return the stage's completed output path or the next unused one, skipping partial writes."""
    attempts = chain([name], (f"{name}-{number}" for number in count(2)))
    paths = (root / f"{attempt}.parquet" for attempt in attempts)
    return next(
        path for path in paths if (path / "_SUCCESS").exists() or not path.exists()
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument(
        "output_dir", help="shared folder for each stage's table and the tokens"
    )
    args = parser.parse_args()
    report_df = run(build_session(), args.data_dir, args.output_dir)
    report_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
