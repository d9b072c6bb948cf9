"""Tests for the corpus pipeline stages using synthetic documents."""

from collections import Counter

import corpus_pipeline
from offblock.llm.token_files import read_token_files
from offblock.operators.frames import create_local_df
from tests.llm.corpus import (
    make_corpus_df,
    replace_words,
    make_edge_case_documents,
    generate_text,
)
from tests.llm.test_classifiers import toxicity_example

ITEM = generate_text(30, "item")


def write_tables(spark, folder, rows, labels):
    make_corpus_df(spark, rows, ", source string").write.parquet(
        f"{folder}/documents.parquet"
    )
    create_local_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    benchmark_df = create_local_df(spark, [(1, ITEM)], "item_id bigint, text string")
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    original = generate_text(200, "original")
    texts = [
        (n, toxicity_example(n)[0]) for n in range(400)
    ] + make_edge_case_documents()
    texts += [(500, original), (501, original), (502, replace_words(original, 100))]
    texts += [(503, f"{generate_text(50, 503)} {ITEM}")]
    rows = [(n, text, ["a", "b", None][(n or 0) % 3]) for n, text in texts]
    write_tables(
        spark, tmp_path, rows, [(n, toxicity_example(n)[1]) for n in range(360)]
    )

    result_df = corpus_pipeline.run(spark, str(tmp_path), tmp_path / "out")
    table_names = ["../documents", *(name for name, _ in corpus_pipeline.STAGES)]
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}.parquet") for name in table_names
    ]
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    doc_id_counts = [
        Counter(row.doc_id for row in df.select("doc_id").collect()) for df in stage_dfs
    ]

    raw, non_toxic, deduplicated, decontaminated, mixed, written = doc_id_counts
    assert raw - non_toxic == Counter(range(0, 400, 4))
    assert non_toxic - deduplicated == Counter([501, 502, 9006])
    assert deduplicated - decontaminated == Counter([503])
    assert {mixed[n] / decontaminated[n] for n in mixed if n is not None} == {1, 2}
    assert written == mixed
    assert read_token_files(spark, tmp_path / "out/tokens").count() == mixed.total()
    resumed_df = corpus_pipeline.run(spark, str(tmp_path), tmp_path / "out")
    assert resumed_df.inputFiles() == result_df.inputFiles()


def test_interrupted_stage_reruns_without_overwriting_partial_output(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", lambda spark, docs, folder: docs)]
    )
    write_tables(spark, tmp_path, [(1, "one", "a"), (2, "two", "a")], [])
    partial_file = tmp_path / "out/copy.parquet/part-0.parquet"
    partial_file.parent.mkdir(parents=True)
    # Simulate a partially written file from an interrupted job.
    partial_file.write_bytes(b"half a file")

    for _ in range(2):
        result_df = corpus_pipeline.run(spark, str(tmp_path), tmp_path / "out")
        assert sorted(row.doc_id for row in result_df.collect()) == [1, 2]
    assert partial_file.read_bytes() == b"half a file"
    assert len(list(tmp_path.glob("out/copy*.parquet"))) == 2


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result_df.isEmpty()
    )
