"""Tests for text tokenization and token file round trips."""

import os
import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from offblock.errors import OffblockError
from offblock.llm.token_files import (
    MANIFEST_FILE,
    TokenFile,
    read_token_files,
    write_token_files,
)
from offblock.llm.tokenizing import BatchEncoder
from offblock.sources.files import Location
from tests.llm.corpus import (
    make_corpus_df,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
BYTE_LEVEL_TOKENIZER = TOKENIZER_DIR / "byte_bpe_50k.json"


def encode_reference_ids(
    tokenizer_path: Path, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    "file", [BYTE_LEVEL_TOKENIZER, TOKENIZER_DIR / "word_bpe_49k.json"]
)
def test_cached_word_encoding_matches_reference_tokenizer(file):
    rng = random.Random(0)
    encoder = BatchEncoder(file.read_text())
    fragments = [*"    \n\t\r\x1f\x85\xa0\u2028\u3000'.,!-0é中😀\0"]
    fragments += ["'s", "'ll", "the", "ßà", "<|endoftext|>"]
    for _ in range(3):
        texts = [
            None,
            *(
                "".join(rng.choices(fragments, k=rng.randint(0, 30)))
                for _ in range(400)
            ),
        ]
        token_ids, offsets = encoder.encode(pa.array(texts))
        assert [
            ids.tolist() for ids in np.split(token_ids, offsets[1:-1])
        ] == encode_reference_ids(file, texts)


def test_documents_round_trip_in_id_order(spark, tmp_path, as_if_large, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rows = [
        (n * 37 % 101, generate_text(n % 30, n)) for n in range(101)
    ] + make_edge_case_documents()
    manifest_df = write_token_files(
        make_corpus_df(spark, rows),
        tmp_path,
        BYTE_LEVEL_TOKENIZER,
        0,
        sequence_length=64,
        tokens_per_file=600,
    )
    (tmp_path / "tokens-of-a-lost-task.arrow").write_bytes(b"half a file")
    written_rows = sorted(
        read_token_files(spark, tmp_path).collect(), key=lambda row: row.start
    )

    token_ids = [np.frombuffer(row.ids, "<u4").tolist() for row in written_rows]
    doc_ids, texts = zip(*rows)
    expected = zip(
        doc_ids,
        ([*ids, 0] for ids in encode_reference_ids(BYTE_LEVEL_TOKENIZER, texts)),
    )
    assert sort_rows(zip((row.doc_id for row in written_rows), token_ids)) == sort_rows(
        expected
    )
    assert [row.doc_id for row in written_rows] == sorted(
        doc_ids, key=lambda n: (n is None, n or 0)
    )
    assert [row.start + row.n_tokens for row in written_rows] == list(
        accumulate(map(len, token_ids))
    )

    files = [
        TokenFile(f"{tmp_path}/{row.file}")
        for row in manifest_df.orderBy("start").collect()
    ]
    sequences = [file[index] for file in files for index in range(len(file))]
    assert len(files) > 4 and all(
        len(seq) == len(mask) == 64 for seq, mask in sequences
    )
    assert not any(sequence.flags.owndata for sequence, _ in sequences)
    unpadded = np.concatenate(
        [sequence[mask.to_pylist()] for sequence, mask in sequences]
    )
    assert unpadded.tolist() == [
        token for doc_tokens in token_ids for token in doc_tokens
    ]


def test_failed_manifest_commit_leaves_no_manifest_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    def raise_os_error(*_):
        raise OSError("stopped")

    docs_df = make_corpus_df(spark, [(n, generate_text(20, n)) for n in range(5)])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Location, "move_to", raise_os_error)
        write_token_files(docs_df, tmp_path, BYTE_LEVEL_TOKENIZER, 0)
    assert list(tmp_path.glob("*.arrow")) and not (tmp_path / MANIFEST_FILE).exists()

    write_token_files(docs_df, tmp_path, BYTE_LEVEL_TOKENIZER, 0)
    written_rows = read_token_files(spark, tmp_path).orderBy("start").collect()
    assert [row.doc_id for row in written_rows] == list(range(5))


def test_empty_corpus_writes_empty_manifest_and_rejects_overwrite(spark, tmp_path):
    assert (
        write_token_files(
            make_corpus_df(spark, []), tmp_path, BYTE_LEVEL_TOKENIZER, 0
        ).collect()
        == []
    )
    assert read_token_files(spark, tmp_path).collect() == []
    with pytest.raises(OffblockError, match="already holds"):
        write_token_files(make_corpus_df(spark, []), tmp_path, BYTE_LEVEL_TOKENIZER, 0)
