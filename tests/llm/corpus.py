"""Small synthetic test corpora generated from random syllables."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from offblock.operators.frames import create_local_df

Document = tuple[int | None, str | None]

_SYLLABLES = "ba ke li mo nu pré sa tö vi za che dor fen gal hum jin".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "doc_key size copies score label edges removed words place row digest start n_tokens".split()


def words(n_words: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(n_words: int, seed: object) -> str:
    return " ".join(words(n_words, seed))


def replace_words(text: str, *positions: int, mark: object = "") -> str:
    """Return ``text`` with the words at ``positions`` replaced by placeholder tokens."""
    return " ".join(
        f"edit{mark}x{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def make_edge_case_documents() -> list[Document]:
    """Return documents with nulls, blanks, long text, duplicate rows and IDs, and extreme IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n"),
        (9004, "one"),
        (9005, generate_text(30_000, "long")),
        (9006, generate_text(70, "twice")),
        (9006, generate_text(70, "twice")),
        (9007, generate_text(60, "tie a")),
        (9007, generate_text(60, "tie b")),
        (9008, "nul\0byte \xa0no-break\u2003 \N{GRINNING FACE} " + "x" * 300),
        (None, generate_text(60, "no id")),
        (None, None),
        (-(2**62), generate_text(60, "negative")),
    ]


def make_corpus_df(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Build a corpus of up to three partitions, with extra columns to expose name collisions."""
    docs_df = create_local_df(
        spark, rows, f"doc_id bigint, text string{extra_schema}"
    ).coalesce(3)
    return docs_df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by ``repr`` for order-independent comparison, regardless of value types."""
    return sorted(map(tuple, rows), key=repr)
