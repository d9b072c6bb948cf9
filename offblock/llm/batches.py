"""Running NumPy work on Arrow batches of documents."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offblock.llm.arrays import iter_text_slices

SLICE_BYTES = 256 << 10

Columns = Sequence[pa.Array | np.ndarray | list]


def map_partitions(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """``mapInArrow`` for work that yields plain columns in the order of ``schema``."""
    fields = StructType.fromDDL(schema)
    layout = to_arrow_schema(fields)

    def typed(column: pa.Array | np.ndarray | list, kind: pa.DataType) -> pa.Array:
        return (
            column.cast(kind)
            if isinstance(column, pa.Array)
            else pa.array(column, kind)
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            yield pa.record_batch(
                list(map(typed, columns, layout.types)), schema=layout
            )

    return rows.mapInArrow(run, fields)


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches cut so that arrays made from their ``text`` stay in the processor's cache."""
    for batch in batches:
        for part in iter_text_slices(batch["text"], slice_bytes):
            yield batch[part]


def map_text_batches(
    rows: DataFrame, work: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``work`` to small slices of ``rows``, which have a column ``text``."""
    return map_partitions(
        rows, lambda batches: map(work, slice_batches(batches)), schema
    )
