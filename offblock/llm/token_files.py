"""Store token ids as Arrow IPC files of fixed-length sequences that a trainer can memory-map.

Documents are concatenated in id order, each followed by an EOS token, and packed into sequences.
Each row of a file is one sequence:

- ``input_ids``: a fixed-size list of 16-bit ids, or 32-bit ids if the vocabulary needs them;
- ``mask``: a fixed-size list of booleans, false only for the padding at the end of a file;
- ``documents``: the ``doc_id`` and exclusive ``end`` of each document that ends in the sequence.

A Parquet manifest lists the files in order. It is committed atomically as the last step and only
references files from successful task attempts. Readers therefore never see duplicate or partially
written data after an executor loss or an aborted job, and an aborted job is safe to rerun.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offblock.errors import OffblockError
from offblock.llm.arrays import to_binary_array, lengths_to_offsets
from offblock.llm.batches import Columns, map_partitions, slice_batches
from offblock.llm.documents import DOC_KEY, select_keyed_texts, stored_steps
from offblock.llm.tokenizing import BatchEncoder
from offblock.operators.running_sums import with_prefix_sums
from offblock.sources.dataset import read_parquet
from offblock.sources.files import Location

MANIFEST_FILE = "manifest.parquet"
_ENCODING_BATCH_BYTES = 4 << 20
_FILES_SCHEMA = f"{DOC_KEY}, file string, n_documents bigint, n_tokens bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | Path,
    eos_token_id: int,
    sequence_length: int = 2048,
    tokens_per_file: int = 1 << 28,
) -> DataFrame:
    """Tokenize all texts, write the token files to ``folder`` and return the manifest.

    The manifest has one row per ``file`` with its ``n_documents``, ``n_tokens`` and global token
    offset ``start``. ``folder`` must be shared by the executors, be on a file system that PyArrow
    supports, and not already contain a manifest. ``tokenizer_file`` is only read on the driver.

    A null or empty text is encoded as just the EOS token, and a long text spans multiple sequences.
    Duplicate rows are all written, consecutively. Ties in ``doc_id`` are broken by key, and null
    ids sort last. An empty corpus gives an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = Location(spark, str(folder)).qualified()
    if (Location(spark, folder) / MANIFEST_FILE).exists():
        raise OffblockError(f"{folder} already holds token files.")
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chunks = _encode_batches(batches, tokenizer_json.value, eos_token_id)
        for file_idx, first_chunk in enumerate(chunks):
            # The index orders a task's files when duplicate rows give several the same first key.
            file_name = f"tokens-{file_idx:06}-{uuid.uuid4().hex}.arrow"
            file_chunks = _take_chunks(chain([first_chunk], chunks), tokens_per_file)
            n_documents, n_tokens = _write_file(
                f"{folder}/{file_name}", _pack_sequences(file_chunks, sequence_length)
            )
            yield first_chunk.keys[:1], [file_name], [n_documents], [n_tokens]

    sort_cols = ("doc_key.id", "doc_key.variant")
    sorted_texts = (
        select_keyed_texts(docs)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    with stored_steps(spark, "tokens") as workspace:
        manifest = workspace.keep(
            map_partitions(sorted_texts, write_partition, _FILES_SCHEMA)
        )
        manifest = with_prefix_sums(
            manifest, [], ["doc_key", "file"], workspace, start="n_tokens"
        )
        _publish_manifest(manifest.drop("doc_key"), Location(spark, folder))
    return read_parquet(spark, f"{folder}/{MANIFEST_FILE}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files into one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` holds its token ids, including the EOS
    token, as little-endian unsigned 32-bit integers.
    """
    folder = Location(spark, str(folder)).qualified()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from TokenFile(f"{folder}/{entry['file']}").documents(entry["start"])

    manifest = read_parquet(spark, f"{folder}/{MANIFEST_FILE}").select("file", "start")
    partitioned_by_file = manifest.repartitionByRange(
        max(manifest.count(), 1), col("start")
    )
    return map_partitions(partitioned_by_file, read_partition, _DOCUMENTS_SCHEMA)


class TokenFile:
    """Random-access reader for a token file's sequences, zero-copy on a local file system."""

    def __init__(self, path: str):
        filesystem, path = _resolve(path)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        self._reader = pa.ipc.open_file(
            pa.memory_map(path) if is_local else filesystem.open_input_file(path)
        )
        self._batch_starts: np.ndarray | None = None

    def __len__(self) -> int:
        return int(self._starts()[-1])

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and mask of one sequence, both as views into the file."""
        index = range(len(self))[index]
        batch_idx = int(np.searchsorted(self._starts(), index, "right")) - 1
        batch = self._reader.get_batch(batch_idx)
        row_idx = index - int(self._starts()[batch_idx])
        return (
            batch["input_ids"][row_idx].values.to_numpy(),
            batch["mask"][row_idx].values,
        )

    def batches(self) -> Iterator[pa.RecordBatch]:
        return map(self._reader.get_batch, range(self._reader.num_record_batches))

    def documents(self, start: int = 0) -> Iterator[Columns]:
        """Yield the file's documents in batches, using the schema of ``read_token_files``."""
        ids = np.empty(0, "<u4")
        for batch in self.batches():
            doc_boundaries = batch["documents"]
            sequence_length = batch["input_ids"].type.list_size
            sequence_starts = (
                doc_boundaries.value_parent_indices().to_numpy() * sequence_length
                + len(ids)
            )
            offsets = np.append(
                0, sequence_starts + doc_boundaries.flatten().field("end").to_numpy()
            )
            ids = np.concatenate(
                [ids, batch["input_ids"].flatten().to_numpy()], dtype="<u4"
            )
            token_bytes = to_binary_array(ids.view(np.uint8), 4 * offsets)
            yield doc_boundaries.flatten().field("doc_id"), start + offsets[
                :-1
            ], np.diff(offsets), token_bytes
            ids = ids[offsets[-1] :]
            start = start + offsets[-1]

    def _starts(self) -> np.ndarray:
        if self._batch_starts is None:
            self._batch_starts = lengths_to_offsets(
                [len(batch) for batch in self.batches()]
            )
        return self._batch_starts


@dataclass(frozen=True)
class _TokenChunk:
    """Concatenated token ids of consecutive documents, with each document's end offset."""

    keys: pa.Array
    doc_ids: pa.Array
    ids: np.ndarray
    ends: np.ndarray


def _encode_batches(
    batches: Iterator[pa.RecordBatch], tokenizer_json: str, eos_token_id: int
) -> Iterator[_TokenChunk]:
    encoder = None
    for batch in slice_batches(batches, _ENCODING_BATCH_BYTES):
        encoder = encoder or BatchEncoder(tokenizer_json)
        dtype = (
            np.uint16 if max(encoder.highest_id, eos_token_id) < 1 << 16 else np.uint32
        )
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids.astype(dtype), offsets[1:], eos_token_id)
        yield _TokenChunk(
            batch["doc_key"], batch["doc_id"], ids, np.cumsum(np.diff(offsets) + 1)
        )


def _take_chunks(chunks: Iterator[_TokenChunk], n_tokens: int) -> Iterator[_TokenChunk]:
    """Yield chunks until their total token count reaches or exceeds ``n_tokens``."""
    for chunk in chunks:
        yield chunk
        n_tokens -= len(chunk.ids)
        if n_tokens <= 0:
            return


def _pack_sequences(
    chunks: Iterable[_TokenChunk], sequence_length: int
) -> Iterator[pa.RecordBatch]:
    """Pack chunks into fixed-length sequences, carrying leftover tokens into the next batch."""
    ids = np.empty(0, np.uint16)
    ends = np.empty(0, np.int64)
    doc_ids = pa.array([], pa.int64())
    for chunk in chunks:
        ends = np.append(ends, chunk.ends + len(ids))
        ids = np.append(ids, chunk.ids)
        doc_ids = pa.concat_arrays([doc_ids, chunk.doc_ids])
        if n_packed := len(ids) - len(ids) % sequence_length:
            n_docs = int(np.searchsorted(ends, n_packed, "right"))
            yield _build_sequence_batch(
                ids[:n_packed], doc_ids[:n_docs], ends[:n_docs], sequence_length
            )
            ids = ids[n_packed:]
            doc_ids = doc_ids[n_docs:]
            ends = ends[n_docs:] - n_packed
    if len(ids):
        yield _build_sequence_batch(ids, doc_ids, ends, sequence_length)


def _build_sequence_batch(
    ids: np.ndarray, doc_ids: pa.Array, ends: np.ndarray, sequence_length: int
) -> pa.RecordBatch:
    padded_ids = np.pad(ids, (0, -len(ids) % sequence_length))
    mask = np.pad(np.ones(len(ids), bool), (0, -len(ids) % sequence_length))
    relative_ends = ((ends - 1) % sequence_length + 1).astype(np.int32)
    doc_boundaries = pa.StructArray.from_arrays(
        [doc_ids, relative_ends], ["doc_id", "end"]
    )
    list_offsets = np.searchsorted(
        ends, np.arange(0, len(padded_ids) + 1, sequence_length), "right"
    )
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(
                pa.array(padded_ids), sequence_length
            ),
            "mask": pa.FixedSizeListArray.from_arrays(pa.array(mask), sequence_length),
            "documents": pa.ListArray.from_arrays(
                list_offsets.astype(np.int32), doc_boundaries
            ),
        }
    )


def _write_file(path: str, batches: Iterator[pa.RecordBatch]) -> tuple[int, int]:
    """Write one Arrow IPC file and return its document and token counts."""
    filesystem, path = _resolve(path)
    filesystem.create_dir(path.rpartition("/")[0])
    first_batch = next(batches)
    n_documents = 0
    n_tokens = 0
    with filesystem.open_output_stream(path) as sink, pa.ipc.new_file(
        sink, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            n_documents += len(batch["documents"].values)
            n_tokens += batch["mask"].values.true_count
    return n_documents, n_tokens


def _publish_manifest(manifest: DataFrame, folder: Location) -> None:
    """Write the manifest as a single file in a staging directory, then rename it into place."""
    staging_dir = folder.new_folder("_manifest")
    try:
        manifest.repartition(1).sortWithinPartitions("start").write.parquet(
            (staging_dir / "rows").path
        )
        (part_file,) = (staging_dir / "rows").data_files()
        part_file.move_to(folder / MANIFEST_FILE)
    finally:
        staging_dir.remove()


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), str(Path(path.removeprefix("file:")).absolute())
    # Hadoop and PyArrow have different names for the S3 scheme.
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
