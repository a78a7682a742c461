"""Store token ids as Arrow IPC files of fixed-length sequences that a data loader can memory-map.

A dataset is a folder with one ``.arrow`` file per range of document ids, and a Parquet
``manifest`` that lists them. Each file concatenates its documents' token ids and splits them into
sequences:

- ``input_ids``: a fixed-size list of uint16, or of uint32 if the ids require it;
- ``attention_mask``: a fixed-size list of booleans, false for the padding at the end of a file;
- ``doc_ids`` and ``doc_starts``: the documents that start in the sequence, and their offsets.

All batches in a file except the last hold the same number of sequences and are uncompressed, so
any sequence can be located from the footer and read zero-copy. Executors access the folder through
PyArrow, which supports shared POSIX paths, HDFS, S3, GCS and Azure.
"""

import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gaugeway.llm.chunks import build_library_encoder
from gaugeway.llm.inputs import WORD_BPE_FILE, get_tokenizer_path
from gaugeway.llm.layout import (
    repartition_for_text_udf,
    compute_range_bounds,
    find_range_index,
)
from gaugeway.llm.texts import sizes_to_offsets, iter_text_slices, sanitize_text
from gaugeway.plans.sizing import get_shuffle_partitions
from gaugeway.storage import join_path, qualify_path

SEQUENCE_LENGTH = 2048

_BATCH_TOKENS = 1 << 19
_MANIFEST_SCHEMA = "part int, file string, documents long, tokens long"
_INDEX_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"

Document = tuple[int | None, np.ndarray]


class TokenFile:
    """Random-access reader for one dataset file, as a sequence of ``(input_ids, attention_mask)``.

    Local files are memory-mapped, and both values are zero-copy views: a NumPy and an Arrow array.
    """

    def __init__(self, location: str):
        filesystem, path = _resolve_filesystem(location)
        opener = (
            pa.memory_map
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file
        )
        self._reader = pa.ipc.open_file(opener(path))
        last_index = self._reader.num_record_batches - 1
        self._batch_rows = len(self._reader.get_batch(0))
        self._rows = last_index * self._batch_rows + len(
            self._reader.get_batch(last_index)
        )

    def __len__(self) -> int:
        return self._rows

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        batch_index, row = divmod(range(self._rows)[index], self._batch_rows)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def documents(self) -> Iterator[list[Document]]:
        """Yield ``(doc_id, token ids)`` pairs in order, one batch at a time."""
        pending: list[Document] = []
        for batch_index in range(self._reader.num_record_batches):
            batch = self._reader.get_batch(batch_index)
            ids = batch["input_ids"].values.to_numpy()[
                : batch["attention_mask"].values.true_count
            ]
            rows = batch["doc_starts"].value_parent_indices()
            columns = batch["doc_starts"].values
            starts = (
                rows.to_numpy() * batch["input_ids"].type.list_size + columns.to_numpy()
            )
            continuation, *segments = np.split(ids, starts)
            batch_docs = [
                (doc_id, np.concatenate([head, continuation]))
                for doc_id, head in pending
            ]
            batch_docs += zip(batch["doc_ids"].values.to_pylist(), segments)
            pending = [batch_docs.pop()]
            if batch_docs:
                yield batch_docs
        yield pending


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    pad_id: int = 0,
    parts: int | None = None,
) -> DataFrame:
    """Tokenize the texts and write their ids in ``doc_id`` order, appending ``end_id`` to each.

    Texts are encoded by the ``tokenizers`` library without special tokens, truncation or padding.
    Writes about ``parts`` files, by default one per shuffle partition, and returns the manifest.

    A null or empty text produces only ``end_id``. Rows with a null id come first, and rows with
    duplicate ids are all written, in a deterministic order. Empty input produces no token files.
    Each task attempt writes to a unique file name and only files in the manifest are committed, so
    executor failures are safe. Fails if the folder already has a manifest.
    """
    spark = docs.sparkSession
    source = Path(tokenizer_path or get_tokenizer_path(WORD_BPE_FILE)).read_text(
        encoding="utf-8"
    )
    max_id = max(*Tokenizer.from_str(source).get_vocab().values(), end_id, pad_id)
    id_dtype = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text())
    range_bounds = compute_range_bounds(
        texts, "doc_id", parts or get_shuffle_partitions(spark)
    )
    padding = np.full(sequence_length, pad_id, id_dtype)
    (
        repartition_for_text_udf(texts, "doc_id")
        .mapInArrow(
            partial(_encode_batches, source, id_dtype.type(end_id)),
            "doc_id long, ids binary",
        )
        .withColumn("part", find_range_index("doc_id", range_bounds))
        .repartitionById(max(len(range_bounds), 1), "part")
        .sortWithinPartitions("doc_id", "ids")
        .mapInArrow(
            partial(_write_parts, qualify_path(spark, folder), padding),
            _MANIFEST_SCHEMA,
        )
        .write.parquet(join_path(folder, "manifest"))
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's ``part``, ``location``, counts and global token offset (``start``)."""
    part_window = Window.partitionBy(F.lit(0)).orderBy("part")
    return (
        spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(join_path(folder, "manifest"))
        .withColumn(
            "location",
            F.concat(F.lit(join_path(qualify_path(spark, folder), "")), "file"),
        )
        .withColumn("start", F.sum("tokens").over(part_window) - F.col("tokens"))
    )


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``ids``.

    ``start`` is the number of tokens in all preceding documents. The checksum covers the token ids
    as little-endian 32-bit integers, so a dataset can be audited without returning them.
    """
    schema = f"{_INDEX_SCHEMA}, ids array<long>" if with_ids else _INDEX_SCHEMA
    manifest = read_manifest(spark, folder).repartitionById(
        get_shuffle_partitions(spark), "part"
    )
    return manifest.mapInArrow(partial(_read_parts, with_ids), schema)


def _encode_batches(
    source: str, end_id: np.integer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each text to token ids in the binary storage format, which keeps the shuffle small."""
    encoder = build_library_encoder(source)
    for batch in iter_text_slices(batches):
        ids = encoder(batch["text"])
        token_offsets = ids.offsets.to_numpy()
        packed = np.insert(
            ids.values.to_numpy().astype(end_id.dtype), token_offsets[1:], end_id
        )
        byte_offsets = (
            token_offsets + np.arange(len(token_offsets), dtype=np.int32)
        ) * packed.itemsize
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(packed)]
        blobs = pa.Array.from_buffers(pa.binary(), len(batch), buffers)
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": blobs})


def _write_parts(
    folder: str, padding: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in iter_text_slices(batches, column="ids")
        for row in batch.to_pylist()
    )
    for part, part_rows in groupby(rows, itemgetter("part")):
        entry = {
            "part": pa.scalar(part, pa.int32()),
            "file": f"{part:06}-{uuid.uuid4().hex}.arrow",
        }
        documents = (
            (row["doc_id"], np.frombuffer(row["ids"], padding.dtype))
            for row in part_rows
        )
        counts = _write_file(join_path(folder, entry["file"]), documents, padding)
        yield pa.RecordBatch.from_pylist([entry | counts])


def _write_file(
    location: str, documents: Iterable[Document], padding: np.ndarray
) -> dict:
    filesystem, path = _resolve_filesystem(location)
    filesystem.create_dir(path.rpartition("/")[0])
    counts = {"documents": 0, "tokens": 0}
    schema = _build_sequence_batch(padding, [], [], padding).schema
    with filesystem.open_output_stream(path) as sink, pa.ipc.new_file(
        sink, schema
    ) as writer:
        for batch in _pack_documents(documents, padding):
            writer.write_batch(batch)
            counts["documents"] += len(batch["doc_ids"].values)
            counts["tokens"] += batch["attention_mask"].values.true_count
    return counts


def _pack_documents(
    documents: Iterable[Document], padding: np.ndarray
) -> Iterator[pa.RecordBatch]:
    capacity = max(_BATCH_TOKENS // len(padding), 1) * len(padding)
    buffer = []
    doc_ids = []
    starts = []
    num_buffered = 0
    for doc_id, ids in documents:
        doc_ids.append(doc_id)
        starts.append(num_buffered)
        while num_buffered + len(ids) >= capacity:
            head, ids = np.split(ids, [capacity - num_buffered])
            yield _build_sequence_batch(
                np.concatenate([*buffer, head]), doc_ids, starts, padding
            )
            buffer = []
            doc_ids = []
            starts = []
            num_buffered = 0
        buffer.append(ids)
        num_buffered += len(ids)
    if num_buffered:
        yield _build_sequence_batch(np.concatenate(buffer), doc_ids, starts, padding)


def _build_sequence_batch(
    ids: np.ndarray, doc_ids: list, starts: list, padding: np.ndarray
) -> pa.RecordBatch:
    length = len(padding)
    padded = np.concatenate([ids, padding[: -len(ids) % length]])
    mask = np.arange(len(padded)) < len(ids)
    offsets = np.searchsorted(starts, np.arange(0, len(padded) + 1, length))
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(pa.array(mask), length),
            "doc_ids": pa.ListArray.from_arrays(offsets, pa.array(doc_ids, pa.int64())),
            "doc_starts": pa.ListArray.from_arrays(
                offsets, np.array(starts, np.int32) % length
            ),
        }
    )


def _read_parts(
    with_ids: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        start = entry["start"]
        for documents in TokenFile(entry["location"]).documents():
            doc_ids, ids = zip(*documents)
            offsets = sizes_to_offsets([len(tokens) for tokens in ids])
            columns = {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids_crc32": [zlib.crc32(tokens.astype("<u4")) for tokens in ids],
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(
                    offsets, np.concatenate(ids, dtype=int)
                )
            yield pa.record_batch(columns)
            start += offsets[-1]


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith("file:"):
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", location))
