"""Token ids in Arrow files of equal-length sequences.

A file is in Arrow's random-access IPC format. Its batches have two columns of
fixed-size lists: ``ids`` (unsigned, 16 bits wide where the vocabulary allows)
and ``mask`` (true for real ids, false for the padding of the file's last
sequence). All batches but the last are of one size, so any sequence is at a
known place and can be read from a memory map without copying. A second Arrow
file beside it lists the documents in order, with their numbers of ids.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .frames import in_key_order, materialize, rows_of
from .tokens import word_encoder

SEQUENCES_PER_BATCH = 128
_DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])


class SequenceFile:
    """Random access to the sequences of one local file, through a memory map."""

    def __init__(self, path: str):
        self._reader = ipc.open_file(pa.memory_map(path))

    def __len__(self) -> int:
        last = self._reader.num_record_batches - 1
        return 0 if last < 0 else last * SEQUENCES_PER_BATCH + self._reader.get_batch(last).num_rows

    def __getitem__(self, i: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Ids and mask of sequence ``i``; both are views of the file."""
        if not 0 <= i < len(self):
            raise IndexError(i)
        batch = self._reader.get_batch(i // SEQUENCES_PER_BATCH)
        ids, mask = (batch.column(c)[i % SEQUENCES_PER_BATCH].values for c in (0, 1))
        return ids.to_numpy(zero_copy_only=True), mask


class _Writer:
    """Writes one file and its list of documents."""

    def __init__(self, path: str, length: int, wide: bool):
        self.path, self.length, self.tokens = path, length, 0
        self.kind = np.dtype("<u4" if wide else "<u2")
        value = pa.uint32() if wide else pa.uint16()
        self.schema = pa.schema([("ids", pa.list_(value, length)), ("mask", pa.list_(pa.bool_(), length))])
        store, place = fs.FileSystem.from_uri(path)
        store.create_dir(place.rpartition("/")[0])
        self.files = [store.open_output_stream(f"{place}{end}") for end in (".arrow", ".docs.arrow")]
        self.ids = ipc.new_file(self.files[0], self.schema)
        self.documents = ipc.new_file(self.files[1], _DOCUMENTS)
        self.waiting: list[np.ndarray] = []
        self.size = 0
        self.listed: list[tuple[int, int]] = []

    def add(self, key: int, ids: np.ndarray) -> None:
        self.listed.append((key, len(ids)))
        self.tokens += len(ids)
        self.waiting.append(ids.astype(self.kind))
        self.size += len(ids)
        if self.size >= self.length * SEQUENCES_PER_BATCH:
            self._write(self.length * SEQUENCES_PER_BATCH)

    def _write(self, step: int) -> None:
        """Writes whole batches; the rest waits."""
        ids = np.concatenate(self.waiting)
        whole = len(ids) // step * step
        for start in range(0, whole, step):
            self._batch(ids[start : start + step], step)
        self.waiting, self.size = [ids[whole:]], len(ids) - whole
        if self.listed:
            self.documents.write_batch(
                pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*self.listed)], schema=_DOCUMENTS)
            )
            self.listed = []

    def _batch(self, ids: np.ndarray, real: int) -> None:
        mask = pa.array(np.arange(len(ids)) < real)
        lists = [pa.FixedSizeListArray.from_arrays(values, self.length) for values in (pa.array(ids), mask)]
        self.ids.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.schema))

    def close(self) -> None:
        self._write(self.length * SEQUENCES_PER_BATCH)
        if self.size:
            last = np.zeros(-(-self.size // self.length) * self.length, dtype=self.kind)
            last[: self.size] = self.waiting[0]
            self._batch(last, self.size)
        for file in (self.ids, self.documents, *self.files):
            file.close()


def write_token_files(
    documents: DataFrame,
    folder: str,
    vocabulary: str,
    end_id: int,
    length: int = 2048,
    key: str = "doc_id",
    text: str = "text",
    ordinary: bool = False,
) -> DataFrame:
    """Writes the ids of all documents in ascending key order below ``folder``.

    Each document is its text's ids and ``end_id``; a null text counts as an
    empty one. ``folder`` is a path or URI that all executors reach. Returns
    one row per file: ``path`` (without its endings), ``start`` (ids in the
    files before it), ``n_tokens``. Each attempt of a task writes files of its
    own and only those of the attempt that counted are listed. Rows with equal
    keys are documents of their own, in text order; an empty table gives no
    file. A special token's string in a text gives that token, unless texts are
    taken as ``ordinary`` ones throughout.
    """
    source = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = in_key_order(source, "doc_id", ["doc_id", "text"]).select("doc_id", "text", "home")
    files = materialize(ordered.mapInArrow(_writer(folder, vocabulary, end_id, length, ordinary), "home int, path string, n_tokens long"))
    rows, start = [], 0
    for row in sorted(files.collect()):  # one row for each partition
        rows.append((row.path, start, row.n_tokens))
        start += row.n_tokens
    return documents.sparkSession.createDataFrame(rows, "path string, start long, n_tokens long")


def _writer(folder: str, vocabulary: str, end_id: int, length: int, ordinary: bool) -> Callable:
    schema = pa.schema([("home", pa.int32()), ("path", pa.string()), ("n_tokens", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary, ordinary)
        wide = max(encoder.tokenizer.get_vocab_size(), end_id + 1) > 1 << 16
        end = end_id.to_bytes(4, "little")
        at, writer, done = None, None, []

        def finish():
            if writer:
                writer.close()
                done.append((at, writer.path, writer.tokens))

        for key, text, home in rows_of(batches):
            if home != at:
                finish()
                at, writer = home, _Writer(f"{folder}/{home:06d}-{uuid.uuid4().hex}", length, wide)
            writer.add(key, np.frombuffer(encoder.encode(text) + end, dtype="<u4"))
        finish()
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done) if done else [[]] * 3, schema)], schema=schema)

    return run


def read_token_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """The documents of the listed files, as :func:`write_token_files` lists them.

    One row per document: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit).
    """
    count = files.count()
    listed = files.select("path", "start").repartition(max(1, count))
    return listed.mapInArrow(_read, "doc_id long, start long, n_tokens long, ids binary")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])
    for path, start in rows_of(batches):
        store, place = fs.FileSystem.from_uri(path)
        with store.open_input_file(f"{place}.arrow") as ids, store.open_input_file(f"{place}.docs.arrow") as documents:
            sequences = _real_ids(ipc.open_file(ids))
            reader = ipc.open_file(documents)
            held = b""
            for i in range(reader.num_record_batches):
                rows = []
                for key, size in zip(*(c.to_pylist() for c in reader.get_batch(i).columns)):
                    parts, missing = [held], 4 * size - len(held)
                    while missing > 0:
                        parts.append(next(sequences))
                        missing -= len(parts[-1])
                    whole = b"".join(parts) if len(parts) > 1 else held
                    rows.append((key, start, size, whole[: 4 * size]))
                    held = whole[4 * size :]
                    start += size
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _real_ids(reader: ipc.RecordBatchFileReader) -> Iterator[bytes]:
    """The ids under the mask, some sequences at a time, as 32-bit bytes."""
    for i in range(reader.num_record_batches):
        batch = reader.get_batch(i)
        for at in range(0, batch.num_rows, 8):
            ids, mask = (c.slice(at, 8).flatten() for c in batch.columns)
            yield ids.filter(mask).to_numpy(zero_copy_only=False).astype("<u4").tobytes()
