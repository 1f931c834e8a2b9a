"""Token ids in Arrow files of equal-length sequences.

The documents' ids stand one after another in ascending ``doc_id`` order, cut
into sequences of equal length.  Each task writes one file for its range of
documents.  A file's record batches hold

* ``ids``: fixed-size list, the sequence's token ids;
* ``mask``: fixed-size list of booleans, false for the padding that ends a file;
* ``doc_ids`` and ``doc_ends``: the documents that end in this sequence, and where.

The fixed-size columns lie in the file as plain arrays, so ``open_sequences``
reaches any sequence without reading or decoding the ones before it.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewash.llm.bytetext import slices
from tablewash.llm.encoding import encoder
from tablewash.sources.workspace import materialize

SEQUENCES_A_BATCH = 64
SHARD = "shard long, path string, n_docs long, n_tokens long, n_sequences long"
DOCUMENT = "doc_id long, start long, n_tokens long, ids_crc32 long"


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri)


def sequence_schema(length: int, vocabulary: int) -> pa.Schema:
    """Ids take 16 bits where the vocabulary fits them, else 32."""
    kind = pa.uint16() if vocabulary <= 1 << 16 else pa.uint32()
    return pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length)),
                      ("doc_ids", pa.list_(pa.int64())), ("doc_ends", pa.list_(pa.int32()))])


class _ShardWriter:
    def __init__(self, file, schema: pa.Schema):
        self.file, self.schema = pa.ipc.new_file(file, schema), schema
        self.length = schema.field("ids").type.list_size
        self.waiting: list[np.ndarray] = []
        self.docs: list = []
        self.ends: list[int] = []
        self.tokens = self.written = self.n_docs = 0

    def add(self, doc_ids: list, ids: np.ndarray, ends: np.ndarray) -> None:
        self.docs += doc_ids
        self.ends += (self.tokens + ends).tolist()
        self.waiting.append(ids)
        self.tokens, self.n_docs = self.tokens + len(ids), self.n_docs + len(doc_ids)
        if self.tokens - self.written >= SEQUENCES_A_BATCH * self.length:
            self._write((self.tokens - self.written) // self.length)

    def _write(self, count: int) -> None:
        ids = np.concatenate(self.waiting)
        real = min(len(ids), count * self.length)
        block, self.waiting = np.zeros(count * self.length, dtype=self.schema.field("ids").type.value_type.to_pandas_dtype()), [ids[real:]]
        block[:real] = ids[:real]
        ends = np.array(self.ends, dtype=np.int64)
        done = int(np.searchsorted(ends, self.written + real, side="right"))
        places = ends[:done] - self.written
        cuts = pa.array(np.searchsorted((places - 1) // self.length, np.arange(count + 1)), pa.int32())
        inside = pa.array((places - 1) % self.length + 1, pa.int32())
        for start in range(0, count, SEQUENCES_A_BATCH):
            size = min(SEQUENCES_A_BATCH, count - start)
            part = slice(start * self.length, (start + size) * self.length)
            self.file.write_batch(pa.RecordBatch.from_arrays([
                pa.FixedSizeListArray.from_arrays(pa.array(block[part]), self.length),
                pa.FixedSizeListArray.from_arrays(pa.array(np.arange(part.start, part.stop) < real), self.length),
                pa.ListArray.from_arrays(cuts, pa.array(self.docs[:done], pa.int64())).slice(start, size),
                pa.ListArray.from_arrays(cuts, inside).slice(start, size)], schema=self.schema))
        self.docs, self.ends, self.written = self.docs[done:], self.ends[done:], self.written + real

    def close(self) -> None:
        left = self.tokens - self.written
        if left:
            self._write(-(-left // self.length))
        self.file.close()


def write_sequences(documents: DataFrame, tokenizer_path: str, end_id: int, folder: str, length: int = 2048) -> DataFrame:
    """Encodes every document and writes the sequence files under ``folder``; returns one row per file.

    A document is its text's ids and then ``end_id``; a null or empty text is
    ``end_id`` alone.  ``folder`` must be reachable from every executor.  A
    task that runs again writes a file of its own name; only the files named in
    the result belong to it.  Documents with equal ``doc_id`` follow each other
    in the order of their texts, and a null ``doc_id`` comes first.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, writer = TaskContext.get().partitionId(), None
        where, path = _located(f"{folder}/{shard:06d}-{uuid.uuid4().hex}.arrow")
        for batch in batches:
            for part in slices(batch):
                coder = encoder(tokenizer_path)
                if writer is None:
                    where.create_dir(path.rpartition("/")[0], recursive=True)
                    out = where.open_output_stream(path)
                    writer = _ShardWriter(out, sequence_schema(length, coder.tokenizer.get_vocab_size()))
                ids, bounds = coder.encode(part.column(1).to_pylist())
                writer.add(part.column(0).to_pylist(), np.insert(ids, bounds[1:], end_id),
                           bounds[1:] + np.arange(1, len(bounds)))
        if writer is not None:
            writer.close()
            out.close()
            yield pa.RecordBatch.from_pydict({
                "shard": [shard], "path": [f"{folder}/{path.rpartition('/')[2]}"], "n_docs": [writer.n_docs],
                "n_tokens": [writer.tokens], "n_sequences": [-(-writer.tokens // length)]})

    ordered = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    return materialize(ordered.mapInArrow(write, SHARD), "sequence_files")


def open_sequences(uri: str) -> pa.ipc.RecordBatchFileReader:
    """A reader of one sequence file; files on a local disk are mapped, not copied."""
    where, path = _located(uri)
    local = isinstance(where, fs.LocalFileSystem)
    return pa.ipc.open_file(pa.memory_map(path) if local else where.open_input_file(path))


def _documents_of(reader: pa.ipc.RecordBatchFileReader, first: int) -> Iterator[tuple]:
    """(doc_id, start, n_tokens, crc32 of the ids as 32-bit integers) of a file whose first id is number ``first``."""
    begin, size, crc = first, 0, 0
    for number in range(reader.num_record_batches):
        batch = reader.get_batch(number)
        length = batch.schema.field("ids").type.list_size
        ids = batch.column("ids").flatten().to_numpy().astype("<u4")
        ids = ids[batch.column("mask").flatten().to_numpy(zero_copy_only=False)]
        per_row = np.diff(batch.column("doc_ends").offsets.to_numpy())
        ends = np.repeat(np.arange(len(batch)) * length, per_row) + batch.column("doc_ends").flatten().to_numpy()
        at = 0
        for doc, end in zip(batch.column("doc_ids").flatten().to_pylist(), ends.tolist()):
            size, crc = size + end - at, zlib.crc32(ids[at:end].tobytes(), crc)
            yield doc, begin, size, crc
            begin, size, crc, at = begin + size, 0, 0, end
        size, crc = size + len(ids) - at, zlib.crc32(ids[at:].tobytes(), crc)


def read_documents(files: DataFrame) -> DataFrame:
    """The documents in the sequence files that ``write_sequences`` returned, with the number of ids before each."""
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [column.strip().split()[0] for column in DOCUMENT.split(",")]
        for batch in batches:
            for path, first in zip(batch.column("path").to_pylist(), batch.column("first").to_pylist()):
                rows = list(zip(*_documents_of(open_sequences(path), first))) or [[]] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in rows], names=names)

    placed = files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first"))
    return placed.repartition(max(1, files.count())).mapInArrow(read, DOCUMENT)
