"""Packs tokenised documents into training sequences, neighbours in content next to each other.

Each document becomes a vector of hashed word signs, projected to a few
dimensions.  A Hilbert curve through that space orders the documents, so
documents near each other on the curve use similar words.  Spark deals the
documents to stretches of the curve and sorts each by their places, and each
task cuts its stretch into sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.llm.bytetext import Rolling, mix, slices, text_bytes, words
from tablewash.llm.encoding import encoder

DIMENSIONS = 4
BITS = 15
#: Documents whose places are looked up beforehand for each stretch of the curve.
SAMPLED = 100
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Distance along the Hilbert curve of each row of integer coordinates below 2^bits.

    Walks from the coarsest bit down; the cells already passed say how the
    curve is turned inside the next one.
    """
    axes = [points[:, d].astype(np.int64).copy() for d in range(points.shape[1])]
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for d, axis in enumerate(axes):
            mirrored = (axis >> level) & 1 == 1
            swapped = np.where(mirrored, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(mirrored, below, swapped)
            if d:
                axes[d] ^= swapped
    for d in range(1, len(axes)):
        axes[d] ^= axes[d - 1]
    turned = np.zeros(len(points), dtype=np.int64)
    for level in range(bits - 1, 0, -1):
        turned ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    key = np.zeros(len(points), dtype=np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | ((axis ^ turned) >> level) & 1
    return key


def curve_places(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each text's place on the curve, from the signs that its words' hashes give each dimension."""
    starts, ends, rows = words(data, bounds)
    hashes = Rolling(data, ignore_case=True).hash(starts, ends)
    count = np.maximum(np.bincount(rows, minlength=len(bounds) - 1), 1)
    points = np.zeros((len(bounds) - 1, DIMENSIONS))
    for d in range(DIMENSIONS):
        signs = ((hashes >> np.uint64(7 * d)) & np.uint64(127)).astype(np.float64) / 63.5 - 1
        points[:, d] = np.bincount(rows, weights=signs, minlength=len(bounds) - 1) / np.sqrt(count)
    spread = 1 / (1 + np.exp(-points))
    return hilbert_key(np.minimum(spread * (1 << BITS), (1 << BITS) - 1).astype(np.int64))


def _stretches(documents: DataFrame, count: int) -> np.ndarray:
    """Places that cut the curve into ``count`` stretches with about equally many documents.

    They come from about ``SAMPLED`` documents for each stretch, chosen by a hash.
    """
    share = min(1.0, count * SAMPLED / max(1, documents.count()))
    drawn = documents.filter(F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 30)) < int(share * (1 << 30))).select("text")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch)):
            yield pa.RecordBatch.from_arrays([pa.array(curve_places(*text_bytes(part.column(0))))], names=["place"])

    places = np.sort(drawn.mapInArrow(place, "place long").toArrow()["place"].to_numpy())
    return places[np.arange(1, count) * len(places) // count] if len(places) else places


def _with_place(documents: DataFrame, cuts: np.ndarray) -> DataFrame:
    """Adds each document's ``place`` on the curve and the number of its ``stretch``.

    Copies share a place.  Where so many do that they fill several stretches,
    they are dealt to these by their ids.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch)):
            places = curve_places(*text_bytes(part.column(1)))
            first, last = np.searchsorted(cuts, places), np.searchsorted(cuts, places, side="right")
            deal = mix(pc.fill_null(part.column(0), 0).to_numpy(zero_copy_only=False).astype(np.uint64)) >> np.uint64(1)
            stretch = first + deal.astype(np.int64) % (last - first + 1)
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(places), pa.array(stretch.astype(np.int32))],
                                             names=["doc_id", "text", "place", "stretch"])

    return documents.mapInArrow(place, "doc_id long, text string, place long, stretch int")


class _Packer:
    """Lays documents into sequences one after another, cutting where a sequence is full."""

    def __init__(self, length: int, first_sequence: int):
        self.length, self.sequence, self.used = length, first_sequence, 0
        self.open: list[tuple] = []
        self.rows: list[tuple] = []

    def _piece(self, doc, start, ids, tokens, offset) -> None:
        self.rows.append((doc, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), tokens, self.sequence, offset))

    def add(self, doc, ids: np.ndarray) -> None:
        start = 0
        while start < len(ids):
            part = ids[start:start + self.length - self.used]
            self.open.append((doc, start, part, len(ids)))
            start, self.used = start + len(part), self.used + len(part)
            if self.used == self.length:
                self._close(self.length)

    def _close(self, size: int) -> None:
        """Fills the current sequence with the next ``size`` waiting ids."""
        offset = 0
        while offset < size:
            doc, start, ids, tokens = self.open.pop(0)
            part, rest = ids[:size - offset], ids[size - offset:]
            self._piece(doc, start, part, tokens, offset)
            if len(rest):
                self.open.insert(0, (doc, start + len(part), rest, tokens))
            offset += len(part)
        self.sequence, self.used = self.sequence + 1, self.used - size

    def finish(self) -> None:
        """The last ids fill shorter sequences whose lengths are powers of two, so none needs padding."""
        while self.used:
            self._close(1 << (self.used.bit_length() - 1))

    def batch(self, schema: pa.Schema) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [[]] * len(schema)
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, schema)], schema=schema)


def pack(documents: DataFrame, tokenizer_path: str, end_id: int, length: int = 2048) -> DataFrame:
    """Cuts all documents' ids into sequences of at most ``length`` ids and returns one row per piece.

    A document is its text's ids and then ``end_id``; a null or empty text is
    ``end_id`` alone.  Sequences hold exactly ``length`` ids, but for the last
    ones of each task, whose lengths are powers of two.  ``sequence_id`` is
    unique over the result; ``offset`` is the piece's place in its sequence.
    Repeated rows are packed once each; only ``doc_id`` and ``text`` are read,
    so other columns may have any name.  An empty table gives an empty result.
    """
    schema = pa.schema([(name, pa.int64()) for name in
                        (column.strip().split()[0] for column in PIECES.split(","))])

    def lay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(length, TaskContext.get().partitionId() << 36)
        for batch in batches:
            for part in slices(batch):
                ids, bounds = encoder(tokenizer_path).encode(part.column(1).to_pylist())
                for k, doc in enumerate(part.column(0).to_pylist()):
                    packer.add(doc, np.append(ids[bounds[k]:bounds[k + 1]], np.uint32(end_id)))
                yield packer.batch(schema)
        packer.finish()
        yield packer.batch(schema)

    count = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    documents = documents.select(documents["doc_id"].cast("long").alias("doc_id"), "text")
    placed = _with_place(documents, _stretches(documents, count))
    along = placed.repartitionById(count, F.col("stretch")).sortWithinPartitions("place", "doc_id")
    return along.select("doc_id", "text").mapInArrow(lay, PIECES)
