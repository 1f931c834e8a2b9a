"""Texts as compressed bytes, to lessen what joins move between machines."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def compress_texts(texts: DataFrame) -> DataFrame:
    """Replaces ``text`` by ``packed`` and ``n_bytes``, its length before; a null text is an empty one."""
    others = [name for name in texts.columns if name != "text"]

    def press(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in batches:
            raw = [(text or "").encode() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(name) for name in others], pa.array([codec.compress(t, asbytes=True) for t in raw], pa.binary()),
                 pa.array([len(t) for t in raw], pa.int64())], names=[*others, "packed", "n_bytes"])

    kinds = dict(texts.dtypes)
    return texts.select(*others, "text").mapInArrow(press, ", ".join([*[f"`{c}` {kinds[c]}" for c in others], "packed binary, n_bytes long"]))


def text_of(packed: bytes, size: int) -> bytes:
    return pa.Codec("zstd").decompress(packed, decompressed_size=size, asbytes=True) if size else b""
