"""Removes every passage that also stands earlier in the corpus, found by sorting suffixes bucket by bucket.

A suffix array of the whole corpus would need a row for each byte.  So the work
is narrowed down first, without losing a match.  Of the short byte strings
(grams) within a window of ``length`` bytes, the one with the smallest hash is
the window's anchor; equal windows have equal anchors.  The windows around one
anchor form a stretch.  Stretches with equal bytes are settled by their hashes,
and those whose anchor occurs nowhere else need no look at all.  What is left
are the edges of repeated passages: different stretches around equal grams.

These are dealt by anchor into buckets, and each bucket's suffixes are sorted
by themselves, one bucket at a time.  The suffixes are ordered by their first
``PERIOD`` bytes; longer ties are settled by the ranks of a sample of
positions, computed beforehand.  The sample is a difference cover: for any two
suffixes some step of less than ``PERIOD`` bytes takes both to sample positions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewash.llm.bytetext import BLOCK_BYTES, Rolling, mix, slices, text_bytes
from tablewash.llm.packedtext import compress_texts, text_of
from tablewash.sources.workspace import materialize

GRAM = 32
PERIOD = 32
#: Bytes of text for each bucket of anchors, and bytes of stretches that are sorted at a time.
BUCKET_BYTES = 16 << 20
SORT_BYTES = 4 << 20
LOWEST = -(1 << 63)
ANCHOR = np.dtype([("gram", "<u8"), ("body", "<u8"), ("key", "<i8"), ("copy", "<i4"), ("start", "<i4"), ("windows", "<i4")])


def difference_cover(period: int) -> np.ndarray:
    """Residues such that every difference modulo ``period`` is one between two of them: a run and its multiples."""
    step = math.isqrt(period - 1) + 1
    return np.unique(np.r_[np.arange(step), np.arange(step, period + step, step) % period])


def stretches(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Row, start, number of windows, anchor hash and content hash of every stretch."""
    none = np.zeros(0, dtype=np.int64)
    if len(data) < length:
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    rolling, grams = Rolling(data), length - GRAM + 1
    hashes = mix(rolling.all_of(GRAM))
    # The gram's place in the low bits makes the leftmost of equal grams the smallest.
    place_bits = np.uint64(len(data).bit_length())
    lowest = (hashes >> place_bits << place_bits) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < grams:
        step = min(width, grams - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    anchors = (lowest & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(anchors)]
    inside = np.arange(len(anchors)) + length <= bounds[rows + 1]
    new = np.ones(len(anchors) + 1, dtype=bool)
    new[1:-1] = (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1]) | (inside[1:] != inside[:-1])
    cuts = np.flatnonzero(new)
    first, after = cuts[:-1], cuts[1:]
    first, after = first[inside[first]], after[inside[first]]
    # Stretches around equal grams are equal only if the gram stands at the same place in them.
    body = rolling.hash(first, after + length - 1) ^ mix((anchors[first] - first).astype(np.uint64))
    return rows[first], first - bounds[rows[first]], after - first, hashes[anchors[first]], body


def _firsts(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorts anchors by gram, body and age; says which ones have the age of the first with their gram and body."""
    found = found[np.lexsort((found["start"], found["copy"], found["key"], found["body"], found["gram"]))]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found["body"][1:] != found["body"][:-1]) | (found["gram"][1:] != found["gram"][:-1])
    lead = found[np.maximum.accumulate(np.where(new, np.arange(len(found)), 0))]
    same_age = (found["key"] == lead["key"]) & (found["copy"] == lead["copy"]) & (found["start"] == lead["start"])
    return found, same_age


SPAN = "kind int, key long, copy int, start int, end int, gram long"


def _spans(kind: int, found: np.ndarray, length: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(found), kind, np.int32)), *[pa.array(np.ascontiguousarray(found[c])) for c in ("key", "copy", "start")],
         pa.array(found["start"] + found["windows"] + np.int32(length - 1)), pa.array(np.ascontiguousarray(found["gram"]).view(np.int64))],
        names=["kind", "key", "copy", "start", "end", "gram"])


def _settle_equal(texts: DataFrame, length: int, buckets: int) -> DataFrame:
    """Spans of kind 0, which an earlier equal stretch covers, and of kind 1, which have a different one with their gram."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (block for whole in batches for block in slices(whole, most_bytes=BLOCK_BYTES)):
            parts = []
            for part in slices(batch):
                rows, starts, windows, grams, bodies = stretches(*text_bytes(part.column(2)), length)
                found = np.zeros(len(rows), dtype=ANCHOR)
                found["key"], found["copy"] = part.column(0).to_numpy()[rows], part.column(1).to_numpy()[rows]
                found["gram"], found["body"], found["start"], found["windows"] = grams, bodies, starts, windows
                parts.append(found)
            # Within a batch only the first of equal stretches goes on; the others are covered for certain.
            found, first = _firsts(np.concatenate(parts))
            for certain, rest in ((True, found[~first]), (False, found[first])):
                rest = rest[np.lexsort((rest["start"], rest["key"], rest["gram"] % np.uint64(buckets)))]
                bucket = (rest["gram"] % np.uint64(buckets)).astype(np.int64)
                cuts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]][:len(rest)])
                ends = np.append(cuts, len(rest))
                # Columns one after another compress better than rows.
                packed = [b"".join(np.ascontiguousarray(rest[name][a:b]).tobytes() for name in ANCHOR.names) for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(bucket[cuts]), pa.array([certain] * len(cuts), pa.bool_()), pa.array(packed, pa.binary())],
                                                 names=["bucket", "certain", "anchors"])

    def unpack(data: bytes) -> np.ndarray:
        found = np.zeros(len(data) // ANCHOR.itemsize, dtype=ANCHOR)
        at = 0
        for name in ANCHOR.names:
            found[name] = np.frombuffer(data, ANCHOR[name], len(found), at)
            at += len(found) * ANCHOR[name].itemsize
        return found

    def settle(waiting: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        found, first = _firsts(np.concatenate(waiting))
        yield _spans(0, found[~first], length)
        found = found[first]
        other = np.zeros(len(found) + 1, dtype=bool)
        other[1:-1] = (found["gram"][1:] == found["gram"][:-1]) & (found["body"][1:] != found["body"][:-1])
        near = np.maximum.reduceat(other[:-1] | other[1:], cuts := np.flatnonzero(
            np.r_[True, found["gram"][1:] != found["gram"][:-1]])) if len(found) else np.zeros(0, bool)
        yield _spans(1, found[np.repeat(near, np.diff(np.append(cuts, len(found))))] if len(found) else found, length)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, current = [], None
        for batch in batches:
            for bucket, certain, data in zip(*(batch.column(c).to_pylist() for c in range(3))):
                if certain:
                    yield _spans(0, unpack(data), length)
                    continue
                if bucket != current and waiting:
                    yield from settle(waiting)
                    waiting = []
                current = bucket
                waiting.append(unpack(data))
        if waiting:
            yield from settle(waiting)

    return (texts.select("key", "copy", "text").mapInArrow(find, "bucket long, certain boolean, anchors binary")
            .repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(compare, SPAN))


class SuffixSorter:
    """Sorts chosen suffixes of a byte array so far that those with equal first ``length`` bytes stand together."""

    def __init__(self, data: np.ndarray, length: int):
        self.length = length
        padded = np.concatenate([data, np.zeros(4 * length + 8 * PERIOD, np.uint8)])
        self.words = np.zeros(len(padded) - 8, dtype=np.uint64)
        for k in range(8):
            self.words = self.words << np.uint64(8) | padded[k:len(padded) - 8 + k]
        cover = difference_cover(PERIOD)
        self.ranks = self._rank_sample(len(data), cover)
        inside = np.isin(np.arange(PERIOD), cover)
        steps = np.arange(PERIOD)
        both = inside[(steps[:, None, None] + steps) % PERIOD] & inside[(steps[None, :, None] + steps) % PERIOD]
        self.steps = both.argmax(axis=2)

    def _first_bytes(self, places: np.ndarray) -> list[np.ndarray]:
        """The first PERIOD bytes as sort keys, the last key first, as numpy's lexsort takes them."""
        return [self.words[places + k] for k in range(PERIOD - 8, -1, -8)]

    def _rank_sample(self, size: int, cover: np.ndarray) -> np.ndarray:
        """Ranks of the sample's suffixes by ``length`` bytes or more; each round doubles how far they are compared."""
        end = size + self.length + PERIOD
        sample = np.arange(end)[np.isin(np.arange(end) % PERIOD, cover)]
        keys = self._first_bytes(sample)
        ranks, reach = np.zeros(end + 4 * self.length, dtype=np.int64), PERIOD
        while True:
            order = np.lexsort(keys)
            new = np.zeros(len(sample), dtype=bool)
            for key in keys:
                new[1:] |= key[order][1:] != key[order][:-1]
            ranks[sample[order]] = np.cumsum(new) + 1
            if reach >= self.length:
                return ranks
            keys, reach = [ranks[sample + reach], ranks[sample]], 2 * reach

    def sort(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes' order, and where a new string of ``length`` bytes begins in it."""
        keys = self._first_bytes(places)
        order = np.lexsort(keys)
        new = np.ones(len(places), dtype=bool)
        for k, key in enumerate(keys):
            differs = key[order][1:] != key[order][:-1]
            new[1:] = differs if k == 0 else new[1:] | differs
        # Each tied group is split at a pivot, by the ranks where one step takes both suffixes to the sample.
        open_at = np.arange(len(places))
        group = np.cumsum(new) - 1
        while True:
            sizes = np.bincount(group, minlength=1)
            tied = sizes[group] > 1
            open_at, group = open_at[tied], group[tied]
            if not len(open_at):
                break
            group, first, sizes = _regroup(group)
            own = places[order[open_at]]
            pivot = own[(first + sizes // 2)[group]]
            step = self.steps[own % PERIOD, pivot % PERIOD]
            side = np.sign(self.ranks[own + step] - self.ranks[pivot + step]) + 1
            moved = np.argsort(group * 3 + side, kind="stable")
            order[open_at] = order[open_at][moved]
            group, side = group[moved], side[moved]
            # Suffixes equal to the pivot are done: each becomes a group of its own.
            parted = np.r_[True, (group[1:] != group[:-1]) | (side[1:] != side[:-1]) | (side[1:] == 1)]
            group = np.cumsum(parted) - 1
        placed = places[order]
        new = np.zeros(len(placed), dtype=bool)
        new[:1] = True
        for k in [*range(0, self.length - 8, 8), self.length - 8]:
            new[1:] |= self.words[placed[1:] + k] != self.words[placed[:-1] + k]
        return order, new


def _regroup(group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dense numbers for sorted group numbers, and each group's first place and size."""
    first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    sizes = np.diff(np.append(first, len(group)))
    return np.repeat(np.arange(len(first)), sizes), first, sizes


def _settle_edges(bodies: DataFrame, length: int) -> DataFrame:
    """The spans of ``bodies`` (key, copy, start, gram, body) that an earlier string of ``length`` bytes covers."""
    def settle(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        texts = [np.frombuffer(row[3], np.uint8) for row in rows]
        sizes = np.array([len(t) for t in texts])
        first = np.cumsum(sizes) - sizes
        windows = sizes - length + 1
        owner = np.repeat(np.arange(len(rows)), windows)
        inner = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        key, copy, start = (np.array([row[c] for row in rows], dtype=np.int64) for c in range(3))
        start = start[owner] + inner
        by_age = np.lexsort((start, copy[owner], key[owner]))
        older = np.r_[False, (start[by_age][1:] != start[by_age][:-1]) | (copy[owner][by_age][1:] != copy[owner][by_age][:-1])
                      | (key[owner][by_age][1:] != key[owner][by_age][:-1])]
        age = np.zeros(len(owner), dtype=np.int64)
        age[by_age] = np.cumsum(older)
        order, new = SuffixSorter(np.concatenate(texts), length).sort(first[owner] + inner)
        runs = np.flatnonzero(new)
        oldest = np.repeat(np.minimum.reduceat(age[order], runs), np.diff(np.append(runs, len(order))))
        covered = np.zeros(len(owner) + 1, dtype=bool)
        covered[order] = age[order] > oldest
        covered = covered[:-1]
        joined = np.r_[False, covered[1:] & covered[:-1] & (owner[1:] == owner[:-1])]
        begins = np.flatnonzero(covered & ~joined)
        ends = np.flatnonzero(covered & ~np.r_[joined[1:], False])
        yield pa.RecordBatch.from_arrays(
            [pa.array(key[owner[begins]]), pa.array(copy[owner[begins]].astype(np.int32)), pa.array(start[begins].astype(np.int32)),
             pa.array((start[ends] + length).astype(np.int32))], names=["key", "copy", "start", "end"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, last = [], 0, None
        for batch in batches:
            for gram, *row in zip(*(batch.column(c).to_pylist() for c in ("gram", "key", "copy", "start", "body"))):
                if gram != last and size >= SORT_BYTES:
                    yield from settle(waiting)
                    waiting, size = [], 0
                last = gram
                waiting.append(row)
                size += len(row[3])
        if waiting:
            yield from settle(waiting)

    return bodies.repartition("gram").sortWithinPartitions("gram").mapInArrow(sort, "key long, copy int, start int, end int")


def _numbered(documents: DataFrame) -> DataFrame:
    """Adds ``key``, the id with null as the lowest, and ``copy``, which tells different texts with one id apart."""
    rows = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LOWEST)).alias("key"), "text",
        F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "text"]).alias("row"))
    again = materialize(rows.groupBy("key").count().filter("count > 1").select("key"), "repeated_ids")
    if again.isEmpty():
        return rows.withColumn("copy", F.lit(0))
    ranked = F.dense_rank().over(Window.partitionBy("key").orderBy("text")) - 1
    return (rows.join(again, "key", "left_anti").withColumn("copy", F.lit(0))
            .unionByName(rows.join(again, "key", "left_semi").withColumn("copy", ranked)))


def remove_repeats(documents: DataFrame, length: int = 100) -> DataFrame:
    """Removes each byte within a string of ``length`` bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or further up in the
    same one.  Strings don't reach across documents, overlapping ones count, and
    all are judged on the texts as they came.  Returns a row for each document:
    ``row``, a struct of its columns but ``text``; ``kept``, the bytes that
    stay; ``n_bytes``, ``n_removed`` and ``n_spans``, the number of separate
    runs removed.

    A null text is an empty one, and a null ``doc_id`` comes first.  Equal rows
    with one ``doc_id`` are one document, not repeats of each other; different
    texts with one ``doc_id`` follow each other in the order of their texts.
    """
    texts = _numbered(documents)
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    found = materialize(_settle_equal(texts, length, 1 + total // BUCKET_BYTES), "stretches")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, copy, packed, size, places in zip(*(batch.column(c).to_pylist() for c in ("key", "copy", "packed", "n_bytes", "places"))):
                text = text_of(packed, size)
                rows += [(key, copy, p["start"], p["gram"], text[p["start"]:p["end"]]) for p in places]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows), (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary()))], names=["key", "copy", "start", "gram", "body"])

    asked = found.filter("kind = 1").groupBy("key", "copy").agg(F.collect_list(F.struct("start", "end", "gram")).alias("places"))
    bodies = compress_texts(texts.select("key", "copy", "text")).join(asked, ["key", "copy"]).mapInArrow(
        cut, "key long, copy int, start int, gram long, body binary")
    edges = materialize(_settle_edges(bodies, length), "edges")
    spans = found.filter("kind = 0").select("key", "copy", "start", "end").unionByName(edges)
    spans = spans.groupBy("key", "copy").agg(F.collect_list(F.shiftleft(F.col("start").cast("long"), 32) + F.col("end")).alias("spans"))

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, runs = [], [], []
            for packed, size, own in zip(*(batch.column(c) for c in ("packed", "n_bytes", "spans"))):
                text, size = text_of(packed.as_py(), size.as_py()), size.as_py()
                if own.is_valid:
                    edge = np.zeros(size + 1, dtype=np.int32)
                    places = own.values.to_numpy()
                    np.add.at(edge, places >> 32, 1)
                    np.add.at(edge, places & 0xFFFFFFFF, -1)
                    gone = np.cumsum(edge)[:-1] > 0
                    text = np.frombuffer(text, np.uint8)[~gone].tobytes()
                    runs.append(int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1])))
                else:
                    runs.append(0)
                kept.append(text)
                removed.append(size - len(text))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(kept, pa.binary()), batch.column("n_bytes"), pa.array(removed, pa.int64()),
                                              pa.array(runs, pa.int64())], names=["row", "kept", "n_bytes", "n_removed", "n_spans"])

    packed = compress_texts(texts.select("key", "copy", "row", "text")).join(spans, ["key", "copy"], "left")
    kind = dict(packed.dtypes)["row"]
    return packed.mapInArrow(strip, f"row {kind}, kept binary, n_bytes long, n_removed long, n_spans long")
