"""Finds texts that share most of their word shingles, by prefixes under several token orders.

If two sets of shingles have a Jaccard similarity of at least t, then in any
order of all shingles their first (1 - t) n + 1 ones have one in common.  One
order brings candidates together; a pair that shares no such prefix shingle
under each of the other orders is dropped before its sets are compared.  All
orders put common shingles last, so a passage that many texts quote brings no
pairs.

Only which texts hang together is asked for, so a group of copies isn't
expanded into pairs.  Texts with equal sets are one node.  Every node is first
compared with the leading node of each prefix shingle it has; then only nodes
that this left in different components are compared with each other.  Of these,
pairs whose sets differ too much by their marks are dropped before any text is
fetched: a set's marks say for each of a few hundred bins whether it holds an
odd number of shingles there, so two sets differ in at least as many shingles
as their marks differ in bins.  Long sets crowd these bins, so the texts of the
pairs left get finer marks, with more bins the longer they are; only pairs that
these can't tell apart either bring their texts together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.llm.bytetext import BLOCK_BYTES, SLICE_BYTES, by_row, mix, shingles, slices, text_bytes
from tablewash.llm.packedtext import compress_texts, text_of
from tablewash.operators.similarity import connected_components
from tablewash.sources.workspace import materialize

ORDERS = (1, 2, 3)
#: A shingle is common if more than this share of the texts have it.
COMMON_SHARE = 1 / 16384
#: A set's marks are so many 64-bit words.
MARK_WORDS = 8
#: Finer marks have at least so many bins for each shingle.
FINE_BINS = 4
#: Texts that are marked at once.
MARKED_TEXTS = 256
#: Tables of up to so many short rows are sent to all tasks; longer ones are joined by shuffling.
SENT_ROWS = 1_000_000


def common_shingles(texts: DataFrame, size: int) -> np.ndarray:
    """The shingles in more than ``COMMON_SHARE`` of all texts, by growing frequency.

    Each block of texts reports the shingles that reach half of that share in
    it, so what comes together is bounded by the mean number of shingles of a
    text over that share, however many texts there are.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (block for whole in batches for block in slices(whole, most_bytes=BLOCK_BYTES)):
            found = [shingles(*text_bytes(part.column(0)), size)[1] for part in slices(batch)]
            kinds, times = np.unique(np.concatenate(found), return_counts=True)
            often = times >= max(2, COMMON_SHARE / 2 * len(batch))
            yield pa.RecordBatch.from_arrays([pa.array(kinds[often].view(np.int64)), pa.array(times[often])],
                                             names=["shingle", "times"])

    total = texts.count()
    counts = texts.select("text").mapInArrow(count, "shingle long, times long").groupBy("shingle").agg(F.sum("times").alias("times"))
    rows = counts.filter(F.col("times") > max(2, COMMON_SHARE * total)).toArrow()
    order = np.lexsort((rows["shingle"].to_numpy(), rows["times"].to_numpy()))
    return rows["shingle"].to_numpy()[order].astype(np.int64).view(np.uint64)


class _Orders:
    """Sorts shingles under each order: rare ones by a hash, then the common ones by frequency."""

    def __init__(self, common: np.ndarray):
        place = np.argsort(common)
        self.common, self.rank = common[place], place.astype(np.uint64)
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[common >> np.uint64(44)] = True

    def keys(self, found: np.ndarray, order: int) -> np.ndarray:
        keys = mix(found ^ np.uint64(order)) >> np.uint64(1)
        some = np.flatnonzero(self.maybe[found >> np.uint64(44)])
        if len(some):
            at = np.minimum(np.searchsorted(self.common, found[some]), len(self.common) - 1)
            same = self.common[at] == found[some]
            # Common shingles of about the same frequency change places from one order to the next.
            step = (self.rank[at[same]] * np.uint64(256)) // np.uint64(len(self.common))
            keys[some[same]] = np.uint64(1 << 63) | (step << np.uint64(55)) | (keys[some[same]] >> np.uint64(8))
        return keys


def _heads(rows, found, counts, orders: _Orders, order: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's prefix under an order: rows and shingles."""
    place = by_row(rows, orders.keys(found, order))
    first = np.cumsum(counts) - counts
    length = counts - (percent * counts + 99) // 100 + 1
    kept = np.arange(len(rows)) - first[rows] < length[rows]
    return rows[kept], found[place][kept]


def _lists(rows: np.ndarray, values: np.ndarray, n: int) -> pa.Array:
    bounds = np.searchsorted(rows, np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(values.view(np.int64)))


def _nodes(rows: np.ndarray, found: np.ndarray, n: int) -> np.ndarray:
    """A number for each row's set of shingles, the same for equal sets."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(found ^ np.uint64(99)))])
    bounds = np.searchsorted(rows, np.arange(n + 1))
    return mix(total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)


def _marks(rows: np.ndarray, found: np.ndarray, n: int) -> pa.Array:
    """Each row's marks: one bit per bin, set where the row has an odd number of shingles."""
    bins, words = 64 * MARK_WORDS, []
    place = (mix(found ^ np.uint64(77)) % np.uint64(bins)).astype(np.int64)
    for start in range(0, n, 1024):
        some = slice(*np.searchsorted(rows, [start, min(start + 1024, n)]))
        size = min(1024, n - start)
        odd = np.bincount((rows[some] - start) * bins + place[some], minlength=size * bins) & 1
        words.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
    ends = np.arange(0, n * MARK_WORDS + 1, MARK_WORDS, dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(words) if words else np.zeros(0, np.int64)))


def _fine_marks(rows: np.ndarray, found: np.ndarray, n: int) -> list[bytes]:
    """Marks with a power of two of bins, by the size of each row's set."""
    counts = np.maximum(np.bincount(rows, minlength=n), 16)
    bins = 1 << np.ceil(np.log2(FINE_BINS * counts)).astype(np.int64)
    ends = np.cumsum(bins)
    place = (mix(found ^ np.uint64(55)) & (bins[rows] - 1).astype(np.uint64)).astype(np.int64)
    odd = np.bincount((ends - bins)[rows] + place, minlength=ends[-1] if n else 0) & 1
    packed = np.packbits(odd.astype(np.uint8)).tobytes()
    return [packed[(end - size) // 8:end // 8] for end, size in zip(ends.tolist(), bins.tolist())]


def _bins_apart(marks: bytes, other: bytes) -> int:
    """In how many bins two sets' finer marks differ; the longer ones are folded to the length of the others."""
    short, long = sorted((marks, other), key=len)
    folded, size = int.from_bytes(long, "little"), 8 * len(long)
    while size > 8 * len(short):
        size //= 2
        folded = (folded >> size) ^ (folded & ((1 << size) - 1))
    return (folded ^ int.from_bytes(short, "little")).bit_count()


def _read_heads(texts: DataFrame, size: int, percent: int, orders) -> DataFrame:
    """``doc_id``, ``node``, ``n_shingles``, marks and the prefix under the first order of every text.

    The prefix is left out where an earlier text of the same batch has the same set.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: set[int] = set()
            for part in slices(batch):
                n = len(part)
                rows, found = shingles(*text_bytes(part.column(1)), size)
                counts = np.bincount(rows, minlength=n)
                nodes = _nodes(rows, found, n)
                new = np.array([not (node in seen or seen.add(node)) for node in nodes.tolist()], dtype=bool)
                head_rows, head = _heads(rows, found, counts, orders.value, ORDERS[0], percent)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(nodes), pa.array(counts.astype(np.int64)), _lists(head_rows[new[head_rows]], head[new[head_rows]], n),
                     _marks(rows, found, n)], names=["doc_id", "node", "n_shingles", "head", "marks"])

    return texts.mapInArrow(read, "doc_id long, node long, n_shingles long, head array<long>, marks array<long>")


def _shared(pairs: np.ndarray, found: np.ndarray, n: int) -> np.ndarray:
    """How many shingles stand twice with each pair's number."""
    order = by_row(pairs, found)
    pairs, found = pairs[order], found[order]
    return np.bincount(pairs[1:][(pairs[1:] == pairs[:-1]) & (found[1:] == found[:-1])], minlength=n)


def _small(rows: DataFrame) -> DataFrame:
    """Marks a table of a few numbers a row to be sent to all tasks, if it is short enough."""
    return F.broadcast(rows) if rows.count() <= SENT_ROWS else rows


def _links(pairs: DataFrame, texts: DataFrame, read: DataFrame, size: int, percent: int, orders) -> DataFrame:
    """The pairs of nodes (a, b) that share a prefix shingle under the other orders too and whose sets are similar."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weight = np.cumsum(batch.column("a_n_bytes").to_numpy() + batch.column("b_n_bytes").to_numpy())
            for cut in np.split(np.arange(len(batch)), np.searchsorted(weight, np.arange(SLICE_BYTES, weight[-1], SLICE_BYTES))) if len(batch) else []:
                if not len(cut):
                    continue
                part, n = batch.slice(cut[0], len(cut)), len(cut)
                both = pa.array([text_of(packed.as_py(), length.as_py()) for side in "ab" for packed, length in
                                 zip(part.column(f"{side}_packed"), part.column(f"{side}_n_bytes"))], pa.binary())
                rows, found = shingles(*text_bytes(both), size)
                counts = np.bincount(rows, minlength=2 * n)
                near = np.ones(n, dtype=bool)
                for order in ORDERS[1:]:
                    head_rows, head = _heads(rows, found, counts, orders.value, order, percent)
                    near &= _shared(head_rows % n, head, n) > 0
                kept = near[rows % n]
                shared = _shared(rows[kept] % n, found[kept], n)
                similar = near & (100 * shared >= percent * (counts[:n] + counts[n:] - shared))
                yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b")], names=["a", "b"]).filter(pa.array(similar))

    nodes = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node"))).distinct()
    chosen = materialize(read.join(nodes, "node").groupBy("node").agg(F.min("doc_id").alias("doc_id")), "compared_nodes")
    wanted = materialize(compress_texts(texts.join(_small(chosen), "doc_id").select("node", "text")), "compared_texts")

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), MARKED_TEXTS):
                part = batch.slice(start, MARKED_TEXTS)
                raw = pa.array([text_of(packed.as_py(), length.as_py()) for packed, length in zip(part.column(1), part.column(2))], pa.binary())
                rows, found = shingles(*text_bytes(raw), size)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.bincount(rows, minlength=len(part)).astype(np.int64)),
                                                  pa.array(_fine_marks(rows, found, len(part)), pa.binary())], names=["node", "size", "marks"])

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, _, a_size, a_marks, b_size, b_marks = (column.to_pylist() for column in batch.columns)
            near = [(100 + percent) * _bins_apart(x, y) <= (100 - percent) * (n + m) for n, m, x, y in zip(a_size, b_size, a_marks, b_marks)]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    def side(table: DataFrame, name: str) -> DataFrame:
        return table.select(*[F.col(c).alias(name if c == "node" else f"{name}_{c}") for c in table.columns])

    marked = materialize(wanted.select("node", "packed", "n_bytes").mapInArrow(mark, "node long, size long, marks binary"), "compared_marks")
    both = side(marked, "a").join(_small(pairs), "a").join(side(marked, "b"), "b")
    near = materialize(both.select("a", "b", "a_size", "a_marks", "b_size", "b_marks").mapInArrow(tell, "a long, b long"), "near_marks")
    return side(wanted, "a").join(_small(near), "a").join(side(wanted, "b"), "b").mapInArrow(compare, "a long, b long")


def _could_match(n: Column, other: Column, before: Column, percent: int) -> Column:
    """Whether sets of these sizes can be similar, if ``before`` of their shingles come before the first shared one."""
    return ((100 * F.least(n, other) >= percent * F.greatest(n, other))
            & ((100 + percent) * before <= (100 - percent) * (n + other)))


def _differ_little(marks: Column, other: Column, total: Column, percent: int) -> Column:
    """Whether sets with these marks and ``total`` shingles together can be similar."""
    bins = sum((F.bit_count(marks[k].bitwiseXOR(other[k])) for k in range(MARK_WORDS)), F.lit(0))
    return (100 + percent) * bins <= (100 - percent) * total


def similar_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every document.

    A document's set holds its distinct runs of ``words`` words, A-Z
    lower-cased; with fewer words, the whole sequence is its only one.  Two
    documents are linked if ``percent`` per cent of the shingles of either are
    in both, and ``component_id`` is the smallest ``doc_id`` that links lead to.
    Texts without words, null ones included, are linked with nothing.  Repeated
    rows stand in one component.  Other columns aren't read, and an empty table
    gives an empty result.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    context = documents.sparkSession.sparkContext
    orders = context.broadcast(_Orders(common_shingles(texts, words)))
    read = materialize(_read_heads(texts, words, percent, orders), "shingle_heads")

    # The place comes first in the rank, so the leader has the fewest shingles before the shared one.
    rank = F.shiftleft(F.col("place").cast("long"), 40) + F.shiftrightunsigned("node", 24)
    members = read.select("node", "n_shingles", F.posexplode("head").alias("place", "shingle"))
    first = members.groupBy("shingle").agg(F.count("*").alias("times"), F.min(rank).alias("first")).filter("times > 1")
    # Written first, so that what this shuffles is gone before the members are shuffled.
    first = materialize(first.select("shingle", "first"), "first_heads")
    often = materialize(members.join(first, "shingle").withColumn("rank", rank), "frequent_heads")
    leaders = often.filter(F.col("rank") == F.col("first")).groupBy("shingle").agg(
        F.min(F.struct("node", "n_shingles", "place")).alias("leader"))
    shared = materialize(often.drop("rank", "first").join(leaders, "shingle").select(
        "shingle", "node", "n_shingles", "place", F.col("leader.node").alias("leader"),
        F.col("leader.n_shingles").alias("leader_size"), F.col("leader.place").alias("leader_place")), "shared_heads")

    led = (F.col("node") != F.col("leader")) & _could_match(
        F.col("n_shingles"), F.col("leader_size"), F.col("place") + F.col("leader_place"), percent)
    reach = (100 - percent) * F.col("n_shingles") >= percent * (F.col("place") + F.col("leader_place"))
    first_pairs = materialize(shared.filter(led).select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct(), "leader_pairs")
    links = materialize(_links(first_pairs, texts, read, words, percent, orders), "leader_links")
    parts = materialize(connected_components(links), "leader_components")

    def with_part(rows: DataFrame, node: str, part: str) -> DataFrame:
        named = parts.select(F.col("vertex").alias(node), F.col("component").alias(part))
        return rows.join(named, node, "left").withColumn(part, F.coalesce(part, node))

    placed = materialize(with_part(with_part(shared.filter(reach), "node", "part"), "leader", "leader_part"), "placed_heads")
    split = placed.filter(F.col("part") != F.col("leader_part")).select("shingle").distinct()
    placed = placed.join(split, "shingle", "left_semi")
    marks = read.join(placed.select("node").distinct(), "node").groupBy("node").agg(F.first("marks").alias("marks"))
    placed = materialize(placed.join(marks, "node"), "split_heads")
    apart = placed.filter(F.col("part") != F.col("leader_part")).select(
        "shingle", F.col("marks").alias("a_marks"), F.col("node").alias("a"), F.col("n_shingles").alias("a_size"), F.col("place").alias("a_place"), F.col("part").alias("a_part"))
    rest = placed.filter(F.col("node") != F.col("leader")).join(apart, "shingle").filter(
        (F.col("part") != F.col("a_part"))
        & _could_match(F.col("n_shingles"), F.col("a_size"), F.col("place") + F.col("a_place"), percent)
        & _differ_little(F.col("marks"), F.col("a_marks"), F.col("n_shingles") + F.col("a_size"), percent))
    rest = materialize(rest.select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b")).distinct(), "other_pairs")
    more = materialize(_links(rest, texts, read, words, percent, orders), "other_links")
    groups = materialize(connected_components(links.unionByName(more)), "components")

    grouped = (read.join(groups.withColumnRenamed("vertex", "node"), "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    lowest = grouped.filter(F.col("n_shingles") > 0).groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(lowest, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
