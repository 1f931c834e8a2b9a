"""Finds hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Scores are inner products.  Vectors get one more component that makes all of
them equally long, so a higher score is a smaller distance, and the scores
wanted for an anchor are a ring around it.

A tree of split points parts the vectors: at each node a vector goes to the
nearest of several points.  For each split point the node stores the smallest
and the largest distance to the vectors below every one of its siblings.  A ring
that doesn't meet this range can't hold any of them, and the subtree is left
out.  In the leaves that stay, all products are computed exactly.

The split points come from a bounded sample, and so do first bounds on the
scores that an anchor needs; the ranges are measured over all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.llm.nearvectors import matrix
from tablewash.sources.workspace import materialize

#: Rows drawn for the split points, and the number of these at each node and of levels.
SAMPLE_ROWS, SPLITS, LEVELS = 2048, 8, 2
#: A leaf is searched in parts of about so many vectors, by about so many anchors at a time.
PART_ROWS, PART_ANCHORS = 65_536, 16_384
#: Products held in memory at once.
TILE = 1 << 22


class SplitTree:
    """Split points of every node, with the range of distances from each to the vectors below each of them."""

    def __init__(self, points: np.ndarray):
        self.points: list[np.ndarray] = []
        self.below: list[list[int]] = []
        self.leaves = 0
        self.root = self._grow(points, LEVELS)
        self.least = [np.full((len(p), len(p)), np.inf) for p in self.points]
        self.most = [np.full((len(p), len(p)), -np.inf) for p in self.points]

    def _grow(self, points: np.ndarray, levels: int) -> int:
        """The new node's number, or -1 - the new leaf's number."""
        chosen, far = [], np.full(len(points), np.inf)
        while levels and len(chosen) < min(SPLITS, len(points) // 4) and far.max() > 0:
            # Each split point is the one farthest from those before it.
            chosen.append(int(far.argmax()))
            far = np.minimum(far, distances(points, points[chosen[-1:]])[:, 0])
        if len(chosen) < 2:
            self.leaves += 1
            return -self.leaves
        node, near = len(self.points), distances(points, points[chosen]).argmin(axis=1)
        self.points.append(points[chosen])
        self.below.append([])
        self.below[node] = [self._grow(points[near == k], levels - 1) for k in range(len(chosen))]
        return node

    def descend(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each node the points that pass it, their distances to its split points, and the nearest of these."""
        waiting = [(self.root, np.arange(len(points)))]
        while waiting:
            node, rows = waiting.pop()
            if node < 0 or not len(rows):
                continue
            far = distances(points[rows], self.points[node])
            near = far.argmin(axis=1)
            yield node, rows, far, near
            waiting += [(child, rows[near == k]) for k, child in enumerate(self.below[node])]

    def measure(self, points: np.ndarray) -> tuple[np.ndarray, ...]:
        """Node, split point, branch, and the range of distances from the point to these points below the branch."""
        found = []
        for node, _, far, near in self.descend(points):
            for branch in np.unique(near):
                below, size = far[near == branch], far.shape[1]
                found.append((np.full(size, node), np.arange(size), np.full(size, branch), below.min(axis=0), below.max(axis=0)))
        return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0),) * 5

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        leaves = np.zeros(len(points), dtype=np.int32)
        for node, rows, _, near in self.descend(points):
            leaves[rows] = -1 - np.array(self.below[node])[near]
        return np.maximum(leaves, 0)

    def reached(self, anchors: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which leaves can hold a point whose distance to an anchor lies in the anchor's ring: anchors and leaves."""
        found = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))]
        waiting = [(self.root, np.arange(len(anchors)))]
        while waiting:
            node, rows = waiting.pop()
            if node < 0:
                found.append((rows, np.full(len(rows), -1 - node)))
            elif len(rows):
                far = distances(anchors[rows], self.points[node])
                low = np.maximum(far - outer[rows][:, None], inner[rows][:, None] - far)
                high = far + outer[rows][:, None]
                for branch, child in enumerate(self.below[node]):
                    apart = (self.least[node][:, branch] > high) | (self.most[node][:, branch] < low)
                    waiting.append((child, rows[~apart.any(axis=1)]))
        return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1)[None, :] - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with one more component that makes the square of their length ``longest``."""
    rest = np.sqrt(np.maximum(longest - (vectors ** 2).sum(axis=1), 0))
    return np.concatenate([vectors, rest[:, None]], axis=1)


def _best(scores: np.ndarray, fits: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of the ``k`` highest fitting scores of each row, ties by smaller id: rows and columns."""
    scores = np.where(fits, scores, -np.inf)
    place = max(0, scores.shape[1] - k)
    least = np.partition(scores, place, axis=1)[:, place]
    rows, columns = np.nonzero(fits & (scores >= least[:, None]))
    order = np.lexsort((ids[columns], -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    kept = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[kept], columns[kept]


def _codes(a: pa.ChunkedArray, b: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers that are equal where the values of both columns are."""
    both = pa.concat_arrays([*a.chunks, *b.chunks]).dictionary_encode().indices.to_numpy()
    return both[:len(a)], both[len(a):]


class _Search:
    """The tree with a sample of the vectors, and how numbers are read; sent to every task."""

    def __init__(self, sample: pa.Table, dimensions: int, longest: float, scale: float):
        self.dimensions, self.longest, self.scale = dimensions, longest, scale
        self.sample, self.numbers = sample, self.read(sample)
        self.tree = SplitTree(_lifted(self.numbers, longest))

    def read(self, table: pa.Table | pa.RecordBatch) -> np.ndarray:
        column = table.column("embedding")
        return np.floor(self.scale * matrix(column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column, self.dimensions))

    def products(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        # Sums of whole numbers stay exact up to 2^24 in 32-bit and 2^53 in 64-bit floats.
        kind = np.float32 if self.longest < 1 << 24 else np.float64
        return a.astype(kind) @ b.astype(kind).T


def _wanted(asked: pa.Table, rows: pa.Table, scores: np.ndarray, same: bool) -> np.ndarray:
    """Which rows have the right label and a score in the range asked for."""
    own, ids = asked.column("anchor_id").to_numpy(), rows.column("vec_id").to_numpy()
    label, labels = _codes(asked.column("label"), rows.column("label"))
    least, most = asked.column("least").to_numpy(), asked.column("most").to_numpy()
    return (((label[:, None] == labels[None, :]) == same) & (own[:, None] != ids[None, :])
            & (scores >= least[:, None]) & (scores <= most[:, None]))


def _visits(requests: DataFrame, search, k: int, same: bool) -> DataFrame:
    """A row for each leaf that can hold what a request asks for."""
    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here = search.value
        for asked in (pa.Table.from_batches([batch.slice(start, 512)]) for batch in batches for start in range(0, len(batch), 512)):
            vectors = here.read(asked)
            scores = here.products(vectors, here.numbers)
            # With k fitting rows in the sample, no lower score than theirs is needed.
            found, places = _best(scores, _wanted(asked, here.sample, scores, same), here.sample.column("vec_id").to_numpy(), k)
            full = np.flatnonzero(np.bincount(found, minlength=len(asked)) == k)
            last = np.searchsorted(found, full, side="right") - 1
            least, most = asked.column("least").to_numpy().copy(), asked.column("most").to_numpy()
            least[full] = scores[found[last], places[last]]
            total = (vectors ** 2).sum(axis=1) + here.longest
            # The ring is a little wider than the scores ask, for what rounding may do.
            slack = 1e-6 * np.sqrt(total)
            at, leaves = here.tree.reached(np.concatenate([vectors, np.zeros((len(vectors), 1))], axis=1),
                                           np.sqrt(np.maximum(total - 2 * most, 0)) - slack, np.sqrt(np.maximum(total - 2 * least, 0)) + slack)
            asked = asked.set_column(asked.schema.get_field_index("least"), "least", pa.array(least)).take(pa.array(at))
            yield from asked.append_column("leaf", pa.array(leaves.astype(np.int32))).to_batches()

    return requests.mapInArrow(visit, ", ".join([*(f"{name} {kind}" for name, kind in requests.dtypes), "leaf int"]))


def _answer(requests: DataFrame, placed: DataFrame, parts: list[int], search, k: int, same: bool) -> DataFrame:
    """The ``k`` best rows for each request, of the anchor's own label or of the others.

    ``requests`` has ``anchor_id``, ``goal``, which tells an anchor's requests
    apart, its ``label`` and ``embedding``, and the ``least`` and ``most`` scores
    wanted.  Returns ``anchor_id``, ``goal``, ``rank`` from 1, ``vec_id`` and ``score``.
    """
    def compare(key: tuple, asked: pa.Table, rows: pa.Table) -> pa.Table:
        result = [(np.zeros(0, dtype=np.int64),) * 4]
        if len(asked) and len(rows):
            numbers, ids = search.value.read(rows), rows.column("vec_id").to_numpy()
            step = max(1, TILE // len(rows))
            for some in (asked.slice(start, step) for start in range(0, len(asked), step)):
                scores = search.value.products(search.value.read(some), numbers)
                at, places = _best(scores, _wanted(some, rows, scores, same), ids, k)
                result.append((some.column("anchor_id").to_numpy()[at], some.column("goal").to_numpy()[at], ids[places],
                               scores[at, places].astype(np.int64)))
        return pa.table([np.concatenate(column) for column in zip(*result)], names=["anchor_id", "goal", "vec_id", "score"])

    visits = materialize(_visits(requests, search, k, same), "leaf_visits")
    crowds = 1 + (visits.groupBy("leaf").count().agg(F.max("count")).first()[0] or 0) // PART_ANCHORS
    # Each part of a leaf meets each crowd of its visitors once.
    sizes = F.get(F.array(*map(F.lit, parts)), F.col("leaf"))
    visits = (visits.withColumn("part", F.explode(F.sequence(F.lit(0), sizes - 1)))
              .withColumn("crowd", F.pmod(F.xxhash64("anchor_id", "goal"), F.lit(crowds)).cast("int")))
    rows = (placed.withColumn("part", F.pmod(F.xxhash64("vec_id"), sizes).cast("int"))
            .withColumn("crowd", F.explode(F.sequence(F.lit(0), F.lit(crowds - 1)))))
    keys = ["leaf", "part", "crowd"]
    found = visits.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(compare, "anchor_id long, goal long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "goal").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _with_ranges(search: _Search, placed: DataFrame) -> _Search:
    """Stores in the tree how far all vectors lie from its split points."""
    shared = placed.sparkSession.sparkContext.broadcast(search)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            here = shared.value
            found = here.tree.measure(_lifted(here.read(batch), here.longest))
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(found, [pa.int32()] * 3 + [pa.float64()] * 2)],
                                             names=["node", "point", "branch", "least", "most"])

    ranges = placed.select("embedding").mapInArrow(measure, "node int, point int, branch int, least double, most double")
    for node, point, branch, least, most in ranges.groupBy("node", "point", "branch").agg(F.min("least"), F.max("most")).collect():
        search.tree.least[node][point, branch], search.tree.most[node][point, branch] = least, most
    return search


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5,
                        percent: int = 80, scale: float = 256) -> DataFrame:
    """Hard negatives for each positive of the rows of ``vectors`` that the condition ``anchors`` chooses.

    A score is the inner product with the anchor; before, numbers are multiplied
    by ``scale`` and rounded down, so that scores are whole and the same on every
    machine.  Higher scores come first, ties by smaller ``vec_id``.  The first
    ``positives`` other rows of an anchor's label are its positives.  For each of
    them the first ``negatives`` rows of other labels are returned whose scores
    are at most the positive's and at least ``percent`` per cent of it:
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.  With fewer such rows all are
    returned, and a positive without any has no row.

    Rows without an id or a label, and those whose vector is null or holds a null
    or non-finite number, take no part.  A shorter vector counts as if it ended in
    zeros.  Of rows with the same id only the one with the smallest label and
    vector counts.  Other columns aren't read, and an empty table gives an empty
    result.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    rows = materialize(rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*"), "labelled_vectors")
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.pow(F.floor(x.cast("double") * scale).cast("double"), 2))
    dimensions, longest = rows.agg(F.coalesce(F.max(F.size("embedding")), F.lit(0)), F.coalesce(F.max(square), F.lit(0.0))).first()
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()
    context = vectors.sparkSession.sparkContext
    search = _Search(sample, dimensions, longest, scale)
    shared = context.broadcast(search)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            here = shared.value
            leaves = here.tree.leaf_of(_lifted(here.read(batch), here.longest))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves)], names=[*batch.schema.names, "leaf"])

    kinds = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
    placed = materialize(rows.mapInArrow(place, f"{kinds}, leaf int"), "placed_vectors")
    parts = [1] * search.tree.leaves
    for leaf, count in placed.groupBy("leaf").count().collect():
        parts[leaf] += count // PART_ROWS
    shared = context.broadcast(_with_ranges(search, placed))

    asking = rows.filter(anchors).select(F.col("vec_id").alias("anchor_id"), "label", "embedding")
    every = asking.withColumn("goal", F.col("anchor_id")).withColumn("least", F.lit(float("-inf"))).withColumn("most", F.lit(float("inf")))
    near = materialize(_answer(every, placed, parts, shared, positives, True), "positives")
    near = near.select("anchor_id", F.col("vec_id").alias("goal"), F.col("score").alias("positive_score"))
    # The lowest whole score that is at least the given share of the positive's.
    least = F.expr(f"(positive_score * {percent} + 99) div 100").cast("double")
    ranges = near.filter("positive_score >= 0").withColumn("least", least).withColumn("most", F.col("positive_score").cast("double"))
    found = _answer(asking.join(ranges.drop("positive_score"), "anchor_id"), placed, parts, shared, negatives, False)
    return found.join(near, ["anchor_id", "goal"]).select(
        "anchor_id", F.col("goal").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
