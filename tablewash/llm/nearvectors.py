"""Links vectors of one label that point in nearly the same direction, by spherical-cap filters.

Filters are directions spread over the sphere.  Each is put together from one
random part out of a small set for every block of a turned vector, so the
directions that lie nearest to a vector are listed without looking at the
others: parts are added block by block, and only sums that can still reach the
threshold go on.  Each vector has its own threshold, which a fixed number of
directions exceed.  Two vectors a few degrees apart have most of these in
common, while others rarely share one.  Vectors that share a filter are compared
in full, so every link found is right; a link is missed if no filter is shared.

Equal vectors are compared as one.  A filter with very many vectors is cut into
parts that are compared pair by pair in separate tasks, and each pair is counted
at the first filter that it shares, so no pairs are written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.llm.neighbours import usable
from tablewash.operators.similarity import connected_components
from tablewash.sources.workspace import materialize

#: Directions listed for each vector.  With 24, fewer than one in a thousand pairs at a cosine of 0.98 share none.
FILTERS = 24
#: There are so many directions for each distinct vector.
DIRECTIONS = 32
#: The parts of a filter with many vectors hold about so many of them.
PART_ROWS = 1024
LINKED = "node long, linked long, other long"


class CapFilters:
    """Directions made of one part per block; ``parts`` has the shape (blocks, parts in each, dimensions)."""

    def __init__(self, dimensions: int, count: int, seed: int = 11):
        blocks = min(dimensions, max(2, int(np.ceil(np.log(max(count, 1)) / np.log(1000)))))
        self.each = max(8, int(np.ceil(count ** (1 / blocks))))
        draw = np.random.default_rng(seed)
        turn = np.linalg.qr(draw.normal(size=(dimensions, dimensions)))[0]
        parts = []
        for axes in np.array_split(turn, blocks):
            part = draw.normal(size=(self.each, len(axes)))
            parts.append(part / np.linalg.norm(part, axis=1)[:, None] @ axes / np.sqrt(blocks))
        self.parts = np.stack(parts)

    def _above(self, scores: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All directions whose products with the vectors reach ``least``: vectors, directions and products."""
        best = scores.max(axis=2)
        vectors = np.arange(len(least))
        found, sums = np.zeros(len(least), dtype=np.int64), np.zeros(len(least))
        for block, own in enumerate(scores):
            wanted = least - best[block + 1:].sum(axis=0)
            longer = sums[:, None] + own[vectors]
            rows, parts = np.nonzero(longer >= wanted[vectors][:, None])
            sums, found, vectors = longer[rows, parts], found[rows] * self.each + parts, vectors[rows]
        return vectors, found, sums

    def nearest(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` directions nearest to each unit vector, ascending; all, if there are fewer."""
        scores = np.matmul(vectors, self.parts.transpose(0, 2, 1))
        top = scores.max(axis=2).sum(axis=0)
        count = min(count, self.each ** len(self.parts))
        chosen = np.zeros((len(vectors), count), dtype=np.int64)
        waiting, gap = np.arange(len(vectors)), 0.05
        while len(waiting):
            rows, found, sums = self._above(scores[:, waiting], top[waiting] - gap)
            enough = np.bincount(rows, minlength=len(waiting)) >= count
            order = np.lexsort((found, -sums, rows))
            order = order[enough[rows[order]]]
            rows, found = rows[order], found[order]
            first = np.arange(len(rows)) - np.searchsorted(rows, rows) < count
            chosen[waiting[enough]] = found[first].reshape(-1, count)
            waiting, gap = waiting[~enough], gap * 1.5
        return np.sort(chosen, axis=1)


def matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    """Lists of numbers as rows of a matrix; shorter ones end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    numbers = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = np.zeros((len(column), dimensions))
    rows[np.arange(dimensions)[None, :] < sizes[:, None]] = numbers
    return rows


def _moderate(vectors: np.ndarray) -> np.ndarray:
    """The vectors divided by powers of two, so that squares neither overflow nor vanish and no digit changes."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])


def _smallest_reached(linked: np.ndarray) -> np.ndarray:
    """For each row of a table of links, the first row that links lead to."""
    lowest = np.arange(len(linked))
    while True:
        lower = np.minimum(lowest, np.where(linked, lowest[None, :], len(linked)).min(axis=1))
        lower = lower[lower]
        if (lower == lowest).all():
            return lowest
        lowest = lower


def _compare(group: pa.Table, cosine: float, dimensions: int) -> pa.RecordBatch | None:
    """Links within one filter, or between two parts of one: how many each vector has, and one that ties it to the others."""
    nodes, copies, part, filters = (group.column(c).combine_chunks() for c in ("node", "copies", "part", "filters"))
    vectors = _moderate(matrix(group.column("embedding").combine_chunks(), dimensions))
    part, own = part.to_numpy(), group.column("filter")[0].as_py()
    lengths = np.linalg.norm(vectors, axis=1)
    linked = (vectors @ vectors.T) / (lengths[:, None] * lengths[None, :]) >= cosine
    np.fill_diagonal(linked, False)
    if part.min() != part.max():
        linked &= part[:, None] != part[None, :]
    some = np.flatnonzero(linked.any(axis=1))
    if not len(some):
        return None
    linked = linked[np.ix_(some, some)]
    # A pair that also shares an earlier filter is counted there.
    rows = np.repeat(np.arange(len(filters)), np.diff(filters.offsets.to_numpy()))
    place = np.full(len(filters), -1)
    place[some] = np.arange(len(some))
    known = filters.flatten().to_numpy()
    early = (place[rows] >= 0) & (known < own)
    kinds, columns = np.unique(known[early], return_inverse=True)
    has = np.zeros((len(some), len(kinds)), dtype=np.float32)
    has[place[rows[early]], columns] = 1
    new = linked & (has @ has.T == 0)
    nodes = nodes.to_numpy()[some]
    return pa.RecordBatch.from_arrays(
        [pa.array(nodes), pa.array(new @ copies.to_numpy()[some]), pa.array(nodes[_smallest_reached(linked)])], names=["node", "linked", "other"])


def _links(found: DataFrame, cosine: float, dimensions: int) -> DataFrame:
    """Partial counts of links and enough links to tie every component together, from ``found`` vectors with filters."""
    slots = found.select("label", "node", F.explode("filters").alias("filter"))
    shared = materialize(slots.groupBy("label", "filter").agg(F.count("*").alias("times")).filter("times > 1"), "shared_filters")
    useful = (slots.join(shared, ["label", "filter"]).groupBy("node")
              .agg(F.collect_list(F.struct("filter", F.ceil(F.col("times") / PART_ROWS).cast("int").alias("parts"))).alias("places")))
    rows = found.drop("filters").join(useful, "node").withColumn("filters", F.col("places.filter"))
    rows = rows.select("*", F.explode("places").alias("place")).select("*", "place.*").drop("places", "place")
    rows = rows.withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    # Each part meets itself and every other part once.
    rows = rows.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rows = rows.withColumn("low", F.least("part", "with")).withColumn("high", F.greatest("part", "with"))
    keys = ["label", "filter", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in (batch for batch in batches if len(batch)):
            if waiting and any(waiting[-1].column(k)[-1] != batch.column(k)[0] for k in keys):
                yield from linked(waiting)
                waiting = []
            changed = np.zeros(len(batch) - 1, dtype=bool)
            for k in keys:
                column = batch.column(k)
                changed |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero(changed) + 1).tolist(), len(batch)]
            for start, end in zip(edges, edges[1:]):
                if start:
                    yield from linked(waiting)
                    waiting = []
                waiting.append(batch.slice(start, end - start))
        yield from linked(waiting)

    def linked(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = _compare(pa.Table.from_batches(parts), cosine, dimensions) if sum(map(len, parts)) > 1 else None
        if links is not None:
            yield links

    rows = rows.select(*keys, "node", "copies", "part", "filters", "embedding")
    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, LINKED)


def link_near_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` for every vector.

    Two vectors are linked if they have the same label and a cosine, in double
    precision, of at least ``cosine``.  ``n_links`` counts the others linked to a
    vector, its copies too, and ``component_id`` is the smallest ``vec_id`` that
    links lead to, its own included.

    Vectors that are null, zero, or hold a null or non-finite number, and those
    without a label, are linked with nothing.  A shorter vector counts as if it
    ended in zeros.  Of rows with the same id only the one with the smallest
    label and vector counts, and rows without an id are left out.  Other columns
    aren't read, and an empty table gives an empty result.
    """
    rows = materialize(vectors.filter("vec_id is not null").groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*"), "vectors")
    able = F.col("label").isNotNull() & usable(F.col("embedding"))
    nodes = materialize(rows.filter(able).groupBy("label", "embedding").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")), "distinct_vectors")
    count, dimensions = nodes.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))).first()
    filters = vectors.sparkSession.sparkContext.broadcast(CapFilters(dimensions, DIRECTIONS * count))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                units = _moderate(matrix(part.column("embedding"), dimensions))
                units /= np.linalg.norm(units, axis=1)[:, None]
                found = filters.value.nearest(units, FILTERS)
                ends = pa.array(np.arange(0, found.size + 1, found.shape[1]), pa.int32())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(ends, pa.array(found.ravel()))],
                                                 names=[*part.schema.names, "filters"])

    kinds = ", ".join(f"{name} {kind}" for name, kind in nodes.dtypes)
    found = materialize(nodes.mapInArrow(find, f"{kinds}, filters array<long>"), "filtered_vectors")
    links = materialize(_links(found, cosine, dimensions), "vector_links")
    parts = connected_components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    numbers = links.groupBy("node").agg(F.sum("linked").alias("linked"))
    named = materialize(nodes.join(numbers, "node", "left").join(parts.withColumnRenamed("vertex", "node"), "node", "left"), "linked_vectors")
    own = rows.filter(able).join(named, ["label", "embedding"]).select(
        "vec_id", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    return own.unionByName(rows.filter(~able).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
