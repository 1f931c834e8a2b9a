"""Exact nearest neighbours of a stated query set by a block matrix join.

Vectors are rounded to 8-bit integers with a scale, and the length of what the
rounding lost is kept.  Queries and candidates are cut into blocks.  A few blocks
of candidates tell for each query a distance within which it has enough
neighbours.  Then each pair of blocks is one matrix product, which gives the
least distance that two vectors can have by their rounded numbers and losses.
Only pairs that may lie within the query's distance are computed again from the
original numbers, and the best of every tile are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.sources.workspace import materialize

BLOCK_ROWS = 4096
TILE_QUERIES = 512
#: One in so many parts of the candidates, but a few at least, are searched first, for the distances to stay within.
FIRST_SHARE, FIRST_PARTS = 64, 4
FOUND = "query_id long, vec_id long, score double"


def usable(vector: Column) -> Column:
    """Whether a vector has only finite numbers and isn't zero."""
    value = vector.cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(value, lambda x: x != 0), F.lit(False))


def _quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The vectors rounded to 8-bit integers times a scale, and the lengths of the rounding losses."""
    scale = np.abs(vectors).max(axis=1, keepdims=True) / 127
    rounded = np.rint(vectors / scale) * scale
    return rounded, np.linalg.norm(vectors - rounded, axis=1)


def _reach(query_ids, queries, ids, vectors, k: int) -> np.ndarray:
    """For each query ``k`` distances within which it has 1 to ``k`` of ``ids``, in any order; infinite ones where there are fewer."""
    squares = (queries ** 2).sum(1)[:, None] + (vectors ** 2).sum(1)[None, :]
    most = np.sqrt(np.maximum(squares - 2 * (queries @ vectors.T), 0) + 1e-9 * squares)
    most[query_ids[:, None] == ids[None, :]] = np.inf
    if len(ids) < k:
        return np.hstack([most, np.full((len(queries), k - len(ids)), np.inf)])
    return np.partition(most, k - 1, axis=1)[:, :k]


def _tile(query_ids, queries, ids, vectors, k: int, most: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k nearest of ``ids`` no farther than ``most`` from each query: places of the queries, found ids and distances."""
    (a, lost), (b, also_lost) = _quantised(queries), _quantised(vectors)
    squares, others = (a ** 2).sum(1), (b ** 2).sum(1)
    both = np.concatenate([squares, others])
    # 32-bit floats can't square much smaller or larger numbers.
    kind = np.float32 if both.min() > 1e-30 and both.max() < 1e30 else np.float64
    slip = (vectors.shape[1] + 16) / (1 << 22)
    far = np.minimum(most, np.sqrt(squares) + np.sqrt(others.max()) + lost + also_lost.max()) + lost
    # |a - b| <= far + also_lost, squared and sorted so that one product has all that depends on both.
    left = np.column_stack([-2 * a, np.ones(len(a)), -2 * far]).astype(kind)
    right = np.column_stack([b, others * (1 - slip) - also_lost ** 2 * (1 + slip), also_lost]).astype(kind)
    room = (far ** 2 * (1 + slip) - squares * (1 - slip)).astype(kind)
    rows, columns = np.divmod(np.flatnonzero(left @ right.T <= room[:, None]), len(ids))
    exact = np.concatenate([np.zeros(0), *[
        np.sqrt(((queries[rows[start:start + BLOCK_ROWS]] - vectors[columns[start:start + BLOCK_ROWS]]) ** 2).sum(axis=1))
        for start in range(0, len(rows), BLOCK_ROWS)]])
    near = (exact <= most[rows]) & (query_ids[rows] != ids[columns])
    rows, columns, exact = rows[near], columns[near], exact[near]
    order = np.lexsort((ids[columns], exact, rows))
    rows, columns, exact = rows[order], columns[order], exact[order]
    keep = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[keep], ids[columns[keep]], exact[keep]


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Rows (size, ids, numbers): up to ``rows`` vectors of one dimension packed as 64-bit numbers."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, tuple[list, list]] = {}

        def packed(size: int, ids: list, parts: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([size]), pa.array([np.array(ids, "<i8").tobytes()], pa.binary()),
                 pa.array([np.array(parts, "<f8").tobytes()], pa.binary())], names=["size", "ids", "numbers"])

        for batch in batches:
            column = batch.column(1)
            sizes, flat = np.diff(column.offsets.to_numpy()), column.flatten().to_numpy(zero_copy_only=False)
            for one, vector in zip(batch.column(0).to_pylist(), np.split(flat, np.cumsum(sizes)[:-1])):
                ids, parts = waiting.setdefault(len(vector), ([], []))
                ids.append(one)
                parts.append(vector)
                if len(ids) == rows:
                    yield packed(len(vector), *waiting.pop(len(vector)))
        for size, (ids, parts) in waiting.items():
            yield packed(size, ids, parts)

    return vectors.mapInArrow(pack, "size long, ids binary, numbers binary")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest to each row of ``queries`` by Euclidean distance, itself left out.

    Both have ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score``, the distance in double precision; ties go to
    the smaller ``vec_id``.  Vectors that are null, zero, or hold a null or
    non-finite number take no part, nor do rows without an id; vectors are
    compared with those of their own dimension.  Of rows with the same id only
    the one with the smallest vector counts, so repeated rows count once.
    Other columns aren't read.  With fewer than ``k`` candidates all are
    returned, and an empty table gives an empty result.
    """
    def clean(table: DataFrame) -> DataFrame:
        return (table.filter(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
                .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
                .agg(F.min(F.col("embedding").cast("array<double>")).alias("embedding")))

    tiles = materialize(_blocks(clean(vectors), BLOCK_ROWS), "vector_tiles")
    count = max(1, tiles.count())
    asked = materialize(_blocks(clean(queries), BLOCK_ROWS).withColumnsRenamed({"ids": "query_ids", "numbers": "query_numbers"}), "query_tiles")

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row in range(len(batch)):
                size, ids, numbers, query_ids, query_numbers, *more = (column[row].as_py() for column in batch.columns)
                yield (np.frombuffer(query_ids, "<i8"), np.frombuffer(query_numbers, "<f8").reshape(-1, size),
                       np.frombuffer(ids, "<i8"), np.frombuffer(numbers, "<f8").reshape(-1, size), *more)

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for query_ids, asked, ids, known in pairs(batches):
            found = [_reach(query_ids[start:start + TILE_QUERIES], asked[start:start + TILE_QUERIES], ids, known, k)
                     for start in range(0, len(asked), TILE_QUERIES)]
            yield pa.RecordBatch.from_arrays([pa.array([query_ids.tobytes()]), pa.array([np.concatenate(found).tobytes()])],
                                             names=["query_ids", "reach"])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for query_ids, asked, ids, known, reached in pairs(batches):
            most = np.full(len(asked), np.inf)
            if reached:
                most = np.partition(np.hstack([np.frombuffer(one, "<f8").reshape(-1, k) for one in reached]), k - 1, axis=1)[:, k - 1]
            for start in range(0, len(asked), TILE_QUERIES):
                some = slice(start, start + TILE_QUERIES)
                if np.isinf(most[some]).any():
                    most[some] = np.minimum(most[some], _reach(query_ids[some], asked[some], ids, known, k).max(axis=1))
                rows, found, scores = _tile(query_ids[some], asked[some], ids, known, k, most[some])
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[some][rows]), pa.array(found), pa.array(scores)],
                                                 names=["query_id", "vec_id", "score"])

    columns = ["size", "ids", "numbers", "query_ids", "query_numbers"]
    # Every part of the candidates gets a copy of the queries.
    parts = min(count, 2 * int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    tiles = tiles.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts)))

    def copies(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))).alias("part")

    first = min(parts, max(FIRST_PARTS, parts // FIRST_SHARE))
    reached = tiles.filter(F.col("part") < first).join(asked.select("*", copies(first)), ["size", "part"]).select(columns).mapInArrow(
        reach, "query_ids binary, reach binary")
    asked = asked.join(reached.groupBy("query_ids").agg(F.collect_list("reach").alias("reach")), "query_ids", "left").select("*", copies(parts))
    best = tiles.join(asked, ["size", "part"]).select(*columns, "reach").mapInArrow(multiply, FOUND)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
