"""Links between near vectors, and hard negatives, against all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewash.llm import nearvectors, negatives
from tablewash.llm.nearvectors import CapFilters, link_near_vectors
from tablewash.llm.negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, node string, leaf string, filters string"


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: groups of near and of equal ones, chains, odd numbers, missing values and repeated rows."""
    draw = np.random.default_rng(8)
    vectors = [draw.normal(size=16) for _ in range(150)]
    vectors += [vectors[0] + draw.normal(size=16) * 0.08 for _ in range(60)] + [vectors[1]] * 9 + [vectors[2] * 3, vectors[2] * 1e150]
    for _ in range(12):
        vectors.append(vectors[-1] + draw.normal(size=16) * 0.12 * np.linalg.norm(vectors[-1]) / 4 if len(vectors) > 222 else draw.normal(size=16))
    found = [(k, v.tolist(), int(k % 3 == 0)) for k, v in enumerate(vectors)]
    found += [(900, None, 1), (901, [], 1), (902, [0.0] * 16, 1), (903, [float("nan")] * 16, 1), (904, [float("inf")] * 16, 1),
              (905, [None, 1.0], 1), (906, found[0][1], None), (907, found[0][1][:9], 1), (908, found[0][1][:9] + [0.0], 1), (None, found[0][1], 1)]
    return [*found, found[3], found[4]]


def _table(spark, rows):
    return spark.createDataFrame([(*row, "x", "y", "z") for row in rows], SCHEMA).repartition(3)


def _whole(rows, size=16):
    """Usable rows, by id: label and vector with zeros at the end."""
    return {i: (label, np.array(v + [0.0] * (size - len(v)))) for i, v, label in rows
            if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}


@pytest.mark.parametrize("part_rows", [1024, 8])
def test_links_match_all_pairs(spark, rows, monkeypatch, part_rows):
    monkeypatch.setattr(nearvectors, "PART_ROWS", part_rows)
    found = {r.vec_id: (r.n_links, r.component_id) for r in link_near_vectors(_table(spark, rows)).collect()}
    usable = {i: (label, v / np.abs(v).max()) for i, (label, v) in _whole(rows).items() if v.any()}
    near = {i: {j for j, (other, b) in usable.items() if j != i and other == label
                and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.98} for i, (label, a) in usable.items()}
    group = {i: i for i, _, _ in rows if i is not None}
    for _ in rows:
        group = {i: min([g, *(group[j] for j in near.get(i, ()))]) for i, g in group.items()}
    assert sum(map(len, near.values())) > 500
    assert found == {i: (len(near.get(i, ())), g) for i, g in group.items()}


def test_near_vectors_share_a_filter():
    draw = np.random.default_rng(4)
    a, turn = draw.normal(size=(2, 2000, 48))
    a /= np.linalg.norm(a, axis=1)[:, None]
    turn -= (turn * a).sum(axis=1)[:, None] * a
    b = 0.98 * a + np.sqrt(1 - 0.98 ** 2) * turn / np.linalg.norm(turn, axis=1)[:, None]
    filters = CapFilters(48, 100_000)
    pairs = zip(filters.nearest(a, nearvectors.FILTERS), filters.nearest(b, nearvectors.FILTERS))
    assert np.mean([bool(set(x) & set(y)) for x, y in pairs]) > 0.995


def test_listed_filters_are_the_nearest():
    filters = CapFilters(12, 500)
    parts = filters.parts
    every = (parts[0][:, None, :] + parts[1][None, :, :]).reshape(-1, 12)
    vectors = np.random.default_rng(1).normal(size=(40, 12))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    best = np.sort(np.argsort(-(vectors @ every.T), axis=1)[:, :10], axis=1)
    assert (filters.nearest(vectors, 10) == best).all()


def _hard_negatives(rows, percent):
    known = {i: (label, np.floor(256 * v)) for i, (label, v) in rows.items()}
    for anchor, (label, a) in known.items():
        if anchor % 10 == 0:
            score = {i: int(a @ v) for i, (_, v) in known.items()}
            order = sorted(score, key=lambda i: (-score[i], i))
            for positive in [i for i in order if known[i][0] == label and i != anchor][:5]:
                top = score[positive]
                fitting = [i for i in order if known[i][0] != label and percent * top <= 100 * score[i] <= 100 * top]
                yield from ((anchor, positive, rank, i, top, score[i]) for rank, i in enumerate(fitting[:5], 1))


@pytest.mark.parametrize("part_rows, part_anchors", [(65_536, 16_384), (20, 5)])
def test_hard_negatives_match_all_products(spark, rows, monkeypatch, part_rows, part_anchors):
    monkeypatch.setattr(negatives, "PART_ROWS", part_rows)
    monkeypatch.setattr(negatives, "PART_ANCHORS", part_anchors)
    monkeypatch.setattr(negatives, "SAMPLE_ROWS", 100)
    rows = [row for row in rows if row[1] is None or all(x is None or not abs(x) > 1e100 or np.isinf(x) for x in row[1])]
    found = mine_hard_negatives(_table(spark, rows), F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in found.collect()} == set(_hard_negatives(_whole(rows), 80))


def test_far_subtrees_are_left_out():
    draw = np.random.default_rng(6)
    points = np.concatenate([draw.normal(size=(100, 6)) + 40 * draw.normal(size=6) for _ in range(12)])
    tree = negatives.SplitTree(points)
    for node, point, branch, least, most in zip(*tree.measure(points)):
        tree.least[node][point, branch], tree.most[node][point, branch] = least, most
    leaves = tree.leaf_of(points)
    anchors, reached = tree.reached(points[:50], np.full(50, 1.0), np.full(50, 3.0))
    far = negatives.distances(points[:50], points)
    needed = {(a, leaves[b]) for a, b in zip(*np.nonzero((far >= 1) & (far <= 3)))}
    assert needed <= set(zip(anchors, reached))
    assert len(anchors) < 50 * tree.leaves / 4


def test_no_vectors_give_nothing(spark):
    assert link_near_vectors(_table(spark, [])).collect() == []
    assert mine_hard_negatives(_table(spark, []), F.col("vec_id") % 10 == 0).collect() == []
