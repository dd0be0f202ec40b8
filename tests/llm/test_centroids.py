"""Clustering by boxes against plain assignment of every vector to every centroid."""

from __future__ import annotations

import hashlib

import numpy as np

from logloom.llm import centroids as c
from logloom.runtime import stored

NAN, INFINITE = float("nan"), float("inf")


def vectors(spark, rows, extra=()):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return stored(df.selectExpr("*", *[f"'x' AS {name}" for name in extra]), "vectors")


def plain(rows, clusters, rounds, dimensions):
    rows = [(i, v) for i, v in rows if v is not None and len(v) == dimensions and all(x is not None and np.isfinite(x) for x in v)]
    points = np.array([[int(np.floor(64 * x)) for x in v] for _, v in rows])
    order = sorted(range(len(rows)), key=lambda k: (rows[k][0] is None, hashlib.sha256(f"1:{rows[k][0]}".encode()).hexdigest(), rows[k][1]))
    means = points[order[:clusters]]
    far = lambda: np.square(points[:, None] - means).sum(axis=2)
    for _ in range(rounds):
        own = far().argmin(axis=1)
        means = np.array([points[own == k].sum(axis=0) // (own == k).sum() if (own == k).any() else m for k, m in enumerate(means)])
    own, near = far().argmin(axis=1), far().min(axis=1)
    digest = [hashlib.sha256(",".join(map(str, m)).encode()).hexdigest() for m in means.tolist()]
    return sorted(((i is None, i or 0), k, d, near[own == k].sum(), near.sum(), digest[k]) for (i, _), k, d in zip(rows, own.tolist(), near.tolist()))


def got(df):
    return sorted(((r["vec_id"] is None, r["vec_id"] or 0), *r[1:]) for r in df.collect())


def test_every_vector_is_with_its_nearest_centroid(spark):
    rng = np.random.default_rng(3)
    middles = rng.normal(0, 2, (5, 12))
    rows = [(i, (middles[i % 5] + rng.normal(0, 0.3, 12)).tolist()) for i in range(1500)]
    common = rows[7][1]
    rows += [(2000 + i, common) for i in range(700)]  # one very common vector
    rows += [(5, common), (None, common), (None, rows[3][1]), (3000, [0.0] * 12), (3001, [-0.0] * 12)]
    odd = [None, [], [1.0] * 11, [1.0] * 13, [None] + [1.0] * 11, [NAN] + [1.0] * 11, [INFINITE] * 12]
    rows += [(4000 + i, v) for i, v in enumerate(odd)]
    df = vectors(spark, rows, ("place", "row", "cluster", "vector"))
    assert got(c.cluster_vectors(df, 7, 3, 12)) == plain(rows, 7, 3, 12)


def test_fewer_vectors_than_clusters_and_none(spark):
    rows = [(1, [0.5, 1.0]), (2, [0.5, 1.0]), (3, [9.0, 9.0])]
    assert got(c.cluster_vectors(vectors(spark, rows), 16, 3, 2)) == plain(rows, 16, 3, 2)
    empty = c.cluster_vectors(vectors(spark, []), 16, 3, 2)
    assert empty.columns[:3] == ["vec_id", "cluster", "distance"] and empty.count() == 0


def test_very_large_components_are_held_to_a_size(spark):
    rows = [(1, [1e300, 0.0]), (2, [-1e300, 0.0]), (3, [0.0, 0.0])]
    result = {r["vec_id"]: r for r in c.cluster_vectors(vectors(spark, rows), 2, 1, 2).collect()}
    assert set(result) == {1, 2, 3} and all(r["distance"] >= 0 for r in result.values())


def test_curve_steps_to_neighbours():
    side = np.arange(8)
    cube = np.stack(np.meshgrid(side, side, side), axis=-1).reshape(-1, 3)
    places = c.hilbert_places(cube, 3)
    assert sorted(places) == list(range(512))
    assert (np.abs(np.diff(cube[places.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_boxes_leave_out_only_centroids_that_cannot_win():
    rng = np.random.default_rng(1)
    left_out = 0
    for _ in range(300):
        means = rng.integers(-50, 50, (9, 4))
        block = rng.integers(-50, 50, 4) + rng.integers(0, 12, (40, 4))
        kept = c.candidates(block.min(axis=0), block.max(axis=0), means)
        winners = np.square(block[:, None] - means).sum(axis=2).argmin(axis=1)
        assert set(winners) <= set(kept)
        left_out += len(means) - len(kept)
    assert left_out > 300 * 5
