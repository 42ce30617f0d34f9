"""Clusters against a plain calculation, and how many distances the bounds save."""

from __future__ import annotations

import hashlib

import numpy as np

from encore.llm import centroids


def _plain_clusters(rows: list[tuple], clusters: int, rounds: int) -> dict:
    ids = [i for i, _ in rows]
    points = np.array([[int(np.floor(1024 * x)) for x in vector] for _, vector in rows])
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest())
    centers = [points[i].tolist() for i in order[:clusters]]
    for turn in range(rounds + 1):
        apart = np.array([((points - center) ** 2).sum(axis=1) for center in centers])
        nearest = apart.argmin(axis=0)
        for number in set(nearest) if turn < rounds else ():
            members = points[nearest == number]
            centers[number] = [int(total) // len(members) for total in members.sum(axis=0)]
    return {i: (int(n), int(apart[n, at]), centers[n]) for at, (i, n) in enumerate(zip(ids, nearest, strict=True))}


def test_clusters_equal_a_plain_calculation(spark):
    draw = np.random.default_rng(4)
    rows = [(i, (draw.normal(size=6) + 4 * (i % 3)).tolist()) for i in range(200)]
    rows += [(300 + i, [0.5] * 6) for i in range(20)]  # ties
    odd = [(900, None), (901, [1.0] * 5), (902, [None] * 6), (903, [float("nan")] * 6), (904, [float("-inf")] * 6), (905, [1e300] * 6)]
    frame = spark.createDataFrame([(i, v, 1, 2) for i, v in rows + odd], "vec_id long, embedding array<double>, cluster int, known int")
    found = centroids.cluster_vectors(frame.repartition(5), clusters=4, rounds=6, length=6).collect()
    expected = _plain_clusters(rows, 4, 6)
    assert {r.vec_id: (r.cluster, r.distance, r.centroid) for r in found} == expected
    assert {r.inertia for r in found} == {sum(d for _, d, _ in expected.values())}
    for r in found:
        assert r.cluster_inertia == sum(d for n, d, _ in expected.values() if n == r.cluster)


def test_few_repeated_and_no_vectors(spark):
    frame = spark.createDataFrame([(1, [1.0, 0.0]), (1, [1.0, 0.0]), (None, [0.0, 9.0])], "vec_id long, embedding array<float>")
    found = centroids.cluster_vectors(frame, length=2).collect()
    assert sorted((r.vec_id or 0, r.cluster, r.distance) for r in found) == [(0, 2, 0), (1, 0, 0), (1, 0, 0)]
    none = centroids.cluster_vectors(frame.limit(0), length=2)
    assert none.count() == 0 and none.columns == centroids.cluster_vectors(frame, length=2).columns


def test_bounds_rule_out_only_farther_centroids_and_save_most_distances_of_clustered_vectors():
    draw = np.random.default_rng(5)
    middles = draw.integers(-4000, 4000, size=(8, 64))
    points = np.concatenate([middle + draw.integers(-200, 200, size=(100, 64)) for middle in middles])
    bounds = centroids.Bounds(points[::100])
    known = centroids.pivot_distances(points, bounds.pivots)
    apart = np.column_stack([centroids.distances(points, middle) for middle in middles])
    assert (bounds.lower(known, middles) <= np.sqrt(apart)).all()
    nearest, best, measured = centroids.nearest_centroids(points, known, middles, bounds)
    assert (nearest == apart.argmin(axis=1)).all() and (best == apart.min(axis=1)).all()
    assert measured <= 1.5 * len(points)
