"""Clusters against a plain k-means in whole numbers."""

import hashlib
import math
import random

import numpy as np
import pytest

from candlewick.llm import centroids


def plain_clusters(vectors, clusters, rounds):
    chosen = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]
    means = [vectors[i] for i in chosen]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, m)), k) for k, m in enumerate(means))

    for _ in range(rounds):
        groups = {}
        for v in vectors.values():
            groups.setdefault(nearest(v)[1], []).append(v)
        for k, group in groups.items():
            means[k] = [sum(column) // len(group) for column in zip(*group)]
    return {i: nearest(v)[::-1] for i, v in vectors.items()}, means


@pytest.mark.parametrize("spread, rounds", [(0.2, 4), (3.0, 3)])
def test_clusters_equal_plain_k_means(spark, spread, rounds):
    draw = random.Random(5)
    middles = [[draw.uniform(-8, 8) for _ in range(6)] for _ in range(5)]
    rows = [(k, [x + draw.gauss(0, spread) for x in middles[k % 5]]) for k in range(400)] + [(k, [1.0] * 6) for k in range(400, 460)]
    odd = [(500, None), (501, []), (502, [1.0] * 5), (503, [None] + [1.0] * 5), (504, [math.nan] * 6), (505, [math.inf] + [0.0] * 5), (506, [1e30] * 6)]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd], "id long, v array<double>, cluster int")
    found, means = centroids.clustered(centroids.whole_vectors(table, "id", "v", 6, 64), 7, rounds)
    expected, plain_means = plain_clusters({i: [math.floor(64 * x) for x in v] for i, v in rows}, 7, rounds)
    assert {r["id"]: (r["cluster"], r["distance"]) for r in found.collect()} == expected
    assert means.tolist() == plain_means


def test_few_vectors_and_none(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (None, [5.0, 5.0]), (1, [1.0, 2.0])], "id long, v array<double>")
    vectors = centroids.whole_vectors(table, "id", "v", 2, 1)
    found, means = centroids.clustered(vectors)
    assert sorted(r["distance"] for r in found.collect()) == [0, 0, 0] and len(means) == 3
    assert centroids.clustered(vectors.limit(0))[0].count() == 0


def test_bounds_hold_and_are_tighter_than_the_drift():
    draw = np.random.default_rng(1)
    for _ in range(200):
        old = draw.integers(-500, 500, (6, 4))
        new = old + draw.integers(-60, 60, (6, 4))
        radius = draw.uniform(0, 300, 6)
        loosened = centroids.loosening(old, new, radius)
        drift = np.linalg.norm(new - old, axis=1)
        for k in range(6):
            step = draw.normal(size=(300, 4))
            points = old[k] + step / np.linalg.norm(step, axis=1)[:, None] * radius[k] * draw.uniform(0, 1, (300, 1)) ** 0.25
            others = [j for j in range(6) if j != k]
            closer = np.linalg.norm(points[:, None] - old[others], axis=2) - np.linalg.norm(points[:, None] - new[others], axis=2)
            assert closer.max() <= loosened[k] <= drift[others].max() * (1 + 1e-5)
    far = centroids.loosening(np.array([[0, 0], [1000, 0]]), np.array([[0, 0], [1000, 100]]), np.array([10.0, 0.0]))
    assert far[0] < 10
