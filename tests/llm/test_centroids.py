"""Clustering against plain loops that compare every vector with every centroid."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from cinelake.llm import centroids


def by_hand(rows, size, k, rounds, seed):
    kept = []
    for vec, v in rows:
        if v is not None and len(v) == size and all(x is not None and math.isfinite(x) and abs(x) < 1e5 for x in v):
            kept.append((vec, [math.floor(256 * x) for x in v]))
    kept.sort(key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())
    centers = [v for _, v in kept[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centers))

    for _ in range(rounds):
        groups = [[] for _ in centers]
        for _, v in kept:
            groups[nearest(v)[1]].append(v)
        centers = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centers)]
    return sorted((vec, i, d) for vec, v in kept for d, i in [nearest(v)]), centers


def test_clusters_match_plain_loops(spark):
    rng = np.random.default_rng(4)
    spots = rng.normal(size=(6, 8))
    rows = [(i * 3, (spots[i % 6] + rng.normal(size=8) * 0.3).round(2).tolist()) for i in range(400)]
    rows += [(5000 + i, rows[0][1]) for i in range(60)]  # copies: ties between equal centroids
    rows += [(9000, None), (9001, []), (9002, [1.0] * 7), (9003, [1.0] * 7 + [None]), (9004, [float("nan")] * 8), (9005, [1.0] * 7 + [float("-inf")]), (9006, [1e30] * 8)]
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, cluster int").repartition(5)
    found, centers = centroids.cluster(df, size=8, centroids=12, rounds=4)
    expected, own = by_hand(rows, 8, 12, 4, 2)
    assert sorted(map(tuple, found.collect())) == expected
    assert centers.tolist() == own


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 4.0]), (None, [3.0, 4.5])], "vec_id long, embedding array<float>")
    found, centers = centroids.cluster(df, size=2)
    assert len(centers) == 3 and all(r["distance"] == 0 for r in found.collect())
    found, centers = centroids.cluster(df.limit(0), size=2)
    assert found.columns == ["vec_id", "cluster", "distance"] and found.isEmpty() and not len(centers)


def test_registered_job_reports_sums(spark, tmp_path):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=64).tolist()) for i in range(90)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    narrow = [(i, np.float32(v).astype(float).tolist()) for i, v in rows]
    expected, centers = by_hand(narrow, 64, 40, 5, 2)
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centers]
    own = {c: sum(d for _, i, d in expected if i == c) for c in range(40)}
    result = sorted(map(tuple, centroids.clustered_embeddings(spark, str(tmp_path)).collect()))
    assert result == [(v, c, d, own[c], sum(own.values()), names[c]) for v, c, d in expected]


def test_search_finds_the_nearest(spark):
    rng = np.random.default_rng(0)
    index = centroids.Centroids(rng.integers(-9, 9, (30, 3)))
    x = rng.integers(-12, 12, (5000, 3))
    every = ((x[:, None] - index.rows[None]) ** 2).sum(2)
    best, distance = index.nearest(x)
    assert (best == every.argmin(1)).all() and (distance == every.min(1)).all()
