"""Vector links against all pairs, and lattice points against a search of their neighbours."""

from __future__ import annotations

import itertools

import numpy as np

from cinelake.llm import lattice


def test_nearest_points_are_lattice_points_and_nearest():
    x = np.random.default_rng(0).normal(size=(300, 8)) * 2
    first, second = lattice.nearest_points(x)
    for points in (first, second):
        odd = points & 1
        assert (odd.min(1) == odd.max(1)).all() and (points.sum(1) % 4 == 0).all()
    steps = [np.array(s) for s in itertools.product((-1, 1), repeat=8) if sum(s) % 4 == 0]
    steps += [a * np.eye(8)[i] * 2 + b * np.eye(8)[j] * 2 for i in range(8) for j in range(i) for a in (-1, 1) for b in (-1, 1)]
    own = ((2 * x - first) ** 2).sum(1)
    assert all((own <= ((2 * x - first - s) ** 2).sum(1) + 1e-9).all() for s in steps)


def brute_force(rows, least):
    def unit(v):
        if v is None or any(x is None or not np.isfinite(x) for x in v) or not any(v):
            return None
        v = np.array(v, np.float32).astype(float)
        return v / np.linalg.norm(v)

    units = [unit(v) for _, v, _ in rows]
    links = [[] for _ in rows]
    for i, j in itertools.permutations(range(len(rows)), 2):
        a, b = units[i], units[j]
        if rows[i][2] is not None and rows[i][2] == rows[j][2] and a is not None and b is not None and len(a) == len(b) and a @ b >= least:
            links[i].append(j)
    out = []
    for i, (vec, _, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            for j in links[todo.pop()]:
                if j not in seen:
                    seen.add(j)
                    todo.append(j)
        low = min(rows[j][0] for j in seen)
        out.append((vec, len(links[i]), low, low == vec))
    return sorted(out)


def test_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(lattice, "TILE", 20)
    rng = np.random.default_rng(1)
    rows = []
    for center in range(25):
        base = rng.normal(size=16)
        for _ in range(rng.integers(1, 30)):
            rows.append((len(rows) * 3, (base + rng.normal(size=16) * rng.choice([0.0, 0.08, 0.2])).tolist(), center % 3))
    rows += [(9000, None, 1), (9001, [0.0] * 16, 1), (9002, [None] + [1.0] * 15, 1), (9003, [float("nan")] * 16, 1), (9004, rows[0][1], None), (9005, [1.0], 0), (9006, [2.0], 0), (9007, [], 0)]
    df = spark.createDataFrame([(i, v, c, 0) for i, v, c in rows], "vec_id long, embedding array<float>, label int, kept int")
    assert sorted(map(tuple, lattice.near_duplicates(df).collect())) == brute_force(rows, 0.98)


def test_empty_table(spark):
    assert lattice.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []
