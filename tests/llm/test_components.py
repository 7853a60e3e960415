"""Connected components against a plain search, in one partition and in many."""

from __future__ import annotations

import random

import pytest

from cinelake.llm import common


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_components(spark, coalesce):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(300)] + [(1000, 1000 + rng.randrange(1, 200)) for _ in range(300)] + [(5, 5), (7, 6)]
    edges += [(2000 + rng.randrange(400), 2000 + rng.randrange(400)) for _ in range(250)]
    near = {}
    for a, b in edges:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    expected = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            n = todo.pop()
            if n not in expected:
                expected[n] = start
                todo += near[n]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        found = common.components(spark.createDataFrame(edges, "a long, b long")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(map(tuple, found)) == sorted(expected.items())
    assert common.components(spark.createDataFrame([], "a long, b long")).isEmpty()
