"""The shingle join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from cinelake.llm import ngram_join

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, width=5, percent=75):
    def lower(text):
        return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")

    sets = []
    for _, text in rows:
        w = WORD.findall(lower(text))
        sets.append({tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                parent[root(i)] = root(j)
    lowest = {}
    for i, (doc, _) in enumerate(rows):
        lowest[root(i)] = min(doc, lowest.get(root(i), doc))
    return sorted((doc, len(sets[i]), lowest[root(i)]) for i, (doc, _) in enumerate(rows))


def edited_texts(seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(60)] + ["Ünal", "ÉTÉ", "The", "tHe"]
    rows = []
    for doc in range(40):
        text = [rng.choice(vocabulary) for _ in range(rng.choice([1, 3, 5, 6, 30, 120]))]
        for copy in range(rng.choice([1, 1, 2, 6])):
            own = list(text)
            for _ in range(rng.choice([0, 0, 1, 2, 4]) if copy else 0):
                own[rng.randrange(len(own))] = rng.choice(vocabulary)
            rows.append((1000 * doc + 7 * copy, rng.choice([" ", "\n", " \t "]).join(own)))
    return rows + [(-1, None), (-2, ""), (-3, " \n\t "), (-4, " "), (-5, "  ")]


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_match_all_pairs(spark, seed):
    rows = edited_texts(seed)
    random.Random(seed).shuffle(rows)
    df = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, component_id string, n int")
    assert sorted(map(tuple, ngram_join.join(df).collect())) == brute_force(rows)


def test_links_missed_by_the_stars_are_found_by_the_tree(spark):
    """Every text shares one passage; neighbours in a chain are alike, and the smallest is like none."""
    words = [f"v{i}" for i in range(400)]
    rows = [(i, " ".join(words[4 * i : 4 * i + 60])) for i in range(50)] + [(99, " ".join(words[:20]))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, ngram_join.join(df).collect())) == brute_force(rows)


def test_empty_table(spark):
    assert ngram_join.join(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_tree_yields_every_pair_within_the_bound(monkeypatch):
    rng = np.random.default_rng(3)
    sizes = rng.integers(5, 300, 200)
    points = [np.bincount(rng.integers(0, g, n), minlength=g).astype(np.uint8) for n, g in zip(sizes, ngram_join._groups(sizes))]
    points[150], sizes[150] = points[3], sizes[3]
    points[7] = points[7].copy()
    points[7][5] = ngram_join.MANY
    monkeypatch.setattr(ngram_join, "LEAF", 16)
    found = {tuple(sorted(p)) for i, j, _ in ngram_join.CountTree(points, sizes, 75).pairs() for p in zip(i.tolist(), j.tolist())}
    for i in range(200):
        for j in range(i):
            a, b = sorted((int(sizes[i]), int(sizes[j])))
            if 75 * b <= 100 * a and ngram_join.overlap_bound(points[i], points[j]) >= ngram_join.least_overlap(a, b, 75):
                assert (j, i) in found
    assert (3, 150) in found
