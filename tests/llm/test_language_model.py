"""Base scores against a plain count, a model that sums to one, and a gain on held-out texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinelake.llm import language_model as lm

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def two_languages(n, seed):
    """Texts that stay in one of two word sets, so the words before tell which comes next."""
    rng = random.Random(seed)
    rows = [(i, " ".join(f"{rng.choice('abcdefgh')}{rng.choice('xyz')}{'en' if i % 2 else 'ol'}" for _ in range(rng.randrange(5, 60)))) for i in range(n)]
    return rows + [(-1, None), (-2, ""), (-3, "Never seenEN " * 5000)]


@pytest.mark.parametrize("table", [1 << 17, 8])
def test_scores(spark, table):
    rows = two_languages(400, 1)
    df = spark.createDataFrame([(i, t, 1, 0.5) for i, t in rows], "doc_id long, text string, n int, score double")
    found = {r.doc_id: r for r in lm.score(df, F.expr("doc_id > 0 and doc_id % 7 != 2"), table_words=table).collect()}
    lists = {i: re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for i, t in rows}
    lists = {i: [*WORD.findall(t), None] for i, t in lists.items()}
    counts = Counter(w for i, ws in lists.items() if i > 0 and i % 7 != 2 for w in ws)
    total = sum(counts.values())
    assert len(found) == len(rows)
    for i, ws in lists.items():
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(w in counts for w in ws), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws))
    held = [i for i, _ in rows if i > 0 and i % 7 == 2]
    assert sum(found[i].score for i in held) > sum(found[i].base_score for i in held) + 0.1 * sum(found[i].n_tokens for i in held)


def test_class_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    classes = rng.integers(0, lm.CLASSES, 5000)
    net = lm.train(classes, np.full(50, 100), passes=1)
    assert np.exp(net.log_probabilities(lm._before(classes, np.full(50, 100))[:500])).sum(1) == pytest.approx(1, abs=1e-4)


def test_every_training_text_shapes_the_network(spark):
    """A rare pattern in a few of many texts is learnt as well."""
    common, rare = np.tile([5, 6], 50), np.tile([7, 8, 9], 33)
    rows = [(bytes(rare.tolist() if i >= 5950 else common.tolist()), np.array([99 if i >= 5950 else 100]).tobytes()) for i in range(6000)]
    coded = spark.createDataFrame(rows, "classes binary, lengths binary").repartitionByRange(4, "classes")
    tokens = np.bincount(common, minlength=lm.CLASSES) * 5950.0 + np.bincount(rare, minlength=lm.CLASSES) * 50.0
    net = lm.train_all(coded, tokens)
    after = net.log_probabilities(np.array([[7, 9, 8, 7], [8, 7, 9, 8], [5, 6, 5, 6]]))
    assert after.argmax(1).tolist() == [8, 9, 6]


def test_without_training_texts(spark):
    df = spark.createDataFrame([(1, "a b")] * 2, "doc_id long, text string")
    assert [(r.n_tokens, r.n_known, r.base_score) for r in lm.score(df, F.lit(False)).collect()] == [(3, 0, 0)] * 2
    assert lm.score(df.limit(0), F.lit(True)).collect() == []
