"""Toxicity on held-out documents of an invented language with known offensive words."""

from __future__ import annotations

import random

from cinelake.llm import toxicity


def invented(n, seed):
    """Made up for the test: ``grumb`` stands for an insult."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        text = [[f"w{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}" for _ in range(8)] for _ in range(rng.randrange(1, 12))]
        toxic = rng.random() < 0.2
        if toxic:
            rng.choice(text)[3] = rng.choice(["grumb", "Grumbo,", "zilk!"])
        rows.append((i, ". ".join(" ".join(s) for s in text), int(toxic)))
    return rows


def test_held_out_documents_and_sentences(spark):
    rows = invented(1500, 1)
    df = spark.createDataFrame([(i, t, 9) for i, t, _ in rows], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    model = toxicity.train(df, labels.where(~toxicity.held_out()))
    extra = spark.createDataFrame([(-1, None, 0), (-2, "", 0), (-3, "123 !!", 0)], "doc_id long, text string, score int")
    found = {r.doc_id: r for r in toxicity.score(df.union(extra), model).withColumn("held", toxicity.held_out()).collect()}
    held = [(i, y) for i, _, y in rows if found[i].held]
    assert len(held) > 200 and all(found[i].predicted == y and (found[i].score_ >= 0.5) == y for i, y in held)
    assert all(len(found[i].offending) == y for i, y in held)
    assert [found[i].score_ for i in (-1, -2, -3)] == [0, 0, 0]


def test_length_alone_is_not_toxic(spark):
    """The texts are made up for the test."""
    rows = invented(1500, 2)
    model = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, toxic int"), spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int"))
    clean = "A quiet day by the river. " * 100_000
    found = toxicity.score(spark.createDataFrame([(1, clean), (2, clean + "You grumb.")], "doc_id long, text string"), model)
    assert {r.doc_id: (r.predicted, r.offending) for r in found.collect()} == {1: (0, []), 2: (1, ["You grumb"])}


def test_nothing_to_learn(spark):
    df = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    model = toxicity.train(df, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score(df, model).first().predicted == 0
    assert toxicity.score(df.limit(0), model).collect() == []
