"""Token files give back every document, also one at a time."""

from __future__ import annotations

import numpy as np

from cinelake.llm import token_files, tokens

ROWS = [(5, "the of and"), (3, None), (9, ""), (-4, "Ünï " * 400), (5, "the of and"), (70, "x\n\ny")]


def test_files_read_back(spark, tmp_path, monkeypatch):
    rows = ROWS + [(100 + i, f"document {i} of many") for i in range(200)] + [(None, "no id")]
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, start int")
    token_files.write(df, str(tmp_path / "a"))
    found = token_files.read(spark, str(tmp_path / "a")).orderBy("start").collect()
    ordered = sorted((r for r in rows if r[0] is not None), key=lambda r: r[0])
    at = 0
    for row, (doc, _), ids in zip(found, ordered, tokens.vocabulary().encode(t for _, t in ordered), strict=True):
        assert (row.doc_id, row.start, row.n_tokens) == (doc, at, len(ids) + 1)
        assert np.frombuffer(row.ids, np.uint32).tolist() == [*ids.tolist(), 2]
        at += row.n_tokens
    shard = spark.read.parquet(str(tmp_path / "a" / "shards")).orderBy("part", "shard").first().asDict()
    content = bytes(spark.read.parquet(str(tmp_path / "a" / "dictionary")).first().content)
    assert token_files.document(shard, 0, content).tolist() == np.frombuffer(found[0].ids, np.uint32).tolist()


def test_empty_table(spark, tmp_path):
    token_files.write(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "b"))
    assert token_files.read(spark, str(tmp_path / "b")).collect() == []
