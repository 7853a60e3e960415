"""Licence scan: fixed phrases against a plain search, and notices that were changed on the way."""

from __future__ import annotations

import random
import re

from cinelake.llm import license_scan
from cinelake.llm.license_scan import Notice

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}


def words_of(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def by_hand(text):
    words, places, labels = words_of(text), [], set()
    for label, phrase in PHRASES.items():
        p = phrase.split()
        at = [i for i in range(len(words)) if words[i : i + len(p)] == p]
        places += at
        labels |= {label} if at else set()
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


def test_phrases_match_a_plain_search(spark, tmp_path):
    rng = random.Random(3)
    bits = ["under", "the", "MIT", "license", "apache", "version", "2", "cc", "by", "nc", "É", "x", "İ"]
    texts = ["".join(rng.choice(bits) + rng.choice([" ", " ", "-", "\n", ", "]) for _ in range(rng.randrange(60))) for _ in range(400)]
    texts += [None, "", " \n", "mit", "cc by", "CC BY-NC 4.0", "cc by nc " * 3000, " " * 300000 + "under the MIT license" + " " * 300000, "2\x00cc\x7fby\x00nc"]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, label string").repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    found = license_scan.document_licenses(spark, str(tmp_path)).collect()
    assert sorted((r["doc_id"], r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) for r in found) == [(i, *by_hand(t)) for i, t, _ in rows]
    for r in found:
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1


def test_changed_notices_are_found(spark):
    notice = next(n for n in license_scan.NOTICES if n.label == "isc").text
    own = notice.split()
    some = "filler words of another kind " * 40
    changed = own[:8] + ["really", "quite"] + own[8:20] + own[21:]
    changed[15] = "tool"
    texts = [some + notice + " " + some, some + " ".join(changed), " ".join(own[:12]) + some, some, " ".join(own[::-1])]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    spans = {r["doc_id"]: r["spans"] for r in license_scan.scan(df).collect()}
    assert [len(spans[i]) for i in range(5)] == [1, 1, 0, 0, 0]
    assert (spans[0][0]["first_word"], spans[0][0]["last_word"], spans[0][0]["share"]) == (200, 200 + len(words_of(notice)) - 1, 1.0)
    assert spans[1][0]["label"] == "isc" and spans[1][0]["share"] < 1


def test_odd_rows(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (1, "b c d"), (None, "a b c d"), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumnsRenamed({}).selectExpr("*", "1 AS n_words", "2 AS span", "3 AS h")
    found = license_scan.scan(df, notices=(Notice("l", "b c d", exact=True),))
    got = sorted((r["doc_id"] or 0, r["n_words"], [s["first_word"] for s in r["spans"]]) for r in found.collect())
    assert got == [(0, 0, []), (0, 4, [1]), (1, 3, [0]), (1, 4, [1]), (1, 4, [1])]
    assert license_scan.scan(df.limit(0)).isEmpty()
