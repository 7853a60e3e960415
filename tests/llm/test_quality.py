"""Quality figures against plain loops over the words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa

from cinelake.llm import quality, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text, least):
    text = text or ""
    w = WORD.findall(text)
    runs = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
    triple = {i + k for i in range(len(w) - 2) if runs[tuple(w[i : i + 3])] > 1 for k in range(3)}
    longest, covered = 0, set()
    for i in range(len(w)):
        for j in range(i):
            k = 0
            while i + k < len(w) and w[i + k] == w[j + k]:
                k += 1
            if k >= least:
                longest = max(longest, k)
                covered |= set(range(i, i + k)) | set(range(j, j + k))
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return {
        "n_words": len(w), "word_chars": sum(map(len, w)), "n_symbols": sum(text.count(c) for c in "#*$%&|<>"),
        "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(triple), "n_passage_words": len(covered), "longest_passage": longest,
    }


def odd_texts():
    rng = random.Random(6)
    texts = [None, "", " \n ", "a", "a a a a a a a a a a a a", "x y\nx y\n\nx y \n", "#$%&|<>* é漢 É"]
    for _ in range(150):
        own = [rng.choice("abcdef é漢") + rng.choice(["", "b", "#"]) for _ in range(rng.randrange(70))]
        if rng.random() < 0.6 and own:
            at = rng.randrange(len(own))
            own += own[at : at + rng.randrange(40)] * rng.randrange(1, 4)
        texts.append("".join(x + rng.choice([" ", "  ", "\n", "\t"]) for x in own))
    return texts


def test_figures_match_brute_force():
    texts = odd_texts()
    for least in (4, 8):
        found = [quality.measure(s, least) for s in words.slices(pa.array(texts))]
        rows = [{k: int(v[i]) for k, v in f.items()} for f in found for i in range(len(f["n_words"]))]
        assert rows == [brute_force(t, least) for t in texts]


def test_verdicts(spark):
    rng = random.Random(7)
    plain = " ".join(f"w{rng.randrange(10**6)}" for _ in range(400))
    repeated = plain + " " + plain
    df = spark.createDataFrame([(1, plain, 0), (2, repeated, 0), (3, None, 0), (4, "a b c " * 50, 0)], "doc_id long, text string, kept int")
    rows = {r.doc_id: (r.base_failed, r.kept_) for r in quality.rate(df).collect()}
    assert rows == {1: (False, True), 2: (True, False), 3: (True, False), 4: (True, False)}
    assert quality.rate(df.limit(0)).collect() == []


def test_short_repeated_passages_alone_reject(spark):
    """40 percent of the words lie in passages of 20 words, which no other rule forbids."""
    w = [f"w{i}" for i in range(160)]
    text = " ".join(w[:20] + w[40:100] + w[:20] + w[20:40] + w[100:160] + w[20:40])
    row = quality.rate(spark.createDataFrame([(text,)], "text string")).first()
    assert (row.n_words, row.n_passage_words, row.longest_passage, row.base_failed, row.kept) == (200, 80, 20, False, False)
