"""Source comparison against plain loops over every kept term."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from cinelake.llm import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def by_hand(rows, min_docs, top):
    docs = [(lang or "", source or "", TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))) for lang, source, text in rows]
    out = []
    for lang in {d[0] for d in docs}:
        own = [d for d in docs if d[0] == lang]
        held = Counter(t for _, _, terms in own for t in set(terms))
        kept = {t for t, n in held.items() if n >= min_docs}
        counts = defaultdict(Counter)
        for _, source, terms in own:
            counts[source].update(t for t in terms if t in kept)
            counts[None].update(t for t in terms if t in kept)

        def rate(source, t):
            return 1 + 10**9 * (counts[source][t] + 1) // (counts[source].total() + len(kept))

        def value(source, other, t):
            p, q = rate(source, t), rate(other, t)
            return (p - q) ** 2 // q

        names = [s for s in counts if s is not None]
        for source in names:
            parts = {
                "pair": [(other, sum(value(source, other, t) for t in kept)) for other in names if other != source],
                "term": [(t, value(source, None, t)) for t in kept if counts[source][t] and rate(source, t) > rate(None, t)],
            }
            for part, items in parts.items():
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, source, part, item, v, i + 1) for i, (item, v) in enumerate(items) if part == "pair" or i < top]
    return sorted(out)


def made_rows():
    rng = random.Random(5)
    words = ["alpha", "Beta", "ÉTÉ", "été", "日本", "𝒳", "z", "gamma", "delta", "rare1two", "x_y", "omega"]
    rows = []
    for _ in range(300):
        text = " ".join(rng.choices(words, range(1, len(words) + 1), k=rng.randrange(30))) + rng.choice(["", "\n", " 12 ", "\x00end"])
        rows.append((rng.choice(["en", "en", "en", "fr", None, ""]), rng.choice(["a", "b", "c", None, "É"]), text))
    return rows + [("de", "a", "einmal"), ("de", "b", "einmal zweimal"), ("de", "c", None), ("pt", "a", ""), ("en", "silent", "...")] + rows[:7]


def test_values_match_plain_loops(spark):
    rows = made_rows()
    df = spark.createDataFrame([(*r, 0) for r in rows], "lang string, source string, text string, value int").repartition(6)
    assert sorted(map(tuple, source_divergence.audit(df, top=4).collect())) == by_hand(rows, 3, 4)


def test_empty_table(spark):
    df = spark.createDataFrame([], "lang string, source string, text string")
    assert source_divergence.audit(df).isEmpty()
