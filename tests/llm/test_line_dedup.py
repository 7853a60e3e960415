"""Line deduplication against a dictionary of all lines."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from cinelake.llm import line_dedup


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip("\x20\t\n\x0b\x0c\r"))


def brute_force(rows, least, keep_first):
    where = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            where[key(line)].add(doc)
    out, seen = [], set()
    for doc, text in sorted(rows, key=lambda r: r[0]):
        lines = (text or "").split("\n")
        kept = []
        for line in lines:
            common = key(line) and len(where[key(line)]) >= least
            if not common or (keep_first and key(line) not in seen):
                kept.append(line)
            if common:
                seen.add(key(line))
        out.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def test_matches_brute_force(spark):
    rng = random.Random(4)
    lines = ["", " ", "Shared line", " shared LINE\t", "É x", "é x", "rare", "a  b", "a b", "\x0bz\r"] + [f"own {i}" for i in range(50)]
    rows = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randrange(1, 9)))) for i in range(120)]
    rows += [(500, None), (501, ""), (502, "\n"), (503, "shared line\n" * 3000)]
    df = spark.createDataFrame([(d, t, 1, "x") for d, t in rows], "doc_id long, text string, row int, keep string")
    for keep_first in (False, True):
        made = line_dedup.apply_bitmaps(df, line_dedup.keep_bitmaps(df, least_docs=5, keep_first=keep_first))
        found = [(r.doc_id, r.n_lines, r.n_dropped, r.text or "") for r in made.orderBy("doc_id").collect()]
        assert found == brute_force(rows, 5, keep_first)


def test_equal_rows_count_once(spark):
    df = spark.createDataFrame([(1, "a\nb")] * 12 + [(2, "a")], "doc_id long, text string")
    made = line_dedup.apply_bitmaps(df, line_dedup.keep_bitmaps(df, least_docs=2)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.text) for r in made] == [(1, "b")] * 12 + [(2, "")]


def test_columns_with_clashing_names(spark):
    df = spark.createDataFrame([(k, "a\nb", 7, "x", "y") for k in range(3)], "doc_id long, text string, n_lines int, N_DROPPED string, row string")
    made = line_dedup.apply_bitmaps(df, line_dedup.keep_bitmaps(df, least_docs=4))
    assert sorted(tuple(r) for r in made.select("doc_id", "n_lines", "n_dropped", "row", "n_lines_", "n_dropped_").collect()) == [(k, 7, "x", "y", 2, 0) for k in range(3)]


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert line_dedup.apply_bitmaps(df, line_dedup.keep_bitmaps(df)).collect() == []
