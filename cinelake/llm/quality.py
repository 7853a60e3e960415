"""Quality rules for documents: length, repeated lines and words, and long repeated passages.

Passages that a text repeats are found with a suffix array over its words. Neighbouring
suffixes with a common prefix of ``LEAST`` words or more are occurrences of one repeated
passage; the union of their spans and the longest of them decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cinelake.llm import common, words

LEAST = 8
#: Sound texts stay below it; the rule on three-word runs allows 50 percent, and all passages are made of such runs.
MAX_COVERED_PERCENT = 30
MAX_REPEAT_WORDS = 100
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True


def _new(*columns: np.ndarray) -> np.ndarray:
    """Where a row of sorted columns differs from the one before."""
    out = np.ones(len(columns[0]), bool)
    out[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return out


def _alone(new: np.ndarray) -> np.ndarray:
    """Which rows are the only one of their run."""
    return new & np.append(new[1:], True)


def _covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in the union of spans."""
    depth = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(depth[:n]) > 0


def _repeated_windows(hashes: np.ndarray, doc: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all runs of ``width`` words found again in their document, equal ones next to each other, and where such a group begins."""
    n = max(0, len(hashes) - width + 1)
    starts = np.flatnonzero(doc[:n] == doc[len(doc) - n :]) if n else np.zeros(0, np.int64)
    key = doc[starts].astype(np.uint64) << np.uint64(52)
    key |= words.mix(words.span_hashes(words.running_hash(hashes), starts, starts + width)) >> np.uint64(12)
    order = np.argsort(key)
    new = _new(key[order]) if len(order) else np.zeros(0, bool)
    keep = ~_alone(new) if len(order) else new
    return starts[order][keep], new[keep]


def repeated_passages(hashes: np.ndarray, doc: np.ndarray, least: int = LEAST) -> tuple[np.ndarray, np.ndarray]:
    """Where passages of ``least`` words or more start that their document has again, and the length of the longest such.

    The suffix array holds only suffixes whose first ``least`` words are repeated; doubling
    the compared prefix orders them, and each round sorts only those still tied.
    """
    suffixes, new = _repeated_windows(hashes, doc, least)
    n, m = len(hashes), len(suffixes)
    if not m:
        return suffixes, suffixes

    def ahead(at: np.ndarray, own: np.ndarray) -> list[np.ndarray]:
        """The next words as sort keys, the first word last; past the document's end they are zero."""
        places = [np.minimum(at + k, n - 1) for k in range(least - 1, -1, -1)]
        return [np.where((at + k < n) & (doc[p] == own), hashes[p], 0) for k, p in zip(range(least - 1, -1, -1), places)]

    order = np.lexsort((*ahead(suffixes, doc[suffixes]), doc[suffixes]))
    suffixes, new = suffixes[order], _new(np.cumsum(new)[order])
    rank = m + np.arange(n + 1)
    rank[suffixes] = np.maximum.accumulate(np.where(new, np.arange(m), 0))
    active, width = np.arange(m), least
    while len(active):
        tied = suffixes[active]
        follow = rank[tied + width]
        order = np.lexsort((follow, *ahead(tied + width, doc[tied]), rank[tied]))
        tied = tied[order]
        new = _new(rank[tied], follow[order])
        suffixes[active] = tied
        rank[tied] = active[np.maximum.accumulate(np.where(new, np.arange(len(active)), 0))]
        active, width = active[~_alone(new)], width * 2
    a, b = suffixes[:-1], suffixes[1:]
    ends = np.searchsorted(doc, doc[suffixes], "right")
    limit = np.where(doc[a] == doc[b], np.minimum(ends[:-1] - a, ends[1:] - b), 0)
    total, shared = words.running_hash(hashes), np.zeros(m - 1, np.int64)
    for bit in range(int(limit.max(initial=0)).bit_length() - 1, -1, -1):
        longer = np.minimum(shared + (1 << bit), limit)
        same = words.span_hashes(total, a, a + longer) == words.span_hashes(total, b, b + longer)
        shared = np.where(same, longer, shared)
    return suffixes, np.maximum(np.append(shared, 0), np.append(0, shared))


def measure(s: words.Slice, least: int = LEAST) -> dict[str, np.ndarray]:
    """The figures of each document of a slice that the rules look at."""
    hashes, n = s.hashes(lower=False), len(s.starts)
    letters = ~words.IS_SPACE[s.data] & ((s.data & 0xC0) != 0x80)
    starts, ends, doc = s.lines()
    solid = np.concatenate([[0], np.cumsum(~words.IS_SPACE[s.data])])
    full = solid[ends] > solid[starts]
    starts, ends, doc = starts[full], ends[full], doc[full]
    line = words.range_hashes(s.data, starts, ends)
    order = np.lexsort((line, doc))
    repeats = ~_new(doc[order], line[order]) if len(order) else np.zeros(0, bool)
    triples, _ = _repeated_windows(hashes, s.doc, 3)
    passages, lengths = repeated_passages(hashes, s.doc, least)
    longest = np.zeros(s.n_docs, np.int64)
    np.maximum.at(longest, s.doc[passages], lengths)
    return {
        "n_words": s.word_counts(),
        "word_chars": s.per_doc(letters),
        "n_symbols": s.per_doc(SYMBOLS[s.data]),
        "n_dup_lines": np.bincount(doc[order][repeats], minlength=s.n_docs),
        "n_repeat_words": np.bincount(s.doc[_covered(triples, np.full(len(triples), 3), n)], minlength=s.n_docs),
        "n_passage_words": np.bincount(s.doc[_covered(passages, lengths, n)], minlength=s.n_docs),
        "longest_passage": longest,
    }


def rate(df: DataFrame, text_column: str = "text", covered_percent: int = MAX_COVERED_PERCENT, repeat_words: int = MAX_REPEAT_WORDS) -> DataFrame:
    """Add the figures of ``measure``, ``base_failed`` and ``kept`` to every row; other columns stay.

    ``base_failed``: under 50 words, or over half of the words in three-word runs that the
    text repeats. ``kept``: not so, and repeated passages of eight words or more cover at
    most ``covered_percent`` of the words, none of them longer than ``repeat_words``. A null
    or blank text has no words and fails. Columns that share a name get an underscore.
    """
    figures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_passage_words", "longest_passage"]
    names = {f: common.new_name(df, f) for f in [*figures, "base_failed", "kept"]}
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    added = ", ".join([f"`{names[f]}` long" for f in figures] + [f"`{names[f]}` boolean" for f in ("base_failed", "kept")])

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        found = [measure(s) for s in words.slices(batch.column(batch.schema.get_field_index(text_column)))]
        all_figures = {f: np.concatenate([x[f] for x in found]) for f in figures}
        n = all_figures["n_words"]
        failed = (n < 50) | (100 * all_figures["n_repeat_words"] > 50 * n)
        kept = ~failed & (100 * all_figures["n_passage_words"] <= covered_percent * n) & (all_figures["longest_passage"] <= repeat_words)
        yield dict(zip(batch.schema.names, batch.columns)) | {names[f]: v for f, v in (all_figures | {"base_failed": failed, "kept": kept}).items()}

    return common.arrow_map(df, run, f"{schema}, {added}")


def rated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures and verdict of every row of ``documents``."""
    return rate(common.table(spark, folder, "documents").select("doc_id", "text")).drop("text")
