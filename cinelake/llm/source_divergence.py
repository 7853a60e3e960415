"""How far the sources of each language differ in the words they use.

Documents become exact sparse count vectors over the terms that enough documents of their
language hold. Their sums per source and per language give smoothed term rates in billionths,
and two groups differ by the sum of ``(p - q)**2 / q`` over all terms. Terms that a group never
uses all have the same rate there, so only the terms that occur are ever paired.

The vocabulary stays a table: the terms that three documents share grow with the corpus, too
many for one machine to hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake import session
from cinelake.llm import common, words

MIN_DOCS = 3
TOP = 200
UNIT = 1_000_000_000
SLICE_BYTES = 1 << 22

_NOT_IN_TERM = np.zeros(256, bool)
_NOT_IN_TERM[:0x80] = True
_NOT_IN_TERM[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = False


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The text from each start to its end, with A-Z read as a-z."""
    stops = np.cumsum(ends - starts)
    where = np.repeat(ends - stops, ends - starts) + np.arange(stops[-1] if len(stops) else 0)
    offsets = np.concatenate([[0], stops]).astype(np.int32)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(words.LOWER[data[where]]))


def count_vectors(batch: words.Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The sparse count vectors of some documents: document, term hash, count, and a word that is the term, per entry."""
    hashes = batch.hashes()
    order = np.argsort(hashes, kind="stable")  # words come by document, so each term's documents stay in order
    term, doc = hashes[order], batch.doc[order]
    starts = np.flatnonzero(np.concatenate([[True], (term[1:] != term[:-1]) | (doc[1:] != doc[:-1])])) if len(order) else order
    return doc[starts], term[starts], np.diff(np.append(starts, len(order))), order[starts]


def term_counts(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """How often each group uses each term that ``min_docs`` documents of its language hold.

    Takes ``lang``, ``source`` and ``text`` without nulls. Returns ``(lang, source, term, n, lang_n,
    first)``: the uses in the group and in the language, and whether this is the term's first group.
    """

    def add(batch: pa.RecordBatch) -> Iterator[dict]:
        lang, source = (batch.column(k).dictionary_encode() for k in ("lang", "source"))
        group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        for s in words.slices(batch.column("text"), _NOT_IN_TERM, SLICE_BYTES):
            doc, term, count, word = count_vectors(s)
            own = group[s.first + doc]
            _, first, at = np.unique(words.mix(term + own.astype(np.uint64)), return_index=True, return_inverse=True)
            where, word = own[first], word[first]
            yield {
                "lang": lang.dictionary.take(pa.array(where // len(source.dictionary))),
                "source": source.dictionary.take(pa.array(where % len(source.dictionary))),
                "term": _strings(s.data, s.starts[word], s.ends[word]),
                "docs": np.bincount(at, minlength=len(first)),
                "n": np.bincount(at, count, len(first)).astype(np.int64),
            }

    sums = common.arrow_map(docs, add, "lang string, source string, term string, docs long, n long").groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
    of_term = Window.partitionBy("lang", "term")
    both = sums.select("lang", "source", "term", "n", F.sum("docs").over(of_term).alias("docs"), F.sum("n").over(of_term).alias("lang_n"), (F.row_number().over(of_term.orderBy("source")) == 1).alias("first"))
    return both.where(F.col("docs") >= min_docs).drop("docs")


def _rate(n: Column, total: Column, vocabulary: Column) -> Column:
    """The smoothed share of a term in billionths, rounded down, and 1 more."""
    return F.call_function("div", F.lit(UNIT).cast("decimal(10,0)") * (n + 1).cast("decimal(19,0)"), (total + vocabulary).cast("decimal(19,0)")) + 1


def _apart(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def audit(docs: DataFrame, lang_column: str = "lang", source_column: str = "source", text_column: str = "text", min_docs: int = MIN_DOCS, top: int = TOP) -> DataFrame:
    """Compare the term use of every (language, source) group.

    Returns ``(lang, source, part, item, value, rank)``. In part ``pair``, ``item`` is each other
    source of the language and ``value`` how far the group's term rates lie from that source's.
    In part ``term``, ``item`` is each of the ``top`` terms that the group uses more than its
    language does, by how much they stand out. Ranks run from 1 by falling value, then by name.

    Terms are runs of letters and characters beyond ASCII, with A-Z read as a-z. Null texts,
    languages and sources read as empty. A group without terms is compared like any other; a
    language without common terms has pairs of value 0 and no terms. An empty table gives no rows.
    Repeated rows count each. Other columns are ignored.
    """
    spark = docs.sparkSession
    session.checkpoint_dir(spark)
    folder = session.workspace(spark, "source-divergence")
    columns = {"lang": lang_column, "source": source_column, "text": text_column}
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(k) for k, c in columns.items()])
    term_counts(docs, min_docs).write.parquet(folder)
    counts = spark.read.parquet(folder)

    of_lang = counts.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_if("first").alias("vocabulary"))
    of_group = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("used"))
    zero = F.lit(0).cast("long")
    groups = docs.select("lang", "source").distinct().join(of_group, ["lang", "source"], "left").join(of_lang, "lang", "left").na.fill(0)
    rest = F.when(F.col("vocabulary") > 0, _rate(zero, F.col("total"), F.col("vocabulary")))
    groups = common.stored(groups.withColumn("rest", rest))
    rated = counts.join(groups, ["lang", "source"]).select(
        "lang",
        "source",
        "term",
        "rest",
        _rate(F.col("n"), F.col("total"), F.col("vocabulary")).alias("p"),
        _rate(F.col("lang_n"), F.col("lang_total"), F.col("vocabulary")).alias("usual"),
    )

    other = groups.select("lang", F.col("source").alias("item"), F.col("rest").alias("item_rest"), F.col("used").alias("item_used"))
    apart = F.col("source") != F.col("item")
    # As if no term were shared: each side's terms against the other's rate of unused terms.
    unused = groups.join(other, "lang").where(apart).select(
        "lang", "source", "item", F.coalesce((F.col("vocabulary") - F.col("used") - F.col("item_used")) * _apart(F.col("rest"), F.col("item_rest")), zero).alias("value")
    )
    alike = rated.groupBy("lang", "source", "p").agg(F.count(F.lit(1)).alias("terms")).join(other, "lang").where(apart)
    p, q = F.col("p"), F.col("item_rest")
    sides = F.array(
        F.struct("source", "item", (F.col("terms") * _apart(p, q)).alias("value")),
        F.struct(F.col("item").alias("source"), F.col("source").alias("item"), (F.col("terms") * _apart(q, p)).alias("value")),
    )
    one_sided = alike.select("lang", F.inline(sides))
    # Then the terms that both use are set right.
    second = rated.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("q"), F.col("rest").alias("item_rest"))
    shared = rated.join(second, ["lang", "term"]).where(apart)
    p, q, p0, q0 = (F.col(c) for c in ("p", "q", "rest", "item_rest"))
    both = shared.select("lang", "source", "item", (_apart(p, q) - _apart(p, q0) - _apart(p0, q) + _apart(p0, q0)).alias("value"))
    pairs = unused.union(one_sided).union(both).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    telling = rated.where("p > usual").select("lang", "source", F.col("term").alias("item"), _apart(F.col("p"), F.col("usual")).alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [df.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank")) for part, df in (("pair", pairs), ("term", telling))]
    return ranked[0].union(ranked[1].where(F.col("rank") <= top))


def document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of ``documents`` differ within each language."""
    return audit(common.table(spark, folder, "documents"))
