"""Find lines that many documents share, and tell for every document which lines to keep.

Line hashes are dealt by range and sorted by document, so a task streams over the
occurrences of a line in order, holding none of them; a frequent line may span many tasks,
whose counts are then added. The result is a small bitmap per document instead of its text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake import session
from cinelake.llm import common, words

LEAST_DOCS = 10


def _keys(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per slice: a hash for each line, 0 for a blank one, and the number of lines of each document."""
    for s in words.slices(texts):
        starts, ends, doc = s.lines()
        solid = np.flatnonzero(~words.IS_SPACE[s.data])
        a, b = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
        full = b > a
        keys = np.zeros(len(starts), np.uint64)
        keys[full] = words.range_hashes(s.data, solid[a[full]], solid[b[full] - 1] + 1, lower=True) | np.uint64(1)
        yield keys.view(np.int64), np.bincount(doc, minlength=s.n_docs)


def keep_bitmaps(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_docs: int = LEAST_DOCS, keep_first: bool = False) -> DataFrame:
    """``(row, n_lines, n_dropped, keep)`` for each distinct pair of id and text.

    A line found in ``least_docs`` or more documents is dropped from all of them, or with
    ``keep_first`` from all but the one with the smallest id. Lines are compared without
    white space at their ends and with A-Z read as a-z; blank lines always stay. ``row``
    identifies id and text (``row_key``); ``keep`` is a zlib-compressed bitmap of the lines,
    null if all stay. A null text is one blank line. Equal rows count as one document.
    """
    source = docs.select(row_key(id_column, text_column).alias("row"), F.col(id_column).cast("long").alias("doc"), F.col(text_column).cast("string").alias("text"))

    def describe(batch: pa.RecordBatch) -> Iterator[dict]:
        found = list(_keys(batch.column(2)))
        ends = np.concatenate([[0], np.cumsum(np.concatenate([n for _, n in found]))])
        lines = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([k for k, _ in found])))
        yield {"row": batch.column(0), "doc": batch.column(1), "lines": lines}

    described = common.stored(common.arrow_map(source, describe, "row long, doc long, lines array<long>").dropDuplicates(["row"]))
    lines = described.select("row", F.coalesce("doc", F.lit(-(1 << 63))).alias("doc"), F.posexplode("lines").alias("line", "key")).where("key != 0")

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            key, doc, line = (batch.column(k).to_numpy() for k in range(3))
            if not len(key):
                continue
            new_key = np.concatenate([[last is None or last[0] != key[0]], key[1:] != key[:-1]])
            new_doc = new_key | np.concatenate([[last is None or last[1] != doc[0]], doc[1:] != doc[:-1]])
            starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            last = key[-1], doc[-1]
            yield pa.RecordBatch.from_pydict({"key": key[starts], "docs": np.add.reduceat(new_doc.astype(np.int64), starts), "first": doc[starts], "at": line[starts]})

    session.ship_package(docs.sparkSession)
    common_lines = common.stored(
        lines.select("key", "doc", "line")
        .repartitionByRange("key", "doc")
        .sortWithinPartitions("key", "doc", "line")
        .mapInArrow(stream, "key long, docs long, first long, at int")
        .groupBy("key")
        .agg(F.sum("docs").alias("docs"), F.min(F.struct("first", "at")).alias("first"))
        .where(F.col("docs") >= least_docs)
    )
    hits = lines.join(common_lines, "key")
    if keep_first:
        hits = hits.where((F.col("doc") != F.col("first.first")) | (F.col("line") != F.col("first.at")))
    dropped = hits.groupBy("row").agg(F.collect_list("line").alias("dropped"))

    def bitmaps(batch: pa.RecordBatch) -> Iterator[dict]:
        n, out = batch.column(1).to_numpy(), []
        for total, gone in zip(n, batch.column(2).to_pylist()):
            keep = np.ones(total, bool)
            keep[gone or []] = False
            out.append(zlib.compress(np.packbits(keep).tobytes()) if gone else None)
        gone = np.array([len(g or []) for g in batch.column(2).to_pylist()], np.int64)
        yield {"row": batch.column(0), "n_lines": n, "n_dropped": gone, "keep": pa.array(out, pa.binary())}

    joined = described.select("row", F.size("lines").cast("long").alias("n_lines")).join(dropped, "row", "left")
    return common.arrow_map(joined, bitmaps, "row long, n_lines long, n_dropped long, keep binary")


def row_key(id_column: str, text_column: str):
    """One number for an id together with its text."""
    return F.xxhash64(F.col(id_column), F.lit("|"), F.coalesce(F.col(text_column), F.lit("")))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with only the lines that their bitmaps keep, and with ``n_lines`` and ``n_dropped``.

    Where ``docs`` has columns of these names, the new ones get a trailing underscore.
    """
    names = {c: common.new_name(docs, c) for c in ("row", "n_lines", "n_dropped", "keep")}
    key, keep = names["row"], names["keep"]
    joined = docs.withColumn(key, row_key(id_column, text_column)).join(bitmaps.withColumnsRenamed(names), key).drop(key)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in joined.schema if f.name != keep)

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        columns = dict(zip(batch.schema.names, batch.columns))
        texts = columns[text_column].to_pylist()
        for i, mask in enumerate(columns.pop(keep).to_pylist()):
            if mask:
                lines = texts[i].split("\n")
                bits = np.unpackbits(np.frombuffer(zlib.decompress(mask), np.uint8), count=len(lines))
                texts[i] = "\n".join(line for line, kept in zip(lines, bits) if kept)
        yield columns | {text_column: pa.array(texts, pa.string())}

    return common.arrow_map(joined, run, schema)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from each row of ``documents`` because ten or more documents have them, with a digest of the rest."""
    docs = common.table(spark, folder, "documents").select("doc_id", "text")
    kept = apply_bitmaps(docs, keep_bitmaps(docs))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
