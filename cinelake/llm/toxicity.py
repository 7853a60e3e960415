"""Toxicity of documents, learnt from document labels by multiple-instance learning.

Labels say that a document is toxic, not where. Each sentence gets a probability from its
words, and a document is toxic unless all its sentences are clean: noisy-or. Training that
combination on document labels teaches the sentence score, which then points to the
offending sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm import common, words

TRAIN_DOCS = 12_000
TABLE_BITS = 20
STEM_BYTES = 5
MIN_TOXIC_DOCS = 3
STEPS = 400

_NO_LETTER = np.ones(256, bool)
_NO_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
_STOP = np.zeros(256, bool)
_STOP[list(b".!?\n")] = True


@dataclass(frozen=True)
class Model:
    """A weight per hashed word or stem, and what is added to their sum in a sentence."""

    weights: np.ndarray
    bias: float


@dataclass
class Sentences:
    """Words of a slice by sentence: the two features of each word, the sentence, and each sentence's document."""

    features: np.ndarray
    sentence: np.ndarray
    doc: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def sentences(s: words.Slice) -> Sentences:
    """Split at full stops, exclamation and question marks and line ends; a sentence without a letter is none."""
    total = words.running_hash(words._BYTE_CODE_LOWER[s.data])
    whole = words.mix(words.span_hashes(total, s.starts, s.ends))
    stem = words.mix(words.span_hashes(total, s.starts, np.minimum(s.ends, s.starts + STEM_BYTES)) + np.uint64(1))
    features = (np.stack([whole, stem]) >> np.uint64(64 - TABLE_BITS)).astype(np.int32)
    stops = np.concatenate([[0], np.cumsum(_STOP[s.data])])[s.starts]
    new = np.ones(len(s.starts), bool)
    new[1:] = (stops[1:] != stops[:-1]) | (s.doc[1:] != s.doc[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(new)) - 1
    return Sentences(features, np.cumsum(new) - 1, s.doc[first], s.starts[first], s.ends[last] if len(first) else s.ends[:0])


def fit(features: list[np.ndarray], sentence: list[np.ndarray], toxic: np.ndarray) -> Model:
    """Learn sentence weights from documents, given the features of their words, each word's sentence number, and labels.

    Only features clearly more frequent in toxic documents get a weight; the others carry
    the bias. Without both kinds of label nothing can be learnt and every score is low.
    """
    weights = np.zeros(1 << TABLE_BITS, np.float32)
    n, rate = len(toxic), float(toxic.mean()) if len(toxic) else 0.0
    if not 0 < rate < 1:
        return Model(weights, -12.0)
    seen, bad = np.zeros(1 << TABLE_BITS), np.zeros(1 << TABLE_BITS)
    for own, label in zip(features, toxic):
        once = np.unique(own)
        seen[once] += 1
        bad[once] += label
    used = np.flatnonzero((bad >= MIN_TOXIC_DOCS) & (bad - seen * rate > 4 * np.sqrt(seen * rate * (1 - rate))))
    place = np.full(1 << TABLE_BITS, -1, np.int32)
    place[used] = np.arange(len(used))
    rows, columns, docs, plain = [], [], [], np.zeros(n)
    count = 0
    for d, (own, where) in enumerate(zip(features, sentence)):
        hit = place[own]
        keep = hit >= 0
        at, which = np.unique(np.broadcast_to(where, own.shape)[keep], return_inverse=True)
        plain[d] = (where.max() + 1 if len(where) else 0) - len(at)
        rows.append(which + count)
        columns.append(hit[keep])
        docs.append(np.full(len(at), d))
        count += len(at)
    row, column, doc = np.concatenate(rows), np.concatenate(columns), np.concatenate(docs).astype(np.int64)
    w, bias = np.zeros(len(used)), -6.0
    speed_w, speed_b = np.full(len(used), 1e-8), 1e-8
    for _ in range(STEPS):
        z = np.clip(bias + np.bincount(row, w[column], count), -30, 30)
        p = 1 / (1 + np.exp(-z))
        p0 = 1 / (1 + np.exp(-bias))
        clean = np.bincount(doc, np.log1p(-np.minimum(p, 1 - 1e-12)), n) + plain * np.log1p(-p0)
        score = np.clip(-np.expm1(clean), 1e-9, 1)
        pull = np.where(toxic > 0, (1 - score) / score, -1.0)
        push = pull[doc] * p
        grad_w = np.bincount(column, push[row], len(used)) - 0.05 * w
        grad_b = push.sum() + (pull * plain).sum() * p0
        speed_w += grad_w**2
        speed_b += grad_b**2
        w += 0.5 * grad_w / np.sqrt(speed_w)
        bias += 0.2 * grad_b / np.sqrt(speed_b)
    weights[used] = w
    return Model(weights, float(bias))


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic", limit: int = TRAIN_DOCS) -> Model:
    """Fit on labelled documents: at most ``limit`` of them, those with the lowest hashes of their id."""
    chosen = (
        labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
        .select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(limit)
    )
    sample = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).join(F.broadcast(chosen), "id")  # ``limit`` rows at most

    def describe(batch: pa.RecordBatch) -> Iterator[dict]:
        for s in words.slices(batch.column(0), _NO_LETTER):
            found = sentences(s)
            ends = np.cumsum(s.word_counts())
            first = np.concatenate([[0], ends[:-1]])
            own = [found.sentence[a:b] - (found.sentence[a] if b > a else 0) for a, b in zip(first, ends)]
            yield {
                "features": pa.array([np.ascontiguousarray(found.features[:, a:b]).tobytes() for a, b in zip(first, ends)], pa.binary()),
                "sentence": pa.array([o.astype(np.int32).tobytes() for o in own], pa.binary()),
                "toxic": batch.column(1).slice(s.first, s.n_docs),
            }

    rows = common.arrow_map(sample.select("text", "toxic"), describe, "features binary, sentence binary, toxic int").toArrow()
    features = [np.frombuffer(f, np.int32).reshape(2, -1) for f in rows["features"].to_pylist()]
    return fit(features, [np.frombuffer(x, np.int32) for x in rows["sentence"].to_pylist()], rows["toxic"].to_numpy().astype(float))


def score(docs: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 from 0.5 on) and ``offending``, the sentences likelier toxic than not.

    A sentence without any weighted word is clean for certain, so that length alone makes no
    text toxic. A text without letters, empty or null scores 0. Only the text is looked at. All other
    columns stay; where one has a new column's name, the new one gets a trailing underscore.
    """
    names = [common.new_name(docs, k) for k in ("score", "predicted", "offending")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a table of fixed size

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        scores, offending = [], []
        weights, bias = shared.value.weights, shared.value.bias
        for s in words.slices(batch.column(batch.schema.get_field_index(text_column)), _NO_LETTER):
            found = sentences(s)
            own_weights = weights[found.features]
            z = bias + np.bincount(found.sentence, own_weights.sum(0), len(found.doc))
            telling = np.bincount(found.sentence, (own_weights != 0).any(0), len(found.doc)) > 0
            p = np.where(telling, 1 / (1 + np.exp(-np.clip(z, -30, 30))), 0.0)
            scores.append(-np.expm1(np.bincount(found.doc, np.log1p(-np.minimum(p, 1 - 1e-12)), s.n_docs)))
            own: list[list[str]] = [[] for _ in range(s.n_docs)]
            for i in np.flatnonzero(p >= 0.5).tolist():
                own[found.doc[i]].append(s.data[found.starts[i] : found.ends[i]].tobytes().decode())
            offending += own
        values = np.clip(np.concatenate(scores), 0, 1)
        added = (values, (values >= 0.5).astype(np.int32), pa.array(offending, pa.list_(pa.string())))
        yield dict(zip(batch.schema.names, batch.columns)) | dict(zip(names, added))

    return common.arrow_map(docs, run, f"{schema}, `{names[0]}` double, `{names[1]}` int, `{names[2]}` array<string>")


def held_out(id_column: str = "doc_id"):
    """One id in five, by hash, never used to learn from labels."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learnt from the ``labels`` that are not held out."""
    docs = common.table(spark, folder, "documents").select("doc_id", "text")
    model = train(docs, common.table(spark, folder, "labels").where(~held_out()))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted", "offending")
