"""Score texts with a log-bilinear language model.

The model predicts the class of the next word from the classes of the words before it: the
most frequent words are classes of their own, all others are grouped by how they end. A
context vector is the sum of the vectors of the preceding words, each scaled by a vector of
its distance; its product with all class vectors, normalised, gives their probabilities.
Within a class, words are as likely as they are frequent in the training texts. Training is
by noise-contrastive estimation, in numpy, over every training text: partitions learn side
by side and their networks are averaged after each pass.

Word counts cover all training texts and grow with them. Frequent words are looked up from
a table of fixed size; the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm import common, words

TABLE_WORDS = 1 << 17
OWN_CLASS = 95
ENDINGS = 32
CLASSES = OWN_CLASS + ENDINGS
START = CLASSES  # the context before a text
CONTEXT = 4
DIMENSIONS = 24
NOISE = 12
PASSES = 2
SPREAD = 16  # partitions that neighbouring texts are dealt to
PART_TOKENS = 1 << 20  # fewer would teach a network of their own too little to average it
END = np.int64(1)  # stands for the end of a text, in place of a word's hash


@dataclass(frozen=True)
class Network:
    """Vectors of context words, of their distances and of predicted classes, and the bias of each class."""

    context: np.ndarray
    distance: np.ndarray
    target: np.ndarray
    bias: np.ndarray

    def parts(self) -> tuple[np.ndarray, ...]:
        return self.context, self.distance, self.target, self.bias

    def represent(self, before: np.ndarray) -> np.ndarray:
        """Context vectors for rows of preceding classes, nearest first."""
        return sum((self.context * self.distance[k]).take(before[:, k], 0) for k in range(CONTEXT))

    def log_probabilities(self, before: np.ndarray) -> np.ndarray:
        """Natural log-probabilities of all classes, each row summing to one."""
        scores = self.represent(before) @ self.target.T
        scores += self.bias
        scores -= scores.max(1, keepdims=True)
        scores -= np.log(np.exp(scores).sum(1, keepdims=True))
        return scores


@dataclass(frozen=True)
class Lexicon:
    """The most frequent words, sorted by hash, with their counts and classes, and totals of all training tokens."""

    hashes: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    class_tokens: np.ndarray
    tokens: int
    distinct: int
    unseen: float

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's place in the table, and whether it is there."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return at, self.hashes[at] == hashes


def _tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice: the hash and ending class of each token, and the tokens of each document, its end included."""
    for s in words.slices(texts):
        lengths = s.word_counts() + 1
        ends = np.cumsum(lengths) - 1
        hashes, endings = np.full(lengths.sum(), END), np.zeros(lengths.sum(), np.int64)
        word = np.ones(len(hashes), bool)
        word[ends] = False
        hashes[word] = s.hashes().view(np.int64)
        last = words.LOWER[s.data[s.ends - 1]].astype(np.int64) * 31 + words.LOWER[s.data[np.maximum(s.ends - 2, s.starts)]]
        endings[word] = last * 2654435761 % (1 << 32) >> 27
        yield hashes, OWN_CLASS + endings, lengths


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, ending, n)``: how often each distinct token occurs in the column ``text``."""

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        found = list(_tokens(batch.column(0)))
        hashes, endings = (np.concatenate([f[k] for f in found]) for k in (0, 1))
        order = np.argsort(hashes)
        hashes = hashes[order]
        starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
        yield {"word": hashes[starts], "ending": endings[order[starts]].astype(np.int32), "n": np.diff(np.append(starts, len(hashes)))}

    rows = common.arrow_map(docs.select("text"), run, "word long, ending int, n long")
    return rows.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))


def lexicon(counts: DataFrame, size: int) -> Lexicon:
    """The most frequent words, ``size`` at most, and totals over all words.

    Words are cut by a frequency, so that the driver never receives more than ``size`` of them.
    """
    level = F.floor(F.log2("n") * 16)
    cut, room = None, size
    for r in counts.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("v")).orderBy(F.desc("level")).collect():  # a few hundred levels
        room -= r["v"]
        if room < 0:
            break
        cut = r["level"]
    top = counts.where(level >= cut if cut is not None else F.lit(False)).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    word, ending, n = (top[k].to_numpy() for k in ("word", "ending", "n"))
    classes = np.where(np.arange(len(word)) < OWN_CLASS, np.arange(len(word)), ending)
    totals = {r["ending"]: r for r in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v"), F.count_if(F.col("n") == 1).alias("once")).collect()}
    mass = np.zeros(CLASSES)
    for k, r in totals.items():
        mass[k] += r["n"]
    own = np.arange(len(word)) < OWN_CLASS
    np.subtract.at(mass, ending[own], n[own])
    mass[: own.sum()] += n[own]
    total, once = sum(r["n"] for r in totals.values()), sum(r["once"] for r in totals.values())
    order = np.argsort(word)
    return Lexicon(word[order], n[order], classes[order], mass, total, sum(r["v"] for r in totals.values()), (once + 1) / (total + 2))


def _before(classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The classes of the ``CONTEXT`` tokens before each token of the same document, nearest first."""
    place = np.arange(len(classes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = np.full((len(classes), CONTEXT), START, np.uint8)
    for k in range(min(CONTEXT, len(classes) - 1)):
        out[k + 1 :, k] = np.where(place[k + 1 :] > k, classes[: len(classes) - k - 1], START)
    return out


def _sums(classes: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """The sum of the rows of each of ``n`` classes."""
    order = np.argsort(classes, kind="stable")
    own = classes[order]
    starts = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
    out = np.zeros((n, rows.shape[1]), np.float32)
    out[own[starts]] = np.add.reduceat(rows.take(order, 0), starts, axis=0)
    return out


def untrained(share: np.ndarray, seed: int = 1) -> Network:
    """A network that knows only how frequent each class is."""
    rng = np.random.default_rng(seed)
    context, target = (rng.normal(0, 0.1, (n, DIMENSIONS)).astype(np.float32) for n in (CLASSES + 1, CLASSES))
    return Network(context, np.ones((CONTEXT, DIMENSIONS), np.float32), target, np.log(share).astype(np.float32))


def learn(net: Network, speed: list[np.ndarray], share: np.ndarray, classes: np.ndarray, lengths: np.ndarray, rng: np.random.Generator) -> None:
    """Go once over some texts and improve ``net`` in place by telling true next classes from ``NOISE`` drawn by their frequency.

    ``speed`` holds the squared gradients summed so far, which shorten the steps.
    """
    classes = classes.astype(np.uint8)
    before, noise_level, upto = _before(classes, lengths), np.log(NOISE * share).astype(np.float32), np.cumsum(share)
    context, distance, target, bias = net.parts()
    steps = max(1, len(classes) // 2048, min(32, len(classes) // 512))
    for rows in np.array_split(rng.permutation(len(classes)), steps):
        own, truth = before.take(rows, 0), classes[rows]
        hidden = net.represent(own)
        noise = np.minimum(np.searchsorted(upto, rng.random(NOISE)), CLASSES - 1)  # shared by the rows of a batch
        level, true_target = bias - noise_level, target.take(truth, 0)
        true_score = np.einsum("ij,ij->i", hidden, true_target) + level[truth]
        noise_score = hidden @ target[noise].T + level[noise]
        up = 1 / (1 + np.exp(np.clip(true_score, -30, 30)))
        down = -1 / (1 + np.exp(-np.clip(noise_score, -30, 30)))
        to_hidden = up[:, None] * true_target + down @ target[noise]
        to_target, to_bias = _sums(truth, up[:, None] * hidden, CLASSES), np.bincount(truth, up, CLASSES).astype(np.float32)
        np.add.at(to_target, noise, down.T @ hidden)
        np.add.at(to_bias, noise, down.sum(0))
        by_distance = [_sums(own[:, k], to_hidden, CLASSES + 1) for k in range(CONTEXT)]
        to_context = sum(s * distance[k] for k, s in enumerate(by_distance))
        to_distance = np.stack([(s * context).sum(0) for s in by_distance])
        for value, grad, fast in zip(net.parts(), (to_context, to_distance, to_target, to_bias), speed):
            fast += grad * grad
            value += 0.1 * grad / np.sqrt(fast)


def _share(class_tokens: np.ndarray) -> np.ndarray:
    """How likely each class is, by its tokens; none is impossible."""
    return (class_tokens + 0.5) / (class_tokens.sum() + 0.5 * CLASSES)


def train(classes: np.ndarray, lengths: np.ndarray, seed: int = 1, passes: int = PASSES) -> Network:
    """Fit a network to texts held in memory."""
    share, rng = _share(np.bincount(classes, minlength=CLASSES)), np.random.default_rng(seed)
    net = untrained(share, seed)
    speed = [np.full_like(x, 1e-6) for x in net.parts()]
    for _ in range(passes):
        learn(net, speed, share, classes, lengths, rng)
    return net


def train_all(coded: DataFrame, class_tokens: np.ndarray, passes: int = PASSES) -> Network:
    """Fit a network to all texts of a table of ``classes`` (a byte per token) and ``lengths`` (64-bit, per text).

    Rows are dealt out by their hash, so that neighbouring texts do not all teach one partition.
    In each pass every partition goes over its own texts, starting from the same network.
    The results are averaged, each parameter weighted by its squared gradients: what few
    partitions have seen is watered down less by the others. Only sums of the network's
    fixed size leave the executors' side.
    """
    share, shapes = _share(class_tokens), [(CLASSES + 1, DIMENSIONS), (CONTEXT, DIMENSIONS), (CLASSES, DIMENSIONS), (CLASSES,)]
    ends = np.cumsum([np.prod(x) for x in shapes])
    values = np.concatenate([x.ravel() for x in untrained(share).parts()])
    speed = np.full_like(values, 1e-6)
    parts = common.stored(coded.repartition(max(1, int(class_tokens.sum()) // PART_TOKENS), F.xxhash64("classes", "lengths")))

    def shaped(flat: np.ndarray) -> list[np.ndarray]:
        return [x.reshape(shape) for x, shape in zip(np.split(flat, ends[:-1]), shapes)]

    for number in range(passes if class_tokens.sum() else 0):
        start = coded.sparkSession.sparkContext.broadcast((values, speed))

        def run(batches: Iterator[pa.RecordBatch], start=start, number=number) -> Iterator[pa.RecordBatch]:
            own, fast = (x.copy() for x in start.value)
            net, rng = Network(*shaped(own)), np.random.default_rng([number, TaskContext.get().partitionId()])
            for batch in batches:
                for classes, lengths in zip(*(batch.column(k) for k in ("classes", "lengths"))):
                    learn(net, shaped(fast), share, np.frombuffer(classes.as_buffer(), np.uint8), np.frombuffer(lengths.as_buffer(), np.int64), rng)
            gain = (fast - start.value[1]).astype(float)
            yield pa.RecordBatch.from_pydict({"k": np.arange(len(own)), "gain": gain, "value": gain * own, "square": gain * gain})

        sums = parts.mapInArrow(run, "k long, gain double, value double, square double").groupBy("k").agg(*(F.sum(c).alias(c) for c in ("gain", "value", "square")))
        k, gain, value, square = (c.to_numpy() for c in sums.toArrow().columns)
        k, gain, value, square = (c[gain > 0] for c in (k, gain, value, square))
        values, speed = values.copy(), speed.copy()
        values[k] = value / gain
        speed[k] += square / gain
    return Network(*shaped(values))


def score(docs: DataFrame, learn, id_column: str = "doc_id", text_column: str = "text", table_words: int = TABLE_WORDS) -> DataFrame:
    """Log10 probabilities of whole texts under the model and under plain word frequencies.

    ``learn`` is a condition on ``docs``: the rows to learn from. Returns one row per row of
    ``docs``: ``id_column``, ``n_tokens`` (words and one end), ``n_known`` (tokens found in
    the training texts), ``train_tokens``, ``base_score`` and ``score``. A null or empty text
    is its end alone. A word never seen in training counts as one event, as likely as words
    seen once. Rows that repeat an id get one row each, with the mean of their figures.
    Other columns are ignored. As partitions learn apart, ``score`` depends slightly on how
    the training texts are spread over them.
    """
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    counts = common.stored(count_words(source.where("learn")))
    known = lexicon(counts, table_words)

    def classes_of(hashes: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        at, found = known_words.value.find(hashes)
        return (np.where(found, known_words.value.classes[at], endings) if len(known_words.value.classes) else endings), at, found

    known_words = docs.sparkSession.sparkContext.broadcast(known)  # ``table_words`` at most

    def code(batch: pa.RecordBatch) -> Iterator[dict]:
        for hashes, endings, lengths in _tokens(batch.column(0)):
            classes, doc = classes_of(hashes, endings)[0].astype(np.uint8), np.arange(len(lengths))
            token = np.repeat(doc % SPREAD, lengths)
            hands = range(min(SPREAD, len(lengths)))
            yield {"classes": pa.array([classes[token == k].tobytes() for k in hands], pa.binary()), "lengths": pa.array([lengths[k::SPREAD].astype(np.int64).tobytes() for k in hands], pa.binary())}

    coded = common.arrow_map(source.where("learn").select("text"), code, "classes binary, lengths binary")
    network = train_all(coded, known.class_tokens)
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        lex, net = known_words.value, shared.value
        spread = np.log10(np.maximum(lex.class_tokens, 1))
        ids = batch.column(0)
        done = 0
        for hashes, endings, lengths in _tokens(batch.column(1)):
            classes, at, found = classes_of(hashes, endings)
            before, chosen = _before(classes, lengths), np.empty(len(classes))
            for a in range(0, len(classes), 512):
                b = min(a + 512, len(classes))
                chosen[a:b] = net.log_probabilities(before[a:b])[np.arange(b - a), classes[a:b]]
            model = chosen / np.log(10) - spread[classes]
            doc = np.repeat(np.arange(len(lengths)), lengths)
            n = lex.counts[at[found]]
            own = np.arange(done, done + len(lengths))
            yield {
                "id": ids.take(pa.array(own)),
                "word": -own - 2,  # no word to join; any spread of values will do
                "n_tokens": lengths.astype(np.int64),
                "n_known": np.bincount(doc[found], minlength=len(lengths)),
                "times": np.zeros(len(lengths), np.int64),
                "base": np.bincount(doc[found], np.log10(n + 1.0), len(lengths)).astype(float),
                "model": np.bincount(doc[found], model[found] + np.log10(n), len(lengths)).astype(float),
            }
            doc, hashes, model = doc[~found], hashes[~found], model[~found]
            order = np.lexsort((hashes, doc))
            doc, hashes, model = doc[order], hashes[order], model[order]
            if len(doc):
                first = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])]))
                none = np.zeros(len(first), np.int64)
                yield {
                    "id": ids.take(pa.array(done + doc[first])),
                    "word": hashes[first],
                    "n_tokens": none,
                    "n_known": none,
                    "times": np.diff(np.append(first, len(doc))),
                    "base": none.astype(float),
                    "model": np.add.reduceat(model, first),
                }
            done += len(lengths)

    parts = common.arrow_map(
        source.select("id", "text"), run, "id long, word long, n_tokens long, n_known long, times long, base double, model double"
    )
    seen = F.col("n").isNotNull() & (F.col("times") > 0)
    joined = parts.join(counts.select("word", "n"), "word", "left").select(
        "id",
        "n_tokens",
        (F.col("times") == 0).cast("long").alias("copies"),
        (F.col("n_known") + F.when(seen, F.col("times")).otherwise(0)).alias("n_known"),
        (F.col("base") + F.when(seen, F.col("times") * F.log10(F.col("n") + 1)).otherwise(0.0)).alias("base"),
        F.when(F.col("times") == 0, F.col("model")).when(seen, F.col("model") + F.col("times") * F.log10("n")).otherwise(0.0).alias("model"),
    )
    sums = joined.groupBy("id").agg(*(F.sum(k).alias(k) for k in ("copies", "n_tokens", "n_known", "base", "model")))
    one = sums.select("id", "copies", *((F.col(k) / F.col("copies")).alias(k) for k in ("n_tokens", "n_known", "base", "model")))
    floor = float(np.log10(known.tokens + known.distinct + 1))
    new, old = float(np.log10(known.unseen)), float(np.log10(1 - known.unseen))
    return one.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
        F.col("id").alias(id_column),
        F.col("n_tokens").cast("long").alias("n_tokens"),
        F.col("n_known").cast("long").alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * floor).alias("base_score"),
        (F.col("model") + F.col("n_known") * old + (F.col("n_tokens") - F.col("n_known")) * new).alias("score"),
    )


def held_out(id_column: str = "doc_id"):
    """One id in seven, by hash, never learnt from."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 7 == 2


def scored_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every row of ``documents``, learnt from those not held out."""
    scored = score(common.table(spark, folder, "documents").select("doc_id", "text"), ~held_out())
    return scored.withColumn("held_out", held_out())
