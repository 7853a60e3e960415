"""Similarity join on word n-grams: which documents share most of their 5-word shingles.

Documents are points whose coordinates count how many of their shingles fall into each
hash group. Two documents cannot share more shingles than the sum, over the groups, of
the smaller count; a tree of such points, whose nodes keep the largest count of each
group below them, rules out whole branches by the same sum. Pairs that pass the bound
are verified on their full shingle sets.

A tree over all documents would compare nearly all of its leaves with each other, because
unrelated texts differ in many coordinates at once, each a little. So only documents that
share a shingle of their prefix meet: with the shingles of all documents in one order, two
sets with the wanted similarity always share one among the first ``n - ceil(t * n) + 1``
of each. That loses no link.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm import common, words

WIDTH = 5
PERCENT = 75
HOT_LIMIT = 1 << 17
HOT_LEAST = 20
TILE = 2048
LEAF = 256
PARTNERS = 4  # more of them for each document are listed only after its likeliest one was merged
MANY = 255
ID_BITS = 1 << 25

_DOC = np.uint64(52)
_LEVEL = np.uint64(48)
_SHINGLE = np.uint64((1 << 48) - 1)


@dataclass
class Sets:
    """Sorted shingle sets of consecutive documents: ``keys`` holds them one after another."""

    first: int
    keys: np.ndarray
    sizes: np.ndarray

    @property
    def ends(self) -> np.ndarray:
        return np.cumsum(self.sizes)

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def identity(self) -> np.ndarray:
        """One number per set, equal for equal sets."""
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.mix(self.keys & _SHINGLE))])
        ends = self.ends
        return words.mix(total[ends] - total[ends - self.sizes] + self.sizes.astype(np.uint64)).view(np.int64)


def _sets(texts: pa.Array, width: int, hot: tuple[np.ndarray, np.ndarray] | None = None) -> Iterator[Sets]:
    """The shingle sets of a text column. ``hot``: sorted frequent shingles and their levels; they sort last in a set."""
    for s in words.slices(texts):
        found, made = words.shingles(s.hashes(), s.word_counts(), width)
        keys = found >> np.uint64(16)
        if hot is not None and len(hot[0]):
            at = np.minimum(np.searchsorted(hot[0], keys), len(hot[0]) - 1)
            keys = keys | np.where(hot[0][at] == keys, hot[1][at] << _LEVEL, np.uint64(0))
        keys = np.sort(keys | (np.repeat(np.arange(s.n_docs, dtype=np.uint64), made) << _DOC))
        if len(keys):
            keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
        sizes = np.bincount((keys >> _DOC).astype(np.int64), minlength=s.n_docs)
        yield Sets(s.first, keys & np.uint64((1 << 52) - 1), sizes)


def _groups(sizes: np.ndarray) -> np.ndarray:
    """Hash groups of a point: a power of two of at least twice its shingles, so that few of them share a group by chance."""
    return 1 << np.maximum(3, np.ceil(np.log2(np.maximum(sizes, 1) * 2))).astype(np.int64)


def _points(s: Sets) -> list[bytes]:
    """The count vector of each set, compressed: most counts are zero."""
    groups = _groups(s.sizes)
    ends = np.cumsum(groups)
    where = (ends - groups)[s.doc] + ((s.keys & _SHINGLE).astype(np.int64) & (groups[s.doc] - 1))
    counts = np.minimum(np.bincount(where, minlength=int(ends[-1])), MANY).astype(np.uint8)
    return [zlib.compress(counts[b - n : b].tobytes()) for b, n in zip(ends.tolist(), groups.tolist())]


def read_point(stored: bytes) -> np.ndarray:
    """A count vector as stored; ``MANY`` stands for any larger count too."""
    return np.frombuffer(zlib.decompress(stored), np.uint8)


def _prefix(s: Sets, percent: int) -> np.ndarray:
    """Which shingles belong to the prefix of their document."""
    place = np.arange(len(s.keys)) - (s.ends - s.sizes)[s.doc]
    return place < (s.sizes + 1 + (-percent * s.sizes) // 100)[s.doc]


def least_overlap(a: int, b: int, percent: int) -> int:
    """The smallest intersection of sets of sizes ``a`` and ``b`` that reaches the similarity."""
    return -(-percent * (a + b) // (100 + percent))


def _fold(point: np.ndarray, groups: int) -> np.ndarray:
    """The point over fewer groups, each the sum of those with the same low hash bits."""
    wide = point.astype(np.int32)
    wide[point == MANY] = 1 << 20
    return wide.reshape(*point.shape[:-1], -1, groups).sum(-2)


def overlap_bound(a: np.ndarray, b: np.ndarray) -> int:
    """No two sets with these count vectors share more shingles than this."""
    g = min(len(a), len(b))
    return int(np.minimum(_fold(a, g), _fold(b, g)).sum(dtype=np.int64))


def overlap_bounds(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The bound for every row of ``a`` with every row of ``b``: the smaller of two counts is the number of levels that both reach."""
    out = np.zeros((len(a), len(b)), np.float32)
    for level in range(1, int(min(a.max(), b.max())) + 1):
        x, y = a >= level, b >= level
        used = np.flatnonzero(x.any(0) & y.any(0))
        out += x[:, used].astype(np.float32) @ y[:, used].astype(np.float32).T
        if level == MANY:
            out[(x[:, None] & y[None]).any(-1)] = np.inf
    return out


class CountTree:
    """An R-tree over count vectors, packed in order of set size."""

    def __init__(self, points: list[np.ndarray], sizes: np.ndarray, percent: int):
        self.order = np.argsort(sizes, kind="stable")
        self.sizes, self.percent = np.asarray(sizes)[self.order], percent
        self.points = [points[i] for i in self.order]
        self.root = self._node(0, len(points))

    def _node(self, lo: int, hi: int) -> tuple:
        """``(lo, hi, largest counts, children)``; the corner with the largest counts is all the bound needs."""
        groups = min(len(p) for p in self.points[lo:hi])
        if hi - lo <= LEAF:
            return lo, hi, np.minimum(self._counts(lo, hi, groups).max(0), MANY).astype(np.uint8), ()
        middle = (lo + hi) // 2
        kids = self._node(lo, middle), self._node(middle, hi)
        return lo, hi, np.minimum(np.maximum(*(_fold(k[2], groups) for k in kids)), MANY).astype(np.uint8), kids

    def _counts(self, lo: int, hi: int, groups: int) -> np.ndarray:
        """The points of a leaf over the same groups."""
        return np.stack([p if len(p) == groups else np.minimum(_fold(p, groups), MANY).astype(np.uint8) for p in self.points[lo:hi]])

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Numbers of all pairs of points whose bound allows the similarity, and the bound, some at a time."""
        todo = [(self.root, self.root)]
        while todo:
            x, y = todo.pop()
            if self.percent * self.sizes[y[0]] > 100 * self.sizes[x[1] - 1]:
                continue
            if x is not y and overlap_bound(x[2], y[2]) < least_overlap(self.sizes[x[0]], self.sizes[y[0]], self.percent):
                continue
            if x[3] and x is y:
                todo += [(x[3][0], x[3][0]), (x[3][0], x[3][1]), (x[3][1], x[3][1])]
            elif x[3] and (not y[3] or x[1] - x[0] >= y[1] - y[0]):
                todo += [(k, y) for k in x[3]]
            elif y[3]:
                todo += [(x, k) for k in y[3]]
            else:
                groups = min(len(x[2]), len(y[2]))
                most = overlap_bounds(self._counts(x[0], x[1], groups), self._counts(y[0], y[1], groups))
                a, b = self.sizes[x[0] : x[1], None], self.sizes[None, y[0] : y[1]]
                ok = ((100 + self.percent) * most >= self.percent * (a + b)) & (self.percent * np.maximum(a, b) <= 100 * np.minimum(a, b))
                i, j = np.nonzero(np.triu(ok, 1) if x is y else ok)
                yield self.order[x[0] + i], self.order[y[0] + j], most[i, j]


def _frequent(sets: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles found in many documents and a level that grows with their count.

    Frequent shingles are sorted to the end of every set, which keeps them out of most
    prefixes. Any order gives the same links, so the table may be of a fixed size.
    """
    rows = (
        sets.where("hot is not null")
        .select(F.explode(F.arrays_zip("hot", "times")).alias("h"))
        .groupBy("h.hot")
        .agg(F.sum("h.times").alias("times"))
        .where(F.col("times") >= HOT_LEAST)
        .orderBy(F.desc("times"), "hot")
        .limit(HOT_LIMIT)
        .toArrow()
    )
    hot, times = rows.column("hot").to_numpy().astype(np.uint64), rows.column("times").to_numpy()
    order = np.argsort(hot)
    level = np.clip(np.log2(np.maximum(times, 1) / HOT_LEAST).astype(np.int64) + 1, 1, 15).astype(np.uint64)
    return hot[order], level[order]


def _verified(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose shingle sets reach the similarity, stored."""
    spark = docs.sparkSession
    bits = spark.sparkContext.broadcast(common.membership_bits(pairs.select(F.explode(F.array("a", "b")).alias("id")), "id", ID_BITS))

    def involved(batch: pa.RecordBatch) -> Iterator[dict]:
        yield {k: batch.column(k).filter(pa.array(common.may_contain(bits.value, batch.column(0).to_numpy()))) for k in ("id", "text")}

    def check(batch: pa.RecordBatch) -> Iterator[dict]:
        x, y = ([keys for s in _sets(batch.column(k), width) for keys in np.split(s.keys, s.ends[:-1])] for k in ("x", "y"))
        keep = np.zeros(batch.num_rows, bool)
        for i, (own, other) in enumerate(zip(x, y)):
            both = np.sort(np.concatenate([own, other]))
            shared = int((both[1:] == both[:-1]).sum())
            keep[i] = 100 * shared >= percent * (len(both) - shared)
        yield {k: batch.column(k).filter(pa.array(keep)) for k in ("a", "b")}

    texts = common.arrow_map(docs.select("id", "text"), involved, "id long, text string").dropDuplicates(["id"])
    joined = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("x")), "a").join(
        texts.select(F.col("id").alias("b"), F.col("text").alias("y")), "b"
    )
    found = common.stored(common.arrow_map(joined.select("a", "b", "x", "y"), check, "a long, b long"))
    bits.unpersist()
    return found


def join(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Group documents whose word shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns ``(id_column, n_shingles, component_id)`` for every row: the size of the
    document's set and the smallest id reachable over links, its own included. Other
    columns are ignored. Words are runs of characters other than white space, with A-Z
    read as a-z. A document with fewer than ``width`` words has one shingle, all its words;
    a null or blank text has none and links with nothing. Rows with a null id are left out;
    rows that repeat an id are treated as documents of their own and keep one row each.

    Equal sets are joined by one number of 64 bits; similar ones are found in two steps.
    First each document is verified against the smallest document of each shared prefix
    shingle, which joins large groups of copies without pairing all their members. Then
    only prefix shingles that still connect different groups are searched with the tree.
    """
    spark = docs.sparkSession
    docs = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))

    def describe(batch: pa.RecordBatch) -> Iterator[dict]:
        ids, seen = batch.column(0), []
        parts = []
        for s in _sets(batch.column(1), width):
            parts.append((s.identity(), s.sizes))
            seen.append(s.keys)
        keys = np.sort(np.concatenate(seen))
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
        times = np.diff(np.concatenate([starts, [len(keys)]]))
        often = times >= 3
        hot = [keys[starts[often]].astype(np.int64)] + [None] * (batch.num_rows - 1)
        count = [times[often]] + [None] * (batch.num_rows - 1)
        yield {
            "id": ids,
            "same": np.concatenate([p[0] for p in parts]),
            "n": np.concatenate([p[1] for p in parts]),
            "hot": pa.array(hot, pa.list_(pa.int64())),
            "times": pa.array(count, pa.list_(pa.int64())),
        }

    sets = common.stored(common.arrow_map(docs, describe, "id long, same long, n long, hot array<long>, times array<long>"))
    firsts = sets.where("n > 0").groupBy("same").agg(F.min("id").alias("node"))
    hot = spark.sparkContext.broadcast(_frequent(sets))

    def prefixes(batch: pa.RecordBatch) -> Iterator[dict]:
        keys, same = [], []
        for s in _sets(batch.column(1), width, hot.value):
            use = _prefix(s, percent)
            keys.append((s.keys[use] & _SHINGLE).astype(np.int64))
            same.append(s.identity()[s.doc[use]])
        yield {"h": np.concatenate(keys), "same": np.concatenate(same)}

    meeting = (
        common.arrow_map(docs, prefixes, "h long, same long")
        .groupBy("h")
        .agg(F.min("same").alias("low"), F.max("same").alias("high"))
        .where("low != high")
    )
    shared = spark.sparkContext.broadcast(common.membership_bits(meeting, "h"))

    def points(batch: pa.RecordBatch) -> Iterator[dict]:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for s in _sets(batch.column(1), width, hot.value):
            use = np.flatnonzero(_prefix(s, percent))
            use = use[common.may_contain(shared.value, (s.keys[use] & _SHINGLE).astype(np.int64))]
            found = np.bincount(s.doc[use], minlength=len(s.sizes))
            has = pa.array(found > 0)
            offsets = pa.array(np.concatenate([[0], np.cumsum(found)]), pa.int32())
            lists = pa.ListArray.from_arrays(offsets, pa.array((s.keys[use] & _SHINGLE).astype(np.int64)))
            yield {
                "node": pa.array(ids[s.first : s.first + len(s.sizes)]).filter(has),
                "n": pa.array(s.sizes).filter(has),
                "point": pa.array(_points(s), pa.binary()).filter(has),
                "h": lists.filter(has),
            }

    nodes = common.stored(
        common.arrow_map(docs, points, "node long, n long, point binary, h array<long>").join(firsts.select("node"), "node", "left_semi").dropDuplicates(["node"])
    )
    met = nodes.select("node", "n", F.explode("h").alias("h"))
    heads = met.groupBy("h").agg(F.min(F.struct("n", "node")).alias("head"), F.count(F.lit(1)).alias("size")).where("size > 1")
    near = F.least("n", "head.n") * 100 >= F.greatest("n", "head.n") * percent
    stars = met.join(heads, "h").where((F.col("node") != F.col("head.node")) & near).select(F.col("node").alias("a"), F.col("head.node").alias("b")).distinct()

    def bounded(batch: pa.RecordBatch) -> Iterator[dict]:
        keep = [
            overlap_bound(read_point(x), read_point(y)) >= least_overlap(m, n, percent)
            for x, y, m, n in zip(*(batch.column(k).to_pylist() for k in ("x", "y", "m", "n")))
        ]
        yield {k: batch.column(k).filter(pa.array(keep)) for k in ("a", "b")}

    sides = stars.join(nodes.select(F.col("node").alias("a"), F.col("point").alias("x"), F.col("n").alias("m")), "a").join(
        nodes.select(F.col("node").alias("b"), F.col("point").alias("y"), "n"), "b"
    )
    shared.unpersist()
    likely = common.stored(common.arrow_map(sides, bounded, "a long, b long"))
    links = _verified(likely, docs, width, percent)
    groups = common.components(links)

    tested = likely.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    for merging in (True, False):
        found = common.stored(_search(met, nodes, groups, percent, merging))
        fresh = common.stored(found.where("b is not null").distinct().join(tested, ["a", "b"], "left_anti"))
        if not fresh.isEmpty():
            links = links.union(_verified(fresh, docs, width, percent))
            groups = common.components(links)
            tested = tested.union(fresh)
        unlisted = found.where("b is null").select(F.col("a").alias("h")).distinct()
        if unlisted.isEmpty():
            break
        met = met.join(unlisted, "h", "left_semi")
    labelled = firsts.join(groups.withColumnRenamed("id", "node"), "node", "left").select("same", F.coalesce("component", "node").alias("component"))
    return sets.join(labelled, "same", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id")
    )


def _search(met: DataFrame, nodes: DataFrame, groups: DataFrame, percent: int, merging: bool) -> DataFrame:
    """Pairs ``(a, b)`` of different groups that share a prefix shingle and may be similar.

    With ``merging``, where documents have many partners each names only its likeliest one,
    which is enough to merge most of a large group of copies. The shingle is then returned
    as ``(h, null)``: its remaining pairs are still to be listed.

    A passage gives many shingles to the same documents; they are searched for one of them.
    """
    grouped = met.join(groups.withColumnRenamed("id", "node"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    members = [F.bit_xor(F.xxhash64("node", F.lit(k))).alias(f"members_{k}") for k in range(2)]
    open_keys = (
        grouped.groupBy("h")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("size"), *members)
        .where("low != high and size > 2")
        .groupBy("size", "members_0", "members_1")
        .agg(F.min("h").alias("h"))
        .select("h")
    )
    by_size = Window.partitionBy("h").orderBy("n", "node")
    like_size = (100 * F.lag("n").over(by_size) >= percent * F.col("n")) | (100 * F.col("n") >= percent * F.lead("n").over(by_size))
    close = grouped.join(open_keys, "h").withColumn("close", F.coalesce(like_size, F.lit(False))).where("close").drop("close")
    tiles = common.tiled(close, ["h"], "node", TILE).join(nodes.select("node", "point"), "node")

    def search(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, group in common.runs(rows, ["h", "tile_a", "tile_b"]):
            component, tile, node = (group[k].to_numpy() for k in ("component", "tile", "node"))
            tree = CountTree([read_point(p) for p in group["point"].to_pylist()], group["n"].to_numpy(), percent)
            unlisted = False
            for i, j, most in tree.pairs():
                use = component[i] != component[j]
                if key[1] != key[2]:
                    use &= tile[i] != tile[j]
                i, j, most = i[use], j[use], most[use]
                if not len(i):
                    continue
                if merging:
                    order = np.lexsort((-most, i))
                    first = order[np.concatenate([[True], np.diff(i[order]) != 0])]
                    if len(i) > PARTNERS * len(first):
                        i, j, unlisted = i[first], j[first], True
                yield pa.RecordBatch.from_pydict({"a": np.minimum(node[i], node[j]), "b": np.maximum(node[i], node[j])})
            if unlisted:
                yield pa.RecordBatch.from_pydict({"a": pa.array([key[0]], pa.int64()), "b": pa.array([None], pa.int64())})

    order = ["h", "tile_a", "tile_b"]
    return tiles.select(*order, "node", "n", "component", "tile", "point").repartition(*order).sortWithinPartitions(*order).mapInArrow(search, "a long, b long")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every row of ``documents``: ``doc_id``, ``n_shingles``, ``component_id``."""
    return join(common.table(spark, folder, "documents"))
