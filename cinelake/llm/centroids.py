"""Centroid clustering of whole-number vectors, with the nearest centroid found by Orchard's search.

Every centroid has a list of the others, nearest first. A vector walks down the list of the
best centroid so far and jumps to the list of any closer one it meets. By the triangle
inequality no centroid further than twice the vector's distance can be nearer, so the walk
stops there. All vectors of a batch walk at once; sums are whole numbers, so the result does
not depend on how the rows are partitioned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake import session
from cinelake.llm import common

SIZE = 64
SCALE = 256
CENTROIDS = 40
ROUNDS = 5
SEED = 2
LARGEST = 1 << 27
_CHUNK = 1 << 12


class Centroids:
    """Centroids as rows of whole numbers, with the neighbour list of each."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self.apart = ((rows[:, None] - rows[None]) ** 2).sum(2)
        self.lists = np.argsort(self.apart, axis=1, kind="stable")

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid of each vector, the smaller one if two are as near, and the squared distance."""
        best = np.zeros(len(x), np.int64)
        distance = ((x - self.rows[0]) ** 2).sum(1)
        seen = np.zeros((len(x), len(self.rows)), bool)
        seen[:, 0] = True
        step = np.zeros(len(x), np.int64)
        walking = np.arange(len(x))
        while len(walking):
            own = best[walking]
            other = self.lists[own, step[walking]]
            near = self.apart[own, other] <= 4 * distance[walking]
            walking, own, other = walking[near], own[near], other[near]
            step[walking] += 1
            new = ~seen[walking, other]
            at, to = walking[new], other[new]
            seen[at, to] = True
            found = ((x[at] - self.rows[to]) ** 2).sum(1)
            closer = (found < distance[at]) | ((found == distance[at]) & (to < best[at]))
            at, to = at[closer], to[closer]
            best[at], distance[at], step[at] = to, found[closer], 0
            walking = walking[step[walking] < len(self.rows)]
        return best, distance


def _numbers(column: pa.Array, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """The whole-number vectors of a list column, and the batch rows they come from.

    Rows of another length, with a null or non-finite component, or too large for exact sums are left out.
    """
    column = column.cast(pa.large_list(pa.float64()))
    offsets = column.offsets.to_numpy()
    rows = np.flatnonzero((np.diff(offsets) == size) & column.is_valid().to_numpy(zero_copy_only=False))
    flat = column.values.to_numpy(zero_copy_only=False)
    x = np.floor(flat[offsets[rows][:, None] + np.arange(size)] * scale)
    sound = (np.abs(x) <= LARGEST).all(1)
    return x[sound].astype(np.int64), rows[sound]


def cluster(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", size: int = SIZE, scale: int = SCALE, centroids: int = CENTROIDS, rounds: int = ROUNDS, seed: int = SEED) -> tuple[DataFrame, np.ndarray]:
    """Assign every vector to the nearest of ``centroids`` centroids after ``rounds`` rounds of moving them.

    Returns the rows ``(id_column, cluster, distance)``, with the squared distance, and the
    final centroids, one per row. Components are multiplied by ``scale`` and rounded down. The
    first centroids are the vectors whose ids hash lowest under ``seed``; each round moves a
    centroid to the mean of its vectors, rounded down, and leaves one without vectors where it is.

    Vectors of another length than ``size``, null ones, and those with a null, non-finite or
    scaled component beyond 2**27 are left out; so distances fit a long. Rows that repeat an id count each.
    With fewer vectors than centroids, all of them start as centroids; an empty table gives no
    rows. Other columns are ignored. Only the centroids and their sums reach the driver.
    """
    session.ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("v"))
    sound = (F.size("v") == size) & F.forall("v", lambda x: F.coalesce((x * scale >= -LARGEST) & (x * scale < LARGEST + 1), F.lit(False)))
    first = (
        rows.where(F.coalesce(sound, F.lit(False)))
        .orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), "v")
        .limit(centroids)
        .toArrow()
    )
    if not first.num_rows:
        return vectors.sparkSession.createDataFrame([], "id long, cluster int, distance long").withColumnRenamed("id", id_column), np.zeros((0, size), np.int64)
    current = _numbers(first.column("v").combine_chunks(), size, scale)[0]

    for _ in range(rounds):
        index = Centroids(current)

        def sums(batches: Iterator[pa.RecordBatch], index: Centroids = index) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(index.rows), size + 1), np.int64)
            for batch in batches:
                x, _ = _numbers(batch.column("v"), size, scale)
                for at in range(0, len(x), _CHUNK):
                    part = np.column_stack([x[at : at + _CHUNK], np.ones(min(_CHUNK, len(x) - at), np.int64)])
                    own = index.nearest(part[:, :-1])[0] == np.arange(len(index.rows))[:, None]
                    total += (own.astype(float) @ part).astype(np.int64)  # exact: sums of a chunk stay below 2**53
            c, k = np.nonzero(total)
            yield pa.RecordBatch.from_pydict({"cluster": c, "part": k, "total": total[c, k]})

        parts = rows.select("v").mapInArrow(sums, "cluster long, part long, total long").groupBy("cluster", "part").agg(F.sum(F.col("total").cast("decimal(29,0)")).alias("total")).toArrow()
        moved = [[0] * (size + 1) for _ in current]
        for c, k, total in zip(*(parts.column(n).to_pylist() for n in ("cluster", "part", "total"))):
            moved[c][k] = int(total)
        current = np.array([[t // m[size] for t in m[:size]] if m[size] else old.tolist() for m, old in zip(moved, current)], np.int64)

    index = Centroids(current)

    def assign(batch: pa.RecordBatch) -> Iterator[dict]:
        x, kept = _numbers(batch.column("v"), size, scale)
        ids = batch.column("id").take(pa.array(kept))
        for at in range(0, len(x), _CHUNK):
            best, distance = index.nearest(x[at : at + _CHUNK])
            yield {"id": ids.slice(at, len(best)), "cluster": best.astype(np.int32), "distance": distance}

    return common.arrow_map(rows, assign, "id long, cluster int, distance long").withColumnRenamed("id", id_column), current


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every sound vector of ``embeddings``, with the squared distances summed per cluster and over all."""
    found, centers = cluster(common.table(spark, folder, "embeddings"))
    found = common.stored(found)
    names = F.array(*[F.lit(hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for c in centers]).cast("array<string>")
    sums = {r["cluster"]: r["s"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}  # a row per centroid
    inertia = F.array(*[F.lit(sums.get(c, 0)).cast("long") for c in range(len(centers))]).cast("array<long>")
    return found.select(
        "vec_id",
        "cluster",
        "distance",
        F.get(inertia, F.col("cluster")).alias("cluster_inertia"),
        F.lit(sum(sums.values())).cast("long").alias("inertia"),
        F.get(names, F.col("cluster")).alias("centroid_sha256"),
    )
