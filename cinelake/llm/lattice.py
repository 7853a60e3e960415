"""Near-duplicate vectors by lattice hashing.

Each table projects the unit vectors to eight random directions and names them by nearby
points of the E8 lattice, the densest packing there, so that close vectors mostly share a
cell. A vector is filed under its nearest point in both halves of the lattice, which makes
it also probe a neighbouring cell. Vectors that meet in a cell are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake import session
from cinelake.llm import common, words

COSINE = 0.98
TABLES = 10
SCALE = 1.2
TILE = 1024
_AXES = np.random.default_rng(5).integers(1, 1 << 62, 8, dtype=np.uint64)


def nearest_points(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest E8 points with whole and with half coordinates, in units of one half; the nearer one first."""

    def even_sum(y: np.ndarray) -> np.ndarray:
        near = np.rint(y)
        off = y - near
        worst = np.abs(off).argmax(1)
        rows = np.flatnonzero(near.sum(1).astype(np.int64) & 1)
        near[rows, worst[rows]] += np.where(off[rows, worst[rows]] >= 0, 1, -1)
        return near

    whole, half = even_sum(x), even_sum(x - 0.5) + 0.5
    swap = (((x - half) ** 2).sum(1) < ((x - whole) ** 2).sum(1))[:, None]
    return (2 * np.where(swap, half, whole)).astype(np.int64), (2 * np.where(swap, whole, half)).astype(np.int64)


def cells(vectors: np.ndarray, salt: np.ndarray, tables: int, scale: float) -> np.ndarray:
    """Two cell numbers per table for each row of unit vectors, shaped ``(rows, tables, 2)``; ``salt`` keeps groups apart."""
    out = np.empty((len(vectors), tables, 2), np.int64)
    for t in range(tables):
        directions = np.random.default_rng([t, vectors.shape[1]]).standard_normal((vectors.shape[1], 8))
        for k, point in enumerate(nearest_points(vectors @ directions / scale)):
            named = (point.astype(np.uint64) * _AXES).sum(1) + salt * np.uint64(2 * tables) + np.uint64(t)
            out[:, t, k] = words.mix(named).view(np.int64)
    return out


def _met_before(keys: np.ndarray, i: np.ndarray, j: np.ndarray, table: int, cell: int) -> np.ndarray:
    """Which pairs also share a cell of an earlier table, or a smaller one of this table."""
    before = np.zeros(len(i), bool)
    for t in range(table + 1):
        for a in range(2):
            for b in range(2):
                x = keys[i, t, a]
                before |= (x == keys[j, t, b]) & ((x < cell) if t == table else True)
    return before


def near_duplicates(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label", cosine: float = COSINE, tables: int = TABLES, scale: float = SCALE) -> DataFrame:
    """Link vectors of the same label whose cosine is ``cosine`` or more.

    Returns ``(id_column, n_links, component_id, kept)`` for every row: how many other rows
    it links with directly, the smallest id reachable over links, and whether that is its
    own. Nulls in the label or vector, zero vectors and non-finite components link with
    nothing, as do vectors of different lengths. Equal vectors are compared once and
    counted each; so are rows that repeat an id. Other columns are ignored.

    A pair that meets in several cells is counted in the first. Cells with many vectors are
    split into tiles, each compared as a matrix product, and report a count per vector and
    one edge to its group, never all pairs.
    """
    kind = vectors.schema[vector_column].dataType.simpleString()
    values = "float" if kind == "array<float>" else "double"
    code = np.float32 if values == "float" else np.float64
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"), F.col(vector_column).cast(f"array<{values}>").alias("v")
    ).withColumn("same", F.xxhash64("label", "v"))
    sound = F.col("label").isNotNull() & F.col("v").isNotNull() & F.exists("v", lambda x: x != 0)
    sound = sound & ~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    classes = common.stored(
        rows.where(F.coalesce(sound, F.lit(False)))
        .groupBy("same")
        .agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("weight"), F.first("v").alias("v"), F.xxhash64(F.first("label")).alias("salt"))
    )

    def file(batch: pa.RecordBatch) -> Iterator[dict]:
        same, weight, salt = (batch.column(k).to_numpy() for k in ("same", "weight", "salt"))
        lists = batch.column("v")
        sizes = np.diff(lists.offsets.to_numpy())
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            plain = np.stack([lists[i].values.to_numpy() for i in own.tolist()])
            unit = plain.astype(np.float64)
            unit /= np.abs(unit).max(1, keepdims=True)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            keys = cells(unit, salt[own].view(np.uint64), tables, scale)
            stored = pa.array([v.tobytes() for v in plain.astype(code)], pa.binary())
            known = pa.array([k.tobytes() for k in keys], pa.binary())
            for t in range(tables):
                for k in range(2):
                    yield {"cell": keys[:, t, k], "table": np.full(len(own), t, np.int32), "node": same[own], "weight": weight[own], "v": stored, "keys": known}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (cell, a, b), group in common.runs(batches, ["cell", "tile_a", "tile_b"]):
            node, weight, tile = (group[k].to_numpy() for k in ("node", "weight", "tile"))
            table = group["table"][0].as_py()
            v = np.frombuffer(b"".join(group["v"].to_pylist()), code).reshape(len(node), -1).astype(np.float64)
            v /= np.abs(v).max(1, keepdims=True)
            v /= np.linalg.norm(v, axis=1, keepdims=True)
            close = v @ v.T >= cosine
            np.fill_diagonal(close, False)
            if a != b:
                close &= tile[:, None] != tile[None]
            i, j = np.nonzero(close)
            if not len(i):
                continue
            keys = np.frombuffer(b"".join(group["keys"].to_pylist()), np.int64).reshape(len(node), tables, 2)
            new = ~_met_before(keys, i, j, table, cell)
            links = np.bincount(i[new], weight[j[new]], len(node)).astype(np.int64)
            rows_of = np.flatnonzero(np.concatenate([[True], i[1:] != i[:-1]]))
            label, moved = np.arange(len(node)), True
            while moved:
                lowest = label.copy()
                lowest[i[rows_of]] = np.minimum(label[i[rows_of]], np.minimum.reduceat(label[j], rows_of))
                lowest = lowest[lowest]
                moved = bool((lowest != label).any())
                label = lowest
            linked = i[rows_of]
            yield pa.RecordBatch.from_pydict({"node": node[linked], "links": links[linked], "to": node[label[linked]]})

    session.ship_package(vectors.sparkSession)
    filed = common.arrow_map(classes, file, "cell long, table int, node long, weight long, v binary, keys binary").dropDuplicates(["cell", "node"])
    order = ["cell", "tile_a", "tile_b"]
    found = common.stored(
        common.tiled(filed, ["cell"], "node", TILE)
        .repartition(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(compare, "node long, links long, to long")
    )
    ids = classes.select("same", "node", "weight")
    sums = ids.join(found.groupBy(F.col("node").alias("same")).agg(F.sum("links").alias("links")), "same", "left")
    edges = found.select("node", "to").distinct()
    edges = edges.join(ids.select(F.col("same").alias("node"), F.col("node").alias("a")), "node").join(ids.select(F.col("same").alias("to"), F.col("node").alias("b")), "to")
    groups = common.components(edges.select("a", "b")).withColumnRenamed("id", "node")
    summary = common.stored(
        sums.join(groups, "node", "left").select(
            "same", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "node").alias("component")
        )
    )
    component = F.coalesce("component", "id")
    return rows.select("id", "same").join(summary, "same", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept")
    )


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links of every row of ``embeddings``."""
    return near_duplicates(common.table(spark, folder, "embeddings"))
