"""Steps that several operators share: Arrow maps, bounded filters, tiled groups and connected components."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake import session

FILTER_BITS = 1 << 27
_BITS_A_ROW = 1 << 15


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of an input folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def arrow_map(df: DataFrame, fn: Callable[[pa.RecordBatch], Iterator[dict[str, object]]], schema: str) -> DataFrame:
    """Apply ``fn`` to each Arrow batch; it yields the columns of output batches, named and ordered as in ``schema``."""
    session.ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                for columns in fn(batch):
                    yield pa.RecordBatch.from_pydict({k: v if isinstance(v, pa.Array) else pa.array(v) for k, v in columns.items()})

    return df.mapInArrow(run, schema)


def stored(df: DataFrame) -> DataFrame:
    """Keep a result in the cluster's shared checkpoint folder, so that later steps survive lost executors."""
    session.checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, path: str) -> DataFrame:
    """Keep a result as Parquet at ``path`` and read it back.

    A loop needs this rather than :func:`stored`: a checkpoint still carries what the optimizer
    inferred about the columns, and over many rounds that grows without bound.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def binary(parts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary column whose row i holds the bytes of ``parts`` up to item ``ends[i]``, from where row i - 1 stopped."""
    offsets = np.concatenate([[0], ends]).astype(np.int64) * parts.itemsize
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(parts))]).cast(pa.binary())


def membership_bits(df: DataFrame, column: str, bits: int = FILTER_BITS) -> np.ndarray:
    """A fixed-size bit table of the values of a long column, for dropping rows early.

    It holds every value and, as different values can share a bit, lets some others
    through; the join that follows is what decides. Its size never depends on the data.
    """
    place = F.pmod(F.col(column), F.lit(bits)) + 1
    rows = (
        df.select(F.bitmap_bucket_number(place).alias("b"), F.bitmap_bit_position(place).alias("p"))
        .groupBy("b")
        .agg(F.bitmap_construct_agg("p").alias("m"))
        .toArrow()
    )
    out = np.zeros(bits // 8, np.uint8)
    for bucket, mask in zip(rows.column("b").to_pylist(), rows.column("m").to_pylist()):
        at = (bucket - 1) * _BITS_A_ROW // 8
        out[at : at + len(mask)] = np.frombuffer(mask, np.uint8)
    return out


def may_contain(table_bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which signed 64-bit values the bit table may hold."""
    place = np.mod(values, np.int64(len(table_bits) * 8))
    return (table_bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def tiled(df: DataFrame, keys: list[str], item: str, size: int) -> DataFrame:
    """Split large groups into pairs of tiles so that no task holds more than about ``2 * size`` rows of a group.

    Each group's rows are dealt by ``item`` into tiles of about ``size`` rows. A row is
    repeated once for each tile that its own must be compared with, so every pair of rows
    meets: in ``tile_a = tile_b`` for one tile, else in the group of its two tiles, where
    ``tile`` tells the sides apart. Groups of one row have no pairs and are left out.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*keys, F.ceil(F.col("n") / F.lit(size)).cast("int").alias("tiles"))
    own = df.join(counts, keys).withColumn("tile", F.pmod(F.xxhash64(item), F.col("tiles")).cast("int"))
    return (
        own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumn("tile_a", F.least("tile", "other"))
        .withColumn("tile_b", F.greatest("tile", "other"))
        .drop("tiles", "other")
    )


def merged_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edges ``(a, b)`` of one partition as ``(smallest node, node)`` for every node of each of its components."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    edges = pa.Table.from_batches(held)
    nodes, at = np.unique(np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]), return_inverse=True)
    i, j = np.split(at, 2)
    label = np.arange(len(nodes))
    while len(i):
        x, y = label[i], label[j]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label != label[label]).any():
            label = label[label]
        left = label[i] != label[j]
        i, j = i[left], j[left]
    yield pa.RecordBatch.from_pydict({"a": nodes[label], "b": nodes})


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(id, component)`` for every node of an undirected graph; component is its smallest node.

    Every partition first joins its own edges, which settles a graph small enough for adaptive
    execution to keep in one. Otherwise each round hangs a node below its smallest neighbour,
    follows those choices up to the top by doubling the steps, and contracts the graph to the
    tops. Every top was smaller than all its neighbours, so at least half of the nodes vanish
    in a round. Nodes, edges and labels stay distributed.
    """
    session.ship_package(edges.sparkSession)
    session.checkpoint_dir(edges.sparkSession)
    folder, count = session.workspace(edges.sparkSession, "components"), itertools.count()

    def keep(df: DataFrame) -> DataFrame:
        return written(df, f"{folder}/{next(count)}")

    distinct = edges.where(F.col(a) != F.col(b)).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()
    links = keep(distinct.mapInArrow(merged_locally, "a long, b long"))
    if len(links.inputFiles()) <= 1:  # one partition saw all edges
        return links.select(F.col("b").alias("id"), F.col("a").alias("component"))
    links = links.where("a != b")
    labels: DataFrame | None = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        step = keep(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("to")))
        climbing = True
        while climbing:
            up = step.select(F.col("id").alias("to"), F.col("to").alias("top"))
            higher = keep(step.join(up, "to").select("id", F.col("top").alias("to"), (F.col("top") != F.col("to")).alias("moved")))
            climbing = not higher.where("moved").isEmpty()
            step = higher.drop("moved")
        if labels is None:
            labels = step.select("id", F.col("to").alias("component"))
        else:
            labels = labels.join(step.withColumnRenamed("id", "component"), "component", "left").select(
                "id", F.coalesce("to", "component").alias("component")
            )
        labels = keep(labels)
        moved = links.join(step.select(F.col("id").alias("a"), F.col("to").alias("x")), "a").join(
            step.select(F.col("id").alias("b"), F.col("to").alias("y")), "b"
        )
        links = keep(moved.where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    if labels is None:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return labels


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[tuple, pa.Table]]:
    """The rows of each key, from batches sorted by key."""
    held: list[pa.RecordBatch] = []
    last: tuple | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        new = np.zeros(batch.num_rows, bool)
        new[0] = True
        for c in columns:
            new[1:] |= c[1:] != c[:-1]
        starts = np.flatnonzero(new)
        for a, b in zip(starts, [*starts[1:], batch.num_rows]):
            key = tuple(int(c[a]) for c in columns)
            if key != last and held:
                yield last, pa.Table.from_batches(held)
                held = []
            last = key
            held.append(batch.slice(a, b - a))
    if held:
        yield last, pa.Table.from_batches(held)


def new_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added while the table has such a column in any case."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def ascii_lower(column: Column | str) -> Column:
    """A-Z read as a-z; all other characters stay."""
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
