"""Pack documents into as few fixed-length token sequences as possible.

How many pieces there are of each length is all that the search needs, and there are at
most ``capacity`` lengths, so the plan is made once on that histogram and applied to any
number of documents by their rank among pieces of the same length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm import common, tokens

CAPACITY = 1024
END = 2
BUCKETS = 1024


def completion(space: int, left: Counter) -> tuple[int, ...]:
    """Lengths, largest first, that fill ``space`` with the least waste.

    The incumbent is the best fit: again and again the largest length that still fits.
    The search then branches on the next length, largest first, so fillings that others
    dominate (by having a longer piece in place of shorter ones) come last, and cuts a
    branch when even the sums that its lengths can reach waste no less.
    """
    sizes = sorted((s for s in left if left[s] > 0 and s <= space), reverse=True)
    best: tuple[int, ...] = ()
    room = space
    for s in sizes:
        take = min(left[s], room // s)
        best += (s,) * take
        room -= take * s
    if not room or not sizes:
        return best
    mask = (1 << (space + 1)) - 1
    reach = [1] * (len(sizes) + 1)  # bit k: the lengths from here on may sum to k
    for i in range(len(sizes) - 1, -1, -1):
        sums, times, step = reach[i + 1], left[sizes[i]], 1
        while times > 0 and step * sizes[i] <= space:
            use = min(step, times)
            sums |= (sums << (use * sizes[i])) & mask
            times, step = times - use, step * 2
        reach[i] = sums
    least = space - reach[0].bit_length() + 1
    todo: list[tuple[int, int, tuple[int, ...]]] = [(0, space, ())]
    while todo and room > least:
        i, free, taken = todo.pop()
        if free < room:
            best, room = taken, free
        if i == len(sizes) or free - (reach[i] & ((1 << (free + 1)) - 1)).bit_length() + 1 >= room:
            continue
        most = min(left[sizes[i]], free // sizes[i])
        todo += [(i + 1, free - k * sizes[i], taken + (sizes[i],) * k) for k in range(most + 1)]
    return best


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """``(times, lengths)``: how many sequences to fill with which pieces, largest pieces first."""
    left, out = Counter(counts), []
    while left:
        largest = max(left)
        left[largest] -= 1
        lengths = (largest, *completion(capacity - largest, left))
        left[largest] += 1
        need = Counter(lengths)
        times = min(left[s] // n for s, n in need.items())
        for s, n in need.items():
            left[s] -= times * n
            if not left[s]:
                del left[s]
        out.append((times, lengths))
    return out


def _slots(made: list[tuple[int, tuple[int, ...]]]) -> dict[int, tuple[np.ndarray, ...]]:
    """For each length, by rank range: where it ends, its first sequence, pieces per sequence, and the first offset."""
    rows: dict[int, list[tuple[int, int, int, int]]] = {}
    sequence = 0
    for times, lengths in made:
        at = 0
        for s, n in Counter(lengths).items():
            own = rows.setdefault(s, [])
            own.append(((own[-1][0] if own else 0) + times * n, sequence, n, at))
            at += s * n
        sequence += times
    return {s: tuple(np.array(c, np.int64) for c in zip(*own)) for s, own in rows.items()}


def pack(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", capacity: int = CAPACITY, end: int = END, folder: str | None = None) -> DataFrame:
    """Place every document's tokens, closed by ``end``, into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``id_column``, ``piece``, ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit integers),
    ``sequence_id`` and ``offset``. Only documents longer than a sequence are cut, and only
    their first piece may be shorter than one. A null or empty text is a document of one
    end token; rows that repeat an id are packed each on its own; other columns are ignored.
    """

    def cut(batch: pa.RecordBatch) -> Iterator[dict]:
        vocabulary = tokens.vocabulary(folder)
        rows: list[tuple[int, int, int, int, int]] = []
        for i, ids in enumerate(vocabulary.encode(batch.column(1).to_pylist())):
            data, total = np.append(ids, np.uint32(end)).tobytes(), len(ids) + 1
            until, start = (total - 1) % capacity + 1, 0
            for piece in range(-(-total // capacity)):
                rows.append((i, piece, start, until - start, zlib.crc32(data[4 * start : 4 * until])))
                start, until = until, until + capacity
        doc, piece, start, length, crc = np.array(rows, np.int64).T
        yield {"id": batch.column(0).take(pa.array(doc)), "piece": piece.astype(np.int32), "start": start, "length": length, "crc": crc}

    kind = docs.schema[id_column].dataType.simpleString()
    source = docs.select(id_column, F.col(text_column).cast("string"))
    pieces = common.stored(
        common.arrow_map(source, cut, f"id {kind}, piece int, start long, length long, crc long").withColumn(
            "bucket", F.pmod(F.xxhash64("id", "piece"), F.lit(BUCKETS)).cast("int")
        )
    )
    counts = pieces.groupBy("length", "bucket").agg(F.count(F.lit(1)).alias("n"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = _slots(plan(histogram, capacity))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    first = counts.select("length", "bucket", F.coalesce(before, F.lit(0)).alias("first"))
    own = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("id", "piece")) - 1
    ranked = pieces.withColumn("own", own).join(first, ["length", "bucket"]).select("id", "piece", "start", "length", "crc", (F.col("own") + F.col("first")).alias("rank"))

    def place(batch: pa.RecordBatch) -> Iterator[dict]:
        length, rank = (batch.column(k).to_numpy() for k in ("length", "rank"))
        sequence, offset = np.empty(len(rank), np.int64), np.empty(len(rank), np.int64)
        order = np.argsort(length, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(length[order])) + 1):
            until, base, times, at = slots[int(length[rows[0]])]
            k = np.searchsorted(until, rank[rows], "right")
            inside = rank[rows] - np.where(k > 0, until[k - 1], 0)
            sequence[rows] = base[k] + inside // times[k]
            offset[rows] = at[k] + inside % times[k] * length[rows]
        columns = dict(zip(batch.schema.names, batch.columns))
        yield {k: columns[k] for k in ("id", "piece", "start", "length", "crc")} | {"sequence_id": sequence, "offset": offset}

    return common.arrow_map(ranked, place, f"id {kind}, piece int, start long, length long, crc long, sequence_id long, offset long").select(
        F.col("id").alias(id_column), "piece", "start", "length", F.col("crc").alias("ids_crc32"), "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of ``documents`` packed into sequences of 1,024 tokens."""
    return pack(common.table(spark, folder, "documents"))
