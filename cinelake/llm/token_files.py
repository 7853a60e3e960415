"""Token ids in files that give fast access to short documents.

Documents lie in ascending order of their id. Each is compressed on its own with one zstd
dictionary, trained on serialised id arrays, so that a reader decompresses only what it
asks for. A file holds shards of some MiB: the compressed documents one after another,
their ids, an index of offsets and token counts, and the digest of the dictionary, which
is kept beside the shards. Parquet is the container, so any store that Spark writes to
works and lost tasks leave nothing behind.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake import session
from cinelake.llm import common, tokens

END = 2
SAMPLE_DOCS = 1000
SAMPLE_CHARS = 1 << 14
SAMPLE_TOKENS = 4096
DICTIONARY_BYTES = 1 << 16
SHARD_BYTES = 4 << 20
SHARD = "part int, shard int, before long, total long, doc_ids binary, offsets binary, counts binary, frames binary, dictionary string"


def train_dictionary(docs: DataFrame, id_column: str, text_column: str, folder: str | None, end: int) -> bytes:
    """A zstd dictionary of about ``SAMPLE_DOCS`` documents, chosen by the hash of their id.

    It only affects size. The driver receives at most twice as many documents, the first
    ``SAMPLE_CHARS`` characters of each, and uses their first ``SAMPLE_TOKENS`` ids.
    """
    share = SAMPLE_DOCS / max(docs.count(), SAMPLE_DOCS)
    chosen = docs.where(F.pmod(F.xxhash64(id_column), F.lit(1 << 31)) < int(share * (1 << 31)))
    rows = chosen.select(F.substring(text_column, 1, SAMPLE_CHARS).alias("t")).limit(2 * SAMPLE_DOCS).collect()
    arrays = [np.append(i, np.uint32(end))[:SAMPLE_TOKENS].tobytes() for i in tokens.vocabulary(folder).encode(r["t"] for r in rows)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, arrays).as_bytes()
    except zstandard.ZstdError:  # too few or too small samples: their plain content serves
        return b"".join(arrays)[:DICTIONARY_BYTES] or b"\0" * 8


def write(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text", folder: str | None = None, end: int = END) -> None:
    """Write the tokens of every whole text, each closed by ``end``, to a new folder.

    A null text reads as empty. Rows without an id are left out; rows that repeat an id are
    all written, next to each other. Other columns are ignored.
    """
    source = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    dictionary = train_dictionary(source, "id", "text", folder, end)
    digest = hashlib.sha256(dictionary).hexdigest()
    session.ship_package(docs.sparkSession)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = tokens.vocabulary(folder)
        press = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary), write_content_size=True)
        part, shard, before = TaskContext.get().partitionId(), 0, 0
        ids: list[int] = []
        frames: list[bytes] = []
        counts: list[int] = []

        def shard_row() -> pa.RecordBatch:
            offsets = np.cumsum([0, *map(len, frames)], dtype=np.int64)
            row = (part, shard, before, sum(counts), np.array(ids, np.int64).tobytes(), offsets.tobytes(), np.array(counts, np.int64).tobytes(), b"".join(frames), digest)
            return pa.RecordBatch.from_pydict({name.split()[0]: [value] for name, value in zip(SHARD.split(", "), row)}, schema=SHARD_ARROW)

        size = 0
        for batch in batches:
            for doc, found in zip(batch.column(0).to_pylist(), vocabulary.encode(batch.column(1).to_pylist())):
                frame = press.compress(np.append(found, np.uint32(end)).tobytes())
                ids.append(doc)
                frames.append(frame)
                counts.append(len(found) + 1)
                size += len(frame)
                if size >= SHARD_BYTES:
                    yield shard_row()
                    shard, before, size = shard + 1, before + sum(counts), 0
                    ids, frames, counts = [], [], []
        if frames:
            yield shard_row()

    source.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(shards, SHARD).write.option("compression", "none").parquet(f"{path}/shards")
    docs.sparkSession.createDataFrame([(digest, bytearray(dictionary))], "digest string, content binary").coalesce(1).write.parquet(f"{path}/dictionary")


SHARD_ARROW = pa.schema(
    [("part", pa.int32()), ("shard", pa.int32()), ("before", pa.int64()), ("total", pa.int64())]
    + [(k, pa.binary()) for k in ("doc_ids", "offsets", "counts", "frames")]
    + [("dictionary", pa.string())]
)


def document(row: dict, at: int, dictionary: bytes) -> np.ndarray:
    """The ids of one document of a shard, without reading the others."""
    offsets = np.frombuffer(row["offsets"], np.int64)
    if hashlib.sha256(dictionary).hexdigest() != row["dictionary"]:
        raise ValueError("the shard was written with another dictionary")
    plain = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    return np.frombuffer(plain.decompress(row["frames"][offsets[at] : offsets[at + 1]]), np.uint32)


def read(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document; ``start`` counts the ids of all documents before it."""
    held = {r["digest"]: bytes(r["content"]) for r in spark.read.parquet(f"{path}/dictionary").collect()}
    shards = spark.read.schema(SHARD).parquet(f"{path}/shards")
    totals = sorted((r["part"], r["n"]) for r in shards.groupBy("part").agg(F.sum("total").alias("n")).collect())  # one row per written file
    starts, total = {}, 0
    for part, n in totals:
        starts[part], total = total, total + n

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        for row in batch.to_pylist():
            plain = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(held[row["dictionary"]]))
            offsets, counts = np.frombuffer(row["offsets"], np.int64), np.frombuffer(row["counts"], np.int64)
            first = starts[row["part"]] + row["before"] + np.cumsum(counts) - counts
            for a in range(0, len(counts), 1000):
                b = min(a + 1000, len(counts))
                yield {
                    "doc_id": np.frombuffer(row["doc_ids"], np.int64)[a:b],
                    "start": first[a:b],
                    "n_tokens": counts[a:b],
                    "ids": pa.array([plain.decompress(row["frames"][offsets[i] : offsets[i + 1]]) for i in range(a, b)], pa.binary()),
                }

    return common.arrow_map(shards, run, "doc_id long, start long, n_tokens long, ids binary")


def written_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tokens of all ``documents`` to files and report each document as read back from them."""
    path = session.workspace(spark, "token-files")
    write(common.table(spark, folder, "documents"), path)
    return read(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
