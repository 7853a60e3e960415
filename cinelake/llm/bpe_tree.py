"""Byte-level BPE encoding as a reduction over halves of a text, and its inverse.

A text is halved until its pieces are short. A piece is settled between the first and the
last place where white space follows another character: no token spans such a place,
whatever stands around it. Joining two neighbours encodes the window between the last such
place of the left one and the first of the right one. Where a side has none, the window
grows over it, until a later join closes it. Joining is associative, so any grouping of the
pieces gives the same tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm import common, tokens

LEAF = 4096
NONE = np.zeros(0, np.uint32)


@dataclass(frozen=True)
class Node:
    """A stretch of text: open text on the left, settled windows, open text on the right.

    ``settled`` is None while no safe place was found; then ``left`` is the whole stretch.
    """

    left: str
    settled: tuple[str, ...] | None = None
    right: str = ""

    def __add__(self, other: Node) -> Node:
        if self.settled is None and other.settled is None:
            return leaf(self.left + other.left)
        if self.settled is None:
            return Node(self.left + other.left, other.settled, other.right)
        if other.settled is None:
            return Node(self.left, self.settled, self.right + other.left)
        return Node(self.left, (*self.settled, self.right + other.left, *other.settled), other.right)

    def windows(self) -> list[str]:
        """Texts whose tokens, one after another, are those of the whole stretch."""
        return [w for w in (self.left, *(self.settled or ()), self.right) if w]


def leaf(text: str) -> Node:
    """A piece, settled between its first and last safe place."""
    first, last = tokens.CUT.search(text), tokens.LAST_CUT.search(text)
    if not first:
        return Node(text)
    a, b = first.start(), last.start()
    return Node(text[:a], (text[a:b],) if b > a else (), text[b:])


def reduce(text: str) -> Node:
    """Halve a text down to its leaves and join them again."""
    if len(text) <= LEAF:
        return leaf(text)
    middle = len(text) // 2
    return reduce(text[:middle]) + reduce(text[middle:])


def encode(df: DataFrame, text_column: str = "text", folder: str | None = None) -> DataFrame:
    """Add ``ids``, the token ids of each whole text as little-endian 32-bit integers, and ``n_tokens``.

    A null text reads as empty and has no tokens. All other columns stay; where one is
    already named ``ids`` or ``n_tokens``, the new one gets a trailing underscore.
    """
    ids, count = common.new_name(df, "ids"), common.new_name(df, "n_tokens")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        vocabulary = tokens.vocabulary(folder)
        column = batch.column(batch.schema.get_field_index(text_column))
        made = [np.concatenate([*vocabulary.encode(reduce(t or "").windows()), NONE]) for t in column.to_pylist()]
        yield {
            **dict(zip(batch.schema.names, batch.columns)),
            ids: pa.array([m.tobytes() for m in made], pa.binary()),
            count: np.array([len(m) for m in made]),
        }

    return common.arrow_map(df, run, f"{schema}, `{ids}` binary, `{count}` long")


def decode(df: DataFrame, ids_column: str = "ids", folder: str | None = None) -> DataFrame:
    """Add ``decoded``, the bytes of the tokens in ``ids_column``; null ids give no bytes."""
    name = common.new_name(df, "decoded")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        vocabulary = tokens.vocabulary(folder)
        column = batch.column(batch.schema.get_field_index(ids_column))
        texts = [vocabulary.decode(np.frombuffer(i or b"", np.uint32)).tobytes() for i in column.to_pylist()]
        yield {**dict(zip(batch.schema.names, batch.columns)), name: pa.array(texts, pa.binary())}

    return common.arrow_map(df, run, f"{schema}, `{name}` binary")


def round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every row of ``documents``, with digests of the ids and of the text decoded from them."""
    coded = decode(encode(common.table(spark, folder, "documents").select("doc_id", "text")).drop("text"))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
