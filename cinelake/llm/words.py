"""Words and word hashes of whole Arrow batches, computed on their bytes with numpy.

A word is a run of bytes other than space and the controls 0x09 to 0x0D. Both are
single bytes in UTF-8, so cutting bytes cuts text correctly, and a batch needs no
Python loop over its documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SLICE_DOCS = 1 << 12

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_rng = np.random.default_rng(20240229)
_BYTE_CODE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_CODE_LOWER = _BYTE_CODE[LOWER]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}


def _power(base: np.uint64, name: str, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    have = _powers.get(name)
    if have is None or len(have) < n:
        size = max(n, SLICE_BYTES)
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        have = _powers[name] = np.multiply.accumulate(steps)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@dataclass
class Slice:
    """Consecutive documents of a batch: their bytes and the words in them.

    ``first`` is the batch row of the first document; ``offsets`` has one entry more
    than there are documents. ``starts``, ``ends`` and ``doc`` have one entry per word.
    """

    first: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    doc: np.ndarray

    @property
    def n_docs(self) -> int:
        return len(self.offsets) - 1

    def word_counts(self) -> np.ndarray:
        return np.bincount(self.doc, minlength=self.n_docs)

    def hashes(self, lower: bool = True) -> np.ndarray:
        """A 64-bit hash per word, with A-Z read as a-z if ``lower``."""
        return range_hashes(self.data, self.starts, self.ends, lower)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and document of every line; an empty document has one empty line."""
        breaks = np.flatnonzero(self.data == 0x0A)
        starts = np.sort(np.concatenate([self.offsets[:-1], breaks + 1]), kind="stable")
        doc = np.searchsorted(self.offsets[1:], breaks, "right")
        doc = np.sort(np.concatenate([np.arange(self.n_docs), doc]), kind="stable")
        ends = np.sort(np.concatenate([self.offsets[1:], breaks]), kind="stable")
        return starts, ends, doc

    def per_doc(self, marked: np.ndarray) -> np.ndarray:
        """How many bytes of each document are marked."""
        total = np.concatenate([[0], np.cumsum(marked)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to its end."""
    return mix(span_hashes(running_hash((_BYTE_CODE_LOWER if lower else _BYTE_CODE)[data]), starts, ends))


def running_hash(values: np.ndarray) -> np.ndarray:
    """A polynomial of all values before each place, from which ``span_hashes`` takes any stretch."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, "base", len(values)), out=total[1:])
    return total


def span_hashes(total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Equal for stretches of equal values."""
    return (total[ends] - total[starts]) * _power(_INVERSE, "inverse", len(total))[starts]


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the n + 1 offsets of its rows; null reads as empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), at


def cut(at: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of at most ``SLICE_DOCS`` rows and about ``limit`` bytes; a longer document is a range of its own."""
    row, n = 0, len(at) - 1
    while row < n:
        end = max(row + 1, int(np.searchsorted(at, at[row] + limit, "right")) - 1)
        end = min(end, n, row + SLICE_DOCS)
        yield row, end
        row = end


def slices(column: pa.Array, separators: np.ndarray = IS_SPACE, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """The words of every document of a text column, a slice of whole documents at a time.

    ``separators`` marks the bytes that are not part of a word.
    """
    data, at = text_buffers(column)
    for a, b in cut(at, limit):
        own, offsets = data[at[a] : at[b]], at[a : b + 1] - at[a]
        inside = np.zeros(len(own) + 2, bool)
        inside[1:-1] = ~separators[own]
        edge = np.zeros(len(own) + 1, bool)
        edge[offsets] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        yield Slice(a, own, offsets, starts, ends, np.searchsorted(offsets, starts, "right") - 1)


def shingles(hashes: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and how many each document has.

    A document with fewer words, but at least one, has its whole word sequence as one shingle.
    """
    n = len(hashes)
    first = np.concatenate([[0], np.cumsum(counts)])[:-1]
    made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    where = np.repeat(first - np.concatenate([[0], np.cumsum(made)])[:-1], made) + np.arange(made.sum())
    left = np.repeat(np.minimum(counts, width), made)
    out = np.zeros(len(where), np.uint64)
    for k in range(width):
        use = left > k
        out = (out + np.where(use, hashes[np.minimum(where + k, max(n - 1, 0))] if n else 0, np.uint64(k + 1))) * _BASE
        out ^= out >> np.uint64(29)
    return mix(out), made
