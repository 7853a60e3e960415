"""A byte-level BPE vocabulary, and where a text may be cut without changing its tokens."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import regex
import tiktoken

RANKS = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The split pattern never puts white space after another character in one piece.
CUT = regex.compile(r"(?<=\S)(?=\s)")
LAST_CUT = regex.compile(r"(?r)(?<=\S)(?=\s)")
#: So many blanks in a row are encoded apart: the encoder's own search for pieces overflows its stack on them.
LONG_BLANK = regex.compile(r"\p{White_Space}{10000,}+")


class Vocabulary:
    """A rank file with its encoder and the bytes of its tokens."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoder = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The token ids of each text; null reads as empty."""
        for text in texts:
            yield np.array(self._ids(text or ""), np.uint32)

    def _ids(self, text: str) -> list[int]:
        at, ids = 0, []
        for blank in LONG_BLANK.finditer(text):
            # The split pattern leaves the last blank to what follows and takes all others as one piece.
            end = blank.end() - (blank.end() < len(text))
            ids += self.encoder.encode_ordinary(text[at : blank.start()])
            ids += self.encoder._encode_single_piece(text[blank.start() : end])
            at = end
        return ids + self.encoder.encode_ordinary(text[at:])

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of the tokens, one after another."""
        sizes = self.sizes[ids]
        until = np.cumsum(sizes)
        return self.bytes[np.repeat(self.starts[ids] - until + sizes, sizes) + np.arange(until[-1] if len(until) else 0)]


@lru_cache(2)
def _load(path: str) -> Vocabulary:
    return Vocabulary(path)


def vocabulary(folder: str | None = None, name: str = RANKS) -> Vocabulary:
    """The rank file ``name`` of a folder, loaded once per process; ``TOKENIZER_DIR`` names the folder unless given."""
    return _load(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
