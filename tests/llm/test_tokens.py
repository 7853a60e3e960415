"""Token ids against the libraries that define them, and the way back to the text."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from cinelake.llm import bpe_tree, tokens

ODD = [
    None, "", " ", "\n\n  x", "a\xa0\n\n b", "x\u2003  y\u3000\n z", "q\u2028\u2029 \n z\x85  w", "it's we'll 'S", "  \t\t", "tab\tab\r\n\r\n", "123 45abc !!?",
    "Ünï çödé 漢字 and 🎉🎉 x", "<|endoftext|> in a text", "a" * 9000, " " * 9000 + "b", ("ab " * 3000) + "\n", "\x1c\x1d z\x85 q", "é x",
]


def random_texts(n):
    rng = random.Random(5)
    signs = ["a", "B", "\u00e9", " ", " ", "\n", "\t", "\xa0", "\u2003", "1", "'s", "the", "!", "\u6f22", "\x0b", "\x85", "\r"]
    return ["".join(rng.choice(signs) for _ in range(rng.randrange(60))) for _ in range(n)]


@pytest.fixture(scope="module")
def expected():
    texts = ODD + random_texts(2000)
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    t.encode_special_tokens = True
    return texts, [e.ids for e in t.encode_batch([x or "" for x in texts], add_special_tokens=False)]


def test_ranks_give_the_ids_of_the_library(expected):
    texts, ids = expected
    made = [i.tolist() for i in tokens.vocabulary().encode(texts)]
    assert made == ids


@pytest.mark.parametrize("leaf", [1, 7, 4096])
def test_any_tree_gives_the_same_ids(expected, leaf, monkeypatch):
    texts, ids = expected
    monkeypatch.setattr(bpe_tree, "LEAF", leaf)
    encoder = tokens.vocabulary().encoder
    for text, own in zip(texts[:600], ids):
        if leaf > 1 or len(text or "") < 100:
            assert [i for w in bpe_tree.reduce(text or "").windows() for i in encoder.encode_ordinary(w)] == own


def test_round_trip(spark, expected):
    texts, ids = expected
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = bpe_tree.decode(bpe_tree.encode(df), "ids_").orderBy("doc_id").collect()
    for row, text, own in zip(rows, texts, ids, strict=True):
        assert row.ids == "kept" and row.n_tokens == len(own)
        assert np.frombuffer(row.ids_, np.uint32).tolist() == own and bytes(row.decoded).decode() == (text or "")


def test_very_long_blanks():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [" " * 2_000_000, "a" + " " * 1_500_000 + "b", "x\n" + "\n \t\u3000" * 4000 + "1", ("a" + " " * 10_000) * 3]
    for text, ids in zip(texts, tokens.vocabulary().encode(texts)):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
