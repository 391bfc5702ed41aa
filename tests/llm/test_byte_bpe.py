"""Ids equal those of the tiktoken library, and decoding gives the text back."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

from ratewise.llm.byte_bpe import Encoder, decode, encode, serialize
from ratewise.llm.byte_bpe import SPLIT
from ratewise.llm.lattice import read_ranks

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR holds no rank file")


def library():
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=read_ranks(PATH), special_tokens={})


def test_every_character_splits_and_encodes_as_in_the_library():
    ranks = read_ranks(PATH)
    own, other = Encoder(serialize(ranks), ranks), library()
    rng = random.Random(1)
    texts = ["".join(f"a{chr(c)} {chr(c)}1{chr(c)}\n" for c in range(low, low + 256) if not 0xD800 <= c < 0xE000) for low in range(0, 0x20000, 256)]
    texts += ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(0x1F600, 0x1F640), 0x20, 0x0A, 0xE9, 0x4E2D])) for _ in range(200)) for _ in range(300)]
    texts += ["<|endoftext|> don't", " " * 3000 + "x", "ab" * 20000, "́   x"]
    wrong = [t for t in texts if own.encode(t).tolist() != other.encode_ordinary(t)]
    assert not wrong, repr(wrong[0][:200])


def test_round_trip_with_odd_rows(spark):
    texts = [None, "", "Hello, naïve wörld 😀", "x" * 100000, "a\x00b\r\n", "same", "same"]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = decode(encode(docs, PATH), PATH).orderBy("doc_id").collect()
    assert [bytes(r.decoded).decode() for r in rows] == [t or "" for t in texts]
    assert [r.ids for r in rows] == [library().encode_ordinary(t or "") for t in texts]
    assert decode(encode(docs.limit(0), PATH), PATH).count() == 0
