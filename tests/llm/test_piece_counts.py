"""Counted pieces equal those that longest match really cuts."""

from __future__ import annotations

import base64
import random

from ratewise.llm.piece_counts import Automaton, count_tokens


def greedy(word: bytes, pieces: set[bytes], mark: bytes) -> int:
    count = at = 0
    while at < len(word):
        fits = [n for n in range(1, len(word) - at + 1) if (mark if at else b"") + word[at:at + n] in pieces]
        if not fits:
            return 1
        at += fits[-1]
        count += 1
    return count


def test_counts_equal_longest_match():
    rng = random.Random(4)
    text = lambda n: bytes(rng.choice(b"abc") for _ in range(n))
    for mark in (b"", b"##"):
        for _ in range(60):
            pieces = {text(rng.randint(1, 5)) for _ in range(12)} | ({mark + text(rng.randint(1, 4)) for _ in range(12)} if mark else set())
            automaton = Automaton(pieces, mark)
            for _ in range(60):
                word = text(rng.randint(0, 14))
                assert automaton.count(word) == greedy(word, pieces, mark), (word, pieces)


def test_odd_rows(spark, tmp_path):
    pieces = [bytes([i]) for i in range(256)] + [b" ab", b"ab", b"abab"]
    path = tmp_path / "pieces.tiktoken"
    path.write_bytes(b"".join(base64.b64encode(p) + b" %d\n" % i for i, p in enumerate(pieces)))
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "abab ab"), (3, "abab ab"), (4, "é"), (5, "ab" * 50001)], "n_tokens long, text string")
    assert sorted(r.n_tokens for r in count_tokens(docs, str(path)).collect()) == [0, 0, 2, 2, 2, 25001]
    assert count_tokens(docs.limit(0), str(path)).count() == 0
