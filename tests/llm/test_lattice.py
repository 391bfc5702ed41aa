"""Lattice scores equal sums over every segmentation, and base scores a direct count."""

from __future__ import annotations

import base64
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.llm import lattice
from ratewise.llm.words import SPACED, hash_words, text_buffer
import pyarrow as pa

PIECES = [bytes([i]) for i in range(256)] + [b" a", b"ab", b" ab", b"ba", b"abab", "é".encode()]


def ways(text: bytes, chance: dict[bytes, float]) -> float:
    if not text:
        return 1.0
    return sum(chance[text[:n]] * ways(text[n:], chance) for n in range(1, len(text) + 1) if text[:n] in chance)


def cuts(text: bytes):
    """Every way to cut ``text`` into pieces."""
    if not text:
        yield []
    for n in range(1, len(text) + 1):
        if text[:n] in PIECES:
            yield from ([text[:n], *rest] for rest in cuts(text[n:]))


def test_forward_recursion_sums_all_segmentations():
    chance = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)))
    chance /= sum(c for p, c in zip(PIECES, chance) if p == p.lower())  # capitals never occur
    model = lattice.Lattice(PIECES, chance)
    column = pa.array(["Abab é baba", "x abaabab"])
    words = hash_words(column, SPACED)
    got = model.log_probability(text_buffer(column)[0], words.starts, words.ends)
    want = [math.log(ways(b" " + w.lower().encode(), dict(zip(PIECES, chance)))) for w in "Abab é baba x abaabab".split()]
    assert np.allclose(got, want)


@pytest.fixture
def ranks(tmp_path):
    path = tmp_path / "pieces.tiktoken"
    path.write_bytes(b"".join(base64.b64encode(p) + b" %d\n" % i for i, p in enumerate(PIECES)))
    return str(path)


def test_base_scores_equal_a_direct_count(spark, ranks, monkeypatch):
    docs = [(0, "ab AB ba"), (1, "é ab\tab"), (2, None), (3, ""), (4, "new Words, ab"), (5, "ab " * 3000), (6, "a" * 5000), (7, "ba ba"), (7, "ba ba")]
    monkeypatch.setattr(lattice, "BLOCK_BYTES", 4000)
    learned = F.col("doc_id") != 4
    found = lattice.score_texts(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, block int"), learned, ranks).collect()
    tokens = lambda t: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None]
    count = Counter(w for i, t in docs if i != 4 for w in tokens(t))
    total, distinct = sum(count.values()), len(count)
    want = sorted((i, len(tokens(t)), sum(w in count for w in tokens(t)),
                   round(sum(math.log10((count[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in tokens(t)), 6)) for i, t in docs)
    assert sorted((r.id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found) == want
    assert all(r.train_tokens == total and math.isfinite(r.score) and r.score < 0 for r in found)


def test_scores_sum_all_segmentations(spark, ranks):
    docs = spark.createDataFrame([(1, "ab ab abab"), (2, "ba ab"), (3, "AB baab")], "doc_id long, text string")
    found = {r.id: r.score for r in lattice.score_texts(docs, F.col("doc_id") < 3, ranks).collect()}
    seen, total, s = Counter(["ab"] * 3 + ["abab", "ba"]), 7, lattice.SMOOTHING  # five words and two ends
    fit = [p for p in PIECES if p == p.lower()]
    weight = {p: 1 / (i + 1) for i, p in enumerate(PIECES) if p in fit}
    for _ in range(lattice.ROUNDS):
        chance = {p: w / sum(weight.values()) for p, w in weight.items()}
        weight = dict.fromkeys(fit, s)
        for word, times in seen.items():
            every = list(cuts(b" " + word.encode()))
            likely = [math.prod(chance[p] for p in cut) for cut in every]
            for cut, one in zip(every, likely):
                for p in cut:
                    weight[p] += times * one / sum(likely)
    chance = {p: w / sum(weight.values()) for p, w in weight.items()}
    end = (2 + s) / (total + 2 * s)
    word = lambda w: (1 - end) * ways(b" " + w.encode(), chance)
    for number, words in {1: ["ab", "ab", "abab"], 2: ["ba", "ab"], 3: ["ab", "baab"]}.items():
        assert math.isclose(found[number], math.log10(end * math.prod(map(word, words))), rel_tol=1e-9)


def test_no_rows_and_no_training_rows(spark, ranks):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert lattice.score_texts(none, F.lit(True), ranks).count() == 0
    one = lattice.score_texts(spark.createDataFrame([(1, "ab")], "doc_id long, text string"), F.lit(False), ranks).first()
    assert (one.n_tokens, one.n_known, one.train_tokens) == (2, 0, 0)
