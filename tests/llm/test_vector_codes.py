"""Codebooks, codes and errors equal a plain Lloyd in whole numbers."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from ratewise.llm import vector_codes


def plain(rows, parts=4, entries=256, rounds=4):
    """(code, error) of every vector, and the codebooks, by loops over all parts and entries."""
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows}
    width = len(next(iter(whole.values()))) // parts
    cut = lambda v, p: v[p * width:(p + 1) * width]
    books = [[cut(whole[i], p) for i in sorted(whole)[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda p, part: min((far(part, e), k) for k, e in enumerate(books[p]))
    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for v in whole.values():
                members.setdefault(nearest(p, cut(v, p))[1], []).append(cut(v, p))
            for k, own in members.items():
                books[p][k] = [sum(c) // len(own) for c in zip(*own)]
    best = {i: [nearest(p, cut(v, p)) for p in range(parts)] for i, v in whole.items()}
    return {i: (bytes(k for _, k in b), sum(d for d, _ in b)) for i, b in best.items()}, books


def codes(frame, book):
    return {r.vec_id: r.c and (bytes(r.c.code), r.c.error) for r in frame.select("vec_id", vector_codes.encode("embedding", book).alias("c")).collect()}


@pytest.mark.parametrize("count, members", [(400, 50), (30, 1 << 15)])
def test_equals_plain_lloyd(spark, monkeypatch, count, members):
    monkeypatch.setattr(vector_codes, "MEMBERS", members)
    rng = random.Random(3)
    rows = [(i * 7, [round(rng.gauss(0, 1), 3) for _ in range(8)]) for i in range(count)]
    rows += [(i, [0.5] * 8) for i in range(1, count, 7) if i % 7]  # many equal vectors
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, entry int").repartition(6)
    want, books = plain(rows)
    book = vector_codes.fit(frame)
    assert book.entries.tolist() == books
    assert codes(frame, book) == want


def test_unusable_vectors_take_no_part(spark):
    good = [(5, [1.0, 2.0, 3.0, 4.0]), (6, [1.0, 2.0, 3.5, 4.0]), (7, [-1.0, 0.0, 0.0, 1.0])]
    odd = [(1, None), (2, [1.0, None, 0.0, 0.0]), (3, [float("nan")] * 4), (4, [float("inf"), 0.0, 0.0, 0.0]), (8, [1.0]), (9, [1e30] * 4), (10, [])]
    frame = spark.createDataFrame(good + odd, "vec_id long, embedding array<float>")
    book, (want, _) = vector_codes.fit(frame), plain(good)
    assert codes(frame, book) == want | {i: None for i, _ in odd}
    nothing = vector_codes.fit(frame.where("vec_id < 4"))
    assert nothing.listed() == "" and set(codes(frame, nothing).values()) == {None}
    assert codes(frame.limit(0), book) == {}


def test_lengths_that_parts_do_not_divide(spark):
    rows = [(i, [float(i), 1.0, 0.5, -i / 2, 2.0]) for i in range(20)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    want, _ = plain([(i, v + [0.0] * 3) for i, v in rows])
    assert codes(frame, vector_codes.fit(frame)) == want


def test_large_numbers_are_compared_exactly():
    entries = np.array([[2**26, 0], [2**26 - 1, 0]])
    found, far = vector_codes.nearest(np.array([[2**26 - 1, 1], [-2**26, 0]]), entries)
    assert found.tolist() == [1, 1] and far.tolist() == [1, (2**27 - 1) ** 2]
