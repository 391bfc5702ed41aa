"""Rearranged texts equal a direct computation and are restored exactly."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from ratewise.llm import fill_middle

TEXTS = [None, "", "a", "Hello, wörld 12", "  tabs\tand\nlines ", "holds <S> a mark", "ends with <", "<P", "é😀z" * 50, "ab " * 20000, "q" * 70000 + "! end", "1" * 5000, "x<S", "M>", "同じ same 同じ"]


def direct(key, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    n, digest = len(units), hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_a_direct_computation(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], 0) for i in range(12 * len(TEXTS))]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, n int").repartition(3)
    found = docs.select("doc_id", "text", fill_middle.rearranged("text", "doc_id").alias("r")).select(
        "*", fill_middle.restored("r.output", "r.form").alias("back")).collect()
    assert len(found) == len(rows) + 3
    assert {r.r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert tuple(r.r) == direct(r.doc_id, r.text)
        assert r.back == (r.text or "")


def test_no_rows_and_no_id(spark):
    docs = spark.createDataFrame([(None, "some words here")], "doc_id long, text string")
    assert tuple(docs.select(fill_middle.rearranged("text", "doc_id").alias("r")).first().r) == direct("", "some words here")
    assert docs.limit(0).select(fill_middle.rearranged("text", "doc_id")).count() == 0


@pytest.mark.parametrize("steps", [[1] * 5000, [6, 1] * 4000, [1, 1, 90000, 1, 1] * 30, [0], []])
def test_rank_index_is_exact(steps):
    rng = np.random.default_rng(2)
    offsets = np.cumsum([0, *rng.permutation(np.array(steps, dtype=np.int64))]).astype(np.int64)
    index = fill_middle.RankIndex(offsets)
    assert (index[np.arange(len(offsets))] == offsets).all()
    assert index.residuals.dtype == np.int8
    if len(set(steps)) == 1 and len(steps) > 1:
        assert len(index.first) == -(-len(offsets) // fill_middle.LONGEST)
