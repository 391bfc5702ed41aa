"""The forest finds nine in ten of the true nearest vectors, with exact scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ratewise.llm import prefix_forest


def test_recall_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(prefix_forest, "BLOCK_ROWS", 1500)
    random = np.random.default_rng(3)
    data = random.normal(size=(4000, 32)) * random.uniform(0.5, 1.5, (4000, 1))
    data[100:400] = data[100]  # one very common vector
    rows = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(data)], "vec_id long, embedding array<double>, score int")
    found = prefix_forest.nearest(rows, F.col("vec_id") % 20 == 0).collect()
    assert len(found) == 200 * 20
    hits = 0
    for q in range(0, 4000, 20):
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        scores = data @ data[q]
        scores[q] = -np.inf
        least = np.sort(scores)[-20]
        hits += sum(scores[r.vec_id] >= least - 1e-9 for r in own)
        assert np.allclose([r.score for r in own], scores[[r.vec_id for r in own]])
        assert [(-r.score, r.vec_id) for r in own] == sorted((-r.score, r.vec_id) for r in own)
    assert hits >= 0.9 * len(found)


def test_odd_vectors_take_no_part(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, None), (3, [0.0, 0.0]), (4, [nan, 1.0]), (5, [None, 1.0]), (6, [float("inf"), 1.0]), (7, [1.0]), (20, [2.0, 0.0]), (20, [2.0, 0.0]), (None, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    asked = F.col("vec_id") % 20 == 0
    found = [tuple(r) for r in prefix_forest.nearest(table, asked).orderBy("query_id", "rank").collect()]
    assert found == [(0, 1, 20, 2.0), (0, 2, 1, 1.0), (20, 1, 0, 2.0), (20, 2, 1, 2.0)]
    assert prefix_forest.nearest(table.limit(0), asked).count() == 0


def test_small_tables_give_all_wanted(spark):
    data = np.random.default_rng(5).normal(size=(30, 16))
    for size in (10, 30):
        rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data[:size])], "vec_id long, embedding array<double>")
        found = prefix_forest.nearest(rows, F.lit(True)).groupBy("query_id").count().collect()
        assert [r["count"] for r in found] == [min(20, size - 1)] * size
