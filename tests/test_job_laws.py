"""Jobs without a fixed output, checked against the laws they promise and
against brute-force computations, on the sf0.01 tables."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.operators import ratings as R
from ratewise.plans import (
    basket_jobs,
    lines_jobs,
    ratings_jobs,
    spend_jobs,
    text_jobs,
)
from ratewise.tables import read_table


def _valid(spark, d):
    return R.valid_ratings(read_table(spark, d, "ratings"))


def test_profile_approx_within_bounds(spark, sf001):
    exact = ratings_jobs.ratings_profile(spark, sf001).first()
    approx = ratings_jobs.ratings_profile_approx(spark, sf001).first()
    assert approx["n_ratings"] == exact["n_ratings"]
    assert abs(approx["mean_rating"] - exact["mean_rating"]) < 1e-12
    for c in ("n_users", "n_items"):
        assert abs(approx[c] - exact[c]) <= 0.05 * exact[c]


def test_sample_and_splits_are_deterministic(spark, sf001):
    a = ratings_jobs.popular_items_sample(spark, sf001).collect()
    b = ratings_jobs.popular_items_sample(spark, sf001).collect()
    top = {r["item_id"] for r in ratings_jobs.item_popularity_top50(spark, sf001).collect()}
    assert sorted(a) == sorted(b) and {r["item_id"] for r in a} <= top
    sizes = [ratings_jobs.popular_items_sample(spark, sf001, seed=s).count() for s in range(20)]
    assert 5 <= sum(sizes) / len(sizes) <= 15
    split = ratings_jobs.split_random_weights(spark, sf001)
    share = split.agg(F.avg((F.col("split") == "train").cast("double"))).first()[0]
    assert abs(share - 0.8) < 0.01
    again = ratings_jobs.split_random_weights(spark, sf001)
    assert split.exceptAll(again).count() == 0


def test_sample_exact_points(spark, sf001):
    rows = lines_jobs.sample_exact_points(spark, sf001, k=8, seed=5).collect()
    assert len(rows) == 8 and len({r["line_id"] for r in rows}) == 8
    assert sorted(rows) == sorted(lines_jobs.sample_exact_points(spark, sf001, k=8, seed=5).collect())


def test_kmeans_jobs(spark, sf001):
    pts = lines_jobs.spend_points(spark, sf001)
    x = np.array([r["features"] for r in pts.collect()])
    fit = spend_jobs.kmeans_spend_fit(spark, sf001).collect()
    assert sum(r["n_points"] for r in fit) == len(x)
    for r in fit:
        c = np.array(r["center"])
        assert np.all(c >= x.min(axis=0) - 1e-9) and np.all(c <= x.max(axis=0) + 1e-9)
    cost = sum(min(((p - np.array(r["center"])) ** 2).sum() for r in fit) for p in x)
    assert cost <= ((x - x.mean(axis=0)) ** 2).sum()
    assigned = spend_jobs.kmeans_spend_best_of_runs(spark, sf001).collect()
    assert len(assigned) == len(x) and {r["cluster_id"] for r in assigned} <= set(range(8))
    lloyd = spend_jobs.kmeans_lloyd_clusters(spark, sf001, k=3).collect()
    groups = {}
    for r in lloyd:
        groups.setdefault(r["cluster_id"], []).append(r["features"])
    centers = {c: np.mean(v, axis=0) for c, v in groups.items()}
    for r in lloyd:
        d = {c: ((np.array(r["features"]) - m) ** 2).sum() for c, m in centers.items()}
        assert d[r["cluster_id"]] <= min(d.values()) * (1 + 1e-9) + 1e-6


def test_decompositions(spark, sf001):
    x = np.array([r["features"] for r in lines_jobs.spend_points(spark, sf001).orderBy("line_id").collect()])
    comps = spend_jobs.spend_pca_components(spark, sf001).collect()
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    for c in range(3):
        got = np.array([r["loading"] for r in sorted((r for r in comps if r["component"] == c), key=lambda r: r["dim"])])
        ref = vecs[:, np.argsort(vals)[::-1][c]]
        ref = ref if ref[np.argmax(np.abs(ref))] > 0 else -ref
        assert np.allclose(got, ref, atol=1e-6)
    svd = spend_jobs.spend_svd(spark, sf001).collect()
    s = sorted((r["i"], r["value"]) for r in svd if r["factor"] == "s")
    ref_s = np.linalg.svd(x, compute_uv=False)[:2]
    assert np.allclose([v for _, v in s], ref_s, rtol=1e-6)
    summary = {r["dim"]: r for r in spend_jobs.spend_column_summary(spark, sf001).collect()}
    assert np.allclose([summary[j]["variance"] for j in range(8)], x.var(axis=0, ddof=1), rtol=1e-9)


def test_lda_and_hashing(spark, sf001):
    topics = text_jobs.lda_review_topics(spark, sf001, max_iter=5)
    sums = {r["topic"]: r["p"] for r in topics.groupBy("topic").agg(F.sum("probability").alias("p")).collect()}
    assert set(sums) == {0, 1, 2} and all(abs(v - 1) < 1e-9 for v in sums.values())
    assert topics.where("probability < 0").count() == 0
    counts = text_jobs.review_term_hashing(spark, sf001).groupBy("review_id").agg(F.sum("count").alias("n"))
    tf = text_jobs.review_tf_idf(spark, sf001).groupBy("review_id").agg(F.sum("tf").alias("n"))
    assert counts.exceptAll(tf).count() == 0


def test_frequent_itemsets_brute_force(spark, sf001):
    baskets = [set(r["items"]) for r in lines_jobs.basket_tokens_parse(spark, sf001).collect()]
    n = len(baskets)
    got = {tuple(r["items"]): r["freq"] for r in basket_jobs.frequent_itemsets(spark, sf001).collect()}
    items = sorted({i for b in baskets for i in b})
    want = {}
    level = [(i,) for i in items]
    while level:
        nxt = []
        for s in level:
            f = sum(1 for b in baskets if set(s) <= b)
            if f >= 0.2 * n:
                want[s] = f
                nxt.append(s)
        level = sorted({tuple(sorted(set(a) | {c})) for a in nxt for c in items if c not in a
                        and all(tuple(sorted((set(a) | {c}) - {d})) in want for d in set(a) | {c})})
    assert got == want
    rules = basket_jobs.basket_association_rules(spark, sf001).collect()
    for r in rules:
        x = tuple(r["antecedent"])
        both = tuple(sorted(set(x) | {r["consequent"]}))
        assert abs(r["confidence"] - want[both] / want[x]) < 1e-12 and r["confidence"] >= 0.6


def test_cost_by_k(spark, sf001):
    rows = {r["k"]: r["cost"] for r in spend_jobs.kmeans_spend_cost_by_k(spark, sf001, ks=(2, 4)).collect()}
    assert set(rows) == {1, 2, 4} and rows[2] <= rows[1] and rows[4] <= rows[1]
