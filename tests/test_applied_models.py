"""Mined rules, word evidence, topics and predictors put to use, against plain computations."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.operators import text
from ratewise.plans import basket_jobs, spend_jobs
from ratewise.tables import read_table


def test_basket_recommendations_equal_brute_force(spark, sf001):
    baskets = {r.basket_id: {i for i in r.line.split(" ") if i} for r in read_table(spark, sf001, "baskets").collect()}
    n, times = len(baskets), Counter(i for b in baskets.values() for i in b)
    frequent = sorted(i for i, c in times.items() if c >= 0.2 * n)
    held = {}
    for size in range(1, len(frequent) + 1):
        found = {s: c for s in itertools.combinations(frequent, size) if (c := sum(b.issuperset(s) for b in baskets.values())) >= 0.2 * n}
        if not found:
            break
        held |= found
    rules = [(set(s) - {i}, i, c / held[tuple(x for x in s if x != i)]) for s, c in held.items() if len(s) > 1 for i in s]
    want: dict = {}
    for antecedent, item, confidence in rules:
        if confidence >= 0.6:
            for number, basket in baskets.items():
                if antecedent <= basket and item not in basket:
                    want[number, item] = max(want.get((number, item), 0), confidence)
    got = {(r.basket_id, r["item"]): r.confidence for r in basket_jobs.basket_item_recommendations(spark, sf001).collect()}
    assert want and got.keys() == want.keys() and all(math.isclose(got[k], want[k]) for k in want)


def test_rules_meet_baskets_by_their_anchor(spark):
    rules = spark.createDataFrame([(["a", "b"], "c", "b", 0.7), (["a"], "c", "a", 0.6), (["a"], "d", "a", 0.9)], "antecedent array<string>, consequent string, anchor string, confidence double")
    baskets = spark.createDataFrame([(1, ["a", "b"]), (2, ["a", "d"]), (3, ["b"]), (4, []), (5, ["a", "c", "d"])], "basket_id long, items array<string>")
    for spread in (1, 5):
        assert sorted(map(tuple, basket_jobs.applicable(rules, baskets, spread).collect())) == [(1, "c", 0.7), (1, "d", 0.9), (2, "c", 0.6)]


def test_one_label_or_none(spark):
    docs = lambda *rows: spark.createDataFrame(rows, "review_id long, body string, label int")
    open_ones = docs((1, "good", None), (2, None, None)).drop("label")
    ask = lambda labeled: sorted((r.review_id, r.prediction, round(r.probability, 12)) for r in text.two_class_evidence(labeled, open_ones).collect())
    assert ask(docs((5, "good", 1))) == [(1, 1, 1.0), (2, 1, 1.0)]
    assert ask(docs((5, "good", 0))) == [(1, 0, 0.0), (2, 0, 0.0)]
    assert ask(docs()) == []
    assert ask(docs((5, "good", 0), (6, "good", 1))) == [(1, 0, 0.5), (2, 0, 0.5)]
    assert ask(docs((5, None, 0), (6, "", 1), (7, "", 1))) == [(1, 1, 0.6), (2, 1, 0.6)]


def test_common_terms_stay_out_of_the_shuffle(spark, monkeypatch):
    monkeypatch.setattr(text, "COMMON_TERMS", 10)
    counts = spark.range(500).select(F.col("id").alias("review_id"), F.explode(F.array(F.lit("the"), F.concat(F.lit("w"), F.col("id")))).alias("term"))
    frequency = text.term_documents(counts)
    terms = frequency.select("term", F.length("term").alias("size"))
    joined = text.join_terms(counts, terms, frequency)
    assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, counts.join(terms, "term").select("term", "review_id", "size").collect()))
    assert frequency.where("_df * 10 > 1000").count() == 1  # only "the" is broadcast


def test_topics_hold_all_words(spark):
    docs = spark.createDataFrame([(i, ("red green blue " if i % 2 else "one two ") * 5 + f"w{i}") for i in range(40)] + [(99, ""), (98, None)], "review_id long, body string")
    topics, size = text.lda_topics(docs, k=2, max_iter=10)
    rows = topics.collect()
    assert size == 45 and len(rows) == 90 and len({(r.term, r.topic) for r in rows}) == 90
    # The weights of a term are its occurrences, shared out over the topics.
    total = Counter()
    for r in rows:
        total[r.term] += r.weight
    assert math.isclose(total["red"], 100, rel_tol=1e-6) and math.isclose(total["w3"], 1, rel_tol=1e-6)
    for t in (0, 1):
        assert math.isclose(sum(r.probability for r in rows if r.topic == t), 1)
    assert text.lda_topics(docs.where("review_id > 90"))[1] == 0


def test_number_files(spark, tmp_path):
    (tmp_path / "a.txt").write_text("1 1\n1 2\n\n9\t9\n9 8\n9 8\nno 3\n")
    (tmp_path / "b.txt").write_text("0\t0\n10  10\n")
    files = {"a": str(tmp_path / "a.txt"), "b": str(tmp_path / "b.txt")}
    rows = spend_jobs.cluster_number_files(spark, files, "a").collect()
    centers = {r.cluster_id: tuple(r.center) for r in rows}
    assert len(rows) == 7 and np.allclose(sorted(centers.values()), [(1, 1.5), (9, 25 / 3)])
    for r in rows:
        assert tuple(r.center) == centers[r.cluster_id]
        assert math.isclose(r.distance, min(math.dist(r.features, c) for c in centers.values()))
    (tmp_path / "same.txt").write_text("2 2\n2 2\n")
    (tmp_path / "none.txt").write_text("\n")
    one = spend_jobs.cluster_number_files(spark, {"a": str(tmp_path / "same.txt"), "b": files["b"]}, "a").collect()
    assert {(r.cluster_id, tuple(r.center)) for r in one} == {(0, (2.0, 2.0))} and len(one) == 4
    assert spend_jobs.cluster_number_files(spark, {"a": str(tmp_path / "none.txt"), "b": files["b"]}, "a").count() == 0


def test_topics_follow_plain_expectation_maximization_however_documents_are_dealt(spark):
    bodies = {4: "a b b c", 1: "c d d", 9: "a a e", 7: "b"}
    docs = spark.createDataFrame(list(bodies.items()), "review_id long, body string")
    counts = [(d, t, bodies[d].split().count(t)) for d in sorted(bodies) for t in sorted(set(bodies[d].split()))]
    share = np.random.default_rng([5, 0]).random((2, len(counts))).T + 1e-9
    for step in range(4):
        split = [n * s / s.sum() for (_, _, n), s in zip(counts, share)]
        add = lambda place: {key: sum(s for c, s in zip(counts, split) if c[place] == key) for key in {c[place] for c in counts}}
        of_docs, of_terms = add(0), add(1)
        share = [(of_terms[t] + 0.1) * (of_docs[d] + 25) / (sum(split) + 0.5) for d, t, _ in counts]
    for dealt in (docs.coalesce(1), docs.repartition(4)):
        topics, size = text.lda_topics(dealt, k=2, max_iter=3, seed=5)
        found = {(r.term, r.topic): r.weight for r in topics.collect()}
        assert size == 5 and found == pytest.approx({(t, k): of_terms[t][k] for t in of_terms for k in (0, 1)})
