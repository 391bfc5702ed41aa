"""Learned and iterative operators against brute force and recorded cases."""

from __future__ import annotations

import itertools
import math

import numpy as np
from pyspark.sql import functions as F

from ratewise.operators import clustering as K
from ratewise.operators import decomposition as D
from ratewise.plans.record_jobs import basic_attributes, merge_loan_records


def test_pca_recorded_case(spark):
    pts = spark.createDataFrame([(1, [4.0, 1.0, 4.0, 5.0]), (2, [2.0, 3.0, 4.0, 5.0]), (3, [4.0, 0.0, 6.0, 7.0])],
                                "line_id long, features array<double>")
    comps = D.principal_components(pts, 2, 4)
    want = np.array([[-0.427258563, 0.649596756, -0.444676385, -0.444676385],
                     [-0.588949815, 0.327774038, 0.522351555, 0.522351555]]).T
    for c in range(2):
        assert min(np.abs(comps[:, c] - want[:, c]).max(), np.abs(comps[:, c] + want[:, c]).max()) < 1e-6
    proj = pts.select("line_id", *D.project("features", comps)).orderBy("line_id").collect()
    rec = {1: (-5.061524965, 2.673138775), 2: (-2.907814328, 4.506586482), 3: (-7.489827262, 4.434770959)}
    for r in proj:
        for c in range(2):
            assert abs(abs(r[c + 1]) - abs(rec[r["line_id"]][c])) < 1e-6


def test_svd_recorded_case(spark):
    pts = spark.createDataFrame([(1, [4.0, 2.0, 3.0]), (2, [5.0, 6.0, 1.0])], "line_id long, features array<double>")
    s, v = D.truncated_svd(pts, 2, 3)
    assert np.allclose(s, [9.175746009, 2.608770816], atol=1e-6)
    a = np.array([[4.0, 2.0, 3.0], [5.0, 6.0, 1.0]])
    u = a @ v / s
    assert np.allclose(u.T @ u, np.eye(2), atol=1e-9)
    assert np.allclose(u * s @ v.T, a, atol=1e-9)


def test_lloyd_final_centers_are_means(spark):
    rng = np.random.default_rng(1)
    pts = np.vstack([rng.normal(0, 1, (30, 2)), rng.normal(10, 1, (30, 2))])
    df = spark.createDataFrame([(i, list(map(float, p))) for i, p in enumerate(pts)], "line_id long, features array<double>")
    centers, rounds, _ = K.lloyd(df, [pts[0].tolist(), pts[1].tolist()], 50)
    assigned = K.assign(df, centers).collect()
    for c in range(2):
        members = np.array([r["features"] for r in assigned if r["cluster_id"] == c])
        if len(members):
            assert np.allclose(members.mean(axis=0), centers[c], rtol=1e-6)


def test_loan_merge_and_attributes(spark):
    # Made-up loan records: same application with several update-time layouts and a bad time.
    recs = spark.createDataFrame([
        (1, " A1 ", "x=1", "2024-01-01 00:00:00"), (2, "A1", "x=2", "2024/01/01 00:01"),
        (3, "A1", "x=3", "garbage"), (4, "A2", None, "2024-01-01T10:00:00"), (5, "", "x=9", "2024-01-01 00:00:00"),
        (6, "A3", "", None), (7, "A3", "y", None)],
        "line_id long, loanappid string, basic string, update_time string")
    got = {r["loanappid"]: (r["basic"], r["n_records"]) for r in merge_loan_records(recs).collect()}
    assert got == {"A1": ("x=2", 3), "A2": (None, 1), "A3": ("y", 2)}
    attrs = spark.createDataFrame([("amount=1;b=2;amount=x=3;c;=5",)], "basic string") \
        .select(basic_attributes(F.col("basic")).alias("m")).first()["m"]
    assert attrs == {"amount": "x=3", "b": "2", "": "5"}
