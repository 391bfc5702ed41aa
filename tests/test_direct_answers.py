"""Jobs with one right answer, each computed anew in plain Python."""

from __future__ import annotations

import numpy as np

from ratewise.operators import ratings as R
from ratewise.plans import ratings_jobs, record_jobs, spend_jobs
from ratewise.tables import read_table


def test_loan_attributes(spark, tmp_path):
    # Made-up loan records: repeated keys, pieces without "=", values holding "=", amounts that are no numbers.
    lines = [
        "A1&amount=100;term=6;amount=250.5&2024-01-01 00:00:00",
        "A2&amount=many;note=a=b;stray;=x&2024-01-01 00:00:00",
        "A3&term= 12 ; term=3&2024-01-01 00:00:00",
    ]
    spark.createDataFrame(list(enumerate(lines, 1)), "line_id long, line string").write.parquet(f"{tmp_path}/loan_lines.parquet")
    found = {r.loanappid: (r.attributes, r.amount) for r in record_jobs.loan_attributes_extract(spark, str(tmp_path)).collect()}
    assert found == {
        "A1": ({"term": "6", "amount": "250.5"}, 250.5),
        "A2": ({"amount": "many", "note": "a=b", "": "x"}, 0.0),
        "A3": ({"term": " 12 ", " term": "3"}, 0.0),
    }


def test_spend_projection(spark, sf001):
    rows = {r.line_id: r.features for r in spend_jobs.spend_points(spark, sf001).collect()}
    points = np.array(list(rows.values()), dtype=float)
    axes = np.linalg.eigh(np.cov(points.T))[1][:, ::-1][:, :2]
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), [0, 1]])
    found = {r.line_id: (r.pc1, r.pc2) for r in spend_jobs.spend_pca_projection(spark, sf001).collect()}
    assert found.keys() == rows.keys()
    assert np.allclose([found[i] for i in rows], points @ axes, rtol=1e-6, atol=1e-6 * np.abs(points).max())


def test_user_vectors_hold_the_latest_ratings(spark, sf001):
    latest: dict = {}
    for r in R.valid_ratings(read_table(spark, sf001, "ratings")).select("user_id", "item_id", "ts", "received_at", "rating").collect():
        own = latest.setdefault(r.user_id, {})
        own[r.item_id] = max(own.get(r.item_id, r[2:]), r[2:])
    want = {user: {item: last[-1] for item, last in own.items()} for user, own in latest.items()}
    assert {r.user_id: r.ratings for r in ratings_jobs.user_rating_vectors(spark, sf001).collect()} == want
