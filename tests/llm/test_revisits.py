"""Revisits resolve to the latest earlier response of their URL; all captures are made up for the test."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from ratewise.llm.revisits import canonical_url, resolve_revisits

SCHEMA = "record_id long, url string, captured_at timestamp, revisit boolean, headers array<struct<name: string, value: string>>, part int"


def test_as_of_join_equals_direct_search(spark):
    rng, start = random.Random(6), datetime(2024, 1, 1)
    rows = []
    for i in range(600):
        url = rng.choice(["http://A.test/x#y"] * 6 + [f"http://b.test/{k}" for k in range(9)])
        rows.append((i, url, start + timedelta(minutes=rng.randrange(200)), rng.random() < 0.6, [("ETag", rng.choice(["1", "2"])), ("Date", str(i)), ("Server", str(i))], 0))
    got = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {r[0] for r in rows if r[3]}
    for i, url, at, revisit, headers, _ in rows:
        if revisit:
            before = max(((r[2], r[0]) for r in rows if not r[3] and r[1] == url and r[2] < at), default=None)
            want = None if before is None or rows[before[1]][4][0] != headers[0] else before[1]
            assert got[i].refers_to == want, (i, before)
            if want is not None:
                assert {h.name: h.value for h in got[i].headers} == {"ETag": headers[0][1], "Date": str(i), "Server": str(want)}


def test_odd_captures(spark):
    at = datetime(2024, 1, 1)
    rows = [(1, None, at, True, None, 0), (2, "http://a.test", None, True, None, 0), (3, "http://a.test", at, True, None, 0), (4, "http://a.test", at, None, None, 0)]
    got = {r.record_id: r.status for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: "no URL or time", 2: "no URL or time", 3: "no earlier response"}
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0


def test_canonical_urls(spark):
    urls = {"HTTP://Me@A.Test:80?q=B#c": "http://a.test/?q=B", "https://a.test:8443/X/": "https://a.test:8443/X/", " odd ": "odd", "": ""}
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select("url", canonical_url(F.col("url")).alias("c")).collect()
    assert {r.url: r.c for r in rows} == urls
