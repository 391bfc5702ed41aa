"""Benchmark passages found through the index equal a word-by-word search."""

from __future__ import annotations

import random
import re

from ratewise.llm.decontamination import contamination, find_passages, index_texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return WORD.findall(lowered)


def expected(text, items, width=13):
    own, hit, found = words(text), set(), set()
    for item_id, item_text in items:
        run = words(item_text)
        size = min(width, len(run))
        for i in range(len(run) - size + 1 if size else 0):
            for p in range(len(own) - size + 1):
                if own[p:p + size] == run[i:i + size]:
                    hit.update(range(p, p + size))
                    found.add(str(item_id))
    return len(own), len(hit), sorted(found)


def sample():
    rng = random.Random(3)
    pool = ["the", "of", "é", "naïve", "x1", "THE", "wort", "señor", "β", "a"]
    def text(n):
        return "".join(rng.choice(pool) + rng.choice([" ", ", ", "\n", "--", " "]) for _ in range(n))
    items = [(i, text(rng.randint(1, 30))) for i in range(12)] + [(20, None), (21, ""), (22, "?!"), (3, "x1 the wort")]
    docs = [(i, text(rng.randint(0, 60))) for i in range(40)]
    docs += [(100 + i, text(9) + (items[i][1] or "") + text(30)) for i in range(12)]
    docs += [(200, None), (201, ""), (202, "..."), (203, items[4][1]), (203, items[4][1]), (204, "the " * 5000)]
    return docs, items


def test_matches_equal_direct_search(spark):
    docs, items = sample()
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, segment string").repartition(3)
    index = index_texts(table)
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = sorted((d, *expected(t, items)) for d, t in docs)
    for item_bytes in (1 << 20, 200):  # in one pass and in several
        rows = contamination(find_passages(index, bench, item_bytes=item_bytes)).collect()
        assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in rows) == want
        assert all(r.contaminated == (r.n_hit > 0 and 20 * r.n_hit >= r.n_words) for r in rows)


def test_proximity_finds_displaced_words(spark):
    docs = spark.createDataFrame([(1, "alpha beta gamma delta"), (2, "alpha beta so gamma delta"), (3, "alpha delta"),
                                  (4, "alpha beta one two three gamma delta")], "doc_id long, text string")
    index = index_texts(docs)
    items = spark.createDataFrame([(7, "Alpha beta gamma delta")], "item_id long, text string")
    hits = lambda slop: sorted(r.id for r in find_passages(index, items, slop=slop).collect() if r.matches)
    assert hits(0) == [1]
    assert hits(1) == [1, 2]
    assert hits(3) == [1, 2, 4]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = none.withColumnRenamed("doc_id", "item_id")
    assert find_passages(index_texts(none), some.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert [r.matches for r in find_passages(index_texts(some), items).collect()] == [[]]
