"""Shards have even counts, slots have no gaps, and linked rows stay together."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from ratewise.llm.sharding import _deal, _exchange, assign_shards


def check(rows, total, shards=8):
    count = Counter(r.shard for r in rows)
    assert len(rows) == total
    assert max(count[s] for s in range(shards)) - min(count[s] for s in range(shards)) <= 1
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_groups_stay_together(spark):
    groups = [(i, g) for i, g in enumerate([g for g in range(40) for _ in range(1 + g % 7)] + [None] * 300)]
    docs = spark.createDataFrame([(*g, 1) for g in groups], "doc_id long, tie long, slot int").repartition(5)
    rows = assign_shards(docs, F.array("tie")).collect()
    check(rows, len(groups))
    homes = defaultdict(set)
    for r in rows:
        homes[r.tie].add(r.shard)
    assert all(len(s) == 1 for t, s in homes.items() if t is not None)


def test_group_larger_than_a_shard_fills_few(spark):
    docs = spark.range(900).select("id", F.when(F.col("id") < 300, 7).cast("long").alias("tie"))
    rows = assign_shards(docs, F.array("tie")).collect()
    check(rows, 900)
    assert len({r.shard for r in rows if r.tie == 7}) <= 4


def test_chains_and_odd_rows(spark):
    docs = spark.createDataFrame([(i, [i, i + 1]) for i in range(30)] + [(1, None), (1, None), (None, [None])], "id long, ties array<long>")
    check(assign_shards(docs, F.col("ties"), 3).collect(), 33, 3)
    assert assign_shards(docs.limit(0), F.col("ties")).count() == 0


def test_large_group_takes_whole_shards_and_small_ones_stay_whole(spark):
    # A third of the rows are equal, the others in groups of five or alone.
    n = 30000
    tie = F.when(F.col("id") % 3 == 0, -1).when(F.col("id") % 3 == 1, F.floor(F.col("id") / 15)).cast("long")
    rows = assign_shards(spark.range(n).select("id", tie.alias("tie")), F.array("tie")).collect()
    check(rows, n)
    homes = defaultdict(set)
    for r in rows:
        homes[r.tie].add(r.shard)
    assert len(homes[-1]) == 3
    assert all(len(s) == 1 for t, s in homes.items() if t not in (None, -1))


def test_full_shards_exchange_rows(spark):
    # All rows are linked, in groups of eight, and only by ties between two rows each.
    group, member = F.floor(F.col("id") / 8), F.col("id") % 8
    ties = F.transform(F.sequence(F.lit(0), F.lit(7)), lambda o: F.when(o != member, F.xxhash64(group, F.least(o, member), F.greatest(o, member))))
    rows = assign_shards(spark.range(4000).withColumn("ties", ties), F.col("ties")).collect()
    check(rows, 4000)
    homes = defaultdict(Counter)
    for r in rows:
        homes[r.id // 8][r.shard] += 1
    assert sum(max(h.values()) for h in homes.values()) >= 0.95 * len(rows)


def test_exchange_keeps_within_room():
    assert _exchange({(0, 1): 5, (1, 2): 3, (2, 0): 4}, [0, 0, 0]) == {(0, 1): 3, (1, 2): 3, (2, 0): 3}
    assert _exchange({(0, 1): 5, (1, 2): 3}, [0, 0, 2]) == {(0, 1): 2, (1, 2): 2}
    assert _exchange({(0, 1): 5}, [9, 0]) == {}


def cut(ties, shards):
    """Pairs of rows with a common tie in different shards, by comparing all pairs."""
    return sum(bool(ties[a] & ties[b]) and shards[a] != shards[b] for a, b in combinations(ties, 2))


def test_propagation_gathers_what_the_first_deal_scatters(spark):
    # Equal texts in groups of up to nine, and passages that each join two neighboring groups.
    groups = [g for g in range(60) for _ in range(2 + g % 8)]
    ties = {i: {g} | ({1000 + g // 2} if i % 5 == 0 else set()) for i, g in enumerate(groups)}
    docs = spark.createDataFrame([(i, sorted(t)) for i, t in ties.items()], "id long, ties array<long>")
    links = docs.select(F.col("id").alias("row"), F.explode("ties").alias("tie"), F.lit(2).alias("size"))
    first = {r.row: r.shard for r in _deal(links, [-(-len(ties) // 8)] * 8).collect()}
    last = {r.id: r.shard for r in assign_shards(docs, F.col("ties")).collect()}
    assert max(Counter(first.values()).values()) - min(Counter(first.values()).values()) <= 1
    assert sum(first[i] != last[i] for i in ties) > len(ties) / 2
    assert cut(ties, last) < cut(ties, first) / 2


def test_columns_with_names_used_inside(spark):
    docs = spark.createDataFrame([(i, i % 3, "r", 5, "d", 9) for i in range(30)], "id long, row long, part string, ties int, doc string, slot int")
    rows = assign_shards(docs, F.array(F.col("row")), 3).collect()
    check(rows, 30, 3)
    assert {(r.id, r.row, r.part, r.ties, r.doc) for r in rows} == {(i, i % 3, "r", 5, "d") for i in range(30)}
