"""Shards with equal row counts that keep linked documents together.

Documents that share a tie (such as the hash of an equal text) are linked.
They start where a plain deal by their hashes puts them; only a group of more
than half a shard is given its shards beforehand.  Then every linked document
votes for the shard that holds most of its neighbors and moves there,
into free places or in exchange for others, until no move brings more linked
documents together.  No shard may take more than its share of all rows, so a
group larger than a shard fills several.  Documents without links then fill
what is left, and the counts of any two shards differ by one at most.

Only DataFrame functions are used.  Votes are counted per tie and shard, never
per pair of documents.  Null ties link nothing, and repeated rows are separate
documents.  All columns stay; ``shard`` and ``slot`` are replaced.
"""

from __future__ import annotations

import json
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.session import shared_dir

#: Fineness with which a crowded shard's room is shared out among those who want in.
TURNS = 1024


def _table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A few rows from the driver, small enough to broadcast."""
    return F.broadcast(spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>"))))


def _placed(rows: DataFrame, unit: list[str], order: list[str]) -> DataFrame:
    """Add ``place``, each row's number in its unit from 0, in the given order; no task needs a whole unit's rows."""
    keys = [*unit, *order, "part"]
    rows = rows.withColumn("part", F.shiftright("row", 33))
    before = Window.partitionBy(*unit).orderBy(*order, "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(*keys).count().select(*keys, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    number = F.col("offset") + F.row_number().over(Window.partitionBy(*keys).orderBy("row")) - 1
    return rows.join(offsets, keys).withColumn("place", number).drop("offset", "part")


def _plan(sizes: dict[str, int], rest: int, room: list[int]) -> list[dict]:
    """Which places of each large group go to which shard, the emptiest first, and an even share of all other rows for what is left."""
    free, plan = list(room), []
    for unit, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        start = 0
        while start < size:
            shard = max(range(len(free)), key=free.__getitem__)
            end = min(size, start + free[shard])
            plan.append({"unit": unit, "start": start, "end": end, "shard": shard})
            free[shard] -= end - start
            start = end
    ends = [rest * sum(free[:s]) // max(sum(free), 1) for s in range(len(free) + 1)]
    return plan + [{"unit": "rest", "start": low, "end": high, "shard": s} for s, (low, high) in enumerate(zip(ends, ends[1:]))]


def _deal(links: DataFrame, room: list[int]) -> DataFrame:
    """A first shard for every linked row: by its hash alone, but for groups of more than half a shard, which votes could not fit in."""
    rows = links.groupBy("row").agg(F.max(F.struct("size", "tie"))["tie"].alias("lead")).checkpoint()
    # At most two groups for each shard are so large.
    sizes = {str(r.lead): r["count"] for r in rows.groupBy("lead").count().where(F.col("count") * 2 > max(room)).collect()}
    lead = F.col("lead").cast("string")
    rows = rows.select("row", F.when(lead.isin(*sizes), lead).otherwise("rest").alias("unit"), F.pmod(F.xxhash64("row"), F.lit(TURNS)).alias("turn")).checkpoint()
    plan = _table(links.sparkSession, _plan(sizes, rows.count() - sum(sizes.values()), room), "unit string, start long, end long, shard int")
    return _placed(rows, ["unit"], ["turn"]).join(plan, "unit").where("place >= start and place < end").select("row", "shard").checkpoint()


def _way(left: dict[tuple[int, int], int], free: list[int], source: int, target: int) -> list[tuple[int, int]]:
    """The wished steps from source to target and on to the nearest free place, or back to source; none if there is no way."""
    came, queue = {target: source}, [target]
    for at in queue:
        if at == source or free[at]:
            steps = [(came[at], at)]
            while steps[-1][0] != source:
                steps.append((came[steps[-1][0]], steps[-1][0]))
            return steps
        for (start, end), n in left.items():
            if start == at and n and end not in came:
                came[end] = at
                queue.append(end)
    return []


def _exchange(wanted: dict[tuple[int, int], int], free: list[int]) -> dict[tuple[int, int], int]:
    """How many rows may go from shard to shard: into free places, or in rings where each shard gives as many as it takes."""
    left, free = dict(wanted), list(free)
    for source, target in wanted:
        while left[source, target] and (steps := _way(left, free, source, target)):
            end = steps[0][1]
            n = min([left[s] for s in steps] + [free[end]] * (end != source))
            for s in steps:
                left[s] -= n
            if end != source:
                free[end], free[source] = free[end] - n, free[source] + n
    return {pair: n - left[pair] for pair, n in wanted.items() if n > left[pair]}


def _tally(links: DataFrame, state: DataFrame) -> tuple[DataFrame, int]:
    """The rows of each tie in each shard, and how many pairs of linked rows are together."""
    tally = links.join(state, "row").groupBy("tie", F.col("shard").alias("target")).count().checkpoint()
    rows = F.col("count").cast("decimal(19,0)")
    return tally, int(tally.agg(F.sum(rows * rows)).first()[0] or 0)


def _wishes(links: DataFrame, state: DataFrame, tally: DataFrame, shut: set[int], k: int) -> DataFrame:
    """The rows that have most neighbors in another shard that is not shut; rows of a tie have the same turn."""
    votes = links.join(tally, "tie").groupBy("row", "target").agg(F.sum("count").alias("votes"), F.count("*").alias("ties"), F.min("tie").alias("tie"))
    # Even votes are settled alike for all documents of a tie, or they would trade places for ever.
    # At home a row meets itself in each of its ties, which counts only once.
    home = F.col("target") == F.col("shard")
    best = F.max(F.struct(F.when(home, F.col("votes") - F.col("ties") + 1).otherwise(F.col("votes")).alias("votes"), F.xxhash64("tie", "target").alias("lot"), "target", "tie"))
    return votes.join(state, "row").where(home | ~F.col("target").isin(*shut)).groupBy("row", "shard").agg(best.alias("best")).select(
        "row", "shard", F.col("best.target").alias("wish"), F.pmod(F.xxhash64("best.tie", F.lit(k)), F.lit(TURNS)).alias("turn")).where("wish != shard").checkpoint()


def _propagate(links: DataFrame, room: list[int]) -> DataFrame:
    """The shard of every linked row; ``room`` is each shard's greatest number of rows."""
    state = _deal(links, room)
    tally, together = _tally(links, state)
    shut, share = set(), 1
    for k in count():
        wishes = _wishes(links, state, tally, shut, k)
        wanted = {(r.shard, r.wish): r["count"] // share for r in wishes.groupBy("shard", "wish").count().orderBy("shard", "wish").collect()}
        wanted = {pair: n for pair, n in wanted.items() if n}
        if not wanted:
            return state
        load = {r.shard: r["count"] for r in state.groupBy("shard").count().collect()}  # one row for each shard
        moves = _exchange(wanted, [room[s] - load.get(s, 0) for s in range(len(room))])
        if not moves:
            # These shards are full and nobody leaves them; the others may still gather what is left of a group.
            shut |= {wish for _, wish in wanted}
            continue
        quota = _table(links.sparkSession, [{"shard": s, "wish": w, "quota": n} for (s, w), n in moves.items()], "shard int, wish int, quota long")
        moved = _placed(wishes, ["shard", "wish"], ["turn"]).join(quota, ["shard", "wish"]).where("place < quota").select("row", "wish")
        after = state.join(moved, "row", "left").select("row", F.coalesce("wish", "shard").alias("shard")).checkpoint()
        after_tally, after_together = _tally(links, after)
        if after_together > together:
            state, tally, together, shut = after, after_tally, after_together, set()
        else:
            # Neighbors that move at once can miss each other; fewer at a time do not.
            share *= 2


def assign_shards(docs: DataFrame, ties: Column, shards: int = 8) -> DataFrame:
    """Add ``shard``, from 0, and ``slot``, each row's place in its shard, without gaps.

    ``ties`` is an array of longs: rows with a common element are linked.
    """
    shared_dir(docs.sparkSession)
    # Row numbers hold because they are given to checkpointed partitions.  The documents' own columns stay apart.
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot")]
    rows = docs.select(F.struct(*kept).alias("doc"), ties.alias("ties")).checkpoint()
    rows = rows.withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.shiftright("row", 33))
    links = rows.select("row", F.explode(F.array_distinct("ties")).alias("tie")).where("tie is not null")
    shared = links.groupBy("tie").agg(F.count("*").alias("size")).where("size > 1").checkpoint()
    links = links.join(shared, "tie").checkpoint()
    total = rows.count()
    room = [total // shards + (s < total % shards) for s in range(shards)]
    placed = rows.join(_propagate(links, room), "row", "left").withColumn("shard", F.coalesce("shard", F.lit(-1))).checkpoint()
    counts = placed.groupBy("part", "shard").count()
    load = {r.shard: r["count"] for r in counts.groupBy("shard").agg(F.sum("count").alias("count")).collect()}
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("part", "shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    number = F.col("offset") + F.row_number().over(Window.partitionBy("part", "shard").orderBy("row")) - 1
    placed = placed.join(offsets, ["part", "shard"]).withColumn("slot", number)
    # Rows without a shard are numbered through; each shard takes the next of them into its free slots.
    shard, slot, start = F.col("shard"), F.col("slot"), 0
    for s in range(shards):
        free = room[s] - load.get(s, 0)
        mine = (F.col("shard") == -1) & (F.col("slot") >= start) & (F.col("slot") < start + free)
        shard, slot = F.when(mine, F.lit(s)).otherwise(shard), F.when(mine, F.col("slot") - start + load.get(s, 0)).otherwise(slot)
        start += free
    return placed.select("doc.*", shard.alias("shard"), slot.alias("slot"))
