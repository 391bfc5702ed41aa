"""Near-duplicate documents by MinHash with tensored tables, confirmed on full shingle sets.

A table key needs six equal minhashes.  Hashing each table afresh would take
six functions a table; instead 24 small collections of three are hashed, and
every pair of collections forms a key, so 72 functions serve 276 tables.  Two
texts with a similarity of 0.75 share a key with a chance above 0.9999.

1. Texts with equal shingle sets form one class, so copies cost nothing later.
2. Collections that no other class shares are dropped before pairs are formed.
3. Each key ties its classes to the smallest one.  Ties whose minhashes agree
   too rarely are dropped; the rest connect classes into loose groups.
4. Within each group, links are decided on the full sets.  Groups with more
   shingles than a task should hold are cut into blocks, and every pair of
   blocks is compared.

Null, empty and blank texts have an empty set and are linked with nothing.
Rows that share an id count as one document in links.  Columns other than the
id and the text are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.components import connected
from ratewise.llm.words import SPACED, by_bytes, hash_shingles, hash_words, mix
from ratewise.session import shared_dir

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
COLLECTIONS, PER_COLLECTION = 24, 3
#: Ties with fewer equal minhashes than this share are dropped; it lies six deviations below 0.75.
LOOSE = 0.45
#: Shingles that one comparing task takes from each block.
BLOCK_SHINGLES = 1 << 20

_random = np.random.default_rng(71)
_FACTORS = _random.integers(1, 2**63, COLLECTIONS * PER_COLLECTION, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(1, 2**63, COLLECTIONS * PER_COLLECTION, dtype=np.uint64)

SKETCH = "id long, n_shingles long, set_a long, set_b long, collections array<long>, signature binary"


def _sets(column: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    runs = hash_shingles(hash_words(column, SPACED), SHINGLE_WORDS)
    return [np.unique(runs.hashes[low:high]) for low, high in zip(runs.bounds[:-1], runs.bounds[1:])]


def _sketch(batches):
    for batch in by_bytes(batches, 1, 2 << 20):
        sets = _sets(batch.column(1))
        sizes = np.array([len(s) for s in sets])
        full = np.flatnonzero(sizes)
        sums = np.zeros((2, len(sets)), dtype=np.uint64)
        least = np.zeros((len(_FACTORS), len(sets)), dtype=np.uint64)
        if len(full):
            hashes = np.concatenate(sets)
            heads = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
            for k in range(2):
                sums[k, full] = np.add.reduceat((hashes ^ (hashes >> np.uint64(29 + k))) * _SHIFTS[k], heads)
            for k, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS)):
                least[k, full] = np.minimum.reduceat(hashes * factor + shift, heads)
        high = least >> np.uint64(20)
        tables = sum(high[k::PER_COLLECTION] * _FACTORS[k] for k in range(PER_COLLECTION))
        tables = (tables + np.arange(COLLECTIONS, dtype=np.uint64)[:, None]) * _FACTORS[-1]
        flat = pa.array(np.ascontiguousarray(tables.T).view(np.int64).ravel())
        # The least hashes of large sets are all close to 0, so their first byte alone would tell nothing.
        marks = np.ascontiguousarray((mix(least) >> np.uint64(56)).astype(np.uint8).T)
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array(sizes, pa.int64()), *(pa.array(s.view(np.int64)) for s in sums),
            pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * COLLECTIONS, pa.int32()), flat),
            pa.array([row.tobytes() for row in marks], pa.binary()),
        ], names=["id", "n_shingles", "set_a", "set_b", "collections", "signature"])


def _agreeing(batches):
    """Keep the ties whose signatures agree often enough."""
    for batch in batches:
        if batch.num_rows:
            a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(batch.num_rows, -1) for k in (2, 3))
            yield batch.select([0, 1]).filter(pa.array((a == b).mean(axis=1) >= LOOSE))


def _tied(classes: DataFrame) -> DataFrame:
    """Pairs of classes that share a table key with the smallest class of that key."""
    single = classes.select("node", F.explode("collections").alias("collection"))
    shared = single.groupBy("collection").count().where("count > 1").select("collection")
    kept = single.join(shared, "collection").groupBy("node").agg(F.sort_array(F.collect_list("collection")).alias("c"))
    keys = kept.where(F.size("c") > 1).select("node", F.explode(F.flatten(F.transform("c", lambda a, i: F.transform(
        F.slice("c", i + 2, F.size("c")), lambda b: F.xxhash64(a, b))))).alias("key")).checkpoint()
    smallest = keys.groupBy("key").agg(F.min("node").alias("center"), F.count("*").alias("n")).where("n > 1")
    pairs = keys.join(smallest.select("key", "center"), "key").where("node != center").select("node", "center").distinct()
    marks = classes.select("node", "signature")
    return pairs.join(marks, "node").join(
        marks.toDF("center", "other"), "center").select("node", "center", "signature", "other").mapInArrow(_agreeing, "node long, center long")


def _set_rows(batches):
    for batch in by_bytes(batches, 1):
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array([s.tobytes() for s in _sets(batch.column(1))], pa.binary())], names=["node", "root", "hashes"])


def linked_sets(sets: list[np.ndarray], percent: int = SIMILAR_PERCENT) -> np.ndarray:
    """A component number for every set, linking those with a similarity of ``percent`` or more.

    One set at a time is compared with all others through shared postings.
    Members of the largest component need no turn of their own: any set
    outside it gets one, and so every pair of components has been compared.
    """
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, term = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(term, kind="stable")
    owners_by_term, counts = owners[order], np.bincount(term)
    heads = np.cumsum(counts) - counts
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    component, waiting = np.arange(len(sets)), np.ones(len(sets), dtype=bool)
    # Sets that share most with the others come first, as they join most of them at once.
    weight = np.bincount(owners, weights=counts[term], minlength=len(sets)) / np.maximum(sizes, 1)
    by_weight = np.argsort(-weight, kind="stable")
    members = np.ones(len(sets), dtype=np.int64)
    while True:
        outside = by_weight[waiting[by_weight] & (component[by_weight] != members.argmax())]
        if not len(outside):
            return component
        for one in outside:
            if component[one] == members.argmax() and members.max() > 1:
                continue
            waiting[one] = False
            own = term[bounds[one]:bounds[one + 1]]
            each = counts[own]
            places = np.repeat(heads[own] - np.cumsum(each) + each, each) + np.arange(each.sum())
            common = np.bincount(owners_by_term[places], minlength=len(sets))
            near = np.flatnonzero(100 * common >= percent * (sizes + sizes[one] - common))
            joined = np.unique(component[near])
            if len(joined) > 1:
                component[np.isin(component, joined)] = joined[0]
                members[joined[0]] = members[joined].sum()
                members[joined[1:]] = 0


def _links(table: pa.Table) -> pa.Table:
    nodes = table.column("node").to_numpy()
    component = linked_sets([np.frombuffer(x, np.uint64) for x in table.column("hashes").to_pylist()])
    least = np.full(len(nodes), np.iinfo(np.int64).max)
    np.minimum.at(least, component, nodes)
    return pa.table({"node": nodes, "center": least[component]})


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with ``n_shingles`` and ``component_id``, the smallest id it is linked with, directly or not."""
    shared_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = rows.mapInArrow(_sketch, SKETCH).checkpoint()
    same = ["n_shingles", "set_a", "set_b"]
    classes = sketches.where("n_shingles > 0 and id is not null").groupBy(*same).agg(
        F.min("id").alias("node"), F.first("collections").alias("collections"), F.first("signature").alias("signature")).checkpoint()
    loose = connected(_tied(classes))
    loose = loose.union(loose.select("root", "root").distinct())
    weights = loose.join(classes.select("node", "n_shingles"), "node").groupBy("root").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    grouped = rows.join(loose, rows.id == loose.node).select("id", "text", "root").mapInArrow(_set_rows, "node long, root long, hashes binary")
    # A group in one block is one task; otherwise each block meets every other.
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    meetings = F.when(F.col("blocks") < 2, F.array(F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")))).otherwise(
        F.transform(F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda k: k != own),
                    lambda k: F.struct(F.least(k, own).alias("a"), F.greatest(k, own).alias("b"))))
    links = grouped.join(weights, "root").select("root", F.explode(meetings).alias("meeting"), "node", "hashes").groupBy(
        "root", "meeting").applyInArrow(_links, "node long, center long")
    roots = connected(links)
    found = classes.join(roots, "node", "left").select(*same, F.coalesce("root", "node").alias("component"))
    return sketches.join(found, same, "left").select(
        F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component", "id").alias("component_id"))
