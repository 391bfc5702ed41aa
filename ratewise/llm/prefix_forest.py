"""Nearest vectors by inner product through a forest of hash prefixes.

Every vector gets one long string of bits in each tree: on which side of the
tree's random planes it lies.  A tree is the sorted array of these strings.  A
query descends each tree to its longest common prefixes, then all trees ascend
together, one bit at a time, until the vectors under the query's prefixes make
up ``BREADTH`` of the block, and are as many as wanted; these are compared exactly.  A longer coordinate
evens out the lengths of vectors, so that a near prefix means a large product.

Vectors are dealt into blocks of bounded size, each with its own forest, and
queries visit all blocks.  ``BREADTH`` is high because vectors spread almost
evenly over all directions have no near neighborhoods; recall grows with it.

Vectors that are null, zero, of an uncommon length, or with a null or
non-finite component take no part; nor do rows without an id.  Of rows with an
equal id, the greatest vector counts.  Other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 1 << 14
TREES, BITS = 24, 24
BREADTH = 0.6
FOUND = "query_id long, vec_id long, score double"


def _matrix(table: pa.Table) -> np.ndarray:
    rows = table.column("vector").combine_chunks()
    return rows.flatten().to_numpy().astype(np.float64).reshape(len(rows), -1)


class Forest:
    """Sorted arrays of hash strings over one block of vectors."""

    def __init__(self, vectors: np.ndarray, longest: float):
        self.planes = np.random.default_rng(8).normal(size=(TREES, vectors.shape[1] + 1, BITS))
        self.size = len(vectors)
        rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
        strings = self.strings(np.column_stack([vectors, rest]))
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        weights = 1 << np.arange(BITS - 1, -1, -1)
        return np.stack([(vectors @ planes > 0) @ weights for planes in self.planes])

    def candidates(self, queries: np.ndarray, least: int):
        """For each query, the rows below its prefixes at the deepest common level that holds enough, ``least`` or all of them."""
        strings = self.strings(np.column_stack([queries, np.zeros(len(queries))]))
        free = np.arange(BITS + 1)  # bits left open, from the whole string to none of it
        low = np.stack([np.searchsorted(s, q[:, None] >> free << free) for s, q in zip(self.sorted, strings)])
        high = np.stack([np.searchsorted(s, (q[:, None] >> free) + 1 << free) for s, q in zip(self.sorted, strings)])
        enough = max(BREADTH * self.size, min(self.size, least))
        # A level cannot hold enough before its ranges, counted with overlaps, do.
        level = ((high - low).sum(axis=0) >= enough).argmax(axis=1)
        for k in range(len(queries)):
            found = np.zeros(self.size, dtype=bool)
            for up in range(level[k], BITS + 1):
                for tree in range(TREES):
                    found[self.order[tree, low[tree, k, up]:high[tree, k, up]]] = True
                if np.count_nonzero(found) >= enough:
                    break
            yield np.flatnonzero(found)


def _search(count: int, longest: float):
    def search(block, queries):
        ids, wanted = block.column("id").to_numpy(), queries.column("id").to_numpy()
        if not len(ids) or not len(wanted):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        vectors, asked, found = _matrix(block), _matrix(queries), []
        for k, rows in enumerate(Forest(vectors, longest).candidates(asked, count + 1)):  # the query may be among them
            rows = rows[ids[rows] != wanted[k]]
            scores = vectors[rows] @ asked[k]
            if len(rows) > count:
                rows, scores = (x[scores >= np.partition(scores, -count)[-count]] for x in (rows, scores))
            best = np.lexsort((ids[rows], -scores))[:count]
            found.append((np.full(len(best), wanted[k]), ids[rows[best]], scores[best]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))
    return search


def nearest(vectors: DataFrame, queries: Column, count: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``count`` nearest vectors found for each row for which ``queries`` holds: query_id, rank, vec_id, score."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(queries, F.lit(False)).alias("asked"))
    rows = rows.where("id is not null and vector is not null").where(
        ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("vector", lambda x: x != 0))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("vector") == (common.n if common else 0)).groupBy("id").agg(F.max("vector").alias("vector"), F.max("asked").alias("asked"))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    total, asked, longest = rows.agg(F.count("*"), F.count_if("asked"), F.coalesce(F.sqrt(F.max(squares)), F.lit(0.0))).first()
    # A task meets one block of vectors and one of queries, both of bounded size.
    blocks, parts = -(-total // BLOCK_ROWS) or 1, -(-asked // BLOCK_ROWS) or 1
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    stored = rows.select("id", "vector", deal(blocks).alias("block"), every(parts).alias("part"))
    wanted = rows.where("asked").select("id", "vector", every(blocks).alias("block"), deal(parts).alias("part"))
    found = stored.groupBy("block", "part").cogroup(wanted.groupBy("block", "part")).applyInArrow(_search(count, longest), FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
