"""Vectors compressed to one small number for each of a few parts.

Components become integers, and a vector is cut into equal parts.  Each part
position has a codebook of entries, found by Lloyd's rounds: every part goes to
its nearest entry, then each entry moves to the mean of its parts.

Parts live with the entry that they belong to.  They are first dealt out by
(position, entry, salt); from then on each partition sums the members it holds,
so only sums leave it, and only the parts that change their entry move in a
round's shuffle.  The salt splits entries with many members, such as those of
equal vectors.  All arithmetic is in whole numbers, so the codebooks are the
same however the rows lie.

Vectors take no part, and have a null code, if they are null, hold a null or
non-finite component or one beyond ``LARGEST``, or have an uncommon length.  A
length that the parts do not divide is filled up with zeros.  Rows that repeat
count each time.  With fewer vectors than entries, the codebooks are smaller.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.session import shared_dir

PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: A component of 1 becomes this number.
SCALE = 1024
#: Larger components could overflow a sum of squared distances.
LARGEST = 1 << 16
#: Members of one entry that share a salt, about.
MEMBERS = 1 << 15


@dataclass
class Codebooks:
    """Integer entries by part position, entry and component, for vectors of one length."""

    entries: np.ndarray
    length: int

    def listed(self) -> str:
        return ",".join(map(str, self.entries.ravel().tolist()))


def whole_numbers(vector: Column, length: int, width: int) -> Column:
    """The components scaled and rounded down, filled up to ``PARTS`` parts of ``width``; null if the vector takes no part."""
    fit = (F.size(vector) == length) & (F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) <= LARGEST, F.lit(False)))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    return F.when(fit, F.concat(whole, F.array_repeat(F.lit(0), PARTS * width - length)))


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest entry, the first of equally near ones, and the squared distance, both exact."""
    found, far = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    most = max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0))
    small = 4 * most * most * entries.shape[1] < 2**53  # then floating-point numbers hold every sum exactly
    numbers = entries.astype(np.float64)
    squares = (numbers * numbers).sum(axis=1)
    rows = 1 << 13 if small else max(1, (1 << 21) // entries.size)
    for low in range(0, len(parts), rows):
        own = parts[low:low + rows]
        if small:
            distance = squares - 2 * (own.astype(np.float64) @ numbers.T)
        else:
            distance = ((own[:, None, :] - entries) ** 2).sum(axis=2)
        best = distance.argmin(axis=1)
        found[low:low + rows] = best
        far[low:low + rows] = ((own - entries[best]) ** 2).sum(axis=1)
    return found, far


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def _entry(book: Codebooks) -> Column:
    """The nearest entry for a part at its position."""
    @F.arrow_udf("int")
    def entry(position: pa.Array, part: pa.Array) -> pa.Array:
        places, parts = position.to_numpy(), _matrix(part, book.entries.shape[2])
        found = np.zeros(len(places), np.int32)
        for p in range(PARTS):
            found[places == p] = nearest(parts[places == p], book.entries[p])[0]
        return pa.array(found)

    return entry("position", "part")


def fit(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> Codebooks:
    """Find the codebooks of all vectors, starting from those with the smallest ids."""
    shared_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    valid = F.forall("vector", lambda x: F.coalesce(F.abs(x.cast("double")) <= LARGEST, F.lit(False)))
    common = rows.where(valid & (F.size("vector") > 0)).groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if not common:
        return Codebooks(np.zeros((PARTS, 0, 0), np.int64), 0)
    width = -(-common.length // PARTS)
    rows = rows.select("id", whole_numbers(F.col("vector"), common.length, width).alias("whole")).where("whole is not null")
    first = rows.orderBy(F.asc_nulls_last("id"), "whole").limit(ENTRIES).collect()
    book = Codebooks(np.array([r.whole for r in first], np.int64).reshape(len(first), PARTS, width).transpose(1, 0, 2).copy(), common.length)
    # A third of all parts may belong to one entry; its salts still hold a bounded number each.
    salt = F.pmod(F.xxhash64("id", "whole"), F.lit(common["count"] // MEMBERS + 1))
    home = ["position", "entry", "salt"]
    parts = rows.select(salt.alias("salt"), F.posexplode(F.array(*(F.slice("whole", p * width + 1, width) for p in range(PARTS)))).alias("position", "part"))
    placed = parts.withColumn("entry", _entry(book)).repartition(*home).checkpoint()
    for k in range(ROUNDS):
        if k:
            marked = placed.withColumn("next", _entry(book)).checkpoint()
            moved = marked.where("next != entry").withColumn("entry", F.col("next")).repartition(*home)
            placed = marked.where("next = entry").union(moved).drop("next")
        sums = placed.groupBy("position", "entry").agg(F.count("*").alias("members"), *(F.sum(F.get("part", F.lit(i))) for i in range(width)))
        for position, entry, members, *total in sums.collect():  # at most one row for each entry
            book.entries[position, entry] = [t // members for t in total]
    return book


def encode(vector: Column | str, book: Codebooks) -> Column:
    """A struct of the ``code``, one byte for each part, and the ``error``, the summed squared distance; null for vectors that take no part."""
    width = book.entries.shape[2]

    @F.arrow_udf("code binary, error long")
    def code(column: pa.Array) -> pa.Array:
        used = column.is_valid().to_numpy(zero_copy_only=False)
        whole = _matrix(column.drop_null(), max(width, 1) * PARTS)
        found = [nearest(whole[:, p * width:(p + 1) * width], book.entries[p]) for p in range(PARTS)] if len(whole) else []
        codes, errors = np.full(len(used), None, dtype=object), np.zeros(len(used), np.int64)
        if found:
            codes[used] = [row.tobytes() for row in np.stack([f[0] for f in found], axis=1).astype(np.uint8)]
            errors[used] = sum(f[1] for f in found)
        return pa.StructArray.from_arrays([pa.array(codes, pa.binary()), pa.array(errors)], names=["code", "error"], mask=pa.array(~used))

    return code(whole_numbers(F.col(vector) if isinstance(vector, str) else vector, book.length, width))
