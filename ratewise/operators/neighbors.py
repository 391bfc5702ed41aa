"""Exact nearest rows in the plane, through cells that hold about equally many rows.

A bounded sample of the training points is halved again and again, at the median
of its wider side.  Outliers and uneven or constant values therefore change the
cells' shapes, not how many rows they hold.  Every query is first compared
with the rows of its own cell; the ``k``-th distance found there tells which other
cells can hold a nearer row, and only those are searched.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.session import shared_dir

#: Rows wanted in a cell, and the most cells; beyond their product, cells grow with the table.
CELL_ROWS, MOST_CELLS = 1 << 10, 1 << 15
#: Sampled points that place one cell.
CELL_SAMPLE = 32
#: Queries compared with a cell in one task, and distances held at once.
TASK_QUERIES, DISTANCES = 1 << 15, 1 << 21

FOUND = "query_id string, qh double, qw double, train_id string, label int, distance double"


class Cells:
    """A tree of cuts; its leaves are cells that cover the plane.

    No cell holds fewer than ``fewest`` of the sampled points, unless all do.
    """

    def __init__(self, sample: np.ndarray, fewest: int):
        groups, cuts = [sample], []
        for at, points in enumerate(groups):  # grows while it is read
            axis, value = self._cut(points, fewest)
            cuts.append((axis, value, 0 if value is None else len(groups)))
            if value is not None:
                below = points[:, axis] < value
                groups += [points[below], points[~below]]
            groups[at] = None
        self.axis = np.array([c[0] for c in cuts])
        self.value = np.array([c[1] or 0.0 for c in cuts])
        self.child = np.array([c[2] for c in cuts])  # the second child follows the first
        self.low, self.high = np.full((len(cuts), 2), np.inf), np.full((len(cuts), 2), -np.inf)

    def enclose(self, cells: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        """Draw each cell's box around the rows that it holds, and the boxes of larger regions around those."""
        self.low[cells], self.high[cells] = low, high
        for node in np.flatnonzero(self.child)[::-1]:
            both = slice(self.child[node], self.child[node] + 2)
            self.low[node], self.high[node] = self.low[both].min(axis=0), self.high[both].max(axis=0)

    @staticmethod
    def _cut(points: np.ndarray, fewest: int):
        """Where to halve the points: the wider side, unless equal values make that uneven."""
        size, choices = len(points), []
        if size < 2 * max(CELL_SAMPLE, 4 * fewest):
            return 0, None
        for axis in (0, 1):
            values = np.sort(points[:, axis])
            middle = values[size // 2]
            for below in (np.searchsorted(values, middle), np.searchsorted(values, middle, "right")):
                if fewest <= below <= size - fewest:
                    choices.append((min(below, size - below, size // 4), values[-1] - values[0], axis, values[below]))
        return max(choices)[2:] if choices else (0, None)

    def own(self, points: np.ndarray) -> np.ndarray:
        """The cell of each point."""
        at = np.zeros(len(points), dtype=int)
        while (inner := np.flatnonzero(self.child[at])).size:
            node = at[inner]
            at[inner] = self.child[node] + (points[inner, self.axis[node]] >= self.value[node])
        return at

    def within(self, points: np.ndarray, reach: np.ndarray) -> list[np.ndarray]:
        """The other cells whose boxes come as near to each point as its ``reach``."""
        rows, at, found = np.arange(len(points)), np.zeros(len(points), dtype=int), []
        own = self.own(points)
        while rows.size:
            gap = np.maximum(np.maximum(self.low[at] - points[rows], points[rows] - self.high[at]), 0)
            near = np.hypot(*gap.T) <= reach[rows] * (1 + 1e-12)  # rounding must not lose a tie
            rows, at = rows[near], at[near]
            cell = self.child[at] == 0
            found.append(np.column_stack([rows, at])[cell & (at != own[rows])])
            rows, at = np.repeat(rows[~cell], 2), np.repeat(self.child[at[~cell]], 2)
            at[1::2] += 1
        found = np.concatenate(found) if found else np.zeros((0, 2), dtype=int)
        found = found[np.argsort(found[:, 0], kind="stable")]
        return np.split(found[:, 1], np.searchsorted(found[:, 0], np.arange(1, len(points))))


def _nearest_in_cell(k: int):
    """The ``k`` rows of a cell nearest to each query; equal distances by training id."""
    def find(queries: pa.Table, people: pa.Table) -> pa.Table:
        people = people.sort_by([("train_id", "ascending"), ("label", "ascending")])
        th, tw = (people.column(c).to_numpy() for c in ("th", "tw"))
        qh, qw = (queries.column(c).to_numpy() for c in ("qh", "qw"))
        step, found = max(1, DISTANCES // max(len(th), 1)), [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        for start in range(0, len(qh) if len(th) else 0, step):
            part = slice(start, start + step)
            distance = np.sqrt((qh[part, None] - th) ** 2 + (qw[part, None] - tw) ** 2)
            last = min(k, len(th)) - 1
            row, column = np.nonzero(distance <= np.partition(distance, last, axis=1)[:, last, None])
            order = np.lexsort((distance[row, column], row))  # keeps equal ones by id
            row, column = row[order], column[order]
            best = np.arange(len(row)) - np.searchsorted(row, row) < k
            row, column = row[best], column[best]
            found.append((row + start, column, distance[row, column]))
        row, column, distance = map(np.concatenate, zip(*found))
        asked, chosen = queries.select(["query_id", "qh", "qw"]).take(row), people.select(["train_id", "label"]).take(column)
        return pa.table([*asked.columns, *chosen.columns, pa.array(distance)], names=asked.column_names + chosen.column_names + ["distance"])
    return find


def _search(visits: DataFrame, people: DataFrame, k: int) -> DataFrame:
    """Compare queries with the cells they visit; a much visited cell is copied to several tasks."""
    parts = F.broadcast(visits.groupBy("cell").agg(F.ceil(F.count("*") / TASK_QUERIES).cast("int").alias("parts")))  # one row per cell
    asked = visits.join(parts, "cell").withColumn("part", F.pmod(F.xxhash64("query_id", "qh", "qw"), "parts").cast("int")).drop("parts")
    held = people.join(parts, "cell").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    return asked.groupBy("cell", "part").cogroup(held.groupBy("cell", "part")).applyInArrow(_nearest_in_cell(k), FOUND)


def nearest_rows(queries: DataFrame, train: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` training rows nearest to every query in (height, weight):
    ``(query_id, train_id, label, distance)``.

    Equal distances are ordered by training id.  Of fewer than ``k`` training
    rows, all are returned.  A repeated query counts once; repeated training rows
    count as often as they occur.  Heights and weights are finite numbers.
    """
    shared_dir(train.sparkSession)
    # Of equal points only the k smallest ids can be among the nearest.
    same = Window.partitionBy("th", "tw").orderBy("train_id", "label")
    people = train.select(F.col("id").alias("train_id"), "label", F.col("height").alias("th"), F.col("weight").alias("tw")).withColumn(
        "place", F.row_number().over(same)).where(F.col("place") <= k).drop("place").checkpoint()
    total = people.count()
    points = min(MOST_CELLS, total // CELL_ROWS + 1) * max(CELL_SAMPLE, 4 * k)
    sample = people.select("th", "tw").sample(min(1.0, points / max(total, 1)), seed=7).toPandas().to_numpy(dtype=float)
    cells = Cells(sample, k)

    @F.pandas_udf("int")
    def own(height: pd.Series, weight: pd.Series) -> pd.Series:
        return pd.Series(cells.own(np.column_stack([height, weight])))

    @F.pandas_udf("array<int>")
    def within(height: pd.Series, weight: pd.Series, reach: pd.Series) -> pd.Series:
        return pd.Series(cells.within(np.column_stack([height, weight]), reach.to_numpy()))

    people = people.withColumn("cell", own("th", "tw"))
    boxes = people.groupBy("cell").agg(F.min("th"), F.min("tw"), F.max("th"), F.max("tw")).toPandas().to_numpy(dtype=float)
    cells.enclose(boxes[:, 0].astype(int), boxes[:, 1:3], boxes[:, 3:])
    asked = queries.select(F.col("id").alias("query_id"), F.col("height").alias("qh"), F.col("weight").alias("qw")).distinct()
    first = _search(asked.withColumn("cell", own("qh", "qw")), people, k).checkpoint()
    reach = F.when(F.count("*") >= k, F.max("distance")).otherwise(float("inf"))
    others = first.groupBy("query_id", "qh", "qw").agg(reach.alias("reach")).select("query_id", "qh", "qw", F.explode(within("qh", "qw", "reach")).alias("cell"))
    best = Window.partitionBy("query_id").orderBy("distance", "train_id", "label")
    return first.union(_search(others, people, k)).withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).select(
        "query_id", "train_id", "label", "distance")
