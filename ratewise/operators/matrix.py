"""Distributed sparse matrices held as coordinate entries ``(i, j, value)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def transpose(entries: DataFrame) -> DataFrame:
    """Swap row and column indices."""
    return entries.select(F.col("j").alias("i"), F.col("i").alias("j"), "value")


def to_rows(entries: DataFrame) -> DataFrame:
    """Gather entries into one sparse row per row index, ``(i, entries
    map<j, value>)``; rows without entries are absent.  Repeated (i, j)
    entries are summed first, as a coordinate matrix adds duplicates."""
    summed = entries.groupBy("i", "j").agg(F.sum("value").alias("value"))
    return summed.groupBy("i").agg(F.map_from_entries(F.collect_list(F.struct("j", "value"))).alias("entries"))


def shape(entries: DataFrame) -> DataFrame:
    """Row and column counts: one more than the largest index of each."""
    return entries.agg((F.max("i") + 1).alias("n_rows"), (F.max("j") + 1).alias("n_cols"))
