"""Text forms of recommendation lists and association rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratewise.functions.columns import col_of


def format_ranked(items, scores, sep: str = ",") -> Column:
    """'item:score,' pairs in the given order, each followed by ``sep``."""
    pairs = F.arrays_zip(col_of(items).alias("i"), col_of(scores).alias("s"))
    return F.concat(F.array_join(F.transform(pairs, lambda p: F.concat(
        p["i"].cast("string"), F.lit(":"), p["s"].cast("string"))), sep), F.lit(sep))


def format_rule(antecedent, consequent, confidence) -> Column:
    """A rule as 'a,b-->c-->confidence'."""
    return F.concat(F.array_join(col_of(antecedent), ","), F.lit("-->"), col_of(consequent).cast("string"),
                    F.lit("-->"), col_of(confidence).cast("string"))
