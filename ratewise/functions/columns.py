"""Column expressions shared by the readers and jobs.

All of these are built-in Spark expressions, so they stay inside
whole-stage code generation and push down where Spark allows it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or
# a bare fraction), optional exponent.  Stricter than a cast, which would also
# take "NaN", "Infinity" or a trailing type letter.  \z is the very end; $ would
# also match before a last line break.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

RATING_MIN = 0.5
RATING_MAX = 5.0


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(c) -> Column:
    """True when the string is a plain decimal number (NULL stays false)."""
    return F.coalesce(col_of(c).rlike(NUMBER_PATTERN), F.lit(False))


def to_number(c) -> Column:
    """The string as a double when it is a plain number, else NULL."""
    c = col_of(c)
    return F.when(is_number(c), c.try_cast("double"))


def is_integer(c) -> Column:
    return F.coalesce(col_of(c).rlike(INTEGER_PATTERN), F.lit(False))


def double_or_zero(c) -> Column:
    """Parse a double; a missing or invalid value gives 0.0."""
    return F.coalesce(to_number(c), F.lit(0.0))


def trim_ws(c) -> Column:
    """Trim ASCII white space (space, tab, carriage return, newline) at both ends."""
    return F.regexp_replace(col_of(c), r"^[ \t\r\n]+|[ \t\r\n]+\z", "")


def split_ws(c) -> Column:
    """Split on runs of white space, dropping empty pieces."""
    return F.filter(F.split(col_of(c), r"\s+"), lambda t: t != "")


def numbers_or_null(parts: Column) -> Column:
    """Cast an array of strings to doubles; NULL if any element is not a number."""
    ok = F.forall(parts, lambda t: t.rlike(NUMBER_PATTERN))
    return F.when(ok, F.transform(parts, lambda t: t.try_cast("double")))


# ---------------------------------------------------------------- ratings


def rating_is_valid(c="rating") -> Column:
    """A rating is usable when present, not NaN and on the half-star scale range."""
    c = col_of(c)
    return (
        c.isNotNull()
        & ~F.isnan(c)
        & (c >= F.lit(RATING_MIN))
        & (c <= F.lit(RATING_MAX))
    )


def rating_invalid_reason(c="rating") -> Column:
    """'null', 'nan' or 'out_of_range' for a rejected rating, NULL when valid."""
    c = col_of(c)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(F.isnan(c), F.lit("nan"))
        .when((c < F.lit(RATING_MIN)) | (c > F.lit(RATING_MAX)), F.lit("out_of_range"))
    )


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], keep: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    Done as ``max(struct(order..., keep...))``: one aggregate with map-side
    partial aggregation, so a hot key costs one partial row per task
    instead of all its rows, and no window has to gather a key's rows.
    Spark runs it sort-based (partial sort-aggregate, exchange, final
    sort-aggregate) because the buffer is a struct.
    """
    fields = list(dict.fromkeys(order + [k for k in keep if k not in keys]))
    best = F.max(F.struct(*[F.col(f) for f in fields])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.{f}").alias(f) for f in keep if f not in keys])


# ------------------------------------------------------------ vector math


def vec_add(a, b) -> Column:
    return F.zip_with(col_of(a), col_of(b), lambda x, y: x + y)


def vec_sub(a, b) -> Column:
    return F.zip_with(col_of(a), col_of(b), lambda x, y: x - y)


def vec_scale(a, s) -> Column:
    s = col_of(s) if not isinstance(s, (int, float)) else F.lit(float(s))
    return F.transform(col_of(a), lambda x: x * s)


def vec_dot(a, b) -> Column:
    prods = F.zip_with(col_of(a), col_of(b), lambda x, y: x * y)
    return F.aggregate(prods, F.lit(0.0), lambda acc, x: acc + x)


def vec_sq_norm(a) -> Column:
    return F.aggregate(col_of(a), F.lit(0.0), lambda acc, x: acc + x * x)


def vec_sq_dist(a, b) -> Column:
    diffs = F.zip_with(col_of(a), col_of(b), lambda x, y: (x - y) * (x - y))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x)
