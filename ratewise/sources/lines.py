"""Parsers for line-oriented inputs already loaded as DataFrames of text.

Each parser keeps one row per input line and a ``status`` column
('ok', 'blank', 'bad', and for spend files also 'header'), so that nothing is
silently dropped: callers filter ``status = 'ok'`` and route the rest to a
quarantine.  All parsing is built-in column expressions; a malformed line
never fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions.columns import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    is_integer,
    is_number,
    numbers_or_null,
    split_ws,
    trim_ws,
)

SPEND_HEADER_MARKER = "Channel"
SPEND_WIDTH = 8


def _status(blank: Column, ok: Column, header: Column | None = None) -> Column:
    expr = F.when(header, F.lit("header")) if header is not None else None
    expr = (expr.when(blank, F.lit("blank")) if expr is not None else F.when(blank, F.lit("blank")))
    return expr.when(ok, F.lit("ok")).otherwise(F.lit("bad"))


# ------------------------------------------------------------ spend CSV


def parse_spend_lines(
    lines: DataFrame,
    line_col: str = "line",
    header_marker: str = SPEND_HEADER_MARKER,
    width: int = SPEND_WIDTH,
) -> DataFrame:
    """Parse customers' yearly spend CSV lines.

    A line containing ``header_marker`` is a header; a line empty after
    trimming is blank.  Otherwise the trimmed line loses one trailing comma,
    splits on ',', and each field is trimmed.  The line is ok with exactly
    ``width`` numeric fields.  An empty field makes the line bad instead of
    shifting the later columns.  Returns the input columns plus ``status``
    and ``features`` (array<double>, NULL unless ok).
    """
    raw = F.col(line_col)
    body = F.regexp_replace(trim_ws(raw), ",$", "")
    fields = F.transform(F.split(body, ",", -1), lambda t: trim_ws(t))
    nums = numbers_or_null(fields)
    header = raw.contains(header_marker)
    blank = trim_ws(raw) == ""
    ok = (F.size(fields) == width) & nums.isNotNull()
    status = _status(blank, ok, header)
    return lines.withColumn("status", status).withColumn(
        "features", F.when(F.col("status") == "ok", nums)
    )


# ------------------------------------------------- 'label,f1 f2 ...' text


def parse_labeled_text(lines: DataFrame, line_col: str = "line", width: int = 4) -> DataFrame:
    """Parse ``label,f1 f2 ...`` lines (tree and naive Bayes files).

    The trimmed line splits at its first ','; the left part is the label and
    the right part splits on runs of spaces into exactly ``width`` features.
    Adds ``status``, ``label`` and ``features``.
    """
    t = trim_ws(F.col(line_col))
    has_comma = F.instr(t, ",") > 0
    left = F.substring_index(t, ",", 1)
    right = F.expr("substring({0}, instr({0}, ',') + 1)".format("_t"))
    df = lines.withColumn("_t", t)
    parts = F.filter(F.split(right, " +"), lambda s: s != "")
    nums = numbers_or_null(parts)
    ok = has_comma & is_number(left) & (F.size(parts) == width) & nums.isNotNull()
    df = df.withColumn("status", _status(F.col("_t") == "", ok))
    is_ok = F.col("status") == "ok"
    return df.select(
        *[c for c in lines.columns],
        "status",
        F.when(is_ok, left.try_cast("double")).alias("label"),
        F.when(is_ok, nums).alias("features"),
    )


# ---------------------------------------------- MLlib labeled-point text

_DENSE_RE = r"^\(([^,()\[\]]*),\[([^\[\]]*)\]\)$"
_SPARSE_RE = r"^\(([^,()\[\]]*),\(([^,()\[\]]*),\[([^\[\]]*)\],\[([^\[\]]*)\]\)\)$"


def _list_items(c: Column) -> Column:
    """Comma-separated list body to trimmed strings; '' is an empty list."""
    return F.when(c == "", F.array().cast("array<string>")).otherwise(
        F.transform(F.split(c, ",", -1), lambda s: trim_ws(s))
    )


def parse_labeled_points(lines: DataFrame, line_col: str = "line", width: int = 6) -> DataFrame:
    """Parse ``(label,[v,...])`` or ``(label,(n,[i,...],[v,...]))`` lines.

    Sparse indices are 0-based, must be distinct and below ``n``; the vector
    must have ``width`` elements.  Features come back dense.  Adds
    ``status``, ``label`` and ``features``.
    """
    t = trim_ws(F.col(line_col))
    df = lines.withColumn("_t", t)
    dense = F.col("_t").rlike(_DENSE_RE)
    sparse = F.col("_t").rlike(_SPARSE_RE)
    d_label = trim_ws(F.regexp_extract("_t", _DENSE_RE, 1))
    d_vals = numbers_or_null(_list_items(F.regexp_extract("_t", _DENSE_RE, 2)))
    s_label = trim_ws(F.regexp_extract("_t", _SPARSE_RE, 1))
    s_size = trim_ws(F.regexp_extract("_t", _SPARSE_RE, 2))
    s_idx_txt = _list_items(F.regexp_extract("_t", _SPARSE_RE, 3))
    s_vals = numbers_or_null(_list_items(F.regexp_extract("_t", _SPARSE_RE, 4)))
    idx_ok = F.forall(s_idx_txt, lambda s: s.rlike(INTEGER_PATTERN))
    s_idx = F.when(idx_ok, F.transform(s_idx_txt, lambda s: s.try_cast("int")))
    n = F.when(is_integer(s_size), s_size.try_cast("int"))

    dense_ok = dense & is_number(d_label) & d_vals.isNotNull() & (F.size(d_vals) == width)
    sparse_ok = (
        sparse
        & is_number(s_label)
        & (n == width)
        & s_idx.isNotNull()
        & s_vals.isNotNull()
        & (F.size(s_idx) == F.size(s_vals))
        & (F.size(F.array_distinct(s_idx)) == F.size(s_idx))
        & F.forall(s_idx, lambda i: (i >= 0) & (i < n))
    )
    pairs = F.arrays_zip(s_idx.alias("i"), s_vals.alias("v"))
    sparse_dense = F.transform(
        F.sequence(F.lit(0), F.lit(width - 1)),
        lambda j: F.aggregate(
            pairs, F.lit(0.0), lambda acc, p: acc + F.when(p["i"] == j, p["v"]).otherwise(F.lit(0.0))
        ),
    )
    df = df.withColumn("status", _status(F.col("_t") == "", dense_ok | sparse_ok))
    return df.select(
        *lines.columns,
        "status",
        F.when(dense_ok, d_label.try_cast("double"))
        .when(sparse_ok, s_label.try_cast("double"))
        .alias("label"),
        F.when(dense_ok, d_vals).when(sparse_ok, sparse_dense).alias("features"),
    )


# --------------------------------------------------------------- LIBSVM

_LIBSVM_PAIR = r"^[0-9]+:[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
#: Indices are kept as 32-bit numbers.
_LAST_INDEX = 2**31 - 1


def parse_libsvm_tokens(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """First pass over LIBSVM lines ``label i:v ...`` (1-based indices).

    Adds ``status``, ``label``, ``indices`` (0-based) and ``values``.  A line
    is ok when the first token is a number and the rest are ``i:v`` with
    integer ``i`` from 1 to ``_LAST_INDEX`` strictly ascending.
    """
    t = trim_ws(F.col(line_col))
    toks = split_ws(t)
    rest = F.slice(toks, 2, F.greatest(F.size(toks) - 1, F.lit(0)))
    pairs_ok = F.forall(rest, lambda s: s.rlike(_LIBSVM_PAIR))
    idx = F.transform(rest, lambda s: F.substring_index(s, ":", 1).try_cast("long"))
    vals = F.transform(rest, lambda s: F.substring_index(s, ":", -1).try_cast("double"))
    ascending = F.forall(
        F.sequence(F.lit(1), F.greatest(F.size(idx) - 1, F.lit(1))),
        lambda k: (F.size(idx) < 2) | (F.try_element_at(idx, k) < F.try_element_at(idx, k + 1)),
    )
    df = lines.withColumn("_t", t).withColumn("_toks", toks)
    first = F.try_element_at(F.col("_toks"), F.lit(1))
    ok = (F.size("_toks") >= 1) & is_number(first) & pairs_ok
    ok = ok & F.when(pairs_ok, ascending & F.forall(idx, lambda i: i.isNotNull() & (i >= 1) & (i <= _LAST_INDEX)))
    df = df.withColumn("status", _status(F.col("_t") == "", F.coalesce(ok, F.lit(False))))
    is_ok = F.col("status") == "ok"
    return df.select(
        *lines.columns,
        "status",
        F.when(is_ok, first.try_cast("double")).alias("label"),
        F.when(is_ok, F.transform(idx, lambda i: (i - 1).cast("int"))).alias("indices"),
        F.when(is_ok, vals).alias("values"),
    )


def densify(indices: Column, values: Column, width: int) -> Column:
    """Dense array of ``width`` doubles from strictly ascending 0-based indices."""
    m = F.map_from_arrays(indices, values)
    return F.transform(
        F.sequence(F.lit(0), F.lit(width - 1)),
        lambda j: F.coalesce(F.try_element_at(m, j), F.lit(0.0)),
    )


def parse_libsvm(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """LIBSVM lines to ``label`` and dense 0-based ``features``.

    The width is the largest index over ok lines, found by one aggregate
    (a single number comes back to the driver).
    """
    tokens = parse_libsvm_tokens(lines, line_col)
    width = (
        tokens.where(F.col("status") == "ok")
        .agg(F.max(F.array_max("indices")).alias("d"))
        .first()["d"]
    )
    width = int(width) + 1 if width is not None else 0
    if width == 0:
        feats = F.when(F.col("status") == "ok", F.array().cast("array<double>"))
    else:
        feats = F.when(F.col("status") == "ok", densify(F.col("indices"), F.col("values"), width))
    return tokens.select(*lines.columns, "status", "label", feats.alias("features"))


# ------------------------------------------------------- people rows


def parse_knn_rows(lines: DataFrame, line_col: str = "line", source_col: str = "source",
                   train_source: str = "knn_train") -> DataFrame:
    """People rows ``id height weight [label]`` split on runs of spaces or tabs.

    Training lines need four fields (integer label), query lines three.
    Adds ``status``, ``id``, ``height``, ``weight`` and ``label``.
    """
    t = trim_ws(F.col(line_col))
    toks = F.filter(F.split(t, "[ \t]+"), lambda s: s != "")
    df = lines.withColumn("_t", t).withColumn("_toks", toks)
    is_train = F.col(source_col) == train_source
    h, w, lab = (F.try_element_at(F.col("_toks"), F.lit(i)) for i in (2, 3, 4))
    want = F.when(is_train, F.lit(4)).otherwise(F.lit(3))
    ok = (F.size("_toks") == want) & is_number(h) & is_number(w)
    ok = ok & (~is_train | (is_integer(lab) & lab.try_cast("int").isNotNull()))
    df = df.withColumn("status", _status(F.col("_t") == "", F.coalesce(ok, F.lit(False))))
    is_ok = F.col("status") == "ok"
    return df.select(
        *lines.columns,
        "status",
        F.when(is_ok, F.try_element_at(F.col("_toks"), F.lit(1))).alias("id"),
        F.when(is_ok, h.try_cast("double")).alias("height"),
        F.when(is_ok, w.try_cast("double")).alias("weight"),
        F.when(is_ok & is_train, lab.try_cast("int")).alias("label"),
    )


# ------------------------------------------------------- loan records


def parse_loan_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """'&'-separated loan records into ``loanappid``, ``basic``, ``update_time``.

    Missing fields are NULL, present-but-empty fields are ''; nothing is
    trimmed; fields past the third are ignored.
    """
    parts = F.split(F.col(line_col), "&", -1)
    return lines.select(
        *[c for c in lines.columns if c != line_col],
        F.get(parts, 0).alias("loanappid"),
        F.get(parts, 1).alias("basic"),
        F.get(parts, 2).alias("update_time"),
    )


# ----------------------------------------------------- basket tokens


def parse_basket(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split a basket line on single spaces, dropping empty pieces; order,
    repeats, case and Unicode are kept."""
    items = F.filter(F.split(F.col(line_col), " ", -1), lambda s: s != "")
    return lines.select(*[c for c in lines.columns if c != line_col], items.alias("items"))


# ------------------------------------------------------- numeric vectors


def parse_vectors(lines: DataFrame, line_col: str = "line", sep: str = "[ \t]+") -> DataFrame:
    """Space- or tab-separated numbers (points, term counts) as dense
    ``features``; the line is ok when every field is a number.  Adds
    ``status`` and ``features``."""
    t = trim_ws(F.col(line_col))
    parts = F.filter(F.split(t, sep), lambda s: s != "")
    nums = numbers_or_null(parts)
    df = lines.withColumn("_t", t)
    df = df.withColumn("status", _status(F.col("_t") == "", nums.isNotNull() & (F.size(parts) > 0)))
    return df.select(*lines.columns, "status", F.when(F.col("status") == "ok", nums).alias("features"))
