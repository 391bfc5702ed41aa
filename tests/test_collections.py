"""Column operators on small built rows."""

from __future__ import annotations

from ratewise.functions.collections import format_ranked, format_rule
from ratewise.functions.columns import vec_add, vec_scale, vec_sq_dist, vec_sq_norm, vec_sub
from ratewise.operators import matrix as MX


def test_formats(spark):
    df = spark.createDataFrame([(["a", "b"], "c", 0.75, [3, 1], [0.5, 0.25])], "x array<string>, y string, c double, i array<int>, s array<double>")
    r = df.select(format_rule("x", "y", "c").alias("rule"), format_ranked("i", "s").alias("list")).first()
    assert (r["rule"], r["list"]) == ("a,b-->c-->0.75", "3:0.5,1:0.25,")


def test_vectors(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0], [4.0, 6.0, 8.0])], "u array<double>, v array<double>")
    r = df.select(vec_add("u", "v").alias("add"), vec_sub("v", "u").alias("sub"), vec_scale("u", 2).alias("scale"),
                  vec_sq_norm("u").alias("n2"), vec_sq_dist("u", "v").alias("d2")).first()
    assert r["add"] == [5.0, 8.0, 11.0] and r["sub"] == [3.0, 4.0, 5.0] and r["scale"] == [2.0, 4.0, 6.0]
    assert r["n2"] == 14.0 and r["d2"] == 50.0


def test_matrix_transpose_and_rows(spark):
    e = spark.createDataFrame([(3, 0, 2.25), (0, 4, -1.0), (3, 4, 7.0)], "i long, j long, value double")
    t = sorted(tuple(r) for r in MX.transpose(e).collect())
    assert t == [(0, 3, 2.25), (4, 0, -1.0), (4, 3, 7.0)]
    rows = {r["i"]: r["entries"] for r in MX.to_rows(MX.transpose(e)).collect()}
    assert rows == {0: {3: 2.25}, 4: {0: -1.0, 3: 7.0}}
    s = MX.shape(e).first()
    assert (s["n_rows"], s["n_cols"]) == (4, 5)
