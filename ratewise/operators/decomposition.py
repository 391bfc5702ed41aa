"""Column statistics, principal components and truncated SVD of a tall,
narrow matrix held as ``(row id, features array<double>)`` rows.

The d x d covariance or Gram matrix is one distributed aggregate (partial
sums per task, d * (d + 1) / 2 numbers); only that small matrix comes to the
driver for the eigen-decomposition, and projections are applied back as
literal expressions.  Keep ``d`` small: the driver holds d^2 numbers.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column_summary(points: DataFrame, features: str = "features") -> DataFrame:
    """Per dimension: n, max, mean, sample variance (NULL for one row) and L1 norm."""
    cells = points.select(F.posexplode(features).alias("dim", "v"))
    return cells.groupBy("dim").agg(
        F.count(F.lit(1)).alias("n"), F.max("v").alias("max"), F.avg("v").alias("mean"),
        F.var_samp("v").alias("variance"), F.sum(F.abs("v")).alias("norm_l1"),
    ).select(F.col("dim").cast("int").alias("dim"), "n", "max", "mean", "variance", "norm_l1")


def _moments(points: DataFrame, d: int, features: str):
    x = [F.get(F.col(features), j) for j in range(d)]
    exprs = [F.count(F.lit(1)).alias("n")]
    exprs += [F.sum(x[j]).alias(f"s{j}") for j in range(d)]
    exprs += [F.sum(x[i] * x[j]).alias(f"p{i}_{j}") for i in range(d) for j in range(i, d)]
    r = points.agg(*exprs).first()
    n = r["n"]
    s = np.array([r[f"s{j}"] or 0.0 for j in range(d)])
    g = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            g[i, j] = g[j, i] = r[f"p{i}_{j}"] or 0.0
    return n, s, g


def _orient(vectors: np.ndarray) -> np.ndarray:
    """Flip each column so its largest-magnitude element is positive."""
    out = vectors.copy()
    for c in range(out.shape[1]):
        if out[np.argmax(np.abs(out[:, c])), c] < 0:
            out[:, c] = -out[:, c]
    return out


def principal_components(points: DataFrame, k: int, d: int, features: str = "features") -> np.ndarray:
    """The ``k`` leading unit eigenvectors (d x k) of the sample covariance
    (divisor n - 1), each signed so its largest-magnitude element is positive."""
    n, s, g = _moments(points, d, features)
    mean = s / n
    cov = (g - n * np.outer(mean, mean)) / (n - 1)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    return _orient(vecs[:, order])


def components_table(spark, comps: np.ndarray) -> DataFrame:
    rows = [(int(c), int(j), float(comps[j, c])) for c in range(comps.shape[1]) for j in range(comps.shape[0])]
    return spark.createDataFrame(rows, "component int, dim int, loading double")


def project(features: str, vectors: np.ndarray) -> list[Column]:
    """Dot product of the features with each column of ``vectors``."""
    cols = []
    for c in range(vectors.shape[1]):
        expr = F.lit(0.0)
        for j in range(vectors.shape[0]):
            expr = expr + F.get(F.col(features), j) * F.lit(float(vectors[j, c]))
        cols.append(expr)
    return cols


def truncated_svd(points: DataFrame, k: int, d: int, rcond: float = 1e-9, features: str = "features"):
    """Singular values and right singular vectors of the uncentered matrix
    by its Gram matrix; values below ``rcond`` times the largest are
    dropped.  Returns (s, V) with V's columns signed by their
    largest-magnitude element."""
    _, _, g = _moments(points, d, features)
    vals, vecs = np.linalg.eigh(g)
    order = np.argsort(vals)[::-1][:k]
    # Roots of the Gram matrix's eigenvalues are noise below about 1e-8 of the
    # largest, so each value is measured again as the length of A v.
    lengths = [F.sqrt(F.sum(c * c)) for c in project(features, vecs[:, order])]
    s = np.array([x or 0.0 for x in points.agg(*lengths).first()])
    keep = s > rcond * (s[0] if len(s) else 0.0)
    return s[keep], _orient(vecs[:, order][:, keep])
