"""k-means: Spark's scalable k-means, best of several runs, and the
hand-rolled assign-and-average loop with an error-change stopping rule.

Centers are model-sized (k rows); each round of the hand-rolled loop brings
only the k new centers and the total error back to the driver and applies
the centers as literals, so assignment is a narrow projection and the
averaging one aggregate with partial sums per task.
"""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions.columns import vec_sq_dist

log = logging.getLogger("ratewise")


def centers_literal(centers: list[list[float]]) -> Column:
    return F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])


def nearest_center(features: str, centers: list[list[float]]) -> tuple[Column, Column]:
    """(index, squared distance) of the nearest center, ties to the lower index."""
    dists = [F.struct(vec_sq_dist(F.col(features), F.array(*[F.lit(float(x)) for x in c])).alias("d"),
                      F.lit(i).alias("i")) for i, c in enumerate(centers)]
    best = dists[0] if len(dists) == 1 else F.least(*dists)
    return best["i"], best["d"]


def fit_kmeans(points: DataFrame, k: int, max_iter: int, seed: int = 1, init_steps: int = 2):
    """Spark k-means with scalable k-means++ (k-means||) seeding."""
    vec = points.withColumn("vec", array_to_vector("features"))
    model = KMeans(k=k, maxIter=max_iter, seed=seed, initMode="k-means||", initSteps=init_steps,
                   featuresCol="vec").fit(vec)
    return model


def model_centers(model) -> list[list[float]]:
    return [c.tolist() for c in model.clusterCenters()]


def assign(points: DataFrame, centers: list[list[float]], features: str = "features") -> DataFrame:
    """Add ``cluster_id`` and ``sq_dist`` (to the nearest center)."""
    idx, d = nearest_center(features, centers)
    return points.withColumn("cluster_id", idx.cast("int")).withColumn("sq_dist", d)


def cluster_sizes(points: DataFrame, centers: list[list[float]]) -> DataFrame:
    spark = points.sparkSession
    counts = {r["cluster_id"]: r["n"] for r in assign(points, centers).groupBy("cluster_id")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = [(i, [float(x) for x in c], int(counts.get(i, 0))) for i, c in enumerate(centers)]
    return spark.createDataFrame(rows, "cluster_id int, center array<double>, n_points bigint")


def best_of_runs(points: DataFrame, k: int, max_iter: int, seeds=(1, 2, 3)):
    """Run k-means once per seed and keep the run with the lowest total
    squared distance; returns (centers, cost, all costs)."""
    costs, best = [], None
    for s in seeds:
        model = fit_kmeans(points, k, max_iter, seed=s)
        centers = model_centers(model)
        cost = assign(points, centers).agg(F.sum("sq_dist")).first()[0]
        costs.append(cost)
        log.info("kmeans seed=%s cost=%s", s, cost)
        if best is None or cost < best[1]:
            best = (centers, cost)
    return best[0], best[1], costs


def lloyd(points: DataFrame, initial: list[list[float]], max_iter: int = 50, tol: float = 0.1):
    """Assign-and-average rounds from ``initial`` centers until the total
    squared error changes by at most ``tol`` or ``max_iter`` rounds ran.

    An empty cluster keeps its center.  Returns (centers, rounds, errors).
    """
    centers = [list(map(float, c)) for c in initial]
    dim = len(centers[0])
    prev = None
    errors = []
    rounds = 0
    for _ in range(max_iter):
        rounds += 1
        assigned = assign(points, centers)
        stats = assigned.groupBy("cluster_id").agg(
            F.count(F.lit(1)).alias("n"), F.sum("sq_dist").alias("e"),
            *[F.avg(F.get(F.col("features"), j)).alias(f"m{j}") for j in range(dim)],
        ).collect()
        total = sum(r["e"] for r in stats)
        errors.append(total)
        for r in stats:
            centers[r["cluster_id"]] = [float(r[f"m{j}"]) for j in range(dim)]
        if prev is not None and abs(prev - total) <= tol:
            break
        prev = total
    return centers, rounds, errors
