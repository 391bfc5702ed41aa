"""Jobs over customers' yearly spend vectors: clustering, summaries,
principal components and SVD."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.sampling import sample_exact
from ratewise.operators import clustering as K
from ratewise.operators import decomposition as D
from ratewise.plans.common import report, run_folder, write_table
from ratewise.plans.lines_jobs import spend_points
from ratewise.sources.lines import SPEND_WIDTH, parse_vectors
from ratewise.sources.text_files import write_cluster_tsv


def kmeans_spend_fit(spark: SparkSession, tables_dir: str, k: int = 2, max_iter: int = 20,
                     seed: int = 1) -> DataFrame:
    """Two-cluster k-means with k-means|| seeding: centers with their sizes;
    reports the total squared distance."""
    pts = spend_points(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    model = K.fit_kmeans(pts, k, max_iter, seed)
    centers = K.model_centers(model)
    cost = K.assign(pts, centers).agg(F.sum("sq_dist")).first()[0]
    out = K.cluster_sizes(pts, centers)
    report(spark, run_folder(spark, "kmeans_spend_fit"), "kmeans_spend_fit", cost=cost)
    pts.unpersist()
    return out


def kmeans_spend_best_of_runs(spark: SparkSession, tables_dir: str, k: int = 8, max_iter: int = 30,
                              seeds=(1, 2, 3), out_dir: str | None = None) -> DataFrame:
    """Three k-means runs (k = 8, 30 iterations); the cheapest run assigns
    every spend line.  Writes the kept centers and reports every run's cost."""
    folder = run_folder(spark, "kmeans_spend_best_of_runs", out_dir)
    pts = spend_points(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    centers, cost, costs = K.best_of_runs(pts, k, max_iter, seeds)
    spark.createDataFrame([(i, c) for i, c in enumerate(centers)], "cluster_id int, center array<double>") \
        .write.mode("overwrite").parquet(f"{folder}/centers")
    out = K.assign(pts, centers).select("line_id", "cluster_id", F.sqrt("sq_dist").alias("distance"))
    write_table(out, f"{folder}/assignments")
    report(spark, folder, "kmeans_spend_best_of_runs", costs=costs, kept_cost=cost)
    pts.unpersist()
    return spark.read.parquet(f"{folder}/assignments")


def kmeans_lloyd_clusters(spark: SparkSession, tables_dir: str, k: int = 2, seed: int = 3,
                          max_iter: int = 50, out_dir: str | None = None) -> DataFrame:
    """Hand-rolled k-means from ``k`` distinct random points until the total
    squared error changes by at most 0.1; writes ``cluster<TAB>v1...`` lines
    and reports the final centers and rounds."""
    folder = run_folder(spark, "kmeans_lloyd_clusters", out_dir)
    pts = spend_points(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    seeds = sample_exact(pts.groupBy("features").agg(F.min("line_id").alias("line_id")), k, seed, "line_id").collect()
    initial = [r["features"] for r in sorted(seeds, key=lambda r: r["line_id"])]
    centers, rounds, errors = K.lloyd(pts, initial, max_iter)
    out = K.assign(pts, centers).select("line_id", "cluster_id", "features")
    write_table(out, f"{folder}/assignments")
    out = spark.read.parquet(f"{folder}/assignments")
    write_cluster_tsv(out, f"{folder}/clusters_tsv")
    report(spark, folder, "kmeans_lloyd_clusters", centers=centers, rounds=rounds, errors=errors)
    pts.unpersist()
    return out


def spend_column_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dimension: count, max, mean, sample variance and L1 norm."""
    return D.column_summary(spend_points(spark, tables_dir))


def spend_pca_components(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Top ``k`` principal components of the sample covariance."""
    comps = D.principal_components(spend_points(spark, tables_dir), k, SPEND_WIDTH)
    return D.components_table(spark, comps)


def spend_pca_projection(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    """Raw (uncentered) spend vectors projected on the two leading components."""
    pts = spend_points(spark, tables_dir)
    comps = D.principal_components(pts, k, SPEND_WIDTH)
    pc = D.project("features", comps)
    return pts.select("line_id", *[c.alias(f"pc{i + 1}") for i, c in enumerate(pc)])


def spend_svd(spark: SparkSession, tables_dir: str, k: int = 2, rcond: float = 1e-9) -> DataFrame:
    """Truncated SVD (k = 2) of the spend matrix as rows of U, s and V."""
    pts = spend_points(spark, tables_dir)
    s, v = D.truncated_svd(pts, k, SPEND_WIDTH, rcond)
    small = [("s", int(c), int(c), float(s[c])) for c in range(len(s))]
    small += [("V", int(j), int(c), float(v[j, c])) for c in range(v.shape[1]) for j in range(v.shape[0])]
    head = spark.createDataFrame(small, "factor string, i bigint, component int, value double")
    if len(s) == 0:
        return head
    u = D.project("features", v / s)
    u_rows = pts.select("line_id", F.array(*[F.struct(F.lit(c).alias("c"), u[c].alias("v"))
                                             for c in range(len(s))]).alias("_u"))
    u_rows = u_rows.select("line_id", F.explode("_u").alias("_e")).select(
        F.lit("U").alias("factor"), F.col("line_id").alias("i"), F.col("_e.c").cast("int").alias("component"),
        F.col("_e.v").alias("value"))
    return head.unionByName(u_rows)


def kmeans_spend_cost_by_k(spark: SparkSession, tables_dir: str, ks=tuple(range(2, 9)),
                           max_iter: int = 20, seed: int = 1) -> DataFrame:
    """Total squared distance to the nearest center for each k (an elbow
    curve for choosing k), with k = 1 (the overall mean) as the baseline
    row.  The points are read once and persisted for all fits."""
    pts = spend_points(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    rows = []
    for k in ks:
        centers = K.model_centers(K.fit_kmeans(pts, k, max_iter, seed))
        rows.append((int(k), float(K.assign(pts, centers).agg(F.sum("sq_dist")).first()[0] or 0.0)))
    n = pts.count()
    if n:
        mean = pts.select(*[F.avg(F.get(F.col("features"), j)).alias(f"m{j}") for j in range(SPEND_WIDTH)]).first()
        rows.append((1, float(K.assign(pts, [[mean[f"m{j}"] for j in range(SPEND_WIDTH)]])
                              .agg(F.sum("sq_dist")).first()[0])))
    pts.unpersist()
    return spark.createDataFrame(sorted(rows), "k int, cost double")


def cluster_number_files(spark: SparkSession, files: dict[str, str], training: str, k: int = 2, max_iter: int = 20, seed: int = 1) -> DataFrame:
    """Fit ``k`` clusters to the points of one text file, and assign the points of all.

    ``files`` maps names to paths; a line holds numbers separated by spaces or
    tabs, and other lines are left out.  Returns file, features, cluster_id,
    center and distance.  With fewer than two distinct training points there is
    one cluster, and with none there are no rows.  Reports the number of
    training points and their total squared distance.
    """
    points = reduce(DataFrame.unionAll, (
        parse_vectors(spark.read.text(path), "value").where("status = 'ok'").select(F.lit(name).alias("file"), "features") for name, path in files.items()))
    own = points.where(F.col("file") == training).persist(StorageLevel.MEMORY_AND_DISK)
    distinct = own.select("features").distinct().limit(2).count()
    centers = K.model_centers(K.fit_kmeans(own, k, max_iter, seed)) if distinct > 1 else [r.features for r in own.take(1)] or [[0.0]]
    cost, count = K.assign(own, centers).agg(F.sum("sq_dist"), F.count(F.lit(1))).first()
    report(spark, run_folder(spark, "cluster_number_files"), "cluster_number_files", training_points=count, cost=cost)
    own.unpersist()
    return K.assign(points.where(F.lit(distinct > 0)), centers).select(
        "file", "features", "cluster_id", F.get(K.centers_literal(centers), F.col("cluster_id")).alias("center"), F.sqrt("sq_dist").alias("distance"))
