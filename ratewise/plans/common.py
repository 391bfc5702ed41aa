"""Helpers shared by the job entry points: run folders and reports."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession

from ratewise.session import job_dir, shuffles_released

log = logging.getLogger("ratewise")


def run_folder(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """Where one run of ``job`` writes its tables."""
    return job_dir(spark, job, out_dir)


def report(spark: SparkSession, folder: str, job: str, **metrics) -> dict:
    """Log a job's figures and store them as one JSON row in ``folder/report``."""
    clean = {k: (float(v) if isinstance(v, float) else v) for k, v in metrics.items()}
    log.info("%s %s", job, json.dumps(clean, default=str))
    spark.createDataFrame([{"job": job, "metrics": json.dumps(clean, default=str)}]).coalesce(1) \
        .write.mode("overwrite").json(f"{folder}/report")
    return clean


def write_table(df: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write ``df`` as parquet, replacing a previous version at ``path``."""
    if partitions:
        df = df.repartition(partitions)
    with shuffles_released(df.sparkSession):
        df.write.mode("overwrite").parquet(path)
