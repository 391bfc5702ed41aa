"""Session construction and the shared folders jobs write to."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "16g",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str = "local[8]",
    shuffle_partitions: int = 8,
    app_name: str = "ratewise",
    checkpoint_dir: str | None = None,
    extra_conf: dict | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``checkpoint_dir`` is applied only when the cluster has not already named
    one in ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not shared_dir(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession, required: bool = True) -> str | None:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Checkpoints, written intermediate tables and job outputs without an
    explicit destination go below it, so they survive the loss of an
    executor.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
            folder = spark.sparkContext.getCheckpointDir()
    if not folder and spark.sparkContext.master.startswith("local"):
        # A single-machine session: every task runs in this process, so a
        # folder of this machine is shared by all of them.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ratewise-"))
        folder = spark.sparkContext.getCheckpointDir()
    if not folder and required:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for "
            "checkpoints and job outputs"
        )
    return folder


def job_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A fresh folder for one run of ``job``, below ``out_dir`` when given,
    else below the shared checkpoint folder.  Jobs only ever replace what
    they wrote inside this folder."""
    root = out_dir.rstrip("/") if out_dir else f"{shared_dir(spark)}/ratewise-out"
    return f"{root}/{job}-{uuid.uuid4().hex[:12]}"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """The session setting ``name`` has this value within the block."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def shuffles_released(spark: SparkSession):
    """Within this block, Spark deletes a query's shuffle files as soon as the query ends.

    Otherwise they stay until the driver happens to collect its garbage, and a
    job of many steps fills the disk with files that no step reads again.
    """
    return setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def stored(rows: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """``rows`` as a table in a fresh shared folder, written without leaving shuffle files behind."""
    folder = job_dir(rows.sparkSession, name)
    with shuffles_released(rows.sparkSession):
        rows.write.parquet(folder, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
