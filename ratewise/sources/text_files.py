"""Readers for the text file formats of the rating and regression jobs.

Every reader declares its schema; none infers types from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RATING_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
    ]
)

ENTRY_SCHEMA = T.StructType(
    [
        T.StructField("i", T.LongType()),
        T.StructField("j", T.LongType()),
        T.StructField("value", T.DoubleType()),
    ]
)

# Field order of the headerless hourly rental CSV.
BIKE_CSV_FIELDS = [
    ("instant", T.LongType()),
    ("dteday", T.StringType()),
    ("season", T.IntegerType()),
    ("yr", T.IntegerType()),
    ("mnth", T.IntegerType()),
    ("hr", T.IntegerType()),
    ("holiday", T.IntegerType()),
    ("weekday", T.IntegerType()),
    ("workingday", T.IntegerType()),
    ("weathersit", T.IntegerType()),
    ("temp", T.DoubleType()),
    ("atemp", T.DoubleType()),
    ("hum", T.DoubleType()),
    ("windspeed", T.DoubleType()),
    ("casual", T.IntegerType()),
    ("registered", T.IntegerType()),
    ("cnt", T.IntegerType()),
]
BIKE_CSV_SCHEMA = T.StructType([T.StructField(n, t) for n, t in BIKE_CSV_FIELDS])
BIKE_CATEGORY_COLUMNS = ["season", "yr", "mnth", "hr", "holiday", "weekday", "workingday", "weathersit"]
BIKE_NUMERIC_COLUMNS = ["temp", "atemp", "hum", "windspeed"]


def read_rating_text(spark: SparkSession, path: str, sep: str = "::",
                     with_ts: bool = True) -> DataFrame:
    """Read ``user<sep>item<sep>rating[<sep>ts]`` lines; ``sep`` may be '::',
    ',' or ' '.  A line that does not fit the schema fails the read."""
    schema = RATING_TEXT_SCHEMA if with_ts else T.StructType(RATING_TEXT_SCHEMA.fields[:3])
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("mode", "FAILFAST")
        .option("nanValue", "NaN")
        .option("header", "false")
        .csv(path)
    )


def read_catalog_text(spark: SparkSession, path: str) -> DataFrame:
    """Read ``id::title[::genres...]`` lines into ``item_id`` and ``title``.

    The title is the text between the first and second '::' exactly as
    written; further fields are ignored.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    parts = F.split(F.col("value"), "::", 3)
    return lines.select(
        F.get(parts, 0).cast("long").alias("item_id"),
        F.get(parts, 1).alias("title"),
    )


def read_bike_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the headerless hourly rental CSV by position.

    Fields 2-9 are category codes, 10-13 numbers and the last one the label;
    an empty field is NULL.
    """
    raw = spark.read.schema(BIKE_CSV_SCHEMA).option("mode", "FAILFAST").csv(path)
    return raw.select(
        "instant",
        *BIKE_CATEGORY_COLUMNS,
        *BIKE_NUMERIC_COLUMNS,
        F.col("cnt").alias("label"),
    )


def read_matrix_entries(spark: SparkSession, path: str, base: int = 1) -> DataFrame:
    """Read ``row,col,value`` lines with ``base``-based indices as 0-based
    sparse matrix entries ``(i, j, value)``."""
    raw = spark.read.schema(ENTRY_SCHEMA).option("mode", "FAILFAST").csv(path)
    return raw.select(
        (F.col("i") - base).alias("i"), (F.col("j") - base).alias("j"), "value"
    )


def write_cluster_tsv(assignments: DataFrame, path: str, cluster_col: str = "cluster_id",
                      features_col: str = "features") -> None:
    """Write each point as ``cluster<TAB>v1<TAB>...`` text lines."""
    line = F.concat_ws(
        "\t",
        F.col(cluster_col).cast("string"),
        F.transform(F.col(features_col), lambda v: v.cast("string")),
    )
    assignments.select(line.alias("value")).write.mode("overwrite").text(path)


def write_lines(df: DataFrame, path: str, line: F.Column) -> None:
    """Write one text line per row."""
    df.select(line.alias("value")).write.mode("overwrite").text(path)
