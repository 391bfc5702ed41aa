"""Jobs over loan application records and hourly rental rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.functions.columns import double_or_zero
from ratewise.plans.common import report, run_folder
from ratewise.session import shared_dir
from ratewise.sources.current_table import CurrentTable
from ratewise.sources.lines import parse_loan_lines
from ratewise.sources.text_files import BIKE_CATEGORY_COLUMNS, BIKE_NUMERIC_COLUMNS
from ratewise.tables import read_table

RAW_LOAN_VIEW = "loan_records_raw"

# Accepted update-time layouts: a shape check and the matching datetime pattern.
UPDATE_TIME_FORMATS = [
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^\d{4}/\d{2}/\d{2} \d{2}:\d{2}$", "yyyy/MM/dd HH:mm"),
    (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$", "yyyy-MM-dd'T'HH:mm:ss"),
]


def parse_update_time(c) -> F.Column:
    """The update time in any accepted layout, else NULL."""
    expr = None
    for shape, fmt in UPDATE_TIME_FORMATS:
        parsed = F.try_to_timestamp(c, F.lit(fmt))
        expr = F.when(c.rlike(shape), parsed) if expr is None else expr.when(c.rlike(shape), parsed)
    return expr


def merge_loan_records(records: DataFrame) -> DataFrame:
    """One current record per application: the latest parsed update time
    wins (no time ranks lowest), then the larger line id.  A max over a
    struct: one aggregate with partial aggregation, no window."""
    r = records.select(
        F.trim(F.col("loanappid")).alias("loanappid"), "line_id", "basic",
        parse_update_time(F.col("update_time")).alias("t"),
    ).where(F.col("loanappid").isNotNull() & (F.col("loanappid") != ""))
    key = F.struct(F.col("t").isNotNull().alias("has_t"), F.coalesce("t", F.lit(0).cast("timestamp")).alias("tt"),
                   "line_id", "basic", "t")
    merged = r.groupBy("loanappid").agg(F.max(key).alias("_w"), F.count(F.lit(1)).alias("n_records"))
    return merged.select("loanappid", F.col("_w.basic").alias("basic"), F.col("_w.t").alias("update_time"),
                         "n_records")


def loan_record_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge successive loan records into one current record per
    application; registers the raw records as a view and makes the result
    the whole of the table ``loan_records`` in ``out_dir``, or in the shared
    folder."""
    raw = parse_loan_lines(read_table(spark, tables_dir, "loan_lines"))
    raw.createOrReplaceTempView(RAW_LOAN_VIEW)
    merged = merge_loan_records(spark.table(RAW_LOAN_VIEW))
    table = CurrentTable(spark, f"{out_dir or shared_dir(spark)}/loan_records", ["loanappid"], ["update_time"], buckets=16)
    return table.replace(merged)


def basic_attributes(basic) -> F.Column:
    """``k=v;k=v`` to a map: pieces split at the first '=', untrimmed;
    pieces without '=' are ignored and a later key overwrites an earlier one."""
    pieces = F.filter(F.split(basic, ";", -1), lambda p: F.instr(p, "=") > 0)
    entries = F.transform(pieces, lambda p: F.struct(
        F.substring_index(p, "=", 1).alias("key"),
        F.substring(p, F.instr(p, "=") + 1, F.length(p)).alias("value"),
    ))
    last = F.filter(entries, lambda e, i: ~F.exists(
        F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1))), lambda o: o["key"] == e["key"]))
    return F.map_from_entries(last)


def loan_attributes_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's payload as a key-value map, and its amount as a number
    (0.0 when missing or invalid)."""
    raw = parse_loan_lines(read_table(spark, tables_dir, "loan_lines")).where(F.col("basic").isNotNull())
    attrs = raw.select("line_id", "loanappid", basic_attributes(F.col("basic")).alias("attributes"))
    return attrs.withColumn("amount", double_or_zero(F.try_element_at("attributes", F.lit("amount"))))


# ----------------------------------------------------------- hourly rentals


def _category_cells(df: DataFrame) -> DataFrame:
    stack = ", ".join(f"'{c}', {c}" for c in BIKE_CATEGORY_COLUMNS)
    return df.selectExpr("instant", f"stack({len(BIKE_CATEGORY_COLUMNS)}, {stack}) as (column, value)")


def bike_category_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A dense index 0..n-1 for each distinct value of each category column."""
    values = _category_cells(read_table(spark, tables_dir, "bike_hours")).select("column", "value").distinct()
    w = Window.partitionBy("column").orderBy("value")
    return values.withColumn("idx", (F.row_number().over(w) - 1).cast("long"))


def bike_one_hot_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse one-hot rows (every level kept) plus the four numeric columns,
    one row per distinct instant and non-zero feature; reports the width."""
    rows = read_table(spark, tables_dir, "bike_hours").dropDuplicates(["instant"])
    cats = _category_cells(rows).select(
        "instant", F.concat(F.col("column"), F.lit("="), F.col("value").cast("string")).alias("feature"),
        F.lit(1.0).alias("value"))
    stack = ", ".join(f"'{c}', cast({c} as double)" for c in BIKE_NUMERIC_COLUMNS)
    nums = rows.selectExpr("instant", f"stack({len(BIKE_NUMERIC_COLUMNS)}, {stack}) as (feature, value)") \
        .where(F.col("value").isNotNull())
    out = cats.unionByName(nums)
    width = _category_cells(rows).select("column", "value").distinct().count() + len(BIKE_NUMERIC_COLUMNS)
    report(spark, run_folder(spark, "bike_one_hot_features"), "bike_one_hot_features", width=width)
    return out
