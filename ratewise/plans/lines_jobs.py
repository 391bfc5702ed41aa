"""Jobs that read the line-oriented inputs: spend CSV, labeled examples,
people rows, loan records and baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.sampling import sample_exact
from ratewise.operators.indexing import consecutive_index
from ratewise.plans.common import run_folder, write_table
from ratewise.sources import lines as L
from ratewise.tables import read_table

LABELED_TEXT_SOURCES = ["train_tree", "test_tree", "naive_bayes"]
KNN_SOURCES = ["knn_train", "knn_query"]
LOAN_VIEW = "loan_records"


def example_lines(spark: SparkSession, tables_dir: str, sources: list[str]) -> DataFrame:
    """The labeled-example lines of the given file kinds."""
    return read_table(spark, tables_dir, "example_lines").where(F.col("source").isin(sources))


# ----------------------------------------------------------- spend CSV


def parsed_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.parse_spend_lines(read_table(spark, tables_dir, "wholesale_lines"))


def spend_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, features)`` of the valid spend data lines."""
    return parsed_spend(spark, tables_dir).where(F.col("status") == "ok").select("line_id", "features")


def spend_lines_parse(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse spend CSV lines; bad lines go to a quarantine with their source."""
    folder = run_folder(spark, "spend_lines_parse", out_dir)
    parsed = parsed_spend(spark, tables_dir)
    write_table(parsed.where(F.col("status") == "bad").select("line_id", "source", "line"),
                f"{folder}/quarantine")
    return parsed.select("line_id", "status", "features")


def spend_values_above_threshold(spark: SparkSession, tables_dir: str,
                                 threshold: float = 10000.0) -> DataFrame:
    """Each valid spend line's amounts (fields 2-7) above ``threshold``."""
    pts = spend_points(spark, tables_dir)
    cells = pts.select("line_id", F.posexplode("features").alias("field", "value"))
    return cells.where((F.col("field") >= 2) & (F.col("value") > F.lit(float(threshold)))).select(
        "line_id", F.col("field").cast("int").alias("field"), "value"
    )


def row_index_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number the valid spend vectors 0, 1, 2, ... in line order."""
    return consecutive_index(spend_points(spark, tables_dir).select("line_id"), "line_id")


def sample_exact_points(spark: SparkSession, tables_dir: str, k: int = 8, seed: int = 7) -> DataFrame:
    """Exactly ``min(k, n)`` distinct spend vectors drawn under ``seed``."""
    return sample_exact(spend_points(spark, tables_dir), k, seed, "line_id")


# ---------------------------------------------------- labeled examples


def labeled_text_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tree and naive Bayes lines ``label,f1 f2 ...`` to label and features."""
    parsed = L.parse_labeled_text(example_lines(spark, tables_dir, LABELED_TEXT_SOURCES))
    return parsed.select("line_id", "source", "status", "label", "features")


def labeled_points_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense or sparse labeled-point text to label and dense features."""
    parsed = L.parse_labeled_points(example_lines(spark, tables_dir, ["labeled_points"]))
    return parsed.select("line_id", "status", "label", "features")


def libsvm_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LIBSVM lines to label and 0-based dense features."""
    parsed = L.parse_libsvm(example_lines(spark, tables_dir, ["libsvm"]))
    return parsed.select("line_id", "status", "label", "features")


def knn_rows_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People rows of the nearest-neighbor training and query files."""
    parsed = L.parse_knn_rows(example_lines(spark, tables_dir, KNN_SOURCES))
    return parsed.select("line_id", "source", "status", "id", "height", "weight", "label")


# ------------------------------------------------------- loan records


def loan_lines_parse(spark: SparkSession, tables_dir: str, view: str = LOAN_VIEW) -> DataFrame:
    """Loan record lines as three nullable strings, registered as a view and
    read back through SQL."""
    parsed = L.parse_loan_lines(read_table(spark, tables_dir, "loan_lines"))
    parsed.createOrReplaceTempView(view)
    return spark.sql(f"SELECT line_id, loanappid, basic, update_time FROM {view}")


# ------------------------------------------------------------ baskets


def basket_tokens_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each basket line as its list of item names."""
    return L.parse_basket(read_table(spark, tables_dir, "baskets"))
