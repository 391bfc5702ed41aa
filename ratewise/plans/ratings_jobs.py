"""Jobs over the rating tables.  Each takes the session and the folder that
holds the input tables and returns the job's result as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.sampling import with_row_identity
from ratewise.operators import ratings as R
from ratewise.operators import similarity as S
from ratewise.operators.matrix import transpose
from ratewise.plans.common import report, run_folder, write_table
from ratewise.tables import read_table

RATING_OUT = ["user_id", "item_id", "rating", "ts", "received_at"]


def load_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ratings")


def ratings_batch_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load raw rating events into the current-ratings table.

    Invalid rows go to ``quarantine`` with a reason; valid rows collapse to
    one per (user, item), the latest by (ts, received_at, rating).  Writes
    ``current`` and ``quarantine`` below the run folder, reports the counts
    read, quarantined and kept, and returns the written current table.
    """
    folder = run_folder(spark, "ratings_batch_load", out_dir)
    raw = load_ratings(spark, tables_dir)
    write_table(R.rating_quarantine(raw), f"{folder}/quarantine")
    write_table(R.current_ratings(raw).select(*RATING_OUT), f"{folder}/current")
    current = spark.read.parquet(f"{folder}/current")
    quarantine = spark.read.parquet(f"{folder}/quarantine")
    report(spark, folder, "ratings_batch_load", read=raw.count(),
           quarantined=quarantine.count(), kept=current.count())
    return current


def ratings_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact rating counts, distinct users and items, total and mean."""
    return R.ratings_profile(load_ratings(spark, tables_dir))


def ratings_profile_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating profile with sketched distinct counts, in one cheap pass."""
    return R.ratings_profile_approx(load_ratings(spark, tables_dir))


def item_popularity_top50(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The 50 most-rated items with their titles."""
    return R.top_items(load_ratings(spark, tables_dir), read_table(spark, tables_dir, "catalog"), k)


def popular_items_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.2,
                         seed: int = 0) -> DataFrame:
    """Items to ask a new user about: each top-50 item kept with probability
    ``fraction`` under ``seed``."""
    top = item_popularity_top50(spark, tables_dir)
    return R.sample_items(top, fraction, seed).select("rank", "item_id", "title")


def split_by_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ratings labeled train/validation/test by the last digit of ts;
    reports the size of each split."""
    out = R.split_by_ts_digit(R.valid_ratings(load_ratings(spark, tables_dir))).select(
        "user_id", "item_id", "rating", "ts", "split"
    )
    counts = {r["split"]: r["n"] for r in out.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    report(spark, run_folder(spark, "split_by_timestamp"), "split_by_timestamp", **counts)
    return out


def split_random_weights(spark: SparkSession, tables_dir: str, weights=(0.8, 0.2),
                         seed: int = 42) -> DataFrame:
    """Valid ratings split train/test at random by ``weights`` under ``seed``.

    Ratings have no unique key, so the draw hashes a row's values and its
    number among identical rows: the same seed and input give the same
    assignment wherever the rows lie.
    """
    v = R.valid_ratings(with_row_identity(load_ratings(spark, tables_dir)))
    return R.split_random(v, list(weights), seed, ["_values", "_copy"]).select(
        "user_id", "item_id", "rating", "ts", "split"
    )


def implicit_feedback_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ratings as implicit confidences and binary targets."""
    return R.implicit_feedback(R.valid_ratings(load_ratings(spark, tables_dir)))


def user_rated_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, the sorted list of rated items, duplicates kept."""
    return R.user_rated_items(load_ratings(spark, tables_dir))


def user_mean_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, the count and mean of valid ratings."""
    return R.user_mean_rating(load_ratings(spark, tables_dir))


def user_rating_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, the current ratings as a map from item to rating."""
    return R.user_rating_vectors(R.current_ratings(load_ratings(spark, tables_dir)))


def _checkpointed_current(spark: SparkSession, tables_dir: str, cols: list[str]) -> DataFrame:
    """The current ratings, written once as a parquet table in a fresh run
    folder below the shared checkpoint folder: the pair jobs read them many
    times (norms, item counts, both sides of the join), and a columnar scan
    of the reduced table replaces each re-scan and re-reduction of the raw
    events."""
    folder = run_folder(spark, "current_ratings")
    write_table(R.current_ratings(load_ratings(spark, tables_dir)).select(*cols), f"{folder}/current")
    return spark.read.parquet(f"{folder}/current")


def user_cosine_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact cosine similarity of every pair of users sharing an item."""
    return S.cosine_pairs(_checkpointed_current(spark, tables_dir, ["user_id", "item_id", "rating"]))


def similar_user_top_pairs(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` most alike user pairs by cosine similarity, found with
    threshold pruning instead of the full pair table."""
    cur = R.current_ratings(load_ratings(spark, tables_dir)).select("user_id", "item_id", "rating")
    return S.top_pairs_pruned(cur, k)


def user_cf_rating_prediction(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Predict held-out current ratings (ts % 10 in 8-9) from the ``k`` most
    similar users over the remaining ratings, centered on user means."""
    cur = _checkpointed_current(spark, tables_dir, ["user_id", "item_id", "rating", "ts"])
    held = F.pmod(F.col("ts"), F.lit(10)) >= 8
    matrix = cur.where(~held).select("user_id", "item_id", "rating")
    targets = cur.where(held).select("user_id", "item_id", F.col("rating").alias("actual"))
    return S.predict_user_based(matrix, targets, k)


def regression_error_item_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item-mean predictor scored on the test digits against the global mean."""
    v = R.valid_ratings(load_ratings(spark, tables_dir))
    d = F.pmod(F.col("ts"), F.lit(10))
    return R.item_mean_error(v.where(d <= 7), v.where(d >= 8))


def new_user_answers_validate(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Classify new users' answers; quarantine the rejected ones and flag
    users left with no accepted answer."""
    folder = run_folder(spark, "new_user_answers_validate", out_dir)
    checked = R.validate_answers(read_table(spark, tables_dir, "rating_answers"))
    write_table(checked, f"{folder}/checked")
    checked = spark.read.parquet(f"{folder}/checked")
    write_table(checked.where(F.col("status") == "rejected"), f"{folder}/quarantine")
    write_table(R.users_without_accepted(checked), f"{folder}/users_without_answers")
    return checked


def unrated_catalog_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each new user, every catalog item they have not rated yet."""
    checked = R.validate_answers(read_table(spark, tables_dir, "rating_answers"))
    return R.unrated_catalog_items(checked, read_table(spark, tables_dir, "catalog"))


def user_similarity_approx(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """User pairs with cosine similarity of at least ``threshold``; others
    never leave the tasks that compare them."""
    cur = _checkpointed_current(spark, tables_dir, ["user_id", "item_id", "rating"])
    return S.approx_similar_pairs(cur, threshold)


def rating_matrix_transpose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ratings as a 0-based item x user coordinate matrix: the rating
    matrix with rows and columns swapped, repeats kept as entries."""
    v = R.valid_ratings(load_ratings(spark, tables_dir))
    entries = v.select((F.col("user_id") - 1).alias("i"), (F.col("item_id") - 1).alias("j"),
                       F.col("rating").alias("value"))
    return transpose(entries)


def rating_matrix_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, columns and filled cells of the sparse user x item matrix, indices counted from id 1."""
    valid = R.valid_ratings(load_ratings(spark, tables_dir))
    size = lambda col: F.coalesce(F.max(col), F.lit(0)).cast("long")
    return valid.groupBy("user_id", "item_id").agg(F.lit(1)).agg(
        size("user_id").alias("n_rows"), size("item_id").alias("n_cols"), F.count("*").alias("n_cells"))


def similar_items_per_item(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` items most like each rated item, with their titles."""
    alike = S.similar_items(_checkpointed_current(spark, tables_dir, ["user_id", "item_id", "rating"]), k)
    titles = read_table(spark, tables_dir, "catalog").select(F.col("item_id").alias("similar_item_id"), "title")
    return alike.join(titles, "similar_item_id", "left").select("item_id", "rank", "similar_item_id", "title", "similarity")
