"""Rating-table operators: validation, de-duplication, profiles, splits,
popularity, per-user gathers and prediction error.

Every function takes and returns DataFrames; the job entry points in
``ratewise.plans`` bind them to tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.columns import latest_per_key, rating_invalid_reason, rating_is_valid
from ratewise.functions.sampling import split_label, uniform

RATING_COLUMNS = ["user_id", "item_id", "rating", "ts", "received_at"]
#: Parts of the catalog that meet each user.
CATALOG_PARTS = 64


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows with a usable rating (present, not NaN, in [0.5, 5]); repeats kept."""
    return ratings.where(rating_is_valid("rating"))


def rating_quarantine(ratings: DataFrame) -> DataFrame:
    """Rejected rows with a ``reason``: 'null', 'nan' or 'out_of_range'."""
    return ratings.withColumn("reason", rating_invalid_reason("rating")).where(
        F.col("reason").isNotNull()
    )


def current_ratings(ratings: DataFrame) -> DataFrame:
    """The current-ratings table: valid rows reduced to one per (user, item),
    the greatest ``ts``, then ``received_at``, then ``rating``.

    Order-independent and idempotent: loading the same rows again, in any
    order or in any number of batches, gives the same table.
    """
    return latest_per_key(
        valid_ratings(ratings),
        keys=["user_id", "item_id"],
        order=["ts", "received_at", "rating"],
        keep=RATING_COLUMNS,
    )


def ratings_profile(ratings: DataFrame) -> DataFrame:
    """Exact counts of rows, invalid rows, valid ratings, distinct users and
    items, with the total and mean of valid ratings, in one pass."""
    v = rating_is_valid("rating")
    return ratings.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(~v | v.isNull(), 1)).alias("n_invalid"),
        F.count(F.when(v, 1)).alias("n_ratings"),
        F.count_distinct(F.when(v, F.col("user_id"))).alias("n_users"),
        F.count_distinct(F.when(v, F.col("item_id"))).alias("n_items"),
        F.sum(F.when(v, F.col("rating"))).alias("sum_rating"),
        F.avg(F.when(v, F.col("rating"))).alias("mean_rating"),
    )


def ratings_profile_approx(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As :func:`ratings_profile`, with HyperLogLog++ distinct counts.

    One scan and no shuffle of user or item ids (each task sends only its
    sketch), at a relative standard deviation of ``rsd``.
    """
    v = valid_ratings(ratings)
    return v.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.approx_count_distinct("user_id", rsd).alias("n_users"),
        F.approx_count_distinct("item_id", rsd).alias("n_items"),
        F.avg("rating").alias("mean_rating"),
    )


def item_popularity(ratings: DataFrame) -> DataFrame:
    """Valid ratings per item (repeats counted)."""
    return valid_ratings(ratings).groupBy("item_id").agg(F.count(F.lit(1)).alias("n_ratings"))


def top_items(ratings: DataFrame, catalog: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most-rated items with ranks from 1 and catalog titles.

    Ordered by count descending, then item id.  The limit is planned as a
    per-partition top-k.  Its ``k`` rows are broadcast to the catalog, and
    only the titles found there are joined back.
    """
    top = item_popularity(ratings).orderBy(F.desc("n_ratings"), F.asc("item_id")).limit(int(k))
    titles = catalog.select("item_id", "title").join(F.broadcast(top.select("item_id")), "item_id")
    titled = top.join(F.broadcast(titles), "item_id", "left")
    w = Window.orderBy(F.desc("n_ratings"), F.asc("item_id"))
    return titled.select(
        F.row_number().over(w).cast("int").alias("rank"), "item_id", "title", "n_ratings"
    )


def sample_items(candidates: DataFrame, fraction: float = 0.2, seed: int = 0,
                 key: str = "item_id") -> DataFrame:
    """Keep each candidate independently with probability ``fraction``; the
    draw is a hash of (seed, key), so it is the same on every run."""
    return candidates.where(uniform(seed, key) < F.lit(float(fraction)))


def split_by_ts_digit(ratings: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Label rows 'train' (ts % 10 in 0-5), 'validation' (6-7) or 'test' (8-9)."""
    d = F.pmod(F.col(ts_col), F.lit(10))
    return ratings.withColumn(
        "split",
        F.when(d <= 5, F.lit("train")).when(d <= 7, F.lit("validation")).otherwise(F.lit("test")),
    )


def split_random(df: DataFrame, weights: list[float], seed: int, keys: list[str],
                 names: list[str] | None = None) -> DataFrame:
    """Label each row with a split drawn independently by ``weights``.

    The draw hashes (seed, keys); ``keys`` must identify a row, so the same
    seed and input give the same assignment under any partitioning.
    """
    names = names or (["train", "test"] if len(weights) == 2 else [f"part{i}" for i in range(len(weights))])
    return df.withColumn("split", split_label(uniform(seed, *keys), weights, names))


def implicit_feedback(ratings: DataFrame, offset: float = 2.5) -> DataFrame:
    """Explicit ratings to implicit confidences ``rating - offset`` and binary
    targets (1.0 when the confidence is positive)."""
    conf = F.col("rating") - F.lit(offset)
    return ratings.select(
        "user_id", "item_id", conf.alias("confidence"),
        F.when(conf > 0, F.lit(1.0)).otherwise(F.lit(0.0)).alias("target"),
    )


def user_rated_items(ratings: DataFrame) -> DataFrame:
    """Per user: the ascending list of rated item ids, duplicates kept."""
    v = valid_ratings(ratings)
    return v.groupBy("user_id").agg(
        F.sort_array(F.collect_list("item_id")).alias("items")
    ).select("user_id", "items", F.size("items").cast("long").alias("n"))


def user_mean_rating(ratings: DataFrame) -> DataFrame:
    """Per user: number and mean of valid ratings."""
    return valid_ratings(ratings).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating")
    )


def user_rating_vectors(current: DataFrame) -> DataFrame:
    """Per user: a sparse row ``item_id -> rating`` of the current ratings."""
    return current.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("item_id", "rating"))).alias("ratings")
    )


def regression_error(scored: DataFrame, actual: str = "rating", predicted: str = "prediction") -> DataFrame:
    """MSE and RMSE over rows that received a (non-NULL, non-NaN) prediction."""
    ok = scored.where(F.col(predicted).isNotNull() & ~F.isnan(predicted))
    err = F.col(actual) - F.col(predicted)
    return ok.agg(
        F.count(F.lit(1)).alias("n_scored"), F.avg(err * err).alias("mse")
    ).withColumn("rmse", F.sqrt("mse"))


def item_mean_error(train: DataFrame, test: DataFrame) -> DataFrame:
    """Score the item-mean predictor on ``test`` against the global-mean
    baseline.  Test rows whose item has no training row are not scored.

    The item means are one row per item, joined on ``item_id`` (Spark
    broadcasts them when their measured size allows, else shuffles); the
    global mean is one number, applied as a literal.
    """
    means = train.groupBy("item_id").agg(F.avg("rating").alias("prediction"))
    baseline = train.agg(F.avg("rating")).first()[0]
    scored = test.join(means, "item_id", "inner")
    e = F.col("rating") - F.col("prediction")
    b = F.col("rating") - F.lit(baseline)
    out = scored.agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.avg(e * e).alias("mse"),
        F.sqrt(F.avg(b * b)).alias("baseline_rmse"),
    ).withColumn("rmse", F.sqrt("mse"))
    return out.select(
        "n_scored", "mse", "rmse", "baseline_rmse",
        F.when(F.col("baseline_rmse") != 0,
               (F.col("baseline_rmse") - F.col("rmse")) / F.col("baseline_rmse") * 100)
        .alias("improvement_pct"),
    )


# ----------------------------------------------------------- new users


def validate_answers(answers: DataFrame, *also: str) -> DataFrame:
    """Classify new users' raw answers to 'rate this item'; the columns ``also`` stay.

    After trimming ASCII white space, '1'..'5' is accepted with that rating,
    '0' is skipped as not seen, and everything else (NULL included) is
    rejected.
    """
    t = F.regexp_replace(F.col("answer"), r"^[ \t\n]+|[ \t\n]+$", "")
    status = (
        F.when(t.isin("1", "2", "3", "4", "5"), F.lit("accepted"))
        .when(t == "0", F.lit("skipped"))
        .otherwise(F.lit("rejected"))
    )
    return answers.select(
        "answer_id", "user_id", "item_id", status.alias("status"),
        F.when(status == "accepted", t.try_cast("double")).alias("rating"), *also,
    )


def users_without_accepted(checked: DataFrame) -> DataFrame:
    """Users whose answers left no accepted rating."""
    return checked.groupBy("user_id").agg(
        F.count(F.when(F.col("status") == "accepted", 1)).alias("n_accepted")
    ).where(F.col("n_accepted") == 0).select("user_id")


def unrated_catalog_items(checked: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each new user with an accepted answer, every catalog item without
    an accepted answer from that user.

    Users × catalog is the result itself, so it is written as the cross join
    it is: of users, who carry the set of their rated items, with broadcast parts
    of the catalog.  No pair is shuffled, and users are dealt to all tasks, as each of
    them gives a row for nearly every item.
    """
    accepted = checked.where(F.col("status") == "accepted")
    tasks = int(checked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    users = accepted.groupBy("user_id").agg(F.collect_set("item_id").alias("_rated")).repartition(tasks)
    parts = catalog.groupBy(F.pmod(F.xxhash64("item_id"), F.lit(CATALOG_PARTS))).agg(F.collect_set("item_id").alias("_items"))
    return users.crossJoin(F.broadcast(parts.select("_items"))).select("user_id", F.explode(F.array_except("_items", "_rated")).alias("item_id"))


def join_predictions(actual: DataFrame, predicted: DataFrame) -> DataFrame:
    """Actual and predicted ratings side by side: an inner equi-join on
    (user, item), so repeated keys on either side multiply."""
    return actual.select("user_id", "item_id", "rating").join(
        predicted.select("user_id", "item_id", "prediction"), ["user_id", "item_id"], "inner")
