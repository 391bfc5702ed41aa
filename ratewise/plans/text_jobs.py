"""Jobs over review bodies: word counts, TF-IDF, term hashing, topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.operators import ratings as R
from ratewise.operators import text as X
from ratewise.plans.common import report, run_folder
from ratewise.session import shared_dir
from ratewise.tables import read_table


def _reviews(spark, tables_dir):
    return read_table(spark, tables_dir, "reviews").select("review_id", "body")


def review_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each word occurs across all review bodies."""
    return X.word_count(_reviews(spark, tables_dir))


def review_tf_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each review's term counts weighted by ln((N + 1) / (df + 1))."""
    return X.tf_idf(X.distinct_documents(_reviews(spark, tables_dir)))


def review_tf_idf_min_df(spark: SparkSession, tables_dir: str, min_df: int = 2) -> DataFrame:
    """As :func:`review_tf_idf`, with zero weight for terms in fewer than
    ``min_df`` documents."""
    return X.tf_idf(X.distinct_documents(_reviews(spark, tables_dir)), min_df=min_df)


def review_term_hashing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each review's terms counted into 2^20 hash buckets."""
    return X.term_hashing(X.distinct_documents(_reviews(spark, tables_dir)))


def lda_review_topics(spark: SparkSession, tables_dir: str, k: int = 3, max_iter: int = 20,
                      seed: int = 0) -> DataFrame:
    """Three EM topics over review term counts; reports the vocabulary size."""
    topics, vocab = X.lda_topics(X.distinct_documents(_reviews(spark, tables_dir)), k, max_iter, seed)
    report(spark, run_folder(spark, "lda_review_topics"), "lda_review_topics", vocabulary_size=vocab)
    return topics


def review_top_terms_per_item(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Each reviewed catalog item's ``k`` most characteristic terms: TF-IDF
    weights summed over the item's reviews, ranked descending (ties by
    term), with the item's title.

    Weights are reduced to one row per (item, term) before ranking, so the
    per-item window sees each term once, and Spark applies the rank limit
    within each task before the shuffle."""
    reviews = X.distinct_documents(read_table(spark, tables_dir, "reviews").select("review_id", "item_id", "body"))
    weights = X.tf_idf(reviews.select("review_id", "body"))
    per_item = weights.join(reviews.select("review_id", "item_id"), "review_id") \
        .groupBy("item_id", "term").agg(F.sum("tf_idf").alias("weight"))
    w = Window.partitionBy("item_id").orderBy(F.desc("weight"), F.asc("term"))
    top = per_item.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    catalog = read_table(spark, tables_dir, "catalog").select("item_id", "title")
    return top.join(catalog, "item_id").select("item_id", "title", "rank", "term", "weight")


def review_like_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the authors of reviews without a rating liked the item, learned from the words of reviews whose author rated it.

    A current rating above 2.5 counts as liking."""
    shared_dir(spark)
    reviews = X.distinct_documents(read_table(spark, tables_dir, "reviews").select("review_id", "user_id", "item_id", "body"))
    liked = R.current_ratings(read_table(spark, tables_dir, "ratings")).select("user_id", "item_id", (F.col("rating") > 2.5).cast("int").alias("label"))
    joined = reviews.join(liked, ["user_id", "item_id"], "left").select("review_id", "body", "label").checkpoint()
    return X.two_class_evidence(joined.where("label is not null"), joined.where("label is null"))
