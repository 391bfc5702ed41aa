"""Frequent itemsets and association rules over shopping baskets."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.collections import format_rule
from ratewise.plans.common import report, run_folder, write_table
from ratewise.sources.lines import parse_basket
from ratewise.tables import read_table


def _model(spark, tables_dir, min_support: float, min_confidence: float):
    baskets = parse_basket(read_table(spark, tables_dir, "baskets")).select(
        F.array_distinct("items").alias("items"))
    return FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)


def frequent_itemsets(spark: SparkSession, tables_dir: str, min_support: float = 0.2) -> DataFrame:
    """Every itemset in at least ``min_support`` of all baskets (empty ones
    included in the total), with its basket count."""
    model = _model(spark, tables_dir, min_support, 0.6)
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("long"))


def basket_association_rules(spark: SparkSession, tables_dir: str, min_support: float = 0.2,
                             min_confidence: float = 0.6, out_dir: str | None = None) -> DataFrame:
    """Mine frequent itemsets and one-item-consequent rules with confidence
    at least ``min_confidence``; writes the itemsets and the rules as
    ``a,b-->c-->confidence`` text and reports the rule count."""
    folder = run_folder(spark, "basket_association_rules", out_dir)
    model = _model(spark, tables_dir, min_support, min_confidence)
    write_table(model.freqItemsets.select(F.array_sort("items").alias("items"), "freq"), f"{folder}/itemsets")
    rules = model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.get(F.col("consequent"), 0).alias("consequent"),
        F.col("confidence").cast("double").alias("confidence"),
    )
    write_table(rules, f"{folder}/rules")
    rules = spark.read.parquet(f"{folder}/rules")
    rules.select(format_rule("antecedent", "consequent", "confidence").alias("value")) \
        .write.mode("overwrite").text(f"{folder}/rules_text")
    report(spark, folder, "basket_association_rules", rules=rules.count())
    return rules


def applicable(rules: DataFrame, baskets: DataFrame, spread: int) -> DataFrame:
    """``(basket_id, item, confidence)``: the consequents of all rules whose antecedent a basket contains, the highest confidence of each.

    A basket meets only the rules whose ``anchor``, the rarest item of the
    antecedent, it holds.  Frequent items are in many baskets, so each anchor's
    baskets are dealt over ``spread`` keys.
    """
    held = baskets.select("basket_id", "items", F.explode("items").alias("anchor")).withColumn("part", F.pmod(F.xxhash64("basket_id"), F.lit(spread)))
    offered = rules.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(spread - 1).cast("long"))))
    met = held.join(offered, ["anchor", "part"]).where(
        (F.size(F.array_except("antecedent", "items")) == 0) & ~F.array_contains("items", F.col("consequent")))
    return met.groupBy("basket_id", F.col("consequent").alias("item")).agg(F.max("confidence").alias("confidence"))


def basket_item_recommendations(spark: SparkSession, tables_dir: str, min_support: float = 0.2,
                                min_confidence: float = 0.6, out_dir: str | None = None) -> DataFrame:
    """Mine association rules, write them as the table ``rules``, and list for
    each basket the items that they suggest adding."""
    folder = run_folder(spark, "basket_item_recommendations", out_dir)
    model = _model(spark, tables_dir, min_support, min_confidence)
    single = model.freqItemsets.where(F.size("items") == 1).select(F.get("items", F.lit(0)).alias("anchor"), "freq")
    rules = model.associationRules.select("antecedent", F.get("consequent", F.lit(0)).alias("consequent"), "confidence")
    anchored = rules.withColumn("anchor", F.explode("antecedent")).join(single, "anchor").groupBy("antecedent", "consequent").agg(
        F.min_by("anchor", F.struct("freq", "anchor")).alias("anchor"), F.max("confidence").alias("confidence"))
    write_table(anchored, f"{folder}/rules")
    baskets = parse_basket(read_table(spark, tables_dir, "baskets")).select("basket_id", F.array_distinct("items").alias("items"))
    return applicable(spark.read.parquet(f"{folder}/rules"), baskets, int(spark.conf.get("spark.sql.shuffle.partitions")))
