"""Jobs over the document tables: ``job(spark, tables_dir) -> DataFrame``.

Each applies one operator of this package to its whole table and reports a
compact row for every input row.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import (
    byte_bpe, decontamination, fill_middle, languages, lattice, near_duplicates, piece_counts,
    prefix_forest, secrets, sharding, toxicity, vector_codes,
)
from ratewise.session import shared_dir


def _remainder(id_col: str, parts: int):
    """A fixed number from 0 to ``parts`` - 1 for each id, to hold rows out of training."""
    return F.crc32(F.col(id_col).cast("string")) % parts


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    index = decontamination.index_texts(_read(spark, tables_dir, "documents"))
    found = decontamination.find_passages(index, _read(spark, tables_dir, "benchmark"))
    return decontamination.contamination(found).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near duplicates; the smallest id of a group is kept."""
    found = near_duplicates.near_duplicates(_read(spark, tables_dir, "documents"))
    return found.select("*", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity, by a model trained on four fifths of the labels."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, _read(spark, tables_dir, "labels").where(_remainder("doc_id", 5) != 0))
    return toxicity.score(docs, model).select(
        "doc_id", (_remainder("doc_id", 5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document's log10 probability, by a model of nine tenths of the documents."""
    scored = lattice.score_texts(_read(spark, tables_dir, "documents"), _remainder("doc_id", 10) != 0, _tokenizer("byte_bpe_multi_50k.tiktoken", tokenizer_dir))
    return scored.select(F.col("id").alias("doc_id"), (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def token_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document's number of byte-level tokens, and digests of its ids and of the bytes decoded from them."""
    path = _tokenizer("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    ids = byte_bpe.encode(_read(spark, tables_dir, "documents").select("doc_id", "text"), path).drop("text")
    return byte_bpe.decode(ids, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document's length in greedy longest-match tokens."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    return piece_counts.count_tokens(docs, _tokenizer("byte_bpe_multi_50k.tiktoken", tokenizer_dir)).select("doc_id", "n_tokens")


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """A shard and a place in it for each document; equal texts go together and the shards' row counts are even."""
    text = F.coalesce("text", F.lit(""))
    docs = _read(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("same_text"))
    return sharding.assign_shards(docs, F.array("same_text"), shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many credentials each document holds, and where."""
    plain = F.filter("spans", lambda s: s["plain"])
    number = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return secrets.find_secrets(_read(spark, tables_dir, "documents")).select(
        F.col("id").alias("doc_id"), *map(number, ("assign", "access", "hex")),
        F.sha2(secrets.listed(plain), 256).alias("base_sha256"), secrets.listed(F.col("spans")).alias("spans"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return prefix_forest.nearest(_read(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, by a model of two thirds of the labeled documents."""
    held_out = _remainder("doc_id", 3) == 1
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = languages.fit(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), languages.language("text", model).alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def fill_in_middle_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document is rearranged for filling in its middle, with digests of the result and of the text restored from it."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", fill_middle.rearranged("text", "doc_id").alias("r"))
    return docs.select(
        "doc_id", "r.n", "r.form", "r.prefix_chars", "r.middle_chars", F.sha2("r.output", 256).alias("output_sha256"),
        F.sha2(fill_middle.restored("r.output", "r.form"), 256).alias("restored_sha256"))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's code and error, with the errors summed over its label and a digest of the codebooks."""
    shared_dir(spark)
    vectors = _read(spark, tables_dir, "embeddings")
    book = vector_codes.fit(vectors)
    coded = vectors.select("vec_id", "label", vector_codes.encode("embedding", book).alias("e")).where("e is not null").select(
        "vec_id", "label", F.lower(F.hex("e.code")).alias("code"), "e.error").checkpoint()
    totals = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(book.listed().encode()).hexdigest()
    return coded.join(totals, F.col("label").eqNullSafe(F.col("same"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
