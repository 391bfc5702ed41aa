"""From raw documents to clean training tokens.

Each stage takes all documents that the one before it kept.  All but the last
return the columns of ``documents``:

1. documents that the toxicity model rejects go;
2. of each group of near duplicates, the document with the smallest id stays;
3. documents with a twentieth of their words or more from benchmark items go;
4. credentials are replaced by a mark, and the documents stay;
5. texts become token ids, which are decoded again to prove them.

Documents with a null or empty text are clean, unique and hold no credentials,
so they stay.  Documents without an id are never duplicates.  Rows that share
an id stay or go together.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import byte_bpe, decontamination, near_duplicates, secrets, toxicity
from ratewise.session import job_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = toxicity.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity.chance("text", model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    copies = near_duplicates.near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    found = decontamination.find_passages(decontamination.index_texts(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    hit = decontamination.contamination(found).where("contaminated").select("doc_id")
    return docs.join(hit, "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    found = secrets.find_secrets(docs).where(F.size("spans") > 0).dropDuplicates(["id", "text_hash"])
    # The documents' own columns stay apart, whatever their names.
    rows = docs.select(F.struct("*").alias("doc")).join(
        found, F.col("doc.doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("doc.text") == F.col("text_hash")), "left")
    masked = rows.withColumn("masked", F.when(F.col("spans").isNotNull(), secrets.redact(F.col("doc.text"), F.col("spans"))))
    return masked.select(F.col("doc").withField("text", F.coalesce("masked", "doc.text")).withField(
        "n_chars", F.coalesce(F.length("masked"), "doc.n_chars").cast("long")).alias("doc")).select("doc.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.decode(byte_bpe.encode(docs.select("doc_id", "text", "lang", "source"), path), path)
    exact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return decoded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), exact.alias("exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", mask_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each writes its result below the shared folder."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), job_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
