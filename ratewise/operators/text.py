"""Text features over review bodies: word counts, TF-IDF, term hashing and
topic models.

Terms are the body split on runs of white space with empty pieces dropped;
case, punctuation and Unicode are kept.  Counting is explode + group-by, so
frequent words are reduced map-side before any shuffle.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.operators.indexing import consecutive_index
from ratewise.session import shared_dir, stored

WS = r"\s+"
HASH_BUCKETS = 1 << 20
#: Most terms that are broadcast in a join on terms.
COMMON_TERMS = 1 << 12
#: Counts in a block of documents whose topics are fitted in one task, and those in a small corpus.
BLOCK_COUNTS, SMALL_BLOCK = 1 << 19, 1 << 14


def terms(body: str | Column = "body") -> Column:
    """The body's terms; NULL and empty bodies give an empty list."""
    c = F.col(body) if isinstance(body, str) else body
    return F.filter(F.split(F.coalesce(c, F.lit("")), WS), lambda t: t != "")


def word_count(docs: DataFrame, body: str = "body") -> DataFrame:
    """How often each word occurs over all rows (repeats counted)."""
    words = docs.select(F.explode(terms(body)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def distinct_documents(docs: DataFrame, key: str = "review_id") -> DataFrame:
    """One row per document key (repeated rows are copies)."""
    return docs.dropDuplicates([key])


def term_frequencies(docs: DataFrame, key: str = "review_id", body: str = "body") -> DataFrame:
    """``(key, term, tf)`` for every term in every document."""
    exploded = docs.select(key, F.explode(terms(body)).alias("term"))
    return exploded.groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf"))


def term_documents(counts: DataFrame) -> DataFrame:
    """``(term, _df)``: how many rows of ``counts``, one per document and term, hold each term."""
    shared_dir(counts.sparkSession)
    return counts.groupBy("term").agg(F.count(F.lit(1)).alias("_df")).checkpoint()


def join_terms(counts: DataFrame, terms: DataFrame, frequency: DataFrame) -> DataFrame:
    """``counts`` joined with one row per term of ``terms``.

    A word found in every document would send all documents to one task.
    Terms that hold more than one of ``COMMON_TERMS`` rows of ``counts``
    (``frequency`` tells) are at most ``COMMON_TERMS``, so they are
    broadcast, and only the other terms are joined by a shuffle.
    """
    total = frequency.agg(F.sum("_df")).first()[0] or 0
    common = F.broadcast(frequency.where(F.col("_df") * COMMON_TERMS > total).select("term"))
    of_common = F.broadcast(terms.join(common, "term", "left_semi"))
    return counts.join(of_common, "term").unionByName(counts.join(common, "term", "left_anti").join(terms, "term"))


def tf_idf(docs: DataFrame, key: str = "review_id", body: str = "body", min_df: int = 0) -> DataFrame:
    """Term counts weighted by ``ln((N + 1) / (df + 1))``; terms in fewer
    than ``min_df`` documents keep their rows with weight 0.

    ``docs`` must hold one row per document.
    """
    n_docs = docs.select(key).count()
    tf = term_frequencies(docs, key, body)
    df = term_documents(tf)
    idf = F.log((F.lit(float(n_docs + 1))) / (F.col("_df") + 1))
    if min_df > 0:
        idf = F.when(F.col("_df") >= min_df, idf).otherwise(F.lit(0.0))
    out = join_terms(tf, df.select("term", idf.alias("idf")), df)
    return out.select(key, "term", "tf", "idf", (F.col("tf") * F.col("idf")).alias("tf_idf"))


def two_class_evidence(docs: DataFrame, unlabeled: DataFrame, key: str = "review_id", body: str = "body", smoothing: float = 1.0) -> DataFrame:
    """Multinomial naive Bayes over an open vocabulary: ``(key, prediction, probability)`` of label 1.

    ``docs`` has a ``label`` of 0 or 1.  The model is a table with one row per
    term, the log likelihood ratio of the two labels, joined with the terms of
    the ``unlabeled`` documents; terms without a row are ignored.  A label that
    no document has is never predicted; without any document there are no rows.
    """
    size = {r.label: r.n for r in docs.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(size) < 2:
        only = max(size, default=None)
        return unlabeled.where(F.lit(only is not None)).select(key, F.lit(only).cast("int").alias("prediction"), F.lit(only).cast("double").alias("probability"))
    terms_of = docs.select("label", F.explode(terms(body)).alias("term"))
    times = terms_of.groupBy("term").agg(*(F.count_if(F.col("label") == c).alias(f"s{c}") for c in (0, 1)))
    s0, s1, distinct = times.agg(F.sum("s0"), F.sum("s1"), F.count(F.lit(1))).first()
    share = lambda own, total: F.log((F.col(own) + smoothing) / ((total or 0) + smoothing * distinct))
    ratio = times.select("term", (share("s1", s1) - share("s0", s0)).alias("ratio")) if distinct else times.select("term", F.lit(0.0).alias("ratio"))
    counts = term_frequencies(unlabeled, key, body)
    found = join_terms(counts, ratio, term_documents(counts)).groupBy(key).agg(F.sum(F.col("tf") * F.col("ratio")).alias("_sum"))
    lead = F.coalesce("_sum", F.lit(0.0)) + math.log((size[1] + smoothing) / (size[0] + smoothing))
    return unlabeled.select(key).join(found, key, "left").select(key, (lead > 0).cast("int").alias("prediction"), (1 / (1 + F.exp(-lead))).alias("probability"))


def java_string_hash(c: Column) -> Column:
    """The 32-bit string hash ``sum c_i * 31^(n-1-i)`` over UTF-16 code
    units, as an unsigned value in [0, 2^32).

    Characters outside the Basic Multilingual Plane count as their two
    surrogate units.  Built from array higher-order functions, so it stays
    in the JVM.
    """
    mod = F.lit(1 << 32)
    chars = F.regexp_extract_all(c, F.lit("(?s)."), 0)

    def step(acc, ch):
        cp = F.ascii(ch).cast("long")
        off = cp - F.lit(0x10000)
        hi = F.lit(0xD800) + F.shiftright(off, 10)
        lo = F.lit(0xDC00) + off.bitwiseAND(F.lit(0x3FF))
        one = F.pmod(acc * 31 + cp, mod)
        two = F.pmod(F.pmod(acc * 31 + hi, mod) * 31 + lo, mod)
        return F.when(cp > 0xFFFF, two).otherwise(one)

    return F.aggregate(chars, F.lit(0).cast("long"), step)


def term_hashing(docs: DataFrame, key: str = "review_id", body: str = "body",
                 buckets: int = HASH_BUCKETS) -> DataFrame:
    """Count each document's terms into ``buckets`` (a power of two) by the
    string hash taken non-negative modulo ``buckets``."""
    exploded = docs.select(key, F.explode(terms(body)).alias("term"))
    bucket = java_string_hash(F.col("term")).bitwiseAND(F.lit(buckets - 1)).cast("int")
    return exploded.select(key, bucket.alias("bucket")).groupBy(key, "bucket").agg(
        F.count(F.lit(1)).alias("count")
    )


def _packed_counts(counts: DataFrame, key: str, blocks: int) -> DataFrame:
    """The counts ``(key, index, tf)`` of each block of documents as one row of packed columns, stored in a fresh folder.

    ``terms`` holds the block's distinct term numbers; ``term`` and ``doc`` tell the place of each count's term and document.
    """
    def pack(block: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(key, "ascending"), ("index", "ascending")]).combine_chunks()
        ids = rows.column(key)
        new = pc.not_equal(ids[1:], ids[:-1]).to_numpy()
        terms, term = np.unique(rows.column("index").to_numpy(), return_inverse=True)
        packed = {"terms": terms, "term": term.astype(np.int32), "doc": np.append(0, np.cumsum(new)).astype(np.int32), "tf": rows.column("tf").to_numpy().astype(np.int32)}
        return pa.table({"block": pa.array([block[0].as_py()], pa.int32())} | {c: pa.array([v.tobytes()], pa.binary()) for c, v in packed.items()})

    dealt = counts.select(F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int").alias("block"), key, "index", "tf")
    return stored(dealt.groupBy("block").applyInArrow(pack, "block int, terms binary, term binary, doc binary, tf binary"), "corpus")


def _topic_shares(k: int, step):
    """Split every count of a block among the topics in the proportions that ``step`` gives, and sum them up.

    Returns one row for each term of the block, and one without a term that
    holds the sums of all its documents.
    """
    def split(packed: pa.Table, last: pa.Table | None) -> pa.Table:
        block = packed.column("block")[0].as_py()
        terms, term, doc, tf = (np.frombuffer(packed.column(c)[0].as_buffer(), t) for c, t in (("terms", np.int64), ("term", np.int32), ("doc", np.int32), ("tf", np.int32)))
        share = step(block, term, doc, last)
        share *= tf / share.sum(axis=0)
        of_terms, of_docs = (np.array([np.bincount(place, own) for own in share]) for place in (term, doc))
        return pa.table({"block": np.full(len(terms) + 1, block, np.int32), "index": pa.array([*terms.tolist(), None], pa.int64()),
                         "docs": pa.array([None] * len(terms) + [of_docs.tobytes()], pa.binary())}
                        | {f"w{t}": pa.array([*own.tolist(), None], pa.float64()) for t, own in enumerate(of_terms)})
    return split


def topic_weights(counts: DataFrame, size: int, k: int, max_iter: int, seed: int, key: str) -> DataFrame:
    """``(index, w0, w1, ...)``: each term's weight in ``k`` topics, by expectation maximization over ``(key, index, tf)``.

    A count is split among the topics in proportion to ``(term's weight + 0.1) *
    (document's weight + 50 / k) / (topic's weight + 0.1 * size)``, the usual priors;
    the splits add up to the next weights.  They start at random, the same for
    the same documents and ``seed``.  Blocks of documents are split in tasks of
    their own, which get the weights of their own terms only.
    """
    entries = counts.count()
    corpus = _packed_counts(counts, key, max(entries // BLOCK_COUNTS, min(16, entries // SMALL_BLOCK)) + 1)
    names = [f"w{t}" for t in range(k)]
    schema = "block int, index long, docs binary, " + ", ".join(f"{w} double" for w in names)

    def at_random(block, term, doc, last):
        return np.random.default_rng([seed, block]).random((k, len(term))) + 1e-9

    start = _topic_shares(k, at_random)
    weights = stored(corpus.groupBy("block").applyInArrow(lambda packed: start(packed, None), schema), "weights")
    # The sums of a block's documents have no term and stay as they are.
    same_term = Window.partitionBy("index", F.when(F.col("index").isNull(), F.col("block")))
    for _ in range(max_iter):
        topics = np.array(weights.agg(*(F.sum(w) for w in names)).first())

        def by_weights(block, term, doc, last, topics=topics):
            last = last.sort_by("index")  # the row without a term comes last
            of_docs = np.frombuffer(last.column("docs")[-1].as_buffer(), np.float64).reshape(k, -1)
            share = np.empty((k, len(term)))
            for t, w in enumerate(names):
                own = (last.column(w)[:-1].to_numpy() + 0.1) / (topics[t] + 0.1 * size)
                share[t] = own[term] * (of_docs[t] + 50 / k)[doc]
            return share

        summed = weights.select("block", "index", "docs", *(F.sum(w).over(same_term).alias(w) for w in names))
        weights = stored(corpus.groupBy("block").cogroup(summed.groupBy("block")).applyInArrow(_topic_shares(k, by_weights), schema), "weights")
    return weights.where("index is not null").groupBy("index").agg(*(F.sum(w).alias(w) for w in names))


def lda_topics(docs: DataFrame, k: int = 3, max_iter: int = 20, seed: int = 0,
               key: str = "review_id", body: str = "body") -> tuple[DataFrame, int]:
    """Fit ``k`` topics by expectation maximization on term-count vectors.

    Returns ``(term, topic, weight, probability)`` (weight unnormalized,
    probability normalized within the topic) and the vocabulary size.  Neither
    the vocabulary nor the topics pass through the driver: terms are numbered
    by a distributed sort, and each task gets the weights of its own terms.
    """
    spark = docs.sparkSession
    counts = stored(term_frequencies(docs, key, body), "counts")
    frequency = term_documents(counts)
    vocabulary = consecutive_index(frequency.select("term"), "term", "index")
    size = vocabulary.count()
    if not size:
        return spark.createDataFrame([], "term string, topic int, weight double, probability double"), 0
    numbered = stored(join_terms(counts, vocabulary, frequency).select(key, "index", "tf"), "numbered")
    weights = stored(topic_weights(numbered, size, k, max_iter, seed, key), "topics")
    totals = weights.agg(*(F.sum(f"w{t}") for t in range(k))).first()
    topics = F.array(*(F.struct(F.lit(t).alias("topic"), F.col(f"w{t}").alias("weight"), (F.col(f"w{t}") / total if total else F.lit(0.0)).alias("probability")) for t, total in enumerate(totals)))
    return weights.join(vocabulary, "index").select("term", F.inline(topics)), size
