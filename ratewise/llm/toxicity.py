"""Toxicity scores from averaged subword embeddings and a linear softmax.

A text is read as passages of a few words.  Each passage is the average of
the embeddings of its character n-grams (hashed, with a space at either end
of a word), classified by a linear softmax; a text is as toxic as its most
toxic passage, however long the rest is.  Embeddings and classifier are
trained together.  A misspelled or inflected word shares most n-grams with
the word it comes from, and with them its vectors.

Null and empty texts score like a passage without n-grams: the bias alone.
Labels other than 0 and 1 are ignored; a text labeled both ways, or labeled
several times, is trained on once for each row.  Columns other than those
named are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ratewise.llm.words import ALPHANUMERIC, by_bytes, text_buffer

NGRAMS = (4, 5, 6)
PASSAGE_WORDS = 12
BUCKETS = 1 << 18
DIMENSIONS = 8
#: Bytes and rows of labeled text that training reads at most, about: whole rows, chosen by a hash of their id.
TRAINING_BYTES = 16 << 20
TRAINING_TEXTS = 12_000
#: Training texts that an n-gram must occur in to get a vector.
COMMON = 3
RATE = 2.0

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_LOWER[~ALPHANUMERIC] = 0x20
_MULTIPLIERS = np.random.default_rng(9).integers(1, 2**32, max(NGRAMS), dtype=np.uint32) | np.uint32(1)


def subwords(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all n-grams in order, where each passage begins in them, and each text's first passage."""
    data, offsets = text_buffer(column)
    # A blank before every text keeps its words apart from the last text's.
    size = len(column)
    padded = np.full(len(data) + size + max(NGRAMS), 0x20, dtype=np.uint8)
    padded[np.arange(len(data)) + np.repeat(np.arange(1, size + 1), np.diff(offsets))] = _LOWER[data]
    offsets = offsets + np.arange(size + 1)
    total = int(offsets[-1])
    inside = padded != 0x20
    starts = np.flatnonzero(inside[1:total + 1] & ~inside[:total])  # the blank before each word
    words = np.searchsorted(starts, offsets)
    per_text = np.maximum(-(-np.diff(words) // PASSAGE_WORDS), 1)
    first = np.concatenate([[0], np.cumsum(per_text)])
    number = np.repeat(words[:-1] - first[:-1] * PASSAGE_WORDS, per_text) + np.arange(first[-1]) * PASSAGE_WORDS
    begins = np.append(starts, total)[np.minimum(number, len(starts))]
    begins[first[:-1]] = offsets[:-1]
    blanks = np.concatenate([[0], np.cumsum(~inside)]).astype(np.int32)
    hashes = np.zeros(total, dtype=np.uint32)
    keep = np.zeros((total, len(NGRAMS)), dtype=bool)
    buckets = np.zeros((total, len(NGRAMS)), dtype=np.int32)
    for k in range(max(NGRAMS)):
        hashes += (padded[k:k + total] + np.uint32(1)) * _MULTIPLIERS[k]
        if k + 1 in NGRAMS:
            column_of = NGRAMS.index(k + 1)
            # A blank may stand at either end of an n-gram, never inside it.
            keep[:, column_of] = blanks[k:k + total] == blanks[1:total + 1]
            mixed = (hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            buckets[:, column_of] = (mixed >> np.uint32(7)) % np.uint32(BUCKETS)
    counts = np.concatenate([[0], np.cumsum(keep.sum(axis=1))])
    return buckets[keep], counts[begins], first


def _sums(values: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    ends = np.append(begins[1:], len(values))
    running = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return running[ends] - running[begins], ends - begins


@dataclass
class Model:
    """Log odds of toxicity that each n-gram adds to its passage, and the bias."""

    odds: np.ndarray
    bias: float

    def passages(self, buckets: np.ndarray, begins: np.ndarray) -> np.ndarray:
        sums, counts = _sums(self.odds[buckets], begins)
        return sums / np.maximum(counts, 1) + self.bias

    def score(self, column: pa.Array) -> np.ndarray:
        buckets, begins, first = subwords(column)
        if not len(column):
            return np.zeros(0)
        return 1 / (1 + np.exp(-np.maximum.reduceat(self.passages(buckets, begins), first[:-1])))


def train(texts: pa.Array, toxic: np.ndarray, steps: int = 1000, batch: int = 64, rate: float = RATE, seed: int = 1) -> Model:
    """Fit embeddings and softmax by gradient steps on each text's most toxic passage so far.

    N-grams found in fewer than ``COMMON`` texts keep a zero vector: they could
    only tell single texts apart.
    """
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = random.normal(0, 1, (2, DIMENSIONS)).astype(np.float32)
    bias = np.zeros(2, dtype=np.float32)
    if not len(texts):
        return Model(np.zeros(BUCKETS, np.float32), 0.0)
    parts = [subwords(texts[low:low + 64]) for low in range(0, len(texts), 64)]
    shifts = np.cumsum([0, *(len(p[0]) for p in parts)])
    buckets = np.concatenate([p[0] for p in parts])
    begins = np.concatenate([p[1] + shift for p, shift in zip(parts, shifts)])
    heads = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p[2]) for p in parts]))])
    # From here on the parts are views, so that the n-grams are held once.
    parts = [(buckets[low:high], p[1]) for p, low, high in zip(parts, shifts[:-1], shifts[1:])]
    ends = np.append(begins[1:], len(buckets))
    found = np.zeros(BUCKETS, dtype=np.int32)
    for low, high in zip(begins[heads[:-1]], ends[heads[1:] - 1]):
        found[np.unique(buckets[low:high])] += 1
    common = (found >= COMMON)[:, None]
    vectors *= common
    texts_of = np.repeat(np.arange(len(texts)), np.diff(heads))
    target = np.eye(2, dtype=np.float32)[toxic]
    rounds = max(1, steps * batch // len(texts))
    for step in range(rounds):
        model = Model(vectors @ (weights[1] - weights[0]), 0.0)
        odds = np.concatenate([model.passages(*p) for p in parts])
        # Early rounds look at random passages, later ones at the most toxic.
        odds = odds + random.gumbel(0, 1, len(odds)) * max(0.0, 1 - 3 * step / rounds)
        chosen = np.lexsort((odds, texts_of))[heads[1:] - 1]
        for part in np.array_split(random.permutation(len(texts)), max(1, len(texts) // batch)):
            passage = chosen[part]
            each = ends[passage] - begins[passage]
            places = np.repeat(begins[passage] - np.cumsum(each) + each, each) + np.arange(each.sum())
            grams, owner = buckets[places], np.repeat(np.arange(len(part)), each)
            scale = (1 / np.maximum(each, 1)).astype(np.float32)
            mean = np.stack([np.bincount(owner, vectors[grams, d], len(part)) for d in range(DIMENSIONS)], axis=1) * scale[:, None]
            logits = mean @ weights.T + bias
            chance = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = chance / chance.sum(axis=1, keepdims=True) - target[part]
            back = (error @ weights * scale[:, None])[owner]
            weights -= rate / 100 * (error.T @ mean)
            bias -= rate / 100 * error.sum(axis=0)
            np.subtract.at(vectors, grams, (rate * back * common[grams]).astype(np.float32))
    return Model(vectors @ (weights[1] - weights[0]), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Model:
    """Train on labeled texts, on a sample of about ``TRAINING_TEXTS`` rows and ``TRAINING_BYTES`` where there are more."""
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id is not null and label in (0, 1)")
    chance = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / (1 << 20)
    share = TRAINING_TEXTS / max(labels.count(), 1)
    picked = F.broadcast(labels.where(chance < share))  # bounded by TRAINING_TEXTS
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).join(picked, "id")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sample = rows.where(chance < share * min(1.0, TRAINING_BYTES / max(size, 1))).select("id", "label", "text")
    # The sample is bounded, so one task can hold it; the driver only gets the model.
    found = sample.repartition(1).sortWithinPartitions("id", "label", "text").mapInArrow(_train_task, "odds binary, bias double").first()
    return Model(np.frombuffer(found.odds, np.float32), found.bias) if found else Model(np.zeros(BUCKETS, np.float32), 0.0)


def _train_task(batches):
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    model = train(table.column("text").combine_chunks(), table.column("label").to_numpy().astype(np.int64))
    yield pa.RecordBatch.from_arrays([pa.array([model.odds.astype(np.float32).tobytes()], pa.binary()), pa.array([model.bias])], names=["odds", "bias"])


def chance(text: Column | str, model: Model) -> Column:
    """The chance, from 0 to 1, that each text is toxic."""
    shared = SparkSession.active().sparkContext.broadcast(model)  # BUCKETS numbers, whatever the data

    @F.arrow_udf(DoubleType())
    def scored(column: pa.Array) -> pa.Array:
        parts = by_bytes([pa.RecordBatch.from_arrays([column], names=["text"])], 0, 1 << 20)
        return pa.array(np.concatenate([np.zeros(0), *(shared.value.score(part.column(0)) for part in parts)]))

    return scored(text)


def score(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """Add each text's :func:`chance` as ``score_col``, in place of a column of that name."""
    return docs.withColumn(score_col, chance(text_col, model))
