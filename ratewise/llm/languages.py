"""Languages of texts by multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased, and every run of other characters than letters becomes
one blank, so that n-grams also tell how words begin and end.  Tasks count the
n-grams of all labeled texts per language; the summed counts become one matrix
of log probabilities, which is sent to the tasks that score texts.  The matrix
has ``BUCKETS`` numbers for each language, however many texts there are.

Texts that are null or hold no letter belong to no language: ``UNKNOWN``, with
a score of 0.  So do all texts when nothing was learned.  Of equally likely
languages the first in alphabetical order is named.  Texts without a label, or
without a letter, teach nothing; rows that repeat count each time.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.words import by_bytes

NGRAMS = (1, 2, 3)
BUCKETS = 1 << 16
#: Added to the count of every bucket.
SMOOTHING = 0.5
UNKNOWN = "und"
#: Languages whose counts a task holds before it hands them on.
HELD = 64

_MULTIPLIERS = np.random.default_rng(31).integers(1, 2**32, max(NGRAMS), dtype=np.uint32) | np.uint32(1)


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every n-gram of a string column, and the row that it is from."""
    texts = [" " + (t or "").lower() + " " for t in column.to_pylist()]
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    rows = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
    letter = _letters()[codes]
    # Of other characters in a row, the first stays as a blank.
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    kept[np.cumsum(sizes) - sizes] = True
    codes, rows = np.where(letter, codes, np.uint32(0))[kept], rows[kept]
    hashes, buckets, owners = np.zeros(len(codes), dtype=np.uint32), [], []
    for k in range(max(NGRAMS)):
        hashes = hashes[:len(codes) - k] + (codes[k:] + np.uint32(1)) * _MULTIPLIERS[k]
        if k + 1 in NGRAMS:
            # A blank alone tells nothing, and no n-gram reaches into the next text.
            whole = rows[k:] == rows[:len(rows) - k] if k else codes > 0
            mixed = (hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            buckets.append(((mixed ^ (mixed >> np.uint32(13))) % np.uint32(BUCKETS))[whole].astype(np.int32))
            owners.append(rows[k:][whole])
    return np.concatenate(buckets), np.concatenate(owners)


def _count(batches):
    """Each language's number of texts, as bucket -1, and of n-grams in every bucket."""
    def told(held):
        for language, counts in held.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(used), pa.string()), pa.array(used - 1), pa.array(counts[used])], names=["language", "bucket", "n"])

    held = {}
    for batch in by_bytes(batches, 0, 2 << 20):
        buckets, owners = ngrams(batch.column(0))
        languages = batch.column(1).dictionary_encode()
        own = languages.indices.to_numpy()
        for k, language in enumerate(languages.dictionary.to_pylist()):
            mine = own[owners] == k
            counts = held.setdefault(language, np.zeros(BUCKETS + 1, np.int64))
            counts[1:] += np.bincount(buckets[mine], minlength=BUCKETS)
            counts[0] += len(np.unique(owners[mine]))
        if len(held) > HELD:
            yield from told(held)
            held = {}
    yield from told(held)


@dataclass
class Model:
    """Languages in alphabetical order, with the log share of each and of every bucket in it."""

    languages: list[str]
    shares: np.ndarray
    logs: np.ndarray

    def score(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of each text's likeliest language, -1 if none is, and that language's chance."""
        buckets, owners = ngrams(column)
        size = len(column)
        if not self.languages:
            return np.full(size, -1), np.zeros(size)
        total = np.stack([np.bincount(owners, logs[buckets], size) + share for logs, share in zip(self.logs, self.shares)])
        best = total.argmax(axis=0)
        chance = 1 / np.exp(total - total.max(axis=0)).sum(axis=0)
        read = np.bincount(owners, minlength=size) > 0
        return np.where(read, best, -1), np.where(read, chance, 0.0)


def fit(docs: DataFrame, text_col: str = "text", language_col: str = "lang") -> Model:
    """Learn from all texts with a language."""
    rows = docs.select(F.col(text_col).alias("text"), F.col(language_col).cast("string").alias("language")).where("text is not null and language is not null")
    counts = rows.mapInArrow(_count, "language string, bucket long, n long").groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(counts.column("language").to_pylist()))
    place = {language: k for k, language in enumerate(languages)}
    matrix = np.zeros((len(languages), BUCKETS + 1))
    matrix[[place[x] for x in counts.column("language").to_pylist()], counts.column("bucket").to_numpy() + 1] = counts.column("n").to_numpy()
    texts, grams = matrix[:, 0], matrix[:, 1:] + SMOOTHING
    return Model(languages, np.log(texts / max(texts.sum(), 1)), np.log(grams / grams.sum(axis=1, keepdims=True)))


def language(text: Column | str, model: Model) -> Column:
    """Each text's likeliest ``language`` and its chance, ``score`` from 0 to 1, as a struct."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("language string, score double")
    def likeliest(column: pa.Array) -> pa.Array:
        names = np.array([*shared.value.languages, UNKNOWN], dtype=object)
        found = [shared.value.score(part.column(0)) for part in by_bytes([pa.RecordBatch.from_arrays([column], names=["text"])], 0, 2 << 20)]
        best, chance = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0))
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(chance)], names=["language", "score"])

    return likeliest(text)
