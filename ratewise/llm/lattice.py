"""Document log probabilities from a subword lattice.

The pieces of an existing byte-level vocabulary are the arcs of a lattice over
each word (with the space before it); a forward recursion in log space adds up
all ways to cut the word into pieces.  The pieces' probabilities start from the
vocabulary's order, most common first, and are fitted to the training words by
expectation maximization: each round counts how often every piece is used over
all cuts of every word, weighted by their likelihood and by how often the word
occurs.  A text's probability is the product over its words and one end, so it
also sums over all cuts of the whole text.

Word counts are kept as well, for a smoothed word-by-word base score.  They
reach the tasks as one dictionary for each block of texts, holding only that
block's words, so neither driver nor task holds the whole vocabulary.

Words are told apart by 64-bit hashes.  Null and empty texts hold only the
end.  With no training text, every piece is equally likely and no word known.
Repeated rows count each time.  Other columns are ignored.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.llm.words import SPACED, by_bytes, hash_words, text_buffer
from ratewise.session import shared_dir

#: Text in one block, about.
BLOCK_BYTES = 8 << 20
#: Added to every count, of words and of pieces.
SMOOTHING = 0.1
#: Rounds of fitting piece probabilities.
ROUNDS = 4
#: Pieces of longer words are counted in stretches of so many bytes.
STRETCH = 4096
#: Stands for the end of a text among word hashes.
END = 1

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_VALUES = np.random.default_rng(12).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = 0xD1342543DE82EF95
_BACK = pow(_STEP, -1, 2**64)


def read_ranks(path: str) -> dict[bytes, int]:
    """The pieces of a rank file, with their ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


class Lattice:
    """Pieces with natural log probabilities, in proportion to ``weights``."""

    def __init__(self, pieces: list[bytes], weights: np.ndarray):
        # Pieces with capitals or a space inside cannot occur in a lower-case word.
        fit = [i for i, p in enumerate(pieces) if p == p.lower() and b" " not in p[1:]]
        pieces, weights = [pieces[i] for i in fit], weights[fit]
        hashes = np.array([int((_VALUES[np.frombuffer(p, np.uint8)] * _powers(_STEP, len(p))).sum(dtype=np.uint64)) for p in pieces], dtype=np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.longest = hashes[order], max(map(len, pieces))
        # Most stretches of a word are no piece; their first bits mostly tell.
        self.begun = np.zeros(1 << 20, dtype=bool)
        self.begun[self.hashes >> np.uint64(44)] = True
        self.weigh(weights[order])

    def weigh(self, weights: np.ndarray) -> None:
        """Give the pieces, in the order of ``hashes``, new probabilities."""
        self.logs = np.append(np.log(weights / weights.sum()), -np.inf)

    def _places(self, arcs: np.ndarray) -> np.ndarray:
        """Where each hash stands among those of the pieces, -1 for no piece."""
        at = np.full(arcs.shape, -1)
        likely = self.begun[arcs >> np.uint64(44)]
        wanted = arcs[likely]
        near = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
        at[likely] = np.where(self.hashes[near] == wanted, near, -1)
        return at

    def _group(self, data: np.ndarray, starts: np.ndarray, length: int, uses: np.ndarray | None, times: np.ndarray | None) -> np.ndarray:
        letters = np.full((len(starts), length + 1), 0x20, dtype=np.uint8)
        letters[:, 1:] = _LOWER[data[starts[:, None] + np.arange(length)]]
        sums = np.zeros((len(starts), length + 2), dtype=np.uint64)
        np.cumsum(_VALUES[letters] * _powers(_STEP, length + 1), axis=1, out=sums[:, 1:])
        back = _powers(_BACK, length + 1)
        total = np.full((len(starts), length + 2), -np.inf)
        total[:, 0] = 0
        steps = []
        for end in range(1, length + 2):
            low = max(0, end - self.longest)
            arcs = (sums[:, end, None] - sums[:, low:end]) * back[low:end]
            at = self._places(arcs)
            ways = total[:, low:end] + self.logs[at]
            most = ways.max(axis=1)
            shares = np.exp(ways - most[:, None])
            whole = shares.sum(axis=1)
            total[:, end] = most + np.log(whole)
            if uses is not None:
                steps.append((end, low, at, shares / whole[:, None]))
        # Backwards, each place hands the chance that a cut passes it on to the arcs that lead there.
        passed = np.zeros_like(total)
        passed[:, -1] = 1 if times is None else times
        for end, low, at, shares in reversed(steps):
            chance = shares * passed[:, end, None]
            passed[:, low:end] += chance
            found = at >= 0
            uses += np.bincount(at[found], chance[found], len(uses))
        return total[:, -1]

    def log_probability(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, uses: np.ndarray | None = None, times: np.ndarray | None = None) -> np.ndarray:
        """Natural log of the probability of each word, lower-cased and with a space before it.

        ``uses``, if given, is increased by the expected uses of every piece,
        where each word counts ``times``.
        """
        found, lengths = np.empty(len(starts)), ends - starts
        for length in np.unique(lengths):
            same = np.flatnonzero(lengths == length)
            for part in np.array_split(same, -(-len(same) * (int(length) + 1) // (1 << 17))):
                found[part] = self._group(data, starts[part], int(length), uses, None if times is None else times[part])
        return found


def _count(key, table):
    """The words of one block with their counts in training texts, 0 for words of other texts only."""
    column = table.column(1).combine_chunks()
    words, data = hash_words(column, SPACED), text_buffer(column)[0]
    learned = table.column(2).to_numpy()
    own, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    each = np.bincount(which, np.repeat(learned, np.diff(words.bounds)), len(own))
    letters = [_LOWER[data[a:b]].tobytes() for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
    return pa.table({
        "block": pa.array(np.full(len(own) + 1, key[0].as_py())), "word": pa.array(np.append(own, np.uint64(END)).view(np.int64)),
        "letters": pa.array([*letters, None], pa.binary()), "n": pa.array(np.append(each, learned.sum()).astype(np.int64))})


def _uses(lattice: Lattice):
    """How often each piece is expected to be used in all words."""
    def expected(batches):
        uses = np.zeros(len(lattice.hashes))
        for batch in by_bytes(batches, 0):
            data, bounds = text_buffer(batch.column(0))
            each = -(-np.diff(bounds) // STRETCH)
            within = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
            starts = np.repeat(bounds[:-1], each) + within * STRETCH
            lattice.log_probability(data, starts, np.minimum(starts + STRETCH, np.repeat(bounds[1:], each)), uses, np.repeat(batch.column(1).to_numpy(), each))
        used = np.flatnonzero(uses)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(uses[used])], names=["piece", "n"])
    return expected


def _weigh(lattice: Lattice):
    """Replace the letters of each word by the natural log of its probability; the end has none."""
    def weigh(batches):
        for batch in by_bytes(batches, 0):
            data, bounds = text_buffer(batch.column(0))
            logs = np.zeros(batch.num_rows)
            words = np.flatnonzero(np.diff(bounds))
            logs[words] = lattice.log_probability(data, bounds[words], bounds[words + 1])
            yield pa.RecordBatch.from_arrays([pa.array(logs), *batch.columns[1:]], names=["log", *batch.schema.names[1:]])
    return weigh


def _score(total: int, distinct: int, ends: int):
    floor = total + SMOOTHING * (distinct + 1)
    end_chance = (ends + SMOOTHING) / (total + 2 * SMOOTHING)

    def score(texts, dictionary):
        keys = dictionary.column("word").to_numpy().view(np.uint64)
        order = np.argsort(keys)
        keys, times = keys[order], dictionary.column("n").to_numpy()[order]
        logs = (dictionary.column("log").to_numpy()[order] + np.log(1 - end_chance)) / np.log(10)
        base = np.log10((times + SMOOTHING) / floor)
        end = int(np.searchsorted(keys, np.uint64(END)))
        words = hash_words(texts.column(1).combine_chunks(), SPACED)
        at = np.searchsorted(keys, words.hashes)
        size = texts.num_rows
        owner = np.repeat(np.arange(size), np.diff(words.bounds))
        add = lambda values: np.bincount(owner, values[at], size)
        return pa.table({
            "id": texts.column(0), "learned": texts.column(2), "n_tokens": np.diff(words.bounds) + 1,
            "n_known": (add(times > 0) + (times[end] > 0)).astype(np.int64), "base_score": add(base) + base[end], "score": add(logs) + np.log10(end_chance)})
    return score


def score_texts(docs: DataFrame, learned: Column, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text by a model of those for which ``learned`` holds.

    Returns id, learned, n_tokens (words and one end), n_known (of them, found
    in training), train_tokens, base_score and score, both log10 probabilities.
    """
    shared_dir(docs.sparkSession)
    ranks = read_ranks(ranks_path)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.coalesce(learned, F.lit(False)).alias("learned"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id", F.octet_length("text")), F.lit(size // BLOCK_BYTES + 1)))
    blocks = rows.select("id", "text", "learned", "block").groupBy("block")
    # Each word's blocks come along, so that its total finds the way back to them.
    words = blocks.applyInArrow(_count, "block long, word long, letters binary, n long").groupBy("word").agg(
        F.first("letters").alias("letters"), F.sum("n").alias("n"), F.collect_set("block").alias("blocks")).checkpoint()
    known = words.where("n > 0")
    total, distinct = known.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = (known.where(F.col("word") == END).select("n").first() or [0])[0]
    lattice = Lattice(sorted(ranks, key=ranks.get), 1 / np.arange(1.0, len(ranks) + 1))
    spelled = known.where("letters is not null").select("letters", "n")
    for _ in range(ROUNDS):
        uses = np.full(len(lattice.hashes), SMOOTHING)
        expected = spelled.mapInArrow(_uses(lattice), "piece long, n double").groupBy("piece").agg(F.sum("n"))
        for piece, n in expected.collect():  # at most the vocabulary
            uses[piece] += n
        lattice.weigh(uses)
    dictionary = words.select("letters", "word", "n", "blocks").mapInArrow(
        _weigh(lattice), "log double, word long, n long, blocks array<long>").select(F.explode("blocks").alias("block"), "word", "n", "log")
    scored = blocks.cogroup(dictionary.groupBy("block")).applyInArrow(
        _score(total, distinct, ends),
        "id long, learned boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(total).cast("long"))
