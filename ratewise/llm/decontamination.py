"""Benchmark passages in training texts, found through a positional inverted index.

``index_texts`` stores the postings of every word of a corpus: one row for
each segment of some megabytes of text, holding the sorted word hashes and
the positions of each.  ``find_passages`` looks up runs of benchmark words:
within a segment it takes the postings of a run's rarest word, shifts them by
the word's place in the run, and intersects them with those of the next
rarest, until all words are matched or no place is left.  The stored index
serves any number of benchmarks.

Null, empty and wordless texts have no words and no matches; such items are
never found.  Rows with an equal id are judged each by itself.  Columns other
than the id and the text are ignored.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.words import ALPHANUMERIC, by_bytes, hash_words
from ratewise.session import shared_dir

WINDOW = 13
#: Benchmark text sent to the tasks at once; a larger benchmark is searched in several passes.
ITEM_BYTES = 4 << 20
#: Candidate places held at once while postings are intersected.
_PLACES = 1 << 20

SEGMENT = "ids array<long>, bounds binary, terms binary, counts binary, positions binary"
FOUND = "segment long, row int, id long, n_words long, matches array<struct<item: long, start: long, end: long>>"


def _post(batches):
    """Segments of the index: word hashes, their frequencies, and their positions in the segment."""
    for batch in by_bytes(batches, 1):
        words = hash_words(batch.column(1), ALPHANUMERIC)
        order = np.argsort(words.hashes, kind="stable")
        ordered = words.hashes[order]
        heads = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(order) else order
        counts = np.diff(np.append(heads, len(order)))
        blobs = (words.bounds.astype(np.int64), ordered[heads], counts.astype(np.int32), order.astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [pa.array([batch.column(0).to_pylist()], pa.list_(pa.int64())),
             *(pa.array([x.tobytes()], pa.binary()) for x in blobs)],
            names=["ids", "bounds", "terms", "counts", "positions"])


def index_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Store the positional index of all texts in the shared checkpoint folder."""
    shared_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_post, SEGMENT).checkpoint().withColumn("segment", F.monotonically_increasing_id())


class Phrases:
    """Runs of item words to look for: every ``width`` consecutive words, or all of a shorter item."""

    def __init__(self, ids: list, texts: list, width: int):
        words = hash_words(pa.array(texts, pa.string()), ALPHANUMERIC)
        self.ids, self.words = ids, words.hashes
        sizes = np.diff(words.bounds)
        self.runs = []  # (length, item of each run, its first word)
        for length in np.unique(np.minimum(sizes, width)):
            if length:
                items = np.flatnonzero(np.minimum(sizes, width) == length)
                each = sizes[items] - length + 1
                starts = np.repeat(words.bounds[items] - np.cumsum(each) + each, each) + np.arange(each.sum())
                self.runs.append((int(length), np.repeat(items, each), starts))

    def places(self, terms, counts, positions, bounds, slop):
        """Arrays (item, first word, end) of all matches, as positions in the segment."""
        if not len(terms):
            return
        ends = np.cumsum(counts, dtype=np.int64)
        heads = ends - counts
        postings = np.repeat(np.arange(len(terms)) << 32, counts) | positions
        term = np.minimum(np.searchsorted(terms, self.words), len(terms) - 1)
        frequency = np.where(terms[term] == self.words, counts[term], 0)
        for length, items, starts in self.runs:
            seen = sliding_window_view(frequency, length)[starts]
            alive = np.flatnonzero(seen.min(axis=1) > 0)
            rarest = np.argsort(seen[alive], axis=1, kind="stable")
            anchor = rarest[:, 0]
            each = seen[alive, anchor].astype(np.int64)
            total = np.cumsum(each)
            low = 0
            while low < len(alive):
                high = max(low + 1, int(np.searchsorted(total, (total[low - 1] if low else 0) + _PLACES)))
                run = np.repeat(np.arange(low, high), each[low:high])
                within = np.arange(len(run)) - np.repeat(total[low:high] - each[low:high] - (total[low - 1] if low else 0), each[low:high])
                place = positions[heads[term[starts[alive[run]] + anchor[run]]] + within].astype(np.int64) - anchor[run]
                text = np.searchsorted(bounds, place + anchor[run], side="right") - 1
                first, last = place + anchor[run], place + anchor[run]
                for step in range(1, length):
                    offset = rarest[run, step]
                    wanted = term[starts[alive[run]] + offset] << 32
                    # The nearest posting from the lowest position allowed on, without leaving the text.
                    lowest = np.maximum(place + offset - slop, bounds[text])
                    at = np.minimum(np.searchsorted(postings, wanted | lowest), len(postings) - 1)
                    position = postings[at] - wanted
                    kept = (position >= lowest) & (position <= place + offset + slop) & (position < bounds[text + 1])
                    run, place, text = run[kept], place[kept], text[kept]
                    first, last = np.minimum(first[kept], position[kept]), np.maximum(last[kept], position[kept])
                yield items[alive[run]], text, first, last + 1
                low = high


def _merged(item, text, first, end):
    """Join overlapping and touching matches of one item in one text."""
    order = np.lexsort((first, item, text))
    item, text, first, end = item[order], text[order], first[order], end[order]
    fresh = np.ones(len(item), dtype=bool)
    fresh[1:] = (item[1:] != item[:-1]) | (text[1:] != text[:-1])
    group = np.cumsum(fresh) << 40
    reach = np.maximum.accumulate(group + end)
    fresh[1:] |= group[1:] + first[1:] > reach[:-1]
    heads = np.flatnonzero(fresh)
    tails = np.append(heads[1:], len(item))[:len(heads)] - 1
    return item[heads], text[heads], first[heads], (reach - group)[tails]


def _search(phrases: Phrases, slop: int):
    def search(batches):
        for batch in batches:
            for segment in batch.to_pylist():
                bounds, terms, counts, positions = (
                    np.frombuffer(segment[name], kind) for name, kind in
                    (("bounds", np.int64), ("terms", np.uint64), ("counts", np.int32), ("positions", np.int32)))
                found = list(phrases.places(terms, counts, positions, bounds, slop))
                matches = [[] for _ in segment["ids"]]
                if found:
                    for item, text, first, end in zip(*(x.tolist() for x in _merged(*map(np.concatenate, zip(*found))))):
                        matches[text].append({"item": phrases.ids[item], "start": first - int(bounds[text]), "end": end - int(bounds[text])})
                count = len(matches)
                yield pa.RecordBatch.from_arrays([
                    pa.array([segment["segment"]] * count, pa.int64()), pa.array(range(count), pa.int32()),
                    pa.array(segment["ids"], pa.int64()), pa.array(np.diff(bounds)),
                    pa.array(matches, pa.list_(pa.struct([("item", pa.int64()), ("start", pa.int64()), ("end", pa.int64())]))),
                ], names=["segment", "row", "id", "n_words", "matches"])
    return search


def find_passages(index: DataFrame, items: DataFrame, id_col: str = "item_id", text_col: str = "text",
                  width: int = WINDOW, slop: int = 0, item_bytes: int = ITEM_BYTES) -> DataFrame:
    """Every indexed text with the item passages that occur in it.

    A passage is ``width`` consecutive words of an item (or all words of a
    shorter one); overlapping ones are merged.  With ``slop`` above 0, each
    word may stand up to so many words from its place next to the passage's
    rarest word: a proximity match.  Returns segment, row, id, n_words and
    ``matches`` (item, start, end in words of the text).
    """
    items = items.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = -(-size // item_bytes) or 1
    passes = []
    for k in range(slices):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(slices)) == k).collect()
        phrases = Phrases([r.id for r in rows], [r.text for r in rows], width)
        found = index.mapInArrow(_search(phrases, slop), FOUND)
        if slices == 1:
            return found
        passes.append(found.checkpoint())  # so that the driver holds one slice at a time
    return reduce(DataFrame.unionAll, passes).groupBy("segment", "row").agg(
        F.first("id").alias("id"), F.first("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches"))


def contamination(found: DataFrame) -> DataFrame:
    """Per text: words inside any passage, items found, and whether a twentieth of the words or more are hit."""
    covered = F.array_distinct(F.flatten(F.transform("matches", lambda m: F.sequence(m["start"], m["end"] - 1))))
    ids = F.array_sort(F.array_distinct(F.transform(F.filter("matches", lambda m: m["item"].isNotNull()), lambda m: m["item"].cast("string"))))
    return found.withColumn("n_hit", F.size(covered).cast("long")).select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", ids.alias("items"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))
