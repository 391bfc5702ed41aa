"""Texts rearranged so that a model learns to fill in a middle part.

A text is read as units, each a run of ASCII letters or one other character,
and cut at two of the boundaries between them.  The boundaries of a block of
texts lie almost on straight lines, as words have similar lengths, so a block
keeps a learned rank index instead of all offsets: segments of lines fitted
within ``ERROR`` characters, and one byte for what each boundary deviates.  A
cut after so many units is read off its line and corrected exactly.

The id alone decides where a text is cut and in which order its parts stand, so
that a later run gives the same.  A text stays plain if it is null, empty or
already holds a mark, and in a fixed share of cases.  Rows that repeat are
treated alike; rows without an id share one draw.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ratewise.llm.words import by_bytes, text_buffer

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 texts, so many are rearranged, and of 100 of these so many begin with their suffix.
REARRANGED, SUFFIX_FIRST = 90, 20
#: Farthest that a boundary may lie from its line, and ranks in the longest segment.
ERROR, LONGEST = 127, 2048

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True


class RankIndex:
    """Rising offsets by rank: lines with a bounded error, and residuals that make them exact."""

    def __init__(self, offsets: np.ndarray):
        self.residuals = np.zeros(len(offsets), dtype=np.int8)
        first = np.arange(0, len(offsets), LONGEST)
        last = np.minimum(first + LONGEST, len(offsets)) - 1
        fitted = []
        while len(first):
            base, run = offsets[first], np.maximum(last - first, 1)
            rise, size = offsets[last] - base, last - first + 1
            heads = np.cumsum(size) - size
            step = np.arange(size.sum()) - np.repeat(heads, size)
            ranks = np.repeat(first, size) + step
            missed = offsets[ranks] - np.repeat(base, size) - step * np.repeat(rise, size) // np.repeat(run, size)
            close = np.maximum.reduceat(np.abs(missed), heads) <= ERROR
            kept = np.repeat(close, size)
            self.residuals[ranks[kept]] = missed[kept]
            fitted.append(np.stack([first, base, rise, run])[:, close])
            # A line that strays too far is cut in halves; one through two boundaries is exact.
            first, last = first[~close], last[~close]
            middle = (first + last) // 2
            first, last = np.concatenate([first, middle + 1]), np.concatenate([middle, last])
        lines = np.concatenate(fitted, axis=1) if fitted else np.zeros((4, 0), np.int64)
        self.first, self.base, self.rise, self.run = lines[:, np.argsort(lines[0])]

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        line = np.searchsorted(self.first, ranks, side="right") - 1
        return self.base[line] + (ranks - self.first[line]) * self.rise[line] // self.run[line] + self.residuals[ranks]


def cuts(column: pa.Array, one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's number n of units, and the characters before its two cuts: after ``one`` and ``other`` modulo n + 1 units, the smaller first."""
    data, bounds = text_buffer(column)
    character = (data & 0xC0) != 0x80
    letter = _LETTER[data]
    begins = character.copy()
    begins[1:] &= ~(letter[1:] & letter[:-1])
    begins[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    at = np.flatnonzero(begins)
    before = np.concatenate([[0], np.cumsum(character, dtype=np.int64)])  # characters before each byte
    heads = np.searchsorted(at, bounds)
    index = RankIndex(np.append(before[at], before[-1]))
    units = np.diff(heads)
    low, high = np.sort([one % (units + 1), other % (units + 1)], axis=0)
    starts = before[bounds[:-1]]
    return units, index[heads[:-1] + low] - starts, index[heads[:-1] + high] - starts


@F.arrow_udf(StructType([StructField(name, LongType()) for name in ("n", "first", "second")]))
def _cuts(text: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    rows = pa.RecordBatch.from_arrays([text, one, other], names=["text", "one", "other"])
    found = [cuts(part.column(0), part.column(1).to_numpy(), part.column(2).to_numpy()) for part in by_bytes([rows], 0, 2 << 20)]
    columns = map(np.concatenate, zip(*found)) if found else [np.zeros(0, np.int64)] * 3
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["n", "first", "second"])


def rearranged(text: Column | str, key: Column | str, seed: int = 1) -> Column:
    """A struct of n (units), form, prefix_chars, middle_chars and output for every text.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain``, where the lengths are null.  Lengths count characters.
    """
    text, key = (F.col(c) if isinstance(c, str) else c for c in (text, key))
    text = F.coalesce(text, F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    cut = _cuts(text, draw[0], draw[1])
    first, second = cut["first"].cast("int"), cut["second"].cast("int")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = F.when((text == "") | marked | (draw[2] % 100 >= REARRANGED), "plain").when(draw[3] % 100 < SUFFIX_FIRST, "spm").otherwise("psm")
    prefix, middle, suffix = text.substr(F.lit(1), first), text.substr(first + 1, second - first), text.substr(second + 1, F.length(text))
    output = F.when(form == "plain", text).when(form == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle)).otherwise(
        F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    length = lambda chars: F.when(form != "plain", chars)
    return F.struct(cut["n"].alias("n"), form.alias("form"), length(cut["first"]).alias("prefix_chars"),
                    length(cut["second"] - cut["first"]).alias("middle_chars"), output.alias("output"))


def restored(output: Column | str, form: Column | str) -> Column:
    """The text that was rearranged."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)  # nothing stands before the first mark
    return F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))
