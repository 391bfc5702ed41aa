"""Word hashing over whole Arrow string columns with numpy.

Words are runs of chosen bytes after lower-casing A-Z.  Every UTF-8 byte of a
non-ASCII character is 0x80 or more, so classes of ASCII characters can be
tested byte by byte.  A word is known by a 64-bit hash: the sum of a random
value for each byte times a power of an odd base, read off a running sum, so
that no Python object is made for a word.  A cell that is null has no words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Space and the control characters 0x09 to 0x0D end a word.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
#: Letters, digits and every non-ASCII character make words.
ALPHANUMERIC = np.zeros(256, dtype=bool)
for _low, _high in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    ALPHANUMERIC[_low:_high + 1] = True

_RANDOM = np.random.default_rng(20240501)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUES[0x41:0x5B] = _BYTE_VALUES[0x61:0x7B]  # upper case counts as lower case
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_MULTIPLIERS = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Bytes hashed at once; keeps the running sums in the processor's cache.
_SLICE = 1 << 17


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit values over all output bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, _SLICE + 1), _powers(_BASE_INVERSE, _SLICE + 1)


@dataclass
class Words:
    """Hashes of the words of a column in order; text i owns ``bounds[i]:bounds[i + 1]``.

    ``starts`` and ``ends`` place each word in the column's bytes.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string or binary column and where each text begins and ends."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def hash_words(column: pa.Array, word_bytes: np.ndarray) -> Words:
    """Hash every word of every text of the column."""
    data, offsets = text_buffer(column)
    inside = word_bytes[data]
    # A word also begins where its text begins, whatever the text before ended with.
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    text_starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[text_starts] = inside[text_starts]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[offsets[1:][offsets[:-1] < offsets[1:]] - 1] |= inside[offsets[1:][offsets[:-1] < offsets[1:]] - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        upto = max(at + 1, int(np.searchsorted(ends, starts[at] + _SLICE, side="right")))
        low, high = starts[at], ends[upto - 1]
        up, down = (_UP, _DOWN) if high - low <= _SLICE else (_powers(_BASE, high - low), None)
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data[low:high]] * up[:high - low], out=sums[1:])
        totals = sums[ends[at:upto] - low] - sums[starts[at:upto] - low]
        # A word longer than a slice stands alone in its own, at power 0.
        hashes[at:upto] = totals if down is None else totals * down[starts[at:upto] - low]
        at = upto
    return Words(mix(hashes), np.searchsorted(starts, offsets), starts, ends)


def hash_shingles(words: Words, width: int) -> Words:
    """Hash every run of ``width`` words inside one text, repeats included.

    A text with fewer words, but not none, has its whole sequence as its one run.
    """
    counts = np.diff(words.bounds)
    total = len(words.hashes)
    runs = np.zeros(max(total, 1), dtype=np.uint64)
    for k in range(min(width, total)):
        runs[:total - k] += words.hashes[k:] * _MULTIPLIERS[k]
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    places = np.repeat(words.bounds[:-1] - bounds[:-1], sizes) + np.arange(bounds[-1])
    hashes = runs[places]
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        own = words.hashes[words.bounds[i]:words.bounds[i + 1]]
        hashes[bounds[i]] = (own * _MULTIPLIERS[:len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    return Words(mix(hashes), bounds)


def by_bytes(batches, column: int, limit: int = 8 << 20):
    """Cut record batches so that the texts of each have about ``limit`` bytes, at least one text."""
    for batch in batches:
        _, offsets = text_buffer(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop
