"""Token counts by greedy longest match, without building the tokens.

The pieces of a vocabulary form a trie whose states carry a failure link and
the number of pieces that following it completes.  Reading a word takes one
step for each byte, plus one for each link followed, and the completed pieces
are added up; no piece is cut out or compared twice.

Null and empty texts count no tokens.  A word with a byte that no piece can
continue counts as one unknown token.  An added column replaces one of the
same name; other columns stay.
"""

from __future__ import annotations

from collections import deque

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from ratewise.llm.byte_bpe import SPLIT
from ratewise.llm.lattice import read_ranks
from ratewise.llm.words import by_bytes

#: Words remembered by a task; the memory is emptied when full.
REMEMBERED = 200_000


class Automaton:
    """Counts the pieces that longest match from the left cuts a word into.

    Pieces that begin with ``mark`` (such as ``##``) may only continue a word,
    others only begin one; with an empty mark each may do both.
    """

    def __init__(self, pieces, mark: bytes = b""):
        self.steps, complete, depth = [{}, {}], [False, False], [0, 0]
        self.rest = 1 if mark else 0  # where the next piece of a word begins
        for piece in pieces:
            inner = mark and piece.startswith(mark)
            state = self.rest if inner else 0
            for byte in piece[len(mark):] if inner else piece:
                if byte not in self.steps[state]:
                    self.steps[state][byte] = len(self.steps)
                    self.steps.append({})
                    complete.append(False)
                    depth.append(depth[state] + 1)
                state = self.steps[state][byte]
            complete[state] = depth[state] > 0
        size = len(self.steps)
        self.link, self.popped = [-1] * size, [0] * size
        waiting = deque((0, byte, state) for byte, state in self.steps[0].items())
        if mark:
            waiting.extend((1, byte, state) for byte, state in self.steps[1].items())
        while waiting:
            parent, byte, state = waiting.popleft()
            if complete[state]:
                self.link[state], self.popped[state] = self.rest, 1
            else:
                at, popped = self.link[parent], self.popped[parent]
                while at >= 0 and byte not in self.steps[at]:
                    popped += self.popped[at]
                    at = self.link[at]
                if at >= 0:
                    self.link[state], self.popped[state] = self.steps[at][byte], popped
            waiting.extend((state, b, s) for b, s in self.steps[state].items())

    def count(self, word: bytes) -> int:
        steps, link, popped = self.steps, self.link, self.popped
        state = total = 0
        for byte in word:
            while byte not in steps[state]:
                total += popped[state]
                state = link[state]
                if state < 0:
                    return 1
            state = steps[state][byte]
        while state not in (0, self.rest):
            total += popped[state]
            state = link[state]
            if state < 0:
                return 1
        return total


class _Counts(dict):
    def __init__(self, automaton: Automaton):
        super().__init__()
        self.automaton = automaton

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = count = self.automaton.count(word.encode())
        return count


def count_tokens(docs: DataFrame, ranks_path: str, text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """Add the number of greedy longest-match tokens of every text, word by word of the vocabulary's split."""
    docs = docs.drop(count_col)
    shared = docs.sparkSession.sparkContext.broadcast(sorted(read_ranks(ranks_path)))  # the vocabulary, whatever the data
    place = docs.columns.index(text_col)

    def counted(batches):
        counts, split = _Counts(Automaton(shared.value)), regex.compile(SPLIT).findall
        for batch in by_bytes(batches, place, 4 << 20):
            totals = [sum(map(counts.__getitem__, split(text or ""))) for text in batch.column(place).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(totals, pa.int64())], names=[*batch.schema.names, count_col])

    return docs.mapInArrow(counted, StructType([*docs.schema.fields, StructField(count_col, LongType())]))
