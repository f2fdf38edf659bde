"""Token counts of whole texts by a finite-state transducer compiled from the vocabulary.

The transducer reads the bytes of a text's pieces.  Each transition carries the
number of tokens by which the encoding grows (negative where symbols merge), so
a text's count is the sum over its transitions.  A state is what later bytes
can still touch: the tokens begun but not ended, each with the last token
before it.  States and transitions are compiled when a text first needs them.

The symbols of a slice are cut into chunks of equal length that are read side
by side.  A chunk's map from entry state to exit state is constant once it
holds the end of a piece, because a piece's end always leads to the start
state.  Maps are therefore composed by handing each exit to the next chunk and
reading that chunk's beginning again, up to its first end of a piece, until no
entry changes.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regnest.llm.rows import add_columns
from regnest.llm.vocabulary import vocabulary

CHUNKS = 1024
#: Compiled states that are kept; beyond it the transducer is compiled anew.
MOST_STATES = 200_000
GROWTH_BITS = 8
ZERO = 1 << (GROWTH_BITS - 1)


class Transducer:
    """Transitions ``(state, symbol) -> (state, growth of the token count)`` of one vocabulary.

    Symbols are bytes; 256 is added to the last byte of a piece.
    """

    def __init__(self, description: str) -> None:
        self.vocabulary = vocabulary(description)
        self._forget()

    def _forget(self) -> None:
        start = ("", ((0, "", 0),))
        self.states = [start]
        self.numbers = {start: 0}
        #: One row for each state and one column for each symbol met; -1 is not compiled yet.
        self.columns = np.full(512, -1, dtype=np.int64)
        self.met: list[int] = []
        self.table = np.full((1024, 64), -1, dtype=np.int32)

    def _column_numbers(self, symbols: np.ndarray) -> np.ndarray:
        for symbol in np.flatnonzero(np.bincount(symbols, minlength=512)):
            if self.columns[symbol] < 0:
                self.columns[symbol] = len(self.met)
                self.met.append(int(symbol))
        if len(self.met) > self.table.shape[1]:
            wider = np.full((len(self.table), len(self.met) + 16), -1, dtype=np.int32)
            wider[:, : self.table.shape[1]] = self.table
            self.table = wider
        return self.columns[symbols]

    def _compile(self, state: int, column: int) -> None:
        v = self.vocabulary
        text, open_tokens = self.states[state]
        symbol = self.met[column]
        text += v.characters[symbol & 255]
        ends = symbol > 255
        growth, still = None, []
        for length, before, behind in open_tokens:
            token = text[len(text) - length - 1:]
            number = (v.finals if ends else v.inner).get(token)
            if number is None:
                continue
            whole = token + v.end if ends else token
            if growth is None and number >= 0 and (not before or v.fits(before, whole)):
                growth, last = behind + 1, whole
            still.append((length + 1, before, behind))
        if ends:
            after = 0
        else:
            kept = tuple((n, before, behind - growth) for n, before, behind in still)
            key = (text[len(text) - kept[0][0]:] if kept else "", (*kept, (0, last, 0)))
            after = self.numbers.setdefault(key, len(self.states))
            if after == len(self.states):
                self.states.append(key)
                if after == len(self.table):
                    self.table = np.concatenate([self.table, np.full_like(self.table, -1)])
        self.table[state, column] = after << GROWTH_BITS | growth + ZERO

    def _step(self, states: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """The transitions from ``states`` on the symbols of ``columns``."""
        found = self.table[states, columns]
        if found.min(initial=0) < 0:
            missing = np.flatnonzero(found < 0)
            for state, column in set(zip(states[missing].tolist(), columns[missing].tolist(), strict=True)):
                self._compile(state, column)
            found = self.table[states, columns]
        return found

    def growths(self, symbols: np.ndarray) -> np.ndarray:
        """By how many tokens the encoding grows with each symbol of a stream of whole pieces."""
        if len(self.states) > MOST_STATES:
            self._forget()
        chunks = min(CHUNKS, len(symbols) // 64 + 1)
        steps = -(-len(symbols) // chunks)
        padded = np.full(chunks * steps, symbols[-1], dtype=np.int64)
        padded[: len(symbols)] = symbols
        by_step = np.ascontiguousarray(self._column_numbers(padded).reshape(chunks, steps).T)
        growth = np.empty((steps, chunks), dtype=np.int16)
        exits = np.zeros(chunks, dtype=np.int32)
        for i in range(steps):
            found = self._step(exits, by_step[i])
            exits = found >> GROWTH_BITS
            growth[i] = (found & (2 * ZERO - 1)) - ZERO
        ends = (padded > 255).reshape(chunks, steps)
        entries = np.zeros(chunks, dtype=np.int32)
        while True:
            true_entries = np.concatenate([[0], exits[:-1]]).astype(np.int32)
            again = np.flatnonzero(true_entries != entries)
            if not len(again):
                return growth.T.reshape(-1)[: len(symbols)]
            entries, states = true_entries, true_entries[again]
            for i in range(steps):
                found = self._step(states, by_step[i, again])
                growth[i, again] = (found & (2 * ZERO - 1)) - ZERO
                states = found >> GROWTH_BITS
                open_still = ~ends[again, i]
                again, states = again[open_still], states[open_still]
                if not len(again):
                    break
            exits[again] = states

    def count(self, texts: list[str | None]) -> np.ndarray:
        """The number of tokens of each text; a null has none."""
        data, starts, ends, bounds, rows = self.vocabulary.split(texts)
        counts = np.zeros(len(texts), dtype=np.int64)
        if not len(starts):
            return counts
        symbols = data.astype(np.int64)
        symbols[ends - 1] += 256
        inside = np.zeros(len(data) + 1, dtype=np.int8)
        inside[starts] += 1
        inside[ends] -= 1
        taken = np.cumsum(inside[:-1], dtype=np.int8) > 0
        special = self.vocabulary.special
        if special:
            first = np.flatnonzero((ends - starts > 2) & (data[starts] == ord("<")))
            for i in first:
                if data[starts[i]:ends[i]].tobytes().decode("utf-8", "replace") in special:
                    taken[starts[i]:ends[i] - 1] = False  # one symbol, one token
        places = np.flatnonzero(taken)
        total = np.concatenate([[0], np.cumsum(self.growths(symbols[places]), dtype=np.int64)])
        edges = np.append(starts, len(data))[bounds]
        counts[rows] = np.diff(total[np.searchsorted(places, edges)])
        return counts


@lru_cache(maxsize=2)
def transducer(description: str) -> Transducer:
    """The transducer of a vocabulary, compiled once in each Python process."""
    return Transducer(description)


def token_counts(documents: DataFrame, description: str, text: str = "text", limit: int = 2048) -> DataFrame:
    """``documents`` with the length of the column ``text`` in bytes and tokens.

    ``description`` is the text of a tokenizer's JSON file.  Added columns (they
    replace columns of the same name): ``n_bytes`` (UTF-8), ``n_tokens``,
    without any begin or end tokens, and ``over_limit``, whether there are more
    than ``limit`` tokens.  A null text counts as empty: no bytes, no tokens.
    Rows are never dropped or merged.
    """
    def make():
        own = transducer(description)
        return lambda texts: [pa.array(own.count(texts.to_pylist()))]

    counted = add_columns(documents.withColumn("n_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("long")),
                          text, "n_tokens long", make)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
