"""Words of many texts at once: where they lie and a 64-bit hash of each.

Texts are read as one array of UTF-8 bytes.  A table gives every byte a random
number, or zero if the byte separates words.  A word's hash is the polynomial
of its bytes' numbers, taken from one running sum over the whole array, so no
Python object is made for a word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE = 1 << 16
BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1


def byte_table(separators: bytes, fold_case: bool = True) -> np.ndarray:
    """Numbers of the 256 byte values: zero for ``separators``, equal for the two cases of A-Z."""
    table = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        table[65:91] = table[97:123]
    table[list(separators)] = 0
    return table


#: Words between white space, and words of ASCII letters, digits and all other characters beyond ASCII.
SPACED = byte_table(b"\x20\x09\x0a\x0b\x0c\x0d")
PLAIN = byte_table(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
#: All bytes count, for spans found by other rules.
EVERY = byte_table(b"", fold_case=False)

_powers: list[np.ndarray] = []


def _power_tables(n: int) -> list[np.ndarray]:
    """``BASE`` to the powers 0 to n, and their inverses, modulo 2**64."""
    if not _powers or len(_powers[0]) <= n:
        _powers[:] = [
            np.concatenate([[np.uint64(1)], np.cumprod(np.full(n, base, dtype=np.uint64))])
            for base in (BASE, pow(BASE, -1, 1 << 64))
        ]
    return _powers


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over the whole value."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as bytes with a line end after each, and where each begins (one more entry than texts).

    A null counts as an empty text.
    """
    ended = pc.binary_join_element_wise(pc.fill_null(texts, ""), "", "\n")
    wide = isinstance(ended, pa.LargeStringArray)
    _, offsets, data = ended.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[ended.offset:][: len(ended) + 1]
    offsets = offsets.astype(np.int64)
    if data is None:
        return np.zeros(0, dtype=np.uint8), offsets
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every span; spans are in order and don't overlap."""
    hashes = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + PIECE, side="right")))
        at = starts[i]
        values = table[data[at:ends[j - 1]]]
        power, inverse = _power_tables(max(PIECE, len(values)))
        total = np.concatenate([[np.uint64(0)], np.cumsum(values * power[: len(values)])])
        first = starts[i:j] - at
        hashes[i:j] = mixed((total[ends[i:j] - at] - total[first]) * inverse[first])
        i = j
    return hashes


def words(data: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word of ``data``, which ends with a separator."""
    inside = np.concatenate([[False], (table != 0)[data]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    return starts, ends, span_hashes(data, starts, ends, table)


def row_bounds(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which words belong to which text: those from entry i up to entry i + 1 belong to text i."""
    return np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct hashes of every text's runs of ``width`` words.

    A text of fewer words has one shingle, its whole sequence; one without words has none.
    """
    data, offsets = text_bytes(texts)
    starts, _, hashes = words(data, SPACED)
    bounds = row_bounds(starts, offsets)
    factors = [np.uint64(pow(BASE, 2 * k + 3, 1 << 64)) for k in range(width)]

    def joined(n: int, values: np.ndarray) -> np.ndarray:
        last = len(values) - n + 1
        return mixed(sum((values[k:last + k] * factors[k] for k in range(n)), np.uint64(n)))

    runs = joined(width, hashes) if len(hashes) >= width else hashes[:0]
    sets = []
    for first, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if stop - first >= width:
            sets.append(np.unique(runs[first:stop - width + 1]))
        else:
            sets.append(joined(stop - first, hashes[first:stop]) if stop > first else hashes[:0])
    return sets
