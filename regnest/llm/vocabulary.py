"""Merge rules of a byte-pair vocabulary with word ends, and how its tokenizer splits text into pieces.

A piece is encoded by merging neighbouring symbols, lowest rank first.  The
encoding of any prefix of a piece is the encoding of a shorter prefix plus one
last token, and which token may follow another depends on these two alone
(``fits``).  Encoders built on this never repeat the merges themselves.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache
from math import inf
from typing import NamedTuple

import numpy as np
import regex

#: The splitting rule that word-end vocabularies of this kind declare; other rules are refused.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
ANY_PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
SPACE, LETTER, NUMBER, OTHER = range(4)


def _latin_classes() -> np.ndarray:
    """The class of each character up to U+00FF in lower-case text."""
    classes = np.full(256, OTHER, dtype=np.uint8)
    for characters, number in (
        ("\t\n\v\f\r \x85\xa0", SPACE),
        ("0123456789²³¹¼½¾", NUMBER),
        ("abcdefghijklmnopqrstuvwxyzªµºßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ", LETTER),
    ):
        classes[list(characters.encode("latin-1"))] = number
    return classes


LATIN = _latin_classes()


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Bytes that print in Latin-1 stand for themselves, the others for the characters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Pieces(NamedTuple):
    """Pieces of several texts: spans of ``data``, and which of them belong to which text.

    Spans ``bounds[k]`` to ``bounds[k + 1]`` belong to text number ``rows[k]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray


def latin_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the pieces of lower-case UTF-8 text up to U+00FF that ends with a line end."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    classes = LATIN[data]
    second = np.flatnonzero((data & 0xC0) == 0x80)
    classes[second] = classes[second - 1] = LATIN[(data[second - 1] & 3) << 6 | data[second] & 0x3F]
    begins = classes != SPACE
    begins[1:] &= (classes[1:] != classes[:-1]) | (classes[1:] == NUMBER)
    begins[second] = False
    marks = np.flatnonzero(begins & (data == ord("'")))
    if len(marks):  # the endings 's 't 'm 'd 're 've 'll stay with their apostrophe
        one, two = data[marks + 1], data[np.minimum(marks + 2, len(data) - 1)]
        short = np.isin(one, list(b"stmd"))
        long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        begins[marks[short | long] + 1] = False
        for after in (marks[short] + 2, marks[long] + 3):
            begins[after] = classes[after] != SPACE
    begins = np.append(begins, False)
    stops = (classes != SPACE) & (begins[1:] | np.append(classes[1:] == SPACE, True))
    return np.flatnonzero(begins), np.flatnonzero(stops) + 1


class Vocabulary:
    """Token ids and merge ranks, read from a tokenizer's JSON description."""

    def __init__(self, description: str) -> None:
        spec = json.loads(description)
        model = spec["model"]
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        steps = [x["type"] for x in spec["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or split != SPLIT or steps != ["NFC", "Replace", "Lowercase"]:
            raise ValueError("this vocabulary does not describe lower-case byte-pair encoding with word ends")
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = dict(model["vocab"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.parts = {a + b: (a, b) for a, b in reversed(merges)}
        self.characters = {b: c for b, c in enumerate(byte_characters())}
        self._fits: dict[tuple[str, str], bool] = {}
        self._whole: dict[str, bool] = {}
        self._edges: dict[tuple[str, int], list] = {}
        #: Every beginning of a token: its id if it is itself a token that its symbols are encoded as, else -1.
        #: Tokens that end words stand in ``finals``, without the mark of the end.
        self.inner: dict[str, int] = {}
        self.finals: dict[str, int] = {}
        for token, number in self.ids.items():
            plain = token.removesuffix(self.end)
            for i in range(1, len(plain)):
                self.inner.setdefault(plain[:i], -1)
            if self.whole(token):
                (self.inner if plain == token else self.finals)[plain] = number

    def any_pieces(self, text: str) -> list[str]:
        """The pieces of any text, lower-case, with its special tokens as they are."""
        if self.special_pattern is not None and self.special_pattern.search(text):
            parts = self.special_pattern.split(text)
            return [x for part in parts for x in ([part] if part in self.special else self.any_pieces(part))]
        # A capital sigma becomes the same small letter everywhere, also at the end of a word.
        return ANY_PIECE.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def split(self, texts: list[str | None]) -> Pieces:
        """The pieces of all texts; a null has none.

        Texts without characters beyond U+00FF and without special tokens, which
        normalisation leaves alone, are split together, the others one by one.
        """
        plain, others = [], []
        for row, text in enumerate(texts):
            text = text or ""
            try:
                text.encode("latin-1")
                (others if "<|" in text else plain).append(row)
            except UnicodeError:
                others.append(row)
        lower = [(texts[row] or "").lower() + "\n" for row in plain]
        data = np.frombuffer("".join(lower).encode(), dtype=np.uint8)
        starts, ends = latin_spans(data)
        bounds = np.searchsorted(starts, np.cumsum([0, *(len(x.encode()) for x in lower)]))
        if others:
            split = [[x.encode("utf-8", "replace") for x in self.any_pieces(texts[row])] for row in others]
            flat = [x for pieces in split for x in pieces]
            stops = np.cumsum([0, *map(len, flat)], dtype=np.int64) + len(data)
            more = np.cumsum([0, *map(len, split)], dtype=np.int64) + len(starts)
            starts, ends = np.concatenate([starts, stops[:-1]]), np.concatenate([ends, stops[1:]])
            data = np.concatenate([data, np.frombuffer(b"".join(flat), dtype=np.uint8)])
            bounds = np.concatenate([bounds, more[1:]])
        return Pieces(data, starts, ends, bounds, np.array(plain + others, dtype=np.int64))

    def symbols(self, piece: bytes) -> str:
        """A piece as one printable character for each of its bytes."""
        return piece.decode("latin-1").translate(self.characters)

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """What stands at one end of ``token`` while it is built, each with the rank of the merge that ends it.

        ``side`` 0 is the left end, 1 the right end.
        """
        key = (token, side)
        if key not in self._edges:
            if token in self.parts:
                pair = self.parts[token]
                below = self._edge(pair[side], side)
                self._edges[key] = [*below[:-1], (below[-1][0], self.ranks[pair]), (token, inf)]
            else:
                self._edges[key] = [(token, inf)]
        return self._edges[key]

    def _undisturbed(self, left: str, right: str, before: float) -> bool:
        """Whether no merge of a rank under ``before`` joins the end of ``left`` to the start of ``right``."""
        ends, starts = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = ends[i], starts[j]
            rank = self.ranks.get((a, b), inf)
            # Equal merges happen from left to right, so one that takes ``a`` to the left comes first.
            if rank < before and rank < a_until and rank <= b_until:
                return False
            if a_until == b_until == inf:
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def whole(self, token: str) -> bool:
        """Whether the symbols of ``token``, alone, are encoded as this one token."""
        known = self._whole.get(token)
        if known is None:
            pair = self.parts.get(token)
            known = self._whole[token] = pair is None or (
                self.whole(pair[0]) and self.whole(pair[1]) and self._undisturbed(*pair, self.ranks[pair])
            )
        return known

    def fits(self, left: str, right: str) -> bool:
        """Whether ``right`` may follow ``left`` in an encoding."""
        key = (left, right)
        known = self._fits.get(key)
        if known is None:
            if len(self._fits) > 250_000:
                self._fits.clear()
            known = self._fits[key] = self._undisturbed(left, right, inf)
        return known


@lru_cache(maxsize=2)
def vocabulary(description: str) -> Vocabulary:
    """The vocabulary of a JSON description, built once in each Python process."""
    return Vocabulary(description)


def read_description(path: str) -> str:
    """The text of a tokenizer file, a few megabytes, that tasks receive with their function."""
    with open(path, encoding="utf-8") as file:
        return file.read()
