"""Byte-pair encoding and decoding of whole texts by a walk over a trie of their distinct words.

The distinct words of a slice of texts, sorted, are a trie in depth-first
order: what a word shares with the one before it is a path whose states are
already on the stack.  A state holds the last token of the prefix and the
prefix's encoding.  It follows from an earlier state on the same path: the one
token that ends here and fits after the last token of the prefix before it.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from regnest.llm.rows import add_columns
from regnest.llm.vocabulary import Vocabulary
from regnest.llm.words import EVERY, span_hashes

#: Encoded words that a task keeps between slices; beyond it they are encoded anew.
KEPT_WORDS = 300_000


def encode_words(v: Vocabulary, words: Iterable[tuple[bytes, int]]) -> Iterator[tuple[int, bytes]]:
    """The number that came with each distinct word, and the word's encoding as little-endian 32-bit ids."""
    inner, finals, fits = v.inner, v.finals, v.fits
    packed = struct.Struct("<I").pack
    # By depth: last token, encoding, and where tokens that may still grow begin.
    last, codes, begun = [""], [b""], [[0]]
    before = ""
    for word, number_of_word in sorted((v.symbols(word), number) for word, number in words):
        shared, most = 0, min(len(last) - 1, len(word) - 1)
        while shared < most and word[shared] == before[shared]:
            shared += 1
        del last[shared + 1:], codes[shared + 1:], begun[shared + 1:]
        for i in range(shared + 1, len(word)):
            grown, code = [], None
            for start in begun[-1]:
                token = word[start:i]
                number = inner.get(token)
                if number is not None:
                    grown.append(start)
                    if number >= 0 and code is None and (not start or fits(last[start], token)):
                        code, ending = codes[start] + packed(number), token
            grown.append(i)
            last.append(ending)
            codes.append(code)
            begun.append(grown)
        for start in begun[-1]:
            token = word[start:]
            if token in finals and (not start or fits(last[start], token + v.end)):
                yield number_of_word, codes[start] + packed(finals[token])
                break
        before = word


class Encoder:
    """Encodes and decodes slices of texts, keeping the words it has met under their 64-bit hashes."""

    def __init__(self, description: str) -> None:
        self.vocabulary = v = Vocabulary(description)
        self._forget()
        names = {i: t for t, i in [*v.ids.items(), *v.special.items()]}
        self.names = pa.array([names.get(i, "") for i in range(max(names) + 1)])

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        #: The token ids of all known words, one word after another, and where each word's begin.
        self.tokens = np.zeros(0, dtype="<u4")
        self.begins = np.zeros(1, dtype=np.int64)

    def _learn(self, hashes: list[int], words: list[bytes]) -> None:
        special = self.vocabulary.special
        codes: list[bytes] = [b""] * len(words)
        for i, word in enumerate(words):
            if word[:2] == b"<|" and word.decode("utf-8", "replace") in special:
                codes[i] = struct.pack("<I", special[word.decode()])
        for i, code in encode_words(self.vocabulary, ((w, i) for i, w in enumerate(words) if not codes[i])):
            codes[i] = code
        self.known.update(zip(hashes, range(len(self.known), len(self.known) + len(words)), strict=True))
        self.tokens = np.concatenate([self.tokens, np.frombuffer(b"".join(codes), dtype="<u4")])
        lengths = np.array([len(code) // 4 for code in codes], dtype=np.int64)
        self.begins = np.concatenate([self.begins, self.begins[-1] + np.cumsum(lengths)])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts, one text after another, and where each text's begin; a null has none."""
        data, starts, ends, bounds, rows = self.vocabulary.split(texts)
        hashes = span_hashes(data, starts, ends, EVERY)
        order = np.argsort(hashes)
        new = np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]])[: len(order)]
        first = order[new]
        distinct = hashes[first].tolist()
        if len(self.known) + len(distinct) > KEPT_WORDS:
            self._forget()
        unknown = [i for i, h in enumerate(distinct) if h not in self.known]
        if unknown:
            places = first[unknown]
            self._learn([distinct[i] for i in unknown],
                        [data[a:b].tobytes() for a, b in zip(starts[places].tolist(), ends[places].tolist(), strict=True)])
        numbers = np.fromiter(map(self.known.__getitem__, distinct), dtype=np.int64, count=len(distinct))
        word = np.empty(len(order), dtype=np.int64)
        word[order] = numbers[np.cumsum(new) - 1]
        # The texts in their own order, then the pieces of each.
        counts, back = np.diff(bounds), np.argsort(rows)
        if len(rows) and np.any(back[1:] < back[:-1]):
            word = word[ranges(bounds[:-1][back], counts[back])]
        lengths = np.diff(self.begins)[word]
        total = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.tokens[ranges(self.begins[word], lengths)]
        return ids, total[np.concatenate([[0], np.cumsum(counts[back])])]

    def decode(self, ids: np.ndarray, begins: np.ndarray) -> pa.Array:
        """Each text's token ids as text again: the names of its tokens with blanks between them."""
        names = self.names.take(pa.array(ids.astype(np.int64)))
        return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(begins), names), " ").cast(pa.string())


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length says, one range after another."""
    stops = np.cumsum(lengths)
    return np.repeat(starts - (stops - lengths), lengths) + np.arange(stops[-1] if len(stops) else 0)


def encoded(documents: DataFrame, description: str, text: str = "text") -> DataFrame:
    """``documents`` with the tokens of the column ``text`` and the text these decode to.

    ``description`` is the text of a tokenizer's JSON file.  Added columns (they
    replace columns of the same name): ``token_ids``, binary, the ids as
    little-endian unsigned 32-bit integers, and ``decoded``, string.  Special
    tokens are found in texts and none are added.  A null or empty text has no
    tokens and decodes to an empty text.  Rows are never dropped or merged.
    """
    def make():
        own = Encoder(description)

        def compute(texts: pa.Array) -> list:
            ids, begins = own.encode(texts.to_pylist())
            places = pa.py_buffer((begins * 4).astype(np.int32))
            codes = pa.Array.from_buffers(pa.binary(), len(begins) - 1, [None, places, pa.py_buffer(ids)])
            return [codes, own.decode(ids, begins)]

        return compute

    return add_columns(documents, text, "token_ids binary, decoded string", make)
