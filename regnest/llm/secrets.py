"""Secrets in texts: known patterns, and random strings that a tokenizer cannot shorten.

A vocabulary learned from text writes words and identifiers in few tokens.  A
random string has few characters for each token, which sets it apart after
digests, UUIDs and plain numbers are excluded.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from regnest.llm.rows import add_columns

SPANS = "array<struct<kind:string,start:int,end:int>>"
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEXADECIMAL = re.compile(r"[0-9a-f]{16,}")
#: Strings long enough to be a key.
LEAST_LENGTH = 20
STRING = re.compile(rf"[A-Za-z0-9+/_=-]{{{LEAST_LENGTH},}}")
UUID = r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
#: What looks random but is no secret: digests (by their lengths), UUIDs and numbers.
HARMLESS = re.compile("|".join([*(f"[0-9a-fA-F]{{{n}}}" for n in (32, 40, 56, 64, 96, 128)), UUID, "[0-9+/_=-]+"]))
#: Letters beside digits, which words and numbers joined by signs don't have.
MIXED = re.compile(r"[A-Za-z][0-9]|[0-9][A-Za-z]")
#: What stands between the signs of a string.
PIECE = re.compile(rf"(?<![A-Za-z0-9]){UUID}(?![A-Za-z0-9])|[A-Za-z0-9]+")
#: Pieces of a key are at least this long on average; shorter ones are names such as ``a_b_c``.
PIECE_LENGTH = 5
#: Characters encoded at once, as the time for one long word grows faster than its length.
ENCODED_AT_ONCE = 1024
#: Fewer characters than this for each token mean a random string.
CHARACTERS_A_TOKEN = 2.2


@lru_cache(maxsize=2)
def encoding(ranks: str) -> tiktoken.Encoding:
    """The vocabulary of a tiktoken rank file's text, built once in each Python process."""
    lines = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in lines})


def _random(string: str, vocabulary: tiktoken.Encoding) -> bool:
    tokens = sum(len(vocabulary.encode_ordinary(string[i:i + ENCODED_AT_ONCE])) for i in range(0, len(string), ENCODED_AT_ONCE))
    return not HARMLESS.fullmatch(string) and len(string) < CHARACTERS_A_TOKEN * tokens


def random_parts(string: str, vocabulary: tiktoken.Encoding) -> list[tuple[int, int]]:
    """Start and end of what is random in a string: all of it, or neighbouring pieces among readable ones."""
    if MIXED.search(string) and _random(string, vocabulary):
        return [(0, len(string))]
    found = []
    pieces = list(PIECE.finditer(string))
    for random, places in groupby(range(len(pieces)), lambda i: _random(pieces[i][0], vocabulary)):
        places = list(places)
        first, last = places[0], places[-1]
        # One sign parts a key from its neighbours; others are its own.
        start = pieces[first - 1].end() + 1 if first else 0
        end = pieces[last + 1].start() - 1 if last + 1 < len(pieces) else len(string)
        if random and end - start >= max(LEAST_LENGTH, PIECE_LENGTH * (last - first + 1)):
            found.append((start, end))
    return found


def find_secrets(text: str | None, vocabulary: tiktoken.Encoding) -> list[dict]:
    """The spans of one text by start, then kind; a null text has none."""
    if not text:
        return []
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in HEXADECIMAL.finditer(text)]
    for m in STRING.finditer(text):
        found += [(m.start() + start, 3, m.start() + end) for start, end in random_parts(m[0], vocabulary)]
    kinds = ("assign", "access", "hex", "random")
    return [{"kind": kinds[kind], "start": start, "end": end} for start, kind, end in sorted(found)]


def secret_spans(documents: DataFrame, ranks: str, text: str = "text") -> DataFrame:
    """``documents`` with ``secrets``: kind, start and end (exclusive, in characters) of every find.

    Kinds: ``assign``, a value of 12 or more characters given to a password,
    secret, token or key; ``access``, an access key id; ``hex``, 16 or more
    lower-case hexadecimal digits; ``random``, a string of 20 or more characters
    with few characters for each token of the vocabulary ``ranks`` (the text of a
    tiktoken rank file), also as a part of a longer path or name.  Spans of different kinds may overlap.  A null or empty
    text has none.  A column named ``secrets`` is replaced.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def make():
        vocabulary = encoding(ranks)
        return lambda texts: [pa.array([find_secrets(t, vocabulary) for t in texts.to_pylist()], kind)]

    return add_columns(documents, text, f"secrets {SPANS}", make)
