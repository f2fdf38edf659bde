"""Passages that later documents share with earlier ones, found by looking up runs of lines.

A passage is a run of neighbouring lines with at least a given number of words.
Every line begins one shortest such run and ends another.  Each shared passage,
however long, is made up of these runs, so it is enough to know the earliest
document of every run: no two documents are compared, and it does not matter
where, how often or in what order passages stand, or which documents share
single lines of them.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regnest.llm.rows import ship_package, unused_name
from regnest.session import materialize, materialize_measured, settled

#: Removed lines of up to this many documents are sent to all tasks, and joined beyond it.
SENT_DOCUMENTS = 1_000_000
#: Words that neighbouring shared lines must have together to count as a repeated passage.
LEAST_WORDS = 25
#: All characters that Unicode calls white space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
#: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese characters: these scripts put no spaces between words.
UNSPACED = "\u0e00-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
#: One such character with its marks and the punctuation after it, or whatever else stands between white space.
WORD = rf"[{UNSPACED}][\p{{M}}\p{{P}}]*|[^{WHITE_SPACE}{UNSPACED}]+"
#: Lines whose runs are made at once.
SLICE_LINES = 1 << 18
#: An odd number and its inverse modulo 2^64, for hashes of runs of lines.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def _increasing(values: list[int]) -> list[int]:
    """The places of a longest increasing subsequence of distinct ``values``."""
    tops: list[int] = []
    places: list[int] = []
    before: list[int] = []
    for i, value in enumerate(values):
        pile = bisect_left(tops, value)
        tops[pile:pile + 1] = [value]
        places[pile:pile + 1] = [i]
        before.append(places[pile - 1] if pile else -1)
    out, i = [], places[-1] if places else -1
    while i >= 0:
        out.append(i)
        i = before[i]
    return out[::-1]


def align(early: list[int], late: list[int]) -> list[tuple[int, int]]:
    """Matching lines of two documents, as places in each, in order."""
    matched: list[tuple[int, int]] = []
    open_parts = [(0, len(early), 0, len(late))]
    while open_parts:
        a, a_end, b, b_end = open_parts.pop()
        while a < a_end and b < b_end and early[a] == late[b]:
            matched.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and early[a_end - 1] == late[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matched.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        here, there = Counter(early[a:a_end]), Counter(late[b:b_end])
        place = {line: i for i, line in enumerate(early[a:a_end], a) if here[line] == 1 == there[line]}
        shared = [(place[line], j) for j, line in enumerate(late[b:b_end], b) if line in place]
        anchors = [shared[i] for i in _increasing([i for i, _ in shared])]
        for (i, j), (i_end, j_end) in zip([(a - 1, b - 1), *anchors], [*anchors, (a_end, b_end)], strict=True):
            if (i, j) != (a - 1, b - 1):
                matched.append((i, j))
            if anchors:
                open_parts.append((i + 1, i_end, j + 1, j_end))
    return sorted(matched)


def shortest_runs(lines: np.ndarray, words: np.ndarray, bounds: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """The shortest runs of ``least`` words from and up to every line, as hashes, first lines and ends (exclusive).

    ``lines`` are hashes; document ``i`` has those from ``bounds[i]`` to ``bounds[i + 1]``.
    """
    n = len(lines)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    total = np.concatenate([[0], np.cumsum(words, dtype=np.int64)])
    place = np.arange(n)
    stop = np.searchsorted(total, total[:-1] + least, side="left")
    start = np.searchsorted(total, total[1:] - least, side="right") - 1
    ahead = stop <= bounds[1:][owner]
    back = (start >= bounds[:-1][owner]) & (stop[start] != place + 1)
    start, stop = np.concatenate([place[ahead], start[back]]), np.concatenate([stop[ahead], place[back] + 1])
    # A polynomial of the lines' hashes modulo 2^64, from running sums; an odd base has an inverse there.
    powers, inverses = np.full((2, n), [[BASE], [INVERSE]], np.uint64)
    powers[:1] = inverses[:1] = 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(lines.view(np.uint64) * np.cumprod(powers), out=sums[1:])
    return ((sums[stop] - sums[start]) * np.cumprod(inverses)[start]).view(np.int64), start, stop


def _bounds(batch: pa.RecordBatch) -> np.ndarray:
    """Where each document's lines begin among those of the batch, and where the last ones end."""
    return np.concatenate([[0], np.cumsum(pc.list_value_length(batch.column(1)).to_numpy(), dtype=np.int64)])


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with about ``SLICE_LINES`` lines (one document at least)."""
    bounds = _bounds(batch)
    begins = np.unique(np.searchsorted(bounds, np.arange(0, bounds[-1], SLICE_LINES), side="right") - 1)
    for begin, end in pairwise([*begins.tolist(), batch.num_rows]):
        yield batch.slice(begin, end - begin)


def _covered(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """The lines that lie in any of the runs."""
    size = stops.max() + 1
    return np.flatnonzero(np.cumsum(np.bincount(starts, minlength=size) - np.bincount(stops, minlength=size)) > 0)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def repeated_lines(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """``(doc_id, repeated)``: the lines (from 0) of each later document that an earlier one has too.

    Documents are ordered by their ids.  Lines are equal if they are so without
    white space at their ends.  Only blocks of neighbouring lines with at least
    ``least_words`` words in all count, so short phrases that many texts have
    stay; in scripts written without spaces each character counts as a word.
    Documents without such lines, with a null id, or with a null or empty
    text have no row.  Rows that share an id count as one document each time.
    """
    spark = documents.sparkSession
    ship_package(spark)
    own = documents.filter(F.col(doc_id).isNotNull() & (F.length(text) > 0)).select(
        F.col(doc_id).alias("doc_id"), F.transform(_lines(F.col(text)), lambda x: F.trim(x, F.lit(WHITE_SPACE))).alias("lines"))
    hashed = own.select(
        "doc_id", F.transform("lines", lambda x: F.xxhash64(x)).alias("lines"),
        F.transform("lines", lambda x: F.regexp_count(x, F.lit(WORD))).alias("words"))
    kind = hashed.schema["doc_id"].dataType.simpleString()

    def cut(batches):
        for batch in batches:
            for part in _slices(batch):
                bounds = _bounds(part)
                lines, words = (part.column(i).flatten().to_numpy() for i in (1, 2))
                run, start, stop = shortest_runs(lines, words, bounds, least_words)
                owner = np.searchsorted(bounds, start, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(owner)), pa.array(run), pa.array((start - bounds[owner]).astype(np.int32)),
                     pa.array((stop - bounds[owner]).astype(np.int32))], names=["doc_id", "run", "start", "stop"])

    runs, runs_path = materialize(
        hashed.mapInArrow(cut, f"doc_id {kind}, run bigint, start int, stop int"), "document-runs")
    # A table of its own lets Spark split the rows of a very common passage over several tasks.
    first, first_path = materialize(runs.groupBy("run").agg(F.min("doc_id").alias("early"), F.max("doc_id").alias("last")).filter(
        "early < last").drop("last"), "first-runs")
    shared = runs.join(first, "run").filter("early < doc_id").groupBy("doc_id").agg(
        F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))

    def cover(batches):
        for batch in batches:
            found = [_covered(*(x.values.to_numpy() for x in row)) for row in zip(*batch.columns[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))],
                                             names=["doc_id", "repeated"])

    return settled(shared.mapInArrow(cover, f"doc_id {kind}, repeated array<int>"), runs_path, first_path)


def with_repeated_lines(documents: DataFrame, doc_id: str, text: str, least_words: int, name: str) -> DataFrame:
    """``documents`` with the array column ``name``: their repeated lines, or null."""
    found, path, n = materialize_measured(
        repeated_lines(documents, doc_id, text, least_words), "repeated-lines", n=F.count(F.lit(1)))
    own = unused_name(documents, "repeated_in")
    found = settled(found, path).select(F.col("doc_id").alias(own), F.col("repeated").alias(name))
    found = F.broadcast(found) if n["n"] <= SENT_DOCUMENTS else found
    return documents.join(found, F.col(doc_id) == F.col(own), "left").drop(own)


def without_repeated_passages(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS,
) -> DataFrame:
    """``documents`` with the lines that ``repeated_lines`` finds cut out of their texts; columns stay as they are.

    A document of which nothing but white space is left is dropped; others,
    empty ones included, stay as they were.
    """
    name = unused_name(documents, "repeated")
    marked = with_repeated_lines(documents, doc_id, text, least_words, name)
    left = F.array_join(F.filter(_lines(F.col(text)), lambda _, i: ~F.array_contains(name, i)), "\n")
    cut = marked.withColumn(text, F.when(F.col(name).isNull(), F.col(text)).otherwise(left))
    return cut.filter(F.col(name).isNull() | (F.trim(text, F.lit(WHITE_SPACE)) != "")).select(*documents.columns)
