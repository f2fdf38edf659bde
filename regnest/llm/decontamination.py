"""Benchmark texts that occur word for word in training documents, found with suffix arrays.

The words of a slice of documents form a shard.  Only stretches of words that
benchmark texts hold can be part of a match, so the shard's suffix array covers
those.  Every suffix of every benchmark text is then looked up by binary search,
one word after another, until it has as many words as a match needs.  Of the
places found, only those where a longest match begins or ends are listed.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regnest.llm.bpe import ranges
from regnest.llm.rows import add_columns, unused_name
from regnest.llm.words import PLAIN, row_bounds, text_bytes, words

#: A benchmark goes to the executors in blocks of about this many bytes of text.
BLOCK_BYTES = 8 << 20
MATCHES = "array<struct<item:string,item_word:int,word:int,n_words:int>>"


class Items(NamedTuple):
    """The words of some benchmark texts as numbers from 1 on; every text ends with a 0."""

    names: list[str]
    vocabulary: np.ndarray
    text: np.ndarray
    #: Of every suffix that is looked up: its place in ``text``, its benchmark text, and how many words must match.
    starts: np.ndarray
    owners: np.ndarray
    needed: np.ndarray
    bounds: np.ndarray


def read_items(rows: list[tuple], window: int) -> Items:
    """Prepare ``(name, text)`` rows for the search; texts without words are left out."""
    data, offsets = text_bytes(pa.array([text for _, text in rows], pa.string()))
    starts, _, hashes = words(data, PLAIN)
    bounds = row_bounds(starts, offsets)
    vocabulary, numbers = np.unique(hashes, return_inverse=True)
    lengths = np.diff(bounds)
    text = np.insert(numbers + 1, bounds[1:], 0)
    first = bounds[:-1] + np.arange(len(rows))
    suffixes = np.where(lengths > 0, np.maximum(lengths - window, 0) + 1, 0)
    owners = np.repeat(np.arange(len(rows)), suffixes)
    order = np.arange(len(owners)) - np.repeat(np.cumsum(suffixes) - suffixes, suffixes)
    return Items([name for name, _ in rows], vocabulary, text, first[owners] + order, owners,
                 np.minimum(lengths, window)[owners], first)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """The places of ``text`` in the order of the ``depth`` or more numbers that begin there."""
    ranks, span = text.astype(np.int64), 1
    order = np.argsort(ranks, kind="stable")
    while span < depth:
        later = np.zeros_like(ranks)
        later[:-span] = ranks[span:] + 1
        keys = ranks * (len(text) + int(text.max()) + 2) + later
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        ranks[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        span *= 2
    return order


def _edge(text: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int, wanted: np.ndarray,
          after: bool) -> np.ndarray:
    """Binary search in each range of ``order`` for the first suffix whose number at ``depth`` is not before (or,
    with ``after``, is behind) the wanted one."""
    low, high = low.copy(), high.copy()
    while np.any(low < high):
        middle = (low + high) // 2
        found = text[np.minimum(order[np.minimum(middle, len(order) - 1)] + depth, len(text) - 1)]
        right = (low < high) & ((found <= wanted) if after else (found < wanted))
        low, high = np.where(right, middle + 1, low), np.where(right, high, np.minimum(high, np.maximum(middle, low)))
    return low


def find(text: np.ndarray, items: Items) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The longest matches of ``text`` with items, as number of the item's suffix, place in ``text`` and length.

    ``text`` ends with a 0.
    """
    window = int(items.needed.max())
    order = suffix_array(text, window)
    active = np.arange(len(items.starts))
    low, high = np.zeros(len(active), dtype=np.int64), np.full(len(active), len(order), dtype=np.int64)
    done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    depth = 0
    while len(active):
        wanted = items.text[items.starts[active] + depth]
        low, high = (_edge(text, order, low, high, depth, wanted, after) for after in (False, True))
        depth += 1
        there = low < high
        full = there & (items.needed[active] == depth)
        done.append((active[full], low[full], high[full]))
        active, low, high = (x[there & ~full] for x in (active, low, high))
    suffixes, low, high = (np.concatenate(x) for x in zip(*done, strict=True))
    # An item of fewer words matches whole or not at all.
    short = items.needed[suffixes] < window
    counts = (high - low)[short]
    whole = np.repeat(suffixes[short], counts), order[ranges(low[short], counts)]
    suffixes, low, high = (x[~short] for x in (suffixes, low, high))
    begun, ended = (_edges_of_matches(text, items, order, window, suffixes, low, high, side) for side in (-1, window))
    return (np.concatenate([whole[0], begun[0]]), np.concatenate([whole[1], begun[1]]),
            np.concatenate([items.needed[whole[0]], ended[1] - begun[1] + window]))


def _edges_of_matches(
    text: np.ndarray, items: Items, order: np.ndarray, window: int, suffixes: np.ndarray, low: np.ndarray, high: np.ndarray,
    side: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Where ``suffixes`` match and the words at ``side`` from there differ, ordered by item, offset and place.

    These are the first (side -1) or the last windows of the longest matches.  All
    other pairs of equal windows lie inside such a match.  In texts that repeat a
    word there are as many as the product of the texts' lengths, so they are never listed.
    """
    classes, first, own = np.unique(low, return_index=True, return_inverse=True)
    sizes = high[first] - classes
    places = order[ranges(classes, sizes)]
    # The ends of a text differ from every word and from the ends of an item.
    beyond = np.where(places + side >= 0, text[places + side], 0) + 1
    at = items.starts[suffixes] + side
    wanted = np.where(at >= 0, items.text[at], 0) + 1
    wanted[wanted == 1] = 0
    width = int(items.text.max()) + 2
    keys = np.repeat(np.arange(len(classes)), sizes) * width + beyond
    by_key = np.argsort(keys, kind="stable")
    places, keys = places[by_key], keys[by_key]
    stops = np.cumsum(sizes)
    same = own * width + wanted
    # Of the places of its window, a suffix takes those before and those behind the ones with the same word beyond.
    starts = np.concatenate([(stops - sizes)[own], np.where(wanted, np.searchsorted(keys, same, side="right"), stops[own])])
    until = np.concatenate([np.where(wanted, np.searchsorted(keys, same), stops[own]), stops[own]])
    found = np.repeat(np.concatenate([suffixes, suffixes]), until - starts), places[ranges(starts, until - starts)]
    sort = np.lexsort((found[1], found[1] - items.starts[found[0]], items.owners[found[0]]))
    return found[0][sort], found[1][sort]


def search(texts: pa.Array, items: Items) -> list:
    """For each text its number of words and its longest matches."""
    data, offsets = text_bytes(texts)
    starts, _, hashes = words(data, PLAIN)
    bounds = row_bounds(starts, offsets)
    counts = np.diff(bounds)
    nothing = [pa.array(counts), pa.array([[]] * len(texts), _MATCH_TYPE)]
    if not len(items.starts) or not len(hashes):
        return nothing
    # Most words are in no benchmark text; a table of the hashes' first 16 bits rules most of them out.
    rough = np.zeros(1 << 16, dtype=bool)
    rough[(items.vocabulary >> np.uint64(48)).astype(np.int64)] = True
    maybe = np.flatnonzero(rough[(hashes >> np.uint64(48)).astype(np.int64)])
    place = np.minimum(np.searchsorted(items.vocabulary, hashes[maybe]), len(items.vocabulary) - 1)
    known = items.vocabulary[place] == hashes[maybe]
    at, numbers = maybe[known], place[known] + 1
    # Stretches of neighbouring known words within one text, if long enough for the shortest match.
    rows = np.searchsorted(bounds, at, side="right") - 1
    begins = np.flatnonzero(np.concatenate([[True], (np.diff(at) > 1) | (np.diff(rows) > 0)])[: len(at)])
    lengths = np.diff(np.append(begins, len(at)))
    kept = np.repeat(lengths >= items.needed.min(), lengths)
    if not kept.any():
        return nothing
    ends = np.zeros(len(at), dtype=bool)
    ends[begins[1:] - 1] = ends[-1] = True
    ends = np.flatnonzero(ends[kept]) + 1
    text, at = np.insert(numbers[kept], ends, 0), np.insert(at[kept], ends, -1)
    suffixes, places, lengths = find(text, items)
    if not len(suffixes):
        return nothing
    owners, item_words, doc_words = items.owners[suffixes], items.starts[suffixes], at[places]
    rows = np.searchsorted(bounds, doc_words, side="right") - 1
    order = np.lexsort((doc_words, doc_words - item_words, owners, rows))
    owners, item_words, doc_words, rows, lengths = (x[order] for x in (owners, item_words, doc_words, rows, lengths))
    found = pa.StructArray.from_arrays(
        [pa.array(items.names, pa.string()).take(pa.array(owners)),
         pa.array((item_words - items.bounds[owners]).astype(np.int32)),
         pa.array((doc_words - bounds[rows]).astype(np.int32)), pa.array(lengths.astype(np.int32))],
        fields=list(_MATCH_TYPE.value_type),
    )
    places = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
    return [nothing[0], pa.ListArray.from_arrays(pa.array(places), found, type=_MATCH_TYPE)]


_MATCH_TYPE = pa.list_(pa.struct([("item", pa.string()), ("item_word", pa.int32()), ("word", pa.int32()),
                                  ("n_words", pa.int32())]))


def _blocks(benchmark: DataFrame, item: str, text: str, window: int, block_bytes: int) -> list[Items]:
    """The benchmark in blocks of bounded size, so that none is too large for a task."""
    rows = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).cast("string").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-size // block_bytes) or 1
    block = F.pmod(F.xxhash64("item", "text"), F.lit(n))
    return [read_items([tuple(r) for r in rows.filter(block == k).collect()], window) for k in range(n)]


def _searched(documents: DataFrame, text: str, items: Items, n_words: str, matches: str) -> DataFrame:
    return add_columns(documents, text, f"`{n_words}` long, `{matches}` {MATCHES}", lambda: lambda t: search(t, items))


def benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item: str = "item_id",
    item_text: str = "text", window: int = 10, block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Where benchmark texts occur in documents: ``(doc_id, n_words, matches)``, one row per document.

    Words are runs of letters, digits and characters beyond ASCII; A-Z equal
    a-z.  ``matches`` lists the longest verbatim matches of ``window`` or more
    words: the item, the first word there and here (from 0), and the number of
    words.  A benchmark text of fewer words must occur whole; one without words
    is never found.  A null text has no words.  A benchmark larger than
    ``block_bytes`` is searched block by block, over all documents each time.
    Repeated rows stay repeated.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    blocks = _blocks(benchmark, item, item_text, window, block_bytes)
    if len(blocks) == 1:
        return _searched(rows, "text", blocks[0], "n_words", "matches").drop("text")
    rows = rows.withColumn("text_hash", F.xxhash64("text"))
    parts = [_searched(rows, "text", b, "n_words", "matches").drop("text").withColumn("block", F.lit(k))
             for k, b in enumerate(blocks)]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    # Every row comes back once for each block; rows that are equal give equal matches.
    each = union.groupBy("doc_id", "text_hash", "n_words", "block").agg(
        F.count("*").alias("copies"), F.first("matches").alias("matches"))
    whole = each.groupBy("doc_id", "text_hash", "n_words").agg(
        F.first("copies").alias("copies"), F.flatten(F.collect_list("matches")).alias("matches"))
    return whole.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
        "doc_id", "n_words", "matches")


def words_hit(matches: Column) -> Column:
    """The number of document words inside any of the ``matches``."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(
        m["word"].alias("a"), (m["word"] + m["n_words"]).alias("b"))))
    start = F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n"))
    return F.aggregate(spans, start, lambda s, m: F.struct(
        F.greatest(s["upto"], m["b"]).alias("upto"),
        (s["n"] + F.greatest(F.lit(0), m["b"] - F.greatest(m["a"], s["upto"]))).alias("n"),
    ), lambda s: s["n"].cast("long"))


def without_benchmark_texts(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
    window: int = 10, block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``documents`` without those that hold a match as ``benchmark_matches`` finds them; columns stay as they are.

    Documents with a null or empty text stay.
    """
    columns = documents.columns
    n_words, matches = unused_name(documents, "n_words"), unused_name(documents, "matches")
    for items in _blocks(benchmark, item, item_text, window, block_bytes):
        kept = documents.withColumn(searched := unused_name(documents, "searched_text"), F.col(text))
        documents = _searched(kept, searched, items, n_words, matches).filter(F.size(matches) == 0).select(*columns)
    return documents
