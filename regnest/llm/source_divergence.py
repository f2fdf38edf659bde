"""How differently the sources of each language use its words, as exact divergences between all pairs of sources.

The counts form a cube: source by source by term.  It is cut into cells of a
block of sources, another block of sources and a block of terms.  Every cell is
one group of bounded size: it gets the counts of its two slices, adds up the
divergences of its pairs over its own terms, and the cells' sums are added
along the term axis.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regnest.llm.bpe import ranges
from regnest.llm.rows import ship_package, text_slices
from regnest.llm.words import byte_table, row_bounds, text_bytes, words
from regnest.session import materialize, settled

#: A term is a run of ASCII letters and characters beyond ASCII.
LETTERS = byte_table(bytes([*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
#: Sources and terms along the sides of a cell.
SOURCES, TERMS = 32, 4096
#: Shares are whole numbers of this part.
UNIT = 1_000_000_000


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each slice of ``(lang, source, text)`` rows, how often and in how many rows every group has each term."""
    for batch in batches:
        for part in text_slices(batch, 2):
            data, offsets = text_bytes(part.column(2))
            starts, ends, hashes = words(data, LETTERS)
            if not len(starts):
                continue
            row = np.repeat(np.arange(part.num_rows), np.diff(row_bounds(starts, offsets)))
            lang, source = (part.column(i).dictionary_encode() for i in (0, 1))
            group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            order = np.lexsort((row, group[row], hashes))
            row, hashes = row[order], hashes[order]
            new_term = np.append(True, (hashes[1:] != hashes[:-1]) | (group[row[1:]] != group[row[:-1]]))
            new_row = new_term | np.append(True, row[1:] != row[:-1])
            first = np.flatnonzero(new_term)
            at, lengths = starts[order[first]], (ends - starts)[order[first]]
            letters = data[ranges(at, lengths)]
            letters = np.where((letters >= 65) & (letters <= 90), letters + 32, letters).astype(np.uint8)
            places = np.append(0, np.cumsum(lengths)).astype(np.int32)
            terms = pa.StringArray.from_buffers(len(first), pa.py_buffer(places), pa.py_buffer(letters))
            whose = pa.array(row[first])
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(whose), part.column(1).take(whose), terms,
                 pa.array(np.diff(np.append(first, len(row)))), pa.array(np.add.reduceat(new_row.astype(np.int64), first))],
                names=["lang", "source", "term", "n", "documents"])


def shares(counts: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(``UNIT`` * (count + 1) / (total + terms)), by long division, so that no product leaves 64 bits."""
    whole, part, rest = 0, counts + 1, total + terms
    for _ in range(3):
        part = part * 1000
        whole, part = whole * 1000 + part // rest, part % rest
    return 1 + whole


def share(count: Column, total: Column, terms: Column) -> Column:
    """``shares`` of columns."""
    wide = (count + 1).cast("decimal(28,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return 1 + F.call_function("div", wide, (total + terms).cast("decimal(20,0)"))


def divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _cell(key: tuple, slices: pa.Table) -> pa.Table:
    """Divergences of the pairs of sources of one cell, over the terms that any of them has there.

    A row without a term announces a source with its total; every source of the cell has one.
    """
    blocks = key[1].as_py(), key[2].as_py()
    block, total, terms, n = (slices.column(c).to_numpy() for c in ("block", "total", "terms", "n"))
    names, source = np.unique(slices.column("source").to_numpy(zero_copy_only=False), return_inverse=True)
    heads = np.flatnonzero(n == 0)
    totals, sides = np.zeros(len(names), np.int64), np.zeros(len(names), np.int64)
    totals[source[heads]], sides[source[heads]] = total[heads], block[heads]
    entries = np.flatnonzero(n > 0)
    known, term = np.unique(slices.column("term").to_numpy()[entries], return_inverse=True)
    counts = np.zeros((len(names), len(known)), np.int64)
    counts[source[entries], term] = n[entries]
    p = shares(counts, totals[:, None], int(terms[0])) if len(known) else counts
    found = []
    for i, name in enumerate(names):
        other = blocks[1] if sides[i] == blocks[0] else blocks[0]
        items = np.flatnonzero((sides == other) & (np.arange(len(names)) != i))
        values = ((p[i] - p[items]) ** 2 // p[items]).sum(axis=1)
        found += [(name, names[j], totals[i], totals[j], v) for j, v in zip(items, values, strict=True)]
    columns = list(zip(*found, strict=True)) or [()] * 5
    return pa.table({
        "lang": pa.array([key[0].as_py()] * len(found), pa.string()),
        "source": pa.array(columns[0], pa.string()), "item": pa.array(columns[1], pa.string()),
        "total": pa.array(columns[2], pa.int64()), "item_total": pa.array(columns[3], pa.int64()),
        "terms": pa.array([int(terms[0])] * len(found), pa.int64()),
        "value": pa.array(columns[4], pa.int64()), "seen": pa.array([len(known)] * len(found), pa.int64()),
    })


def source_divergence(
    documents: DataFrame, top: int = 200, least_documents: int = 3,
    lang: str = "lang", source: str = "source", text: str = "text",
) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: how far every source's use of words is from the others'.

    A language keeps the terms (letters, A-Z in lower case) that at least
    ``least_documents`` of its rows have.  A group's share of a term is its count
    plus one, of all its counts plus one for each term, in parts of a billion
    plus one.  The divergence of shares p from q is floor((p - q)² / q).

    ``part`` is ``pair`` for the sum over all kept terms against each other
    source of the language, all ranks, and ``term`` for the ``top`` terms of the
    source that its language uses less, against the language.  Ranks go by value
    downwards, then by item.

    Null texts, languages and sources count as empty ones.  A source without
    any term still has its pairs; the only source of a language has none, and
    an empty table gives no rows.  Repeated rows count as often as they occur.
    """
    spark = documents.sparkSession
    ship_package(spark)
    rows = documents.select(*[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(name)
                              for c, name in ((lang, "lang"), (source, "source"), (text, "text"))])
    counted = rows.mapInArrow(_count_terms, "lang string, source string, term string, n long, documents long").groupBy(
        "lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    of_term = Window.partitionBy("lang", "term")
    used, used_path = materialize(counted.select(
        "lang", "source", "term", "n", F.sum("n").over(of_term).alias("lang_n"),
        F.sum("documents").over(of_term).alias("documents"), (F.min("source").over(of_term) == F.col("source")).alias("first"),
    ).filter(F.col("documents") >= least_documents), "term-counts")

    # One row for each source: its total, its language's, and how the language's cube is cut.
    langs = used.groupBy("lang").agg(F.count_if("first").alias("terms"), F.sum("n").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    every = rows.select("lang", "source").distinct()
    sides = every.groupBy("lang").agg(F.ceil(F.count("*") / SOURCES).cast("int").alias("blocks"))
    groups, groups_path = materialize(
        every.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").join(sides, "lang").select(
            "lang", "source", "blocks", F.pmod(F.xxhash64("source"), F.col("blocks")).cast("int").alias("block"),
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("total", "terms", "lang_total")],
        ).withColumn("parts", F.greatest(F.lit(1), F.ceil(F.col("terms") / TERMS)).cast("int")), "term-groups")

    def dealt(slices: DataFrame) -> DataFrame:
        """Rows of one source's slice, copied to every cell that the source's block takes part in."""
        return slices.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
            "lang", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "part",
            "block", "source", "total", "terms", "term", "n")

    heads = groups.select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                          F.lit(0).cast("long").alias("term"), F.lit(0).cast("long").alias("n"))
    hashed = F.xxhash64("term")
    entries = used.select("lang", "source", "term", "n").join(groups, ["lang", "source"]).withColumn(
        "part", F.pmod(hashed, F.col("parts")).cast("int")).withColumn("term", hashed)
    cells = dealt(heads).unionByName(dealt(entries)).groupBy("lang", "low", "high", "part").applyInArrow(
        _cell, "lang string, source string, item string, total long, item_total long, terms long, value long, seen long")
    # Terms that neither source's block has are alike: all have the share of a count of zero.
    zero = F.lit(0).cast("long")
    unseen = divergence(share(zero, F.col("total"), F.col("terms")), share(zero, F.col("item_total"), F.col("terms")))
    pairs = cells.groupBy("lang", "source", "item", "total", "item_total", "terms").agg(
        F.sum("value").alias("value"), F.sum("seen").alias("seen")
    ).select("lang", "source", F.lit("pair").alias("part"), "item", F.when(F.col("terms") == 0, zero).otherwise(
        F.col("value") + F.when(F.col("terms") > F.col("seen"), (F.col("terms") - F.col("seen")) * unseen).otherwise(zero)
    ).alias("value"))

    own = used.select("lang", "source", "term", "n", "lang_n").join(groups, ["lang", "source"]).select(
        "lang", "source", "term", share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"))
    terms = own.filter("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                       divergence(F.col("p"), F.col("q")).alias("value"))

    best = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")).alias("rank")
    ranked = pairs.select("*", best).unionByName(terms.select("*", best).filter(F.col("rank") <= top))
    return settled(ranked, used_path, groups_path)
