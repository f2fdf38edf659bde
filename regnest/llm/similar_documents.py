"""Groups of documents whose word shingles are nearly the same, by a similarity join on adaptive prefixes.

All shingles have one global order, common ones last.  Two documents of a
Jaccard similarity t or more share at least k shingles among the first
``n - ceil(t * n) + k`` of each, for every k.  Each document chooses its own k:
a longer prefix costs more index rows but asks for more shared shingles, which
pays where its shingles are common.  A pair is compared only if it shares as
many as the smaller k of the two.

The documents of a shingle are never all paired.  Each is first compared with
the first of them, its leader.  Documents that link to one leader are in one
group already.  Those that don't are compared with the leader's other documents
in blocks, which give back nothing but links.  Only documents too long or too
short for a leader are left to be paired by the shingles they share.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regnest.llm.bpe import ranges
from regnest.llm.rows import add_columns, give_back_memory, ship_package, text_slices, unused_name
from regnest.llm.words import mixed, shingle_sets
from regnest.operators.graph import connected_components
from regnest.session import discard, materialize, materialize_measured, settled

#: Shingles are counted in this many buckets, so that the counts fit into every task at any scale.
BUCKET_BITS = 20
#: Largest number of shared shingles that a document may ask for.
MOST_SHARED = 8
#: Ids of documents to compare are sent to all tasks up to this many (8 bytes each), and joined beyond it.
SENT_IDS = 4_000_000
#: Documents that are held at once, while others stream past them.
BLOCK = 512


def _described(documents: DataFrame, width: int) -> DataFrame:
    """Every document with the size of its shingle set and a 128-bit fingerprint of it."""
    def compute(texts: pa.Array) -> list:
        sets = shingle_sets(texts, width)
        second = [mixed(s + np.uint64(1)) for s in sets]
        return [pa.array([len(s) for s in sets], pa.int64()),
                pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64)),
                pa.array(np.array([s.sum(dtype=np.uint64) for s in second], dtype=np.uint64).view(np.int64))]

    return add_columns(documents, "text", "n_shingles long, mark_a long, mark_b long", lambda: compute).drop("text")


def _common_buckets(documents: DataFrame, width: int) -> np.ndarray:
    """For every bucket of shingles how common it is: 0 up to what chance explains, then the logarithm of its excess.

    Each task counts the shingles of all its documents; Spark adds the counts up.
    """
    size = 1 << BUCKET_BITS

    def count(batches):
        counts = np.zeros(size, dtype=np.int64)
        waiting, n = [], 0
        for batch in batches:
            for part in text_slices(batch, 0):
                sets = shingle_sets(part.column(0), width)
                waiting += [(s >> np.uint64(64 - BUCKET_BITS)).astype(np.int32) for s in sets]
                n += sum(map(len, sets))
                if n >= size:
                    counts += np.bincount(np.concatenate(waiting), minlength=size)
                    waiting, n = [], 0
        if waiting:
            counts += np.bincount(np.concatenate(waiting), minlength=size)
        for start in range(0, size, 1 << 16):
            part = counts[start:start + (1 << 16)]
            met = np.flatnonzero(part)
            yield pa.RecordBatch.from_arrays([pa.array((met + start).astype(np.int32)), pa.array(part[met])],
                                             names=["bucket", "n"])

    ship_package(documents.sparkSession)
    total = documents.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    table, path = materialize(total, "shingle-buckets")
    mean = (table.agg(F.sum("n")).first()[0] or 0) / size
    level = mean + 6 * mean**0.5 + 3
    common = np.zeros(size, dtype=np.uint8)
    for bucket, n in table.filter(F.col("n") > level).collect():  # at most one row for each bucket
        common[bucket] = 1 + 2 * np.log2(n - mean)
    discard(documents.sparkSession, path)
    return common


def prefix(shingles: np.ndarray, common: np.ndarray, threshold: float) -> tuple[np.ndarray, int]:
    """The shingles under which a document is looked up, and how many of them a partner must share."""
    n = len(shingles)
    classes = common[(shingles >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)]
    shortest = n - ceil(threshold * n - 1e-9) + 1
    most = min(n, shortest + MOST_SHARED - 1)
    order = np.lexsort((shingles, classes))[:most]
    cost = np.cumsum(np.exp2(classes[order] / 2))
    shared = np.arange(1, most - shortest + 2)
    # Documents that share k shingles of the prefix are at most the sum of their counts divided by k.
    best = int(np.argmin(cost[shortest - 1:most] / shared + shared))
    return shingles[order[: shortest + best]], best + 1


def _among(documents: DataFrame, ids: DataFrame, n: int, how: str) -> DataFrame:
    """``documents`` semi- or anti-joined with ``n`` ids, which are sent to all tasks if they are few enough."""
    return documents.join(F.broadcast(ids) if n <= SENT_IDS else ids, "doc_id", how)


def _postings(documents: DataFrame, width: int, threshold: float, common: np.ndarray) -> DataFrame:
    """Each document's set size, how many shingles a partner must share, and the shingles of its prefix."""
    def compute(texts: pa.Array) -> list:
        sets = shingle_sets(texts, width)
        found = [prefix(s, common, threshold) if len(s) else (s, 0) for s in sets]
        offsets = np.cumsum([0, *(len(p) for p, _ in found)]).astype(np.int32)
        values = np.concatenate([p for p, _ in found]).view(np.int64) if found else np.zeros(0, np.int64)
        return [pa.array([len(s) for s in sets], pa.int32()), pa.array([k for _, k in found], pa.int32()),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))]

    return add_columns(documents, "text", "size int, needed int, shingles array<long>", lambda: compute).drop("text")


def _candidates(shared: DataFrame, sizes: DataFrame) -> DataFrame:
    """Those pairs ``(a, b)`` of ``shared``, one row for each shingle, that share as many as one of them asks for.

    A shingle whose leader both fit does not count here, but such a pair is compared beside that leader.
    """
    first, second = (sizes.select(F.col("doc_id").alias(x), F.col("needed").alias(f"needed_{x}")) for x in "ab")
    return shared.groupBy("a", "b").agg(F.count("*").alias("n")).join(first, "a").join(second, "b").filter(
        F.col("n") >= F.least("needed_a", "needed_b")).select("a", "b")


def _compared(pairs: DataFrame, documents: DataFrame, width: int, threshold: float) -> tuple[DataFrame, DataFrame, list]:
    """The distinct ``pairs`` (a, b) with ``linked``, whether their texts are similar enough; the texts of all
    documents in them; and the folders of both."""
    pairs, path, size = materialize_measured(pairs, "candidate-pairs", n=F.count(F.lit(1)))
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    ids, ids_path, n = materialize_measured(ids, "compared-ids", n=F.count(F.lit(1)))
    texts, texts_path = materialize(_among(documents, ids, n["n"], "left_semi"), "compared-texts")
    both = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")

    def compare(batches):
        for batch in batches:
            for part in text_slices(batch, 2):
                sets = zip(shingle_sets(part.column(2), width), shingle_sets(part.column(3), width), strict=True)
                linked = [enough(len(x) + len(y) - len(np.union1d(x, y)), len(x) + len(y), threshold) for x, y in sets]
                yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(linked, pa.bool_())],
                                                 names=["a", "b", "linked"])
        give_back_memory()

    done, done_path = materialize(
        both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long, linked boolean"), "compared-pairs")
    for used in (path, ids_path):
        discard(pairs.sparkSession, used)
    return done, texts, [texts_path, done_path]


def enough(shared: int | np.ndarray, sizes: int | np.ndarray, threshold: float) -> bool | np.ndarray:
    """Whether sets of ``sizes`` in all, with so many ``shared`` shingles, have a Jaccard similarity of ``threshold``."""
    return shared >= threshold * (sizes - shared) - 1e-9


def _join_blocks(width: int, threshold: float):
    """A function over rows (key, visits, doc_id, text), those of a block before the block's visitors, to links."""
    def parts(batches):
        for batch in batches:
            for part in text_slices(batch, 3):
                keys, visits, ids = (part.column(i).to_numpy(zero_copy_only=False) for i in range(3))
                yield from zip(keys.tolist(), visits.tolist(), ids.tolist(), shingle_sets(part.column(3), width), strict=True)

    def links(batches):
        now, ids, sets, index = None, [], [], None
        for key, visits, doc_id, shingles in parts(batches):
            if key != now:
                now, ids, sets, index = key, [], [], None
            if not visits:
                ids.append(doc_id)
                sets.append(shingles)
                continue
            if index is None and ids:
                owners = np.repeat(np.arange(len(ids)), [len(x) for x in sets])
                values = np.concatenate(sets)
                order = np.argsort(values, kind="stable")
                index = values[order], owners[order], np.array([len(x) for x in sets]), np.array(ids)
                sets = []
            if index is None:
                continue
            values, owners, sizes, own = index
            low, high = np.searchsorted(values, shingles), np.searchsorted(values, shingles, side="right")
            shared = np.bincount(owners[ranges(low, high - low)], minlength=len(own))
            for other in own[enough(shared, sizes + len(shingles), threshold) & (own != doc_id)].tolist():
                yield doc_id, other

    def run(batches):
        found = []
        for pair in links(batches):
            found.append(pair)
            if len(found) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found, strict=True)], names=["src", "dst"])
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found, strict=True)], names=["src", "dst"])
        give_back_memory()

    return run


def _links_beside_leaders(compared: DataFrame, texts: DataFrame, width: int, threshold: float) -> DataFrame:
    """Links between the documents of each leader, of which at least one does not link to the leader itself."""
    apart = compared.filter("NOT linked").groupBy("a").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = compared.join(apart, "a").withColumn(
        "own", F.when(~F.col("linked"), F.pmod(F.xxhash64("b", F.lit(1)), F.col("blocks")).cast("int")))
    visits = members.select("a", "b", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                            F.lit(True).alias("visits"))
    homes = members.filter(F.col("own").isNotNull()).select("a", "b", F.col("own").alias("block"), F.lit(False).alias("visits"))
    rows = homes.union(visits).join(texts.select(F.col("doc_id").alias("b"), "text"), "b")
    return rows.select(F.xxhash64("a", "block").alias("key"), "visits", F.col("b").alias("doc_id"), "text").repartition(
        "key").sortWithinPartitions("key", "visits").mapInArrow(_join_blocks(width, threshold), "src long, dst long")


def similar_groups(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, threshold: float = 0.8,
) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: every document with its group of similar documents.

    Words lie between white space; A-Z equal a-z.  A document's set holds its
    distinct runs of ``width`` words; with fewer words it holds their whole
    sequence.  Documents link when the Jaccard similarity of their sets is
    ``threshold`` or more.  ``component_id`` is the smallest integer id that
    links reach, the document's own included.  Null, empty and wordless texts
    link with nothing.  Rows that share an id are in one group; a null id gives a
    null group.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sets, sets_path = materialize(_described(rows, width), "shingle-sets")
    # Equal sets are one class; its smallest id stands for it from here on.
    marks = ["n_shingles", "mark_a", "mark_b"]
    classes = sets.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*marks).agg(F.min("doc_id").alias("first"))
    # A table of its own lets Spark split the rows of a very common set over several tasks.
    classes, classes_path = materialize(classes, "first-of-classes")
    members, members_path, n = materialize_measured(
        sets.join(classes, marks, "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first")),
        "shingle-classes", copies=F.count(F.when(F.col("doc_id") != F.col("first"), 1)))
    for used in (sets_path, classes_path):
        discard(spark, used)
    copies = members.filter("doc_id <> first").select("doc_id", "first")
    texts = _among(rows.filter("doc_id IS NOT NULL"), copies.select("doc_id"), n["copies"], "left_anti")

    looked_up, index_path = materialize(
        _postings(texts, width, threshold, _common_buckets(rows, width)), "shingle-index")
    sizes, sizes_path = materialize(looked_up.filter("size > 0").select("doc_id", "needed"), "shared-needed")
    index = looked_up.select("doc_id", "size", F.explode("shingles").alias("shingle"))
    leaders = index.groupBy("shingle").agg(
        F.min("doc_id").alias("leader"), F.min_by("size", "doc_id").alias("leader_size"), F.max("doc_id").alias("last"),
    ).filter("leader < last").drop("last")
    leaders, leaders_path = materialize(leaders, "leaders")
    shared, shared_path = materialize(index.join(leaders, "shingle"), "shared-shingles")

    for used in (leaders_path, index_path):
        discard(spark, used)
    fitting = F.least("size", "leader_size") >= threshold * F.greatest("size", "leader_size") - 1e-9
    sized = shared.filter("doc_id <> leader")
    led = sized.filter(fitting).select(F.col("leader").alias("a"), F.col("doc_id").alias("b")).distinct()
    compared, texts_of_led, led_paths = _compared(led, texts, width, threshold)
    beside, beside_path = materialize(_links_beside_leaders(compared, texts_of_led, width, threshold), "links-beside")

    # Documents that don't fit a shingle's leader, with all documents of the shingle that they fit.
    misfits = sized.filter(~fitting).select("shingle", F.col("doc_id").alias("other"), F.col("size").alias("other_size"))
    pairs = shared.join(misfits, "shingle").filter(
        (F.col("doc_id") != F.col("other"))
        & (F.least("size", "other_size") >= threshold * F.greatest("size", "other_size") - 1e-9)
    ).select("shingle", F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct()
    rest, _, rest_paths = _compared(_candidates(pairs, sizes), texts, width, threshold)

    links = compared.unionByName(rest).filter("linked").select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        beside)
    linked = links.select(F.explode(F.array("src", "dst")).alias("node"))
    labels = connected_components(linked, links).select(F.col("node").alias("first"), "component")
    grouped = members.join(labels, "first", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id"))
    return settled(grouped, members_path, sizes_path, shared_path, beside_path, *led_paths, *rest_paths)


def one_of_each_group(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, threshold: float = 0.8,
) -> DataFrame:
    """``documents`` with only the smallest id of each group that ``similar_groups`` finds; columns stay as they are.

    Rows with a null id and rows that share the smallest id stay.
    """
    groups = similar_groups(documents, doc_id, text, width, threshold)
    dropped, path, n = materialize_measured(
        groups.filter("doc_id <> component_id").select("doc_id").distinct(), "similar-copies", n=F.count(F.lit(1)))
    dropped = settled(dropped, path)
    dropped = F.broadcast(dropped) if n["n"] <= SENT_IDS else dropped
    return documents.join(dropped.withColumnRenamed("doc_id", gone := unused_name(documents, "gone")),
                          F.col(doc_id).cast("long") == F.col(gone), "left_anti")
