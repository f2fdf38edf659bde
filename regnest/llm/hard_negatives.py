"""Hard negatives of anchor vectors, from lists of candidates that neighbouring anchors share.

Anchors are clustered by direction.  No member's product with a candidate can
exceed its length times the candidate's length times the cosine of the angle
between the candidate and the cluster's centre less the cluster's own width.
So each cluster sorts the candidates by that bound once, and every member walks
down this one list until the bound certifies that nothing better follows.

Candidates are cut into blocks of bounded size by label.  Anchors first walk the
blocks of their own label for their positives, whose scores say which products
make a hard negative; then they walk the blocks of the other labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regnest.llm.rows import ship_package
from regnest.llm.whole_vectors import first_copies, matrix, picked, same_length
from regnest.session import materialize, settled

#: Candidates of a block, anchors that meet a block in one task, members that walk a list together.
BLOCK, ANCHORS, MEMBERS = 16384, 16384, 128
#: Every task gets all directions that clusters form around, so there are this many at most.
MOST_DIRECTIONS = 4096
#: Labels are dealt by hash to this many shelves of blocks.
SHELVES = 64
#: Candidates that a walk takes at first; every further step takes twice as many.
STEP = 512
#: Room for rounding in angles.
SLACK = 1e-6
NOTHING = np.iinfo(np.int64).min


def directions(rows: np.ndarray) -> np.ndarray:
    """``rows`` at a length of one; zero vectors stay as they are."""
    lengths = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(lengths == 0, 1, lengths)


def shared_list(members: np.ndarray, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Candidates by falling bound, and their bounds: a member's product is at most its length times the bound."""
    own = directions(members)
    centre = own.mean(axis=0)
    centre = directions(centre[None])[0] if np.linalg.norm(centre) > SLACK else own[np.argmax(np.abs(own).sum(axis=1))]
    cosines = np.where(own.any(axis=1), own @ centre, 1)
    width = np.arccos(np.clip(cosines.min(), -1, 1))
    angles = np.arccos(np.clip(directions(candidates) @ centre, -1, 1))
    bounds = np.linalg.norm(candidates, axis=1) * np.cos(np.maximum(0, angles - width - SLACK))
    order = np.argsort(-bounds, kind="stable")
    return order, bounds[order]


def walk(
    members: np.ndarray, labels: np.ndarray, low: np.ndarray, high: np.ndarray, k: int,
    candidates: np.ndarray, candidate_labels: np.ndarray, same: bool, order: np.ndarray, bounds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """For every member and each of its windows the ``k`` best candidates with a product from ``low`` to ``high``.

    ``low`` and ``high`` have one row for each member.  ``candidates`` are in the
    order in which ties are settled, and count only with the member's own label
    or only with another (``same``).  Returns places in ``candidates``, -1 for none, and products.
    """
    n = len(candidates)
    best = np.full((*low.shape, k), NOTHING)
    lengths = np.linalg.norm(members, axis=1)
    active, at, step = np.arange(len(members)), 0, STEP
    while at < n:
        # A walk ends where even the bound is under each window, or under the last of k found there.
        worst = np.where(best[active].min(axis=2) == NOTHING, NOTHING, best[active].min(axis=2) // n)
        needed = np.where(low[active] > high[active], np.inf, np.maximum(worst, low[active])).min(axis=1)
        active = active[lengths[active] * bounds[at] + SLACK * (1 + lengths[active]) >= needed]
        if not len(active):
            break
        places = order[at:at + step]
        products = (members[active] @ candidates[places].T).astype(np.int64)
        fits = (labels[active][:, None] == candidate_labels[places]) == same
        # Greater products are greater keys, and of equal ones those of earlier candidates.
        keys = products * n + (n - 1 - places)
        for w in range(low.shape[1]):
            inside = fits & (products >= low[active, w, None]) & (products <= high[active, w, None])
            both = np.concatenate([best[active, w], np.where(inside, keys, NOTHING)], axis=1)
            best[active, w] = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]
        at, step = at + step, step * 2
    found = best != NOTHING
    return np.where(found, n - 1 - best % n, -1), np.where(found, best // n, 0)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
    vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    A score is the inner product with the anchor; both tables have whole numbers
    in ``embedding``.  An anchor's positives are the ``positives`` best other
    vectors of its label.  For each, the ``negatives`` best vectors of other
    labels follow that score from ``low`` to ``high`` percent of the positive's.
    Ties go to the smaller ``vec_id``.  Where fewer fit, all are returned, and a
    positive without any, such as one with a negative score, has no row.

    Rows without an id, label or vector, and vectors with null components, take
    no part.  Shorter vectors count as if zeros followed.  Rows that share an id
    count as several.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    tables = [table.select(F.col(f"`{vec_id}`").cast("long").alias("vec_id"), F.col(f"`{embedding}`").cast("array<long>").alias("v"),
                           F.xxhash64(F.col(f"`{label}`").cast("string")).alias("label"),
                           F.col(f"`{label}`").isNotNull().alias("labelled"), F.lit(anchor).alias("anchor"))
              for table, anchor in ((vectors, False), (anchors, True))]
    sound = F.col("labelled") & F.col("vec_id").isNotNull() & F.col("v").isNotNull() & F.forall("v", lambda x: x.isNotNull())
    whole, size, _ = same_length(tables[0].unionByName(tables[1]).filter(sound).drop("labelled"), "v")
    # One more positive, because one may be the anchor itself.
    wanted = positives + 1
    shelf = F.pmod(F.col("label"), F.lit(SHELVES)).cast("int")
    points, points_path = materialize(first_copies(whole.filter("NOT anchor").drop("anchor"), max(wanted, negatives), "label", "v")
                                      .withColumn("shelf", shelf), "candidates")
    blocks, pure = [0] * SHELVES, [False] * SHELVES
    for r in points.groupBy("shelf").agg(F.count("*").alias("n"), (F.min("label") == F.max("label")).alias("pure")).collect():
        blocks[r.shelf], pure[r.shelf] = -(-r.n // BLOCK), r.pure
    # Blocks are numbered through, shelf after shelf.
    first, count, one_label = (F.get(F.array(*map(F.lit, values)), "shelf")
                               for values in ([sum(blocks[:i]) for i in range(SHELVES)], blocks, pure))
    stocked = points.withColumn("block", first + F.pmod(F.xxhash64("vec_id"), count).cast("int"))

    # Equal anchors of one label walk once, under the smallest of their ids.
    distinct, distinct_path = materialize(whole.filter("anchor").groupBy("label", "v").agg(F.min("vec_id").alias("vec_id")), "anchors")
    n = distinct.count()
    chosen = picked(distinct, min(MOST_DIRECTIONS, n // MEMBERS + 1), "v")
    if not chosen:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    centres = directions(np.array([r.v for r in chosen], dtype=np.float64).reshape(-1, size))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = (matrix(batch.column(1), size) @ centres.T).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest)], names=["label", "v", "vec_id", "cluster"])

    groups = n // ANCHORS + 1
    # A large cluster is cut by id, so that no task gets it whole.
    gathered, gathered_path = materialize(
        distinct.select("label", "v", "vec_id").mapInArrow(gather, "label long, v array<long>, vec_id long, cluster long")
        .withColumn("size", F.count("*").over(Window.partitionBy("label", "cluster"))).select(
            F.col("vec_id").alias("anchor"), "v", "label", shelf.alias("shelf"), "cluster",
            F.pmod(F.xxhash64("label", "cluster", F.pmod(F.xxhash64("vec_id"), F.ceil(F.col("size") / ANCHORS))),
                   F.lit(groups)).cast("int").alias("group")), "anchor-clusters")

    def meet(k: int, same: bool):
        """All anchors of a group, cluster by cluster, walk their lists of one block of candidates."""
        def run(stock: pa.Table, asked: pa.Table) -> pa.Table:
            found = []
            if stock.num_rows and asked.num_rows:
                stock = stock.sort_by("vec_id")
                ids, labels = stock.column("vec_id").to_numpy(), stock.column("label").to_numpy()
                rows = matrix(stock.column("v"), size)
                asked = asked.sort_by([("label", "ascending"), ("cluster", "ascending")])
                own_label, cluster, anchor = (asked.column(c).to_numpy() for c in ("label", "cluster", "anchor"))
                own, scores = matrix(asked.column("v"), size), asked.column("scores").to_pylist()
                cuts = np.flatnonzero((np.diff(cluster) != 0) | (np.diff(own_label) != 0)) + 1
                for start, stop in zip([0, *cuts], [*cuts, len(anchor)], strict=True):
                    order, bounds = shared_list(own[start:stop], rows)
                    for at in range(start, stop, MEMBERS):
                        part = slice(at, min(at + MEMBERS, stop))
                        windows = max(map(len, scores[part]))
                        least, most = np.ones((part.stop - at, windows), np.int64), np.zeros((part.stop - at, windows), np.int64)
                        for i, known in enumerate(scores[part]):
                            if same:
                                least[i], most[i] = NOTHING // 2, -(NOTHING // 2)
                            else:
                                least[i, :len(known)] = [-(-low * s // 100) for s in known]
                                most[i, :len(known)] = [high * s // 100 for s in known]
                        places, products = walk(own[part], own_label[part], least, most, k, rows, labels, same, order, bounds)
                        for i, w, j in zip(*np.nonzero(places >= 0), strict=True):
                            found.append((anchor[at + i], scores[at + i][w], ids[places[i, w, j]], products[i, w, j]))
            columns = list(zip(*found, strict=True)) or [()] * 4
            return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(
                ("anchor", "positive_score", "vec_id", "score"), columns, strict=True)})
        return run

    def met(asked: DataFrame, k: int, same: bool) -> DataFrame:
        """The ``k`` best candidates of every anchor and score in ``scores``, of its own label or of others."""
        if same:
            dealt = asked.filter(count > 0).withColumn("block", F.explode(F.sequence(first, first + count - 1)))
        else:
            dealt = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(max(1, sum(blocks)) - 1)))).filter(
                ~(one_label & (F.col("block") >= first) & (F.col("block") < first + count)))
        copied = stocked.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
        found = copied.groupBy("block", "group").cogroup(dealt.groupBy("block", "group")).applyInArrow(
            meet(k, same), "anchor long, positive_score long, vec_id long, score long")
        place = F.row_number().over(
            Window.partitionBy("anchor", "positive_score").orderBy(F.desc("score"), "vec_id")).alias("rank")
        return found.select("*", place).filter(F.col("rank") <= k)

    near, near_path = materialize(met(gathered.withColumn("scores", F.array(F.lit(0).cast("long"))), wanted, True), "positives")
    scored = gathered.join(near.groupBy("anchor").agg(F.collect_set("score").alias("scores")), "anchor")
    hard, hard_path = materialize(met(scored, negatives, False), "negatives")

    every = whole.filter("anchor").drop("anchor").join(distinct.withColumnRenamed("vec_id", "anchor"), ["label", "v"]).select(
        F.col("vec_id").alias("anchor_id"), "anchor")
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id"))
    chosen_positives = every.join(near.select("anchor", "vec_id", "score"), "anchor").filter(
        F.col("vec_id") != F.col("anchor_id")).withColumn("place", place).filter(F.col("place") <= positives).select(
        "anchor_id", "anchor", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    mined = chosen_positives.join(hard, ["anchor", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
    return settled(mined, points_path, distinct_path, gathered_path, near_path, hard_path)
