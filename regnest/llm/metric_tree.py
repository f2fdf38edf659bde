"""Exact search for the greatest inner products with M-trees.

One more component puts all vectors on a sphere, where a greater inner product
with a query means a smaller distance from it.  Pivots cut the vectors into
cells of bounded size, and each cell becomes an M-tree: pages of entries with
their distance from the page's own centre and, above the leaves, a covering
radius.  A query goes through a tree best page first.  What it knows of a page
and the stored distances rule out most entries by the triangle inequality
before their own distance is computed.

A query first searches the cell that it lies in.  What it finds there bounds
how far better vectors can be, so it visits only the cells within that reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regnest.llm.rows import ship_package
from regnest.llm.whole_vectors import first_copies, matrix, picked, same_length
from regnest.session import materialize, settled

#: Vectors of a tree, queries that search it in one task, entries of a page.
TREE, QUERIES, PAGE = 16384, 16384, 512
#: Every task gets all pivots, so there are this many at most; larger cells become several trees.
MOST_PIVOTS = 4096
#: Room for rounding in distances.
SLACK = 1e-6

PAGES = "tree long, page int, leaf boolean, items array<long>, centres array<double>, away array<double>, radii array<double>"


class Page(NamedTuple):
    """Entries of one node: vectors, or the pages below with their centres and covering radii."""

    leaf: bool
    items: np.ndarray
    centres: np.ndarray
    away: np.ndarray
    radii: np.ndarray


def distances(rows: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(((rows - point) ** 2).sum(axis=1))


def grow(ids: np.ndarray, points: np.ndarray) -> list[Page]:
    """The pages of an M-tree over ``points``; the first is the root."""
    pages: list[Page | None] = []

    def add(members: np.ndarray, centre: np.ndarray) -> tuple[int, float]:
        """Make the page of ``members`` around ``centre``; returns its number and covering radius."""
        number = len(pages)
        pages.append(None)
        far = distances(points[members], centre)
        if len(members) <= PAGE:
            pages[number] = Page(True, ids[members], points[members], far, np.zeros(len(members)))
            return number, float(far.max())
        # Seeds lie spread over the members in order of distance; every member goes to the nearest.
        count = min(PAGE, -(-2 * len(members) // PAGE))
        seeds = points[members[np.argsort(far, kind="stable")[np.linspace(0, len(members) - 1, count).astype(int)]]]
        nearest = ((seeds ** 2).sum(axis=1) - 2 * points[members] @ seeds.T).argmin(axis=1)
        parts = [members[nearest == i] for i in range(count)]
        if max(map(len, parts)) == len(members):
            parts = np.array_split(members, count)
        parts = [part for part in parts if len(part)]
        centres = np.array([points[part].mean(axis=0) for part in parts])
        below = [add(part, middle) for part, middle in zip(parts, centres, strict=True)]
        pages[number] = Page(False, np.array([n for n, _ in below]), centres, distances(centres, centre),
                             np.array([radius for _, radius in below]))
        return number, float(far.max())

    add(np.arange(len(ids)), points.mean(axis=0))
    return pages


def search(pages: dict[int, Page], query: np.ndarray, k: int, far: float, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids and inner products of the ``k`` best vectors within ``reach`` of the query, ties to smaller ids.

    A vector's squared distance from the query is ``far`` less twice their product.
    """
    ids, scores = np.zeros(0, np.int64), np.zeros(0)
    waiting: list[tuple[float, int, float | None]] = [(0.0, 0, None)]
    while waiting and waiting[0][0] <= reach:
        _, number, known = heappop(waiting)
        page = pages[number]
        left = np.arange(len(page.items))
        if known is not None:
            left = np.flatnonzero(np.abs(known - page.away) - page.radii <= reach + SLACK)
        if not len(left):
            continue
        if page.leaf:
            products = page.centres[left] @ query
            if len(scores) == k:
                left, products = left[products >= scores[-1]], products[products >= scores[-1]]
            ids, scores = np.append(ids, page.items[left]), np.append(scores, products)
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            if len(scores) == k:
                reach = min(reach, reach_of(far, scores[-1]))
        else:
            away = distances(page.centres[left], query)
            low = away - page.radii[left] - SLACK
            for i in np.flatnonzero(low <= reach).tolist():
                heappush(waiting, (float(low[i]), int(page.items[left[i]]), float(away[i])))
    return ids, scores


def reach_of(far: float, product: float) -> float:
    """How far from the query vectors with this product or a greater one can be."""
    return max(0.0, far - 2 * product) ** 0.5 + SLACK


def lifted(rows: np.ndarray, length: float) -> np.ndarray:
    """``rows`` with one more component, which gives them all this ``length``."""
    rest = np.sqrt(np.maximum(0, length ** 2 - (rows ** 2).sum(axis=1)))
    return np.column_stack([rows, rest])


def greatest_products(
    vectors: DataFrame, queries: DataFrame, k: int = 5, vec_id: str = "vec_id", embedding: str = "embedding",
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query the ``k`` vectors with the greatest inner products.

    Both tables have whole numbers in ``embedding``.  Ties go to the smaller
    ``vec_id``, and a query never finds a vector of its own id.  With fewer
    vectors, a query finds them all.  Shorter vectors count as if zeros followed.
    Null vectors, and those with null components, take no part; neither do rows
    without an id.  Rows that share an id are found once each.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    parts = [table.select(F.col(f"`{vec_id}`").cast("long").alias("vec_id"),
                          F.col(f"`{embedding}`").cast("array<long>").alias("v"), F.lit(asked).alias("asked"))
             for table, asked in ((vectors, False), (queries, True))]
    whole, size, length = same_length(parts[0].unionByName(parts[1]).filter(
        F.col("vec_id").isNotNull() & F.col("v").isNotNull() & F.forall("v", lambda x: x.isNotNull())), "v")
    # One more than k, because one of them may be the query itself.
    wanted = k + 1
    points, points_path = materialize(first_copies(whole.filter("NOT asked").drop("asked"), wanted, "v"), "tree-vectors")
    chosen_pivots = picked(points, min(MOST_PIVOTS, points.count() // TREE + 1), "v")
    if not chosen_pivots:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    pivots = lifted(np.array([r.v for r in chosen_pivots], dtype=np.float64).reshape(-1, size), length)

    def home(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = lifted(matrix(batch.column(1), size), length)
            away = np.sqrt(np.maximum(0, 2 * length ** 2 - 2 * own @ pivots.T))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(away.argmin(axis=1)), pa.array(away.min(axis=1))],
                                             names=["vec_id", "v", "cell", "away"])

    placed, placed_path = materialize(points.mapInArrow(home, "vec_id long, v array<long>, cell long, away double"),
                                      "tree-cells")
    sizes = placed.groupBy("cell").agg(F.ceil(F.count("*") / TREE).alias("trees"), F.max("away").alias("radius"))
    trees, radii = np.zeros(len(pivots), np.int64), np.zeros(len(pivots))
    for r in sizes.collect():  # one row for each pivot at most
        trees[r.cell], radii[r.cell] = r.trees, r.radius

    def build(table: pa.Table) -> pa.Table:
        pages = grow(table.column("vec_id").to_numpy(), lifted(matrix(table.column("v"), size), length))
        return pa.table({
            "tree": [table.column("tree")[0].as_py()] * len(pages), "page": pa.array(range(len(pages)), pa.int32()),
            "leaf": [p.leaf for p in pages], "items": [p.items for p in pages],
            "centres": [p.centres.ravel() for p in pages], "away": [p.away for p in pages],
            "radii": [p.radii for p in pages]})

    of_cell = F.array(*[F.lit(int(n)) for n in trees])
    planted = placed.withColumn("tree", F.col("cell") * F.lit(1 << 32) + F.pmod(
        F.xxhash64("vec_id"), F.get(of_cell, F.col("cell").cast("int"))))
    pages, pages_path = materialize(planted.groupBy("tree").applyInArrow(build, PAGES), "tree-pages")

    # Equal queries search once, under the smallest of their ids.
    asked, asked_path = materialize(whole.filter("asked").groupBy("v").agg(F.min("vec_id").alias("query_id")), "tree-queries")
    blocks = asked.count() // QUERIES + 1

    def visits(first: bool):
        """Queries with the trees that they search: at first one tree each, then all others within their reach."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                number, reach = batch.column(0).to_numpy(), batch.column(2).to_numpy()
                own = np.column_stack([matrix(batch.column(1), size), np.zeros(batch.num_rows)])
                far = (own ** 2).sum(axis=1)[:, None] + length ** 2
                away = np.sqrt(np.maximum(0, far - 2 * own @ pivots.T))
                nearest = away.argmin(axis=1)
                start = nearest * (1 << 32) + number % trees[nearest]
                if first:
                    chosen = [[tree] for tree in start.tolist()]
                else:
                    chosen = [[int(cell) * (1 << 32) + i for cell in np.flatnonzero(row) for i in range(trees[cell])]
                              for row in away - radii <= reach[:, None] + SLACK]
                    chosen = [[tree for tree in found if tree != begun]
                              for found, begun in zip(chosen, start.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chosen, pa.list_(pa.int64()))],
                                                 names=["query_id", "v", "reach", "trees"])
        return run

    def look(tree: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if tree.num_rows and asked.num_rows:
            nodes = {}
            for p in tree.select(["page", "leaf", "items", "centres", "away", "radii"]).to_batches():
                columns = [c.to_numpy(zero_copy_only=False) for c in p.columns]
                for page, leaf, items, centres, away, radii_below in zip(*columns, strict=True):
                    nodes[int(page)] = Page(bool(leaf), items, centres.reshape(len(items), -1), away, radii_below)
            own = np.column_stack([matrix(asked.column("v"), size), np.zeros(asked.num_rows)])
            for query, number, reach in zip(own, asked.column("query_id").to_pylist(), asked.column("reach").to_pylist(),
                                            strict=True):
                far = float(query @ query) + length ** 2
                ids, scores = search(nodes, query, wanted, far, reach)
                limit = reach_of(far, scores[-1]) if len(ids) == wanted else float("inf")
                found.append((number, ids, scores.astype(np.int64), limit))
        columns = list(zip(*found, strict=True)) or [()] * 4
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "ids": pa.array(columns[1], pa.list_(pa.int64())),
                         "scores": pa.array(columns[2], pa.list_(pa.int64())), "reach": pa.array(columns[3], pa.float64())})

    def searched(rows: DataFrame, first: bool) -> DataFrame:
        dealt = rows.select("query_id", "v", "reach").mapInArrow(
            visits(first), "query_id long, v array<long>, reach double, trees array<long>"
        ).select("query_id", "v", "reach", F.explode("trees").alias("tree"),
                 F.pmod(F.xxhash64("query_id"), F.lit(blocks)).alias("block"))
        copied = pages.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
        return copied.groupBy("tree", "block").cogroup(dealt.groupBy("tree", "block")).applyInArrow(
            look, "query_id long, ids array<long>, scores array<long>, reach double")

    near, near_path = materialize(searched(asked.withColumn("reach", F.lit(float("inf"))), True), "tree-near")
    further, further_path = materialize(searched(asked.join(near.select("query_id", "reach"), "query_id"), False), "tree-far")
    pairs = near.unionByName(further).select("query_id", F.explode(F.arrays_zip("ids", "scores")).alias("p")).select(
        F.col("query_id").alias("first"), F.col("p.ids").alias("vec_id"), F.col("p.scores").alias("score"))
    by_score = [F.desc("score"), F.col("vec_id")]
    place = F.row_number().over(Window.partitionBy("first").orderBy(*by_score))
    best = pairs.withColumn("place", place).filter(F.col("place") <= wanted).drop("place")
    every = whole.filter("asked").join(asked, "v").select(F.col("vec_id").alias("query_id"), F.col("query_id").alias("first"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*by_score))
    answers = every.join(best, "first").filter(F.col("vec_id") != F.col("query_id")).withColumn("rank", rank).filter(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    return settled(answers, points_path, placed_path, pages_path, asked_path, near_path, further_path)
