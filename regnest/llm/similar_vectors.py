"""Groups of vectors of one label that point almost the same way, by an exact range join in metric cells.

Unit vectors lie close together exactly if their cosine is high, so links are
pairs within a fixed distance.  Pivots cut each label's vectors into cells: a
vector belongs to its nearest pivot's, and visits another cell only if the
triangle inequality allows a link there.  Cells join independently, in blocks
of bounded size; visitors stream past a block, so no cell is ever held whole.
Equal vectors are joined as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regnest.llm.rows import ship_package
from regnest.operators.graph import connected_components
from regnest.session import materialize, settled

#: Vectors of a cell that are held at once.
BLOCK = 2048
#: Pivots are one for each ``BLOCK`` vectors, and this many at most, because every task gets them all.
MOST_PIVOTS = 4096
#: Room for rounding in distances between unit vectors.
SLACK = 1e-9


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of unit length."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that the links ``a`` - ``b`` reach."""
    label = np.arange(n)
    while True:
        lower = label.copy()
        np.minimum.at(lower, a, label[b])
        np.minimum.at(lower, b, label[a])
        lower = lower[lower]
        if np.array_equal(lower, label):
            return label
        label = lower


def _found(ids: np.ndarray, links: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    kept = links > 0
    return pa.RecordBatch.from_arrays([pa.array(x[kept], pa.int64()) for x in (ids, links, roots)],
                                      names=["vec_id", "n_links", "root"])


def join_block(home: tuple, visitors: Iterator[tuple], cosine: float) -> Iterator[pa.RecordBatch]:
    """Links of the vectors of one block among each other and with its visitors.

    Vectors come as ids, copies and unit rows.  Every linked vector comes back
    with the copies it links to and one vector of its group.
    """
    ids, copies, rows = home
    near = rows @ rows.T >= cosine
    np.fill_diagonal(near, False)
    roots = ids[components(len(ids), *np.nonzero(near))]
    yield _found(ids, near @ copies, roots)
    for other_ids, other_copies, other in visitors:
        near = other @ rows.T >= cosine
        a, b = np.nonzero(near)
        if len(a):
            both = np.concatenate([other_ids, ids])
            roots = both[components(len(both), a, b + len(other_ids))]
            yield _found(both, np.concatenate([near @ copies, other_copies @ near]), roots)


def _join_cells(cosine: float):
    """A function over rows sorted by block, members of a block before its visitors."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            if not batch.num_rows:
                continue
            block, visits = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            cuts = np.flatnonzero((np.diff(block) != 0) | (np.diff(visits) != 0)) + 1
            for start, stop in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
                for at in range(start, stop, BLOCK):
                    part = batch.slice(at, min(BLOCK, stop - at))
                    yield int(block[start]), bool(visits[start]), (
                        part.column(2).to_numpy(), part.column(3).to_numpy(), _matrix(part.column(4)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = next(stream := parts(batches), None)
        while waiting:
            key, members = waiting[0], []
            while waiting and waiting[0] == key and not waiting[1]:
                members.append(waiting[2])
                waiting = next(stream, None)

            def visitors(key=key):
                nonlocal waiting
                while waiting and waiting[0] == key:
                    yield waiting[2]
                    waiting = next(stream, None)

            if members:
                yield from join_block(tuple(np.concatenate(x) for x in zip(*members, strict=True)), visitors(), cosine)
            else:
                for _ in visitors():
                    pass

    return run


def similar_vectors(
    vectors: DataFrame, cosine: float = 0.93, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``: every vector with the number of vectors it links to and its group.

    Vectors link if they have the same label and length and a cosine of
    ``cosine`` or more.  ``component_id`` is the smallest id that links reach, the
    vector's own included, and ``kept`` says whether that is the vector itself.
    Vectors without a label, null or empty ones, those of length zero, and those
    with null or infinite components link with nothing.  Rows that share an id
    count as several vectors of one group.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("v"),
                          F.col(label).cast("string").alias("label"))
    sound = (F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.exists("v", lambda x: x != 0)
             & F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    distinct, distinct_path = materialize(
        rows.filter(sound).groupBy("label", "v").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
        .withColumn("space", F.xxhash64("label", F.size("v"))), "distinct-vectors")
    n = distinct.count()
    chosen = distinct.orderBy(F.xxhash64("first"), "first").limit(min(MOST_PIVOTS, n // BLOCK + 1)).select("space", "v")
    pivots: dict[int, list] = {}
    for space, v in chosen.collect():
        pivots.setdefault(space, []).append(v)
    unit = {space: np.array(v) / np.linalg.norm(v, axis=1, keepdims=True) for space, v in pivots.items()}
    reach = (2 - 2 * cosine) ** 0.5 + SLACK

    def distances(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray | None]]:
        """For each space of a batch its rows, their unit vectors and their distances from its pivots."""
        spaces = batch.column(0).to_numpy()
        for space in np.unique(spaces):
            at = np.flatnonzero(spaces == space)
            own = _matrix(batch.column(1).take(pa.array(at)))
            near = unit.get(int(space))
            yield at, own, None if near is None else np.sqrt(np.maximum(0, 2 - 2 * own @ near.T))

    def home(batches):
        for batch in batches:
            cell, away = np.zeros(batch.num_rows, np.int32), np.full(batch.num_rows, 2.0)
            for at, _, far in distances(batch):
                if far is not None:
                    cell[at], away[at] = far.argmin(axis=1), far.min(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(away)],
                                             names=["space", "v", "first", "copies", "cell", "away"])

    placed, placed_path = materialize(distinct.select("space", "v", "first", "copies").mapInArrow(
        home, "space long, v array<double>, first long, copies long, cell int, away double"), "placed-vectors")
    sizes = placed.groupBy("space", "cell").agg(F.count("*").alias("n"), F.max("away").alias("radius")).withColumn(
        "blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    radii = {space: np.full(len(p), -3.0) for space, p in unit.items()}
    if unit:
        for r in sizes.filter(F.col("space").isin(list(unit))).collect():  # one row for each pivot at most
            radii[r.space][r.cell] = r.radius

    def visit(batches):
        for batch in batches:
            cell = batch.column(4).to_numpy()
            cells: list[list[int]] = [[int(c)] for c in cell]
            for at, _, far in distances(batch):
                if far is not None:
                    space = int(batch.column(0)[int(at[0])].as_py())
                    allowed = (far <= radii[space] + reach) & (np.arange(far.shape[1]) < cell[at][:, None])
                    for row, other in zip(*(x.tolist() for x in np.nonzero(allowed)), strict=True):
                        cells[at[row]].append(other)
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(cells, pa.list_(pa.int32()))],
                                             names=["space", "v", "first", "copies", "cell", "cells"])

    seen = placed.mapInArrow(visit, "space long, v array<double>, first long, copies long, cell int, cells array<int>")
    at = seen.select("space", "v", "first", "copies", F.col("cell").alias("own"), F.explode("cells").alias("cell"))
    block = F.pmod(F.xxhash64("first", F.lit(1)), F.col("blocks")).cast("int")
    # Of its own cell a vector joins its block and visits the lower ones; of other cells it visits all.
    dealt = at.join(sizes.select("space", "cell", "blocks"), ["space", "cell"]).withColumn(
        "last", F.when(F.col("own") == F.col("cell"), block).otherwise(F.col("blocks") - 1)
    ).withColumn("block", F.explode(F.sequence(F.lit(0), "last")))
    keyed = dealt.select(
        F.xxhash64("space", "cell", "block").alias("key"),
        ((F.col("own") != F.col("cell")) | (F.col("block") != F.col("last"))).alias("visits"),
        "first", "copies", "v")
    found, found_path = materialize(
        keyed.repartition("key").sortWithinPartitions("key", "visits").mapInArrow(
            _join_cells(cosine), "vec_id long, n_links long, root long"), "vector-links")

    links = found.groupBy(F.col("vec_id").alias("first")).agg(F.sum("n_links").alias("others"))
    edges = found.filter("vec_id <> root").select(F.col("vec_id").alias("src"), F.col("root").alias("dst"))
    groups = connected_components(edges.select(F.explode(F.array("src", "dst")).alias("node")), edges)
    classes = distinct.join(links, "first", "left").join(
        groups.select(F.col("node").alias("first"), "component"), "first", "left"
    ).filter("copies > 1 OR others > 0").select(
        "label", "v", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n"),
        F.coalesce("component", "first").alias("component"))
    whole = rows.join(classes, ["label", "v"], "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"))
    return settled(whole.withColumn("kept", F.col("vec_id") == F.col("component_id")),
                   distinct_path, placed_path, found_path)
