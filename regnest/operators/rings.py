"""Rings of a directed network: groups of nodes that all reach each other.

Every round shrinks the network without changing which of the other nodes reach
each other.  Nodes that nothing enters or nothing leaves are in no ring and
go.  Of the rest, nodes with few edges are bridged: their edges are replaced
by edges from each node before them to each node after them, never by more than
there were.  No two neighbours are bridged at once, so long chains and rings of
n nodes need about log n rounds.  What can't be bridged is a dense core, in
which the smallest reaching node spreads in few steps.  Once the network has
few edges, one task does the rest.  At the end the bridged nodes come back in
reverse order: one belongs to the ring that has a node before it and a node
after it.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regnest.session import discard, materialize, materialize_measured, settled

# Functions of this module run in executor Python workers; ship them by value so
# the workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Edges that one task may hold.
FEW_EDGES = 200_000


def _rings_in_memory(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """A ring for every node, named after one of its members: Kosaraju's two walks, along the edges and back."""
    after, before = defaultdict(list), defaultdict(list)
    for a, b in edges:
        after[a].append(b)
        before[b].append(a)
    seen, left = set(), []
    for start in list(after):
        path = [] if start in seen else [(start, iter(after[start]))]
        seen.add(start)
        while path:
            node, ways = path[-1]
            further = next((n for n in ways if n not in seen), None)
            if further is None:
                left.append(path.pop()[0])
            else:
                seen.add(further)
                path.append((further, iter(after.get(further, ()))))
    ring = {}
    for start in reversed(left):
        todo = [] if start in ring else [start]
        ring.setdefault(start, start)
        while todo:
            for node in before.get(todo.pop(), ()):
                if node not in ring:
                    ring[node] = start
                    todo.append(node)
    return ring


def _small_rings(edges: DataFrame) -> DataFrame:
    """``(node, ring)`` for the nodes of at most ``FEW_EDGES`` edges, in one task."""
    def walk(batches):
        ring = _rings_in_memory([pair for b in batches for pair in zip(b["src"].tolist(), b["dst"].tolist())])
        yield pd.DataFrame({"node": list(ring), "ring": list(ring.values())}, dtype="int64")

    return edges.select("src", "dst").coalesce(1).mapInPandas(walk, "node long, ring long")


def _spread_smallest(edges: DataFrame, start: str, end: str) -> tuple[DataFrame, str]:
    """``(node, least)``: the smallest node from which each node can be reached along ``start → end``."""
    spark = edges.sparkSession
    nodes = edges.select(F.col(start).alias("node")).unionByName(edges.select(F.col(end).alias("node"))).distinct()
    total = {"total": F.sum(F.col("least").cast("decimal(38,0)"))}
    labels, path, seen = materialize_measured(nodes.withColumn("least", F.col("node")), "rings", **total)
    while True:
        passed = edges.join(labels.withColumnRenamed("node", start), start).select(F.col(end).alias("node"), "least")
        lower, lower_path, now = materialize_measured(
            labels.unionByName(passed).groupBy("node").agg(F.min("least").alias("least")), "rings", **total)
        discard(spark, path)
        labels, path = lower, lower_path
        if now == seen:
            return labels, path
        seen = now


def _core_rings(edges: DataFrame) -> tuple[DataFrame, DataFrame, list[str]]:
    """Rings of the smallest node of each part of a dense core, and the edges that other rings may still use."""
    forward, forward_path = _spread_smallest(edges, "src", "dst")
    label = [forward.select(F.col("node").alias(end), F.col("least").alias(f"{end}_least")) for end in ("src", "dst")]
    inner = edges.join(label[0], "src").join(label[1], "dst").filter("src_least = dst_least").select("src", "dst")
    inner, inner_path = materialize(inner, "rings")
    backward, backward_path = _spread_smallest(inner, "dst", "src")
    found = forward.join(backward, ["node", "least"]).select("node", F.col("least").alias("ring"))
    done = found.select("node")
    rest = inner.join(done.withColumnRenamed("node", "src"), "src", "left_anti").join(
        done.withColumnRenamed("node", "dst"), "dst", "left_anti").select("src", "dst")
    return found, rest, [forward_path, inner_path, backward_path]


def _bridged(edges: DataFrame, turn: int) -> DataFrame:
    """``edges`` that may lie on a ring, with ``src_out`` and ``dst_out``: whether that node is bridged in this turn."""
    def order(node: str):
        return F.xxhash64(F.lit(turn), node)

    ends = edges.select(F.col("src").alias("node"), F.lit(0).alias("ins"), F.lit(1).alias("outs"), order("dst").alias("other"))
    ends = ends.unionByName(edges.select(
        F.col("dst").alias("node"), F.lit(1).alias("ins"), F.lit(0).alias("outs"), order("src").alias("other")))
    nodes = ends.groupBy("node").agg(F.sum("ins").alias("ins"), F.sum("outs").alias("outs"), F.min("other").alias("other"))
    inside = nodes.filter("ins > 0 and outs > 0").select(
        "node", ((F.col("ins") * F.col("outs") <= F.col("ins") + F.col("outs")) & (order("node") < F.col("other"))).alias("out"))
    return edges.join(inside.select(F.col("node").alias("src"), F.col("out").alias("src_out")), "src").join(
        inside.select(F.col("node").alias("dst"), F.col("out").alias("dst_out")), "dst")


def rings(edges: DataFrame, few: int = FEW_EDGES) -> DataFrame:
    """``(node, ring)`` for every node that reaches itself along ``src → dst``; ``ring`` is the smallest node of its ring.

    Nodes are whole numbers.  A node with an edge to itself is a ring of its own if it is in no larger one.
    One task finishes the search when at most ``few`` edges are left.
    """
    spark = edges.sparkSession
    edges, edges_path = materialize(edges.select("src", "dst").dropna().distinct(), "rings")
    between = F.col("src") != F.col("dst")
    rest, paths, layers = edges.filter(between), [edges_path], []
    found = spark.createDataFrame([], "node long, ring long")
    size = {"n": F.count(F.lit(1)), "bridged": F.count(F.when(F.col("src_out") | F.col("dst_out"), 1))}
    turn = 0
    while True:
        layer, path, seen = materialize_measured(_bridged(rest, turn), "rings", **size)
        paths.append(path)
        if seen["n"] <= few:
            found = found.unionByName(_small_rings(layer)) if seen["n"] else found
            break
        if seen["bridged"]:
            layers.append(layer)
            before = layer.filter("dst_out").select("src", F.col("dst").alias("through"))
            after = layer.filter("src_out").select(F.col("src").alias("through"), "dst")
            shrunk = layer.filter("not src_out and not dst_out").select("src", "dst").unionByName(
                before.join(after, "through").select("src", "dst")).filter(between).distinct()
        else:
            core, shrunk, core_paths = _core_rings(layer.select("src", "dst"))
            found, paths = found.unionByName(core), paths + core_paths
        rest, path = materialize(shrunk, "rings")
        paths.append(path)
        turn += 1
    for layer in reversed(layers):
        before = layer.filter("dst_out").select(F.col("dst").alias("node"), F.col("src").alias("other"))
        after = layer.filter("src_out").select(F.col("src").alias("node"), F.col("dst").alias("other"))
        sides = [side.join(found.withColumnRenamed("node", "other"), "other", "left").select(
            "node", F.coalesce("ring", "other").alias("ring")).distinct() for side in (before, after)]
        found, path = materialize(found.unionByName(sides[0].join(sides[1], ["node", "ring"])), "rings")
        paths.append(path)
    # A ring is named so far after a node that wasn't bridged, which may have no row of its own.
    members = found.unionByName(found.select(F.col("ring").alias("node"), "ring")).unionByName(
        edges.filter(~between).select(F.col("src").alias("node"), F.lit(None).cast("long").alias("ring")))
    members = members.groupBy("node").agg(F.coalesce(F.min("ring"), F.col("node")).alias("ring"))
    alone = edges.filter(~between).select(F.col("src").alias("node"), F.lit(True).alias("own"))
    named = members.groupBy("ring").agg(F.min("node").alias("least"), F.count("*").alias("size"))
    result = members.join(named, "ring").join(alone, "node", "left").filter("size > 1 or own").select(
        "node", F.col("least").alias("ring"))
    return settled(result, *paths)
