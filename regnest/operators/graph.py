"""Iterative graph jobs on edge DataFrames: connected components and upward reachability.

Both loops are plain joins and aggregations per round.  Each round's state is
written once as a Parquet table in the shared checkpoint folder, so the plan
does not grow with the number of rounds, each round is computed once, and a
lost executor only recomputes the current round.
The loops stop when a round changes nothing; the driver only sees one count
per round.  A hub node (one participant on a third of all boards) makes one
join key hot; AQE's skew-join splitting handles that partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regnest.operators.rings import rings
from regnest.session import discard, materialize, materialize_measured, settled

#: Rounds after which ``ultimate_ancestors`` looks for rings; by then it covers paths of 32 steps.
ROUNDS_BEFORE_RINGS = 5


def _symmetric(pairs: DataFrame) -> DataFrame:
    """Both directions of each edge, without self loops or repeats."""
    both = pairs.select("src", "dst").unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.filter(F.col("src") != F.col("dst")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest node of its neighbourhood.

    The minimum is a grouped aggregate (combined map-side) joined back, not a
    window, so a hub node's edges are never gathered into one task; AQE splits
    the hub's side of the join if it is skewed.
    """
    lowest = edges.groupBy("src").agg(F.min("dst").alias("m")).select("src", F.least("src", "m").alias("m"))
    out = edges.join(lowest, "src").filter(F.col("dst") > F.col("src")).select(
        F.col("dst").alias("src"), F.col("m").alias("dst")
    )
    return _symmetric(out)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    lower = edges.filter(F.col("dst") < F.col("src"))
    lowest = lower.groupBy("src").agg(F.min("dst").alias("m"))
    out = lower.join(lowest, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst")).unionByName(
        lowest.select("src", F.col("m").alias("dst"))
    )
    return _symmetric(out)


def _fingerprint() -> dict:
    """Edge count and an order-free hash sum, observed while a round is written."""
    return {"n": F.count(F.lit(1)), "h": F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))}


def _same_edges(a: DataFrame, b: DataFrame) -> bool:
    return a.join(b, ["src", "dst"], "left_anti").limit(1).count() == 0 and b.join(
        a, ["src", "dst"], "left_anti"
    ).limit(1).count() == 0


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)``: the smallest node id of each node's connected component.

    ``nodes`` has a ``node`` column and ``edges`` ``src, dst`` (undirected).
    Alternating large-star and small-star rounds (Kiveris et al., 2014) turn
    every component into a star around its smallest node in O(log² n) rounds;
    each round is two aggregations and two joins over the edge list, and no
    node's neighbourhood is ever gathered into one place.  Rounds go on until
    one changes nothing.
    """
    spark = nodes.sparkSession
    current, path, seen = materialize_measured(_symmetric(edges), "components", **_fingerprint())
    done = seen["n"] == 0
    while not done:
        nxt, nxt_path, mark = materialize_measured(_small_star(_large_star(current)), "components", **_fingerprint())
        done = mark == seen and _same_edges(nxt, current)
        discard(spark, path)
        current, path, seen = nxt, nxt_path, mark
    centre = current.groupBy("src").agg(F.min("dst").alias("m")).select(
        F.col("src").alias("node"), F.least("src", "m").alias("component")
    )
    labelled = nodes.select("node").distinct().join(centre, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
    return settled(labelled, path)


def outside_parents(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Distinct ``(ring, parent)``: the parents of each ring's members that are not in the ring themselves.

    ``members`` has ``node, ring`` and ``edges`` ``child, parent``.
    """
    above = members.select(F.col("node").alias("child"), "ring").join(edges, "child").select("ring", "parent")
    return above.distinct().join(members.select(F.col("node").alias("parent"), "ring"), ["ring", "parent"], "left_anti")


def ultimate_ancestors(edges: DataFrame) -> DataFrame:
    """``(start, ultimate, depth)`` following ``child → parent`` edges upward.

    ``edges`` has ``child, parent``.  Every node with at least one parent is a
    start; a reachable node without parents is an ultimate ancestor, reported
    once with its shortest distance.  A node that is its own parent has a parent,
    so it is never ultimate.  A start that reaches no such node (only cycles)
    gets one row with null ``ultimate`` and ``depth``.  Every round joins the
    reached pairs with each other and so doubles the length of the paths they
    cover; the walk ends when a round reaches no new pair, however long the
    chains are and whatever cycles they hold.  Where paths are long, rings that
    nothing outside owns are left out first: they lead nowhere, and all pairs of
    their members would be reached.
    """
    up, up_path = materialize(edges.select("child", "parent").distinct(), "owners")
    count = {"n": F.count(F.lit(1))}
    reached, path, size = materialize_measured(
        up.select(F.col("child").alias("start"), F.col("parent").alias("node"), F.lit(1).alias("depth")),
        "owners", **count,
    )
    before, rounds = 0, 0
    while size["n"] > before:
        if rounds == ROUNDS_BEFORE_RINGS:
            members = rings(up.select(F.col("child").alias("src"), F.col("parent").alias("dst")))
            owned = outside_parents(members, up).select("ring").distinct()
            closed = members.join(owned, "ring", "left_anti").select(F.col("node").alias("start"))
            open_paths, open_path, size = materialize_measured(reached.join(closed, "start", "left_anti"), "owners", **count)
            discard(up.sparkSession, path)
            reached, path = open_paths, open_path
        rounds += 1
        further = reached.join(reached.select(
            F.col("start").alias("node"), F.col("node").alias("next"), F.col("depth").alias("more")), "node"
        ).select("start", F.col("next").alias("node"), (F.col("depth") + F.col("more")).alias("depth"))
        longer, longer_path, grown = materialize_measured(
            reached.unionByName(further).groupBy("start", "node").agg(F.min("depth").alias("depth")), "owners", **count,
        )
        discard(up.sparkSession, path)
        before, reached, path, size = size["n"], longer, longer_path, grown
    has_parent = up.select(F.col("child").alias("node")).distinct()
    ultimate = reached.join(has_parent, "node", "left_anti").select("start", F.col("node").alias("ultimate"), "depth")
    starts = up.select(F.col("child").alias("start")).distinct()
    stuck = starts.join(ultimate.select("start").distinct(), "start", "left_anti").select(
        "start", F.lit(None).cast(up.schema["parent"].dataType).alias("ultimate"), F.lit(None).cast("int").alias("depth")
    )
    return settled(ultimate.unionByName(stuck), up_path, path)
