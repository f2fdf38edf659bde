import random

from regnest.operators.graph import connected_components, ultimate_ancestors


def _components_brute(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = list(range(1, 120))
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)] + [(i, i + 1) for i in range(200, 230)]
    nodes += list(range(200, 231))
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node bigint"),
        spark.createDataFrame(edges, "src bigint, dst bigint"),
    )
    assert {r.node: r.component for r in got.collect()} == _components_brute(nodes, edges)


def _owners(spark, edges):
    return {(r.start, r.ultimate, r.depth) for r in ultimate_ancestors(
        spark.createDataFrame(edges, "child bigint, parent bigint")).collect()}


def test_ultimate_owners_of_small_networks(spark):
    # 8 owns itself only; 14 owns itself and belongs to 15; 9, 10 and 11 own each other, and 12 owns 11.
    edges = [(1, 2), (2, 3), (1, 3), (4, 5), (5, 4), (6, 4), (6, 7), (8, 8), (13, 8), (14, 14), (14, 15),
             (9, 10), (10, 11), (11, 9), (11, 12)]
    assert _owners(spark, edges) == {
        (1, 3, 1), (2, 3, 1), (4, None, None), (5, None, None), (6, 7, 1), (8, None, None), (13, None, None),
        (14, 15, 1), (9, 12, 3), (10, 12, 2), (11, 12, 1),
    }


def test_chains_of_any_length_end(spark):
    found = _owners(spark, [(i, i + 1) for i in range(130)])
    assert found == {(i, 130, 130 - i) for i in range(130)}
