"""Searches over vectors of whole numbers, against all products."""

import random

import numpy as np
import pytest

from regnest.llm import hard_negatives, metric_tree

SCHEMA = "vec_id bigint, embedding array<bigint>, label int, score string"


def rows_with_odd_ones():
    """Vectors with many ties, copies, zeros, short ones, nulls and a label that most of them have."""
    rng = np.random.default_rng(3)
    rows = [(i, rng.integers(-6, 7, 4).tolist(), int(rng.choice([1, 1, 1, 2, 3]))) for i in range(240)]
    rows += [(300 + i, rows[5][1], 1 + i % 2) for i in range(30)]
    rows += [(400, [0, 0, 0, 0], 1), (401, [], 2), (405, [3, -2], 2)]
    odd = [(410, None, 1), (411, [1, None, 2, 3], 1), (None, [1, 2, 3, 4], 2)]
    random.Random(1).shuffle(rows)
    return rows, [(*r, "x") for r in [*rows, *odd, (415, [9, 9, 9, 9], None)]]


def products(rows):
    ids, labels = (np.array([r[i] for r in rows]) for i in (0, 2))
    vectors = np.array([[*r[1], *[0] * (4 - len(r[1]))] for r in rows])
    for i in np.flatnonzero(ids % 5 == 0):
        scores = vectors @ vectors[i]
        yield i, ids, labels, scores, [j for j in np.lexsort((ids, -scores)) if j != i]


@pytest.mark.parametrize("size", [16, 10_000])
def test_tree_search_finds_the_greatest_products(spark, monkeypatch, size):
    for name in ("TREE", "QUERIES"):
        monkeypatch.setattr(metric_tree, name, size)
    rows, table = rows_with_odd_ones()
    rows.append((415, [9, 9, 9, 9], 0))  # the search needs no label
    want = {(int(ids[i]), rank, int(ids[j]), int(scores[j]))
            for i, ids, _, scores, order in products(rows) for rank, j in enumerate(order[:3], 1)}
    vectors = spark.createDataFrame(table, SCHEMA)
    got = [tuple(r) for r in metric_tree.greatest_products(vectors, vectors.filter("vec_id % 5 = 0"), k=3).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    few = vectors.filter("vec_id IN (400, 401)")
    assert {tuple(r) for r in metric_tree.greatest_products(few, few).collect()} == {(400, 1, 401, 0), (401, 1, 400, 0)}
    assert metric_tree.greatest_products(vectors.limit(0), vectors).count() == 0
    assert metric_tree.greatest_products(vectors, vectors.limit(0)).count() == 0


def test_pages_bound_their_vectors(monkeypatch):
    """Stored distances and radii hold for every entry, and small pages find what a scan finds."""
    monkeypatch.setattr(metric_tree, "PAGE", 8)
    rng = np.random.default_rng(5)
    rows = rng.integers(-50, 50, (500, 6)).astype(float)
    length = float(np.sqrt((rows ** 2).sum(axis=1).max()))
    points = metric_tree.lifted(rows, length)
    pages = metric_tree.grow(np.arange(500), points)

    def below(number):
        page = pages[number]
        return page.items.tolist() if page.leaf else [x for child in page.items for x in below(child)]

    assert sorted(below(0)) == list(range(500))
    for page in pages:
        for item, centre, radius in zip(page.items, page.centres, page.radii, strict=True):
            if not page.leaf:
                assert metric_tree.distances(points[below(item)], centre).max() <= radius + 1e-9
    for query in rows[:40]:
        ids, scores = metric_tree.search(
            dict(enumerate(pages)), np.append(query, 0), 7, float(query @ query) + length ** 2, float("inf"))
        want = np.lexsort((np.arange(500), -(rows @ query)))[:7]
        assert ids.tolist() == want.tolist() and scores.tolist() == (rows @ query)[want].tolist()


@pytest.mark.parametrize("size", [16, 10_000])
def test_mined_negatives_equal_those_of_all_products(spark, monkeypatch, size):
    for name in ("BLOCK", "ANCHORS", "MEMBERS", "STEP"):
        monkeypatch.setattr(hard_negatives, name, size)
    rows, table = rows_with_odd_ones()
    want = set()
    for i, ids, labels, scores, order in products(rows):
        for p in [j for j in order if labels[j] == labels[i]][:2]:
            fits = [j for j in order if labels[j] != labels[i] and 30 * scores[p] <= 100 * scores[j] <= 90 * scores[p]]
            want |= {(int(ids[i]), int(ids[p]), rank, int(ids[j]), int(scores[p]), int(scores[j]))
                     for rank, j in enumerate(fits[:4], 1)}
    vectors = spark.createDataFrame(table, SCHEMA)
    anchors = vectors.filter("vec_id % 5 = 0")
    got = [tuple(r) for r in hard_negatives.hard_negatives(vectors, anchors, positives=2, negatives=4).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert hard_negatives.hard_negatives(vectors.limit(0), anchors).count() == 0
    assert hard_negatives.hard_negatives(vectors, vectors.limit(0)).count() == 0
