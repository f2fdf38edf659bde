"""The vector join against all pairs."""

import numpy as np

from regnest.llm import similar_vectors


def test_groups_equal_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(0)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(size=4)], i % 3) for i in range(150)]
    rows += [(len(rows) + i, rows[5][1], rows[5][2]) for i in range(5)]
    rows += [(200, None, 1), (201, [], 1), (202, [0.0] * 4, 1), (203, [1.0, None, 0.0, 0.0], 1), (204, [float("nan")] * 4, 1),
             (205, [1.0, 0.0, 0.0, 0.0], None), (206, [1.0, 2.0], 1), (207, [1.0, 2.0], 1)]
    links = {i: set() for i, *_ in rows}
    sound = [(i, np.array(v, float), label) for i, v, label in rows
             if v and label is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    for i, v, a in sound:
        for j, w, b in sound:
            if i != j and a == b and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93:
                links[i].add(j)
    group = {i: i for i in links}
    for _ in rows:
        for i, others in links.items():
            group[i] = min(group[i], *(group[j] for j in others), i)
    monkeypatch.setattr(similar_vectors, "BLOCK", 16)
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    got = {tuple(r) for r in similar_vectors.similar_vectors(table).collect()}
    assert got == {(i, len(links[i]), group[i], group[i] == i) for i in links}
    assert similar_vectors.similar_vectors(table.limit(0)).count() == 0
