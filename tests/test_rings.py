import random

from regnest.operators.graph import ultimate_ancestors
from regnest.operators.rings import rings
from regnest.plans.graphs import ownership_rings, ultimate_owners
from helpers import page_body, pages_df


def _rings_brute(edges):
    after = {}
    for a, b in edges:
        after.setdefault(a, set()).add(b)

    def reached(node):
        seen, todo = set(), list(after.get(node, ()))
        while todo:
            n = todo.pop()
            if n not in seen:
                seen.add(n)
                todo += after.get(n, ())
        return seen

    reach = {n: reached(n) for n in after}
    return {n: min(m for m in reach[n] if n in reach.get(m, ())) for n in after if n in reach[n]}


def _rings(spark, edges, **settings):
    rows = rings(spark.createDataFrame(edges, "src bigint, dst bigint"), **settings).collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.ring for r in rows}


def test_rings_match_plain_reachability(spark):
    rng = random.Random(5)
    sparse = [(rng.randrange(60), rng.randrange(60)) for _ in range(75)]
    dense = [(100 + rng.randrange(25), 100 + rng.randrange(25)) for _ in range(120)]
    # Two dense groups, joined one way only; a chain; a company that owns itself; repeated and missing edges.
    two = [(base + a, base + b) for base in (200, 210) for a in range(6) for b in range(6) if a != b] + [(203, 214)]
    edges = sparse + dense + two + [(i, i + 1) for i in range(300, 330)] + [(400, 400), (400, 401), (401, 400), (500, 500)]
    for few in (0, 200_000):  # by bridging alone, and in one task
        assert _rings(spark, edges * 2 + [(None, 1), (1, None)], few=few) == _rings_brute(edges)
    assert _rings(spark, []) == {}


def test_a_ring_of_ten_thousand_companies_has_no_ultimate_owner(spark):
    n = 10_000
    edges = [(i, (i + 1) % n) for i in range(n)] + [(n, 0)]
    found = ultimate_ancestors(spark.createDataFrame(edges, "child bigint, parent bigint"))
    assert found.filter("ultimate is null and depth is null").count() == found.count() == n + 1


def test_ownership_rings_of_companies(spark, scratch):
    def company(cvr, *owners, kind="REGISTER"):
        return {"cvrNummer": cvr, "enhedsNummer": cvr + 1000, "sidstOpdateret": "2021-01-01T00:00:00Z", "deltagerRelation": [
            {"deltager": {"enhedsNummer": o + 1000, "enhedstype": "VIRKSOMHED", "forretningsnoegle": o},
             "organisationer": [{"hovedtype": kind}]} for o in owners]}

    # 1, 2 and 3 own each other, and 8 and 9 own into them; 4 owns itself; 5 and 6 only manage each other.
    companies = [company(1, 2, 8), company(2, 3, 8, 9), company(3, 1), company(4, 4, 4), company(5, 6, kind="LEDELSE"),
                 company(6, 5), company(7, 1)]
    pages_df(spark, [page_body(companies)]).write.parquet(f"{scratch}/company_pages.parquet")
    assert {tuple(r) for r in ownership_rings(spark, scratch).collect()} == {
        (1, 1, 3, 2), (2, 1, 3, 2), (3, 1, 3, 2), (4, 4, 1, 0)}
    assert (4, None, None) in {tuple(r) for r in ultimate_owners(spark, scratch).collect()}
