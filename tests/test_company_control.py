"""Control of companies on hand-made ownership networks, and on whole tables against a plain fixed point."""

from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from regnest.operators.holdings import controlled_companies, holdings
from regnest.operators.versions import latest_versions
from regnest.plans import companies, graphs
from regnest.sources.pages import company_hits

from helpers import page_body, pages_df, period

SCHEMA = "holder long, cvrNummer long, unit long, share decimal(38,18)"


def plain(rows):
    """``{(holder, company): (votes, direct)}`` by adding votes company by company."""
    direct, units = defaultdict(Fraction), {}
    for holder, cvr, unit, share in rows:
        direct[holder, cvr] += Fraction(share)
        units[cvr] = unit
    out = {}
    for holder in {h for h, _ in direct}:
        own = set()
        while True:
            team = {holder} | {units[c] for c in own}
            votes = {c: sum(direct.get((t, c), 0) for t in team) for c in units if units[c] != holder}
            now = {c for c, v in votes.items() if v > Fraction(1, 2)}
            if now == own:
                break
            own = now
        out |= {(holder, c): (votes[c], direct.get((holder, c), 0)) for c in own}
    return out


def chain(n):
    return [(1000 + i, i + 1, 1001 + i, "0.6") for i in range(n)]


@pytest.mark.parametrize("rows", [
    # A pyramid: 1 controls 11 and 12 outright, and 13 only through both; 14 hangs on 13.
    [(1, 1, 11, "0.51"), (1, 2, 12, "0.7"), (11, 3, 13, "0.3"), (12, 3, 13, "0.21"), (13, 4, 14, "0.5"), (1, 4, 14, "0.000000000001")],
    # Exactly half is not control; repeated values add up.
    [(1, 1, 11, "0.5"), (2, 2, 12, "0.25"), (2, 2, 12, "0.25"), (2, 2, 12, "0.01")],
    # Two companies hold each other, one holds itself, and a person holds part of one of them.
    [(11, 2, 12, "0.6"), (12, 1, 11, "0.6"), (1, 1, 11, "0.4"), (13, 3, 13, "0.3"), (1, 3, 13, "0.6"), (14, 4, 14, "0.9")],
    # A company without a unit number can be controlled but holds nothing.
    [(1, 1, None, "0.8"), (1, 2, 12, "0.2")],
], ids=["pyramid", "halves", "cross-holdings", "no-unit"])
def test_small_networks(spark, rows):
    table = spark.createDataFrame([(*r[:3], Decimal(r[3])) for r in rows], SCHEMA).groupBy("holder", "cvrNummer", "unit").agg(
        F.sum("share").alias("share"))
    got = {(r.holder, r.cvrNummer): (Fraction(r.votes), Fraction(r.direct_votes)) for r in controlled_companies(table).collect()}
    assert got == plain(rows)


def test_long_chain(spark):
    table = spark.createDataFrame(chain(130), "holder long, cvrNummer long, unit long, share string").withColumn(
        "share", F.col("share").cast("decimal(38,18)"))
    assert controlled_companies(table).count() == 130 * 131 // 2


def test_votes_count_only_on_their_days(spark):
    def relation(holder, *values, main="REGISTER", kind="EJERANDEL_STEMMERET_PROCENT"):
        return {"deltager": {"enhedsNummer": holder}, "organisationer": [{"hovedtype": main, "medlemsData": [{"attributter": [
            {"type": kind, "vaerdier": [{"vaerdi": v, "periode": period(a, b)} for v, a, b in values]}]}]}]}

    company = {"cvrNummer": 7, "enhedsNummer": 70, "sidstOpdateret": "2024-01-01", "deltagerRelation": [
        relation(1, ("0.2", "2020-01-01", None), ("0.3", "2020-01-01", "2023-12-31"), ("0.9", "2024-01-01", None)),
        relation(1, ("0.125", "2020-01-01", None)),
        relation(2, ("0.4", "2020-01-01", "2023-12-30"), ("0.4", None, None), ("40%", "2020-01-01", None), ("-1", "2020-01-01", None)),
        relation(3, ("0.9", "2020-01-01", None), main="LEDELSE"), relation(4, ("0.9", "2020-01-01", None), kind="EJERANDEL_PROCENT"),
        relation(None, ("0.9", "2020-01-01", None)), {"deltager": None}, {"deltager": {"enhedsNummer": 5}, "organisationer": None}]}
    latest = latest_versions(company_hits(pages_df(spark, [page_body([company])]), fields=("deltagerRelation",)))
    got = holdings(latest, "EJERANDEL_STEMMERET_PROCENT", F.to_date(F.lit("2023-12-31"))).collect()
    assert [(r.holder, r.cvrNummer, r.unit, float(r.share)) for r in got] == [(1, 7, 70, 0.625)]


def test_whole_table_equals_plain_fixed_point(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    latest = companies.latest_companies(spark, base, ("deltagerRelation",))
    rows = [tuple(r) for r in holdings(latest, "EJERANDEL_STEMMERET_PROCENT", F.to_date(F.lit("2023-12-31"))).collect()]
    want = {k: (float(a), float(b)) for k, (a, b) in plain(rows).items()}
    assert want and {(r[0], r[1]): (r[2], r[3]) for r in graphs.company_control(spark, base).collect()} == want
