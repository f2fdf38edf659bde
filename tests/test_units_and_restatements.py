"""Units and dimensions of facts, and figures that the next year's report states again."""

import datetime as dt
from decimal import Decimal

import pytest

from regnest.operators.xbrl import parse_document
from regnest.plans import accounts

from helpers import documents_df, filing_hits_df

HEAD = b"""<i:xbrl xmlns:i="http://www.xbrl.org/2003/instance" xmlns:d="http://xbrl.org/2006/xbrldi" xmlns:f="http://xbrl.example/fsa">"""


def test_units_and_dimensions():
    body = HEAD + b"""
      <i:context id="all"><i:entity><i:identifier>1</i:identifier></i:entity><i:period><i:instant>2020-12-31</i:instant></i:period></i:context>
      <i:context id="part"><i:entity><i:identifier>1</i:identifier><i:segment>
          <d:typedMember dimension=" f:Site "><f:site> Aarhus <f:b>C</f:b></f:site></d:typedMember>
          <d:explicitMember dimension="f:Axis"> f:North </d:explicitMember></i:segment></i:entity>
        <i:period><i:instant>2020-12-31</i:instant></i:period>
        <i:scenario><d:explicitMember dimension="f:Axis">f:East</d:explicitMember></i:scenario></i:context>
      <i:unit id="kr"><i:measure> iso4217:DKK </i:measure></i:unit>
      <i:unit id="m2"><i:measure>m</i:measure><i:measure>m</i:measure></i:unit>
      <i:unit id="each"><i:divide><i:unitNumerator><i:measure>iso4217:DKK</i:measure></i:unitNumerator>
        <i:unitDenominator><i:measure>f:share</i:measure><i:measure>f:day</i:measure></i:unitDenominator></i:divide></i:unit>
      <i:unit id="twice"><i:measure>old</i:measure></i:unit><i:unit id="twice"><i:measure>new</i:measure></i:unit><i:unit id="none"/>
      <f:A contextRef="all" unitRef="kr">1</f:A><f:A contextRef="part" unitRef="m2">1</f:A><f:A contextRef="part" unitRef="each">1</f:A>
      <f:A contextRef="gone" unitRef="twice">1</f:A><f:A contextRef="all" unitRef="none">1</f:A><f:A contextRef="all" unitRef="?">1</f:A>
      <f:A contextRef="all">1</f:A></i:xbrl>"""
    facts = [r for r in parse_document("u", body, detailed=True) if r["kind"] == "fact"]
    assert [f["unit"] for f in facts] == ["iso4217:DKK", "m*m", "iso4217:DKK/f:share*f:day", "new", None, None, None]
    members = [("f:Axis", "f:East"), ("f:Axis", "f:North"), ("f:Site", "Aarhus C")]
    assert [None if f["dimensions"] is None else [(d["dimension"], d["member"]) for d in f["dimensions"]] for f in facts] == [
        [], members, members, None, [], [], []]


def test_detailed_facts_are_the_facts(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    detailed = accounts.xbrl_units_and_dimensions(spark, base)
    assert detailed.filter("size(dimensions) > 0 AND unit IS NOT NULL").count() > 0
    plain = accounts.xbrl_facts(spark, base)
    assert detailed.select(plain.columns).exceptAll(plain).count() == 0 and detailed.count() == plain.count()


def report(identifier, figures):
    """A report with figures ``(tag, instant, value, decimals, unit, context extra)``."""
    out = [HEAD.decode(), '<i:unit id="kr"><i:measure>DKK</i:measure></i:unit>']
    for n, (tag, instant, value, decimals, unit, member) in enumerate(figures):
        segment = f'<i:segment><d:explicitMember dimension="f:Axis">{member}</d:explicitMember></i:segment>' if member else ""
        out.append(f'<i:context id="c{n}"><i:entity><i:identifier>{identifier}</i:identifier>{segment}</i:entity>'
                   f'<i:period><i:instant>{instant}</i:instant></i:period></i:context>'
                   f'<f:{tag} contextRef="c{n}" unitRef="{unit}" decimals="{decimals}">{value}</f:{tag}>')
    return ("".join(out) + "</i:xbrl>").encode()


def test_changed_and_rounded_figures_differ(spark, scratch):
    now, before = "2020-12-31", "2019-12-31"
    documents = documents_df(spark, [(url, dt.datetime(2021, 1, 1), 200, body) for url, body in [
        ("first", report(" 7 ", [
            ("Assets", before, "1234567", "0", "kr", None), ("Equity", before, "500", "0", "kr", None), ("Cash", before, "10.5", "INF", "kr", None),
            ("Debt", before, "1", "0", "kr", "f:North"), ("Debt", before, "2", "0", "kr", None), ("Debt", before, "99", "0", "kr", None),
            ("Staff", before, "5", "0", "?", None), ("Name", before, "ACME", "0", "kr", None), ("Gone", before, "3", "0", "kr", None)])),
        ("second", report("7", [
            ("Assets", before, "1235000", "-3", "kr", None), ("Equity", before, " 501.6 ", "0", "kr", None), ("Cash", before, "10.500001", "x", "kr", None),
            ("Debt", before, "2", "0", "kr", None), ("Staff", before, "6", "0", "?", None), ("Assets", now, "9", "0", "kr", None)])),
        ("other", report("8", [("Assets", before, "1", "0", "kr", None)]))]])
    hits = filing_hits_df(spark, [{"_id": url, "_source": {"cvrNummer": 7, "regnskab": {"regnskabsperiode": {
        "startDato": end[:4] + "-01-01", "slutDato": end}}, "dokumenter": [
            {"dokumentType": "AARSRAPPORT", "dokumentMimeType": "application/xml", "dokumentUrl": url}]}}
        for url, end in (("first", before), ("second", now), ("other", now))])
    hits.coalesce(1).write.parquet(f"{scratch}/filing_hits.parquet")
    documents.write.parquet(f"{scratch}/xbrl_documents.parquet")
    got = {(r.Year, r.identifier, r.tag): (r.reported, r.restated, r.difference, r.changed)
           for r in accounts.restated_figures(spark, scratch, 2018, 2020).collect()}
    assert got == {
        (2019, "7", "Assets"): (1234567, 1235000, 433, False),
        (2019, "7", "Equity"): (500, Decimal("501.6"), Decimal("1.6"), True),
        (2019, "7", "Cash"): (Decimal("10.5"), Decimal("10.500001"), Decimal("0.000001"), True),
        (2019, "7", "Debt"): (2, 2, 0, False),
    }
    with pytest.raises(ValueError):
        accounts.restated_figures(spark, scratch, 2021, 2020)


def test_restatements_exist_in_the_whole_table(spark, data_dir):
    rows = accounts.restated_figures(spark, f"{data_dir}/sf0.01").collect()
    assert len(rows) == len({tuple(r)[:7] for r in rows}) > 100
    assert all(r.difference == r.restated - r.reported for r in rows)
