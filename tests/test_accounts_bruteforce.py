"""XBRL and accounts jobs against a plain-Python recomputation over the whole sf0.01 tables.

The recomputation walks each document with ``xml.dom.minidom`` and builds the
worklist, fetch choice and first-value rule with dictionaries, independently
of the Spark code path.
"""

import datetime as dt
import re
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow.parquet as pq
import pytest

from regnest.plans import accounts

XBRLI = "http://www.xbrl.org/2003/instance"
DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def _date(text):
    if text is None or not DATE.match(text[:10]):
        return None
    try:
        return dt.date.fromisoformat(text[:10])
    except ValueError:
        return None


def _text_before_first_child(el):
    parts = []
    for node in el.childNodes:
        if node.nodeType == node.ELEMENT_NODE:
            break
        if node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE):
            parts.append(node.data)
    return "".join(parts) if parts else None


def _child(el, name):
    for node in el.childNodes:
        if node.nodeType == node.ELEMENT_NODE and node.namespaceURI == XBRLI and node.localName == name:
            return node
    return None


def _parse(content):
    try:
        doc = minidom.parseString(content)
    except ExpatError:
        return "malformed", {}, []
    root = doc.documentElement
    contexts = {}
    for ctx in root.childNodes:
        if ctx.nodeType != ctx.ELEMENT_NODE or ctx.namespaceURI != XBRLI or ctx.localName != "context":
            continue
        entity, period = _child(ctx, "entity"), _child(ctx, "period")
        if entity is None or period is None:
            return "bad_context", {}, []
        ident = _child(entity, "identifier")
        values = {}
        for name in ("startDate", "endDate", "instant"):
            node = _child(period, name)
            values[name] = "" if node is None else _text_before_first_child(node)
        contexts.pop(ctx.getAttribute("id"), None)
        contexts[ctx.getAttribute("id")] = ("" if ident is None else _text_before_first_child(ident), values)
    facts = []
    for el in root.getElementsByTagName("*"):
        if el.hasAttribute("contextRef"):
            facts.append((el.localName, _text_before_first_child(el), el.getAttribute("contextRef")))
    return None, contexts, facts


@pytest.fixture(scope="module")
def store(data_dir):
    docs = pq.read_table(f"{data_dir}/sf0.01/xbrl_documents.parquet").to_pylist()
    latest, urls = {}, set()
    for d in docs:
        urls.add(d["url"])
        if d["content"] and (d["url"] not in latest or d["fetched_at"] > latest[d["url"]]["fetched_at"]):
            latest[d["url"]] = d
    parsed = {u: _parse(d["content"]) for u, d in latest.items()}
    return urls, latest, parsed


def test_rejects(spark, data_dir, store):
    urls, latest, parsed = store
    want = {(u, "missing") for u in urls if u not in latest}
    want |= {(u, p[0]) for u, p in parsed.items() if p[0]}
    got = {(r.url, r.reason) for r in accounts.xbrl_rejects(spark, f"{data_dir}/sf0.01").collect()}
    assert got == want


def test_facts_with_contexts(spark, data_dir, store):
    _, _, parsed = store
    want = set()
    for url, (reason, contexts, facts) in parsed.items():
        for pos, (tag, value, ref) in enumerate(facts):
            ctx = contexts.get(ref)
            ident, per = (ctx if ctx else (None, {"startDate": None, "endDate": None, "instant": None}))
            want.add((url, pos, tag, value, ref, ident, per["startDate"], per["endDate"], per["instant"]))
    got = {(r.url, r.fact_pos, r.tag, r.value, r.contextRef, r.identifier, r.start_date, r.end_date, r.instant)
           for r in accounts.xbrl_facts(spark, f"{data_dir}/sf0.01").collect()}
    assert got == want


def test_accounts_first_values(spark, data_dir, store):
    _, _, parsed = store
    hits = pq.read_table(f"{data_dir}/sf0.01/filing_hits.parquet").to_pylist()
    work = {}
    for row_pos, h in enumerate(hits):
        per = ((h["_source"] or {}).get("regnskab") or {}).get("regnskabsperiode") or {}
        end = _date(per.get("slutDato"))
        if end is None or h["_source"].get("dokumenter") is None:
            continue
        url, found = None, False
        for m in h["_source"]["dokumenter"]:
            m = dict(m)
            kind = m.get("dokumentType", "UNKNOWN") if "dokumentType" in m else "UNKNOWN"
            if m.get("dokumentMimeType") == "application/xml" and kind == "AARSRAPPORT":
                url, found = (m["dokumentUrl"] if "dokumentUrl" in m else ""), True
        if found and url is not None:
            key = (end.year, url)
            work[key] = min(work.get(key, row_pos), row_pos)
    best = {}
    for (year, url), order in work.items():
        if url not in parsed or parsed[url][0]:
            continue
        _, contexts, facts = parsed[url]
        for pos, (tag, value, ref) in enumerate(facts):
            ctx = contexts.get(ref)
            if ctx is None or ctx[0] is None or value is None:
                continue
            years = {d.year for d in (_date((ctx[1]["endDate"] or "").strip()), _date((ctx[1]["instant"] or "").strip())) if d}
            if year not in years:
                continue
            key = (year, ctx[0], tag.strip())
            if key not in best or (order, pos) < best[key][0]:
                best[key] = ((order, pos), value)
    want = {(y, i, t, v) for (y, i, t), (_, v) in best.items()}
    got = {(r.Year, r.identifier, r.tag, r.value) for r in accounts.accounts_wide(spark, f"{data_dir}/sf0.01").collect()}
    assert got == want


def _facts(parsed):
    for url, (reason, contexts, facts) in parsed.items():
        for pos, (tag, value, ref) in enumerate(facts):
            ctx = contexts.get(ref)
            yield url, pos, tag, value, ref, ctx


def test_contexts(spark, data_dir, store):
    _, _, parsed = store
    want = {(u, cid, ident, per["startDate"], per["endDate"], per["instant"])
            for u, (reason, contexts, _) in parsed.items() for cid, (ident, per) in contexts.items()}
    got = {tuple(r) for r in accounts.xbrl_contexts(spark, f"{data_dir}/sf0.01").collect()}
    assert got == want


def test_facts_in_2020(spark, data_dir, store):
    _, _, parsed = store
    want = set()
    for url, pos, tag, value, ref, ctx in _facts(parsed):
        if ctx is None:
            continue
        years = {d.year for d in (_date((ctx[1]["endDate"] or "").strip()), _date((ctx[1]["instant"] or "").strip())) if d}
        if 2020 in years:
            want.add((2020, url, pos, tag.strip(), value, ref, ctx[0]))
    got = {tuple(r) for r in accounts.facts_in_year(spark, f"{data_dir}/sf0.01", 2020).collect()}
    assert got == want


def test_conflicts_and_balance_sheets(spark, data_dir, store):
    _, _, parsed = store
    groups, sheets = {}, {}
    for url, pos, tag, value, ref, ctx in _facts(parsed):
        if value is not None:
            groups.setdefault((url, tag, ref), []).append((value.strip(), ctx[0] if ctx else None))
        if ctx and ctx[1]["instant"] and tag in ("Assets", "LiabilitiesAndEquity") and value is not None:
            sheets.setdefault((url, ref), {}).setdefault(tag, value.strip())
            sheets[(url, ref)]["_ctx"] = ctx
    want = {(u, t, r, vals[0][1], len({v for v, _ in vals}), len(vals))
            for (u, t, r), vals in groups.items() if len({v for v, _ in vals}) >= 2}
    got = {tuple(r) for r in accounts.conflicting_xbrl_facts(spark, f"{data_dir}/sf0.01").collect()}
    assert got == want
    number = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?$")
    want_sheets = set()
    for (u, r), vals in sheets.items():
        a, le = vals.get("Assets"), vals.get("LiabilitiesAndEquity")
        if a and le and number.match(a) and number.match(le):
            from decimal import Decimal

            if Decimal(a) != Decimal(le):
                want_sheets.add((u, r, Decimal(a) - Decimal(le)))
    got_sheets = {(x.url, x.contextRef, x.difference) for x in accounts.balance_sheet_mismatch(spark, f"{data_dir}/sf0.01").collect()}
    assert got_sheets == want_sheets
