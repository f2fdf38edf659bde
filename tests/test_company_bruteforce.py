"""Company jobs against plain-Python recomputations over the whole sf0.01 pages."""

import datetime as dt
import json
import re
import unicodedata

import pyarrow.parquet as pq
import pytest

from regnest.plans import companies, extracts, register

DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def _date(text):
    if not isinstance(text, str) or not DATE.match(text[:10]):
        return None
    try:
        return dt.date.fromisoformat(text[:10])
    except ValueError:
        return None


@pytest.fixture(scope="module")
def hits(data_dir):
    out = []
    for page in pq.read_table(f"{data_dir}/sf0.01/company_pages.parquet").to_pylist():
        try:
            body = json.loads(page["body"])
        except ValueError:
            continue
        items = (body.get("hits") or {}).get("hits") if isinstance(body, dict) else None
        if not isinstance(items, list):
            continue
        for pos, hit in enumerate(items):
            out.append((page, pos, hit))
    return out


def _instant(text):
    if not isinstance(text, str):
        return None
    try:
        return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(dt.timezone.utc)
    except ValueError:
        return None


@pytest.fixture(scope="module")
def latest(hits):
    best = {}
    for page, pos, hit in hits:
        c = hit["_source"]["Vrvirksomhed"]
        if c.get("cvrNummer") is None:
            continue
        t = _instant(c.get("sidstOpdateret"))
        key = (t is not None, t or dt.datetime.min.replace(tzinfo=dt.timezone.utc), page["fetched_at"], page["page_id"], -pos)
        if c["cvrNummer"] not in best or key > best[c["cvrNummer"]][0]:
            best[c["cvrNummer"]] = (key, c)
    return {k: v[1] for k, v in best.items()}


def test_raw_export_lines_equal_input_hits(spark, data_dir, hits):
    lines = [json.loads(r.line) for r in extracts.company_raw_export(spark, f"{data_dir}/sf0.01").collect()]
    assert sorted(map(_canonical, lines)) == sorted(_canonical(h) for _, _, h in hits)


def _canonical(value):
    return json.dumps(value, sort_keys=True)


def test_wide_lists_parse_back_to_input(spark, data_dir, hits):
    wide = extracts.company_wide_extract(spark, f"{data_dir}/sf0.01").select(
        "Vrvirksomhed_cvrNummer", "Vrvirksomhed_sidstOpdateret", "Vrvirksomhed_navne").collect()
    got = sorted((r[0], r[1], _canonical(json.loads(r[2])) if r[2] is not None else None) for r in wide)
    want = []
    for _, _, hit in hits:
        c = hit["_source"]["Vrvirksomhed"]
        names = c.get("navne")
        if isinstance(names, list):
            names = _canonical([{"navn": n.get("navn"), "periode": (
                None if n.get("periode") is None else
                {"gyldigFra": n["periode"].get("gyldigFra"), "gyldigTil": n["periode"].get("gyldigTil")}),
                "sidstOpdateret": n.get("sidstOpdateret")} for n in names])
        else:
            names = None
        want.append((c.get("cvrNummer"), c.get("sidstOpdateret"), names))
    assert got == sorted(want)


def test_normalized_name_groups(spark, data_dir, latest):
    groups = {}
    for cvr, c in latest.items():
        meta = (c.get("virksomhedMetadata") or {}).get("nyesteNavn") or {}
        name = meta.get("navn")
        if name is None and isinstance(c.get("navne"), list) and c["navne"]:
            name = c["navne"][-1].get("navn")
        if name is None:
            continue
        key = " ".join(unicodedata.normalize("NFKC", name).casefold().split())
        groups.setdefault(key, set()).add(cvr)
    want = {(k, len(v), tuple(sorted(v))) for k, v in groups.items() if len(v) >= 2}
    got = {(r.normalized_name, r.companies, tuple(r.cvr_numbers))
           for r in register.normalized_name_duplicates(spark, f"{data_dir}/sf0.01").collect()}
    assert got == want


def test_history_anomalies(spark, data_dir, latest):
    far = dt.date(9999, 12, 31)
    counts = {}
    for cvr, c in latest.items():
        for field in register.CHECKED_LISTS:
            items = c.get(field)
            if not isinstance(items, list):
                continue
            spans = []
            for item in items:
                per = item.get("periode") if isinstance(item, dict) else None
                start = _date(per.get("gyldigFra")) if per else None
                end = _date(per.get("gyldigTil")) if per else None
                if per is None or start is None:
                    issue, ok = "missing_period", False
                elif end is not None and end < start:
                    issue, ok = "reversed", False
                else:
                    mine = (start, end or far)
                    issue = "overlap" if any(s <= mine[1] and mine[0] <= e for s, e in spans) else None
                    ok = True
                if ok:
                    spans.append((start, end or far))
                if issue:
                    counts[(cvr, field, issue)] = counts.get((cvr, field, issue), 0) + 1
    got = {(r.cvrNummer, r.field, r.issue): r.items
           for r in register.history_period_anomalies(spark, f"{data_dir}/sf0.01").collect()}
    assert got == counts


def test_company_hits_match_raw_pages(spark, data_dir, hits):
    got = sorted((r.page_id, r.hit_pos, r._id, r.cvrNummer) for r in companies.read_company_hits(
        spark, f"{data_dir}/sf0.01").collect())
    want = sorted((p["page_id"], pos, h.get("_id"), h["_source"]["Vrvirksomhed"].get("cvrNummer")) for p, pos, h in hits)
    assert got == want
