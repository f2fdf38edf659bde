import datetime as dt

from regnest.operators.xbrl import parse_document
from regnest.plans.accounts import accounts_long, worklist
from regnest.plans.extracts import wide_column_names

from helpers import documents_df, filing_hits_df

DOC = b"""<?xml version="1.0" encoding="UTF-8"?>
<x:xbrl xmlns:x="http://www.xbrl.org/2003/instance" xmlns:f="http://xbrl.example/fsa">
  <x:context id="now">
    <x:entity><x:identifier>10000001</x:identifier></x:entity>
    <x:period><x:startDate>2020-01-01</x:startDate><x:endDate>2020-12-31</x:endDate></x:period>
  </x:context>
  <x:context id="close">
    <x:entity><x:identifier>10000001</x:identifier></x:entity>
    <x:period><x:instant>2020-12-31</x:instant></x:period>
  </x:context>
  <x:context id="prior">
    <x:entity><x:identifier>10000001</x:identifier></x:entity>
    <x:period><x:instant>2019-12-31</x:instant></x:period>
  </x:context>
  <f:Revenue contextRef="now"/>
  <f:Revenue contextRef="now" unitRef="DKK" decimals="0">500</f:Revenue>
  <f:Revenue contextRef="now" unitRef="DKK" decimals="0">510</f:Revenue>
  <f:Assets contextRef="prior" unitRef="DKK">800</f:Assets>
  <f:Assets contextRef="close" unitRef="DKK">900</f:Assets>
  <f:Equity contextRef="missing">7</f:Equity>
</x:xbrl>"""


def test_parse_contexts_and_facts():
    out = parse_document("u", DOC)
    contexts = [r for r in out if r["kind"] == "context"]
    facts = [r for r in out if r["kind"] == "fact"]
    assert len(contexts) == 3 and len(facts) == 6
    assert facts[0]["value"] is None and facts[0]["unitRef"] == ""
    assert facts[5]["identifier"] is None
    assert [f["fact_pos"] for f in facts] == list(range(6))


def test_parse_rejects_and_encodings():
    assert parse_document("u", DOC[:200]) == [{"kind": "reject", "url": "u", "reason": "malformed"}]
    broken = DOC.replace(b"<x:period><x:instant>2019-12-31</x:instant></x:period>", b"")
    assert parse_document("u", broken)[0]["reason"] == "bad_context"
    latin = DOC.replace(b'encoding="UTF-8"', b'encoding="ISO-8859-1"').replace(b">7<", "> Ø <".encode("latin-1"))
    facts = [r for r in parse_document("u", latin) if r["kind"] == "fact"]
    assert facts[-1]["value"] == " Ø "
    other_prefix = DOC.replace(b"x:", b"xbrli:").replace(b"xmlns:x=", b"xmlns:xbrli=")
    assert len([r for r in parse_document("u", other_prefix) if r["kind"] == "context"]) == 3


def test_first_value_per_tag_and_year_rule(spark, scratch):
    def hit(_id, end, url):
        return {"_id": _id, "_source": {"cvrNummer": 10000001, "regnskab": {"regnskabsperiode": {
            "startDato": "2020-01-01", "slutDato": end}}, "dokumenter": [
            {"dokumentType": "AARSRAPPORT", "dokumentMimeType": "application/xml", "dokumentUrl": url}]}}

    landed = filing_hits_df(spark, [hit("a", "2020-12-31", "u1"), hit("b", "2020-12-31", "u1"), hit("c", "2021-12-31", "u2")])
    landed.coalesce(1).write.parquet(f"{scratch}/hits")
    hits = spark.read.parquet(f"{scratch}/hits")
    later = DOC.replace(b"2020", b"2021").replace(b"2019", b"2020").replace(b">900<", b">999<")
    docs = documents_df(spark, [
        ("u1", dt.datetime(2021, 3, 1), 503, None),
        ("u1", dt.datetime(2021, 2, 1), 200, DOC),
        ("u2", dt.datetime(2022, 2, 1), 200, later),
    ])
    work = {(r.Year, r.url, r.doc_order) for r in worklist(hits).collect()}
    assert work == {(2020, "u1", 0), (2021, "u2", 2)}
    rows = {(r.Year, r.identifier, r.tag, r.value) for r in accounts_long(hits, docs).collect()}
    assert (2020, "10000001", "Revenue", "500") in rows
    assert (2020, "10000001", "Assets", "900") in rows
    assert (2021, "10000001", "Assets", "999") in rows
    assert not any(t == "Equity" for _, _, t, _ in rows)
    assert (2020, "10000001", "Assets", "800") not in rows


def test_wide_names_are_writable():
    names = wide_column_names(["Assets", "assets", "Year", "identifier", "Revenue"])
    assert len({n.lower() for n in names.values()} | {"identifier", "year"}) == 7
    assert names["Assets"] == "Assets" and names["Revenue"] == "Revenue"


def test_accounts_do_not_depend_on_partitioning(spark, data_dir):
    from regnest.plans.accounts import xbrl_documents
    from regnest.plans.filings import filing_hits

    base = f"{data_dir}/sf0.01"
    hits, docs = filing_hits(spark, base), xbrl_documents(spark, base)
    one = {tuple(r) for r in accounts_long(hits, docs.coalesce(1)).collect()}
    many = {tuple(r) for r in accounts_long(hits, docs.repartition(7, "fetched_at")).collect()}
    assert one == many and one


def test_worklist_from_written_flat_table_matches(spark, data_dir, scratch):
    from regnest.plans.accounts import worklist_from_flat
    from regnest.plans.filings import filing_hits, filings_flat

    base = f"{data_dir}/sf0.01"
    filings_flat(spark, base).coalesce(1).write.parquet(f"{scratch}/flat")
    flat = spark.read.parquet(f"{scratch}/flat")
    assert {tuple(r) for r in worklist_from_flat(flat).collect()} == {tuple(r) for r in worklist(filing_hits(spark, base)).collect()}


def test_documents_in_other_encodings():
    from regnest.operators.xbrl import parse_document

    # Made-up documents: one in an encoding that the XML parser lacks, one in an encoding that doesn't exist.
    body = '<x xmlns="http://www.xbrl.org/2003/instance"><name contextRef="c">中文</name></x>'
    known = f'<?xml version="1.0" encoding="gb2312"?>{body}'.encode("gb2312")
    assert [r["value"] for r in parse_document("a", known)] == ["中文"]
    unknown = b'<?xml version="1.0" encoding="no-such-code"?><x/>'
    assert [r["reason"] for r in parse_document("b", unknown)] == ["malformed"]
    assert [r["reason"] for r in parse_document("c", known.replace(b"gb2312", b"utf-8"))] == ["malformed"]


def test_tasks_hand_on_records_of_a_few_documents_at_a_time():
    import pyarrow as pa

    from regnest.operators.xbrl import HELD_ROWS, _parser

    # Made-up documents: a good one, one without contexts and facts, and a broken one, over and over.
    bodies = [DOC, b"<a/>", DOC[:200]] * 2000
    urls, carried = [str(i) for i in range(len(bodies))], list(range(len(bodies)))
    batch = pa.RecordBatch.from_pydict({"url": urls, "content": bodies, "order": carried})
    for detailed in (False, True):
        out = list(_parser("order", detailed)(iter([batch])))
        assert max(b.num_rows for b in out) < HELD_ROWS + 100
        rows = [r for b in out for r in b.to_pylist()]
        expected = [{**r, "order": i} for i, (u, c) in enumerate(zip(urls, bodies))
                    for r in parse_document(u, c, detailed) or [{"kind": "empty", "url": u}]]
        assert [{k: v for k, v in r.items() if v is not None} for r in rows] == [
            {k: v for k, v in r.items() if v is not None} for r in expected]
