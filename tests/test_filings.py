from pyspark.sql import functions as F

from regnest.operators.filings import document_pairs, document_urls, filing_checks, filings_flat, filings_in_year
from regnest.plans.filings import distinct_filers_approx

from helpers import filing_hits_df


def _hit(_id, docs, start="2019-07-01", end="2020-06-30", cvr=1):
    per = None if start is None and end is None else {"regnskabsperiode": {"startDato": start, "slutDato": end}}
    return {"_id": _id, "_source": {"cvrNummer": cvr, "regnskab": per, "dokumenter": docs}}


def test_last_entry_wins_and_absent_versus_null(spark):
    docs = [
        {"dokumentType": "AARSRAPPORT", "dokumentMimeType": "application/pdf", "dokumentUrl": "u1"},
        {"dokumentType": "AARSRAPPORT", "dokumentMimeType": "application/pdf", "dokumentUrl": "u2"},
        {"dokumentMimeType": "application/xml", "dokumentUrl": "u3"},
        {"dokumentType": None, "dokumentMimeType": "application/xml", "dokumentUrl": "u4"},
        {"dokumentType": "", "dokumentMimeType": "application/xml", "dokumentUrl": "u5"},
        {"dokumentType": "AARSRAPPORT", "dokumentMimeType": "text/plain", "dokumentUrl": "u6"},
        {"dokumentType": "AARSRAPPORT", "dokumentMimeType": "application/xml"},
        {"dokumentType": "TILLAEG", "dokumentMimeType": "image/tiff", "dokumentUrl": "u8"},
        {"dokumentType": "TILLAEG", "dokumentMimeType": "image/tiff", "dokumentUrl": None},
    ]
    hits = filing_hits_df(spark, [_hit("a", docs), _hit("b", None)])
    got = sorted((r._id, r.dokumentType, r.format, r.url) for r in document_urls(hits).collect())
    assert got == [
        ("a", "AARSRAPPORT", "pdf", "u2"), ("a", "AARSRAPPORT", "xml", ""), ("a", "TILLAEG", "tiff", None),
        ("a", "UNKNOWN", "xml", "u3"),
    ]
    flat = filings_flat(hits.drop("landed_at"))
    assert flat.columns[-4:] == ["AARSRAPPORT_pdf", "AARSRAPPORT_xml", "TILLAEG_tiff", "UNKNOWN_xml"]
    b = flat.filter(F.col("_id") == "b").first()
    assert b["AARSRAPPORT_pdf"] is None and b["regnskab_regnskabsperiode_slutDato"] == "2020-06-30"


def test_period_year_is_start_or_end_not_overlap(spark):
    hits = filing_hits_df(spark, [
        _hit("a", [], "2019-07-01", "2020-06-30"),
        _hit("b", [], "2019-12-01", "2021-01-31"),
        _hit("c", [], "bad", "2020-12-31T00:00:00Z"),
        _hit("d", [], None, None),
    ])
    assert sorted(r._id for r in filings_in_year(hits, 2020).collect()) == ["a", "c"]
    assert sorted(r._id for r in filings_in_year(hits, 2019).collect()) == ["a", "b"]
    assert filings_in_year(hits, None).count() == 4


def test_quarantine_gives_first_failing_check_once_per_id(spark):
    hits = filing_hits_df(spark, [
        _hit("a", [], cvr=None), _hit("a", [], cvr=None), _hit("b", [], None, None), _hit("c", [], "2020-01-01", "x"),
        _hit("d", [], "2021-01-01", "2020-12-31"), _hit("e", None, "2020-01-01", "2020-12-31"),
        _hit("f", [], "2020-01-01", "2020-12-31"),
    ])
    got = sorted((r._id, r.reason) for r in filing_checks(hits).collect())
    assert got == [("a", "missing_company_number"), ("b", "missing_period"), ("c", "bad_date"),
                   ("d", "reversed_period"), ("e", "missing_documents")]


def test_document_pairs_is_row_local(spark):
    hits = filing_hits_df(spark, [_hit("a", [])])
    plan = hits.select(document_pairs(F.col("_source.dokumenter")))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_filers_are_estimated_with_one_sketch_a_year(spark, scratch):
    docs = []
    hits = [_hit(f"{i % 90}", docs, end=f"{2019 + i % 2}-12-31", cvr=i % 30) for i in range(180)]
    hits += [_hit("no company", docs, cvr=None), _hit("no period", docs, None, None)]
    filing_hits_df(spark, hits).write.parquet(f"{scratch}/filing_hits.parquet")
    found = distinct_filers_approx(spark, scratch)
    assert sorted(map(tuple, found.collect())) == [(2019, 15, 45), (2020, 15, 45)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    sketches = [line for line in plan.splitlines() if "approx_count_distinct" in line]
    assert sketches and not any("_id" in line for line in sketches)
