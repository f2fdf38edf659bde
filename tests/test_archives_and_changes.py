"""Item changes between versions, accounts from saved filings in their order, and the yearly raw archive."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from regnest.plans import companies, extracts
from regnest.plans.accounts import row_positions
from regnest.plans.filings import filing_hits
from regnest.session import extract_root

from helpers import documents_df, filing_hits_df, page_body, pages_df, period
from test_accounts_build import _filing, _report


def test_first_and_last_version_of_items(spark, scratch):
    def version(updated, *names, **lists):
        return {"cvrNummer": 1, "enhedsNummer": 9, "sidstOpdateret": updated, "navne": list(names), **lists}

    old = {"navn": "Old", "periode": period("2019-01-01", None), "sidstOpdateret": "a", "extra": {"deep": None, "n": 1}}
    same = {"extra": {"n": 1.0}, "sidstOpdateret": "b", "periode": {"gyldigFra": "2019-01-01"}, "navn": "Old"}
    closed = {**old, "periode": period("2019-01-01", "2020-06-30")}
    page_body_of = [
        version("2021-01-01", closed, {"navn": "New"}, binavne="not a list"),     # the latest
        version("2019-01-01", None, old, old),
        version("2020-01-01", {"navn": "Gap"}, same, attributter=[{"v": [1, 2]}, {"v": [2, 1]}]),
        version("2019-06-01", binavne=[]), {"enhedsNummer": 3, "navne": [old]},
    ]
    pages_df(spark, [page_body(page_body_of)]).write.parquet(f"{scratch}/company_pages.parquet")
    rows = companies.company_item_changes(spark, scratch).collect()
    got = {(r.field, r.first_hit_pos, r.item_pos): (json.loads(r.item), r.last_hit_pos, r.in_latest) for r in rows}
    start = {"navn": "Old", "extra": {"n": 1}, "periode": {"gyldigFra": "2019-01-01"}}
    assert len(rows) == len(got) and got == {
        ("navne", 1, 1): (start, 2, False),
        ("navne", 0, 0): ({**start, "periode": {"gyldigFra": "2019-01-01", "gyldigTil": "2020-06-30"}}, 0, True),
        ("navne", 0, 1): ({"navn": "New"}, 0, True), ("navne", 2, 0): ({"navn": "Gap"}, 2, False),
        ("attributter", 2, 0): ({"v": [1, 2]}, 2, False), ("attributter", 2, 1): ({"v": [2, 1]}, 2, False),
    }


def test_accounts_follow_the_order_of_saved_filings(spark, scratch):
    """Of two reports that give a value, the first filing's counts, though its file is the smaller one."""
    filings = [{**_filing(2020), "_id": "a"}, json.loads(json.dumps(_filing(2020)).replace("u2020", "v2020"))]
    filings += [_filing(2021)] * 500
    flat = extracts.flatten_filings(filing_hits_df(spark, filings), ["AARSRAPPORT_xml"])
    saved = f"{scratch}/saved"
    flat.filter("_id = 'a'").coalesce(1).write.parquet(f"{saved}/1")
    flat.filter("_id <> 'a'").coalesce(1).write.parquet(f"{saved}/2")
    documents_df(spark, [(url, dt.datetime(2024, 1, 1), 200, _report(year, n)) for url, year, n in
                         (("u2020", 2020, 1), ("v2020", 2020, 2), ("u2021", 2021, 3))]).write.parquet(f"{scratch}/xbrl_documents.parquet")
    rows = extracts.accounts_from_saved_filings(spark, scratch, 2020, 2021, filings=f"{saved}/*")
    assert {(r.Year, r.value) for r in rows.collect()} == {(2020, "1"), (2021, "3")}
    flat.withColumnRenamed("regnskab_regnskabsperiode_slutDato", "regnskabsperiode_slutDato").coalesce(1).write.parquet(f"{scratch}/older")
    rows = extracts.accounts_from_saved_filings(spark, scratch, 2020, 2021, filings=f"{scratch}/older")
    assert {(r.Year, r.value) for r in rows.collect()} == {(2020, "1"), (2021, "3")}
    with pytest.raises(ValueError):
        extracts.accounts_from_saved_filings(spark, scratch, 2021, 2020)


def test_saved_table_lists_filings_as_they_landed(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    saved = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        table = extracts.filings_extract(spark, base)
        landed = [r._id for r in row_positions(filing_hits(spark, base)).orderBy("row_pos").select("_id").collect()]
        assert [r._id for r in row_positions(table).orderBy("row_pos").select("_id").collect()] == landed
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", saved)


def test_archive_replaces_only_its_years(spark, scratch):
    def save(company_years, filing_years):
        body = page_body([{"cvrNummer": i, "sidstOpdateret": f"{y}-05-01", "unknown": None} for i, y in enumerate(company_years)])
        pages_df(spark, [body]).write.mode("overwrite").parquet(f"{scratch}/company_pages.parquet")
        filing_hits_df(spark, [_filing(y) for y in filing_years]).write.mode("overwrite").parquet(f"{scratch}/filing_hits.parquet")

    def archived(first, last):
        return sorted((r.source[0], r.Year) for r in extracts.yearly_raw_archive(spark, scratch, first, last).collect())

    save([2019, 2020, 2020], [2019, 2020])
    assert archived(2019, 2020) == [("f", 2019), ("f", 2020), ("v", 2019), ("v", 2020), ("v", 2020)]
    folder = f"{extract_root(spark, scratch)}/raw_archive/source=virksomhed/Year=2019"
    before = {name: os.stat(f"{folder}/{name}").st_mtime_ns for name in os.listdir(folder)}
    save([2020], [])
    assert archived(2020, 2020) == [("v", 2020)]  # the year's filings are gone
    assert {name: os.stat(f"{folder}/{name}").st_mtime_ns for name in os.listdir(folder)} == before
    line = spark.read.text(folder).select(F.col("value").alias("line")).first().line
    assert json.loads(line)["_source"]["Vrvirksomhed"] == {"cvrNummer": 0, "sidstOpdateret": "2019-05-01", "unknown": None}


def test_archived_filings_equal_their_rows(spark, scratch):
    odd = {"_id": "x", "_score": None, "_source": {"cvrNummer": None, "regnskab": {"regnskabsperiode": {
        "startDato": "2019-07-01", "slutDato": "2020-06-30"}}, "dokumenter": [{"dokumentUrl": None}, {}]}}
    filing_hits_df(spark, [odd]).write.parquet(f"{scratch}/filing_hits.parquet")
    pages_df(spark, ["{broken"]).write.parquet(f"{scratch}/company_pages.parquet")
    rows = extracts.yearly_raw_archive(spark, scratch).collect()
    assert [(r.Year, r.hit_id) for r in sorted(rows, key=lambda r: r.Year)] == [(2019, "x"), (2020, "x")]
    line = json.loads(rows[0].line)
    assert line["_source"]["dokumenter"] == [{"dokumentUrl": None}, {}] and line["_score"] is None
    assert set(line) == {"_index", "_type", "_id", "_score", "_source"} and line["_source"]["omgoerelse"] is None
