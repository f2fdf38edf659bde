"""Yearly accounts tables: reruns, cut-off writes, years that lose their rows, and years that fail."""

import datetime as dt
import os

import pytest

from regnest.plans import accounts, extracts, runs
from regnest.session import extract_root
from regnest.sinks import write_table

from helpers import documents_df, filing_hits_df


# Made-up report of one company for one year.
def _report(year, revenue):
    return (f'<x:xbrl xmlns:x="http://www.xbrl.org/2003/instance" xmlns:f="urn:f"><x:context id="c">'
            f'<x:entity><x:identifier>1</x:identifier></x:entity><x:period><x:instant>{year}-12-31</x:instant></x:period>'
            f'</x:context><f:Revenue contextRef="c">{revenue}</f:Revenue></x:xbrl>').encode()


def _filing(year):
    return {"_id": f"f{year}", "_source": {
        "cvrNummer": 1, "regnskab": {"regnskabsperiode": {"startDato": f"{year}-01-01", "slutDato": f"{year}-12-31"}},
        "dokumenter": [{"dokumentType": "AARSRAPPORT", "dokumentMimeType": "application/xml", "dokumentUrl": f"u{year}"}]}}


def _save(spark, folder, reports):
    """Store one filing and report for each (year, revenue)."""
    hits = filing_hits_df(spark, [_filing(y) for y, _ in reports])
    write_table(hits.coalesce(1), f"{folder}/filing_hits.parquet")
    docs = documents_df(spark, [(f"u{y}", dt.datetime(2024, 1, 1), 200, _report(y, r)) for y, r in reports])
    write_table(docs.coalesce(1), f"{folder}/xbrl_documents.parquet")


def _values(rows):
    return sorted((r.Year, r.value) for r in rows.collect())


def test_a_year_that_lost_its_rows_is_not_returned(spark, scratch):
    _save(spark, scratch, [(2019, 5), (2020, 6)])
    assert _values(extracts.accounts_extract(spark, scratch, 2018, 2020)) == [(2019, "5"), (2020, "6")]
    assert not os.path.exists(f"{extract_root(spark, scratch)}/companies_all_tags_2018")
    _save(spark, scratch, [(2020, 7)])
    build = extracts.build_accounts(spark, scratch, 2018, 2020)
    assert (_values(build.rows), build.years, build.failed) == ([(2020, "7")], [2020], [])
    assert spark.read.parquet(f"{extract_root(spark, scratch)}/companies_all_tags_2019").count() == 0


@pytest.mark.parametrize("part", ["", "_long"])
def test_resume_rebuilds_a_year_with_a_cut_off_table(spark, scratch, part):
    _save(spark, scratch, [(2019, 5), (2020, 6)])
    extracts.accounts_extract(spark, scratch, 2019, 2020)
    _save(spark, scratch, [(2019, 8), (2020, 9)])
    os.remove(f"{extract_root(spark, scratch)}/companies_all_tags_2020{part}/_SUCCESS")
    assert _values(extracts.accounts_extract_resume(spark, scratch, 2019, 2020)) == [(2019, "5"), (2020, "9")]
    assert spark.read.parquet(f"{extract_root(spark, scratch)}/companies_all_tags_2020").first().Revenue == "9"


def test_other_years_are_written_when_one_fails(spark, scratch, monkeypatch):
    _save(spark, scratch, [(2019, 5), (2020, 6), (2021, 7)])
    real = extracts.first_values

    def broken(parsed, years):
        if 2020 in years:
            raise RuntimeError("made-up failure of one year")
        return real(parsed, years)

    monkeypatch.setattr(extracts, "first_values", broken)
    build = extracts.build_accounts(spark, scratch, 2019, 2021)
    assert (_values(build.rows), build.failed) == ([(2019, "5"), (2021, "7")], [2020])
    with pytest.raises(RuntimeError, match="2020"):
        runs.run_accounts_extract(spark, scratch, 2019, 2021)


def test_accounts_from_a_saved_filings_table(spark, scratch):
    _save(spark, scratch, [(2019, 5), (2020, 6)])
    extracts.filings_extract(spark, scratch, 2020)
    saved = f"{extract_root(spark, scratch)}/financial_statements_2020"
    tables = runs.run_accounts_extract(spark, scratch, 2019, 2020, filings=saved)
    assert _values(tables["long"]) == [(2020, "6")]


def test_growth_and_coverage_of_small_accounts(spark):
    figures = spark.createDataFrame(
        [("a", 2018, 10.0), ("a", 2019, 15.0), ("a", 2021, 30.0), ("b", 2019, 0.0), ("b", 2020, 5.0), ("c", 2019, None)],
        "identifier string, Year int, revenue double")
    assert [tuple(r) for r in accounts.revenue_growth(figures).collect()] == [("a", 2019, 15.0, 10.0, 0.5)]
    rows = spark.createDataFrame(
        [(2020, "a", "Tag"), (2020, "b", "Tag"), (2020, "b", "tag"), (2021, "a", "Tag")], "Year int, identifier string, tag string")
    assert {tuple(r) for r in accounts.tag_coverage(rows).collect()} == {
        (2020, "Tag", 2, 1.0), (2020, "tag", 1, 0.5), (2021, "Tag", 1, 1.0)}


def test_worklist_order_runs_over_several_files(spark, scratch):
    for i, year in enumerate((2019, 2020, 2021)):
        filing_hits_df(spark, [_filing(year), _filing(year)]).coalesce(1).write.parquet(f"{scratch}/hits/p{i}")
    work = accounts.worklist(spark.read.parquet(f"{scratch}/hits/*"))
    assert {tuple(r) for r in work.collect()} == {(2019, "u2019", 0), (2020, "u2020", 2), (2021, "u2021", 4)}
