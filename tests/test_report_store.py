"""The store of parsed reports: grown in one run or several, and read instead of the documents."""

import datetime as dt

from regnest.operators.xbrl import facts_of
from regnest.plans import accounts, reports

from helpers import documents_df
from test_accounts_build import _report

DAYS = [dt.datetime(2024, 1, n) for n in range(1, 6)]
FETCHES = [
    ("a", DAYS[0], 200, _report(2020, 1)), ("a", DAYS[1], 200, b"<broken"), ("a", DAYS[2], 503, None),
    ("b", DAYS[1], 200, _report(2020, 2)), ("b", DAYS[0], 200, _report(2020, 3)), ("c", DAYS[0], 404, b""),
]


def test_any_order_of_runs_gives_the_same_store(spark, scratch, monkeypatch):
    for name, steps in (("once", [FETCHES]), ("often", [FETCHES[3:], FETCHES[:2], FETCHES[2:3]])):
        for step in steps:
            documents_df(spark, step).write.mode("append").parquet(f"{scratch}/{name}/xbrl_documents.parquet")
            reports.parsed_report_store(spark, f"{scratch}/{name}").count()

    def refuse(*args, **more):
        raise AssertionError("nothing is left to parse")

    monkeypatch.setattr(reports, "parse_documents", refuse)
    once, often = ({tuple(r) for r in reports.parsed_report_store(spark, f"{scratch}/{n}").collect()} for n in ("once", "often"))
    assert once == often == {
        ("a", DAYS[0], None, 1, 1, False), ("a", DAYS[1], "malformed", 0, 0, True), ("a", DAYS[2], "missing", 0, 0, False),
        ("b", DAYS[1], None, 1, 1, True), ("b", DAYS[0], None, 1, 1, False), ("c", DAYS[0], "missing", 0, 0, False)}
    assert [(r.url, r.value) for r in facts_of(reports.stored_reports(spark, f"{scratch}/often")).collect()] == [("b", "2")]


def test_stored_facts_and_accounts_equal_fresh_ones(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    stored, fresh = facts_of(reports.stored_reports(spark, base)), accounts.xbrl_facts(spark, base)
    assert stored.exceptAll(fresh).count() == 0 and stored.count() == fresh.count() > 0
    got, want = ({tuple(r) for r in rows.collect()} for rows in (
        reports.stored_accounts(spark, base), accounts.accounts_wide(spark, base)))
    assert got == want
