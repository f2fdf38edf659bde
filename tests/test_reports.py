"""Estimates, models and reports over the sf0.01 tables, held to their stated quality."""

import datetime as dt
import json
import math
import os
from collections import Counter, defaultdict

import pytest

from regnest.plans import accounts, companies, extracts, filings, runs
from regnest.session import extract_root
from regnest.sources.dumps import dumped_company_hits
from regnest.sources.pages import read_hit_lines


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.01"


def test_frequent_tags(spark, base):
    true = Counter(r.tag.strip() for r in accounts.xbrl_facts(spark, base).select("tag").collect())
    found = {r.tag: r.facts for r in accounts.frequent_tags_approx(spark, base, 5).collect()}
    assert sorted(found.values(), reverse=True) == [n for _, n in true.most_common(5)]
    assert all(true[t] == n for t, n in found.items())


def test_distinct_filers_are_within_five_percent(spark, base):
    seen, ids = defaultdict(set), defaultdict(set)
    for r in filings.filings_in_year(spark, base, None).collect():
        try:
            year = dt.date.fromisoformat((r.slutDato or "")[:10]).year
        except ValueError:
            continue
        if r.cvrNummer is not None:
            seen[year].add(r.cvrNummer)
            ids[year].add(r._id)
    for r in filings.distinct_filers_approx(spark, base).collect():
        assert abs(r.filers - len(seen[r.Year])) <= 0.05 * len(seen[r.Year]) and r.filings == len(ids[r.Year])


def test_summary_counts_what_the_extracts_wrote(spark, base):
    sizes = {r.table_name: (r.row_count, r.column_count) for r in extracts.extract_summary(spark, base, 2020).collect()}
    assert len(sizes) == 24
    wide = extracts.accounts_wide_table(spark, base, 2020)
    assert sizes["companies_all_tags"] == (wide.count(), len(wide.columns))
    assert wide.columns[0] == "identifier" and wide.columns[1:-1] == sorted(wide.columns[1:-1]) and wide.columns[-1] == "Year"
    assert sizes["financial_statements"][0] == filings.filings_in_year(spark, base, 2020).count()


def test_raw_exports_of_one_year(spark, base, scratch):
    raw = runs.run_company_extract(spark, base, 2020, output_mode="wide", save_format="json")["raw"]
    hits = [json.loads(r.line) for r in raw.collect()]
    assert len(hits) == companies.companies_updated_in_year(spark, base, 2020).count()
    assert {h["_source"]["Vrvirksomhed"]["sidstOpdateret"][:4] for h in hits} == {"2020"}
    filed = runs.run_filings_extract(spark, base, 2020, save_format="json")
    assert filed["raw"].count() == filed["financial_statements"].count()
    os.makedirs(f"{scratch}/dump")
    with open(f"{scratch}/dump/hits.json", "w", encoding="utf-8") as out:
        json.dump(hits, out, indent=4, ensure_ascii=False)
    lines = read_hit_lines(spark, f"{extract_root(spark, base)}/virksomhed_2020_raw", ("navne",))
    assert sorted(map(repr, dumped_company_hits(spark, f"{scratch}/dump", fields=("navne",)).collect())) == sorted(
        map(repr, lines.collect()))
