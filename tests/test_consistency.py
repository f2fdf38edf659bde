"""Jobs that must agree with each other over the sf0.01 tables."""

import os
import re
from decimal import Decimal

from pyspark.sql import functions as F

from regnest.plans import accounts, companies, extracts, filings, streams
from regnest.session import extract_root
from regnest.streaming.jobs import FLAT_STREAM_COLUMNS, STREAM_URL_COLUMNS


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_streams_end_where_batch_jobs_are(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    flat = filings.filings_flat(spark, base, STREAM_URL_COLUMNS).select(*FLAT_STREAM_COLUMNS).dropDuplicates(["_id"])
    assert _rows(streams.filing_stream_flat(spark, base)) == _rows(flat)
    assert _rows(streams.company_stream_upsert(spark, base)) == _rows(companies.company_version_merge(spark, base))
    facts = accounts.xbrl_facts(spark, base).select("url", "fact_pos", "tag", "value", "contextRef", "identifier")
    assert _rows(streams.document_stream_facts(spark, base)) == _rows(facts)


def test_daily_counts_equal_batch_counts(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    hits = filings.filing_hits(spark, base)
    day = F.to_date(F.substring("_source.offentliggoerelsesTidspunkt", 1, 10))
    batch = hits.select("_id", day.alias("day"), F.col("_source.cvrNummer").alias("c"),
                        F.col("_source.omgoerelse").alias("o")).filter(F.col("day").isNotNull()).groupBy("day").agg(
        F.count_distinct("_id").alias("filings"), F.count_distinct("c").alias("companies"),
        F.count_distinct(F.when(F.col("o"), F.col("_id"))).alias("corrections"))
    assert _rows(streams.filing_stream_daily_counts(spark, base)) == _rows(batch)


def test_panel_extract_tables_hold_the_panel_rows(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    sizes = {r.table_name: (r.row_count, r.column_count) for r in extracts.company_panel_extract(spark, base).collect()}
    assert len(sizes) == 22
    assert sizes["navne"] == (companies.name_history(spark, base).count(), 6)
    assert sizes["deltagerRelation"] == (companies.participant_relations(spark, base).count(), 14)
    assert sizes["main"][0] == companies.read_company_hits(spark, base).count()
    again = {r.table_name: (r.row_count, r.column_count) for r in extracts.company_panel_extract(spark, base).collect()}
    assert again == sizes


def test_accounts_extract_resume_equals_one_run(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    full = _rows(extracts.accounts_extract(spark, base, 2019, 2021))
    assert full == _rows(accounts.accounts_wide(spark, base, [2019, 2020, 2021]))
    root = extract_root(spark, base)
    marker = f"{root}/companies_all_tags_2020_long/_SUCCESS"
    os.remove(marker.replace("file:", ""))
    assert _rows(extracts.accounts_extract_resume(spark, base, 2019, 2021)) == full
    wide = spark.read.parquet(f"{root}/companies_all_tags_2020")
    assert wide.columns[0] == "identifier" and wide.columns[-1] == "Year"
    long_2020 = [r for r in full if r[0] == 2020]
    assert wide.count() == len({r[1] for r in long_2020})


def test_key_figures_follow_accounts(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    wide = accounts.accounts_wide(spark, base).collect()
    tags = {"Revenue": "revenue", "ProfitLoss": "profit_loss", "Assets": "assets", "Equity": "equity"}
    rows = {}
    for r in wide:
        if r.tag in tags:
            rows.setdefault((r.Year, r.identifier), {})[tags[r.tag]] = r.value

    def num(v):
        s = v.strip() if v is not None else None
        if s is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", s):
            return None
        return float(Decimal(s))

    want = set()
    for (y, i), vals in rows.items():
        n = {k: num(vals.get(k)) for k in tags.values()}
        ratio = n["equity"] / n["assets"] if n["assets"] not in (None, 0.0) and n["equity"] is not None else None
        want.add((y, i, n["revenue"], n["profit_loss"], n["assets"], n["equity"], ratio))
    got = {tuple(r) for r in accounts.key_figures_numeric(spark, base).collect()}
    assert got == want


def test_runs_return_written_tables(spark, data_dir):
    from regnest.plans import runs

    base = f"{data_dir}/sf0.001"
    panels = runs.run_company_extract(spark, base, year=2020)
    assert len(panels) == 22 and panels["navne"].columns[:2] == ["cvrNummer", "enhedsNummer"]
    wide = runs.run_company_extract(spark, base, output_mode="wide", save_format="json")
    assert wide["raw"].count() == wide["wide"].count() == companies.read_company_hits(spark, base).count()
    accts = runs.run_accounts_extract(spark, base, 2019, 2020)
    assert set(accts) >= {"long"}


def test_raw_export_reads_back_as_hits(spark, data_dir):
    from regnest.session import extract_root
    from regnest.sources.pages import read_hit_lines

    base = f"{data_dir}/sf0.01"
    extracts.company_raw_export(spark, base)
    back = read_hit_lines(spark, f"{extract_root(spark, base)}/virksomhed_raw", ("navne",))
    from regnest.operators.panels import history_panel

    hits = companies.company_hits(companies.pages(spark, base), ("navne",))
    assert _rows(history_panel(back, "navne")) == _rows(history_panel(hits, "navne"))
