"""Written extracts: the company panel set, wide and raw company tables, filings and yearly accounts.

Extracts land under ``extract_root(spark, base_dir)`` (inside ``regnest.output.dir``, else the
shared checkpoint folder), one folder per table and year, and each write
replaces the earlier output for the same arguments.  Inputs that several
writes share are landed once as Parquet in the shared folder, so the pages are
parsed once and a lost executor costs a recomputation of its partitions only,
not of the lineage.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from regnest.functions.text import in_year, year_as_written
from regnest.operators.filings import filing_checks, period_dates, period_in_year, url_column_names
from regnest.operators.filings import filings_flat as flatten_filings
from regnest.operators.flatten import company_main, company_wide
from regnest.operators.panels import PANELS, history_panel
from regnest.plans.accounts import (
    accounts_long, first_values, parse_worklist_documents, row_positions, values_and_rejects, worklist,
    worklist_from_flat, worklist_rejects, xbrl_documents, year_range,
)
from regnest.plans import register
from regnest.plans.companies import pages
from regnest.plans.filings import filing_hits
from regnest.session import discard, extract_root, materialize
from regnest.sinks import is_complete, subfolders, table_summary, write_counted, write_json_lines, write_table
from regnest.sources.pages import company_hits, page_quarantine, raw_company_hits, whole_json

log = logging.getLogger(__name__)


def _suffix(year: int | None) -> str:
    return "" if year is None else f"_{year}"


def company_panel_extract(
    spark: SparkSession, base_dir: str, year: int | None = None, parallel_writes: int = 4
) -> DataFrame:
    """Write the main table and the 21 history panels of the hits updated in ``year``; report their sizes."""
    root = f"{extract_root(spark, base_dir)}/virksomhed{_suffix(year)}"
    return write_company_tables(company_hits(pages(spark, base_dir), year=year), root, parallel_writes)


def write_company_tables(hits: DataFrame, root: str, parallel_writes: int = 4) -> DataFrame:
    """Write the main table and the 21 history panels of ``hits`` under ``root``; report their sizes.

    The hits are parsed once and landed as a Parquet table in the shared folder;
    each of the 22 writes then reads only the nested column it unnests.  Writes
    are independent jobs and run a few at a time so small tables do not leave
    the cluster idle.
    """
    spark = hits.sparkSession
    hits, landed = materialize(hits, "company-hits")
    jobs = [("main", company_main(hits), f"{root}/main")]
    jobs += [(name, history_panel(hits, spec), f"{root}/{name}") for name, spec in PANELS.items()]
    with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
        counts = list(pool.map(lambda job: write_counted(*job), jobs))
    discard(spark, landed)
    return spark.createDataFrame(counts, "table_name string, row_count bigint, column_count int")


def company_wide_extract(spark: SparkSession, base_dir: str, year: int | None = None) -> DataFrame:
    """Write one wide row per hit (lists as JSON text) and return the written table."""
    path = f"{extract_root(spark, base_dir)}/virksomhed{_suffix(year)}_wide"
    write_table(company_wide(company_hits(pages(spark, base_dir), year=year)), path)
    return spark.read.parquet(path)


def company_raw_export(spark: SparkSession, base_dir: str, year: int | None = None) -> DataFrame:
    """Write the hits updated in ``year`` (or all), untransformed, as JSON Lines; return the lines read back.

    The hits are read as raw JSON text (the parser keeps an object's text when
    the declared type is a string), so undeclared keys and null values survive.
    """
    path = f"{extract_root(spark, base_dir)}/virksomhed{_suffix(year)}_raw"
    page = whole_json(F.col("body"), "struct<hits:struct<hits:array<string>>>")
    lines = pages(spark, base_dir).select(page.alias("page")).select(F.explode("page.hits.hits").alias("line"))
    if year is not None:
        lines = lines.filter(in_year(F.get_json_object("line", "$._source.Vrvirksomhed.sidstOpdateret"), year))
    write_json_lines(lines, path)
    return spark.read.text(path).withColumnRenamed("value", "line")


def filings_extract(spark: SparkSession, base_dir: str, year: int | None = None) -> DataFrame:
    """Write the flat filings of ``year`` (period starting or ending in it) and return the written table."""
    return spark.read.parquet(_save_filings(spark, base_dir, year))


def _save_filings(spark: SparkSession, base_dir: str, year: int | None = None) -> str:
    """Write the flat filings in the order of the landed hits, over files in name order; returns the table's folder.

    The order says which report comes first where several give a value.
    """
    hits = filing_hits(spark, base_dir)
    if year is not None:
        hits = hits.filter(period_in_year(hits, year))
    path = f"{extract_root(spark, base_dir)}/financial_statements{_suffix(year)}"
    ordered = flatten_filings(row_positions(hits).orderBy("row_pos"), url_column_names(hits))
    _, rows, columns = write_counted("financial_statements", ordered, path)
    log.info("financial_statements%s: %d rows, %d columns", _suffix(year), rows, columns)
    return path


def wide_column_names(tags: list[str]) -> dict[str, str]:
    """Writable column name per tag: names that collide ignoring case, or with ``identifier``
    or ``Year``, get a numbered suffix."""
    taken = {"identifier", "year"}
    out: dict[str, str] = {}
    for tag in sorted(tags):
        name, n = tag, 1
        while name.lower() in taken:
            n += 1
            name = f"{tag}__{n}"
        taken.add(name.lower())
        out[tag] = name
    return out


def pivot_accounts(long_rows: DataFrame, tags: list[str], year: int) -> DataFrame:
    """One row per identifier, one column per tag (sorted), then ``Year``.

    ``long_rows`` give each tag of an identifier once.  They meet as a map, so a
    row costs the same however many columns the table has.
    """
    names = wide_column_names(tags)
    by_tag = F.map_from_entries(F.collect_list(F.struct("tag", "value")))
    return long_rows.groupBy("identifier").agg(by_tag.alias("values")).select(
        "identifier", *[F.col("values").getItem(t).alias(names[t]) for t in sorted(tags)], F.lit(year).cast("int").alias("Year"))


class AccountsBuild(NamedTuple):
    """What one yearly accounts run holds: its long rows, the years with a table, and the years that failed."""

    rows: DataFrame
    years: list[int]
    failed: list[int]


def _accounts_paths(root: str, year: int) -> tuple[str, str]:
    return f"{root}/companies_all_tags_{year}", f"{root}/companies_all_tags_{year}_long"


def _has_rows(spark: SparkSession, path: str) -> bool:
    return is_complete(spark, path) and not spark.read.parquet(path).isEmpty()


def _write_accounts(
    spark: SparkSession, work: DataFrame, documents: DataFrame, years: list[int], root: str
) -> tuple[list[int], list[int]]:
    """Parse the documents of ``years`` once and write each year's tables; returns the years written and failed."""
    label = f"{years[0]}_{years[-1]}"
    work, work_path = materialize(work.filter(F.col("Year").isin(years)), "worklist")
    parsed, parsed_path = materialize(values_and_rejects(parse_worklist_documents(work, documents)), "accounts-parsed")
    # Sorted, so that each year's tables read only their own part.
    rows, rows_path = materialize(first_values(parsed, years).sortWithinPartitions("Year"), "accounts")
    write_table(worklist_rejects(work, documents, parsed), f"{root}/companies_all_tags_{label}_rejects")
    discard(spark, parsed_path)
    discard(spark, work_path)
    # The tags name the columns of the wide tables.
    present = {r.Year: r.tags for r in rows.groupBy("Year").agg(F.collect_set("tag").alias("tags")).collect()}

    def build_year(year: int) -> bool:
        wide_path, long_path = _accounts_paths(root, year)
        if year not in present and not any(_has_rows(spark, path) for path in (wide_path, long_path)):
            return True
        try:  # a year that has lost its rows gets empty tables in place of its old ones
            year_rows = rows.filter(F.col("Year") == year)
            write_table(pivot_accounts(year_rows, present.get(year, []), year), wide_path)
            write_table(year_rows, long_path)
            return True
        except Exception:
            log.exception("accounts for %s failed; continuing with the other years", year)
            return False

    with ThreadPoolExecutor(max_workers=4) as pool:
        built = dict(zip(years, pool.map(build_year, years)))
    discard(spark, rows_path)
    return [y for y in years if built[y] and y in present], [y for y in years if not built[y]]


def build_accounts(
    spark: SparkSession, base_dir: str, first: int, last: int, resume: bool = False, filings: str | None = None
) -> AccountsBuild:
    """Write the accounts tables of each year of the range.

    ``resume`` keeps years whose wide and long tables were both completely
    written and have rows.  ``filings`` names a written flat filings table to take the
    reports from, instead of the landed filings.  The years share one parse of
    their documents; if that fails, each year is tried by itself, so only the
    years at fault are left out.
    """
    years = year_range(first, last)
    root = extract_root(spark, base_dir)
    kept = [y for y in years if resume and all(_has_rows(spark, p) for p in _accounts_paths(root, y))]
    todo = [y for y in years if y not in kept]
    written, failed = [], []
    if todo:
        work = worklist(filing_hits(spark, base_dir), todo) if filings is None else worklist_from_flat(
            spark.read.parquet(filings), todo)
        documents = xbrl_documents(spark, base_dir)
        try:
            written, failed = _write_accounts(spark, work, documents, todo, root)
        except Exception:
            log.exception("the years %s failed together; building each by itself", todo)
            for year in todo:
                try:
                    done, broken = _write_accounts(spark, work, documents, [year], root)
                    written, failed = written + done, failed + broken
                except Exception:
                    log.exception("accounts for %s failed; continuing with the other years", year)
                    failed.append(year)
    done = sorted(kept + written)
    if not done:
        return AccountsBuild(
            spark.createDataFrame([], "Year int, identifier string, tag string, value string"), [], failed)
    rows = spark.read.parquet(*[_accounts_paths(root, y)[1] for y in done])
    return AccountsBuild(rows.select("Year", "identifier", "tag", "value"), done, failed)


def accounts_extract(spark: SparkSession, base_dir: str, first: int = 2012, last: int = 2024) -> DataFrame:
    """Build and write one wide accounts table per year of the range; return the long rows."""
    return build_accounts(spark, base_dir, first, last).rows


def accounts_extract_resume(spark: SparkSession, base_dir: str, first: int = 2012, last: int = 2024) -> DataFrame:
    """Like ``accounts_extract`` but keeps years whose tables were completely written."""
    return build_accounts(spark, base_dir, first, last, resume=True).rows


def accounts_from_saved_filings(
    spark: SparkSession, base_dir: str, first: int = 2012, last: int = 2024, filings: str | None = None
) -> DataFrame:
    """The yearly accounts from a saved flat filings table, written like those of ``accounts_extract``.

    ``filings`` is the folder of such a table; by default it is saved first.  The landed filings are not read after that.
    """
    year_range(first, last)  # a reversed range is rejected before anything is saved
    return build_accounts(spark, base_dir, first, last, filings=filings or _save_filings(spark, base_dir)).rows


def yearly_raw_archive(spark: SparkSession, base_dir: str, first: int = 2012, last: int = 2024) -> DataFrame:
    """Write each year's untransformed company and filing hits as JSON Lines and return the lines of these years.

    One folder per source and year: companies last updated in the year, and
    filings whose period starts or ends in it.  A later run replaces the years
    that it covers, also those that have no hits any more, and no others.
    """
    covered = F.col("Year").between(*[year_range(first, last)[i] for i in (0, -1)])
    page = whole_json(F.col("body"), "struct<hits:struct<hits:array<string>>>")
    companies = pages(spark, base_dir).select(F.explode(page.getField("hits").getField("hits")).alias("line")).select(
        F.lit("virksomhed").alias("source"),
        year_as_written(F.get_json_object("line", "$._source.Vrvirksomhed.sidstOpdateret")).alias("Year"), "line")
    hits = filing_hits(spark, base_dir)
    filings = hits.select(
        F.lit("financial_statements").alias("source"),
        F.explode(F.array_distinct(F.array(*[year_as_written(day) for day in period_dates(hits)]))).alias("Year"),
        F.to_json(F.struct("_index", "_type", "_id", "_score", "_source"), {"ignoreNullFields": "false"}).alias("line"))
    root = f"{extract_root(spark, base_dir)}/raw_archive"
    seen = Observation()
    lines = companies.unionByName(filings).filter(covered).observe(
        seen, F.collect_set(F.concat_ws("/Year=", "source", "Year")).alias("folders"))
    lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source", "Year").text(root)
    nothing = spark.createDataFrame([], "line string")
    for source in ("virksomhed", "financial_statements"):
        for year in year_range(first, last):
            folder = f"{source}/Year={year}"
            if folder not in seen.get["folders"] and f"Year={year}" in subfolders(spark, f"{root}/source={source}"):
                write_json_lines(nothing, f"{root}/source={folder}")
    if not subfolders(spark, root):
        return spark.createDataFrame([], "source string, Year int, hit_id string, line string")
    kept = spark.read.schema("line string, source string, Year int").text(root).filter(covered)
    return kept.select("source", "Year", F.get_json_object("line", "$._id").alias("hit_id"), "line")


def extract_summary(spark: SparkSession, base_dir: str, year: int = 2020) -> DataFrame:
    """Row and column counts of every table the company, filing and accounts extracts write for ``year``."""
    root = extract_root(spark, base_dir)
    company = company_panel_extract(spark, base_dir, year)
    filings_extract(spark, base_dir, year)
    written = [("financial_statements", f"{root}/financial_statements_{year}")]
    if build_accounts(spark, base_dir, year, year).years:
        written.append(("companies_all_tags", _accounts_paths(root, year)[0]))
    return company.unionByName(table_summary(spark, written))


def accounts_wide_table(spark: SparkSession, base_dir: str, year: int = 2020) -> DataFrame:
    """One year's accounts as a wide table: identifier, one column per tag (sorted), Year.

    The tag list is the only thing that reaches the driver (the distinct tags of
    the year, which the column list needs anyway); the long rows are landed
    once so documents are parsed once for both the tag list and the pivot.
    """
    rows, _ = materialize(accounts_long(filing_hits(spark, base_dir), xbrl_documents(spark, base_dir), year), "accounts")
    tags = [r.tag for r in rows.select("tag").distinct().collect()]
    return pivot_accounts(rows, tags, year)


def _quality_root(spark: SparkSession, base_dir: str) -> str:
    return f"{extract_root(spark, base_dir)}/quality"


def company_pages_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Set aside unreadable pages and hits without a company number; pass the good hits on.

    Writes the quarantine table and a table of the good hits (raw company
    text with keys) beside it, and returns the quarantine rows as written.
    """
    root = _quality_root(spark, base_dir)
    saved = pages(spark, base_dir)
    write_table(page_quarantine(saved), f"{root}/company_pages_quarantine")
    good = raw_company_hits(saved).filter(F.col("cvrNummer").isNotNull())
    write_table(good, f"{root}/company_hits_clean")
    return spark.read.parquet(f"{root}/company_pages_quarantine")


def filing_hits_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Set aside filing hits failing a check; pass the clean hits on.

    Writes the quarantine table (one row per failing ``_id`` with its first
    failing check) and the clean hits beside it; returns the quarantine rows.
    """
    root = _quality_root(spark, base_dir)
    hits = filing_hits(spark, base_dir)
    write_table(filing_checks(hits), f"{root}/filing_hits_quarantine")
    failed = spark.read.parquet(f"{root}/filing_hits_quarantine")
    write_table(hits.join(failed.select("_id"), "_id", "left_anti"), f"{root}/filing_hits_clean")
    return failed


def history_period_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the history-period validation report and return it as written."""
    path = f"{_quality_root(spark, base_dir)}/history_period_anomalies"
    write_table(register.history_period_anomalies(spark, base_dir), path)
    return spark.read.parquet(path)


def participant_register(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the register of participants with their roles and return it as written."""
    path = f"{extract_root(spark, base_dir)}/participants"
    write_table(register.participant_register(spark, base_dir), path)
    return spark.read.parquet(path)
