"""Whole extract runs as a data team schedules them: companies, filings, accounts.

Each run reads the landed tables of one input folder, filters by year, builds
its tables and writes them; the return value maps table names to the written
tables read back, so a caller can inspect or count them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regnest.operators.filings import period_in_year
from regnest.operators.flatten import company_main, company_wide
from regnest.operators.panels import PANELS, history_panel
from regnest.operators.translate import translate_columns, translate_values
from regnest.plans import extracts
from regnest.plans.companies import pages
from regnest.session import discard, extract_root, materialize
from regnest.plans.filings import filing_hits
from regnest.sinks import write_rows_as_json, write_table
from regnest.sources.pages import company_hits


# Panel columns holding coded values that the value dictionary recodes.
CODED_COLUMNS = ("status", "branchekode", "type", "attributType")


def _english(df: DataFrame) -> DataFrame:
    coded = [c for c in CODED_COLUMNS if c in df.columns]
    return translate_columns(translate_values(df, coded) if coded else df)


def run_company_extract(
    spark: SparkSession, base_dir: str, year: int | None = None, output_mode: str = "panel",
    save_format: str = "parquet", english: bool = False,
) -> dict[str, DataFrame]:
    """The company extract: 22 panel tables (``output_mode="panel"``) or one wide table.

    With a ``save_format`` other than Parquet the year's untransformed hits are also
    written as JSON Lines, whatever the output mode.  ``english`` writes the
    panel tables with English column names and recodes statuses, industry codes and
    attribute types with the value dictionary.
    """
    root = f"{extract_root(spark, base_dir)}/virksomhed{'' if year is None else f'_{year}'}"
    out: dict[str, DataFrame] = {}
    if output_mode == "panel":
        hits, landed = materialize(company_hits(pages(spark, base_dir), year=year), "company-hits")
        shape = _english if english else (lambda df: df)
        write_table(shape(company_main(hits)), f"{root}/main")
        for name, spec in PANELS.items():
            write_table(shape(history_panel(hits, spec)), f"{root}/{name}")
        discard(spark, landed)
        out = {name: spark.read.parquet(f"{root}/{name}") for name in ["main", *PANELS]}
    else:
        write_table(company_wide(company_hits(pages(spark, base_dir), year=year)), f"{root}_wide")
        out = {"wide": spark.read.parquet(f"{root}_wide")}
    if save_format != "parquet":
        out["raw"] = extracts.company_raw_export(spark, base_dir, year)
    return out


def run_filings_extract(
    spark: SparkSession, base_dir: str, year: int | None = None, save_format: str = "parquet"
) -> dict[str, DataFrame]:
    """The filings extract of a year (period starting or ending in it), or of every filing.

    With a ``save_format`` other than Parquet the year's landed hits are also written
    as JSON Lines (null fields kept).
    """
    out = {"financial_statements": extracts.filings_extract(spark, base_dir, year)}
    if save_format != "parquet":
        path = f"{extract_root(spark, base_dir)}/financial_statements{'' if year is None else f'_{year}'}_raw"
        hits = filing_hits(spark, base_dir).drop("landed_at")
        write_rows_as_json(hits if year is None else hits.filter(period_in_year(hits, year)), path)
        out["raw"] = spark.read.text(path).withColumnRenamed("value", "line")
    return out


def run_accounts_extract(
    spark: SparkSession, base_dir: str, first: int, last: int | None = None, resume: bool = True,
    filings: str | None = None,
) -> dict[str, DataFrame]:
    """Yearly accounts for ``first``..``last``: long rows of every completed year, plus the wide tables.

    ``filings`` names a flat filings table from an earlier run to take the
    reports from.  Years that failed are reported by an error, after all
    others have been written.
    """
    last = first if last is None else last
    build = extracts.build_accounts(spark, base_dir, first, last, resume, filings)
    if build.failed:
        raise RuntimeError(f"accounts written for {build.years}, but failed for {build.failed}: see the log")
    root = extract_root(spark, base_dir)
    wide = {f"companies_all_tags_{y}": spark.read.parquet(f"{root}/companies_all_tags_{y}") for y in build.years}
    return {"long": build.rows, **wide}
