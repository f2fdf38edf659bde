"""The company and filings tables from raw dumps of search hits that earlier runs left behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regnest.operators.filings import filings_flat, period_in_year, url_column_names
from regnest.plans.extracts import write_company_tables
from regnest.session import discard, materialize
from regnest.sinks import write_counted
from regnest.sources.dumps import PLACE, dumped_company_hits, dumped_filing_hits


def tables_from_dumps(
    spark: SparkSession, companies: str, filings: str, output: str, year: int | None = None, indent: int | None = 4
) -> DataFrame:
    """Write the main company table, the 21 history panels and the flat filings table under ``output``; report their sizes.

    ``companies`` and ``filings`` name the dumps: indented JSON arrays whose hits
    stand behind ``indent`` blanks, or JSON Lines if it is None.  ``year`` keeps
    companies last updated in it and filings whose period starts or ends in it.
    Each dump is parsed once.  Filings keep the order of their dump, which says
    which report comes first where several give a value.
    """
    company_tables = write_company_tables(dumped_company_hits(spark, companies, indent, year), output)
    hits, landed = materialize(dumped_filing_hits(spark, filings, indent), "dumped-filings")
    if year is not None:
        hits = hits.filter(period_in_year(hits, year))
    table = filings_flat(hits.orderBy(*PLACE), url_column_names(hits))
    counts = write_counted("financial_statements", table, f"{output}/financial_statements")
    discard(spark, landed)
    return company_tables.unionByName(spark.createDataFrame([counts], company_tables.schema))
