"""Accounts jobs: annual-report worklist → stored XBRL bodies → long facts → company-by-tag values.

The costly step is the Python parse of each document, so the worklist and the
choice of fetch come first: only documents of the requested years are parsed,
each once, however many filings list it.  Years are a grouping key, so a range
of years is one job rather than a loop.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regnest.functions.text import decimal_or_null, exact_decimal_or_null, strip_space, year_as_written
from regnest.operators.filings import document_pairs, period_dates
from regnest.operators.xbrl import (
    contexts_of,
    facts_of,
    latest_documents,
    missing_documents,
    parse_documents,
    rejects_of,
    usable_fetches,
)
from regnest.plans.filings import filing_hits
from regnest.schemas import XBRL_DOCUMENT
from regnest.session import materialize, settled, table_path

# The document that carries a filing's machine-readable annual report.
REPORT_TYPE, REPORT_FORMAT = "AARSRAPPORT", "xml"

# Main reported figures turned into numbers.
KEY_FIGURES = {"Revenue": "revenue", "ProfitLoss": "profit_loss", "Assets": "assets", "Equity": "equity"}


def xbrl_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(XBRL_DOCUMENT).parquet(table_path(base_dir, "xbrl_documents"))


def _years(years: int | Iterable[int] | None) -> list[int] | None:
    if years is None:
        return None
    if isinstance(years, int):
        return [years]
    out = sorted(set(years))
    return out


def year_range(first: int, last: int) -> list[int]:
    """Inclusive year range; a reversed range is rejected before any work."""
    if first > last:
        raise ValueError(f"reversed year range: {first} > {last}")
    return list(range(first, last + 1))


def row_positions(df: DataFrame) -> DataFrame:
    """Add ``row_pos``: the 0-based position of each row in the table's files, in file-name order.

    Within a file it is Parquet's own row index; files are offset by the row
    counts of the files before them, a table of one row for each file.
    """
    located = df.withColumn("_file", F.col("_metadata.file_path")).withColumn("_row", F.col("_metadata.row_index"))
    if len(df.inputFiles()) <= 1:
        return located.withColumn("row_pos", F.col("_row")).drop("_file", "_row")
    sizes = located.groupBy("_file").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_file")) - F.col("_n")
    offsets = sizes.select("_file", before.alias("_before"))
    return located.join(offsets, "_file").withColumn("row_pos", F.col("_before") + F.col("_row")).drop(
        "_file", "_row", "_before"
    )


def worklist(hits: DataFrame, years: int | Iterable[int] | None = None) -> DataFrame:
    """Distinct (Year, report URL) of filings whose period ends in the year; ``doc_order`` = first row."""
    _, end = period_dates(hits)
    pairs = document_pairs(F.col("_source.dokumenter"))
    report = F.filter(pairs, lambda p: (p.getField("dokumentType") == REPORT_TYPE) & (p.getField("format") == REPORT_FORMAT))
    rows = row_positions(hits).select(
        year_as_written(end).cast("int").alias("Year"),
        F.get(report, 0).getField("url").alias("url"),
        "row_pos",
    ).filter(F.col("Year").isNotNull() & F.col("url").isNotNull())
    wanted = _years(years)
    if wanted is not None:
        rows = rows.filter(F.col("Year").isin(wanted))
    return rows.groupBy("Year", "url").agg(F.min("row_pos").alias("doc_order"))


def worklist_from_flat(flat: DataFrame, years: int | Iterable[int] | None = None) -> DataFrame:
    """The worklist from a written flat filings table (one row per filing, ``AARSRAPPORT_xml`` column).

    The period end is read from ``regnskab_regnskabsperiode_slutDato``, or from
    ``regnskabsperiode_slutDato`` in tables that flattened the period one level
    lower; the table's row order gives ``doc_order``.
    """
    end_col = next((c for c in ("regnskab_regnskabsperiode_slutDato", "regnskabsperiode_slutDato") if c in flat.columns), None)
    if end_col is None or "AARSRAPPORT_xml" not in flat.columns:
        raise ValueError("a flat filings table needs a period end column and AARSRAPPORT_xml")
    rows = row_positions(flat).select(
        year_as_written(end_col).cast("int").alias("Year"), F.col("AARSRAPPORT_xml").alias("url"), "row_pos"
    ).filter(F.col("Year").isNotNull() & F.col("url").isNotNull())
    wanted = _years(years)
    if wanted is not None:
        rows = rows.filter(F.col("Year").isin(wanted))
    return rows.groupBy("Year", "url").agg(F.min("row_pos").alias("doc_order"))


def report_worklist(spark: SparkSession, base_dir: str, years: int | Iterable[int] | None = None) -> DataFrame:
    """Annual-report XML URLs per period-end year, in order of first appearance (all years by default)."""
    return worklist(filing_hits(spark, base_dir), years)


def bodies(work: DataFrame, documents: DataFrame) -> DataFrame:
    """Worklist rows with the body of their URL's latest usable fetch; URLs without one drop out.

    The store is first cut to worklist URLs (a semi join that AQE broadcasts
    when the worklist is small), then reduced to one body per URL; the final
    join reuses that hash partitioning, so bodies cross the network at most once.
    """
    wanted = documents.join(work.select("url").distinct(), "url", "left_semi")
    return work.join(latest_documents(wanted), "url").select("Year", "url", "doc_order", "content")


def document_bodies(spark: SparkSession, base_dir: str, years: int | Iterable[int] | None = None) -> DataFrame:
    return bodies(report_worklist(spark, base_dir, years), xbrl_documents(spark, base_dir))


def _parsed_store(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_documents(latest_documents(xbrl_documents(spark, base_dir)))


def xbrl_contexts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contexts of every stored document (latest usable fetch per URL)."""
    return contexts_of(_parsed_store(spark, base_dir))


def xbrl_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts of every stored document, joined to their context."""
    return facts_of(_parsed_store(spark, base_dir))


def xbrl_units_and_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts of every stored document with their unit of measure and dimension members, from the same single parse."""
    parsed = parse_documents(latest_documents(xbrl_documents(spark, base_dir)), detailed=True)
    return facts_of(parsed, extra=("unit", "dimensions"))


def xbrl_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored URLs without a usable fetch, or whose document is malformed or has a broken context."""
    docs = xbrl_documents(spark, base_dir)
    return missing_documents(docs).unionByName(rejects_of(parse_documents(latest_documents(docs))))


def facts_with_year(
    facts: DataFrame, years: int | Iterable[int] | None = None, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Facts with a ``Year`` for each year their end date or instant falls in; tags stripped."""
    end_year = year_as_written(strip_space("end_date"))
    instant_year = year_as_written(strip_space("instant"))
    candidates = F.array_distinct(F.filter(F.array(end_year, instant_year), lambda y: y.isNotNull()))
    out = facts.select(
        F.explode(candidates).alias("Year"),
        "url", "fact_pos", strip_space("tag").alias("tag"), "value", "contextRef", "identifier", *extra,
    )
    wanted = _years(years)
    if wanted is not None:
        out = out.filter(F.col("Year").isin(wanted))
    return out


def facts_in_year(spark: SparkSession, base_dir: str, year: int = 2020) -> DataFrame:
    """Facts of the whole store whose end date or instant falls in ``year``."""
    return facts_with_year(xbrl_facts(spark, base_dir), year)


def parse_worklist_documents(work: DataFrame, documents: DataFrame, detailed: bool = False) -> DataFrame:
    """Parse each worklist document once; every output row carries the URL's ``targets``.

    The worklist is reduced to one row per URL (its years and orders) and
    joined to the bodies by URL, reusing the partitioning of the per-URL fetch
    choice; the parse carries those targets onto each output row, so facts are
    never shuffled to meet the worklist again.
    """
    targets = work.groupBy("url").agg(F.collect_list(F.struct("Year", "doc_order")).alias("targets"))
    wanted = documents.join(targets.select("url"), "url", "left_semi")
    docs = latest_documents(wanted).join(targets, "url")
    return parse_documents(docs, carry="targets", detailed=detailed)


def first_values(parsed: DataFrame, years: int | Iterable[int] | None = None) -> DataFrame:
    """(Year, identifier, tag, value) from parsed worklist documents.

    A fact counts when its report's period ends in the year and its own date is
    in that year; "first" is worklist order, then document order.  ``min_by``
    aggregates map-side, so a company with many reports is combined before the
    shuffle.
    """
    facts = parsed.filter((F.col("kind") == "fact") & F.col("identifier").isNotNull() & F.col("value").isNotNull())
    dated = facts.select(
        "identifier", strip_space("tag").alias("tag"), "value", "fact_pos", F.explode("targets").alias("t"),
        year_as_written(strip_space("end_date")).alias("end_year"), year_as_written(strip_space("instant")).alias("instant_year"),
    ).filter((F.col("t.Year") == F.col("end_year")) | (F.col("t.Year") == F.col("instant_year")))
    kept = dated.select("t.Year", "identifier", "tag", "value", "t.doc_order", "fact_pos")
    wanted = _years(years)
    if wanted is not None:
        kept = kept.filter(F.col("Year").isin(wanted))
    return kept.groupBy("Year", "identifier", "tag").agg(
        F.min_by("value", F.struct("doc_order", "fact_pos")).alias("value")
    )


def values_and_rejects(parsed: DataFrame) -> DataFrame:
    """The part of parsed worklist documents that ``first_values`` and ``rejects_of`` read, for jobs that land it."""
    reject = F.col("kind") == "reject"
    return parsed.filter(reject | ((F.col("kind") == "fact") & F.col("identifier").isNotNull() & F.col("value").isNotNull())).select(
        "kind", F.when(reject, F.col("url")).alias("url"), "reason",
        "fact_pos", "tag", "value", "identifier", "end_date", "instant", F.when(~reject, F.col("targets")).alias("targets"))


def accounts_long(hits: DataFrame, documents: DataFrame, years: int | Iterable[int] | None = None) -> DataFrame:
    """(Year, identifier, tag, value): each company's first value per tag from the year's reports.

    Only documents on the worklist are parsed, each once (see
    ``parse_worklist_documents`` and ``first_values``).
    """
    return first_values(parse_worklist_documents(worklist(hits, years), documents), years)


def worklist_rejects(work: DataFrame, documents: DataFrame, parsed: DataFrame) -> DataFrame:
    """Worklist URLs without a usable fetch (``missing``) and parsed documents that were rejected."""
    urls = work.select("url").distinct()
    fetched = usable_fetches(documents).select("url").distinct()
    missing = urls.join(fetched, "url", "left_anti").select("url", F.lit("missing").alias("reason"))
    return missing.unionByName(rejects_of(parsed))


def accounts_wide(spark: SparkSession, base_dir: str, years: int | Iterable[int] | None = None) -> DataFrame:
    """Company-by-tag values of each year's annual reports, in long form (every year by default)."""
    return accounts_long(filing_hits(spark, base_dir), xbrl_documents(spark, base_dir), years)


def tag_coverage(accounts: DataFrame) -> DataFrame:
    """Per (Year, tag): companies reporting it and their share of the year's companies."""
    per_tag = accounts.groupBy("Year", "tag").agg(F.count_distinct("identifier").alias("companies"))
    per_year = accounts.groupBy("Year").agg(F.count_distinct("identifier").alias("n"))
    return per_tag.join(per_year, "Year").select(
        "Year", "tag", "companies", (F.col("companies") / F.col("n")).alias("share")
    )


def accounts_tag_coverage(spark: SparkSession, base_dir: str, years: int | Iterable[int] | None = None) -> DataFrame:
    """``tag_coverage`` of each year's accounts, written once so that both counts share one parse of the documents."""
    accounts, landed = materialize(accounts_wide(spark, base_dir, years).select("Year", "identifier", "tag"), "tags")
    return settled(tag_coverage(accounts), landed)


def key_figures(accounts: DataFrame) -> DataFrame:
    """One row per (Year, identifier) with any key figure, read as numbers; equity ratio."""
    figures = accounts.filter(F.col("tag").isin(list(KEY_FIGURES)))
    wide = figures.groupBy("Year", "identifier").agg(
        *[F.max(F.when(F.col("tag") == t, F.col("value"))).alias(n) for t, n in KEY_FIGURES.items()]
    )
    nums = wide.select("Year", "identifier", *[decimal_or_null(n).alias(n) for n in KEY_FIGURES.values()])
    return nums.withColumn(
        "equity_ratio",
        F.when(F.col("assets").isNotNull() & (F.col("assets") != 0) & F.col("equity").isNotNull(),
               F.col("equity") / F.col("assets")),
    )


def key_figures_numeric(spark: SparkSession, base_dir: str, years: int | Iterable[int] | None = None) -> DataFrame:
    return key_figures(accounts_wide(spark, base_dir, years))


def revenue_growth(figures: DataFrame) -> DataFrame:
    """Year-over-year revenue growth between consecutive years of one identifier."""
    by_year = Window.partitionBy("identifier").orderBy("Year")
    known = figures.filter(F.col("revenue").isNotNull()).select(
        "identifier", "Year", "revenue",
        F.lag("revenue").over(by_year).alias("previous_revenue"), F.lag("Year").over(by_year).alias("previous_year"),
    )
    return known.filter((F.col("previous_year") == F.col("Year") - 1) & (F.col("previous_revenue") != 0)).select(
        "identifier", "Year", "revenue", "previous_revenue",
        (F.col("revenue") / F.col("previous_revenue") - 1).alias("growth"),
    )


def revenue_growth_yoy(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue_growth(key_figures_numeric(spark, base_dir))


def _rounding(decimals: Column) -> Column:
    """Half a unit of the last digit that a figure is exact to; 0 where ``decimals`` is not a whole number.

    Figures have six decimals, so the rounding of finer ones never matters.
    """
    digits = strip_space(decimals)
    places = F.when(digits.rlike(r"^[+-]?[0-9]{1,9}$"), digits.try_cast("int"))
    text = F.when(places > 6, "0").when(places >= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), places), F.lit("5"))).when(
        places < 0, F.concat(F.lit("5"), F.repeat(F.lit("0"), F.least(-places, F.lit(23)) - 1)))
    return F.coalesce(text, F.lit("0")).cast("decimal(30,7)")


def restatements(parsed: DataFrame, first: int, last: int) -> DataFrame:
    """Figures that a year's reports and the next year's reports both give for the same period.

    ``parsed`` are detailed documents of the worklists of ``first`` to ``last`` + 1, with their
    ``targets``.  Only totals count: figures with a unit and without dimensions.  Of each side
    the first figure in worklist order counts, then in document order.  A figure
    has ``changed`` if the two differ by more than their roundings explain.
    """
    figures = facts_of(parsed, extra=("unit", "dimensions", "targets")).select(
        "*", strip_space("identifier").alias("company"), exact_decimal_or_null("value").alias("figure"),
        _rounding(F.col("decimals")).alias("rounding"),
    ).filter("unit IS NOT NULL AND size(dimensions) = 0 AND company <> '' AND figure IS NOT NULL")
    years = F.array_distinct(F.filter(
        F.array(year_as_written(strip_space("end_date")), year_as_written(strip_space("instant"))), lambda y: y.isNotNull()))
    sides = figures.withColumn("Year", F.explode(years)).filter(F.col("Year").between(first, last)).withColumn(
        "t", F.explode("targets")).filter((F.col("t.Year") - F.col("Year")).isin(0, 1))
    order = F.struct("t.doc_order", "fact_pos")
    kept = F.struct("figure", "rounding")
    own, next_year = F.col("t.Year") == F.col("Year"), F.col("t.Year") == F.col("Year") + 1
    both = sides.groupBy(
        "Year", F.col("company").alias("identifier"), strip_space("tag").alias("tag"), "unit", "start_date", "end_date", "instant",
    ).agg(F.min_by(F.when(own, kept), F.when(own, order)).alias("a"),
          F.min_by(F.when(next_year, kept), F.when(next_year, order)).alias("b")).filter("a IS NOT NULL AND b IS NOT NULL")
    difference = F.col("b.figure") - F.col("a.figure")
    return both.select(
        "Year", "identifier", "tag", "unit", "start_date", "end_date", "instant",
        F.col("a.figure").alias("reported"), F.col("b.figure").alias("restated"),
        difference.cast("decimal(38,6)").alias("difference"),
        F.coalesce(F.abs(difference).try_cast("decimal(38,7)") > F.col("a.rounding") + F.col("b.rounding"), F.lit(True))
        .alias("changed"))


def restated_figures(spark: SparkSession, base_dir: str, first: int = 2012, last: int = 2023) -> DataFrame:
    """Each figure of the annual reports beside the comparative figure of the next year's report."""
    work = worklist(filing_hits(spark, base_dir), [*year_range(first, last), last + 1])
    return restatements(parse_worklist_documents(work, xbrl_documents(spark, base_dir), detailed=True), first, last)


def conflicting_xbrl_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts given twice in one document for one tag and context with different (stripped) values."""
    facts = xbrl_facts(spark, base_dir).filter(F.col("value").isNotNull())
    grouped = facts.groupBy("url", "tag", "contextRef").agg(
        F.first("identifier", ignorenulls=True).alias("identifier"),
        F.count_distinct(strip_space("value")).cast("int").alias("distinct_values"),
        F.count("*").cast("int").alias("facts"),
    )
    return grouped.filter(F.col("distinct_values") >= 2).select(
        "url", "tag", "contextRef", "identifier", "distinct_values", "facts"
    )


def balance_sheet_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Instants whose first total assets differ from first total liabilities and equity."""
    facts = xbrl_facts(spark, base_dir).filter(
        F.col("tag").isin("Assets", "LiabilitiesAndEquity") & F.col("value").isNotNull()
        & F.col("instant").isNotNull() & (F.col("instant") != "")
    )
    first = facts.groupBy("url", "contextRef").agg(
        F.first("identifier").alias("identifier"),
        F.first("instant").alias("instant"),
        F.min(F.when(F.col("tag") == "Assets", F.struct("fact_pos", "value"))).getField("value").alias("a"),
        F.min(F.when(F.col("tag") == "LiabilitiesAndEquity", F.struct("fact_pos", "value"))).getField("value").alias("l"),
    )
    nums = first.select(
        "url", "contextRef", "identifier", "instant",
        exact_decimal_or_null("a").alias("assets"),
        exact_decimal_or_null("l").alias("liabilities_and_equity"),
    )
    return nums.filter(
        F.col("assets").isNotNull() & F.col("liabilities_and_equity").isNotNull()
        & (F.col("assets") != F.col("liabilities_and_equity"))
    ).withColumn("difference", (F.col("assets") - F.col("liabilities_and_equity")).cast("decimal(38,6)"))


def frequent_tags(facts: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most reported tags (stripped, case kept) with their fact counts.

    Counting is a hash aggregation with map-side combining, so even a tag
    carried by a third of all facts costs one partial count per task; only the
    top ``k`` rows reach the driver.
    """
    counts = facts.groupBy(strip_space("tag").alias("tag")).agg(F.count("*").alias("facts"))
    return counts.orderBy(F.col("facts").desc(), F.col("tag")).limit(k)


def frequent_tags_approx(spark: SparkSession, base_dir: str, k: int = 50) -> DataFrame:
    return frequent_tags(xbrl_facts(spark, base_dir), k)

