"""Filing jobs over landed search hits of published annual reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regnest.functions.text import date_as_written, year_as_written
from regnest.operators.filings import (
    document_pairs,
    document_urls,
    filing_checks,
    filings_flat as flatten_filings,
    filings_in_year as keep_filings_in_year,
    period_dates,
)
from regnest.schemas import filing_hit_schema
from regnest.session import table_path


def filing_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed filing hits with their declared schema."""
    return spark.read.schema(filing_hit_schema()).parquet(table_path(base_dir, "filing_hits"))


def filing_document_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hit and (document type, format): the URL of the last matching document entry."""
    return document_urls(filing_hits(spark, base_dir))


def filings_flat(spark: SparkSession, base_dir: str, url_columns: list[str] | None = None) -> DataFrame:
    """One flat row per filing hit with one URL column per document type and format."""
    return flatten_filings(filing_hits(spark, base_dir).drop("landed_at"), url_columns)


def filings_in_year(spark: SparkSession, base_dir: str, year: int | None = 2020) -> DataFrame:
    """Hits whose accounting period starts or ends in ``year``."""
    return keep_filings_in_year(filing_hits(spark, base_dir), year)


def filing_hits_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct hits without company number, valid period or document list, with the reason."""
    return filing_checks(filing_hits(spark, base_dir))


def _distinct_hits(hits: DataFrame, cols: dict[str, F.Column]) -> DataFrame:
    """One row per ``_id`` (landed copies of a hit are identical)."""
    return hits.select("_id", *[c.alias(n) for n, c in cols.items()]).dropDuplicates(["_id"])


def filing_delay_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per period-end year: filings, mean and max days from period end to publication, corrections."""
    hits = filing_hits(spark, base_dir)
    _, end = period_dates(hits)
    one = _distinct_hits(hits, {
        "cvr": F.col("_source.cvrNummer"),
        "end": date_as_written(end),
        "published": date_as_written(F.col("_source.offentliggoerelsesTidspunkt")),
        "correction": F.col("_source.omgoerelse"),
    }).filter(F.col("cvr").isNotNull() & F.col("end").isNotNull() & F.col("published").isNotNull())
    delay = F.datediff("published", "end")
    return one.groupBy(F.year("end").alias("Year")).agg(
        F.count("*").alias("filings"),
        F.avg(delay).alias("mean_delay_days"),
        F.max(delay).cast("int").alias("max_delay_days"),
        F.count(F.when(F.col("correction"), 1)).alias("corrections"),
    )


def repeated_filings_per_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Companies with two or more reports for one accounting period (as written)."""
    hits = filing_hits(spark, base_dir)
    start, end = period_dates(hits)
    rows = hits.filter(
        F.col("_source.cvrNummer").isNotNull() & F.col("_source.regnskab.regnskabsperiode").isNotNull()
    ).select(
        "_id", F.col("_source.cvrNummer").alias("cvrNummer"), start.alias("startDato"), end.alias("slutDato"),
        F.col("_source.omgoerelse").alias("omgoerelse"),
    )
    return (
        rows.groupBy("cvrNummer", "startDato", "slutDato")
        .agg(
            F.count_distinct("_id").alias("filings"),
            F.count_distinct(F.when(F.col("omgoerelse"), F.col("_id"))).alias("corrections"),
        )
        .filter(F.col("filings") >= 2)
    )


def distinct_filers_approx(spark: SparkSession, base_dir: str, relative_error: float = 0.01) -> DataFrame:
    """Per period-end year: estimated distinct filing companies (HyperLogLog++) and exact filings."""
    hits = filing_hits(spark, base_dir)
    _, end = period_dates(hits)
    rows = hits.select("_id", F.col("_source.cvrNummer").alias("cvr"), year_as_written(end).cast("int").alias("Year")).filter(
        F.col("cvr").isNotNull() & F.col("Year").isNotNull()
    )
    # Counted apart: beside an exact distinct count, Spark would keep one sketch for every filing instead of every year.
    filers = rows.groupBy("Year").agg(F.approx_count_distinct("cvr", rsd=relative_error).cast("bigint").alias("filers"))
    filings = rows.groupBy("Year").agg(F.count_distinct("_id").alias("filings"))
    return filers.join(filings, "Year").select("Year", "filers", "filings")


def document_format_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per period-end year, document type and format: filings and counts of empty and null URLs."""
    hits = filing_hits(spark, base_dir)
    _, end = period_dates(hits)
    rows = hits.select(
        "_id", year_as_written(end).cast("int").alias("Year"),
        F.explode(document_pairs(F.col("_source.dokumenter"))).alias("d"),
    )
    return rows.groupBy("Year", F.col("d.dokumentType").alias("dokumentType"), F.col("d.format").alias("format")).agg(
        F.count_distinct("_id").alias("filings"),
        F.count_distinct(F.when(F.col("d.url") == "", F.col("_id"))).alias("empty_urls"),
        F.count_distinct(F.when(F.col("d.url").isNull(), F.col("_id"))).alias("null_urls"),
    )


def filing_versions_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current annual report per company and accounting period.

    Among the distinct publications of one company and period (dates as
    written), the current one has the latest publication instant (zone offsets
    applied; an unparseable time loses), then a correction over an original,
    then the larger ``_id``.  ``filings`` counts the period's publications.
    The winner is a ``max_by`` over an ordering key, combined map-side, so a
    company publishing many times per period is reduced before the shuffle.
    """
    hits = filing_hits(spark, base_dir)
    start, end = period_dates(hits)
    published = F.col("_source.offentliggoerelsesTidspunkt")
    instant = published.try_cast("timestamp")
    rows = hits.filter(
        F.col("_source.cvrNummer").isNotNull() & F.col("_source.regnskab.regnskabsperiode").isNotNull()
    ).select(
        F.col("_source.cvrNummer").alias("cvrNummer"), start.alias("startDato"), end.alias("slutDato"), "_id",
        F.struct(
            instant.isNotNull().alias("dated"), instant.alias("instant"),
            F.coalesce(F.col("_source.omgoerelse"), F.lit(False)).alias("correction"), F.col("_id").alias("id"),
        ).alias("key"),
        F.struct("_id", published.alias("offentliggoerelsesTidspunkt"), F.col("_source.omgoerelse").alias("omgoerelse")).alias("pub"),
    )
    best = rows.groupBy("cvrNummer", "startDato", "slutDato").agg(
        F.max_by("pub", "key").alias("w"), F.count_distinct("_id").alias("filings")
    )
    return best.select(
        "cvrNummer", "startDato", "slutDato", F.col("w._id").alias("_id"),
        F.col("w.offentliggoerelsesTidspunkt").alias("offentliggoerelsesTidspunkt"),
        F.col("w.omgoerelse").alias("omgoerelse"), "filings",
    )
