"""Saved company search-response pages → one row per search hit.

A page row holds the raw response body as JSON text.  The body is parsed once
with a declared schema (pruned to the fields a job needs), and ``hits.hits`` is
exploded with its position.  A body that does not parse, or has no
``hits.hits`` list, contributes no hits; such pages are reported by
``page_quarantine``.  Nothing is deduplicated here: a hit repeated on the next
page, and a company returned by several runs, give one row each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regnest.functions.text import in_year
from regnest.schemas import COMPANY_PAGE, company_schema, page_schema
from regnest.session import PAGE_PARTITIONS_CONF

PAGE_COLUMNS = ("page_id", "run_id", "query_year", "page_no", "fetched_at")
ENVELOPE = ("_index", "_type", "_id", "_score")


def read_company_pages(spark: SparkSession, path: str) -> DataFrame:
    """Scan saved pages with their declared column schema.

    A row group is parsed by one task.  Where pages are stored in few large row
    groups, the setting ``regnest.page.partitions`` shuffles them over that many tasks.
    """
    pages = spark.read.schema(COMPANY_PAGE).parquet(path)
    partitions = spark.conf.get(PAGE_PARTITIONS_CONF, None)
    return pages.repartition(int(partitions)) if partitions else pages


def whole_json(body: Column, schema: str) -> Column:
    """``body`` parsed as ``schema`` if the whole text is one JSON value, else null.

    The text is read as the only element of an array, because text after an
    object would otherwise be ignored.
    """
    values = F.from_json(F.concat(F.lit("["), body, F.lit("]")), f"array<{schema}>")
    return F.when(F.size(values) == 1, F.get(values, F.lit(0)))


def parse_pages(pages: DataFrame, company_type: str) -> DataFrame:
    """Add ``page`` (the parsed body) and ``readable``, whether the whole body is JSON, to every page row."""
    parsed = pages.withColumn("page", whole_json(F.col("body"), page_schema(company_type)))
    return parsed.withColumn("readable", F.col("page").isNotNull())


def explode_hits(parsed: DataFrame) -> DataFrame:
    """One row per hit of a readable page, with its 0-based ``hit_pos``."""
    cols = [c for c in PAGE_COLUMNS if c in parsed.columns]
    return parsed.select(
        *cols, F.posexplode("page.hits.hits").alias("hit_pos", "hit")
    ).select(
        *cols,
        F.col("hit_pos").cast("int").alias("hit_pos"),
        *[F.col(f"hit.{c}").alias(c) for c in ENVELOPE],
        F.col("hit._source.Vrvirksomhed").alias("company"),
    )


def company_hits(
    pages: DataFrame, fields: list[str] | tuple[str, ...] | None = None, year: int | None = None
) -> DataFrame:
    """Hits whose ``company`` column is the parsed company object.

    ``fields`` prunes the company schema to the lists a job reads (the keys are
    always kept); ``year`` keeps only hits last updated in that calendar year,
    judged on the date as written.
    """
    hits = explode_hits(parse_pages(pages, company_schema(fields)))
    if year is not None:
        hits = hits.filter(in_year(F.col("company.sidstOpdateret"), year))
    return hits


def raw_company_hits(pages: DataFrame) -> DataFrame:
    """Hits whose ``company`` column is the company object's own JSON text.

    The JSON parser keeps the raw text of an object read into a string field,
    so every key (also keys outside the declared schema) and every null value
    survives.  The keys are then read from that text.
    """
    hits = explode_hits(parse_pages(pages, "string"))
    keys = F.from_json("company", "cvrNummer bigint, enhedsNummer bigint, sidstOpdateret string")
    return hits.withColumn("k", keys).select(
        *[c for c in hits.columns if c != "company"],
        F.col("k.cvrNummer").alias("cvrNummer"),
        F.col("k.enhedsNummer").alias("enhedsNummer"),
        F.col("k.sidstOpdateret").alias("sidstOpdateret"),
        "company",
    )


def read_hit_lines(
    spark: SparkSession, path: str, fields: list[str] | tuple[str, ...] | None = None
) -> DataFrame:
    """Read hits saved as JSON Lines (one hit object per line) back as hit rows.

    The result has the envelope columns and a parsed ``company`` object (pruned
    to ``fields``), like the hits of saved pages, so every company job can run
    on a raw export as well.
    """
    hit = (
        "_index string, _type string, _id string, _score double, "
        f"_source struct<Vrvirksomhed:{company_schema(fields)}>"
    )
    rows = spark.read.schema(hit).json(path)
    return rows.select(*ENVELOPE, F.col("_source.Vrvirksomhed").alias("company"))


def page_quarantine(pages: DataFrame) -> DataFrame:
    """Unreadable pages and hits without a company number.

    A page is unreadable when its body is not JSON or has no ``hits.hits`` list;
    a readable copy of the same run and page number does not make a broken copy
    readable, but the broken copy never hides the readable one either.
    """
    parsed = parse_pages(pages, "struct<cvrNummer:bigint>")
    bad_pages = parsed.filter(F.col("page.hits.hits").isNull()).select(
        "page_id", "run_id", "page_no", F.lit(None).cast("int").alias("hit_pos"),
        F.lit("unparseable_page").alias("reason"),
    )
    bad_hits = (
        explode_hits(parsed)
        .filter(F.col("company.cvrNummer").isNull())
        .select("page_id", "run_id", "page_no", "hit_pos", F.lit("missing_company_number").alias("reason"))
    )
    return bad_pages.unionByName(bad_hits)


def hits_total(page: str = "page") -> F.Column:
    """The server's announced hit count: a plain number or the ``value`` of an object."""
    raw = F.col(f"{page}.hits.total")
    as_number = raw.try_cast("bigint")
    as_object = F.from_json(raw, "value bigint").getField("value")
    return F.coalesce(as_number, F.when(F.trim(raw).startswith("{"), as_object))
