"""Company extract jobs over saved search pages.

Every job takes the folder holding ``company_pages.parquet``.  Jobs that unnest
one list parse pages with a schema pruned to that list, so the JSON parser
skips everything else; none of them shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regnest.operators.changes import item_changes
from regnest.operators.flatten import company_main
from regnest.operators.panels import PANELS, history_panel
from regnest.operators.translate import translate_columns, translate_values
from regnest.operators.store import merge_into, stored_rows
from regnest.operators.versions import combine_companies, company_versions, latest_versions
from regnest.schemas import COMPANY_FIELDS, COMPANY_KEYS
from regnest.session import COMPANY_BUCKETS_CONF, extract_root, table_path
from regnest.sources.pages import (
    company_hits,
    explode_hits,
    hits_total,
    page_quarantine,
    parse_pages,
    raw_company_hits,
    read_company_pages,
)


def pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_company_pages(spark, table_path(base_dir, "company_pages"))


def read_company_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per search hit of every readable page, with the company object as JSON text."""
    hits = raw_company_hits(pages(spark, base_dir))
    return hits.select(
        "page_id", "run_id", "query_year", "hit_pos", "_index", "_type", "_id", "_score",
        "cvrNummer", "enhedsNummer", "sidstOpdateret", "company",
    )


def companies_updated_in_year(spark: SparkSession, base_dir: str, year: int | None = 2020) -> DataFrame:
    """Hits whose company was last updated in ``year`` (the date as written); all hits for None."""
    hits = company_hits(pages(spark, base_dir), fields=(), year=year)
    return hits.select(
        "page_id", "hit_pos",
        F.col("company.cvrNummer").alias("cvrNummer"),
        F.col("company.enhedsNummer").alias("enhedsNummer"),
        F.col("company.sidstOpdateret").alias("sidstOpdateret"),
    )


def panel(spark: SparkSession, base_dir: str, field: str, year: int | None = None) -> DataFrame:
    """The panel table of one history list over every hit (or the hits updated in ``year``)."""
    hits = company_hits(pages(spark, base_dir), fields=(field,), year=year)
    return history_panel(hits, PANELS[field])


def name_history(spark, base_dir, year=None):
    return panel(spark, base_dir, "navne", year)


def secondary_name_history(spark, base_dir, year=None):
    return panel(spark, base_dir, "binavne", year)


def business_address_history(spark, base_dir, year=None):
    return panel(spark, base_dir, "beliggenhedsadresse", year)


def postal_address_history(spark, base_dir, year=None):
    return panel(spark, base_dir, "postadresse", year)


def main_industry_history(spark, base_dir, year=None):
    return panel(spark, base_dir, "hovedbranche", year)


def secondary_industry_1_history(spark, base_dir, year=None):
    return panel(spark, base_dir, "bibranche1", year)


def secondary_industry_2_history(spark, base_dir, year=None):
    return panel(spark, base_dir, "bibranche2", year)


def secondary_industry_3_history(spark, base_dir, year=None):
    return panel(spark, base_dir, "bibranche3", year)


def status_history(spark, base_dir, year=None):
    return panel(spark, base_dir, "virksomhedsstatus", year)


def legal_form_history(spark, base_dir, year=None):
    return panel(spark, base_dir, "virksomhedsform", year)


def annual_employment(spark, base_dir, year=None):
    return panel(spark, base_dir, "aarsbeskaeftigelse", year)


def quarterly_employment(spark, base_dir, year=None):
    return panel(spark, base_dir, "kvartalsbeskaeftigelse", year)


def monthly_employment(spark, base_dir, year=None):
    return panel(spark, base_dir, "maanedsbeskaeftigelse", year)


def phone_history(spark, base_dir, year=None):
    return panel(spark, base_dir, "telefonNummer", year)


def fax_history(spark, base_dir, year=None):
    return panel(spark, base_dir, "telefaxNummer", year)


def email_history(spark, base_dir, year=None):
    return panel(spark, base_dir, "elektroniskPost", year)


def website_history(spark, base_dir, year=None):
    return panel(spark, base_dir, "hjemmeside", year)


def registration_number_history(spark, base_dir, year=None):
    return panel(spark, base_dir, "regNummer", year)


def lifecycle_periods(spark, base_dir, year=None):
    return panel(spark, base_dir, "livsforloeb", year)


def participant_relations(spark, base_dir, year=None):
    return panel(spark, base_dir, "deltagerRelation", year)


def company_attributes(spark, base_dir, year=None):
    return panel(spark, base_dir, "attributter", year)


def main_table(spark: SparkSession, base_dir: str, year: int | None = None) -> DataFrame:
    """The flat main company table: envelope and every non-list company field."""
    non_lists = [n for n, t in COMPANY_FIELDS if not t.startswith("array<")]
    return company_main(company_hits(pages(spark, base_dir), fields=non_lists, year=year))


def english_column_names(spark: SparkSession, base_dir: str, year: int | None = None) -> DataFrame:
    """The main table with English column names from the column dictionary."""
    return translate_columns(main_table(spark, base_dir, year))


def english_values(spark: SparkSession, base_dir: str, year: int | None = None) -> DataFrame:
    """Status history with statuses recoded to English by the value dictionary."""
    return translate_values(status_history(spark, base_dir, year), ["status"])


def company_pages_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unreadable pages and hits without a company number."""
    return page_quarantine(pages(spark, base_dir))


def extract_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per search run: announced total versus distinct hits received, and whether it ended."""
    parsed = parse_pages(pages(spark, base_dir), "struct<cvrNummer:bigint>")
    readable = parsed.filter("readable")
    per_page = readable.select(
        "run_id", "page_no",
        hits_total().alias("announced"),
        (F.size("page.hits.hits") == 0).alias("empty"),
    )
    ids = explode_hits(readable.select("run_id", "page")).select("run_id", "_id").filter(F.col("_id").isNotNull())
    received = ids.groupBy("run_id").agg(F.count_distinct("_id").alias("received_hits"))
    runs = parsed.groupBy("run_id").agg(F.min("query_year").alias("query_year"))
    stats = per_page.groupBy("run_id").agg(
        F.max("announced").alias("announced_total"),
        F.count_distinct("page_no").alias("pages"),
        F.max(F.col("empty").cast("int")).alias("ended"),
    )
    return (
        runs.join(stats, "run_id", "left")
        .join(received, "run_id", "left")
        .select(
            "run_id",
            F.col("query_year").cast("int").alias("query_year"),
            F.col("announced_total").cast("bigint").alias("announced_total"),
            F.coalesce("received_hits", F.lit(0)).cast("bigint").alias("received_hits"),
            F.coalesce("pages", F.lit(0)).cast("int").alias("pages"),
            F.coalesce(F.col("ended") == 1, F.lit(False)).alias("ended"),
        )
        .withColumn(
            "complete",
            F.col("ended") & F.coalesce(F.col("received_hits") == F.col("announced_total"), F.lit(False)),
        )
    )


def current_companies(spark: SparkSession, base_dir: str) -> DataFrame | None:
    """The stored table of every company's latest version, brought up to date with the saved pages.

    Pages that an earlier call merged are not parsed again.  None if no page holds a company.
    """
    buckets = int(spark.conf.get(COMPANY_BUCKETS_CONF, "16"))
    root = f"{extract_root(spark, base_dir)}/current-companies-{buckets}"
    version = merge_into(
        spark, root, F.col("cvrNummer"), buckets, pages(spark, base_dir), ["page_id", "fetched_at"],
        lambda new: company_versions(raw_company_hits(new)), combine_companies)
    return stored_rows(spark, root, version)


def company_version_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the hits of new pages into the current-company table and return it: each company's latest version."""
    current = current_companies(spark, base_dir)
    if current is None:
        return spark.createDataFrame(
            [], "cvrNummer long, enhedsNummer long, sidstOpdateret string, page_id long, hit_pos int, versions int")
    return current.select("cvrNummer", "enhedsNummer", "sidstOpdateret", "page_id", "hit_pos",
                          F.size("seen").alias("versions"))


def latest_companies(spark: SparkSession, base_dir: str, fields: tuple[str, ...] | list[str]) -> DataFrame:
    """Each company's latest version with its ``company`` object pruned to ``fields``, from the current-company table."""
    current = current_companies(spark, base_dir)
    if current is None:
        return latest_versions(company_hits(pages(spark, base_dir), fields=fields))
    wanted = {*fields, *COMPANY_KEYS}
    company = F.struct(*[F.col(f"company.{name}").alias(name) for name, _ in COMPANY_FIELDS if name in wanted])
    return current.select("cvrNummer", "enhedsNummer", "sidstOpdateret", "page_id", "hit_pos", company.alias("company"))


def company_item_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every history item of every company the saved versions that carried it first and last."""
    return item_changes(raw_company_hits(pages(spark, base_dir)), company_version_merge(spark, base_dir), list(PANELS))
