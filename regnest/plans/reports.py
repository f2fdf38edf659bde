"""A store of parsed reports, so that a document is parsed once however many jobs read it.

Every run adds one folder with the contexts and facts of the fetches that the
store lacks, and last of all the list of these fetches.  Folders are never
changed, and one without its list does not count, so a run that was cut off is
done again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regnest.operators.xbrl import parse_documents
from regnest.plans.accounts import first_values, worklist, xbrl_documents
from regnest.plans.filings import filing_hits
from regnest.session import extract_root
from regnest.sinks import is_complete, subfolders

FETCH = ["url", "fetched_at"]


def _runs(spark: SparkSession, root: str) -> list[str]:
    return [f"{root}/{name}" for name in sorted(subfolders(spark, root)) if is_complete(spark, f"{root}/{name}/fetches")]


def _stored(spark: SparkSession, root: str, part: str) -> DataFrame | None:
    runs = _runs(spark, root)
    return spark.read.parquet(*[f"{run}/{part}" for run in runs]) if runs else None


def store_reports(spark: SparkSession, base_dir: str) -> str:
    """Parse the fetches that the store lacks into it; returns the store's folder."""
    root = f"{extract_root(spark, base_dir)}/parsed-reports"
    documents = xbrl_documents(spark, base_dir)
    keys, known = documents.select(*FETCH), _stored(spark, root, "fetches")
    if known is not None:
        keys = keys.join(known.select(*FETCH), FETCH, "left_anti")
        # The few keys go to the documents, so that bodies are not shuffled.
        documents = documents.join(keys, FETCH, "left_semi")
    n = keys.agg(F.count("*").alias("rows"), F.count_distinct(*FETCH).alias("fetches")).first()
    if known is not None and not n.rows:
        return root
    if n.rows > n.fetches:  # copies of a fetch are equal
        documents = documents.dropDuplicates(FETCH)
    run = f"{root}/{uuid.uuid4().hex}"
    usable = F.length("content") > 0
    parsed = parse_documents(documents.filter(usable), carry="fetched_at", detailed=True)
    missing = documents.filter(~F.coalesce(usable, F.lit(False))).select(
        *FETCH, F.lit("reject").alias("kind"), F.lit("missing").alias("reason"))
    parsed.unionByName(missing, allowMissingColumns=True).write.parquet(f"{run}/rows")
    rows = spark.read.parquet(f"{run}/rows")
    rows.groupBy(*FETCH).agg(
        F.max("reason").alias("reason"), F.count_if(F.col("kind") == "context").alias("contexts"),
        F.count_if(F.col("kind") == "fact").alias("facts")).write.parquet(f"{run}/fetches")
    return root


def _fetches(spark: SparkSession, root: str) -> DataFrame:
    """Every stored fetch and whether it is in use: the latest one of its address that had a body."""
    fetches = _stored(spark, root, "fetches")
    had_body = F.when(~F.col("reason").eqNullSafe("missing"), F.col("fetched_at"))
    latest = F.max(had_body).over(Window.partitionBy("url"))
    return fetches.withColumn("in_use", F.coalesce(had_body == latest, F.lit(False)))


def parsed_report_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bring the store of parsed reports up to date and return one row per fetch: what is stored of it, or why nothing is."""
    return _fetches(spark, store_reports(spark, base_dir)).select(*FETCH, "reason", "contexts", "facts", "in_use")


def stored_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored rows of the fetches in use, as ``parse_documents`` gives them with units and dimensions."""
    root = store_reports(spark, base_dir)
    return _stored(spark, root, "rows").join(_fetches(spark, root).filter("in_use").select(*FETCH), FETCH, "left_semi")


def stored_accounts(spark: SparkSession, base_dir: str, years: int | Iterable[int] | None = None) -> DataFrame:
    """The rows of ``accounts_wide`` from the store: documents that it holds are not parsed again."""
    targets = worklist(filing_hits(spark, base_dir), years).groupBy("url").agg(
        F.collect_list(F.struct("Year", "doc_order")).alias("targets"))
    return first_values(stored_reports(spark, base_dir).join(targets, "url"), years)
