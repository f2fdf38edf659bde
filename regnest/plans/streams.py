"""Streaming jobs run to completion over the landed tables, returning their result tables.

Each job drains its source with an ``availableNow`` trigger into a sink and a
checkpoint under ``extract_root(spark, base_dir)/streams/<job>``; running it again resumes
from the checkpoint, so rows are neither lost nor repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regnest.session import extract_root, table_path
from regnest.streaming import jobs


def _paths(spark: SparkSession, base_dir: str, name: str) -> tuple[str, str]:
    base = f"{extract_root(spark, base_dir)}/streams/{name}"
    return f"{base}/sink", f"{base}/checkpoint"


def filing_stream_flat(spark: SparkSession, base_dir: str) -> DataFrame:
    sink, checkpoint = _paths(spark, base_dir, "filing_stream_flat")
    jobs.filing_stream_flat(spark, table_path(base_dir, "filing_hits"), sink, checkpoint)
    return spark.read.parquet(sink)


def filing_stream_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    sink, checkpoint = _paths(spark, base_dir, "filing_stream_daily_counts")
    jobs.filing_stream_daily_counts(spark, table_path(base_dir, "filing_hits"), sink, checkpoint)
    return jobs.daily_counts_result(spark, sink)


def company_stream_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    sink, checkpoint = _paths(spark, base_dir, "company_stream_upsert")
    jobs.company_stream_upsert(spark, table_path(base_dir, "company_pages"), sink, checkpoint)
    return jobs.company_upsert_result(spark, sink)


def document_stream_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    sink, checkpoint = _paths(spark, base_dir, "document_stream_facts")
    jobs.document_stream_facts(spark, table_path(base_dir, "xbrl_documents"), sink, checkpoint)
    return jobs.document_facts_result(spark, sink)
