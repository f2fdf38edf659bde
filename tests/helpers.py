"""Builders of small inputs for tests: saved pages, filing hits and report documents."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from regnest.schemas import COMPANY_PAGE, XBRL_DOCUMENT, filing_hit_schema


def page_body(companies: list[dict], total=None) -> str:
    hits = [
        {"_index": "idx", "_type": "_doc", "_id": str(c.get("enhedsNummer")), "_score": 1.0,
         "_source": {"Vrvirksomhed": c}}
        for c in companies
    ]
    return json.dumps({"_scroll_id": "s", "hits": {"total": len(hits) if total is None else total, "hits": hits}})


def pages_df(spark: SparkSession, bodies: list[str], run_id: str = "r1", query_year: int = 2020) -> DataFrame:
    t0 = dt.datetime(2021, 1, 5)
    rows = [
        (i, run_id, query_year, i, "s", t0 + dt.timedelta(minutes=i), b) for i, b in enumerate(bodies)
    ]
    return spark.createDataFrame(rows, COMPANY_PAGE)


def filing_hits_df(spark: SparkSession, hits: list[dict]) -> DataFrame:
    rows = []
    for h in hits:
        rows.append((
            h.get("_index", "f"), h.get("_type", "_doc"), h["_id"], h.get("_score"), h["_source"],
            h.get("landed_at", dt.datetime(2021, 1, 1)),
        ))
    return spark.createDataFrame(rows, filing_hit_schema())


def documents_df(spark: SparkSession, docs: list[tuple]) -> DataFrame:
    """Rows of (url, fetched_at, http_status, content)."""
    rows = [(u, t, s, "application/xml", c) for u, t, s, c in docs]
    return spark.createDataFrame(rows, XBRL_DOCUMENT)


def period(start, end):
    return {"gyldigFra": start, "gyldigTil": end}
