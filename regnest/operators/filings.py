"""Published filings: document URL columns, flat rows and period filters.

Document lists are resolved inside each row with higher-order functions
(``transform``/``filter``/``array_distinct``), so "last entry wins" needs no
row id, no grouping and no shuffle, and identical repeated hits simply give
identical rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regnest.functions.text import date_as_written, in_year
from regnest.operators.flatten import leaf_columns

# Document MIME types and the file-format names used in URL column names (exact match).
MIME_FORMATS: dict[str, str] = {
    "application/xhtml+xml": "html",
    "application/pdf": "pdf",
    "application/xml": "xml",
    "image/tiff": "tiff",
}

# Type given to a document entry that has no type key at all.
UNKNOWN_TYPE = "UNKNOWN"

ENVELOPE = ("_index", "_type", "_id", "_score")


def _format_of(mime: Column) -> Column:
    expr = None
    for m, f in MIME_FORMATS.items():
        expr = F.when(mime == F.lit(m), F.lit(f)) if expr is None else expr.when(mime == F.lit(m), F.lit(f))
    return expr


def document_pairs(docs: Column) -> Column:
    """``array<struct<dokumentType, format, url>>``: one entry per (type, format), last entry winning.

    An entry without a type key gets ``UNKNOWN``; a null or empty type, or a MIME
    type outside ``MIME_FORMATS``, skips the entry.  A missing URL key gives the
    empty string; a null URL stays null and still overrides earlier entries.
    Null ``dokumenter`` gives null.
    """
    entries = F.transform(
        docs,
        lambda m: F.struct(
            F.when(F.map_contains_key(m, "dokumentType"), m.getItem("dokumentType"))
            .otherwise(F.lit(UNKNOWN_TYPE)).alias("dokumentType"),
            _format_of(m.getItem("dokumentMimeType")).alias("format"),
            F.when(F.map_contains_key(m, "dokumentUrl"), m.getItem("dokumentUrl"))
            .otherwise(F.lit("")).alias("url"),
        ),
    )
    kept = F.filter(
        entries,
        lambda e: e.getField("format").isNotNull()
        & e.getField("dokumentType").isNotNull()
        & (e.getField("dokumentType") != F.lit("")),
    )
    keys = F.array_distinct(F.transform(kept, lambda e: F.struct(e.getField("dokumentType").alias("t"),
                                                                  e.getField("format").alias("f"))))
    return F.transform(
        keys,
        lambda k: F.struct(
            k.getField("t").alias("dokumentType"),
            k.getField("f").alias("format"),
            F.try_element_at(
                F.filter(kept, lambda e: (e.getField("dokumentType") == k.getField("t"))
                         & (e.getField("format") == k.getField("f"))),
                F.lit(-1),
            ).getField("url").alias("url"),
        ),
    )


def document_urls(hits: DataFrame) -> DataFrame:
    """Long form: one row per hit and (type, format) pair with its winning URL."""
    return hits.select("_id", F.explode(document_pairs(F.col("_source.dokumenter"))).alias("d")).select(
        "_id", "d.dokumentType", "d.format", "d.url"
    )


def url_column_names(hits: DataFrame) -> list[str]:
    """Sorted ``{type}_{format}`` names found in any hit.

    This is a distinct aggregation over (type, format) pairs with map-side
    combining; only the distinct pairs reach the driver, and their number is
    bounded by the document types times the four formats, not by the data.
    """
    pairs = document_urls(hits).select(F.concat_ws("_", "dokumentType", "format").alias("n")).distinct()
    return sorted(r.n for r in pairs.collect())


def filings_flat(hits: DataFrame, url_columns: list[str] | None = None) -> DataFrame:
    """One row per hit: envelope, non-list publication leaves, one URL column per pair.

    ``url_columns`` fixes the URL columns (as a stream must); by default they
    are the pairs found in the hits.
    """
    if url_columns is None:
        url_columns = url_column_names(hits)
    source_type = hits.schema["_source"].dataType
    leaves = leaf_columns(source_type, "", F.col("_source"), lists="skip")
    pairs = document_pairs(F.col("_source.dokumenter"))
    by_name = F.map_from_entries(
        F.transform(pairs, lambda p: F.struct(F.concat_ws("_", p.getField("dokumentType"), p.getField("format")),
                                              p.getField("url")))
    )
    return hits.select(*ENVELOPE, *leaves, by_name.alias("_urls")).select(
        *ENVELOPE, *_walk_names(source_type, ""),
        *[F.try_element_at("_urls", F.lit(n)).cast(T.StringType()).alias(n) for n in url_columns],
    )


def _walk_names(dt: T.DataType, name: str) -> list[str]:
    if isinstance(dt, T.StructType):
        out: list[str] = []
        for f in dt.fields:
            out += _walk_names(f.dataType, f"{name}_{f.name}" if name else f.name)
        return out
    return [] if isinstance(dt, T.ArrayType) else [name]


def period_dates(hits: DataFrame) -> tuple[Column, Column]:
    per = F.col("_source.regnskab.regnskabsperiode")
    return per.getField("startDato"), per.getField("slutDato")


def period_in_year(hits: DataFrame, year: int) -> Column:
    """True for hits whose period starts or ends in ``year`` (not an overlap test)."""
    start, end = period_dates(hits)
    return in_year(start, year) | in_year(end, year)


def filings_in_year(hits: DataFrame, year: int | None) -> DataFrame:
    """Hits whose period starts or ends in ``year`` (not an overlap test); all hits for None."""
    start, end = period_dates(hits)
    kept = hits if year is None else hits.filter(period_in_year(hits, year))
    return kept.select(
        "_id", F.col("_source.cvrNummer").alias("cvrNummer"), start.alias("startDato"), end.alias("slutDato"),
        F.lit(year).cast("int").alias("Year"),
    )


def filing_checks(hits: DataFrame) -> DataFrame:
    """Distinct hits failing a quality check, with the first failing check."""
    start, end = period_dates(hits)
    s, e = date_as_written(start), date_as_written(end)
    reason = (
        F.when(F.col("_source.cvrNummer").isNull(), "missing_company_number")
        .when(F.col("_source.regnskab").isNull() | F.col("_source.regnskab.regnskabsperiode").isNull(),
              "missing_period")
        .when(s.isNull() | e.isNull(), "bad_date")
        .when(s > e, "reversed_period")
        .when(F.col("_source.dokumenter").isNull(), "missing_documents")
    )
    return (
        hits.select("_id", F.col("_source.cvrNummer").alias("cvrNummer"), reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
        .dropDuplicates(["_id"])
    )
