"""Reference SQL (DuckDB) for the filing jobs, used to test them.

Each constant computes, straight from ``filing_hits``, what the job of the same
name returns with its default parameters.  Identical landed copies of a hit
are equal rows, so a per-row number is enough to keep them apart.
"""

from __future__ import annotations


def _date(expr: str) -> str:
    """A text's first ten characters as a date, or null."""
    head = f"substr({expr}, 1, 10)"
    return (f"CASE WHEN regexp_full_match({head}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({head}, '%Y-%m-%d') AS DATE) END")


_START = "_source.regnskab.regnskabsperiode.startDato"
_END = "_source.regnskab.regnskabsperiode.slutDato"

# Winning URL per hit row and (type, format) pair.
_PAIRS = f"""
WITH numbered AS (
  SELECT row_number() OVER () AS rid, _id, _source FROM filing_hits
), entries AS (
  SELECT rid, _id, _source, e.pos, e.m FROM numbered, unnest(_source.dokumenter) WITH ORDINALITY AS e(m, pos)
), typed AS (
  SELECT rid, _id, _source, pos,
    CASE WHEN map_contains(m, 'dokumentType') THEN map_extract_value(m, 'dokumentType') ELSE 'UNKNOWN' END AS t,
    CASE map_extract_value(m, 'dokumentMimeType')
      WHEN 'application/xhtml+xml' THEN 'html' WHEN 'application/pdf' THEN 'pdf'
      WHEN 'application/xml' THEN 'xml' WHEN 'image/tiff' THEN 'tiff' END AS f,
    CASE WHEN map_contains(m, 'dokumentUrl') THEN map_extract_value(m, 'dokumentUrl') ELSE '' END AS url
  FROM entries
), pairs AS (
  SELECT rid, _id, _source, t AS dokumentType, f AS format, url,
    row_number() OVER (PARTITION BY rid, t, f ORDER BY pos DESC) AS last
  FROM typed WHERE f IS NOT NULL AND t IS NOT NULL AND t <> ''
)"""

FILING_DOCUMENT_URLS_SQL = _PAIRS + """
SELECT _id, dokumentType, format, url FROM pairs WHERE last = 1"""

DOCUMENT_FORMAT_MIX_SQL = _PAIRS + f"""
SELECT CAST(year({_date(_END)}) AS INTEGER) AS Year, dokumentType, format,
  count(DISTINCT _id) AS filings,
  count(DISTINCT CASE WHEN url = '' THEN _id END) AS empty_urls,
  count(DISTINCT CASE WHEN url IS NULL THEN _id END) AS null_urls
FROM pairs WHERE last = 1
GROUP BY ALL"""

FILINGS_IN_2020_SQL = f"""
SELECT _id, _source.cvrNummer AS cvrNummer, {_START} AS startDato, {_END} AS slutDato, 2020 AS Year
FROM filing_hits
WHERE coalesce(year({_date(_START)}) = 2020, false) OR coalesce(year({_date(_END)}) = 2020, false)"""

FILING_HITS_QUARANTINE_SQL = f"""
SELECT DISTINCT _id, _source.cvrNummer AS cvrNummer,
  CASE WHEN _source.cvrNummer IS NULL THEN 'missing_company_number'
       WHEN _source.regnskab IS NULL OR _source.regnskab.regnskabsperiode IS NULL THEN 'missing_period'
       WHEN {_date(_START)} IS NULL OR {_date(_END)} IS NULL THEN 'bad_date'
       WHEN {_date(_START)} > {_date(_END)} THEN 'reversed_period'
       WHEN _source.dokumenter IS NULL THEN 'missing_documents' END AS reason
FROM filing_hits
WHERE reason IS NOT NULL"""

FILING_DELAY_STATS_SQL = f"""
WITH one AS (
  SELECT DISTINCT _id, _source.cvrNummer AS cvr, {_date(_END)} AS period_end,
    {_date('_source.offentliggoerelsesTidspunkt')} AS published, _source.omgoerelse AS correction
  FROM filing_hits
)
SELECT CAST(year(period_end) AS INTEGER) AS Year, count(*) AS filings,
  avg(published - period_end) AS mean_delay_days, CAST(max(published - period_end) AS INTEGER) AS max_delay_days,
  count(*) FILTER (WHERE correction) AS corrections
FROM one WHERE cvr IS NOT NULL AND period_end IS NOT NULL AND published IS NOT NULL
GROUP BY 1"""

REPEATED_FILINGS_PER_PERIOD_SQL = f"""
SELECT _source.cvrNummer AS cvrNummer, {_START} AS startDato, {_END} AS slutDato,
  count(DISTINCT _id) AS filings, count(DISTINCT CASE WHEN _source.omgoerelse THEN _id END) AS corrections
FROM filing_hits
WHERE _source.cvrNummer IS NOT NULL AND _source.regnskab.regnskabsperiode IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT _id) >= 2"""

FILING_VERSIONS_CURRENT_SQL = f"""
WITH rows AS (
  SELECT DISTINCT _source.cvrNummer AS cvrNummer, {_START} AS startDato, {_END} AS slutDato, _id,
    _source.offentliggoerelsesTidspunkt AS offentliggoerelsesTidspunkt, _source.omgoerelse AS omgoerelse,
    TRY_CAST(_source.offentliggoerelsesTidspunkt AS TIMESTAMPTZ) AS instant
  FROM filing_hits
  WHERE _source.cvrNummer IS NOT NULL AND _source.regnskab.regnskabsperiode IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cvrNummer, startDato, slutDato
                               ORDER BY instant IS NULL, instant DESC, coalesce(omgoerelse, false) DESC, _id DESC) AS rk,
    count(*) OVER (PARTITION BY cvrNummer, startDato, slutDato) AS filings
  FROM rows
)
SELECT cvrNummer, startDato, slutDato, _id, offentliggoerelsesTidspunkt, omgoerelse, filings
FROM ranked WHERE rk = 1"""

# Report URLs per period-end year with the first table row giving them (rows numbered in file order).
REPORT_WORKLIST_SQL = _PAIRS + f"""
SELECT CAST(year({_date(_END)}) AS INTEGER) AS Year, url, min(rid) - 1 AS doc_order
FROM pairs
WHERE last = 1 AND dokumentType = 'AARSRAPPORT' AND format = 'xml' AND url IS NOT NULL
  AND year({_date(_END)}) IS NOT NULL
GROUP BY ALL"""

# Worklist rows with the body of their URL's latest usable fetch.
DOCUMENT_BODIES_SQL = f"""
WITH work AS ({REPORT_WORKLIST_SQL}),
latest AS (
  SELECT url, arg_max(content, fetched_at) AS content FROM xbrl_documents
  WHERE content IS NOT NULL AND octet_length(content) > 0 GROUP BY url
)
SELECT work.Year, work.url, work.doc_order, latest.content FROM work JOIN latest USING (url)"""

# The continuous filings table at the end of the stream: one row per _id with fixed URL columns.
FILING_STREAM_FLAT_SQL = _PAIRS + """, flat AS (
  SELECT n._id, any_value(n._source) AS src,
    max(p.url) FILTER (WHERE p.dokumentType = 'AARSRAPPORT' AND p.format = 'pdf' AND p.last = 1) AS AARSRAPPORT_pdf,
    max(p.url) FILTER (WHERE p.dokumentType = 'AARSRAPPORT' AND p.format = 'xml' AND p.last = 1) AS AARSRAPPORT_xml,
    max(p.url) FILTER (WHERE p.dokumentType = 'AARSRAPPORT' AND p.format = 'html' AND p.last = 1) AS AARSRAPPORT_html,
    max(p.url) FILTER (WHERE p.dokumentType = 'AARSRAPPORT' AND p.format = 'tiff' AND p.last = 1) AS AARSRAPPORT_tiff,
    max(p.url) FILTER (WHERE p.dokumentType = 'AARSRAPPORT_ESEF' AND p.format = 'html' AND p.last = 1)
      AS AARSRAPPORT_ESEF_html,
    max(p.url) FILTER (WHERE p.dokumentType = 'TILLAEG' AND p.format = 'pdf' AND p.last = 1) AS TILLAEG_pdf
  FROM numbered n LEFT JOIN pairs p ON p.rid = n.rid
  WHERE n.rid IN (SELECT min(rid) FROM numbered GROUP BY _id)
  GROUP BY n._id
)
SELECT _id, src.cvrNummer AS cvrNummer, src.offentliggoerelsesTidspunkt AS offentliggoerelsesTidspunkt,
  src.regnskab.regnskabsperiode.startDato AS regnskab_regnskabsperiode_startDato,
  src.regnskab.regnskabsperiode.slutDato AS regnskab_regnskabsperiode_slutDato,
  AARSRAPPORT_pdf, AARSRAPPORT_xml, AARSRAPPORT_html, AARSRAPPORT_tiff, AARSRAPPORT_ESEF_html, TILLAEG_pdf
FROM flat"""

# Daily counts at the end of the stream: one row per publication day.
FILING_STREAM_DAILY_COUNTS_SQL = f"""
SELECT {_date('_source.offentliggoerelsesTidspunkt')} AS day, count(DISTINCT _id) AS filings,
  count(DISTINCT _source.cvrNummer) AS companies, count(DISTINCT CASE WHEN _source.omgoerelse THEN _id END) AS corrections
FROM filing_hits
WHERE {_date('_source.offentliggoerelsesTidspunkt')} IS NOT NULL
GROUP BY 1"""

# One flat row per hit with one URL column per (type, format) pair found in any hit (a dynamic pivot).
FILINGS_FLAT_SQL = """
WITH pivoted AS (
  PIVOT (""" + _PAIRS + """
    SELECT rid, dokumentType || '_' || format AS name, url FROM pairs WHERE last = 1)
  ON name USING first(url) GROUP BY rid
), hits AS (
  SELECT row_number() OVER () AS rid, * FROM filing_hits
)
SELECT _index, _type, _id, _score, _source.cvrNummer AS cvrNummer, _source.sagsNummer AS sagsNummer,
  _source.offentliggoerelsestype AS offentliggoerelsestype,
  _source.offentliggoerelsesTidspunkt AS offentliggoerelsesTidspunkt,
  _source.indlaesningsTidspunkt AS indlaesningsTidspunkt, _source.omgoerelse AS omgoerelse,
  _source.regnskab.regnskabsperiode.startDato AS regnskab_regnskabsperiode_startDato,
  _source.regnskab.regnskabsperiode.slutDato AS regnskab_regnskabsperiode_slutDato,
  pivoted.* EXCLUDE (rid)
FROM hits LEFT JOIN pivoted USING (rid)"""
