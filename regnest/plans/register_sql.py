"""Reference SQL (DuckDB) for the register analytics, used to test them.

Each constant computes, straight from ``company_pages`` with DuckDB's JSON
functions, what the job of the same name returns with its default
parameters.  ``_LATEST`` picks each company's latest version; ``_ITEMS``
unnests one history list of it with positions and dates read as written.
"""

from __future__ import annotations

from regnest.plans.companies_sql import _HITS


def _date(expr: str) -> str:
    head = f"substr({expr}, 1, 10)"
    return (f"CASE WHEN regexp_full_match({head}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({head}, '%Y-%m-%d') AS DATE) END")


_LATEST = _HITS + """, keyed AS (
  SELECT CAST(json_extract(company, '$.cvrNummer') AS BIGINT) AS cvrNummer, company,
    TRY_CAST(json_extract_string(company, '$.sidstOpdateret') AS TIMESTAMPTZ) AS instant, fetched_at, page_id, hit_pos
  FROM hits
), latest AS (
  SELECT cvrNummer, company FROM (
    SELECT *, row_number() OVER (PARTITION BY cvrNummer ORDER BY instant IS NULL, instant DESC, fetched_at DESC,
                                                         page_id DESC, hit_pos) AS rn
    FROM keyed WHERE cvrNummer IS NOT NULL) WHERE rn = 1
)"""


def _items(name: str, field: str) -> str:
    return f""", {name} AS (
  SELECT cvrNummer, CAST(i.pos - 1 AS INTEGER) AS pos, i.item,
    {_date("json_extract_string(i.item, '$.periode.gyldigFra')")} AS start,
    json_extract_string(i.item, '$.periode.gyldigTil') AS end_raw,
    {_date("json_extract_string(i.item, '$.periode.gyldigTil')")} AS end_date
  FROM latest, unnest(CASE WHEN json_type(company, '$.{field}') = 'ARRAY'
                           THEN CAST(json_extract(company, '$.{field}') AS JSON[]) ELSE [] END)
       WITH ORDINALITY AS i(item, pos)
)"""


def _valid_on(items: str, day: str, key: str = "cvrNummer") -> str:
    """Rows of ``items`` valid on ``day``; the winner per key has rank 1."""
    return f"""(SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY start DESC, pos DESC) AS rk
  FROM {items} WHERE start IS NOT NULL AND start <= {day} AND (end_raw IS NULL OR end_date >= {day}))"""


STATUS_AT_YEAR_END_SQL = _LATEST + _items("status", "virksomhedsstatus") + f""", years AS (
  SELECT DISTINCT cvrNummer, y AS Year FROM latest, range(2010, 2025) AS r(y)
), candidates AS (
  SELECT years.cvrNummer, years.Year, s.item, s.start, s.pos
  FROM years JOIN status s ON s.cvrNummer = years.cvrNummer
  WHERE s.start IS NOT NULL AND s.start <= make_date(years.Year, 12, 31)
    AND (s.end_raw IS NULL OR s.end_date >= make_date(years.Year, 12, 31))
)
SELECT cvrNummer, CAST(Year AS INTEGER) AS Year, json_extract_string(item, '$.status') AS status
FROM (SELECT *, row_number() OVER (PARTITION BY cvrNummer, Year ORDER BY start DESC, pos DESC) AS rk FROM candidates)
WHERE rk = 1"""

NAME_AS_OF_DATE_SQL = _LATEST + _items("names", "navne") + f"""
SELECT cvrNummer, json_extract_string(item, '$.navn') AS navn, json_extract_string(item, '$.periode.gyldigFra') AS gyldigFra
FROM {_valid_on("names", "DATE '2020-12-31'")} WHERE rk = 1"""

STATUS_TRANSITIONS_BY_YEAR_SQL = _LATEST + _items("status", "virksomhedsstatus") + """, distinct_items AS (
  SELECT *, row_number() OVER (PARTITION BY cvrNummer, json_extract_string(item, '$.status'),
                                            json_extract(item, '$.periode') ORDER BY start, pos) AS dup
  FROM status WHERE start IS NOT NULL
), ordered AS (
  SELECT cvrNummer, start, json_extract_string(item, '$.status') AS status,
    lag(json_extract_string(item, '$.status')) OVER (PARTITION BY cvrNummer ORDER BY start, pos) AS prev,
    row_number() OVER (PARTITION BY cvrNummer ORDER BY start, pos) AS k
  FROM distinct_items WHERE dup = 1
)
SELECT CAST(year(start) AS INTEGER) AS Year, prev AS from_status, status AS to_status, count(*) AS transitions
FROM ordered WHERE k > 1 AND prev IS DISTINCT FROM status
GROUP BY ALL"""

FIRM_ENTRY_EXIT_BY_YEAR_SQL = _LATEST + _items("life", "livsforloeb") + """, distinct_items AS (
  SELECT DISTINCT cvrNummer, CAST(item AS VARCHAR) AS item_text, start, end_date FROM life WHERE start IS NOT NULL
), events AS (
  SELECT year(start) AS Year, 1 AS entry, 0 AS exit FROM distinct_items
  UNION ALL
  SELECT year(end_date) AS Year, 0 AS entry, 1 AS exit FROM distinct_items WHERE end_date IS NOT NULL
)
SELECT CAST(Year AS INTEGER) AS Year, sum(entry) AS entries, sum(exit) AS exits FROM events GROUP BY Year"""

EMPLOYMENT_BAND_CONSISTENCY_SQL = _LATEST + """, items AS (
  SELECT cvrNummer, s.series, e.item FROM latest,
    (VALUES ('annual', 'aarsbeskaeftigelse'), ('quarterly', 'kvartalsbeskaeftigelse'),
            ('monthly', 'maanedsbeskaeftigelse')) AS s(series, field),
    unnest(CASE WHEN json_type(company, '$.' || s.field) = 'ARRAY'
                THEN CAST(json_extract(company, '$.' || s.field) AS JSON[]) ELSE [] END) AS e(item)
), checked AS (
  SELECT cvrNummer, series, CAST(json_extract(item, '$.aar') AS BIGINT) AS aar,
    CAST(json_extract(item, '$.kvartal') AS BIGINT) AS kvartal, CAST(json_extract(item, '$.maaned') AS BIGINT) AS maaned,
    CAST(json_extract(item, '$.antalAnsatte') AS BIGINT) AS antalAnsatte,
    json_extract_string(item, '$.intervalKodeAntalAnsatte') AS intervalKodeAntalAnsatte
  FROM items
)
SELECT * FROM checked
WHERE antalAnsatte IS NOT NULL AND regexp_full_match(intervalKodeAntalAnsatte, 'ANTAL_[0-9]+_[0-9]+')
  AND (antalAnsatte < CAST(split_part(intervalKodeAntalAnsatte, '_', 2) AS BIGINT)
       OR antalAnsatte > CAST(split_part(intervalKodeAntalAnsatte, '_', 3) AS BIGINT))"""

_ROLES = _LATEST + """, rels AS (
  SELECT cvrNummer, r.rel FROM latest,
    unnest(CASE WHEN json_type(company, '$.deltagerRelation') = 'ARRAY'
                THEN CAST(json_extract(company, '$.deltagerRelation') AS JSON[]) ELSE [] END) AS r(rel)
  WHERE json_type(r.rel, '$.deltager') = 'OBJECT'
), roles AS (
  SELECT cvrNummer, CAST(json_extract(rel, '$.deltager.enhedsNummer') AS BIGINT) AS participant,
    json_extract_string(rel, '$.deltager.enhedstype') AS enhedstype,
    json_type(o.org, '$.periode') = 'OBJECT' AND json_extract_string(o.org, '$.periode.gyldigTil') IS NULL AS open
  FROM rels, unnest(CASE WHEN json_type(rel, '$.organisationer') = 'ARRAY'
                         THEN CAST(json_extract(rel, '$.organisationer') AS JSON[]) ELSE [] END) AS o(org)
  WHERE json_extract_string(o.org, '$.hovedtype') = 'LEDELSESORGAN'
)"""

PARTICIPANT_BOARD_COUNTS_SQL = _ROLES + """
SELECT participant AS deltagerEnhedsNummer, count(DISTINCT cvrNummer) AS companies,
  count(DISTINCT CASE WHEN open THEN cvrNummer END) AS open_roles
FROM roles WHERE participant IS NOT NULL GROUP BY participant"""

BOARD_INTERLOCKS_SQL = _ROLES + """, people AS (
  SELECT DISTINCT participant, cvrNummer FROM roles WHERE enhedstype = 'PERSON' AND participant IS NOT NULL
)
SELECT a.cvrNummer AS cvr_a, b.cvrNummer AS cvr_b, count(DISTINCT a.participant) AS shared
FROM people a JOIN people b ON a.participant = b.participant AND a.cvrNummer < b.cvrNummer
GROUP BY ALL"""

ACTIVE_COMPANIES_BY_MUNICIPALITY_SQL = _LATEST + _items("status", "virksomhedsstatus") + _items(
    "addresses", "beliggenhedsadresse") + f""", active AS (
  SELECT cvrNummer FROM {_valid_on("status", "DATE '2020-12-31'")}
  WHERE rk = 1 AND json_extract_string(item, '$.status') = 'NORMAL'
), place AS (
  SELECT cvrNummer,
    CASE WHEN json_type(item, '$.kommune') = 'OBJECT' THEN CAST(json_extract(item, '$.kommune.kommuneKode') AS BIGINT) END AS kommuneKode,
    CASE WHEN json_type(item, '$.kommune') = 'OBJECT' THEN json_extract_string(item, '$.kommune.kommuneNavn') END AS kommuneNavn
  FROM {_valid_on("addresses", "DATE '2020-12-31'")} WHERE rk = 1
)
SELECT kommuneKode, kommuneNavn, count(DISTINCT cvrNummer) AS companies
FROM active LEFT JOIN place USING (cvrNummer) GROUP BY ALL"""

ADDRESS_RELOCATION_FLOWS_SQL = _LATEST + _items("addresses", "beliggenhedsadresse") + """, coded AS (
  SELECT cvrNummer, start, pos, CAST(json_extract(item, '$.kommune.kommuneKode') AS BIGINT) AS code
  FROM addresses WHERE start IS NOT NULL AND json_type(item, '$.kommune') = 'OBJECT'
    AND json_extract(item, '$.kommune.kommuneKode') IS NOT NULL AND json_type(item, '$.kommune.kommuneKode') <> 'NULL'
), ordered AS (
  SELECT cvrNummer, start, code, lag(code) OVER (PARTITION BY cvrNummer ORDER BY start, pos) AS prev FROM coded
)
SELECT CAST(year(start) AS INTEGER) AS Year, prev AS from_kommune, code AS to_kommune, count(*) AS moves
FROM ordered WHERE prev IS NOT NULL AND prev <> code GROUP BY ALL"""

BANKRUPTCY_ENTRIES_BY_INDUSTRY_SQL = _LATEST + _items("status", "virksomhedsstatus") + _items(
    "industries", "hovedbranche") + """, entries AS (
  SELECT cvrNummer, start AS day FROM status
  WHERE start IS NOT NULL AND json_extract_string(item, '$.status') = 'UNDER KONKURS'
), matched AS (
  SELECT e.cvrNummer, e.day, json_extract_string(i.item, '$.branchekode') AS code,
    row_number() OVER (PARTITION BY e.cvrNummer, e.day ORDER BY i.start DESC, i.pos DESC) AS rk
  FROM entries e LEFT JOIN industries i ON i.cvrNummer = e.cvrNummer AND i.start IS NOT NULL AND i.start <= e.day
    AND (i.end_raw IS NULL OR i.end_date >= e.day)
)
SELECT CAST(year(day) AS INTEGER) AS Year, code AS branchekode, count(DISTINCT cvrNummer) AS companies
FROM matched WHERE rk = 1 GROUP BY ALL"""

EMPLOYMENT_BY_INDUSTRY_YEAR_SQL = _LATEST + _items("industries", "hovedbranche") + """, jobs AS (
  SELECT cvrNummer, CAST(j.pos AS INTEGER) AS pos, CAST(json_extract(j.item, '$.aar') AS BIGINT) AS aar,
    CAST(json_extract(j.item, '$.antalAnsatte') AS BIGINT) AS ansatte,
    CAST(json_extract(j.item, '$.antalAarsvaerk') AS DOUBLE) AS fte
  FROM latest, unnest(CASE WHEN json_type(company, '$.aarsbeskaeftigelse') = 'ARRAY'
                           THEN CAST(json_extract(company, '$.aarsbeskaeftigelse') AS JSON[]) ELSE [] END)
       WITH ORDINALITY AS j(item, pos)
), last_per_year AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cvrNummer, aar ORDER BY pos DESC) AS rk FROM jobs
                 WHERE aar IS NOT NULL) WHERE rk = 1
), matched AS (
  SELECT l.cvrNummer, l.aar, l.ansatte, l.fte, json_extract_string(i.item, '$.branchekode') AS code,
    row_number() OVER (PARTITION BY l.cvrNummer, l.aar ORDER BY i.start DESC, i.pos DESC) AS rk
  FROM last_per_year l LEFT JOIN industries i ON i.cvrNummer = l.cvrNummer AND i.start IS NOT NULL
    AND i.start <= make_date(CAST(l.aar AS INTEGER), 12, 31)
    AND (i.end_raw IS NULL OR i.end_date >= make_date(CAST(l.aar AS INTEGER), 12, 31))
)
SELECT CAST(aar AS INTEGER) AS Year, code AS branchekode, count(*) AS companies, sum(ansatte) AS employees,
  sum(fte) AS fte
FROM matched WHERE rk = 1 GROUP BY ALL"""

MISSING_ANNUAL_REPORTS_SQL = _LATEST + _items("status", "virksomhedsstatus") + _items("forms", "virksomhedsform") + f""",
active AS (
  SELECT a.cvrNummer FROM {_valid_on("status", "DATE '2020-01-01'")} a
  JOIN {_valid_on("status", "DATE '2020-12-31'")} b USING (cvrNummer)
  WHERE a.rk = 1 AND b.rk = 1 AND json_extract_string(a.item, '$.status') = 'NORMAL'
    AND json_extract_string(b.item, '$.status') = 'NORMAL'
), form AS (
  SELECT cvrNummer, json_extract_string(item, '$.kortBeskrivelse') AS kortBeskrivelse
  FROM {_valid_on("forms", "DATE '2020-12-31'")} WHERE rk = 1
), filed AS (
  SELECT DISTINCT _source.cvrNummer AS cvrNummer FROM filing_hits
  WHERE year({_date("_source.regnskab.regnskabsperiode.slutDato")}) = 2020
)
SELECT cvrNummer, 2020 AS Year, kortBeskrivelse
FROM active JOIN form USING (cvrNummer)
WHERE kortBeskrivelse IN ('APS', 'A/S') AND cvrNummer NOT IN (SELECT cvrNummer FROM filed WHERE cvrNummer IS NOT NULL)"""

_OWNER_EDGES = _LATEST + """, rels AS (
  SELECT cvrNummer, r.rel FROM latest,
    unnest(CASE WHEN json_type(company, '$.deltagerRelation') = 'ARRAY'
                THEN CAST(json_extract(company, '$.deltagerRelation') AS JSON[]) ELSE [] END) AS r(rel)
), owner_edges AS (
  SELECT DISTINCT cvrNummer AS child, CAST(json_extract(rel, '$.deltager.forretningsnoegle') AS BIGINT) AS parent
  FROM rels
  WHERE json_extract_string(rel, '$.deltager.enhedstype') = 'VIRKSOMHED'
    AND json_extract(rel, '$.deltager.forretningsnoegle') IS NOT NULL
    AND json_type(rel, '$.deltager.forretningsnoegle') <> 'NULL'
    AND list_contains(list_transform(
          CASE WHEN json_type(rel, '$.organisationer') = 'ARRAY'
               THEN CAST(json_extract(rel, '$.organisationer') AS JSON[]) ELSE [] END,
          lambda o: json_extract_string(o, '$.hovedtype')), 'REGISTER')
)"""

ULTIMATE_OWNERS_SQL = "WITH RECURSIVE" + _OWNER_EDGES[len("\nWITH"):] + """, up AS (
  SELECT DISTINCT child, parent FROM owner_edges
), walk(start, node, depth) AS (
  SELECT child, parent, 1 FROM up
  UNION
  SELECT walk.start, up.parent, walk.depth + 1 FROM walk JOIN up ON up.child = walk.node
    WHERE walk.depth < (SELECT count(*) FROM up)
), reached AS (
  SELECT start, node, min(depth) AS depth FROM walk GROUP BY ALL
), ultimate AS (
  SELECT start, node, depth FROM reached WHERE node NOT IN (SELECT child FROM up)
)
SELECT start AS cvrNummer, node AS ultimate_owner_cvr, CAST(depth AS INTEGER) AS depth FROM ultimate
UNION ALL
SELECT DISTINCT child, NULL, NULL FROM up WHERE child NOT IN (SELECT start FROM ultimate)"""

OWNERSHIP_COMPONENTS_SQL = "WITH RECURSIVE" + _LATEST[len("\nWITH"):] + """, rels AS (
  SELECT CAST(json_extract(company, '$.enhedsNummer') AS BIGINT) AS unit, r.rel FROM latest,
    unnest(CASE WHEN json_type(company, '$.deltagerRelation') = 'ARRAY'
                THEN CAST(json_extract(company, '$.deltagerRelation') AS JSON[]) ELSE [] END) AS r(rel)
), edges AS (
  SELECT DISTINCT unit AS a, CAST(json_extract(rel, '$.deltager.enhedsNummer') AS BIGINT) AS b FROM rels
  WHERE unit IS NOT NULL AND json_type(rel, '$.deltager') = 'OBJECT'
    AND json_extract(rel, '$.deltager.enhedsNummer') IS NOT NULL AND json_type(rel, '$.deltager.enhedsNummer') <> 'NULL'
), both_ways AS (
  SELECT a, b FROM edges UNION SELECT b, a FROM edges
), nodes AS (
  SELECT CAST(json_extract(company, '$.enhedsNummer') AS BIGINT) AS node FROM latest
  WHERE json_extract(company, '$.enhedsNummer') IS NOT NULL
  UNION SELECT a FROM both_ways
), reach(node, other) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT reach.node, both_ways.b FROM reach JOIN both_ways ON both_ways.a = reach.other
), labelled AS (
  SELECT node, min(other) AS component_id FROM reach GROUP BY node
)
SELECT node AS enhedsNummer, component_id, count(*) OVER (PARTITION BY component_id) AS component_size
FROM labelled"""

HISTORY_PERIOD_ANOMALIES_SQL = _LATEST + f""", lists(field) AS (
  VALUES ('navne'), ('beliggenhedsadresse'), ('hovedbranche'), ('virksomhedsstatus'), ('virksomhedsform'), ('livsforloeb')
), items AS (
  SELECT cvrNummer, lists.field, CAST(i.pos - 1 AS INTEGER) AS pos,
    coalesce(json_type(i.item, '$.periode') IN ('OBJECT'), false) AS has_period,
    {_date("json_extract_string(i.item, '$.periode.gyldigFra')")} AS start,
    {_date("json_extract_string(i.item, '$.periode.gyldigTil')")} AS end_date
  FROM latest, lists,
    unnest(CASE WHEN json_type(company, '$.' || lists.field) = 'ARRAY'
                THEN CAST(json_extract(company, '$.' || lists.field) AS JSON[]) ELSE [] END) WITH ORDINALITY AS i(item, pos)
), judged AS (
  SELECT *, NOT has_period OR start IS NULL AS missing,
    has_period AND start IS NOT NULL AND end_date IS NOT NULL AND end_date < start AS reversed
  FROM items
), issues AS (
  SELECT a.cvrNummer, a.field,
    CASE WHEN a.missing THEN 'missing_period' WHEN a.reversed THEN 'reversed'
         WHEN EXISTS (SELECT 1 FROM judged b WHERE b.cvrNummer = a.cvrNummer AND b.field = a.field AND b.pos < a.pos
                      AND NOT b.missing AND NOT b.reversed
                      AND b.start <= coalesce(a.end_date, DATE '9999-12-31')
                      AND a.start <= coalesce(b.end_date, DATE '9999-12-31')) THEN 'overlap' END AS issue
  FROM judged a
)
SELECT cvrNummer, field, issue, count(*) AS items FROM issues WHERE issue IS NOT NULL GROUP BY ALL"""
