"""Reference SQL (DuckDB) for the company jobs, used to test them.

Each constant computes, straight from ``company_pages`` with DuckDB's JSON
functions, what the job of the same name returns with its default
parameters.  The SQL walks the raw JSON text, independently of the Spark
schema, so a wrong declared type or path shows up as a difference.
"""

from __future__ import annotations

# Hits of readable pages: one row per element of hits.hits with its position.
_HITS = """
WITH readable AS (
  SELECT page_id, run_id, query_year, page_no, fetched_at, body FROM company_pages
  WHERE CASE WHEN json_valid(body) THEN json_type(body, '$.hits.hits') = 'ARRAY' ELSE false END
), hits AS (
  SELECT r.page_id, r.run_id, r.query_year, r.fetched_at, CAST(h.pos - 1 AS INTEGER) AS hit_pos, h.hit,
         json_extract(h.hit, '$._source.Vrvirksomhed') AS company
  FROM readable r, unnest(CAST(json_extract(r.body, '$.hits.hits') AS JSON[])) WITH ORDINALITY AS h(hit, pos)
)"""


def _s(path: str, of: str = "item") -> str:
    return f"json_extract_string({of}, '{path}')"


def _n(path: str, of: str = "item", kind: str = "BIGINT") -> str:
    return f"CAST(json_extract({of}, '{path}') AS {kind})"


_VALID = [("gyldigFra", _s("$.periode.gyldigFra")), ("gyldigTil", _s("$.periode.gyldigTil")),
          ("sidstOpdateret", _s("$.sidstOpdateret"))]


def _panel(field: str, cols: list[tuple[str, str]]) -> str:
    select = ",\n  ".join(f"{expr} AS {name}" for name, expr in cols)
    return _HITS + f""", items AS (
  SELECT company, unnest(CAST(json_extract(company, '$.{field}') AS JSON[])) AS item
  FROM hits WHERE json_type(company, '$.{field}') = 'ARRAY'
)
SELECT {_n('$.cvrNummer', 'company')} AS cvrNummer, {_n('$.enhedsNummer', 'company')} AS enhedsNummer,
  {select}
FROM items"""


_ADDRESS = [
    ("landekode", _s("$.landekode")), ("fritekst", _s("$.fritekst")), ("vejkode", _n("$.vejkode")),
    ("vejnavn", _s("$.vejnavn")), ("husnummerFra", _n("$.husnummerFra")), ("husnummerTil", _n("$.husnummerTil")),
    ("bogstavFra", _s("$.bogstavFra")), ("bogstavTil", _s("$.bogstavTil")), ("etage", _s("$.etage")),
    ("sidedoer", _s("$.sidedoer")), ("conavn", _s("$.conavn")), ("postboks", _s("$.postboks")),
    ("postnummer", _n("$.postnummer")), ("postdistrikt", _s("$.postdistrikt")), ("bynavn", _s("$.bynavn")),
    ("adresseId", _s("$.adresseId")), ("sidstValideret", _s("$.sidstValideret")),
    ("kommuneKode", f"CASE WHEN json_type(item, '$.kommune') = 'OBJECT' THEN {_n('$.kommune.kommuneKode')} END"),
    ("kommuneNavn", f"CASE WHEN json_type(item, '$.kommune') = 'OBJECT' THEN {_s('$.kommune.kommuneNavn')} END"),
] + _VALID
_INDUSTRY = [("branchekode", _s("$.branchekode")), ("branchetekst", _s("$.branchetekst"))] + _VALID
_CONTACT = [("kontaktoplysning", _s("$.kontaktoplysning"))] + _VALID
_EMPLOYMENT = [
    ("aar", _n("$.aar")), ("kvartal", _n("$.kvartal")), ("maaned", _n("$.maaned")),
    ("antalInklusivEjere", _n("$.antalInklusivEjere")), ("antalAarsvaerk", _n("$.antalAarsvaerk", kind="DOUBLE")),
    ("antalAnsatte", _n("$.antalAnsatte")), ("intervalKodeAntalInklusivEjere", _s("$.intervalKodeAntalInklusivEjere")),
    ("intervalKodeAntalAarsvaerk", _s("$.intervalKodeAntalAarsvaerk")),
    ("intervalKodeAntalAnsatte", _s("$.intervalKodeAntalAnsatte")), ("sidstOpdateret", _s("$.sidstOpdateret")),
]

NAME_HISTORY_SQL = _panel("navne", [("navn", _s("$.navn"))] + _VALID)
SECONDARY_NAME_HISTORY_SQL = _panel("binavne", [("navn", _s("$.navn"))] + _VALID)
BUSINESS_ADDRESS_HISTORY_SQL = _panel("beliggenhedsadresse", _ADDRESS)
POSTAL_ADDRESS_HISTORY_SQL = _panel("postadresse", _ADDRESS)
MAIN_INDUSTRY_HISTORY_SQL = _panel("hovedbranche", _INDUSTRY)
SECONDARY_INDUSTRY_1_HISTORY_SQL = _panel("bibranche1", _INDUSTRY)
SECONDARY_INDUSTRY_2_HISTORY_SQL = _panel("bibranche2", _INDUSTRY)
SECONDARY_INDUSTRY_3_HISTORY_SQL = _panel("bibranche3", _INDUSTRY)
STATUS_HISTORY_SQL = _panel("virksomhedsstatus", [("status", _s("$.status"))] + _VALID)
LEGAL_FORM_HISTORY_SQL = _panel("virksomhedsform", [
    ("kortBeskrivelse", _s("$.kortBeskrivelse")), ("langBeskrivelse", _s("$.langBeskrivelse")),
    ("ansvarligDataleverandoer", _s("$.ansvarligDataleverandoer")),
] + _VALID)
ANNUAL_EMPLOYMENT_SQL = _panel("aarsbeskaeftigelse", _EMPLOYMENT)
QUARTERLY_EMPLOYMENT_SQL = _panel("kvartalsbeskaeftigelse", _EMPLOYMENT)
MONTHLY_EMPLOYMENT_SQL = _panel("maanedsbeskaeftigelse", _EMPLOYMENT)
PHONE_HISTORY_SQL = _panel("telefonNummer", _CONTACT)
FAX_HISTORY_SQL = _panel("telefaxNummer", _CONTACT)
EMAIL_HISTORY_SQL = _panel("elektroniskPost", _CONTACT)
WEBSITE_HISTORY_SQL = _panel("hjemmeside", _CONTACT)
REGISTRATION_NUMBER_HISTORY_SQL = _panel("regNummer", [("regnummer", _s("$.regnummer"))] + _VALID)
LIFECYCLE_PERIODS_SQL = _panel("livsforloeb", _VALID)

COMPANY_ATTRIBUTES_SQL = _HITS + """, attrs AS (
  SELECT company, unnest(CAST(json_extract(company, '$.attributter') AS JSON[])) AS a
  FROM hits WHERE json_type(company, '$.attributter') = 'ARRAY'
), vals AS (
  SELECT company, a, unnest(CASE WHEN json_type(a, '$.vaerdier') = 'ARRAY'
                                 AND json_array_length(a, '$.vaerdier') > 0
                            THEN CAST(json_extract(a, '$.vaerdier') AS JSON[]) ELSE [NULL::JSON] END) AS v
  FROM attrs
)
SELECT CAST(json_extract(company, '$.cvrNummer') AS BIGINT) AS cvrNummer,
  CAST(json_extract(company, '$.enhedsNummer') AS BIGINT) AS enhedsNummer,
  json_extract_string(a, '$.type') AS type, json_extract_string(a, '$.vapitype') AS vapitype,
  CAST(json_extract(a, '$.sekvensnr') AS BIGINT) AS sekvensnr, json_extract_string(v, '$.vaerdi') AS vaerdi,
  json_extract_string(a, '$.periode.gyldigFra') AS gyldigFra, json_extract_string(a, '$.periode.gyldigTil') AS gyldigTil,
  json_extract_string(a, '$.sidstOpdateret') AS sidstOpdateret
FROM vals"""

PARTICIPANT_RELATIONS_SQL = _HITS + """, rels AS (
  SELECT company, unnest(CAST(json_extract(company, '$.deltagerRelation') AS JSON[])) AS r
  FROM hits WHERE json_type(company, '$.deltagerRelation') = 'ARRAY'
), orgs AS (
  SELECT company, r, unnest(CAST(json_extract(r, '$.organisationer') AS JSON[])) AS o
  FROM rels WHERE json_type(r, '$.organisationer') = 'ARRAY'
), members AS (
  SELECT company, r, o,
    CASE WHEN json_type(o, '$.medlemsData') = 'ARRAY' THEN json_array_length(o, '$.medlemsData') ELSE 0 END AS n_members,
    list_concat(
      [NULL::JSON],
      flatten(list_transform(
        CASE WHEN json_type(o, '$.medlemsData') = 'ARRAY' THEN CAST(json_extract(o, '$.medlemsData') AS JSON[]) ELSE [] END,
        lambda m: CASE WHEN json_type(m, '$.attributter') = 'ARRAY' THEN CAST(json_extract(m, '$.attributter') AS JSON[])
                  ELSE [] END))
    ) AS attrs
  FROM orgs
), rows AS (
  SELECT company, r, o, n_members, unnest(attrs) AS attr, generate_subscripts(attrs, 1) AS k FROM members
)
SELECT CAST(json_extract(company, '$.cvrNummer') AS BIGINT) AS cvrNummer,
  CAST(json_extract(company, '$.enhedsNummer') AS BIGINT) AS enhedsNummer,
  CAST(json_extract(r, '$.deltager.enhedsNummer') AS BIGINT) AS deltagerEnhedsNummer,
  json_extract_string(r, '$.deltager.enhedstype') AS deltagerEnhedstype,
  CAST(json_extract(r, '$.deltager.forretningsnoegle') AS BIGINT) AS deltagerForretningsnoegle,
  json_extract_string(o, '$.hovedtype') AS organisationHovedtype,
  json_extract_string(o, '$.organisationsNavn[0].navn') AS organisationNavn,
  json_extract_string(attr, '$.type') AS attributType,
  json_extract_string(attr, '$.vapitype') AS attributVapitype,
  CAST(json_extract(attr, '$.sekvensnr') AS BIGINT) AS attributSekvensnr,
  json_extract_string(attr, '$.vaerdier[0].vaerdi') AS attributVaerdi,
  json_extract_string(CASE WHEN k = 1 THEN o ELSE attr END, '$.periode.gyldigFra') AS gyldigFra,
  json_extract_string(CASE WHEN k = 1 THEN o ELSE attr END, '$.periode.gyldigTil') AS gyldigTil,
  json_extract_string(CASE WHEN k = 1 THEN o ELSE attr END, '$.sidstOpdateret') AS sidstOpdateret
FROM rows
WHERE (k = 1 AND n_members = 0) OR (k > 1 AND attr IS NOT NULL)"""

COMPANIES_UPDATED_IN_2020_SQL = _HITS + """
SELECT page_id, hit_pos, CAST(json_extract(company, '$.cvrNummer') AS BIGINT) AS cvrNummer,
  CAST(json_extract(company, '$.enhedsNummer') AS BIGINT) AS enhedsNummer,
  json_extract_string(company, '$.sidstOpdateret') AS sidstOpdateret
FROM hits
WHERE regexp_full_match(substr(json_extract_string(company, '$.sidstOpdateret'), 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND year(try_strptime(substr(json_extract_string(company, '$.sidstOpdateret'), 1, 10), '%Y-%m-%d')) = 2020"""

COMPANY_PAGES_QUARANTINE_SQL = _HITS + """
SELECT page_id, run_id, page_no, CAST(NULL AS INTEGER) AS hit_pos, 'unparseable_page' AS reason
FROM company_pages
WHERE NOT CASE WHEN json_valid(body) THEN coalesce(json_type(body, '$.hits.hits') = 'ARRAY', false) ELSE false END
UNION ALL
SELECT h.page_id, h.run_id, p.page_no, h.hit_pos, 'missing_company_number' AS reason
FROM hits h JOIN company_pages p USING (page_id)
WHERE json_extract(h.company, '$.cvrNummer') IS NULL OR json_type(h.company, '$.cvrNummer') = 'NULL'"""

EXTRACT_RECONCILIATION_SQL = _HITS + """, per_page AS (
  SELECT run_id, page_no,
    coalesce(TRY_CAST(json_extract(body, '$.hits.total') AS BIGINT),
             TRY_CAST(json_extract(body, '$.hits.total.value') AS BIGINT)) AS announced,
    json_array_length(body, '$.hits.hits') = 0 AS empty
  FROM readable
), runs AS (SELECT run_id, min(query_year) AS query_year FROM company_pages GROUP BY run_id),
stats AS (
  SELECT run_id, max(announced) AS announced_total, count(DISTINCT page_no) AS pages, bool_or(empty) AS ended
  FROM per_page GROUP BY run_id
), received AS (
  SELECT run_id, count(DISTINCT json_extract_string(hit, '$._id')) AS received_hits FROM hits GROUP BY run_id
)
SELECT runs.run_id, CAST(query_year AS INTEGER) AS query_year, announced_total,
  coalesce(received_hits, 0) AS received_hits, CAST(coalesce(pages, 0) AS INTEGER) AS pages,
  coalesce(ended, false) AS ended,
  coalesce(ended, false) AND coalesce(received_hits, 0) = announced_total AS complete
FROM runs LEFT JOIN stats USING (run_id) LEFT JOIN received USING (run_id)"""

COMPANY_VERSION_MERGE_SQL = _HITS + """, keyed AS (
  SELECT CAST(json_extract(company, '$.cvrNummer') AS BIGINT) AS cvrNummer,
    CAST(json_extract(company, '$.enhedsNummer') AS BIGINT) AS enhedsNummer,
    json_extract_string(company, '$.sidstOpdateret') AS sidstOpdateret,
    TRY_CAST(json_extract_string(company, '$.sidstOpdateret') AS TIMESTAMPTZ) AS instant,
    fetched_at, page_id, hit_pos
  FROM hits
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cvrNummer ORDER BY instant IS NULL, instant DESC, fetched_at DESC,
                                                       page_id DESC, hit_pos) AS rn,
    count(DISTINCT sidstOpdateret) OVER (PARTITION BY cvrNummer) AS versions
  FROM keyed WHERE cvrNummer IS NOT NULL
)
SELECT cvrNummer, enhedsNummer, sidstOpdateret, page_id, hit_pos, CAST(versions AS INTEGER) AS versions
FROM ranked WHERE rn = 1"""

# Status history with statuses recoded to English (the value dictionary's status entries).
ENGLISH_VALUES_SQL = f"""
WITH status AS ({STATUS_HISTORY_SQL}),
names(dk, en) AS (VALUES
  ('NORMAL', 'active'), ('UNDER TVANGSOPLØSNING', 'under_forced_dissolution'),
  ('TVANGSOPLØST', 'forcibly_dissolved'), ('UNDER FRIVILLIG LIKVIDATION', 'under_voluntary_liquidation'),
  ('OPLØST EFTER FRIVILLIG LIKVIDATION', 'dissolved_after_voluntary_liquidation'),
  ('OPLØST EFTER ERKLÆRING', 'dissolved_by_declaration'), ('UNDER KONKURS', 'under_bankruptcy'),
  ('OPLØST EFTER KONKURS', 'dissolved_after_bankruptcy'), ('UNDER REKONSTRUKTION', 'under_reconstruction'),
  ('UNDER REASSUMERING', 'under_reassumption'), ('OPLØST EFTER FUSION', 'dissolved_after_merger'),
  ('OPLØST EFTER SPALTNING', 'dissolved_after_split'), ('SLETTET', 'deleted'),
  ('UDEN RETSVIRKNING', 'without_legal_effect'))
SELECT cvrNummer, enhedsNummer, coalesce(names.en, status.status) AS status, gyldigFra, gyldigTil, sidstOpdateret
FROM status LEFT JOIN names ON names.dk = status.status"""


def _split_fields(body: str) -> list[str]:
    parts, depth, start = [], 0, 0
    for i, ch in enumerate(body):
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        elif ch == "," and depth == 0:
            parts.append(body[start:i])
            start = i + 1
    parts.append(body[start:])
    return [p.strip() for p in parts if p.strip()]


def _leaves(ddl: str, path: str, name: str) -> list[tuple[str, str]]:
    """(column name, DuckDB expression) of the non-list leaves of a declared type."""
    ddl = ddl.strip()
    if ddl.startswith("array<"):
        return []
    if ddl.startswith("struct<"):
        out = []
        for field in _split_fields(ddl[len("struct<"):-1]):
            key, sub = field.split(":", 1)
            out += _leaves(sub, f"{path}.{key.strip()}", f"{name}_{key.strip()}")
        return out
    kinds = {"string": None, "bigint": "BIGINT", "double": "DOUBLE", "boolean": "BOOLEAN"}
    kind = kinds[ddl]
    expr = (f"json_extract_string(company, '{path}')" if kind is None
            else f"TRY_CAST(json_extract(company, '{path}') AS {kind})")
    return [(name, expr)]


def _main_columns() -> list[tuple[str, str]]:
    from regnest.schemas import COMPANY_FIELDS

    cols = []
    for key, ddl in COMPANY_FIELDS:
        cols += _leaves(ddl, f"$.{key}", f"Vrvirksomhed_{key}")
    return cols


# The flat main table: envelope (reversed), then every non-list company leaf named by its path.
COMPANY_MAIN_SQL = _HITS + """
SELECT CAST(json_extract(hit, '$._score') AS DOUBLE) AS _score, json_extract_string(hit, '$._id') AS _id,
  json_extract_string(hit, '$._type') AS _type, json_extract_string(hit, '$._index') AS _index,
  """ + ",\n  ".join(f'{expr} AS "{name}"' for name, expr in _main_columns()) + "\nFROM hits"


def _english_columns() -> str:
    from regnest.operators.translate import COLUMN_NAMES

    names = ["_score", "_id", "_type", "_index"] + [n for n, _ in _main_columns()]
    return ", ".join(f'"{n}" AS "{COLUMN_NAMES.get(n, n)}"' for n in names)


# The main table with English column names from the column dictionary.
ENGLISH_COLUMN_NAMES_SQL = f"SELECT {_english_columns()} FROM ({COMPANY_MAIN_SQL})"

# One row per hit of a readable page, with the company object's JSON text.
READ_COMPANY_HITS_SQL = _HITS + """
SELECT page_id, run_id, query_year, hit_pos, json_extract_string(hit, '$._index') AS _index,
  json_extract_string(hit, '$._type') AS _type, json_extract_string(hit, '$._id') AS _id,
  CAST(json_extract(hit, '$._score') AS DOUBLE) AS _score,
  CAST(json_extract(company, '$.cvrNummer') AS BIGINT) AS cvrNummer,
  CAST(json_extract(company, '$.enhedsNummer') AS BIGINT) AS enhedsNummer,
  json_extract_string(company, '$.sidstOpdateret') AS sidstOpdateret, CAST(company AS VARCHAR) AS company
FROM hits"""

# Every hit of every readable page as its own JSON text, one line each.
COMPANY_RAW_EXPORT_SQL = _HITS + """
SELECT CAST(hit AS VARCHAR) AS line FROM hits"""

# Rows and columns of the 22 tables the panel extract writes (every hit).
_PANEL_TABLES = [
    ("navne", NAME_HISTORY_SQL, 6), ("binavne", SECONDARY_NAME_HISTORY_SQL, 6),
    ("beliggenhedsadresse", BUSINESS_ADDRESS_HISTORY_SQL, 24), ("postadresse", POSTAL_ADDRESS_HISTORY_SQL, 24),
    ("hovedbranche", MAIN_INDUSTRY_HISTORY_SQL, 7), ("bibranche1", SECONDARY_INDUSTRY_1_HISTORY_SQL, 7),
    ("bibranche2", SECONDARY_INDUSTRY_2_HISTORY_SQL, 7), ("bibranche3", SECONDARY_INDUSTRY_3_HISTORY_SQL, 7),
    ("aarsbeskaeftigelse", ANNUAL_EMPLOYMENT_SQL, 12), ("kvartalsbeskaeftigelse", QUARTERLY_EMPLOYMENT_SQL, 12),
    ("maanedsbeskaeftigelse", MONTHLY_EMPLOYMENT_SQL, 12), ("virksomhedsstatus", STATUS_HISTORY_SQL, 6),
    ("telefonNummer", PHONE_HISTORY_SQL, 6), ("telefaxNummer", FAX_HISTORY_SQL, 6),
    ("elektroniskPost", EMAIL_HISTORY_SQL, 6), ("hjemmeside", WEBSITE_HISTORY_SQL, 6),
    ("virksomhedsform", LEGAL_FORM_HISTORY_SQL, 8), ("regNummer", REGISTRATION_NUMBER_HISTORY_SQL, 6),
    ("livsforloeb", LIFECYCLE_PERIODS_SQL, 5), ("deltagerRelation", PARTICIPANT_RELATIONS_SQL, 14),
    ("attributter", COMPANY_ATTRIBUTES_SQL, 9),
]
COMPANY_PANEL_EXTRACT_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'main' AS table_name, count(*) AS row_count, {4 + len(_main_columns())} AS column_count FROM ({COMPANY_MAIN_SQL})"]
    + [f"SELECT '{name}', count(*), {cols} FROM ({sql})" for name, sql, cols in _PANEL_TABLES]
)
