"""Declared read schemas for the register extracts.

Every field is nullable.  Dates and timestamps stay ISO text as written;
they are parsed only inside filters.  The company layout is declared once
here and pruned per job (see ``company_schema``), so a job that needs one
history list only materialises that list when it parses a page.
"""

from __future__ import annotations

from pyspark.sql import types as T

PERIOD = "struct<gyldigFra:string, gyldigTil:string>"
HISTORY = f"periode:{PERIOD}, sidstOpdateret:string"

NAME = f"struct<navn:string, {HISTORY}>"
CONTACT = f"struct<kontaktoplysning:string, hemmelig:boolean, {HISTORY}>"
INDUSTRY = f"struct<branchekode:string, branchetekst:string, {HISTORY}>"
FORM = (
    "struct<virksomhedsformkode:bigint, kortBeskrivelse:string, langBeskrivelse:string, "
    f"ansvarligDataleverandoer:string, {HISTORY}>"
)
MUNICIPALITY = f"struct<kommuneKode:bigint, kommuneNavn:string, {HISTORY}>"
ADDRESS = (
    "struct<landekode:string, fritekst:string, vejkode:bigint, vejnavn:string, "
    "husnummerFra:bigint, husnummerTil:bigint, bogstavFra:string, bogstavTil:string, "
    "etage:string, sidedoer:string, conavn:string, postboks:string, postnummer:bigint, "
    "postdistrikt:string, bynavn:string, adresseId:string, sidstValideret:string, "
    f"kommune:{MUNICIPALITY}, {HISTORY}>"
)
EMPLOYMENT = (
    "struct<aar:bigint, kvartal:bigint, maaned:bigint, antalInklusivEjere:bigint, "
    "antalAarsvaerk:double, antalAnsatte:bigint, intervalKodeAntalInklusivEjere:string, "
    "intervalKodeAntalAarsvaerk:string, intervalKodeAntalAnsatte:string, sidstOpdateret:string>"
)
VALUE = f"struct<vaerdi:string, {HISTORY}>"
ATTRIBUTE = f"struct<type:string, vapitype:string, sekvensnr:bigint, vaerdier:array<{VALUE}>, {HISTORY}>"
ORGANISATION = (
    "struct<hovedtype:string, organisationsNavn:array<struct<navn:string, periode:"
    f"{PERIOD}>>, medlemsData:array<struct<attributter:array<{ATTRIBUTE}>>>, {HISTORY}>"
)
RELATION = (
    "struct<deltager:struct<enhedsNummer:bigint, enhedstype:string, forretningsnoegle:bigint>, "
    f"organisationer:array<{ORGANISATION}>>"
)
STATUS_LATEST = (
    "struct<statuskode:bigint, statustekst:string, kreditoplysningkode:bigint, "
    f"kreditoplysningtekst:string, {HISTORY}>"
)
LATEST = (
    "struct<sammensatStatus:string, stiftelsesDato:string, virkningsDato:string, "
    f"antalPenheder:bigint, nyesteNavn:{NAME}, nyesteVirksomhedsform:{FORM}, "
    f"nyesteBeliggenhedsadresse:{ADDRESS}, nyesteHovedbranche:{INDUSTRY}, "
    f"nyesteBibranche1:{INDUSTRY}, nyesteBibranche2:{INDUSTRY}, nyesteBibranche3:{INDUSTRY}, "
    f"nyesteStatus:{STATUS_LATEST}, nyesteAarsbeskaeftigelse:{EMPLOYMENT}, "
    f"nyesteKvartalsbeskaeftigelse:{EMPLOYMENT}, nyesteMaanedsbeskaeftigelse:{EMPLOYMENT}, "
    f"nyesteErstMaanedsbeskaeftigelse:{EMPLOYMENT}>"
)

# Company fields in the order the register returns them: scalars, the 21 history lists, the latest-state block.
COMPANY_FIELDS: list[tuple[str, str]] = [
    ("cvrNummer", "bigint"),
    ("enhedsNummer", "bigint"),
    ("enhedstype", "string"),
    ("sidstOpdateret", "string"),
    ("sidstIndlaest", "string"),
    ("naermesteFremtidigeDato", "string"),
    ("reklamebeskyttet", "boolean"),
    ("fortroligBeriget", "boolean"),
    ("fejlRegistreret", "boolean"),
    ("fejlVedIndlaesning", "boolean"),
    ("fejlBeskrivelse", "string"),
    ("virkningsAktoer", "string"),
    ("brancheAnsvarskode", "bigint"),
    ("dataAdgang", "bigint"),
    ("samtId", "bigint"),
    ("navne", f"array<{NAME}>"),
    ("binavne", f"array<{NAME}>"),
    ("beliggenhedsadresse", f"array<{ADDRESS}>"),
    ("postadresse", f"array<{ADDRESS}>"),
    ("hovedbranche", f"array<{INDUSTRY}>"),
    ("bibranche1", f"array<{INDUSTRY}>"),
    ("bibranche2", f"array<{INDUSTRY}>"),
    ("bibranche3", f"array<{INDUSTRY}>"),
    ("virksomhedsstatus", f"array<struct<status:string, {HISTORY}>>"),
    ("livsforloeb", f"array<struct<{HISTORY}>>"),
    ("telefonNummer", f"array<{CONTACT}>"),
    ("telefaxNummer", f"array<{CONTACT}>"),
    ("elektroniskPost", f"array<{CONTACT}>"),
    ("hjemmeside", f"array<{CONTACT}>"),
    ("virksomhedsform", f"array<{FORM}>"),
    ("regNummer", f"array<struct<regnummer:string, {HISTORY}>>"),
    ("aarsbeskaeftigelse", f"array<{EMPLOYMENT}>"),
    ("kvartalsbeskaeftigelse", f"array<{EMPLOYMENT}>"),
    ("maanedsbeskaeftigelse", f"array<{EMPLOYMENT}>"),
    ("deltagerRelation", f"array<{RELATION}>"),
    ("attributter", f"array<{ATTRIBUTE}>"),
    ("virksomhedMetadata", LATEST),
]

COMPANY_KEYS = ("cvrNummer", "enhedsNummer", "sidstOpdateret")


def company_schema(fields: list[str] | tuple[str, ...] | None = None) -> str:
    """DDL of the company object, optionally pruned to ``fields`` (keys always kept)."""
    if fields is None:
        chosen = COMPANY_FIELDS
    else:
        wanted = set(fields) | set(COMPANY_KEYS)
        unknown = wanted - {n for n, _ in COMPANY_FIELDS}
        if unknown:
            raise ValueError(f"unknown company fields: {sorted(unknown)}")
        chosen = [(n, t) for n, t in COMPANY_FIELDS if n in wanted]
    return "struct<" + ", ".join(f"{n}:{t}" for n, t in chosen) + ">"


def page_schema(company_type: str) -> str:
    """DDL of one saved search-response page whose company object has ``company_type``.

    ``hits.total`` is a number in some pages and ``{value, relation}`` in others, so
    it is read as text (the JSON parser keeps an object's raw text) and decoded later.
    """
    hit = (
        "struct<_index:string, _type:string, _id:string, _score:double, "
        f"_source:struct<Vrvirksomhed:{company_type}>>"
    )
    return f"struct<_scroll_id:string, hits:struct<total:string, hits:array<{hit}>>>"


FILING_SOURCE = (
    "struct<cvrNummer:bigint, sagsNummer:string, offentliggoerelsestype:string, "
    "offentliggoerelsesTidspunkt:string, indlaesningsTidspunkt:string, omgoerelse:boolean, "
    "regnskab:struct<regnskabsperiode:struct<startDato:string, slutDato:string>>, "
    "dokumenter:array<map<string,string>>>"
)


def filing_hit_schema() -> T.StructType:
    """Schema of a landed filing hit row (the table layout of landed hits)."""
    return T.StructType.fromDDL(
        f"_index string, _type string, _id string, _score double, _source {FILING_SOURCE}, "
        "landed_at timestamp"
    )


XBRL_DOCUMENT = "url string, fetched_at timestamp, http_status int, content_type string, content binary"
COMPANY_PAGE = (
    "page_id bigint, run_id string, query_year int, page_no int, scroll_id string, "
    "fetched_at timestamp, body string"
)
