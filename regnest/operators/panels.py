"""Unnest company history lists into flat panel tables.

Every panel starts with ``cvrNummer, enhedsNummer``.  An absent, null, empty or
non-list history gives no rows; nothing is sorted or deduplicated.  Items with
a validity period end with ``gyldigFra, gyldigTil`` (from the item's
``periode``, null when it is missing) and the item's ``sidstOpdateret``.

Each panel is one ``explode`` and a projection over the hit rows: no shuffle,
and the parse upstream only materialises the list being unnested.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS = ("cvrNummer", "enhedsNummer")

ADDRESS_FIELDS = (
    "landekode", "fritekst", "vejkode", "vejnavn", "husnummerFra", "husnummerTil",
    "bogstavFra", "bogstavTil", "etage", "sidedoer", "conavn", "postboks", "postnummer",
    "postdistrikt", "bynavn", "adresseId", "sidstValideret",
)
EMPLOYMENT_FIELDS = (
    "aar", "kvartal", "maaned", "antalInklusivEjere", "antalAarsvaerk", "antalAnsatte",
    "intervalKodeAntalInklusivEjere", "intervalKodeAntalAarsvaerk", "intervalKodeAntalAnsatte",
    "sidstOpdateret",
)


@dataclass(frozen=True)
class PanelSpec:
    """How one history list becomes a panel table.

    ``values`` are item fields copied as they are; ``nested`` are (output name,
    path inside the item) pairs; ``validity`` adds the period columns.
    """

    field: str
    values: tuple[str, ...] = ()
    nested: tuple[tuple[str, str], ...] = ()
    validity: bool = True
    kind: str = "history"


def _industry(field: str) -> PanelSpec:
    return PanelSpec(field, ("branchekode", "branchetekst"))


def _contact(field: str) -> PanelSpec:
    return PanelSpec(field, ("kontaktoplysning",))


def _address(field: str) -> PanelSpec:
    return PanelSpec(
        field, ADDRESS_FIELDS, (("kommuneKode", "kommune.kommuneKode"), ("kommuneNavn", "kommune.kommuneNavn"))
    )


def _employment(field: str) -> PanelSpec:
    return PanelSpec(field, EMPLOYMENT_FIELDS, validity=False)


# The 21 history tables of a company extract, keyed by the list they unnest.
PANELS: dict[str, PanelSpec] = {
    "navne": PanelSpec("navne", ("navn",)),
    "binavne": PanelSpec("binavne", ("navn",)),
    "beliggenhedsadresse": _address("beliggenhedsadresse"),
    "postadresse": _address("postadresse"),
    "hovedbranche": _industry("hovedbranche"),
    "bibranche1": _industry("bibranche1"),
    "bibranche2": _industry("bibranche2"),
    "bibranche3": _industry("bibranche3"),
    "aarsbeskaeftigelse": _employment("aarsbeskaeftigelse"),
    "kvartalsbeskaeftigelse": _employment("kvartalsbeskaeftigelse"),
    "maanedsbeskaeftigelse": _employment("maanedsbeskaeftigelse"),
    "virksomhedsstatus": PanelSpec("virksomhedsstatus", ("status",)),
    "telefonNummer": _contact("telefonNummer"),
    "telefaxNummer": _contact("telefaxNummer"),
    "elektroniskPost": _contact("elektroniskPost"),
    "hjemmeside": _contact("hjemmeside"),
    "virksomhedsform": PanelSpec("virksomhedsform", ("kortBeskrivelse", "langBeskrivelse", "ansvarligDataleverandoer")),
    "regNummer": PanelSpec("regNummer", ("regnummer",)),
    "livsforloeb": PanelSpec("livsforloeb"),
    "deltagerRelation": PanelSpec("deltagerRelation", kind="participants"),
    "attributter": PanelSpec("attributter", kind="attributes"),
}


def validity(item: Column) -> list[Column]:
    """``gyldigFra, gyldigTil, sidstOpdateret`` of a history item."""
    return [
        item.getField("periode").getField("gyldigFra").alias("gyldigFra"),
        item.getField("periode").getField("gyldigTil").alias("gyldigTil"),
        item.getField("sidstOpdateret").alias("sidstOpdateret"),
    ]


def _keys(company: str) -> list[Column]:
    return [F.col(f"{company}.{k}").alias(k) for k in KEYS]


def history_panel(hits: DataFrame, spec: PanelSpec | str, company: str = "company") -> DataFrame:
    """One row per item of a history list (names, addresses, codes, employment, …)."""
    spec = PANELS[spec] if isinstance(spec, str) else spec
    if spec.kind == "participants":
        return participant_panel(hits, spec.field, company)
    if spec.kind == "attributes":
        return attribute_panel(hits, spec.field, company)
    exploded = hits.select(*_keys(company), F.explode(F.col(f"{company}.{spec.field}")).alias("item"))
    item = F.col("item")
    cols = [F.col(k) for k in KEYS]
    cols += [item.getField(v).alias(v) for v in spec.values]
    for name, path in spec.nested:
        target = item
        for part in path.split("."):
            target = target.getField(part)
        cols.append(target.alias(name))
    if spec.validity:
        cols += validity(item)
    return exploded.select(*cols)


def participant_panel(hits: DataFrame, field: str = "deltagerRelation", company: str = "company") -> DataFrame:
    """One row per company, participant, organisation and member attribute.

    Participant columns come from the relation's ``deltager`` (null when it is
    missing); a relation without organisations gives no rows.  Each attribute of
    each member gives one row holding its first value, dated by the attribute.
    An organisation without members gives one fallback row dated by the
    organisation; members that exist but carry no attributes give no rows.
    """
    rel = hits.select(*_keys(company), F.explode(F.col(f"{company}.{field}")).alias("rel"))
    org = rel.select(
        *KEYS,
        F.col("rel.deltager").alias("deltager"),
        F.explode("rel.organisationer").alias("org"),
    )
    member_attrs = F.flatten(F.filter(F.col("org.medlemsData.attributter"), lambda a: a.isNotNull()))
    rows = org.select(
        *KEYS, "deltager", "org",
        F.explode_outer(member_attrs).alias("attr"),
    ).filter((F.coalesce(F.size("org.medlemsData"), F.lit(0)) == 0) | F.col("attr").isNotNull())
    attr, o = F.col("attr"), F.col("org")
    return rows.select(
        *KEYS,
        F.col("deltager.enhedsNummer").alias("deltagerEnhedsNummer"),
        F.col("deltager.enhedstype").alias("deltagerEnhedstype"),
        F.col("deltager.forretningsnoegle").alias("deltagerForretningsnoegle"),
        o.getField("hovedtype").alias("organisationHovedtype"),
        F.get(o.getField("organisationsNavn"), 0).getField("navn").alias("organisationNavn"),
        attr.getField("type").alias("attributType"),
        attr.getField("vapitype").alias("attributVapitype"),
        attr.getField("sekvensnr").alias("attributSekvensnr"),
        F.get(attr.getField("vaerdier"), 0).getField("vaerdi").alias("attributVaerdi"),
        F.when(attr.isNotNull(), attr.getField("periode").getField("gyldigFra"))
        .otherwise(o.getField("periode").getField("gyldigFra")).alias("gyldigFra"),
        F.when(attr.isNotNull(), attr.getField("periode").getField("gyldigTil"))
        .otherwise(o.getField("periode").getField("gyldigTil")).alias("gyldigTil"),
        F.when(attr.isNotNull(), attr.getField("sidstOpdateret"))
        .otherwise(o.getField("sidstOpdateret")).alias("sidstOpdateret"),
    )


def attribute_panel(hits: DataFrame, field: str = "attributter", company: str = "company") -> DataFrame:
    """One row per value of each company attribute, dated by the attribute.

    An attribute without values gives one row with a null ``vaerdi``.
    """
    attrs = hits.select(*_keys(company), F.explode(F.col(f"{company}.{field}")).alias("a"))
    a = F.col("a")
    return attrs.select(
        *KEYS, "a", F.explode_outer("a.vaerdier").alias("v")
    ).select(
        *KEYS,
        a.getField("type").alias("type"),
        a.getField("vapitype").alias("vapitype"),
        a.getField("sekvensnr").alias("sekvensnr"),
        F.col("v.vaerdi").alias("vaerdi"),
        *validity(a),
    )
