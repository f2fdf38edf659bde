"""Register analytics over each company's latest version.

Every job starts from ``latest_companies`` (one aggregation with map-side
combining over all hits) and then works row-locally on the company's history
lists with higher-order functions - point-in-time lookups, ordering items,
pairing consecutive items - before a final small aggregation.  No job
collects a group into one task; the only joins are equi-joins on company
numbers, where Spark picks broadcast or sort-merge from runtime sizes (AQE).
"""

from __future__ import annotations

import datetime as dt
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regnest.functions.text import date_as_written, strip_space
from regnest.functions.validity import dated_items, valid_item
from regnest.plans.companies import latest_companies
from regnest.plans.filings import filing_hits
from regnest.operators.filings import period_dates


# Functions of this module run in executor Python workers; ship them by value so
# the workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

def _years(first: int, last: int) -> Column:
    if first > last:
        raise ValueError(f"reversed year range: {first} > {last}")
    return F.sequence(F.lit(first), F.lit(last))


def _year_end(year: Column) -> Column:
    return F.make_date(year, F.lit(12), F.lit(31))


def status_at_year_end(spark: SparkSession, base_dir: str, first: int = 2010, last: int = 2024) -> DataFrame:
    """Each company's valid status on 31 December of every year of the range."""
    latest = latest_companies(spark, base_dir, ("virksomhedsstatus",))
    per_year = latest.select("cvrNummer", "company", F.explode(_years(first, last)).alias("Year"))
    item = valid_item(F.col("company.virksomhedsstatus"), _year_end(F.col("Year")))
    valid = per_year.select("cvrNummer", F.col("Year").cast("int").alias("Year"), item.alias("item"))
    return valid.filter(F.col("item").isNotNull()).select("cvrNummer", "Year", F.col("item.status").alias("status"))


def name_as_of_date(spark: SparkSession, base_dir: str, day: str = "2020-12-31") -> DataFrame:
    """Every company's registered name on ``day`` with the start of that name."""
    latest = latest_companies(spark, base_dir, ("navne",))
    item = valid_item(F.col("company.navne"), F.to_date(F.lit(day)))
    return latest.select("cvrNummer", item.alias("item")).filter(F.col("item").isNotNull()).select(
        "cvrNummer", F.col("item.navn").alias("navn"), F.col("item.periode.gyldigFra").alias("gyldigFra")
    )


def active_company_directory(spark: SparkSession, base_dir: str, day: str = "2023-12-31") -> DataFrame:
    """Companies of normal status on ``day`` with their name, form, industry, address, size and public contact details.

    Everything is as registered on that day.  A contact detail marked secret is
    null, and no older one takes its place.
    """
    contacts = {"phone": "telefonNummer", "email": "elektroniskPost", "website": "hjemmeside"}
    parts = {"name": "navne", "form": "virksomhedsform", "industry": "hovedbranche", "address": "beliggenhedsadresse",
             "status": "virksomhedsstatus"} | contacts
    latest = latest_companies(spark, base_dir, (*parts.values(), "aarsbeskaeftigelse", "reklamebeskyttet"))
    on = F.to_date(F.lit(day))
    counted = F.filter("company.aarsbeskaeftigelse", lambda x: x.getField("aar") == F.year(on))
    companies = latest.select(
        "cvrNummer", "enhedsNummer", F.col("company.reklamebeskyttet").alias("reklamebeskyttet"),
        F.try_element_at(counted, F.lit(-1)).getField("antalAnsatte").alias("employees"),
        *[valid_item(F.col(f"company.{field}"), on).alias(part) for part, field in parts.items()])
    public = [F.when(~F.coalesce(F.col(f"{c}.hemmelig"), F.lit(False)), F.col(f"{c}.kontaktoplysning")).alias(c) for c in contacts]
    return companies.filter(F.col("status.status") == "NORMAL").select(
        "cvrNummer", "enhedsNummer", "name.navn", "form.kortBeskrivelse", "industry.branchekode", "industry.branchetekst",
        "address.vejnavn", "address.husnummerFra", "address.postnummer", "address.postdistrikt", "address.kommune.kommuneKode",
        *public, "employees", "reklamebeskyttet")


def _ordered_distinct(items: Column, key) -> Column:
    """Dated items as ``struct(start, pos, item)`` ordered by start then list position.

    Items whose ``key`` equals that of an earlier item in this order are dropped,
    so exact duplicates count once.
    """
    ordered = F.array_sort(F.transform(
        dated_items(items),
        lambda x: F.struct(x.getField("start").alias("start"), x.getField("pos").alias("pos"), x.getField("item").alias("item")),
    ))
    return F.filter(
        ordered,
        lambda x, i: ~F.exists(
            F.slice(ordered, 1, F.greatest(i, F.lit(1))),
            lambda y: (y.getField("pos") != x.getField("pos")) & key(y.getField("item")).eqNullSafe(key(x.getField("item"))),
        ) | (i == 0),
    )


def _consecutive_pairs(arr: Column) -> Column:
    """``array<struct<prev, next>>`` of neighbouring elements (empty below two elements)."""
    return F.transform(
        F.slice(arr, 2, F.greatest(F.size(arr), F.lit(1))),
        lambda x, i: F.struct(F.element_at(arr, i + 1).alias("prev"), x.alias("next")),
    )


def status_transitions_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moves between consecutive distinct statuses, counted per year of the later status."""
    latest = latest_companies(spark, base_dir, ("virksomhedsstatus",))
    ordered = _ordered_distinct(
        F.col("company.virksomhedsstatus"), lambda x: F.struct(x.getField("status"), x.getField("periode"))
    )
    pairs = latest.select(F.explode(_consecutive_pairs(ordered)).alias("p")).filter(F.col("p.next").isNotNull())
    moves = pairs.filter(~F.col("p.prev.item.status").eqNullSafe(F.col("p.next.item.status")))
    return moves.groupBy(
        F.year("p.next.start").alias("Year"),
        F.col("p.prev.item.status").alias("from_status"),
        F.col("p.next.item.status").alias("to_status"),
    ).agg(F.count("*").alias("transitions"))


def bankruptcy_entries_by_industry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Companies entering bankruptcy per year and main industry on the entry day."""
    latest = latest_companies(spark, base_dir, ("virksomhedsstatus", "hovedbranche"))
    entries = latest.select(
        "cvrNummer", "company",
        F.explode(F.filter(dated_items(F.col("company.virksomhedsstatus")),
                           lambda x: x.getField("item").getField("status") == F.lit("UNDER KONKURS"))).alias("e"),
    )
    industry = valid_item(F.col("company.hovedbranche"), F.col("e.start")).getField("branchekode")
    return entries.groupBy(F.year("e.start").alias("Year"), industry.alias("branchekode")).agg(
        F.count_distinct("cvrNummer").alias("companies")
    )


def firm_entry_exit_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Company births and closures per year from lifecycle periods (duplicate items once)."""
    latest = latest_companies(spark, base_dir, ("livsforloeb",))
    items = latest.select(
        "cvrNummer",
        F.explode(F.array_distinct(F.transform(dated_items(F.col("company.livsforloeb")),
                                               lambda x: x.getField("item")))).alias("item"),
    )
    start = date_as_written(F.col("item.periode.gyldigFra"))
    end = date_as_written(F.col("item.periode.gyldigTil"))
    events = items.select(
        F.explode(F.array(
            F.struct(F.year(start).alias("Year"), F.lit(1).alias("entry"), F.lit(0).alias("exit")),
            F.struct(F.year(end).alias("Year"), F.lit(0).alias("entry"), F.lit(1).alias("exit")),
        )).alias("ev")
    ).filter(F.col("ev.Year").isNotNull())
    return events.groupBy(F.col("ev.Year").alias("Year")).agg(
        F.sum("ev.entry").cast("bigint").alias("entries"), F.sum("ev.exit").cast("bigint").alias("exits")
    )


def employment_by_industry_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reported annual employment summed per year and main industry on 31 December."""
    latest = latest_companies(spark, base_dir, ("aarsbeskaeftigelse", "hovedbranche"))
    years = latest.select(
        "cvrNummer", "company",
        F.explode(F.array_distinct(F.transform(F.filter(F.col("company.aarsbeskaeftigelse"), lambda x: x.isNotNull()),
                                               lambda x: x.getField("aar")))).alias("Year"),
    ).filter(F.col("Year").isNotNull())
    last_item = F.try_element_at(
        F.filter(F.col("company.aarsbeskaeftigelse"), lambda x: x.getField("aar") == F.col("Year")), F.lit(-1)
    )
    industry = valid_item(F.col("company.hovedbranche"), _year_end(F.col("Year").cast("int"))).getField("branchekode")
    rows = years.select("cvrNummer", F.col("Year").cast("int").alias("Year"), last_item.alias("e"), industry.alias("branchekode"))
    return rows.groupBy("Year", "branchekode").agg(
        F.count("*").alias("companies"),
        F.sum("e.antalAnsatte").cast("bigint").alias("employees"),
        F.sum("e.antalAarsvaerk").alias("fte"),
    )


def active_companies_by_municipality(spark: SparkSession, base_dir: str, day: str = "2020-12-31") -> DataFrame:
    """Companies with status NORMAL on ``day``, counted by municipality of their business address."""
    latest = latest_companies(spark, base_dir, ("virksomhedsstatus", "beliggenhedsadresse"))
    d = F.to_date(F.lit(day))
    status = valid_item(F.col("company.virksomhedsstatus"), d).getField("status")
    address = valid_item(F.col("company.beliggenhedsadresse"), d)
    active = latest.filter(status == F.lit("NORMAL")).select(
        "cvrNummer",
        address.getField("kommune").getField("kommuneKode").alias("kommuneKode"),
        address.getField("kommune").getField("kommuneNavn").alias("kommuneNavn"),
    )
    return active.groupBy("kommuneKode", "kommuneNavn").agg(F.count_distinct("cvrNummer").alias("companies"))


def address_relocation_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moves between municipalities of consecutive business addresses, per year of the move."""
    latest = latest_companies(spark, base_dir, ("beliggenhedsadresse",))
    with_code = F.filter(dated_items(F.col("company.beliggenhedsadresse")),
                         lambda x: x.getField("item").getField("kommune").getField("kommuneKode").isNotNull())
    dated = F.array_sort(F.transform(with_code, lambda x: F.struct(
        x.getField("start").alias("start"), x.getField("pos").alias("pos"), x.getField("item").alias("item"))))
    pairs = latest.select(F.explode(_consecutive_pairs(dated)).alias("p")).filter(F.col("p.next").isNotNull())
    a = F.col("p.prev.item.kommune.kommuneKode")
    b = F.col("p.next.item.kommune.kommuneKode")
    return pairs.filter(a != b).groupBy(
        F.year("p.next.start").alias("Year"), a.alias("from_kommune"), b.alias("to_kommune")
    ).agg(F.count("*").alias("moves"))


@F.pandas_udf(T.StringType())
def normalize_name(names: pd.Series) -> pd.Series:
    """NFKC, case-folded, white space collapsed and trimmed (Arrow-batched)."""
    def norm(s: str | None) -> str | None:
        if s is None:
            return None
        return " ".join(unicodedata.normalize("NFKC", s).casefold().split())
    return names.map(norm)


def normalized_name_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Companies whose current names coincide after normalising case, spacing and Unicode form."""
    latest = latest_companies(spark, base_dir, ("navne", "virksomhedMetadata"))
    current = F.coalesce(
        F.col("company.virksomhedMetadata.nyesteNavn.navn"),
        F.try_element_at(F.col("company.navne"), F.lit(-1)).getField("navn"),
    )
    named = latest.select("cvrNummer", current.alias("name")).filter(F.col("name").isNotNull())
    keyed = named.select("cvrNummer", normalize_name("name").alias("normalized_name"))
    groups = keyed.groupBy("normalized_name").agg(
        F.count_distinct("cvrNummer").cast("int").alias("companies"),
        F.array_sort(F.collect_set("cvrNummer")).alias("cvr_numbers"),
    )
    return groups.filter(F.col("companies") >= 2)


# Lists checked for period anomalies.
CHECKED_LISTS = ("navne", "beliggenhedsadresse", "hovedbranche", "virksomhedsstatus", "virksomhedsform", "livsforloeb")


def history_period_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing, reversed and overlapping validity periods per company, list and issue."""
    latest = latest_companies(spark, base_dir, CHECKED_LISTS)
    per_list = latest.select(
        "cvrNummer",
        F.explode(F.array(*[
            F.struct(F.lit(f).alias("field"), F.col(f"company.{f}").getField("periode").alias("periods"))
            for f in CHECKED_LISTS
        ])).alias("l"),
    )
    spans = F.transform(
        F.col("l.periods"),
        lambda p, i: F.struct(
            i.alias("pos"),
            p.isNull().alias("no_period"),
            date_as_written(p.getField("gyldigFra")).alias("start"),
            p.getField("gyldigTil").alias("end_raw"),
            date_as_written(p.getField("gyldigTil")).alias("end"),
        ),
    )
    far = F.lit(dt.date(9999, 12, 31))

    def valid(s: Column) -> Column:
        return (~s.getField("no_period")) & s.getField("start").isNotNull() & ~(
            s.getField("end").isNotNull() & (s.getField("end") < s.getField("start"))
        )

    def overlaps(a: Column, b: Column) -> Column:
        a_end = F.coalesce(a.getField("end"), far)
        b_end = F.coalesce(b.getField("end"), far)
        return (a.getField("start") <= b_end) & (b.getField("start") <= a_end)

    issues = F.transform(
        spans,
        lambda s: F.when(s.getField("no_period") | s.getField("start").isNull(), F.lit("missing_period"))
        .when(s.getField("end").isNotNull() & (s.getField("end") < s.getField("start")), F.lit("reversed"))
        .when(
            F.exists(spans, lambda e: (e.getField("pos") < s.getField("pos")) & valid(e) & overlaps(e, s)),
            F.lit("overlap"),
        ),
    )
    found = per_list.select("cvrNummer", F.col("l.field").alias("field"), F.explode(issues).alias("issue")).filter(
        F.col("issue").isNotNull()
    )
    return found.groupBy("cvrNummer", "field", "issue").agg(F.count("*").alias("items"))


# Employment series and the list each one comes from.
SERIES = {"annual": "aarsbeskaeftigelse", "quarterly": "kvartalsbeskaeftigelse", "monthly": "maanedsbeskaeftigelse"}


def employment_band_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employment items whose ``ANTAL_lo_hi`` headcount band does not contain the headcount."""
    latest = latest_companies(spark, base_dir, tuple(SERIES.values()))
    items = latest.select(
        "cvrNummer",
        F.explode(F.array(*[F.struct(F.lit(s).alias("series"), F.col(f"company.{f}").alias("items"))
                            for s, f in SERIES.items()])).alias("s"),
    ).select("cvrNummer", "s.series", F.explode("s.items").alias("e"))
    code = F.col("e.intervalKodeAntalAnsatte")
    lo = F.regexp_extract(code, r"^ANTAL_([0-9]+)_([0-9]+)$", 1)
    hi = F.regexp_extract(code, r"^ANTAL_([0-9]+)_([0-9]+)$", 2)
    n = F.col("e.antalAnsatte")
    checked = items.filter(n.isNotNull() & code.rlike(r"^ANTAL_[0-9]+_[0-9]+$"))
    bad = checked.filter((n < lo.cast("bigint")) | (n > hi.cast("bigint")))
    return bad.select(
        "cvrNummer", "series", F.col("e.aar").alias("aar"), F.col("e.kvartal").alias("kvartal"),
        F.col("e.maaned").alias("maaned"), n.alias("antalAnsatte"), code.alias("intervalKodeAntalAnsatte"),
    )


def management_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    """(cvrNummer, participant, enhedstype, open) per management organisation of latest versions."""
    latest = latest_companies(spark, base_dir, ("deltagerRelation",))
    rel = latest.select("cvrNummer", F.explode("company.deltagerRelation").alias("r")).filter(
        F.col("r.deltager").isNotNull()
    )
    orgs = rel.select(
        "cvrNummer", F.col("r.deltager.enhedsNummer").alias("participant"),
        F.col("r.deltager.enhedstype").alias("enhedstype"), F.explode("r.organisationer").alias("o"),
    ).filter(F.col("o.hovedtype") == F.lit("LEDELSESORGAN"))
    return orgs.select(
        "cvrNummer", "participant", "enhedstype",
        (F.col("o.periode").isNotNull() & F.col("o.periode.gyldigTil").isNull()).alias("open"),
    )


def participant_board_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per participant: companies whose management it served in, ever and still open."""
    roles = management_roles(spark, base_dir).filter(F.col("participant").isNotNull())
    return roles.groupBy(F.col("participant").alias("deltagerEnhedsNummer")).agg(
        F.count_distinct("cvrNummer").alias("companies"),
        F.count_distinct(F.when(F.col("open"), F.col("cvrNummer"))).alias("open_roles"),
    )


def participant_register(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every person or company that takes part in companies, with the number of these and all distinct roles in order.

    A role is a function in an organisation of a company and the organisation's
    period; the function is null where none is registered.  Repeated roles are
    dropped before the shuffle, so one participant's row holds only what it must return.
    """
    latest = latest_companies(spark, base_dir, ("deltagerRelation",))
    relations = latest.select("cvrNummer", F.explode("company.deltagerRelation").alias("r")).filter(
        F.col("r.deltager.enhedsNummer").isNotNull())
    key = ["enhedsNummer", "enhedstype", "forretningsnoegle"]
    organisations = relations.select("cvrNummer", *[F.col(f"r.deltager.{k}").alias(k) for k in key],
                                     F.explode_outer("r.organisationer").alias("o"))

    def joined(lists: Column) -> Column:
        return F.flatten(F.filter(lists, lambda x: x.isNotNull()))

    functions = joined(F.transform("o.medlemsData", lambda m: joined(F.transform(
        F.filter(m.getField("attributter"), lambda a: a.getField("type") == "FUNKTION"),
        lambda a: F.transform(a.getField("vaerdier"), lambda v: v.getField("vaerdi"))))))
    roles = organisations.withColumn("funktion", F.explode_outer(functions)).select(*key, "cvrNummer", F.when(
        F.col("o").isNotNull(),
        F.struct("cvrNummer", F.col("o.hovedtype").alias("hovedtype"), "funktion",
                 F.col("o.periode.gyldigFra").alias("gyldigFra"), F.col("o.periode.gyldigTil").alias("gyldigTil")),
    ).alias("role")).distinct()
    return roles.groupBy(*key).agg(
        F.size(F.collect_set("cvrNummer")).cast("long").alias("companies"), F.sort_array(F.collect_list("role")).alias("roles"))


def board_interlocks(spark: SparkSession, base_dir: str, salt_buckets: int = 16) -> DataFrame:
    """Pairs of companies sharing persons in their management, with the number shared.

    Pairs are, by definition, all pairs of companies of one person, so the
    output itself is quadratic in a person's board count; the work is spread
    by salting the person's company list before the self-join, so a person on
    a third of all boards is paired by many tasks instead of one.
    """
    roles = (
        management_roles(spark, base_dir)
        .filter((F.col("enhedstype") == F.lit("PERSON")) & F.col("participant").isNotNull())
        .select("participant", "cvrNummer")
        .distinct()
    )
    left = roles.withColumn("salt", (F.xxhash64("cvrNummer") % salt_buckets + salt_buckets) % salt_buckets)
    right = roles.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    pairs = left.alias("a").join(right.alias("b"), ["participant", "salt"]).filter(
        F.col("a.cvrNummer") < F.col("b.cvrNummer")
    )
    return pairs.groupBy(F.col("a.cvrNummer").alias("cvr_a"), F.col("b.cvrNummer").alias("cvr_b")).agg(
        F.count_distinct("participant").alias("shared")
    )


def missing_annual_reports(spark: SparkSession, base_dir: str, year: int = 2020) -> DataFrame:
    """Active APS / A/S companies without a filing whose period ends in ``year``."""
    latest = latest_companies(spark, base_dir, ("virksomhedsstatus", "virksomhedsform"))
    start, end = F.make_date(F.lit(year), F.lit(1), F.lit(1)), F.make_date(F.lit(year), F.lit(12), F.lit(31))
    form = valid_item(F.col("company.virksomhedsform"), end).getField("kortBeskrivelse")
    active = latest.filter(
        (valid_item(F.col("company.virksomhedsstatus"), start).getField("status") == F.lit("NORMAL"))
        & (valid_item(F.col("company.virksomhedsstatus"), end).getField("status") == F.lit("NORMAL"))
        & form.isin("APS", "A/S")
    ).select("cvrNummer", F.lit(year).cast("int").alias("Year"), form.alias("kortBeskrivelse"))
    hits = filing_hits(spark, base_dir)
    _, period_end = period_dates(hits)
    filed = hits.select(F.col("_source.cvrNummer").alias("cvrNummer"), F.year(date_as_written(period_end)).alias("y")).filter(
        F.col("y") == year
    ).select("cvrNummer").distinct()
    return active.join(filed, "cvrNummer", "left_anti")


def company_year_panel(spark: SparkSession, base_dir: str, first: int = 2012, last: int = 2024) -> DataFrame:
    """Company-year panel: accounts figures as text joined with industry, status and employment."""
    from regnest.plans.accounts import accounts_wide, year_range

    accounts = accounts_wide(spark, base_dir, year_range(first, last))
    figures = accounts.groupBy("identifier", "Year").agg(
        *[F.max(F.when(F.col("tag") == t, F.col("value"))).alias(n)
          for t, n in (("Revenue", "revenue"), ("ProfitLoss", "profit_loss"), ("Assets", "assets"), ("Equity", "equity"))]
    )
    stripped = strip_space("identifier")
    keyed = figures.withColumn("cvrNummer", F.when(stripped.rlike(r"^[0-9]+$"), stripped.try_cast("bigint")))
    latest = latest_companies(spark, base_dir, ("hovedbranche", "virksomhedsstatus", "aarsbeskaeftigelse")).select(
        "cvrNummer", "company"
    )
    # Rows without a company number get keys that match nothing, one for each identifier, so no task gets them all.
    key = F.coalesce("cvrNummer", -1 - F.abs(F.hash("identifier", "Year")).cast("bigint"))
    joined = keyed.withColumn("key", key).join(latest.withColumnRenamed("cvrNummer", "key"), "key", "left")
    day = _year_end(F.col("Year"))
    employees = F.try_element_at(
        F.filter(F.col("company.aarsbeskaeftigelse"), lambda x: x.getField("aar") == F.col("Year")), F.lit(-1)
    ).getField("antalAnsatte")
    return joined.select(
        "identifier", F.col("Year").cast("int").alias("Year"), "cvrNummer",
        valid_item(F.col("company.hovedbranche"), day).getField("branchekode").alias("branchekode"),
        valid_item(F.col("company.virksomhedsstatus"), day).getField("status").alias("status"),
        employees.alias("employees"),
        "revenue", "profit_loss", "assets", "equity",
    )
