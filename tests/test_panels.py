from pyspark.sql import functions as F

from regnest.operators.flatten import company_main, company_wide
from regnest.operators.panels import PANELS, history_panel
from regnest.sources.pages import company_hits, page_quarantine, raw_company_hits

from helpers import page_body, pages_df, period


def _company(cvr, **fields):
    base = {"cvrNummer": cvr, "enhedsNummer": cvr + 1000, "sidstOpdateret": "2020-05-01T10:00:00Z"}
    base.update(fields)
    return base


def test_history_lists_absent_null_empty_or_text_give_no_rows(spark):
    body = page_body([
        _company(1, navne=[{"navn": "A", "periode": period("2010-01-01", None), "sidstOpdateret": "x"},
                           {"navn": "  B ", "periode": None, "sidstOpdateret": None},
                           {"navn": "C", "sidstOpdateret": "y"}]),
        _company(2, navne=None),
        _company(3, navne=[]),
        _company(4, navne="not a list"),
        _company(5),
    ])
    rows = history_panel(company_hits(pages_df(spark, [body]), ("navne",)), "navne").collect()
    assert [(r.cvrNummer, r.navn, r.gyldigFra, r.gyldigTil) for r in rows] == [
        (1, "A", "2010-01-01", None), (1, "  B ", None, None), (1, "C", None, None),
    ]


def test_non_object_municipality_keeps_other_address_fields(spark):
    addr = {"vejnavn": "Gade", "postnummer": 1000, "kommune": "SKOVDAL", "periode": period("2001-01-01", None)}
    good = {"vejnavn": "Vej", "kommune": {"kommuneKode": 101, "kommuneNavn": "BY"}, "periode": None}
    body = page_body([_company(1, beliggenhedsadresse=[addr, good])])
    rows = history_panel(company_hits(pages_df(spark, [body]), ("beliggenhedsadresse",)), "beliggenhedsadresse").collect()
    assert [(r.vejnavn, r.postnummer, r.kommuneKode, r.kommuneNavn, r.gyldigFra) for r in rows] == [
        ("Gade", 1000, None, None, "2001-01-01"), ("Vej", None, 101, "BY", None),
    ]
    assert len(rows[0]) == 24


def test_participant_rules(spark):
    def attr(t, vals):
        return {"type": t, "vapitype": "string", "sekvensnr": 0, "vaerdier": [{"vaerdi": v} for v in vals],
                "periode": period("2019-01-01", None), "sidstOpdateret": "a"}

    def org(h, members):
        return {"hovedtype": h, "organisationsNavn": [{"navn": "N1"}, {"navn": "N2"}], "medlemsData": members,
                "periode": period("2018-01-01", "2020-01-01"), "sidstOpdateret": "o"}

    relations = [
        {"deltager": {"enhedsNummer": 7, "enhedstype": "PERSON", "forretningsnoegle": None},
         "organisationer": [org("LEDELSESORGAN", [{"attributter": [attr("FUNKTION", ["DIR", "X"])]}])]},
        {"deltager": None, "organisationer": [org("REGISTER", [])]},
        {"deltager": {"enhedsNummer": 8, "enhedstype": "PERSON"}, "organisationer": [org("REVISION", [{"attributter": []}])]},
        {"deltager": {"enhedsNummer": 9, "enhedstype": "PERSON"}},
    ]
    body = page_body([_company(1, deltagerRelation=relations)])
    rows = history_panel(company_hits(pages_df(spark, [body]), ("deltagerRelation",)), "deltagerRelation").collect()
    got = [(r.deltagerEnhedsNummer, r.organisationHovedtype, r.organisationNavn, r.attributType, r.attributVaerdi,
            r.gyldigFra, r.sidstOpdateret) for r in rows]
    assert got == [
        (7, "LEDELSESORGAN", "N1", "FUNKTION", "DIR", "2019-01-01", "a"),
        (None, "REGISTER", "N1", None, None, "2018-01-01", "o"),
    ]


def test_attribute_values_and_fallback_row(spark):
    attrs = [
        {"type": "KAPITAL", "vapitype": "decimal", "sekvensnr": 1, "vaerdier": [{"vaerdi": "1"}, {"vaerdi": "2"}],
         "periode": period("2000-01-01", None), "sidstOpdateret": "s"},
        {"type": "FORMÅL", "vapitype": "string", "sekvensnr": 2, "vaerdier": []},
        {"type": "X", "sekvensnr": 3},
    ]
    body = page_body([_company(1, attributter=attrs)])
    rows = history_panel(company_hits(pages_df(spark, [body]), ("attributter",)), "attributter").collect()
    assert [(r.type, r.vaerdi, r.gyldigFra) for r in rows] == [
        ("KAPITAL", "1", "2000-01-01"), ("KAPITAL", "2", "2000-01-01"), ("FORMÅL", None, None), ("X", None, None),
    ]


def test_panel_rows_equal_sum_of_list_sizes(spark, data_dir):
    from regnest.plans.companies import pages

    hits = company_hits(pages(spark, f"{data_dir}/sf0.01"), ("hovedbranche",))
    expected = hits.select(F.sum(F.greatest(F.coalesce(F.size("company.hovedbranche"), F.lit(0)), F.lit(0)))).first()[0]
    assert history_panel(hits, PANELS["hovedbranche"]).count() == expected


def test_unreadable_pages_and_missing_numbers_are_quarantined(spark):
    good = page_body([_company(1), {"enhedsNummer": 5}])
    pages = pages_df(spark, ['{"hits": {"hits": [', good, '{"hits": {"total": 0}}'])
    rows = sorted((r.page_id, r.hit_pos, r.reason) for r in page_quarantine(pages).collect())
    assert rows == [(0, None, "unparseable_page"), (1, 1, "missing_company_number"), (2, None, "unparseable_page")]
    assert raw_company_hits(pages).count() == 2


def test_raw_company_text_keeps_undeclared_keys_and_nulls(spark):
    import json

    company = _company(1, extraKey={"deep": [1, None]}, naermesteFremtidigeDato=None)
    text = raw_company_hits(pages_df(spark, [page_body([company])])).first().company
    assert json.loads(text) == company


def test_main_skips_lists_and_wide_keeps_them_as_json(spark):
    import json

    body = page_body([_company(1, navne=[], virksomhedMetadata={"nyesteNavn": None})])
    hits = company_hits(pages_df(spark, [body]))
    main = company_main(hits)
    assert main.columns[:4] == ["_score", "_id", "_type", "_index"]
    assert not any(c.endswith("_navne") for c in main.columns)
    assert main.first()["Vrvirksomhed_virksomhedMetadata_nyesteNavn_navn"] is None
    wide = company_wide(hits).first()
    assert json.loads(wide["Vrvirksomhed_navne"]) == []
    assert wide["Vrvirksomhed_binavne"] is None
