from regnest.plans.register import active_company_directory
from helpers import page_body, pages_df, period


def test_directory_shows_what_is_valid_and_public(spark, scratch):
    # Companies and contact details are made up for the test.
    always = {"periode": period("2010-01-01", None)}
    full = {
        "cvrNummer": 1, "enhedsNummer": 11, "sidstOpdateret": "2023-01-01T00:00:00Z", "reklamebeskyttet": True,
        "virksomhedsstatus": [{"status": "NORMAL", **always}],
        "navne": [{"navn": "Old", "periode": period("2010-01-01", "2015-01-01")}, {"navn": " New ", "periode": period("2015-01-02", None)},
                  {"navn": "Later", "periode": period("2024-01-01", None)}],
        "virksomhedsform": [{"kortBeskrivelse": "APS", **always}],
        "hovedbranche": [{"branchekode": "620100", "branchetekst": "Programming", **always}],
        "beliggenhedsadresse": [{"vejnavn": "Road", "husnummerFra": 5, "postnummer": 8000, "postdistrikt": "Town",
                                 "kommune": {"kommuneKode": 751}, **always}],
        "telefonNummer": [{"kontaktoplysning": "111", "hemmelig": False, **always},
                          {"kontaktoplysning": "222", "hemmelig": True, "periode": period("2020-01-01", None)}],
        "elektroniskPost": [{"kontaktoplysning": "a@example.org", "hemmelig": None, **always}],
        "aarsbeskaeftigelse": [{"aar": 2023, "antalAnsatte": 3}, {"aar": 2023, "antalAnsatte": 4}, {"aar": 2022, "antalAnsatte": 9}],
    }
    bare = {"cvrNummer": 2, "virksomhedsstatus": full["virksomhedsstatus"], "navne": None, "beliggenhedsadresse": [],
            "aarsbeskaeftigelse": [], "hjemmeside": "not a list"}
    others = [{"cvrNummer": 3, "virksomhedsstatus": [{"status": "UNDER KONKURS", **always}]}, {"cvrNummer": 4}]
    pages_df(spark, [page_body([full, bare, *others])]).write.parquet(f"{scratch}/company_pages.parquet")
    rows = sorted(map(tuple, active_company_directory(spark, scratch).collect()))
    assert rows == [
        (1, 11, " New ", "APS", "620100", "Programming", "Road", 5, 8000, "Town", 751, None, "a@example.org", None, 4, True),
        (2, *[None] * 15)]
