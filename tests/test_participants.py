from regnest.plans.extracts import participant_register
from helpers import page_body, pages_df, period


def test_participants_with_their_roles(spark, scratch):
    def functions(*values, kind="FUNKTION"):
        return {"attributter": [{"type": kind, "vaerdier": [{"vaerdi": v} for v in values]}]}

    # Made-up people: 7 has several roles, one of them twice; 8 has no organisation; 9 has two business keys.
    person = {"enhedsNummer": 7, "enhedstype": "PERSON"}
    board = {"hovedtype": "LEDELSE", "periode": period("2011", None), "medlemsData": [functions("chair", "Ærø"), functions("chair")]}
    bare = {"hovedtype": "REGISTER", "medlemsData": [functions("60", kind="ANDEL"), {"attributter": None}, {}]}
    companies = [
        {"cvrNummer": 2, "deltagerRelation": [{"deltager": person, "organisationer": [board, bare]},
                                              {"deltager": {"enhedsNummer": 8}, "organisationer": []},
                                              {"deltager": {"enhedstype": "PERSON"}, "organisationer": [board]}]},
        {"cvrNummer": 1, "deltagerRelation": [{"deltager": person, "organisationer": [{"hovedtype": None}]}, {"deltager": None},
                                              {"deltager": {"enhedsNummer": 9, "forretningsnoegle": 3}},
                                              {"deltager": {"enhedsNummer": 9, "forretningsnoegle": 4}}]},
        {"cvrNummer": 5, "deltagerRelation": None}]
    pages_df(spark, [page_body(companies)]).write.parquet(f"{scratch}/company_pages.parquet")
    for _ in range(2):  # a second run replaces the table
        rows = participant_register(spark, scratch).collect()
        assert {tuple(r[:4]): [tuple(x) for x in r.roles] for r in rows} == {
            (7, "PERSON", None, 2): [(1, None, None, None, None), (2, "LEDELSE", "chair", "2011", None),
                                     (2, "LEDELSE", "Ærø", "2011", None), (2, "REGISTER", None, None, None)],
            (8, None, None, 1): [], (9, None, 3, 1): [], (9, None, 4, 1): []}
        assert len(rows) == 4
