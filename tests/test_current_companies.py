"""The stored current-company table: merged page by page, in any order, and read by other jobs."""

import os

from regnest.operators.store import latest_version
from regnest.plans import companies, register
from regnest.session import extract_root

from helpers import page_body, pages_df, period


def company(cvr, updated, status):
    return {"cvrNummer": cvr, "enhedsNummer": cvr + 1000, "sidstOpdateret": updated,
            "virksomhedsstatus": [{"status": status, "periode": period("2019-01-01", None)}]}


PAGES = [
    page_body([company(n, "2020-01-01T00:00:00Z", "NORMAL") for n in range(40)]),
    page_body([company(3, "2021-01-01T00:00:00Z", "UNDER KONKURS"), {"enhedsNummer": 5}]),
    page_body([company(3, "2019-01-01T00:00:00Z", "old"), company(4, None, "undated")]),
    "{broken",
]


def add_pages(spark, base, numbers):
    rows = pages_df(spark, PAGES).filter(f"page_id IN ({','.join(map(str, numbers))})")
    rows.coalesce(1).write.mode("append").parquet(f"{base}/company_pages.parquet")


def folder(spark, base):
    root = extract_root(spark, base)
    return f"{root}/{next(n for n in os.listdir(root) if n.startswith('current-companies'))}"


def statuses(spark, base):
    return {r.cvrNummer: r.status for r in register.status_at_year_end(spark, base, 2022, 2022).collect()}


def test_new_pages_update_the_table(spark, scratch):
    add_pages(spark, scratch, [0])
    assert set(statuses(spark, scratch).values()) == {"NORMAL"}
    first = latest_version(spark, folder(spark, scratch))
    assert companies.company_version_merge(spark, scratch).count() == 40
    assert latest_version(spark, folder(spark, scratch)) == first  # a second run changes nothing

    add_pages(spark, scratch, [1, 3])
    add_pages(spark, scratch, [2])
    found = {r.cvrNummer: r for r in companies.company_version_merge(spark, scratch).collect()}
    assert len(found) == 40 and statuses(spark, scratch) == {n: "UNDER KONKURS" if n == 3 else "NORMAL" for n in range(40)}
    assert (found[3].page_id, found[3].versions, found[4].page_id, found[4].versions) == (1, 3, 0, 1)
    second = latest_version(spark, folder(spark, scratch))
    changed = {b for b, place in second.buckets.items() if place != first.buckets[b]}
    assert second.number == 2 and 1 <= len(changed) <= 2  # only the buckets of companies 3 and 4


def test_order_of_merges_does_not_matter(spark, scratch):
    for name, steps in (("a", [[0, 1, 2, 3]]), ("b", [[2], [1], [3], [0]])):
        for numbers in steps:
            add_pages(spark, f"{scratch}/{name}", numbers)
            companies.company_version_merge(spark, f"{scratch}/{name}").count()
    a, b = (sorted(map(tuple, companies.company_version_merge(spark, f"{scratch}/{n}").collect())) for n in "ab")
    assert a == b


def test_pages_that_went_away_leave_nothing(spark, scratch):
    add_pages(spark, scratch, [0, 1])
    assert statuses(spark, scratch)[3] == "UNDER KONKURS"
    pages_df(spark, PAGES).filter("page_id = 0").write.mode("overwrite").parquet(f"{scratch}/company_pages.parquet")
    assert statuses(spark, scratch)[3] == "NORMAL"


def test_no_companies(spark, scratch):
    add_pages(spark, scratch, [3])
    assert companies.company_version_merge(spark, scratch).count() == 0
    assert statuses(spark, scratch) == {}
