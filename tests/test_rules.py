import datetime as dt

import pytest

from regnest.functions.text import date_as_written, strip_space
from regnest.operators.translate import COLUMN_NAMES, VALUE_NAMES, translate_columns, translate_values
from regnest.operators.versions import current_table, merge_state


def test_dates_as_written_ignore_zone(spark):
    df = spark.createDataFrame([("2020-12-31T23:59:59+01:00",), ("2021-01-01T00:30:00+01:00",), (None,), ("bad",),
                                ("2020-02-30",)], "s string")
    got = [r.d for r in df.select(date_as_written("s").alias("d")).collect()]
    assert got == [dt.date(2020, 12, 31), dt.date(2021, 1, 1), None, None, None]


def test_strip_removes_unicode_space(spark):
    df = spark.createDataFrame([(" \tRevenue \n",)], "s string")
    assert df.select(strip_space("s").alias("s")).first().s == "Revenue"


def test_column_names_rename_once_and_refuse_collisions(spark):
    df = spark.createDataFrame([(1, "x")], "Vrvirksomhed_cvrNummer bigint, status string")
    assert translate_columns(df).columns == ["cvr_number", "status"]
    clash = spark.createDataFrame([(1, 2)], "cvrNummer bigint, Vrvirksomhed_cvrNummer bigint")
    with pytest.raises(ValueError):
        translate_columns(clash)
    assert len(COLUMN_NAMES) == 209


def test_values_exact_match_only(spark):
    df = spark.createDataFrame([("UNDER KONKURS",), ("Normal",), (None,), ("620100",)], "status string")
    got = [r.status for r in translate_values(df, ["status"]).collect()]
    assert got == ["under_bankruptcy", "Normal", None, "computer_programming"]
    assert len(VALUE_NAMES) == 27


def _hits(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, hit_pos int, fetched_at timestamp, cvrNummer bigint, "
                                       "enhedsNummer bigint, sidstOpdateret string")


def test_version_merge_is_order_free_and_idempotent(spark):
    t = dt.datetime(2021, 1, 1)
    run1 = _hits(spark, [(1, 0, t, 5, 50, "2020-01-01T00:30:00+01:00"), (1, 1, t, 6, 60, None)])
    run2 = _hits(spark, [(2, 0, t, 5, 51, "2019-12-31T23:45:00Z"), (2, 1, t, 6, 61, "junk")])
    once = {tuple(r) for r in current_table(merge_state(run1.unionByName(run2))).collect()}
    stepwise = {tuple(r) for r in current_table(merge_state(run1, merge_state(run2))).collect()}
    replayed = {tuple(r) for r in current_table(merge_state(run2, merge_state(run2, merge_state(run1)))).collect()}
    assert once == stepwise == replayed
    winner = {r[0]: r for r in once}
    assert winner[5][1] == 51
    assert winner[6][1] == 61 and winner[6][5] == 1


def test_pages_count_only_if_the_whole_body_is_json(spark):
    from regnest.sources.pages import page_quarantine, parse_pages

    bodies = ['{"hits":{"total":0,"hits":[]}}', '{"hits":{"total":0,"hits":[]}}garbage', '{"took":1}', '{"hits":', None]
    pages = spark.createDataFrame([(i, "r", 0, b) for i, b in enumerate(bodies)],
                                  "page_id bigint, run_id string, page_no int, body string")
    parsed = parse_pages(pages, "struct<cvrNummer:bigint>").select("page_id", "readable").collect()
    assert {r.page_id for r in parsed if r.readable} == {0, 2}
    assert {r.page_id for r in page_quarantine(pages).collect()} == {1, 2, 3, 4}
