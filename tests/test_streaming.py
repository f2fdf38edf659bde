import os

from pyspark.sql import functions as F

from regnest.operators.filings import filings_flat
from regnest.streaming import jobs

from helpers import filing_hits_df


def _hit(_id, url, day):
    return {"_id": _id, "_source": {"cvrNummer": 1, "offentliggoerelsesTidspunkt": f"{day}T10:00:00Z",
                                    "omgoerelse": _id.endswith("c"),
                                    "regnskab": {"regnskabsperiode": {"startDato": "2020-01-01", "slutDato": "2020-12-31"}},
                                    "dokumenter": [{"dokumentType": "AARSRAPPORT", "dokumentMimeType": "application/pdf",
                                                    "dokumentUrl": url}]}}


def test_flat_stream_restarts_without_loss_or_repeats(spark, scratch):
    src = os.path.join(scratch, "src")
    batches = [[_hit("a", "u1", "2021-01-02"), _hit("b", "u2", "2021-01-02")],
               [_hit("a", "u1", "2021-01-02"), _hit("c", "u3", "2021-01-03")],
               [_hit("dc", "u4", "2021-01-02")]]
    for i, rows in enumerate(batches[:2]):
        filing_hits_df(spark, rows).coalesce(1).write.parquet(f"{src}/part{i}")
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    flat_src = f"{src}/*"
    jobs.filing_stream_flat(spark, flat_src, sink, ckpt, files_per_batch=1)
    first = spark.read.parquet(sink).count()
    filing_hits_df(spark, batches[2]).coalesce(1).write.parquet(f"{src}/part2")
    jobs.filing_stream_flat(spark, flat_src, sink, ckpt, files_per_batch=1)
    result = spark.read.parquet(sink)
    assert first == 3
    assert sorted(r._id for r in result.collect()) == ["a", "b", "c", "dc"]
    expected = filings_flat(filing_hits_df(spark, [h for b in batches for h in b]).drop("landed_at"),
                            jobs.STREAM_URL_COLUMNS).select(*jobs.FLAT_STREAM_COLUMNS).dropDuplicates(["_id"])
    assert {tuple(r) for r in result.collect()} == {tuple(r) for r in expected.collect()}


def test_daily_counts_update_late_days_once(spark, scratch):
    src = os.path.join(scratch, "src")
    filing_hits_df(spark, [_hit("a", "u", "2021-01-02"), _hit("b", "u", "2021-01-03")]).coalesce(1).write.parquet(f"{src}/p0")
    filing_hits_df(spark, [_hit("a", "u", "2021-01-02"), _hit("cc", "u", "2021-01-02")]).coalesce(1).write.parquet(f"{src}/p1")
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    jobs.filing_stream_daily_counts(spark, f"{src}/*", sink, ckpt, files_per_batch=1)
    jobs.filing_stream_daily_counts(spark, f"{src}/*", sink, ckpt, files_per_batch=1)
    got = {(str(r.day), r.filings, r.companies, r.corrections) for r in jobs.daily_counts_result(spark, sink).collect()}
    assert got == {("2021-01-02", 2, 1, 1), ("2021-01-03", 1, 1, 0)}
    assert jobs.daily_counts_result(spark, sink).filter(F.col("day").isNull()).count() == 0


def test_daily_log_has_one_folder_a_batch_and_folds(spark, scratch):
    src = os.path.join(scratch, "src")
    for i in range(3):
        days = [_hit(f"{i}-{d}", "u", f"2021-01-{d:02d}") for d in range(1, 11)] + [_hit("same", "u", "2021-01-01")]
        filing_hits_df(spark, days).coalesce(1).write.parquet(f"{src}/p{i}")
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    jobs.filing_stream_daily_counts(spark, f"{src}/*", sink, ckpt, files_per_batch=1, compact_every=2)
    assert len(os.listdir(f"{sink}/log")) == 3 and len(os.listdir(f"{sink}/snapshot")) == 1
    got = {(r.day.day, r.filings) for r in jobs.daily_counts_result(spark, sink).collect()}
    assert got == {(1, 4)} | {(d, 3) for d in range(2, 11)}


def test_company_upsert_never_lets_an_older_version_win(spark, scratch):
    from regnest.operators.versions import current_table, merge_state

    from helpers import page_body, pages_df

    def company(cvr, unit, stamp):
        return {"cvrNummer": cvr, "enhedsNummer": unit, "sidstOpdateret": stamp}

    src = os.path.join(scratch, "src")
    waves = [
        [page_body([company(1, 10, "2021-05-01T00:00:00Z"), company(2, 20, "2020-01-01T00:00:00Z")])],
        [page_body([company(1, 11, "2020-05-01T00:00:00+01:00")]), "{broken"],
        [page_body([company(2, 21, "2022-01-01T00:00:00Z"), company(3, 30, None)])],
    ]
    for i, bodies in enumerate(waves):
        pages_df(spark, bodies, run_id=f"r{i}").withColumn("page_id", F.col("page_id") + 10 * i).coalesce(1).write.parquet(
            f"{src}/p{i}")
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    jobs.company_stream_upsert(spark, f"{src}/*", sink, ckpt, files_per_batch=1, compact_every=2)
    jobs.company_stream_upsert(spark, f"{src}/*", sink, ckpt, files_per_batch=1, compact_every=2)
    got = {(r.cvrNummer, r.enhedsNummer, r.versions) for r in jobs.company_upsert_result(spark, sink).collect()}
    assert got == {(1, 10, 2), (2, 21, 2), (3, 30, 0)}
    from regnest.sources.pages import company_hits

    allpages = spark.read.parquet(f"{src}/*")
    flat = company_hits(allpages, fields=()).select(
        "page_id", "hit_pos", "fetched_at", F.col("company.cvrNummer").alias("cvrNummer"),
        F.col("company.enhedsNummer").alias("enhedsNummer"), F.col("company.sidstOpdateret").alias("sidstOpdateret"))
    batch = {tuple(r) for r in current_table(merge_state(flat)).collect()}
    assert {tuple(r) for r in jobs.company_upsert_result(spark, sink).collect()} == batch


def test_document_stream_replaces_refetched_facts(spark, scratch):
    import datetime as dt

    from helpers import documents_df

    # Made-up XBRL instances for the test.
    def doc(value):
        return (b'<x:xbrl xmlns:x="http://www.xbrl.org/2003/instance" xmlns:f="urn:f">'
                b'<x:context id="c"><x:entity><x:identifier>1</x:identifier></x:entity>'
                b'<x:period><x:instant>2020-12-31</x:instant></x:period></x:context>'
                b'<f:Assets contextRef="c">' + value + b'</f:Assets></x:xbrl>')

    src = os.path.join(scratch, "src")
    waves = [
        [("u1", dt.datetime(2021, 1, 1), 200, doc(b"1")), ("u2", dt.datetime(2021, 1, 1), 200, doc(b"5"))],
        [("u1", dt.datetime(2021, 2, 1), 200, doc(b"2")), ("u2", dt.datetime(2021, 3, 1), 503, None)],
        [("u1", dt.datetime(2020, 12, 1), 200, doc(b"0"))],
        [("u2", dt.datetime(2021, 4, 1), 200, b'<x:xbrl xmlns:x="http://www.xbrl.org/2003/instance"/>')],
    ]
    for i, rows in enumerate(waves):
        documents_df(spark, rows).coalesce(1).write.parquet(f"{src}/p{i}")
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    jobs.document_stream_facts(spark, f"{src}/*", sink, ckpt, files_per_batch=1, compact_every=2)
    got = {(r.url, r.value) for r in jobs.document_facts_result(spark, sink).collect()}
    assert got == {("u1", "2")}, "u2 was fetched again without any fact"
