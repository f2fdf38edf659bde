"""Continuous versions of the filing, company and document jobs (Structured Streaming).

Sources are the landed tables read as file streams; every query keeps its
progress in a checkpoint under the shared folder, so a stop and restart
continues where it left off.  Sinks are idempotent per micro-batch: the file
sink is exactly-once by itself, and ``foreachBatch`` sinks write each batch to
a folder named by its batch id with overwrite, so a replayed batch replaces
its own output instead of adding to it.  Each ``*_stream`` function starts a
query; the matching ``*_result`` function reads the current result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regnest.functions.text import date_as_written
from regnest.operators.filings import filings_flat
from regnest.operators.versions import combine_states, current_table, merge_state
from regnest.operators.xbrl import facts_of, parse_documents, rejects_of, usable_fetches
from regnest.schemas import COMPANY_PAGE, XBRL_DOCUMENT, filing_hit_schema
from regnest.sinks import is_complete
from regnest.sources.pages import company_hits, page_quarantine

# Document URL columns of the continuous filings table (a stream needs them fixed in advance).
STREAM_URL_COLUMNS = [
    "AARSRAPPORT_pdf", "AARSRAPPORT_xml", "AARSRAPPORT_html", "AARSRAPPORT_tiff",
    "AARSRAPPORT_ESEF_html", "TILLAEG_pdf",
]
FLAT_STREAM_COLUMNS = [
    "_id", "cvrNummer", "offentliggoerelsesTidspunkt", "regnskab_regnskabsperiode_startDato",
    "regnskab_regnskabsperiode_slutDato", *STREAM_URL_COLUMNS,
]

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _source(spark: SparkSession, path: str, schema, files_per_batch: int | None) -> DataFrame:
    """File stream over a table folder; a single-file table is watched in its folder by name."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


def filing_stream_flat(
    spark: SparkSession, source: str, sink: str, checkpoint: str,
    files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Flatten landed filing hits as they arrive, each ``_id`` once, into a Parquet sink.

    Every ``_id`` seen stays in the stream's state, which RocksDB keeps on disk rather than in memory.
    """
    hits = _source(spark, source, filing_hit_schema(), files_per_batch)
    flat = filings_flat(hits.drop("landed_at"), STREAM_URL_COLUMNS).select(*FLAT_STREAM_COLUMNS)
    writer = flat.dropDuplicates(["_id"]).writeStream.format("parquet").option("path", sink).option(
        "checkpointLocation", checkpoint
    ).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    before = spark.conf.get(STATE_STORE_CONF)
    spark.conf.set(STATE_STORE_CONF, ROCKSDB)  # a query keeps the setting that it starts with
    try:
        query = writer.start()
    finally:
        spark.conf.set(STATE_STORE_CONF, before)
    return _run(query, available_now)


def filing_stream_daily_counts(
    spark: SparkSession, source: str, sink: str, checkpoint: str,
    files_per_batch: int | None = None, available_now: bool = True, compact_every: int = 20,
) -> StreamingQuery:
    """Log the publications of arriving filings, from which ``daily_counts_result`` counts every day.

    Each batch writes its distinct (``_id``, day, company, correction) rows to
    one log folder named by its batch id, whatever number of days it touches.
    Every ``compact_every`` batches the log is folded into a snapshot without
    repeats.  A late hit joins its old day, and a hit that lands again, or a
    replayed batch, adds nothing.
    """
    hits = _source(spark, source, filing_hit_schema(), files_per_batch)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "_id",
            date_as_written(F.col("_source.offentliggoerelsesTidspunkt")).alias("day"),
            F.col("_source.cvrNummer").alias("cvrNummer"),
            F.coalesce(F.col("_source.omgoerelse"), F.lit(False)).alias("correction"),
        ).filter(F.col("day").isNotNull()).distinct()
        rows.write.mode("overwrite").parquet(f"{sink}/log/batch={batch_id:012d}")
        if (batch_id + 1) % compact_every == 0:
            session = batch.sparkSession
            session.read.parquet(*_logged(session, sink, fold=batch_id)).distinct().write.mode("overwrite").parquet(
                f"{sink}/snapshot/v={batch_id:012d}"
            )

    writer = hits.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _run(writer.start(), available_now)


def daily_counts_result(spark: SparkSession, sink: str) -> DataFrame:
    """Filings, companies and corrections of every day logged so far."""
    paths = _logged(spark, sink)
    if not paths:
        return spark.createDataFrame([], "day date, filings bigint, companies bigint, corrections bigint")
    return spark.read.parquet(*paths).groupBy("day").agg(
        F.count_distinct("_id").alias("filings"),
        F.count_distinct("cvrNummer").alias("companies"),
        F.count_distinct(F.when(F.col("correction"), F.col("_id"))).alias("corrections"),
    )


def company_stream_upsert(
    spark: SparkSession, source: str, sink: str, checkpoint: str,
    files_per_batch: int | None = None, available_now: bool = True, compact_every: int = 20,
) -> StreamingQuery:
    """Upsert the hits of arriving pages into the current-company table.

    Each batch writes only its own per-company partial state (winner key,
    winner, update stamps seen) to a log folder named by its batch id, so a
    batch costs work in proportion to its own pages, not to the table.  Every
    ``compact_every`` batches the log is folded into a snapshot.  The current
    table is the snapshot combined with the newer log: the combination is a
    max and a set union, so an older version never wins, late pages are
    absorbed whenever they arrive, and a replayed batch changes nothing.
    Unreadable pages are written to a quarantine folder of the same batch.
    """
    pages = _source(spark, source, COMPANY_PAGE, files_per_batch)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        hits = company_hits(batch, fields=())
        flat = hits.select(
            "page_id", "hit_pos", "fetched_at",
            F.col("company.cvrNummer").alias("cvrNummer"),
            F.col("company.enhedsNummer").alias("enhedsNummer"),
            F.col("company.sidstOpdateret").alias("sidstOpdateret"),
        )
        merge_state(flat).write.mode("overwrite").parquet(f"{sink}/log/batch={batch_id:012d}")
        page_quarantine(batch).write.mode("overwrite").parquet(f"{sink}/quarantine/batch={batch_id}")
        if (batch_id + 1) % compact_every == 0:
            _current_state(session, sink, fold=batch_id).write.mode("overwrite").parquet(
                f"{sink}/snapshot/v={batch_id:012d}"
            )

    writer = pages.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _run(writer.start(), available_now)


def _complete_children(spark: SparkSession, root: str, prefix: str) -> list[tuple[int, str]]:
    """(number, path) of complete ``prefix=N`` folders under ``root``, in order."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith(prefix + "=") and is_complete(spark, f"{root}/{name}"):
            out.append((int(name[len(prefix) + 1:]), f"{root}/{name}"))
    return sorted(out)


def _logged(spark: SparkSession, sink: str, fold: int | None = None) -> list[str]:
    """Folders that make up the current table: the newest snapshot and the logs written after it.

    ``fold`` names the batch whose snapshot is about to be written: an earlier
    attempt at that snapshot, and anything later, is left out.
    """
    snapshots = [s for s in _complete_children(spark, f"{sink}/snapshot", "v") if fold is None or s[0] < fold]
    first = snapshots[-1][0] + 1 if snapshots else 0
    logs = [path for n, path in _complete_children(spark, f"{sink}/log", "batch")
            if n >= first and (fold is None or n <= fold)]
    return [path for _, path in snapshots[-1:]] + logs


def _current_state(spark: SparkSession, sink: str, fold: int | None = None) -> DataFrame | None:
    paths = _logged(spark, sink, fold)
    return combine_states(spark.read.parquet(*paths)) if paths else None


def company_upsert_result(spark: SparkSession, sink: str) -> DataFrame:
    state = _current_state(spark, sink)
    if state is None:
        return spark.createDataFrame(
            [], "cvrNummer bigint, enhedsNummer bigint, sidstOpdateret string, page_id bigint, hit_pos int, versions int"
        )
    return current_table(state)


def document_stream_facts(
    spark: SparkSession, source: str, sink: str, checkpoint: str,
    files_per_batch: int | None = None, available_now: bool = True, compact_every: int = 20,
) -> StreamingQuery:
    """Parse fetched report documents as they arrive into an append-only fact log.

    Each batch parses the latest usable fetch per URL it contains and writes
    its contexts, facts and rejects, tagged with that fetch time, to a log
    folder named by its batch id.  The current facts are those of each URL's
    latest logged fetch, so a re-fetch replaces earlier facts and failed
    fetches change nothing.  Every ``compact_every`` batches the log is folded
    into a snapshot holding only each URL's latest fetch.
    """
    docs = _source(spark, source, XBRL_DOCUMENT, files_per_batch)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        latest = usable_fetches(batch).groupBy("url").agg(
            F.max_by("content", "fetched_at").alias("content"), F.max("fetched_at").alias("fetched_at")
        )
        parse_documents(latest, carry="fetched_at").write.mode("overwrite").parquet(
            f"{sink}/log/batch={batch_id:012d}"
        )
        if (batch_id + 1) % compact_every == 0:
            _current_fetches(batch.sparkSession, sink, fold=batch_id).write.mode("overwrite").parquet(
                f"{sink}/snapshot/v={batch_id:012d}"
            )

    writer = docs.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _run(writer.start(), available_now)


def _current_fetches(spark: SparkSession, sink: str, fold: int | None = None) -> DataFrame | None:
    """Parsed rows of each URL's latest fetch: newest snapshot plus the log written after it."""
    paths = _logged(spark, sink, fold)
    if not paths:
        return None
    rows = spark.read.parquet(*paths)
    newest = rows.groupBy("url").agg(F.max("fetched_at").alias("fetched_at"))
    return rows.join(newest, ["url", "fetched_at"]).dropDuplicates(["url", "fetched_at", "kind", "fact_pos", "context_id"])


def document_facts_result(spark: SparkSession, sink: str) -> DataFrame:
    current = _current_fetches(spark, sink)
    if current is None:
        return spark.createDataFrame(
            [], "url string, fact_pos int, tag string, value string, contextRef string, identifier string"
        )
    return facts_of(current).select("url", "fact_pos", "tag", "value", "contextRef", "identifier")


def document_rejects_result(spark: SparkSession, sink: str) -> DataFrame:
    current = _current_fetches(spark, sink)
    if current is None:
        return spark.createDataFrame([], "url string, reason string")
    return rejects_of(current)
