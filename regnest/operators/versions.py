"""Keep the latest version of every company across search runs.

A company is returned by many yearly runs, each time with its whole history as
of that update.  The winner per ``cvrNummer`` has the latest ``sidstOpdateret``
as an instant (zone offsets applied); a null or unparseable value loses to any
other; ties go to the later page ``fetched_at``, then the larger ``page_id``,
then the smaller ``hit_pos``.  The rule is a ``max`` over an ordering key, so the
merge is associative, commutative and idempotent: runs merged in any order, or
twice, give the same table.  It runs as one hash aggregation with map-side
partial aggregation, so a company repeated in every run (or one third of all
hits) is combined before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regnest.schemas import company_schema

CURRENT_COLUMNS = ("cvrNummer", "enhedsNummer", "sidstOpdateret", "page_id", "hit_pos", "versions")


def version_key(updated: Column, fetched_at: Column, page_id: Column, hit_pos: Column) -> Column:
    """Ordering key: a larger key is a newer version of the same company."""
    instant = updated.try_cast("timestamp")
    return F.struct(
        instant.isNotNull().alias("dated"),
        instant.alias("instant"),
        fetched_at.alias("fetched_at"),
        page_id.alias("page_id"),
        (-hit_pos.cast("bigint")).alias("neg_hit_pos"),
    )


def _keyed(hits: DataFrame, company: str | None) -> DataFrame:
    updated = F.col(f"{company}.sidstOpdateret") if company else F.col("sidstOpdateret")
    cvr = F.col(f"{company}.cvrNummer") if company else F.col("cvrNummer")
    unit = F.col(f"{company}.enhedsNummer") if company else F.col("enhedsNummer")
    cols = [
        cvr.alias("cvrNummer"),
        unit.alias("enhedsNummer"),
        updated.alias("sidstOpdateret"),
        "page_id", "hit_pos",
        version_key(updated, F.col("fetched_at"), F.col("page_id"), F.col("hit_pos")).alias("key"),
    ]
    if company:
        cols.append(F.col(company).alias("company"))
    return hits.select(*cols).filter(F.col("cvrNummer").isNotNull())


def latest_versions(hits: DataFrame, company: str = "company") -> DataFrame:
    """One row per ``cvrNummer``: the winning hit's keys, location and ``company`` object."""
    keyed = _keyed(hits, company)
    winner = F.max_by(
        F.struct("enhedsNummer", "sidstOpdateret", "page_id", "hit_pos", "company"), F.col("key")
    )
    return keyed.groupBy("cvrNummer").agg(winner.alias("w")).select(
        "cvrNummer",
        F.col("w.enhedsNummer").alias("enhedsNummer"),
        F.col("w.sidstOpdateret").alias("sidstOpdateret"),
        F.col("w.page_id").alias("page_id"),
        F.col("w.hit_pos").alias("hit_pos"),
        F.col("w.company").alias("company"),
    )


def company_versions(raw_hits: DataFrame) -> DataFrame:
    """The latest version of every company among hits whose ``company`` is JSON text.

    Rows are such that ``combine_companies`` can merge those of several calls.
    Only the text of a latest version is parsed.
    """
    hits = raw_hits.filter(F.col("cvrNummer").isNotNull()).select(
        "cvrNummer", "enhedsNummer", "sidstOpdateret", "page_id", "hit_pos",
        version_key(F.col("sidstOpdateret"), F.col("fetched_at"), F.col("page_id"), F.col("hit_pos")).alias("key"),
        "company", F.array_compact(F.array("sidstOpdateret")).alias("seen"))
    return combine_companies(hits).withColumn("company", F.from_json("company", company_schema()))


def combine_companies(states: DataFrame) -> DataFrame:
    """One row per company: its latest version and all update stamps seen."""
    winner = F.struct("enhedsNummer", "sidstOpdateret", "page_id", "hit_pos", "company")
    return states.groupBy("cvrNummer").agg(
        F.max("key").alias("key"), F.max_by(winner, "key").alias("w"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("seen")))).alias("seen"),
    ).select("cvrNummer", "w.enhedsNummer", "w.sidstOpdateret", "w.page_id", "w.hit_pos", "key", "w.company", "seen")


def merge_state(hits: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Upsert hits into a current-company state table.

    The state keeps the winner's ordering key and the set of distinct update
    stamps seen, so the next merge can be applied on top of it and a replayed
    run changes nothing.  ``current`` is an earlier result of this function.
    """
    keyed = _keyed(hits, None).select(
        "cvrNummer", "key",
        F.struct("enhedsNummer", "sidstOpdateret", "page_id", "hit_pos").alias("win"),
        F.when(F.col("sidstOpdateret").isNotNull(), F.array("sidstOpdateret"))
        .otherwise(F.array().cast("array<string>")).alias("seen"),
    )
    if current is not None:
        keyed = keyed.unionByName(current.select("cvrNummer", "key", "win", "seen"))
    return combine_states(keyed)


def combine_states(states: DataFrame) -> DataFrame:
    """Combine state rows (several per company allowed) into one per company.

    The combination is a max and a set union, so partial states written by
    different batches can be combined in any grouping and order.
    """
    return states.groupBy("cvrNummer").agg(
        F.max("key").alias("key"),
        F.max_by("win", "key").alias("win"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("seen")))).alias("seen"),
    )


def current_table(state: DataFrame) -> DataFrame:
    """The public current-company table of a merge state."""
    return state.select(
        "cvrNummer",
        F.col("win.enhedsNummer").alias("enhedsNummer"),
        F.col("win.sidstOpdateret").alias("sidstOpdateret"),
        F.col("win.page_id").alias("page_id"),
        F.col("win.hit_pos").alias("hit_pos"),
        F.size("seen").cast("int").alias("versions"),
    )
