"""Who holds and who controls companies: registered shares of votes or capital, and the control they give."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regnest.functions.validity import is_valid_on
from regnest.session import discard, materialize, materialize_measured, settled

#: Shares are added exactly; one whole is 1.
SHARE = "decimal(38,18)"
HALF = "0.5"


def holdings(latest: DataFrame, attribute: str, day: Column) -> DataFrame:
    """``(holder, cvrNummer, unit, share)``: what each participant holds of each company on ``day``.

    ``latest`` has one row per company with its ``deltagerRelation``.  Shares are the
    values of member attributes of type ``attribute`` in ownership organisations,
    unsigned decimal numbers that are valid on the day; repeated ones add up.
    ``holder`` and ``unit`` are unit numbers of participant and company.
    """
    relations = latest.select(
        "cvrNummer", F.col("company.enhedsNummer").alias("unit"), F.explode("company.deltagerRelation").alias("r"))
    members = relations.filter(F.col("r.deltager.enhedsNummer").isNotNull()).select(
        "cvrNummer", "unit", F.col("r.deltager.enhedsNummer").alias("holder"), F.explode("r.organisationer").alias("o")
    ).filter(F.col("o.hovedtype") == "REGISTER").select("cvrNummer", "unit", "holder", F.explode("o.medlemsData").alias("m"))
    attributes = members.select("cvrNummer", "unit", "holder", F.explode("m.attributter").alias("a")).filter(
        F.col("a.type") == attribute)
    values = attributes.select("cvrNummer", "unit", "holder", F.explode("a.vaerdier").alias("v")).filter(
        is_valid_on(F.col("v"), day) & F.col("v.vaerdi").rlike(r"\A[0-9]+(\.[0-9]+)?\z"))
    return values.groupBy("holder", "cvrNummer", "unit").agg(
        F.sum(F.col("v.vaerdi").try_cast(SHARE)).cast(SHARE).alias("share")).filter("share > 0")


def controlled_companies(held: DataFrame) -> DataFrame:
    """``(holder, cvrNummer, votes, direct_votes)``: every participant with the companies it controls.

    A participant controls a company in which it and the companies it already
    controls hold more than half of the votes together.  ``votes`` is that sum,
    ``direct_votes`` the participant's own part.  Nobody controls itself.

    Each round adds up the votes of all that is controlled so far.  Whoever
    controls a company also controls what that company controls, so a round
    joins the pairs with each other as well, which doubles the chains they cover.
    The loop ends when a round finds no new pair.
    """
    spark = held.sparkSession
    held, held_path = materialize(held, "votes")
    direct = held.select("holder", "cvrNummer", "unit", F.col("share").alias("votes"), F.col("share").alias("direct_votes"))
    # What a controlled company holds: its holdings, found by its own unit number.
    passed_on = held.select(F.col("holder").alias("through"), F.col("cvrNummer"), F.col("unit"), F.col("share").alias("votes"),
                            F.lit(0).cast(SHARE).alias("direct_votes"))
    count, others = {"n": F.count(F.lit(1))}, ~F.col("unit").eqNullSafe(F.col("holder"))

    def totals(pairs: DataFrame) -> DataFrame:
        """All votes that each participant has in each company, its own and those of companies it controls."""
        through = pairs.select("holder", F.col("unit").alias("through")).join(passed_on, "through").drop("through")
        return direct.unionByName(through).groupBy("holder", "cvrNummer", "unit").agg(
            F.sum("votes").alias("votes"), F.sum("direct_votes").alias("direct_votes")).filter(others)

    more_than_half = F.col("votes") > F.lit(HALF).cast(SHARE)
    pairs, path, size = materialize_measured(
        direct.filter(others & more_than_half).select("holder", "cvrNummer", "unit"), "control", **count)
    before = -1
    while size["n"] > before:
        chained = pairs.select("holder", F.col("unit").alias("through")).join(
            pairs.select(F.col("holder").alias("through"), "cvrNummer", "unit"), "through").drop("through").filter(others)
        found = totals(pairs).filter(more_than_half).select("holder", "cvrNummer", "unit").unionByName(chained).distinct()
        grown, grown_path, grown_size = materialize_measured(found, "control", **count)
        discard(spark, path)
        before, pairs, path, size = size["n"], grown, grown_path, grown_size
    final = totals(pairs).filter(more_than_half).select("holder", "cvrNummer", "votes", "direct_votes")
    return settled(final, held_path, path)
