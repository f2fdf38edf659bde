"""Ownership and participation networks of the latest company versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regnest.operators.graph import connected_components, outside_parents, ultimate_ancestors
from regnest.operators.holdings import controlled_companies, holdings
from regnest.operators.rings import rings
from regnest.plans.companies import latest_companies
from regnest.session import materialize, settled


def ownership_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected groups of the company-participant network, labelled by their smallest unit number."""
    latest = latest_companies(spark, base_dir, ("deltagerRelation",))
    companies = latest.select(F.col("company.enhedsNummer").alias("node")).filter(F.col("node").isNotNull())
    edges = latest.select(
        F.col("company.enhedsNummer").alias("src"),
        F.explode("company.deltagerRelation").alias("r"),
    ).select("src", F.col("r.deltager.enhedsNummer").alias("dst")).filter(
        F.col("src").isNotNull() & F.col("dst").isNotNull()
    )
    nodes = companies.unionByName(edges.select(F.col("dst").alias("node")))
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count("*").alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("enhedsNummer"), F.col("component").alias("component_id"), "component_size"
    )


def _owner_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(child, parent)``: every company with the companies registered as its owners, at any time."""
    latest = latest_companies(spark, base_dir, ("deltagerRelation",))
    rel = latest.select("cvrNummer", F.explode("company.deltagerRelation").alias("r"))
    return rel.filter(
        (F.col("r.deltager.enhedstype") == F.lit("VIRKSOMHED"))
        & F.col("r.deltager.forretningsnoegle").isNotNull()
        & F.exists("r.organisationer", lambda o: o.getField("hovedtype") == F.lit("REGISTER"))
    ).select(F.col("cvrNummer").alias("child"), F.col("r.deltager.forretningsnoegle").alias("parent"))


def ownership_rings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Companies that own each other in a circle, with the size of their ring and the number of owners outside it."""
    owners, path = materialize(_owner_edges(spark, base_dir), "owners")
    members = rings(owners.select(F.col("parent").alias("src"), F.col("child").alias("dst")))
    sizes = members.groupBy("ring").agg(F.count("*").alias("ring_size"))
    outside = outside_parents(members, owners).groupBy("ring").agg(F.count("*").alias("outside_owners"))
    return settled(members.join(sizes, "ring").join(outside, "ring", "left").select(
        F.col("node").alias("cvrNummer"), F.col("ring").alias("ring_id"), "ring_size",
        F.coalesce("outside_owners", F.lit(0).cast("long")).alias("outside_owners")), path)


def ultimate_owners(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every owned company's ultimate corporate owners and their shortest distance."""
    found = ultimate_ancestors(_owner_edges(spark, base_dir))
    return found.select(
        F.col("start").alias("cvrNummer"), F.col("ultimate").alias("ultimate_owner_cvr"), F.col("depth").cast("int").alias("depth")
    )


def company_control(spark: SparkSession, base_dir: str, day: str = "2023-12-31") -> DataFrame:
    """Who controls each company on ``day``: participants with most of its votes, held directly or through companies."""
    votes = holdings(latest_companies(spark, base_dir, ("deltagerRelation",)), "EJERANDEL_STEMMERET_PROCENT",
                     F.to_date(F.lit(day)))
    return controlled_companies(votes).select(
        F.col("holder").alias("deltagerEnhedsNummer"), "cvrNummer",
        F.col("votes").cast("double").alias("votes"), F.col("direct_votes").cast("double").alias("direct_votes"))
