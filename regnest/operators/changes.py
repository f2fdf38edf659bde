"""Which saved version of a company carried a history item first, and which last.

Versions repeat most of their items, with keys in any order and new update
stamps, so items are compared in one normal form.  The form has to hold keys
that no schema declares, so JSON texts are read in Python, batch by batch; the
comparison itself is one aggregation.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regnest.operators.versions import version_key

# Functions of this module run in executor Python workers; ship them by value so
# the workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STAMP = "sidstOpdateret"


def normal_form(value):
    """Parsed JSON without update stamps and null-valued keys; whole numbers are integers."""
    if isinstance(value, dict):
        return {k: normal_form(v) for k, v in value.items() if v is not None and k != STAMP}
    if isinstance(value, list):
        return [normal_form(v) for v in value]
    return int(value) if isinstance(value, float) and value.is_integer() else value


def listed_items(company: str, fields: list[str]) -> Iterator[tuple[str, int, str]]:
    """``(field, position, text)`` of every item in the company's history lists; other values have no items."""
    parsed = json.loads(company)
    for field in fields:
        items = parsed.get(field)
        for position, item in enumerate(items if isinstance(items, list) else []):
            if item is not None:
                yield field, position, json.dumps(normal_form(item), sort_keys=True, ensure_ascii=False)


def item_changes(raw_hits: DataFrame, latest: DataFrame, fields: list[str]) -> DataFrame:
    """One row per company, history list and distinct item, with the first and the last hit that carries it.

    ``raw_hits`` have their company as JSON text, ``latest`` names the hit with each
    company's latest version.  ``item_pos`` is the item's lowest position in its first
    hit, ``in_latest`` whether the latest version still has it.  Hits that miss it
    in between don't matter.
    """
    hits = raw_hits.filter(F.col("cvrNummer").isNotNull() & F.col("company").isNotNull()).select(
        "cvrNummer", "company",
        version_key(F.col(STAMP), F.col("fetched_at"), F.col("page_id"), F.col("hit_pos")).alias("version"))

    def unnest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, company in enumerate(batch.column(1).to_pylist()):
                found = list(listed_items(company, fields))
                if found:
                    own = pa.array([row] * len(found))
                    names, positions, items = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(own), batch.column(2).take(own), pa.array(names, pa.string()),
                         pa.array(positions, pa.int32()), pa.array(items, pa.string())],
                        names=["cvrNummer", "version", "field", "item_pos", "item"])

    version = hits.schema["version"].dataType.simpleString()
    items = hits.mapInArrow(unnest, f"cvrNummer long, version {version}, field string, item_pos int, item string")
    spans = items.groupBy("cvrNummer", "field", "item").agg(
        F.min(F.struct("version", "item_pos")).alias("first"), F.max("version").alias("last"))
    newest = latest.select("cvrNummer", F.col("page_id").alias("latest_page"), F.col("hit_pos").alias("latest_pos"))
    last_pos = (-F.col("last.neg_hit_pos")).cast("int")
    return spans.join(newest, "cvrNummer").select(
        "cvrNummer", "field", "item", F.col("first.version.page_id").alias("first_page_id"),
        (-F.col("first.version.neg_hit_pos")).cast("int").alias("first_hit_pos"), F.col("first.item_pos").alias("item_pos"),
        F.col("last.page_id").alias("last_page_id"), last_pos.alias("last_hit_pos"),
        ((F.col("last.page_id") == F.col("latest_page")) & (last_pos == F.col("latest_pos"))).alias("in_latest"))
