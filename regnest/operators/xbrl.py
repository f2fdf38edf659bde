"""XBRL report documents → contexts, long facts and rejects.

Tag names are open-ended and documents can be malformed, so parsing runs in
Python on the executors (``mapInArrow``, Arrow batches), one document at a
time.  A single pass per document yields its contexts, its facts already
joined to their context (a lookup inside the task instead of a shuffle join),
and at most one reject row.  Everything before and after the parse - choosing
the fetch, joining the worklist, filtering years, aggregating - is plain
DataFrame work.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Functions of this module run in executor Python workers; ship them by value so
# the workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

XBRLI = "{http://www.xbrl.org/2003/instance}"
XBRLDI = "{http://xbrl.org/2006/xbrldi}"

PARSED_SCHEMA = (
    "kind string, url string, fact_pos int, tag string, value string, contextRef string, "
    "unitRef string, decimals string, context_id string, identifier string, start_date string, "
    "end_date string, instant string, reason string"
)
_COLUMNS = [c.strip().split(" ")[0] for c in PARSED_SCHEMA.split(",")]
#: Further columns of facts, filled on request.
DETAIL_SCHEMA = "unit string, dimensions array<struct<dimension:string,member:string>>"


def _text_or_empty(parent: ET.Element, tag: str) -> str | None:
    el = parent.find(tag)
    return "" if el is None else el.text


def _root(content: bytes) -> ET.Element:
    """The root element; encodings that the XML parser lacks are decoded by their declared name first."""
    declared = re.match(rb"""\s*<\?xml[^>]*?encoding\s*=\s*["']([\w.:-]+)["'][^>]*\?>""", content)
    try:
        return ET.fromstring(content)
    except (ValueError, LookupError):
        if declared is None:
            raise
        return ET.fromstring(content[declared.end():].decode(declared[1].decode("ascii")))


def _unit(unit: ET.Element) -> str | None:
    """A unit as written: its measures joined by ``*``, and ``/`` before those it is divided by."""
    def measures(parent: ET.Element) -> str:
        return "*".join(text for m in parent.iter(f"{XBRLI}measure") if (text := (m.text or "").strip()))

    divide = unit.find(f"{XBRLI}divide")
    if divide is None:
        return measures(unit) or None
    parts = [divide.find(f"{XBRLI}{name}") for name in ("unitNumerator", "unitDenominator")]
    above, below = ("" if part is None else measures(part) for part in parts)
    return f"{above}/{below}" if above or below else None


def _dimensions(context: ET.Element) -> list[dict]:
    """The dimension members of a context's segment and scenario, in order of dimension and member."""
    found = []
    for part in (*context.findall(f"{XBRLI}entity/{XBRLI}segment"), *context.findall(f"{XBRLI}scenario")):
        for el in part.iter():
            if el.tag in (f"{XBRLDI}explicitMember", f"{XBRLDI}typedMember"):
                found.append({"dimension": el.get("dimension", "").strip(), "member": "".join(el.itertext()).strip()})
    return sorted(found, key=lambda d: (d["dimension"], d["member"]))


#: What a record of each kind holds besides its kind and URL.
_CONTEXT = ("context_id", "identifier", "start_date", "end_date", "instant")
_FACT = ("fact_pos", "tag", "value", "contextRef", "unitRef", "decimals", "identifier", "start_date", "end_date", "instant",
         "unit", "dimensions")


def _read_document(content: bytes, detailed: bool) -> tuple[str | None, list[tuple], list[tuple]]:
    """Why a document is rejected, if it is, and the values of its contexts (``_CONTEXT``) and facts (``_FACT``)."""
    try:
        root = _root(content)
    except (ET.ParseError, ValueError, LookupError):  # broken, not in its declared encoding, or an unknown one
        return "malformed", [], []
    contexts: dict[str, tuple] = {}
    dimensions: dict[str, list[dict]] = {}
    units = {u.get("id"): _unit(u) for u in root.findall(f"{XBRLI}unit")} if detailed else {}
    for ctx in root.findall(f"{XBRLI}context"):
        entity, period = ctx.find(f"{XBRLI}entity"), ctx.find(f"{XBRLI}period")
        if entity is None or period is None:
            return "bad_context", [], []
        cid = ctx.get("id")
        contexts.pop(cid, None)
        contexts[cid] = (
            _text_or_empty(entity, f"{XBRLI}identifier"), _text_or_empty(period, f"{XBRLI}startDate"),
            _text_or_empty(period, f"{XBRLI}endDate"), _text_or_empty(period, f"{XBRLI}instant"),
        )
        if detailed:
            dimensions[cid] = _dimensions(ctx)
    facts: list[tuple] = []
    unknown = (None,) * 4
    for el in root.iter():
        ref = el.get("contextRef")
        if ref is None or not isinstance(el.tag, str):
            continue
        unit = el.get("unitRef")
        facts.append((
            len(facts), el.tag.rsplit("}", 1)[-1], el.text, ref, unit or "", el.get("decimals", ""),
            *contexts.get(ref, unknown), units.get(unit), dimensions.get(ref),
        ))
    return None, [(cid, *values) for cid, values in contexts.items()], facts


def parse_document(url: str, content: bytes, detailed: bool = False) -> list[dict]:
    """Parse one XBRL instance into context, fact and reject records; ``detailed`` adds units and dimensions to facts."""
    reason, contexts, facts = _read_document(content, detailed)
    if reason is not None:
        return [{"kind": "reject", "url": url, "reason": reason}]
    return [{"kind": kind, "url": url, **dict(zip(names, values, strict=True))}
            for kind, names, records in (("context", _CONTEXT, contexts), ("fact", _FACT, facts)) for values in records]


_ARROW_SCHEMA = pa.schema(
    [pa.field(c, pa.int32() if c == "fact_pos" else pa.string()) for c in _COLUMNS]
)
_ARROW_DETAILS = [
    pa.field("unit", pa.string()),
    pa.field("dimensions", pa.list_(pa.struct([("dimension", pa.string()), ("member", pa.string())]))),
]

#: A task hands its rows on when they are this many or come from this many bytes of documents,
#: so that its memory does not grow with the number of documents it reads.
HELD_ROWS, HELD_BYTES = 8_000, 4 << 20


def _parser(carry: str | None, detailed: bool):
    """Batch function for ``mapInArrow``; ``carry`` names an input column copied to every output row."""
    fields = [*_ARROW_SCHEMA, *_ARROW_DETAILS] if detailed else [*_ARROW_SCHEMA]
    places = {kind: [names.index(f.name) if f.name in names else None for f in fields]
              for kind, names in (("context", _CONTEXT), ("fact", _FACT), ("reject", ("reason",)), ("empty", ()))}

    def as_batch(found: list[tuple[str, str, int, list[tuple]]], carried: pa.Array | None) -> pa.RecordBatch:
        """The records of some documents, each given as kind, URL, position in the input and values."""
        columns: list[list] = [[] for _ in fields]
        for kind, url, _, records in found:
            values = list(zip(*records, strict=True))
            nothing = [None] * len(records)
            for column, field, place in zip(columns, fields, places[kind], strict=True):
                if place is not None:
                    column.extend(values[place])
                else:
                    column.extend([kind if field.name == "kind" else url] * len(records) if field.name in ("kind", "url") else nothing)
        arrays = [pa.array(column, field.type) for column, field in zip(columns, fields, strict=True)]
        names = [field.name for field in fields]
        if carry is not None:
            rows = [i for _, _, i, records in found for _ in records]
            arrays, names = [*arrays, carried.take(pa.array(rows, pa.int64()))], [*names, carry]
        return pa.RecordBatch.from_arrays(arrays, names=names)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            carried = batch.column(carry) if carry is not None else None
            found, rows, size = [], 0, 0
            for i, (url, content) in enumerate(zip(batch.column("url"), batch.column("content"), strict=True)):
                url, content = url.as_py(), content.as_py()
                reason, contexts, facts = _read_document(content, detailed)
                if reason is not None:
                    found.append(("reject", url, i, [(reason,)]))
                elif not contexts and not facts:
                    found.append(("empty", url, i, [()]))
                else:
                    found += [(kind, url, i, records) for kind, records in (("context", contexts), ("fact", facts)) if records]
                rows, size = rows + 1 + len(contexts) + len(facts), size + len(content)
                if rows >= HELD_ROWS or size >= HELD_BYTES:
                    yield as_batch(found, carried)
                    found, rows, size = [], 0, 0
            if found:
                yield as_batch(found, carried)

    return parse_batches


def parse_documents(docs: DataFrame, carry: str | None = None, detailed: bool = False) -> DataFrame:
    """Parse ``(url, content)`` rows; returns tagged rows of kind context, fact or reject.

    A readable document with neither contexts nor facts gives one row of kind ``empty``,
    so every document leaves a trace.

    ``carry`` names a further input column copied onto every output row, so
    per-document attributes (such as the report's years and worklist order)
    travel with the facts without a join - and without a shuffle - after the
    parse.  Cache or land the result when more than one kind is needed, so
    each document is parsed once.

    ``detailed`` adds the columns ``unit`` and ``dimensions`` to the facts.
    """
    cols = ["url", "content"] + ([carry] if carry else [])
    schema = PARSED_SCHEMA + (f", {DETAIL_SCHEMA}" if detailed else "") + (f", {carry} {docs.schema[carry].dataType.simpleString()}" if carry else "")
    return docs.select(*cols).mapInArrow(_parser(carry, detailed), schema)


def contexts_of(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("kind") == "context").select(
        "url", "context_id", "identifier", "start_date", "end_date", "instant"
    )


def facts_of(parsed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return parsed.filter(F.col("kind") == "fact").select(
        "url", "fact_pos", "tag", "value", "contextRef", "unitRef", "decimals",
        "identifier", "start_date", "end_date", "instant", *extra,
    )


def rejects_of(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("kind") == "reject").select("url", "reason")


def usable_fetches(documents: DataFrame) -> DataFrame:
    """Fetches with a non-empty body."""
    return documents.filter(F.col("content").isNotNull() & (F.length("content") > 0))


def latest_documents(documents: DataFrame) -> DataFrame:
    """Per URL, the body of the latest usable fetch (copies of a fetch are identical)."""
    return usable_fetches(documents).groupBy("url").agg(
        F.max_by("content", "fetched_at").alias("content")
    )


def missing_documents(documents: DataFrame) -> DataFrame:
    """URLs of the store that never had a usable fetch."""
    flagged = documents.groupBy("url").agg(
        F.max((F.col("content").isNotNull() & (F.length("content") > 0)).cast("int")).alias("ok")
    )
    return flagged.filter(F.col("ok") == 0).select("url", F.lit("missing").alias("reason"))
