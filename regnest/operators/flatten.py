"""Flatten nested hits into one wide row each.

The flattening walks the DataFrame *schema*, not the data, and emits a single
``select`` of aliased leaves named by their path joined with ``_``.  Which
columns exist therefore depends on the declared (or inferred) schema only, and
the projection stays a narrow, codegen-friendly stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regnest.sources.pages import ENVELOPE


def leaf_columns(
    dtype: T.StructType, prefix: str, path: Column | None = None, lists: str = "skip"
) -> list[Column]:
    """Aliased leaf columns of a struct; ``lists`` is ``skip``, ``keep`` or ``json``.

    Names are the path below the struct joined with ``_`` and led by ``prefix``
    (no lead for an empty prefix).

    A null object gives nulls in all its leaves (no placeholder column).  Two
    paths that flatten to the same name raise, as such a table cannot be written.
    """
    out: list[tuple[str, Column]] = []

    def walk(dt: T.DataType, name: str, col: Column) -> None:
        if isinstance(dt, T.StructType):
            for f in dt.fields:
                walk(f.dataType, f"{name}_{f.name}" if name else f.name, col.getField(f.name))
        elif isinstance(dt, T.ArrayType):
            if lists == "keep":
                out.append((name, col))
            elif lists == "json":
                out.append((name, F.to_json(col, {"ignoreNullFields": "false"})))
        else:
            out.append((name, col))

    walk(dtype, prefix, path if path is not None else F.col(prefix))
    names = [n for n, _ in out]
    if len(set(names)) != len(names):
        dup = sorted({n for n in names if names.count(n) > 1})
        raise ValueError(f"flattened names collide: {dup}")
    return [c.alias(n) for n, c in out]


def company_main(hits: DataFrame, company: str = "company") -> DataFrame:
    """Main company table: envelope (``_score, _id, _type, _index``), then non-list leaves."""
    ctype = hits.schema[company].dataType
    return hits.select(
        *[F.col(c) for c in reversed(ENVELOPE)],
        *leaf_columns(ctype, "Vrvirksomhed", F.col(company), lists="skip"),
    )


def company_wide(hits: DataFrame, company: str = "company") -> DataFrame:
    """Wide company table: envelope in order, then every leaf; lists become JSON text.

    The JSON keeps null fields, so a declared key the input lacks reads back
    as null; an empty list gives ``[]`` and a missing list null.
    """
    ctype = hits.schema[company].dataType
    return hits.select(
        *[F.col(c) for c in ENVELOPE],
        *leaf_columns(ctype, "Vrvirksomhed", F.col(company), lists="json"),
    )
