"""Tables that grow by merging new rows, where a merge rewrites only the buckets that change.

A table is a folder of versions.  A version holds the rows of the buckets that
its merge changed, the sources that it took in, and a list saying in which
version each bucket of the whole table lies.  That list is written last, so a
version without it never counts, readers always see one whole version, and a
merge that was cut off is simply done again.  Older versions stay readable.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regnest.session import discard, materialize
from regnest.sinks import is_complete, subfolders


class Version(NamedTuple):
    """A complete version: its folder and number, and the version folder of each bucket that has rows."""

    folder: str
    number: int
    buckets: dict[int, str]


def latest_version(spark: SparkSession, root: str) -> Version | None:
    """The newest complete version under ``root``."""
    for name in sorted(subfolders(spark, root), reverse=True):
        folder = f"{root}/{name}"
        if name.startswith("v") and is_complete(spark, f"{folder}/buckets"):
            # One row for each bucket, a number that the table is made with.
            buckets = {r.bucket: r.folder for r in spark.read.parquet(f"{folder}/buckets").collect()}
            return Version(folder, int(name[1:].split("-")[0]), buckets)
    return None


def stored_rows(spark: SparkSession, root: str, version: Version, buckets: list[int] | None = None) -> DataFrame | None:
    """The rows of the given buckets (all by default), or None if these have none."""
    chosen = [f"{root}/{folder}/rows/bucket={b}" for b, folder in sorted(version.buckets.items()) if buckets is None or b in buckets]
    return spark.read.parquet(*chosen) if chosen else None


def merge_into(
    spark: SparkSession, root: str, key: Column, buckets: int, sources: DataFrame, source_keys: list[str],
    read: Callable[[DataFrame], DataFrame], combine: Callable[[DataFrame], DataFrame],
) -> Version:
    """Take the ``sources`` that the table at ``root`` lacks into it, and return its newest version.

    ``read`` turns new sources into rows, one for each ``key``, and ``combine``
    reduces old and new rows that belong together to one; it must not matter how
    often or in which order that happens.  The ``key`` deals rows to
    ``buckets``.  ``source_keys`` name the columns that tell sources apart.
    If a source that was taken in is gone, the table is made anew from those there are.
    """
    current = latest_version(spark, root)
    known = sources.select(*source_keys)
    new = sources
    if current is not None:
        taken = spark.read.parquet(f"{current.folder}/sources")
        if taken.join(known, source_keys, "left_anti").limit(1).count():
            current = None
        else:
            missing = known.join(taken, source_keys, "left_anti")
            if not missing.limit(1).count():
                return current
            # The few keys go to the sources, so that whole sources are not shuffled.
            new = sources.join(missing, source_keys, "left_semi")
    number = 1 + max((int(n[1:].split("-")[0]) for n in subfolders(spark, root) if n.startswith("v")), default=0)
    name = f"v{number:08d}-{uuid.uuid4().hex[:8]}"
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("bucket")
    rows, landed = read(new), None
    if current is not None:
        rows, landed = materialize(rows, "store-new")
        before = stored_rows(spark, root, current, [r.bucket for r in rows.select(bucket).distinct().collect()])
        rows = rows if before is None else combine(rows.unionByName(before))
    # One task writes each bucket; their number, not the data, says how many files there are.
    rows.select("*", bucket).repartition("bucket").write.partitionBy("bucket").parquet(f"{root}/{name}/rows")
    if landed:
        discard(spark, landed)
    written = [int(folder.split("=")[1]) for folder in subfolders(spark, f"{root}/{name}/rows") if folder.startswith("bucket=")]
    known.write.parquet(f"{root}/{name}/sources")
    places = {**({} if current is None else current.buckets), **dict.fromkeys(written, name)}
    spark.createDataFrame(sorted(places.items()), "bucket int, folder string").coalesce(1).write.parquet(f"{root}/{name}/buckets")
    return Version(f"{root}/{name}", number, places)
