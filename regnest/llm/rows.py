"""How text operators run vectorised Python over the rows of a DataFrame.

Rows travel in Arrow batches and are handled in slices of about a megabyte of
text, so memory does not depend on how long the texts are or how many rows
Spark puts into a batch.
"""

from __future__ import annotations

import ctypes
import gc
import io
import os
import zipfile
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regnest.session import scratch_path

SLICE_BYTES = 1 << 20


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors' Python workers, once per application.

    Workers then import it like any installed package and keep compiled
    vocabularies between tasks.  The archive lies in the shared folder.
    """
    import regnest

    sc = spark.sparkContext
    if any(name.startswith("regnest-workers") for name in sc._python_includes):
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(regnest.__file__)))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for folder, _, names in os.walk(os.path.join(root, "regnest")):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    archive.write(path, os.path.relpath(path, root))
    target = sc._jvm.org.apache.hadoop.fs.Path(scratch_path(spark, "package") + "/regnest-workers.zip")
    out = target.getFileSystem(sc._jsc.hadoopConfiguration()).create(target)
    out.write(bytearray(buffer.getvalue()))
    out.close()
    sc.addPyFile(target.toString())


def unused_name(rows: DataFrame, wish: str) -> str:
    """``wish``, with underscores added until no column of ``rows`` has this name in any case."""
    names = {c.lower() for c in rows.columns}
    while wish.lower() in names:
        wish += "_"
    return wish


def text_slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with at most ``SLICE_BYTES`` of text in ``column`` (one row at least)."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(lengths, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, before + SLICE_BYTES, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def give_back_memory() -> None:
    """Return memory that this Python worker no longer uses to the system.

    Spark reuses workers, several for each core at times, and each would keep the room that its largest task took.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # part of the GNU C library
    if trim is not None:
        trim(0)


def add_columns(
    rows: DataFrame, text: str, added: str, make: Callable[[], Callable[[pa.Array], list]], spread: bool = False
) -> DataFrame:
    """``rows`` with columns computed from the column ``text``.

    ``added`` declares the new columns; one of the same name (in any case) in
    ``rows`` is replaced.  ``make`` is called once per task and returns the
    function from a slice of texts to one array per new column.  What it holds
    is let go when the task ends.
    """
    ship_package(rows.sparkSession)
    new = T.StructType.fromDDL(added)
    names = {f.name.lower() for f in new}
    kept = [f for f in rows.schema if f.name.lower() not in names]
    schema = T.StructType([T.StructField(f"in_{i}", f.dataType) for i, f in enumerate(kept)] + list(new))
    source = rows.select(*[F.col(f"`{f.name}`").alias(f"in_{i}") for i, f in enumerate(kept)],
                         F.col(f"`{text}`").cast("string").alias("text_"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for part in text_slices(batch, batch.num_columns - 1):
                columns = compute(part.column(part.num_columns - 1))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], *[c if isinstance(c, pa.Array) else pa.array(c) for c in columns]],
                    names=schema.names,
                )
        del compute
        give_back_memory()

    done = source.mapInArrow(run, schema)
    return done.select(*[F.col(f"in_{i}").alias(f.name) for i, f in enumerate(kept)], *[f.name for f in new])
