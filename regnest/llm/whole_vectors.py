"""Vectors of whole numbers, whose inner products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Longer vectors could have inner products that 64-bit floating-point numbers do not hold exactly.
LONGEST = 2.0 ** 23


def sound(vector: Column) -> Column:
    """Whether a vector is there and all its components are numbers."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))


def scaled(vector: Column, scale: int) -> Column:
    """Every component times ``scale``, rounded down."""
    return F.transform(vector.cast("array<double>"), lambda x: F.floor(x * scale))


def same_length(rows: DataFrame, vector: str) -> tuple[DataFrame, int, float]:
    """``rows`` with zeros after the shorter vectors, their common number of components, and the greatest length."""
    found = rows.agg(F.max(F.size(vector)).alias("size"), F.max(F.sqrt(F.aggregate(
        vector, F.lit(0.0), lambda total, x: total + x * x))).alias("length")).first()
    size, length = found.size or 0, found.length or 0.0
    if length >= LONGEST:
        raise ValueError(f"vectors of a length of {length:.0f} can't be compared exactly; scale them down")
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size(vector))
    return rows.withColumn(vector, F.concat(F.col(vector).cast("array<long>"), zeros)), size, length


def first_copies(rows: DataFrame, most: int, *same: str) -> DataFrame:
    """Of rows that are equal in the columns ``same``, the ``most`` with the smallest ``vec_id``.

    Copies score alike and ties go to smaller ids, so no search for that many rows can need more of them.
    """
    place = F.row_number().over(Window.partitionBy(*same).orderBy("vec_id"))
    return rows.withColumn("place_", place).filter(F.col("place_") <= most).drop("place_")


def matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Vectors of ``size`` components as rows of floating-point numbers."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), size)


def picked(rows: DataFrame, most: int, *columns: str) -> list:
    """Up to ``most`` rows, chosen by a hash of their ids; what reaches the driver is bounded by ``most``."""
    return rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(most).select(*columns).collect()
