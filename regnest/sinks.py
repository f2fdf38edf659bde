"""Writing extract tables.

Tables are Parquet folders written with ``mode("overwrite")``.  Spark's output
committer only writes ``_SUCCESS`` once every task of the write has committed,
so a folder with that marker is a complete table and a folder without it is a
cut-off write that must be replaced as a whole.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table whose write committed."""
    fs, p = _fs_path(spark, path)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")
    return bool(fs.exists(marker))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it does not exist."""
    fs, p = _fs_path(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(p) if f.isDirectory()] if fs.exists(p) else []


def write_table(df: DataFrame, path: str) -> str:
    """Replace the table at ``path`` with ``df`` (columns kept even when it has no rows)."""
    df.write.mode("overwrite").parquet(path)
    return path


def write_counted(name: str, df: DataFrame, path: str) -> tuple[str, int, int]:
    """Write ``df`` to ``path`` and return ``(name, rows written, columns written)``.

    Rows are counted by an observed metric of the write job itself, so the
    table is not read back.
    """
    seen = Observation(f"rows_{name}_{uuid.uuid4().hex[:8]}")
    write_table(df.observe(seen, F.count(F.lit(1)).alias("rows")), path)
    return name, int(seen.get["rows"]), len(df.columns)


def write_rows_as_json(df: DataFrame, path: str) -> str:
    """Write rows as UTF-8 JSON Lines, keeping null fields."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return path


def write_json_lines(lines: DataFrame, path: str) -> str:
    """Write a single string column as UTF-8 text, one value per line."""
    lines.write.mode("overwrite").text(path)
    return path


def table_summary(spark: SparkSession, written: list[tuple[str, str]]) -> DataFrame:
    """``table_name, row_count, column_count`` of written tables, counted from the files.

    Parquet keeps row counts in its footers, so counting reads no data pages.
    """
    rows = []
    for name, path in written:
        table = spark.read.parquet(path)
        rows.append((name, table.count(), len(table.columns)))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, column_count int")
