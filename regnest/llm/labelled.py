"""Labelled documents that a model learns from, and the hash folds that hold some out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, from its id alone: the id's text hashed with CRC-32."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds


def labelled_documents(
    documents: DataFrame, labels: DataFrame, label: str, most: int, doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Up to ``most`` documents with a label of 0 or 1, chosen by a hash of their ids: ``(doc_id, text, label)``."""
    known = labels.select(F.col("doc_id").alias("labelled_id"), F.col(label).cast("int").alias("label")).filter(
        "label IN (0, 1) AND labelled_id IS NOT NULL")
    chosen = known.orderBy(F.xxhash64("labelled_id"), "labelled_id", "label").limit(most)
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")).select("doc_id", "text", "label")
