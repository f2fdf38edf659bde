"""From raw documents to the token ids a language model trains on.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, sf_dir)`` and
returns a DataFrame, which ``run`` writes as Parquet and reads again as the next
step's documents.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regnest.llm.bpe import encoded
from regnest.llm.decontamination import without_benchmark_texts
from regnest.llm.line_dedup import without_repeated_passages
from regnest.llm.quality import good_documents, quality_ranking
from regnest.llm.similar_documents import one_of_each_group
from regnest.llm.vocabulary import read_description
from regnest.session import materialize, read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a ranking learned from the table ``labels`` finds poor."""
    return good_documents(docs, quality_ranking(docs, read_table(spark, sf_dir, "labels")))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages out of documents that an earlier document holds too."""
    return without_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_of_each_group(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the table ``benchmark``."""
    return without_benchmark_texts(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each text's token ids and the text these decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encoded(docs, read_description(path))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_passages),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_texts),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All steps over the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, step) in enumerate(STAGES):
        docs, _ = materialize(step(spark, docs, sf_dir), f"corpus-{i}")
    return docs
