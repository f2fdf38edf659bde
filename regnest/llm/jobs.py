"""The operators of this package applied to the tables of a folder, one result row per input row.

Every job takes the session, a folder with the Parquet tables ``documents``,
``labels``, ``benchmark``, ``embeddings`` and ``conversations``, and, where it
counts tokens, the folder with the tokenizers' files (by default the one that
the environment variable ``TOKENIZER_DIR`` names).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regnest.llm.bpe import encoded
from regnest.llm.decontamination import benchmark_matches, words_hit
from regnest.llm.hard_negatives import hard_negatives
from regnest.llm.labelled import fold
from regnest.llm.line_dedup import LEAST_WORDS, with_repeated_lines
from regnest.llm.metric_tree import greatest_products
from regnest.llm.perspectives import perspectives
from regnest.llm.quality import quality_ranking, quality_scores
from regnest.llm.secrets import secret_spans
from regnest.llm.similar_documents import similar_groups
from regnest.llm.similar_vectors import similar_vectors
from regnest.llm.source_divergence import source_divergence
from regnest.llm.token_counts import token_counts
from regnest.llm.toxicity import toxicity_network, toxicity_scores
from regnest.llm.vocabulary import read_description
from regnest.llm.whole_vectors import scaled, sound
from regnest.session import read_table


def _texts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents").select("doc_id", "text")


def _tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document lies in passages of ten or more words from benchmark texts, and from which ones."""
    found = benchmark_matches(_texts(spark, base_dir), read_table(spark, base_dir, "benchmark"))
    items = F.array_distinct(F.transform("matches", lambda m: m["item"]))
    hit = words_hit(F.col("matches"))
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array(items), ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document, learned without the labels of a third of them."""
    documents, labels = _texts(spark, base_dir), read_table(spark, base_dir, "labels")
    ranking = quality_ranking(documents, labels.filter(fold(F.col("doc_id"), 3) != 1))
    return quality_scores(documents, ranking).select(
        "doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score", "predicted")


def document_token_counts(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """The length of every document in bytes and in tokens of a word-end vocabulary."""
    description = read_description(_tokenizer_file("word_bpe_49k.json", tokenizers))
    return token_counts(_texts(spark, base_dir), description).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their runs of four words."""
    return similar_groups(_texts(spark, base_dir), width=4, threshold=0.85)


def encoded_documents(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's tokens and of the text these decode to."""
    description = read_description(_tokenizer_file("word_bpe_49k.json", tokenizers))
    return encoded(_texts(spark, base_dir), description).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for every document, learned without the labels of a fifth of them."""
    documents, labels = _texts(spark, base_dir), read_table(spark, base_dir, "labels")
    network = toxicity_network(documents, labels.filter(fold(F.col("doc_id"), 5) != 0))
    return toxicity_scores(documents, network).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", "predicted")


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of 0.93 or more."""
    return similar_vectors(read_table(spark, base_dir, "embeddings"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the lines it shares with earlier ones, and a digest of what is left without them."""
    found = with_repeated_lines(_texts(spark, base_dir), "doc_id", "text", LEAST_WORDS, "repeated")
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    removed = F.coalesce("repeated", F.array().cast("array<int>"))
    left = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains(removed, i)), "\n")
    return found.select("doc_id", F.size(lines).alias("n_lines"), F.size(removed).alias("n_repeated"),
                        removed.alias("repeated"), F.sha2(left, 256).alias("left_sha256"))


def document_secrets(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Secrets in every document: counts by kind and their places in the text."""
    ranks = read_description(_tokenizer_file("byte_bpe_50k.tiktoken", tokenizers))
    found = secret_spans(_texts(spark, base_dir), ranks)
    known = F.filter("secrets", lambda s: s["kind"] != "random")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def conversation_perspectives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every conversation rendered once from each speaker's side."""
    return perspectives(read_table(spark, base_dir, "conversations"))


def divergent_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, pair by pair, and the words that mark each source."""
    return source_divergence(read_table(spark, base_dir, "documents"))


def _whole_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sound vectors of ``embeddings``, with components in whole 256ths."""
    vectors = read_table(spark, base_dir, "embeddings").filter(sound(F.col("embedding")))
    return vectors.select("vec_id", scaled(F.col("embedding"), 256).alias("embedding"), "label")


def most_similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches by inner product of every fiftieth vector among all vectors."""
    vectors = _whole_embeddings(spark, base_dir)
    return greatest_products(vectors, vectors.filter(F.col("vec_id") % 50 == 0))


def mined_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vectors of other labels that every hundredth vector takes most easily for one of its own label.

    Every seventh vector moves on to the next of ten labels, so that each label has some unlike vectors.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _whole_embeddings(spark, base_dir).withColumn("label", moved)
    return hard_negatives(vectors, vectors.filter(F.col("vec_id") % 100 == 0))
