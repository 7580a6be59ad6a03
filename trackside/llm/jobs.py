"""The operators applied to a folder of tables: ``documents``, ``embeddings``, ``pages`` and others.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.llm import (
    exact_search,
    katz_model,
    language_id,
    lexical_search,
    license_scan,
    line_dedup,
    near_duplicates,
    packing,
    prefix_forest,
    source_divergence,
    source_mix,
    toxicity,
    url_filter,
)

#: Rules of the URL filter, by host and path.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _remainder(column: str, divisor: int) -> F.Column:
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    held_out = _remainder("doc_id", 5) == 0
    model = language_id.train(docs.where(~held_out).select("doc_id", "text", "lang"))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.predict_language(F.col("text"), model).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.rejected")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors found for every fiftieth one, by cosine."""
    return prefix_forest.nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates of each document."""
    return near_duplicates.near_duplicate_classes(_table(spark, tables_dir, "documents"))


def document_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log probability of each document, by a model of six sevenths of them."""
    docs = _table(spark, tables_dir, "documents")
    scores = katz_model.score_texts(docs, _remainder("doc_id", 7) != 2)
    return scores.select(
        "doc_id", (_remainder("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document names."""
    return license_scan.scan_licenses(_table(spark, tables_dir, "documents"))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text without the lines that are on many documents of its source."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return line_dedup.without_boilerplate(docs).select(
        "doc_id", F.col("_clean").alias("text"), F.col("_n_lines").alias("n_lines"), F.col("_n_dropped").alias("n_dropped")
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked."""
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in sequences of 4096 tokens."""
    pieces = packing.pack(_table(spark, tables_dir, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of the sources takes from each document."""
    return source_mix.words_taken(_table(spark, tables_dir, "documents"))


def largest_embedding_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty vectors with the largest inner product with every twentieth one, in whole numbers."""
    return exact_search.largest_inner_products(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def differing_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each source of documents differs from the others of its language, and by which terms."""
    return source_divergence.audit_sources(_table(spark, tables_dir, "documents"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each document is toxic, learned from four fifths of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    held_out = _remainder("doc_id", 5) == 0
    model = toxicity.train(docs, _table(spark, tables_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that rank highest for the words of each benchmark item."""
    return lexical_search.search_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
