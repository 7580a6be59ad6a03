"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before has kept, written as
Parquet, and returns documents with the same columns; the last returns the
pieces of documents in sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.llm import language_id, line_dedup, near_duplicates, packing, source_mix
from trackside.llm.jobs import tokenizer_file
from trackside.llm.storage import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language the model is sure of; it learns from their own labels."""
    model = language_id.train(docs.select("doc_id", "text", "lang"))
    return language_id.drop_rejected(docs, model)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that are on many documents of their source."""
    clean = line_dedup.without_boilerplate(docs)
    changed = F.col("_n_dropped") > 0
    return clean.withColumns(
        {"text": F.col("_clean"), "n_chars": F.when(changed, F.length("_clean").cast("long")).otherwise(F.col("n_chars"))}
    ).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    return source_mix.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of the documents in sequences of 4096 tokens."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_boilerplate_lines),
    ("near duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for i, (name, stage) in enumerate(STAGES):
        docs = stage(spark, docs, tables_dir)
        if i < len(STAGES) - 1:
            docs = stored(docs, name.replace(" ", "-"))
    return docs
