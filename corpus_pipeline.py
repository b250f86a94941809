"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the stage before kept and returns those it keeps, with
their columns unchanged; the last returns the packed pieces. Between stages the documents
are written as Parquet, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.llm import decontaminate, exact_dedup, jaccard, jobs, language, packing
from payrecon.llm.shared import saved, unused_name, with_row_key


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without text in any language: null, empty or without a letter."""
    model = language.train(docs.where(~jobs.held_out()))
    found = language.language("text", model)
    return docs.where(found.lang_pred != language.UNKNOWN) if model.families else docs


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with equal texts, keeps the one with the smallest id."""
    key = unused_name(docs)
    rows = with_row_key(docs, "doc_id", key)
    kept = exact_dedup.exact_duplicates(rows, key).where("kept").select(key)
    return rows.join(kept, key, "left_semi").select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that near copies connect, keeps the one with the smallest id."""
    key = unused_name(docs)
    rows = with_row_key(docs, "doc_id", key)
    kept = jaccard.connected_texts(rows, key).where(F.col("component_id") == F.col(key)).select(key)
    return rows.join(kept, key, "left_semi").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    return decontaminate.without_leaks(docs, jobs.read(spark, data_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenises the documents and packs them into sequences."""
    return packing.pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("language identification", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", without_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = jobs.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
