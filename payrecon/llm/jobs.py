"""The operations as jobs of (spark, data folder), with the settings used in production.

A data folder holds ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``pages.parquet`` (page_id, url, html), ``benchmark.parquet`` (item_id, text) and
``labels.parquet`` (doc_id, quality, toxic). Tokenizer files are read from the folder in
the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.llm import decontaminate, exact_dedup, filter_audit, html_text, jaccard, language, markov, packing, sharding, token_counts, url_filter, warc
from payrecon.sources.tables import new_run_folder, table_path, work_folder

SEQUENCE_TOKENS = 2048
TOKEN_LIMIT = 1024
SHARDS = 16


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of at most 2048 tokens, each closed by id 0."""
    return packing.pack_documents(read(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, which of the documents with equal text stays."""
    return exact_dedup.exact_duplicates(read(spark, data_dir, "documents"))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 1024 tokens."""
    return token_counts.count_tokens(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), TOKEN_LIMIT)


def find_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that documents contain."""
    return decontaminate.find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def held_out(id_col: str = "doc_id", parts: int = 4, part: int = 2) -> Column:
    """One of equal parts of all documents, from which nothing is learnt."""
    return F.pmod(F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")), F.lit(parts)) == part


def identify_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learnt from the labelled documents that are not held out."""
    docs = read(spark, data_dir, "documents")
    found = language.language("text", language.train(docs.where(~held_out())))
    return docs.select("doc_id", held_out().alias("held_out"), found.alias("found")).select("doc_id", "held_out", "found.*")


def assign_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of equal row counts, near each other in language, source and size."""
    return sharding.assign_shards(read(spark, data_dir, "documents"), SHARDS, ["lang", "source", "size"])


URL_RULES = [
    url_filter.Rule("allow", "com"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict on each page's url.

    The number in a url names the document that the page shows, so the documents' labels
    tell good pages from bad ones: toxic or of low quality.
    """
    pages, labels = read(spark, data_dir, "pages"), read(spark, data_dir, "labels")
    number = F.expr("try_cast(regexp_extract(url, '/([0-9]+)(?:[.]html|/)?(?:[?#]|$)', 1) as bigint)")
    bad = labels.groupBy(F.col("doc_id").alias("number")).agg(F.max(F.expr("int(toxic = 1 or quality = 0)")).alias("bad"))
    pages = pages.select("page_id", "url", number.alias("number")).join(bad, "number", "left")
    return url_filter.filter_urls(pages, URL_RULES, F.col("bad"))


def extract_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page."""
    return html_text.extract_pages(read(spark, data_dir, "pages"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to web archives, normalises these, and reads every record back."""
    run = new_run_folder(work_folder(spark), "archives")
    warc.write_archives(read(spark, data_dir, "pages"), f"{run}/streams")
    records = warc.read_records(warc.normalise(spark, f"{run}/streams", f"{run}/records"))
    return records.select(
        warc.page_id("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc.page_id("refers_to").cast("long").alias("refers_to"), "uri",
    )


def connected_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the first of all near duplicates that it is connected with."""
    return jaccard.connected_texts(read(spark, data_dir, "documents"))


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five quality filters removes from each source, in every order."""
    return filter_audit.audit_filters(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of each document under a language model learnt from four fifths of them."""
    docs, held = read(spark, data_dir, "documents"), held_out(parts=5, part=1)
    found = markov.score_texts(docs, markov.train(docs.where(~held).select("doc_id", "text")))
    return found.select("doc_id", held.alias("held_out"), *found.columns[1:])
