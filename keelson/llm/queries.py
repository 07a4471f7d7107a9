"""The corpus operators applied to whole tables with production parameters.

Each function takes ``(spark, tables_dir)`` and reads ``<tables_dir>/documents.parquet`` or ``pages.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import byte_bpe, exact_dedup, html_text, jaccard_join, licenses, source_mix, substring_dedup, token_counts, toxicity, url_filters
from keelson.session import read_table


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays, the number of copies and the text's digest."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into a mix of the sources weighted 5, 2, 1 in turn."""
    mix = source_mix.mix_sources(read_table(spark, tables_dir, "documents"), weights=(5.0, 2.0, 1.0), max_epochs=3)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "repeats")


def tokenizer_file(name: str) -> str:
    """The path of a file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document by a byte-level BPE, decode the ids, and return the digests of both."""
    return byte_bpe.round_trip_digests(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity grade and expected severity of every document, learned from ``labels``."""
    return toxicity.grade_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its number of five-word shingles and its group of documents at least 80% alike."""
    return jaccard_join.jaccard_components(read_table(spark, tables_dir, "documents"), percent=80)


# What to block and allow, as verdict, host and beginning of the path.
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict of the url rules on every page."""
    return url_filters.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of unigram tokens of every document."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices in every document."""
    return licenses.find_licenses(read_table(spark, tables_dir, "documents"))


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share with an earlier one."""
    return substring_dedup.repeated_passages(read_table(spark, tables_dir, "documents"), min_words=50, percent=80)


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, with its number of characters."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_pages(pages).withColumn("n_chars", F.length("text").cast("bigint"))
