"""From raw documents to token ids: drop toxic texts, exact copies and near copies, mix the sources, encode.

Each stage is a function of ``(spark, docs, tables_dir)``. Its result is written as Parquet under the session's
checkpoint folder and read back as the next stage's ``docs``, so a lost executor costs no earlier stage.
All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.llm import byte_bpe, exact_dedup, jaccard_join, source_mix, toxicity
from keelson.llm.queries import tokenizer_file
from keelson.session import read_table, run_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that a model fitted on ``labels`` grades as toxic."""
    return toxicity.drop_toxic(docs, read_table(spark, tables_dir, "labels"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of the documents whose texts differ in white space at most."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group connected by similarities of 0.8 or more."""
    return jaccard_join.drop_near_duplicates(docs, percent=80)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources come near their target weights."""
    return source_mix.repeat_documents(docs, source_mix.mix_sources(docs))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document of the mix: ``doc_id, ids``."""
    return byte_bpe.encode_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the stages to ``documents`` and return the last one's result."""
    docs = read_table(spark, tables_dir, "documents")
    folder = run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
