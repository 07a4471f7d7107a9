"""Exact duplicates among long texts, found by comparing short lists of chunk identifiers.

Texts are cut into chunks at places their content decides, so equal texts are cut alike. Every distinct
chunk gets one identifier, verified against the chunks' texts. A document is then its ordered list of
identifiers (its recipe), and only these short lists are grouped and joined: each text crosses the network
once, as chunks, with copies already merged in each task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.tables import keep_rows
from keelson.session import work_dir

WHITE_SPACE = " \n\t\r\x0b\x0c"
# A chunk ends at the first sentence mark after 256 characters, and after 1,025 characters at the latest.
CHUNK = r"(?s).{256}[^.,!?|]{0,768}.?|.+"


def without_white_space(text: Column) -> Column:
    """The text without its ASCII white space; a null text is empty."""
    text = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def chunks_of(text: Column) -> Column:
    """The chunks of a text in order; together they are the text."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def chunk_id(chunk: Column, salt: int) -> Column:
    return F.unhex(F.md5(F.concat(F.lit(f"{salt}:"), chunk)))


def verified_salt(texts: DataFrame, text: str) -> int:
    """A salt under which no two different chunks of the table share an identifier.

    The texts of the chunks with one identifier are compared through their smallest and largest.
    """
    salt = 0
    while True:
        chunk = texts.select(F.explode(chunks_of(F.col(text))).alias("chunk"))
        same = chunk.groupBy(chunk_id(F.col("chunk"), salt).alias("id")).agg(F.min("chunk").alias("low"), F.max("chunk").alias("high"))
        if same.where(F.col("low") != F.col("high")).isEmpty():
            return salt
        salt += 1


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group the documents whose texts are equal once ASCII white space is deleted.

    Returns one row per row of ``docs``: its id, ``keep_id`` (the id of the row of its group that stays:
    the longest original text, then the smallest id), ``group_size``, ``kept`` and ``text_sha256`` of the
    text without white space. Null texts count as empty, and empty texts are one group. Of rows repeated
    with the same id and text one is kept. Null ids come before others. Other columns are ignored.
    """
    return _grouped(docs, id_col, text_col).drop("_digest")


def _grouped(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The result of ``exact_duplicates`` with a digest of each original text."""
    work_dir(docs.sparkSession)
    squeezed = docs.select(
        F.col(id_col).alias("_id"),
        F.coalesce(F.length(text_col), F.lit(0)).alias("_length"),
        without_white_space(F.col(text_col)).alias("_text"),
        F.xxhash64(text_col).alias("_digest"),
    )
    salt = verified_salt(squeezed, "_text")
    recipes = squeezed.select(
        "_id",
        "_length",
        "_digest",
        F.sha2("_text", 256).alias("text_sha256"),
        F.transform(chunks_of(F.col("_text")), lambda c: chunk_id(c, salt)).alias("_recipe"),
        F.monotonically_increasing_id().alias("_row"),
    ).checkpoint()
    groups = recipes.groupBy("_recipe").agg(
        F.count(F.lit(1)).alias("group_size"), F.min(F.struct(-F.col("_length"), F.col("_id"), F.col("_row"))).alias("_best")
    )
    return recipes.join(groups, "_recipe").select(
        F.col("_id").alias(id_col),
        F.col("_best._id").alias("keep_id"),
        "group_size",
        (F.col("_row") == F.col("_best._row")).alias("kept"),
        "text_sha256",
        "_digest",
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``exact_duplicates`` keeps, with all their columns."""
    kept = _grouped(docs, id_col, text_col).where("kept").select(F.col(id_col).alias("id"), F.col("_digest").alias("digest"))
    return keep_rows(docs, kept, id_col, text_col)
