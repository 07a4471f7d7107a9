"""Catalog CSV lines: ``id,title,genres`` records, where a title holding a comma or quote is quoted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.text import is_blank

CATALOG_HEADER = "movieId,title,genres"
_RECORD_SCHEMA = "movie_id bigint, title string, genres string"


def clean_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Remove one trailing carriage return from every line."""
    return lines.withColumn(line, F.regexp_replace(F.col(line), r"\r\z", ""))


def is_record_line(line: str = "line"):
    """True for lines that start with a digit, the catalog's record lines."""
    return F.col(line).rlike("^[0-9]")


def parse_catalog_records(lines: DataFrame, line: str = "line") -> DataFrame:
    """Parse record lines (already cleaned and filtered) into ``movie_id``, ``title`` and ``genres``.

    Quoted fields may hold commas, and a doubled quote inside them stands for one quote. Values are
    kept exactly, with no trimming or case change; an empty field reads as the empty string.
    """
    parsed = F.from_csv(F.col(line), _RECORD_SCHEMA, {"quote": '"', "escape": '"', "mode": "FAILFAST"})
    others = [c for c in lines.columns if c != line]
    return lines.select(
        *others,
        parsed.getField("movie_id").alias("movie_id"),
        F.coalesce(parsed.getField("title"), F.lit("")).alias("title"),
        F.coalesce(parsed.getField("genres"), F.lit("")).alias("genres"),
    )


def read_catalog_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Records of a catalog given as text lines: one row per record line, repeats included.

    The header, blank lines and lines not starting with a digit give no row.
    """
    cleaned = clean_lines(lines, line)
    return parse_catalog_records(cleaned.where(is_record_line(line)), line).drop(line)


def split_catalog_lines(lines: DataFrame, line: str = "line") -> tuple[DataFrame, DataFrame]:
    """Split catalog lines into parsed records and quarantined lines.

    The quarantine keeps every non-blank line that is neither the header nor a record line, with its
    carriage return removed.
    """
    cleaned = clean_lines(lines, line)
    records = parse_catalog_records(cleaned.where(is_record_line(line)), line).drop(line)
    quarantine = cleaned.where(~is_record_line(line) & ~is_blank(line) & (F.col(line) != CATALOG_HEADER))
    return records, quarantine


def read_catalog_text(spark: SparkSession, path: str) -> DataFrame:
    """Records of catalog CSV text files at ``path`` (one record per line)."""
    return read_catalog_lines(spark.read.text(path).withColumnRenamed("value", "line"))
