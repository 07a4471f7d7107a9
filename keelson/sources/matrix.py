"""Matrix text: one row of whitespace-separated numbers per line, of any width."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional point (or a leading point), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_matrix_lines(lines: DataFrame, line: str = "line", cells: str = "cells") -> DataFrame:
    """Rows of doubles from text lines; a blank line gives an empty row and a non-number fails the job."""
    tokens = F.array_remove(F.split(F.trim(F.col(line), F.lit(" \t\r\n\f\u000b")), r"\s+"), "")
    checked = F.transform(
        tokens,
        lambda t: F.when(t.rlike(NUMBER_PATTERN), t.cast("double")).otherwise(
            F.raise_error(F.concat(F.lit("not a number in matrix line: "), t))
        ),
    )
    others = [c for c in lines.columns if c != line]
    return lines.select(*others, checked.alias(cells))


def read_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Rows of doubles from matrix text files at ``path``."""
    return parse_matrix_lines(spark.read.text(path).withColumnRenamed("value", "line"))
