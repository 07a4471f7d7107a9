"""Edge-list text: ``from to`` per line, separated by spaces or tabs, with ``#`` comment lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# White space trimmed from both ends of an edge line.
EDGE_LINE_BLANKS = " \t\r\n\f\u000b"


def parse_edge_lines(lines: DataFrame, line: str = "line", src: str = "src", dst: str = "dst") -> DataFrame:
    """Edges of an edge-list given as text lines, one row per edge line (repeats included).

    Each line is trimmed; lines then empty or starting with ``#`` are skipped. The first two fields
    are the source and target ids, kept exactly as strings; further fields are ignored. A line with a
    single field fails the job.
    """
    trimmed = F.trim(F.col(line), F.lit(EDGE_LINE_BLANKS))
    others = [c for c in lines.columns if c != line]
    edge_lines = lines.select(*others, trimmed.alias("_edge")).where((F.col("_edge") != "") & ~F.col("_edge").startswith("#"))
    fields = F.split(F.col("_edge"), r"\s+", 3)
    checked = F.when(F.size(fields) >= 2, fields).otherwise(
        F.raise_error(F.concat(F.lit("edge line has one field: "), F.col("_edge")))
    )
    return edge_lines.select(*others, checked.alias("_f")).select(
        *others, F.col("_f").getItem(0).alias(src), F.col("_f").getItem(1).alias(dst)
    )


def read_edge_list(spark: SparkSession, path: str) -> DataFrame:
    """Edges of edge-list text files at ``path``."""
    return parse_edge_lines(spark.read.text(path).withColumnRenamed("value", "line"))
