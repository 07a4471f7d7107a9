"""Matrix jobs over ``matrix_rows`` (row_id, cells array<double>), the ``matrix_lines`` text form and
the shared ``lineitem`` table. Every function takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import matrix as mx
from keelson.operators.factors import singular_values
from keelson.session import read_table, run_dir
from keelson.sources.keyvalue import read_key_value, write_key_value
from keelson.sources.matrix import parse_matrix_lines, read_matrix

SAMPLE_FRACTION = 0.1
SINGULAR_VALUES = 10


def matrix_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "matrix_rows").select("row_id", "cells")


def read_matrix_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of doubles parsed from the matrix text lines: ``line_id, cells``."""
    return parse_matrix_lines(read_table(spark, tables_dir, "matrix_lines").select("line_id", "line"))


def matrix_row_sum_squares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of squares of every row's values: ``row_id, sum_squares``."""
    return mx.row_sum_squares(matrix_rows(spark, tables_dir)).select("row_id", "sum_squares")


def matrix_row_norms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Euclidean length of every row: ``row_id, norm``."""
    return mx.row_norms(matrix_rows(spark, tables_dir)).select("row_id", "norm")


def matrix_row_widths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rows have each width, null rows under a null width: ``width, rows``."""
    return mx.row_widths(matrix_rows(spark, tables_dir))


def matrix_frobenius_norm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frobenius norm of the matrix: one row, ``norm``."""
    return mx.frobenius_norm(matrix_rows(spark, tables_dir))


def lineitem_frobenius_norm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frobenius norm of ``lineitem`` seen as rows of quantity, discount and tax: one row, ``norm``."""
    return mx.frobenius_norm_of_columns(read_table(spark, tables_dir, "lineitem"), ["l_quantity", "l_discount", "l_tax"])


def matrix_norm_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole norm job from text lines: parse every line (a non-number fails the job), take the
    Frobenius norm and write it as one key-value line (JSON norm, tab, null). Returns it read back."""
    norm = mx.frobenius_norm(read_matrix_lines(spark, tables_dir))
    out = run_dir(spark, "matrix_norm")
    write_key_value(norm.select("norm", F.lit(None).cast("string").alias("none")), "norm", "none", out)
    return read_key_value(spark, out, "double", "string", "norm", "none").select("norm")


def singular_values_of_files(spark: SparkSession, path: str) -> DataFrame:
    """The ten largest singular values of the matrix text files at ``path``, with the share of the squared norm that
    each explains: ``rank, singular_value, share``. A token that is no number fails the job."""
    return singular_values(read_matrix(spark, path), SINGULAR_VALUES)


def matrix_column_norms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Euclidean length of every matrix column over the ragged rows: ``column, norm, rows``."""
    return mx.column_norms(matrix_rows(spark, tables_dir))


def approx_frobenius_norm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate of the Frobenius norm from a 10% sample of rows:
    ``norm_estimate, sample_fraction, sampled_rows``."""
    return mx.sampled_frobenius_norm(matrix_rows(spark, tables_dir), fraction=SAMPLE_FRACTION)


# Reference SQL (DuckDB).
_ROW_SS = "coalesce(list_sum(list_transform(cells, lambda x: x * x)), 0.0)"
MATRIX_ROW_SUM_SQUARES_SQL = f"SELECT row_id, {_ROW_SS} AS sum_squares FROM matrix_rows"
MATRIX_ROW_NORMS_SQL = f"SELECT row_id, sqrt({_ROW_SS}) AS norm FROM matrix_rows"
MATRIX_ROW_WIDTHS_SQL = "SELECT CAST(len(cells) AS INTEGER) AS width, count(*) AS rows FROM matrix_rows GROUP BY 1"
MATRIX_FROBENIUS_NORM_SQL = f"SELECT sqrt(coalesce(sum({_ROW_SS}), 0.0)) AS norm FROM matrix_rows"
LINEITEM_FROBENIUS_NORM_SQL = """
SELECT sqrt(sum(coalesce(l_quantity * l_quantity, 0) + coalesce(l_discount * l_discount, 0) + coalesce(l_tax * l_tax, 0))) AS norm
FROM lineitem
"""
READ_MATRIX_LINES_SQL = """
SELECT line_id, list_transform(list_filter(regexp_split_to_array(line, '[ \\t\\r\\n\\f\\x{0B}]+'), lambda t: t <> ''), lambda t: CAST(t AS DOUBLE)) AS cells
FROM matrix_lines
"""
MATRIX_NORM_JOB_SQL = f"""
SELECT sqrt(coalesce(sum(coalesce(list_sum(list_transform(cells, lambda x: x * x)), 0.0)), 0.0)) AS norm FROM ({READ_MATRIX_LINES_SQL})
"""
MATRIX_COLUMN_NORMS_SQL = """
SELECT CAST(pos AS INTEGER) AS column, sqrt(sum(v * v)) AS norm, count(*) AS rows FROM (
  SELECT unnest(cells) AS v, unnest(generate_series(1, len(cells))) AS pos FROM matrix_rows WHERE len(cells) > 0)
GROUP BY pos
"""
