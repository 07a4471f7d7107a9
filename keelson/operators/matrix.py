"""Matrix operators over rows of doubles: per-row sums of squares and norms, widths, and the
Frobenius norm. Per-row work is a narrow map; the norm needs one exchange of one number per task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions.numeric import sum_of_squares


def row_sum_squares(df: DataFrame, cells: str = "cells", out: str = "sum_squares") -> DataFrame:
    """Add the sum of squares of each row's values (0 for a null or empty row)."""
    return df.withColumn(out, sum_of_squares(cells))


def row_norms(df: DataFrame, cells: str = "cells", out: str = "norm") -> DataFrame:
    """Add the Euclidean length of each row."""
    return df.withColumn(out, F.sqrt(sum_of_squares(cells)))


def row_widths(df: DataFrame, cells: str = "cells") -> DataFrame:
    """How many rows have each width; a null row has a null width."""
    width = F.when(F.col(cells).isNull(), F.lit(None).cast("int")).otherwise(F.size(cells).cast("int"))
    return df.groupBy(width.alias("width")).agg(F.count(F.lit(1)).alias("rows"))


def root_of_sum(df: DataFrame, column: str, out: str = "norm") -> DataFrame:
    """One row: the square root of the sum of ``column`` (0 for no rows)."""
    return df.agg(F.sqrt(F.coalesce(F.sum(column), F.lit(0.0))).alias(out))


def frobenius_norm(df: DataFrame, cells: str = "cells", out: str = "norm") -> DataFrame:
    """One row: the square root of the sum of squares of every value of every row."""
    return root_of_sum(row_sum_squares(df, cells, "_ss"), "_ss", out)


def frobenius_norm_of_columns(df: DataFrame, columns: Sequence[str], out: str = "norm") -> DataFrame:
    """Frobenius norm of a table seen as a matrix of the given numeric columns; nulls add 0."""
    return frobenius_norm(df.select(F.array(*[F.col(c).cast("double") for c in columns]).alias("_cells")).select(
        F.filter("_cells", lambda v: v.isNotNull()).alias("_cells")
    ), "_cells", out)


def column_norms(df: DataFrame, cells: str = "cells") -> DataFrame:
    """Euclidean length of every matrix column over ragged rows: ``column`` (1-based), ``norm`` and
    ``rows``, the number of rows reaching that column. Each map task sums its own columns first."""
    values = df.select(F.posexplode(cells).alias("_pos", "_v"))
    return values.groupBy((F.col("_pos") + 1).cast("int").alias("column")).agg(
        F.sqrt(F.sum(F.col("_v") * F.col("_v"))).alias("norm"), F.count(F.lit(1)).alias("rows")
    )


def sampled_frobenius_norm(df: DataFrame, cells: str = "cells", fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Estimate the Frobenius norm from a Bernoulli sample of rows: the sampled sum of squares is
    scaled by ``1 / fraction`` before the square root. Returns the estimate, the fraction and the
    number of sampled rows."""
    sampled = row_sum_squares(df.sample(withReplacement=False, fraction=fraction, seed=seed), cells, "_ss")
    return sampled.agg(
        F.sqrt(F.coalesce(F.sum("_ss"), F.lit(0.0)) / F.lit(fraction)).alias("norm_estimate"),
        F.lit(fraction).alias("sample_fraction"),
        F.count(F.lit(1)).alias("sampled_rows"),
    )
