"""Singular values of a matrix with many rows, by orthogonal factors that are merged in a tree.

Every task turns its rows into a triangular factor no larger than the matrix is wide, block by block. Factors
are stacked and factored again, sixteen at a time, until one is left; it has the singular values of the whole
matrix. Values are never squared on the way, so small singular values keep their digits beside large ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.session import work_dir

FAN_IN = 16
# Rows factored at once, or as many as the matrix is wide.
BLOCK_ROWS = 1024


def padded(rows: pa.ListArray, width: int) -> np.ndarray:
    """The rows as a dense block, filled up with zeros on the right; a null row is empty."""
    sizes = rows.value_lengths().fill_null(0).to_numpy()
    out = np.zeros((len(rows), max(width, int(sizes.max(initial=0)))))
    out[np.repeat(np.arange(len(rows)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = rows.flatten().to_numpy(zero_copy_only=False)
    return out


def stacked_factor(factor: np.ndarray, block: np.ndarray) -> np.ndarray:
    """The triangular factor of the rows of both."""
    width = max(factor.shape[1], block.shape[1])
    if not width:
        return np.zeros((0, 0))
    return np.linalg.qr(np.vstack([np.pad(part, ((0, 0), (0, width - part.shape[1]))) for part in (factor, block)]), mode="r")


def singular_values(df: DataFrame, k: int = 10, cells: str = "cells", smallest: float = 1e-6) -> DataFrame:
    """The ``k`` largest singular values of the matrix whose rows are in ``cells``: ``rank, singular_value, share``.

    Shorter rows are filled up with zeros; null and empty rows are zeros. ``share`` is the value's square over the
    sum of the squares of all the matrix's values. Values below ``smallest`` times the largest count as zero and
    have no row, so an empty matrix and one of zeros have none. A task holds a square as wide as the matrix.
    """
    work_dir(df.sparkSession)

    def factor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((0, 0))
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                size = max(BLOCK_ROWS, found.shape[1])
                found = stacked_factor(found, padded(batch.column(0).slice(at, size), found.shape[1]))
                at += size
        if found.size:
            rows = pa.array(list(found), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([rows], ["cells"])

    def factors(rows: DataFrame) -> DataFrame:
        return rows.mapInArrow(factor, "cells array<double>").withColumn("task", F.spark_partition_id()).checkpoint()

    found = factors(df.select(F.col(cells).cast("array<double>").alias("cells")))
    while (tasks := found.agg(F.max("task")).first()[0]) is not None and found.where(F.col("task") != tasks).limit(1).count():
        groups = tasks // FAN_IN + 1
        found = factors(found.repartitionById(groups, F.floor(F.col("task") / FAN_IN).cast("int")).select("cells"))

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.concat_arrays([b.column(0) for b in batches] or [pa.array([], pa.list_(pa.float64()))])
        found = np.linalg.svd(padded(rows, 0), compute_uv=False) if len(rows) else np.zeros(0)
        yield pa.RecordBatch.from_arrays([pa.array(found)], ["singular_value"])

    # One factor is left, no larger than the matrix is wide.
    all_values = found.select("cells").coalesce(1).mapInArrow(values, "singular_value double").where("singular_value > 0")
    whole = Window.partitionBy(F.lit(0))
    relative = F.col("singular_value") / F.max("singular_value").over(whole)
    ranked = all_values.withColumn("relative", relative).withColumn("total", F.sum(F.col("relative") * F.col("relative")).over(whole))
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.desc("singular_value"))))
    shown = ranked.where((F.col("rank") <= k) & (F.col("relative") >= smallest))
    return shown.select(F.col("rank").cast("int").alias("rank"), "singular_value", (F.col("relative") * F.col("relative") / F.col("total")).alias("share"))
