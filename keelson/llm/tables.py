"""Helpers for tables of documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_rows(docs: DataFrame, kept: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``docs`` whose id and text are in ``kept`` (``id, digest``, by ``xxhash64``), with all their columns.

    A null id matches null. Of rows repeated with one id and text, one stays: the one whose columns hash lowest.
    """
    digest = F.xxhash64(text_col)
    kept = kept.select(F.col("id").alias("_kept_id"), F.col("digest").alias("_kept_digest"))
    found = docs.join(kept, docs[id_col].eqNullSafe(F.col("_kept_id")) & (F.xxhash64(docs[text_col]) == F.col("_kept_digest")), "left_semi")
    repeated = docs.groupBy(id_col, digest.alias("_digest")).count().where("count > 1")
    if repeated.isEmpty():
        return found
    plain = [c for c, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]
    once = Window.partitionBy(id_col, digest).orderBy(F.xxhash64(*plain))
    return found.withColumn("_nth_of_row", F.row_number().over(once)).where("_nth_of_row = 1").drop("_nth_of_row")
