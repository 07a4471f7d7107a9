"""Bounded-memory estimates: frequent items per group, distinct counts per group and heavy hitters.

They use Spark's mergeable sketch aggregates (frequent-items and HLL sketches), which are combined
map-side before the shuffle, so memory per group stays fixed however many rows the group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Items tracked by the frequent-items sketch; its count error stays below about 3.5 / this size
# times the number of rows.
FREQUENT_ITEMS_TRACKED = 16384
# HLL sketch size (log2 of the register count): about 0.8% standard error.
HLL_LG_CONFIG_K = 14
# Groups whose estimate is below this are counted exactly, so small counts are exact.
EXACT_BELOW = 200


def approx_top_items(df: DataFrame, group: str, item: str, k: int, tracked: int = FREQUENT_ITEMS_TRACKED) -> DataFrame:
    """Per group, about the ``k`` most frequent items with estimated counts ``n_est``.

    The sketch names only items whose count passes its error bound. In a group of many equally rare items
    that can be fewer than ``k``; the items of such groups are counted exactly instead.
    """
    top = df.groupBy(group).agg(F.expr(f"approx_top_k(`{item}`, {int(k)}, {int(tracked)})").alias("_top"))
    enough = top.where(F.size("_top") >= k).select(group, F.explode("_top").alias("_e")).select(
        group, F.col("_e.item").alias(item), F.col("_e.count").cast("bigint").alias("n_est")
    )
    short = top.where(F.size("_top") < k).select(group)
    counts = df.join(short, group, "left_semi").where(F.col(item).isNotNull()).groupBy(group, item).agg(F.count(F.lit(1)).alias("n_est"))
    order = Window.partitionBy(group).orderBy(F.desc("n_est"), F.asc(item))
    exact = counts.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k)
    return enough.unionByName(exact.select(group, item, "n_est"))


def heavy_hitters(df: DataFrame, item: str, min_share: float, tracked: int = FREQUENT_ITEMS_TRACKED) -> DataFrame:
    """Items holding at least about ``min_share`` of the non-null rows, with estimated counts, in one
    pass: the row count and a frequent-items sketch are gathered by the same aggregate.

    An item is kept when its estimate reaches ``min_share - 0.05 * min_share`` of the rows, half way
    into the band the sketch error allows, so every item at or above the share is returned.
    """
    capacity = int(1.0 / (0.9 * min_share)) + 1
    agg = df.where(F.col(item).isNotNull()).agg(
        F.count(F.lit(1)).alias("_m"), F.expr(f"approx_top_k(`{item}`, {capacity}, {int(tracked)})").alias("_top")
    )
    threshold = 0.95 * min_share
    return agg.select("_m", F.explode("_top").alias("_e")).where(F.col("_e.count") >= F.col("_m") * F.lit(threshold)).select(
        F.col("_e.item").alias(item), F.col("_e.count").cast("bigint").alias("n_est")
    )


def approx_distinct_per_group(df: DataFrame, group: str, item: str, exact_below: int = EXACT_BELOW) -> DataFrame:
    """Estimated number of distinct ``item`` values per group (HLL sketch), exact for small groups.

    Groups whose estimate is under ``exact_below`` are recounted exactly; their rows are few by
    construction, so the recount is cheap and never meets a hot group.
    """
    kept = df.where(F.col(group).isNotNull() & F.col(item).isNotNull())
    est = kept.groupBy(group).agg(F.hll_sketch_estimate(F.hll_sketch_agg(item, HLL_LG_CONFIG_K)).alias("_est"))
    small = est.where(F.col("_est") < exact_below).select(group)
    exact = kept.join(small, group, "left_semi").groupBy(group).agg(F.count_distinct(item).alias("_exact"))
    return est.join(exact, group, "left").select(group, F.coalesce("_exact", "_est").cast("bigint").alias("n_est"))
