"""Mix sources of text to target weights: capped water-filling, then seeded sampling of whole documents.

Every source asks for its weight's share of the words. A source that would have to be repeated more than
``max_epochs`` times is clamped there, and what it leaves over goes to the others in proportion to their
weights, until no source is above its limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.session import work_dir

WORD = r"[^\x20\x09-\x0D]+"
# Slices of the seeded order of each source's documents; only the slice with the cut is put in order.
SLICES = 4096


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def repeating_weights(sources: DataFrame, source_col: str, weights: tuple[float, ...]) -> DataFrame:
    """Give the sources the weights in turn, by code point, null last. ``sources`` has one row per source."""
    order = Window.orderBy(F.col(source_col).asc_nulls_last())
    values = F.array(*[F.lit(float(w)) for w in weights])
    turn = (F.row_number().over(order) - 1) % len(weights)
    return sources.withColumn("weight", F.get(values, turn))


def water_fill(sources: DataFrame, size_col: str, max_epochs: float, weight_col: str = "weight") -> DataFrame:
    """Add ``target`` to a table with one row per source: its share of all sizes, at most max_epochs times its size.

    Sources are clamped in the order of limit over weight. The rest of them share, by weight, what the
    clamped ones leave, so the first source whose share fits its limit ends the clamping.
    """
    limit = F.col(size_col) * F.lit(float(max_epochs))
    order = Window.orderBy(limit / F.col(weight_col), size_col).rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy(limit / F.col(weight_col), size_col).rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    left = F.sum(size_col).over(everything) - F.coalesce(F.sum(limit).over(order), F.lit(0.0))
    shares = sources.withColumn("_level", left / F.sum(weight_col).over(onward)).withColumn("_fits", F.col("_level") * F.col(weight_col) <= limit)
    level = F.min(F.when(F.col("_fits"), F.struct(limit / F.col(weight_col), F.col("_level")))).over(everything)["_level"]
    return shares.withColumn("target", F.coalesce(F.least(level * F.col(weight_col), limit), limit)).drop("_level", "_fits")


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] | DataFrame = (5.0, 2.0, 1.0),
    max_epochs: int = 3,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often each document goes into the mix.

    ``weights`` are given to the sources in turn, or are a table ``(source, weight)`` with positive weights.
    Returns per row: id, ``size`` in words, ``source_size``, ``target`` (its source's, in words), ``repeats``,
    ``taken`` = size x repeats, and ``row_digest``, which tells rows with one id apart by text and source. A source needing r repetitions gives each document floor(r) times, and
    once more those that come first in a seeded order, up to the document whose middle passes the target;
    so a source misses its target by at most half a document, and runs with one seed agree.
    A null source is a source; documents without words have size 0. The tables over sources have one
    row per source and are ordered in one task; documents are not.
    """
    work_dir(docs.sparkSession)
    sized = docs.select(
        F.col(id_col).alias("_id"), F.col(source_col).alias("_source"), word_count(F.col(text_col)).alias("size"), F.xxhash64(text_col, source_col).alias("row_digest")
    ).withColumn("_key", F.xxhash64(F.lit(seed), "_id", "size"))
    sized = sized.withColumn("_slice", F.pmod(F.shiftright("_key", 20), F.lit(SLICES))).checkpoint()
    slices = sized.groupBy("_source", "_slice").agg(F.sum("size").alias("_slice_size")).checkpoint()
    sources = slices.groupBy("_source").agg(F.sum("_slice_size").alias("source_size"))
    if isinstance(weights, DataFrame):
        given = weights.select(F.col(weights.columns[0]).alias("_name"), F.col(weights.columns[1]).cast("double").alias("weight"))
        sources = sources.join(given, F.col("_source").eqNullSafe(F.col("_name"))).drop("_name")
    else:
        sources = repeating_weights(sources, "_source", weights)
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = water_fill(sources, "source_size", max_epochs).withColumn("_whole", F.floor(wanted + F.lit(1e-12)))
    plan = plan.withColumn("_extra", F.greatest(F.col("target") - F.col("_whole") * F.col("source_size"), F.lit(0.0))).checkpoint()

    # Where each slice begins in its source's seeded order; slices before the cut are taken, later ones not.
    before = Window.partitionBy("_source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.withColumn("_start", F.coalesce(F.sum("_slice_size").over(before), F.lit(0)))
    starts = starts.withColumnRenamed("_source", "_s").join(plan, F.col("_s").eqNullSafe(F.col("_source"))).drop("_s")
    starts = starts.select(
        F.struct("_source", "_slice").alias("_place"), "source_size", "target", "_whole", "_extra", "_start",
        ((F.col("_start") < F.col("_extra")) & (F.col("_start") + F.col("_slice_size") > F.col("_extra"))).alias("_cut"),
    )
    placed = sized.withColumn("_place", F.struct("_source", "_slice")).join(starts, "_place")
    rest = placed.where(~F.col("_cut")).withColumn("_more", (F.col("_start") < F.col("_extra")).cast("int"))
    earlier = Window.partitionBy("_place").orderBy("_key", "_id").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("_start") + F.coalesce(F.sum("size").over(earlier), F.lit(0)) + F.col("size") / 2
    cut = placed.where("_cut").withColumn("_more", (middle <= F.col("_extra")).cast("int"))
    repeats = (F.col("_whole") + F.col("_more")).cast("int")
    return rest.unionByName(cut).select(
        F.col("_id").alias(id_col), "size", "source_size", "target", repeats.alias("repeats"), (F.col("size") * repeats).alias("taken"), "row_digest"
    )


def repeat_documents(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as ``mix``, made from the same rows, says, with its columns.

    Rows are told apart by id, text and source, so null and repeated ids are no trouble. Rows equal in all three
    share their repeats as evenly as possible.
    """
    times = mix.groupBy(F.col(id_col).alias("_mixed_id"), F.col("row_digest").alias("_digest")).agg(F.sum("repeats").alias("_repeats"), F.count(F.lit(1)).alias("_rows"))
    same = docs[id_col].eqNullSafe(F.col("_mixed_id")) & (F.xxhash64(docs[text_col], docs[source_col]) == F.col("_digest"))
    found = docs.join(times.where("_repeats > 0"), same)
    if not times.where("_rows > 1").isEmpty():
        plain = [c for c, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]
        nth = F.row_number().over(Window.partitionBy("_mixed_id", "_digest").orderBy(F.xxhash64(*plain)))
        found = found.withColumn("_repeats", F.floor(F.col("_repeats") / F.col("_rows")) + (nth <= F.col("_repeats") % F.col("_rows")).cast("int")).where("_repeats > 0")
    return found.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_repeats").cast("int")))).select(*[found[c] for c in docs.columns])
