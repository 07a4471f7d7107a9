"""Suggest the missing category of a text from the keywords that the texts of each category use.

This is multinomial naive Bayes: a category's score is how often it is listed, times for every keyword of the
text the share of that keyword, plus one occurrence, among the category's keywords.
"""

from __future__ import annotations

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.text import keyword_tokens, split_keep_empty
from keelson.operators.keywords import explode_categories, keyword_counts_by_category, remove_stop_word_rows
from keelson.session import work_dir

# Scores are sums of logarithms; those that differ by less are compared again as exact fractions.
NEAR = 1e-9


def suggest_categories(records: DataFrame, id_col: str, text: str, categories: str, stop_words: DataFrame, none: str, sep: str = "|") -> DataFrame:
    """The best category for every record that lists none: distinct ``id, category``.

    ``categories`` is a ``sep``-separated list; empty elements and ``none`` are no categories, one listed twice
    counts twice. Repeated records count. A record's score for category g is the product of m(g), how often g is
    listed, and of (n(g, w) + 1) / (t(g) + V) for every keyword occurrence w of its text that any category has:
    n(g, w) are the occurrences of w in g's texts, t(g) is their sum, and V the number of keywords in all
    categories. Ties go to the first category in code-point order, and are found exactly. Null and empty texts are
    judged by m(g) alone. Without any category in the table nothing is suggested.
    """
    work_dir(records.sparkSession)
    listed = F.filter(split_keep_empty(categories, sep), lambda c: (c != "") & (c != none))
    open_texts = records.where(F.coalesce(F.size(listed), F.lit(0)) <= 0).select(F.col(id_col).alias("id"), F.coalesce(text, F.lit("")).alias("text")).distinct().checkpoint()

    counts = keyword_counts_by_category(records, text, categories, stop_words, sep).where(F.col("category") != none).checkpoint()
    many_words = counts.select("word").distinct().count()
    listings = explode_categories(records.select(categories), categories, sep).where(F.col("category") != none).groupBy("category").agg(F.count(F.lit(1)).alias("m"))
    totals = counts.groupBy("category").agg(F.sum("n").alias("t"))
    groups = listings.join(totals, "category", "left").select("category", "m", (F.coalesce("t", F.lit(0)) + F.lit(many_words)).alias("size")).checkpoint()

    # The keywords of each distinct text that some category has, with their occurrences in it.
    texts = open_texts.select("text").distinct()
    words = remove_stop_word_rows(texts.select("text", F.explode(keyword_tokens("text")).alias("word")), stop_words)
    words = words.groupBy("text", "word").agg(F.count(F.lit(1)).alias("c")).join(counts.select("word").distinct(), "word", "left_semi").checkpoint()
    lengths = texts.join(words.groupBy("text").agg(F.sum("c").alias("length")), "text", "left").na.fill(0, ["length"]).checkpoint()

    def prior(length: str):
        return F.log("m") - F.col(length) * F.when(F.col("size") > 0, F.log("size")).otherwise(0.0)

    # Categories with a keyword of the text. The factors are in order, so equal ones give equal sums.
    factors = F.sort_array(F.collect_list(F.struct("n", "c")))
    shared = words.join(counts, "word").groupBy("text", "category").agg(factors.alias("factors")).join(lengths, "text").join(groups, "category")
    gain = F.aggregate("factors", F.lit(0.0), lambda total, f: total + f["c"] * F.log(f["n"] + 1.0))
    shared = shared.select("text", "length", "category", "m", "size", "factors", (prior("length") + gain).alias("score"))
    # Of the others only the best for each number of keywords can win, whatever the text.
    by_length = lengths.select("length").distinct().crossJoin(groups).withColumn("score", prior("length"))
    best = F.max("score").over(Window.partitionBy("length"))
    by_length = by_length.withColumn("best", best).where(F.col("score") >= F.col("best") - NEAR * (1 + F.abs("best"))).drop("best")
    others = lengths.join(by_length, "length").join(shared.select("text", "category"), ["text", "category"], "left_anti")
    others = others.select("text", "length", "category", "m", "size", F.array().cast(shared.schema["factors"].dataType).alias("factors"), "score")

    @F.arrow_udf("string")
    def exactly_best(lengths: pa.Array, candidates: pa.Array) -> pa.Array:
        def score(length: int, c: dict) -> Fraction:
            product = c["m"]
            for factor in c["factors"]:
                product *= (factor["n"] + 1) ** factor["c"]
            return Fraction(product, c["size"] ** length if length else 1)

        rows = zip(lengths.to_pylist(), candidates.to_pylist(), strict=True)
        return pa.array([max(sorted(cs, key=lambda c: c["category"]), key=lambda c: score(n, c))["category"] for n, cs in rows], pa.string())

    every = shared.union(others)
    tops = every.groupBy("text").agg(F.max("score").alias("top"))
    near = every.join(tops, "text").where(F.col("score") >= F.col("top") - NEAR * (1 + F.abs("top")))
    rivals = near.groupBy("text", "length").agg(F.collect_list(F.struct("category", "m", "size", "factors")).alias("rivals")).checkpoint()
    single = rivals.where(F.size("rivals") == 1).select("text", F.col("rivals")[0]["category"].alias("category"))
    tied = rivals.where(F.size("rivals") > 1).select("text", exactly_best("length", "rivals").alias("category"))
    return open_texts.join(single.union(tied), "text").select(F.col("id").alias(id_col), "category").distinct()
