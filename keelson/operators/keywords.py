"""Keyword operators: categories and keywords exploded into rows, counted, and ranked per category.

The keyword job tokenizes each text once, before fanning it out to its categories, removes stop
words with a size-checked broadcast anti-join, counts with a partial (map-side) aggregate, and keeps
the top k per category with a ranking window that Spark also limits before its shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.text import keyword_tokens, split_keep_empty
from keelson.session import broadcast_if_small

# Stop lists up to this many rows are broadcast to every task; longer ones are joined by shuffle.
STOP_WORDS_BROADCAST_ROWS = 1_000_000


def explode_categories(df: DataFrame, categories: str, sep: str = "|", out: str = "category", position: str | None = None) -> DataFrame:
    """One row per non-empty element of the ``sep``-separated ``categories`` column.

    Elements are kept exactly as written; an element listed twice gives two rows. Null or empty
    lists give no row. ``position`` (if given) names a column with the 1-based place in the split,
    counting empty elements.
    """
    others = [c for c in df.columns if c != categories]
    pos_col = "_pos"
    exploded = df.select(*others, F.posexplode(split_keep_empty(categories, sep)).alias(pos_col, out)).where(F.col(out) != "")
    if position:
        return exploded.withColumn(position, (F.col(pos_col) + 1).cast("int")).drop(pos_col)
    return exploded.drop(pos_col)


def stop_word_set(stop_words: DataFrame, word: str = "word") -> DataFrame:
    """Distinct stop words as a one-column ``word`` table, broadcast when it is small enough."""
    words = stop_words.select(F.col(word).alias("word")).where(F.col("word").isNotNull()).distinct()
    return broadcast_if_small(words, STOP_WORDS_BROADCAST_ROWS)


def remove_stop_word_rows(df: DataFrame, stop_words: DataFrame, word: str = "word") -> DataFrame:
    """Rows of ``df`` whose ``word`` is not a stop word (null words are kept)."""
    stops = stop_word_set(stop_words).withColumnRenamed("word", "_stop")
    return df.join(stops, df[word] == stops["_stop"], "left_anti")


def explode_keywords(df: DataFrame, text: str, stop_words: DataFrame, out: str = "word") -> DataFrame:
    """One row per keyword occurrence of ``text`` (cleaned, lower-cased, stop words dropped)."""
    others = [c for c in df.columns if c != text]
    tokens = df.select(*others, F.explode(keyword_tokens(text)).alias(out))
    return remove_stop_word_rows(tokens, stop_words, out)


def remove_stop_words(df: DataFrame, tokens: str, stop_words: DataFrame, keys: Sequence[str], out: str | None = None) -> DataFrame:
    """Replace the array ``tokens`` by the same list without stop words, order and repeats kept.

    ``keys`` must identify rows of ``df``. A null or empty list gives an empty list.
    """
    out = out or tokens
    exploded = df.select(*keys, F.posexplode_outer(F.col(tokens)).alias("_pos", "_tok"))
    # Stop words are marked, not dropped, so a row whose every token is a stop word keeps its row.
    stops = stop_word_set(stop_words).select(F.col("word").alias("_stop"))
    marked = exploded.join(stops, exploded["_tok"] == stops["_stop"], "left")
    keep = F.col("_tok").isNotNull() & F.col("_stop").isNull()
    regrouped = marked.groupBy(*keys).agg(F.array_sort(F.collect_list(F.when(keep, F.struct("_pos", "_tok")))).alias("_kw"))
    return regrouped.select(*keys, F.transform("_kw", lambda s: s.getField("_tok")).alias(out))


def keyword_counts(df: DataFrame, category: str, word: str, out: str = "n") -> DataFrame:
    """Occurrences of each word within each category."""
    return df.groupBy(category, word).agg(F.count(F.lit(1)).alias(out))


def top_k_per_group(df: DataFrame, group: str | Sequence[str], order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group by ``order``, with their 1-based ``rank`` (no gaps)."""
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)


def ranked_lists(df: DataFrame, group: str, item: str, rank: str = "rank", out: str = "words") -> DataFrame:
    """One row per group with its items in rank order."""
    return df.groupBy(group).agg(
        F.transform(F.array_sort(F.collect_list(F.struct(rank, item))), lambda s: s.getField(item)).alias(out)
    )


def top_keywords(
    df: DataFrame,
    text: str,
    categories: str,
    stop_words: DataFrame,
    k: int = 10,
    sep: str = "|",
    category_out: str = "category",
    with_counts: bool = False,
) -> DataFrame:
    """Per category, the ``k`` most frequent keywords of ``text``, most frequent first, ties by word.

    ``categories`` is a ``sep``-separated list per row. Every row counts; deduplicate first if repeated
    rows should count once. Returns ``(category, words)``, or ``(category, rank, word, n)`` with counts.
    """
    counts = keyword_counts_by_category(df, text, categories, stop_words, sep, category_out)
    top = top_k_per_group(counts, category_out, [F.desc("n"), F.asc("word")], k)
    if with_counts:
        return top.select(category_out, "rank", "word", "n")
    return ranked_lists(top, category_out, "word")


def keyword_counts_by_category(
    df: DataFrame, text: str, categories: str, stop_words: DataFrame, sep: str = "|", category_out: str = "category"
) -> DataFrame:
    """Occurrences of every keyword of ``text`` within every category of its row.

    Words are counted per whole category list first (Spark does part of it in each map task), and
    only those counts are fanned out to the list's categories and summed: rows sharing a category
    list, such as every ``Drama|Comedy`` title, are expanded once per word, not once per occurrence.
    """
    tokens = df.where(F.col(text).isNotNull() & F.col(categories).isNotNull()).select(
        F.col(categories).alias("_cats"), F.explode(keyword_tokens(text)).alias("word")
    )
    per_list = remove_stop_word_rows(tokens, stop_words, "word").groupBy("_cats", "word").agg(F.count(F.lit(1)).alias("_n"))
    per_category = explode_categories(per_list, "_cats", sep, out=category_out)
    return per_category.groupBy(category_out, "word").agg(F.sum("_n").alias("n"))
