"""Streaming keyword counts and top keywords per genre over a movie catalog arriving as a stream.

Movies are deduplicated by movie_id in the stream's state, however late a copy arrives; counts per
genre and keyword are a stateful aggregate whose changed rows are written to a batch log after every
micro-batch, and the top keywords of the genres a batch touched are recomputed from those counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from keelson.functions.text import keyword_tokens
from keelson.operators import keywords as kw
from keelson.session import read_table, run_dir
from keelson.streaming.tables import BatchLog, run_until_caught_up, table_stream

TOP_K = 10
COUNTS_SCHEMA = "genre string, word string, n bigint"
TOP_SCHEMA = "genre string, words array<string>"


def keyword_count_stream(movies: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Running occurrences per genre and keyword over distinct movies of a movie stream."""
    distinct = movies.select("movie_id", "title", "genres").dropDuplicates(["movie_id"])
    usable = distinct.where(F.col("title").isNotNull() & F.col("genres").isNotNull())
    tokens = usable.select("genres", keyword_tokens("title").alias("_tokens"))
    per_genre = kw.explode_categories(tokens, "genres", out="genre")
    words = kw.remove_stop_word_rows(per_genre.select("genre", F.explode("_tokens").alias("word")), stop_words, "word")
    return words.groupBy("genre", "word").agg(F.count(F.lit(1)).alias("n"))


def start_keyword_counts(
    movies: DataFrame, stop_words: DataFrame, root: str, checkpoint: str, with_top: bool = False, available_now: bool = True
) -> StreamingQuery:
    """Keep ``root/counts`` (and with ``with_top`` also ``root/top``) current after every batch."""
    spark = movies.sparkSession
    counts_log = BatchLog(spark, f"{root}/counts")
    top_log = BatchLog(spark, f"{root}/top")

    def write_batch(changed: DataFrame, batch_id: int) -> None:
        counts_log.write(changed, batch_id)
        if with_top:
            touched = counts_log.read(COUNTS_SCHEMA).where(F.col("batch_id") == batch_id).select("genre").distinct()
            counts = counts_log.latest_per_key(["genre", "word"], ["n"], COUNTS_SCHEMA).join(touched, "genre", "left_semi")
            top = kw.top_k_per_group(counts, "genre", [F.desc("n"), F.asc("word")], TOP_K)
            top_log.write(kw.ranked_lists(top, "genre", "word"), batch_id)

    writer = keyword_count_stream(movies, stop_words).writeStream.outputMode("update").foreachBatch(write_batch)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_counts(spark: SparkSession, root: str) -> DataFrame:
    """The current counts table: ``genre, word, n``."""
    return BatchLog(spark, f"{root}/counts").latest_per_key(["genre", "word"], ["n"], COUNTS_SCHEMA)


def read_top(spark: SparkSession, root: str) -> DataFrame:
    """The current top keywords table: ``genre, words``."""
    return BatchLog(spark, f"{root}/top").latest_per_key(["genre"], ["words"], TOP_SCHEMA)


def movie_keyword_counts_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Keyword counts per genre over ``movies`` read as a stream: ``genre, word, n``."""
    out = state_dir or run_dir(spark, "keyword_counts_stream")
    stop_words = read_table(spark, tables_dir, "stop_words")
    run_until_caught_up(start_keyword_counts(table_stream(spark, f"{tables_dir}/movies.parquet"), stop_words, out, f"{out}/_checkpoint"))
    return read_counts(spark, out)


def movie_top_keywords_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The 10 most frequent keywords per genre, kept current over ``movies`` read as a stream."""
    out = state_dir or run_dir(spark, "top_keywords_stream")
    stop_words = read_table(spark, tables_dir, "stop_words")
    run_until_caught_up(
        start_keyword_counts(table_stream(spark, f"{tables_dir}/movies.parquet"), stop_words, out, f"{out}/_checkpoint", with_top=True)
    )
    return read_top(spark, out)
