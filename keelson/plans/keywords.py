"""Keyword jobs over a folder of tables: title keywords per movie genre, per document category, and
the steps they are made of.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame. Tables: ``movies`` (movie_id,
title, genres, added_at; repeated rows are exact copies), ``catalog_lines`` (raw CSV lines),
``documents`` (doc_id, text, lang, source) and ``stop_words`` (word, lang).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.text import DELETED_PATTERN, keyword_tokens, strip_punctuation
from keelson.operators import keywords as kw
from keelson.operators.quality import split_quarantine
from keelson.operators.sketches import approx_top_items
from keelson.operators.suggest import suggest_categories
from keelson.session import read_table, run_dir
from keelson.sources.catalog import read_catalog_lines, read_catalog_text
from keelson.sources.keyvalue import read_key_value, write_key_value

TOP_K = 10


def distinct_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The movie catalog with repeated rows (copies sharing a movie_id) counted once."""
    return read_table(spark, tables_dir, "movies").select("movie_id", "title", "genres").distinct()


def stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English and French stop words, either language applying to every text."""
    return read_table(spark, tables_dir, "stop_words").select("word")


def genre_keyword_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every keyword within every genre of the catalog: ``genre, word, n``."""
    return kw.keyword_counts_by_category(distinct_movies(spark, tables_dir), "title", "genres", stop_words(spark, tables_dir), category_out="genre")


def movie_top_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 most frequent title keywords of every genre, most frequent first: ``genre, words``."""
    return kw.top_keywords(distinct_movies(spark, tables_dir), "title", "genres", stop_words(spark, tables_dir), TOP_K, category_out="genre")


def genre_top_keywords_with_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 most frequent keywords of each genre with rank and count: ``genre, rank, word, n``."""
    return kw.top_keywords(
        distinct_movies(spark, tables_dir), "title", "genres", stop_words(spark, tables_dir), TOP_K, category_out="genre", with_counts=True
    )


def keyword_genre_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each keyword in some genre's top 10, how many genres' top 10 hold it: ``word, genres``."""
    top = genre_top_keywords_with_counts(spark, tables_dir)
    return top.groupBy("word").agg(F.count(F.lit(1)).alias("genres"))


def genre_keyword_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more often each genre's top 10 keywords occur in it than in the whole catalog.

    Returns ``genre, word, n, n_catalog, lift``; lift is the word's share of the genre's keywords divided by its
    share of the catalog's. In the catalog every movie counts once, with or without genres.
    """
    movies, stops = distinct_movies(spark, tables_dir), stop_words(spark, tables_dir)
    counts = kw.keyword_counts_by_category(movies, "title", "genres", stops, category_out="genre")
    top = kw.top_k_per_group(counts, "genre", [F.desc("n"), F.asc("word")], TOP_K)
    sizes = counts.groupBy("genre").agg(F.sum("n").alias("n_genre"))
    words = kw.explode_keywords(movies.where(F.col("title").isNotNull()).select("title"), "title", stops)
    catalog = words.groupBy("word").agg(F.count(F.lit(1)).alias("n_catalog"))
    total = catalog.agg(F.sum("n_catalog")).first()[0] or 0
    lift = (F.col("n") / F.col("n_genre")) / (F.col("n_catalog") / F.lit(total))
    return top.join(sizes, "genre").join(catalog, "word").select("genre", "word", "n", "n_catalog", lift.alias("lift"))


def top_keywords_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 most frequent title keywords over the whole catalog, whatever the genres: ``rank, word, n``."""
    movies = distinct_movies(spark, tables_dir).where(F.col("title").isNotNull())
    words = kw.explode_keywords(movies.select("title"), "title", stop_words(spark, tables_dir))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc("word")).limit(TOP_K)
    return kw.top_k_per_group(top.withColumn("_all", F.lit(0)), "_all", [F.desc("n"), F.asc("word")], TOP_K).select("rank", "word", "n")


def explode_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per non-empty genre element of each movie: ``movie_id, position, genre``."""
    movies = distinct_movies(spark, tables_dir).select("movie_id", "genres")
    return kw.explode_categories(movies, "genres", out="genre", position="position").select("movie_id", "position", "genre")


def explode_title_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per keyword occurrence in each genre of each movie: ``movie_id, genre, word``."""
    movies = distinct_movies(spark, tables_dir).where(F.col("title").isNotNull() & F.col("genres").isNotNull())
    tokens = movies.select("movie_id", "genres", keyword_tokens("title").alias("_tokens"))
    per_genre = kw.explode_categories(tokens, "genres", out="genre")
    words = per_genre.select("movie_id", "genre", F.explode("_tokens").alias("word"))
    return kw.remove_stop_word_rows(words, stop_words(spark, tables_dir), "word")


def genre_movie_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many distinct movies list each genre: ``genre, movies``."""
    pairs = kw.explode_categories(read_table(spark, tables_dir, "movies").select("movie_id", "genres"), "genres", out="genre")
    return pairs.select("genre", "movie_id").distinct().groupBy("genre").agg(F.count(F.lit(1)).alias("movies"))


def strip_title_punctuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every title with digits and punctuation deleted: ``movie_id, clean``."""
    return distinct_movies(spark, tables_dir).select("movie_id", strip_punctuation("title").alias("clean"))


def tokenize_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned title split into lower-case words: ``movie_id, tokens``."""
    tokens = F.coalesce(keyword_tokens("title"), F.array().cast("array<string>"))
    return distinct_movies(spark, tables_dir).select("movie_id", tokens.alias("tokens"))


def title_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every title's keywords, stop words removed, title order and repeats kept: ``movie_id, keywords``."""
    tokens = tokenize_titles(spark, tables_dir)
    return kw.remove_stop_words(tokens, "tokens", stop_words(spark, tables_dir), ["movie_id"], out="keywords")


def movie_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies that cannot feed the keyword job, with the first rule they fail: ``movie_id, reason``.

    Passing rows are written to a clean catalog table and failing ones to a quarantine table, both
    under the session's work folder; the quarantine table is returned.
    """
    clean, quarantine = split_quarantine(distinct_movies(spark, tables_dir))
    out = run_dir(spark, "movie_quarantine")
    clean.write.parquet(f"{out}/clean")
    quarantine.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def approx_genre_top_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About the 10 most frequent keywords of every genre with estimated counts, from a fixed-size
    frequent-items sketch per genre: ``genre, word, n_est``."""
    movies = distinct_movies(spark, tables_dir).where(F.col("title").isNotNull() & F.col("genres").isNotNull())
    tokens = movies.select("genres", keyword_tokens("title").alias("_tokens"))
    per_genre = kw.explode_categories(tokens, "genres", out="genre")
    words = kw.remove_stop_word_rows(per_genre.select("genre", F.explode("_tokens").alias("word")), stop_words(spark, tables_dir), "word")
    return approx_top_items(words, "genre", "word", TOP_K)


def document_top_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 most frequent keywords per document category, a category being a document's language
    or its source (both apply; equal values are one category): ``category, words``."""
    docs = read_table(spark, tables_dir, "documents").select("text", "lang", "source").where(F.col("text").isNotNull())
    words = docs.select("lang", "source", F.explode(keyword_tokens("text")).alias("word"))
    # Counted per (language, source) pair first; only those counts fan out to the two categories.
    per_pair = kw.remove_stop_word_rows(words, stop_words(spark, tables_dir), "word").groupBy("lang", "source", "word").agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_category = per_pair.select(F.explode(F.array_compact(F.array("lang", "source"))).alias("category"), "word", "_n")
    counts = per_category.groupBy("category", "word").agg(F.sum("_n").alias("n"))
    top = kw.top_k_per_group(counts, "category", [F.desc("n"), F.asc("word")], TOP_K)
    return kw.ranked_lists(top, "category", "word")


def read_catalog_lines_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the raw catalog lines: ``line_id, movie_id, title, genres``, one per record line."""
    lines = read_table(spark, tables_dir, "catalog_lines").select("line_id", "line")
    return read_catalog_lines(lines).select("line_id", "movie_id", "title", "genres")


def catalog_top_keywords_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole keyword job from raw catalog CSV lines: parse every record line (repeats count), find
    the 10 most frequent title keywords of every genre, and write them as key-value text lines
    (JSON genre, tab, JSON word list). Returns the written result read back: ``genre, words``."""
    records = read_catalog_lines_table(spark, tables_dir)
    top = kw.top_keywords(records, "title", "genres", stop_words(spark, tables_dir), TOP_K, category_out="genre")
    out = run_dir(spark, "catalog_top_keywords")
    write_key_value(top, "genre", "words", out)
    return read_key_value(spark, out, "string", "array<string>", "genre", "words")


# How catalogs say that a movie has no genre.
NO_GENRES = "(no genres listed)"


def missing_genres_of_files(spark: SparkSession, path: str, stops: DataFrame) -> DataFrame:
    """A genre for every movie of the catalog text files at ``path`` that lists none, judged by the keywords of its
    title: ``movie_id, genre``."""
    suggested = suggest_categories(read_catalog_text(spark, path), "movie_id", "title", "genres", stops, NO_GENRES)
    return suggested.withColumnRenamed("category", "genre")


# Reference SQL (DuckDB) for the keyword counts: the same rules written as one query.
_WS = r"[\s\x{0B}\x{85}\p{Z}]+"
# DuckDB lower-cases letter by letter; Unicode's default rules (which Spark follows) also turn a
# word-final capital sigma into the final form and a dotted capital I into i plus a combining dot.
_LOWER_TITLE = "lower(regexp_replace(replace(regexp_replace(title, '{p}', '', 'g'), 'İ', 'i̇'), '(\\pL)Σ(\\PL|$)', '\\1ς\\2', 'g'))"
_KEYWORD_ROWS_SQL = f"""
WITH m AS (SELECT DISTINCT movie_id, title, genres FROM movies WHERE title IS NOT NULL AND genres IS NOT NULL),
g AS (SELECT movie_id, title, unnest(string_split(genres, '|')) AS genre FROM m),
t AS (SELECT movie_id, genre, unnest(regexp_split_to_array({_LOWER_TITLE.format(p=DELETED_PATTERN)}, '{_WS}')) AS word
      FROM g WHERE genre <> '')
SELECT movie_id, genre, word FROM t WHERE word <> '' AND word NOT IN (SELECT word FROM stop_words)
"""
GENRE_KEYWORD_COUNTS_SQL = f"SELECT genre, word, count(*) AS n FROM ({_KEYWORD_ROWS_SQL}) GROUP BY genre, word"
GENRE_TOP_KEYWORDS_WITH_COUNTS_SQL = f"""
SELECT genre, rank::INTEGER AS rank, word, n FROM (
  SELECT genre, word, n, row_number() OVER (PARTITION BY genre ORDER BY n DESC, word) AS rank
  FROM ({GENRE_KEYWORD_COUNTS_SQL})) WHERE rank <= 10
"""
MOVIE_TOP_KEYWORDS_SQL = f"""
SELECT genre, list(word ORDER BY rank) AS words FROM ({GENRE_TOP_KEYWORDS_WITH_COUNTS_SQL}) GROUP BY genre
"""
KEYWORD_GENRE_SPREAD_SQL = f"SELECT word, count(*) AS genres FROM ({GENRE_TOP_KEYWORDS_WITH_COUNTS_SQL}) GROUP BY word"
GENRE_MOVIE_COUNTS_SQL = """
SELECT genre, count(DISTINCT movie_id) AS movies FROM (
  SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL)
WHERE genre <> '' GROUP BY genre
"""
EXPLODE_GENRES_SQL = """
SELECT movie_id, position::INTEGER AS position, genre FROM (
  SELECT movie_id, unnest(string_split(genres, '|')) AS genre, generate_subscripts(string_split(genres, '|'), 1) AS position
  FROM (SELECT DISTINCT movie_id, genres FROM movies WHERE genres IS NOT NULL))
WHERE genre <> ''
"""
STRIP_TITLE_PUNCTUATION_SQL = f"SELECT DISTINCT movie_id, regexp_replace(title, '{DELETED_PATTERN}', '', 'g') AS clean FROM movies"
_TOKENS_SQL = f"list_filter(regexp_split_to_array({_LOWER_TITLE.format(p=DELETED_PATTERN)}, '{_WS}'), lambda w: w <> '')"
TOKENIZE_TITLES_SQL = f"""
SELECT movie_id, coalesce({_TOKENS_SQL}, []::VARCHAR[]) AS tokens FROM (SELECT DISTINCT movie_id, title FROM movies)
"""
TITLE_KEYWORDS_SQL = f"""
SELECT movie_id, list_filter(tokens, lambda w: NOT list_contains(sw.words, w)) AS keywords
FROM ({TOKENIZE_TITLES_SQL}) t, (SELECT list(word) AS words FROM stop_words) sw
"""
EXPLODE_TITLE_KEYWORDS_SQL = _KEYWORD_ROWS_SQL
TOP_KEYWORDS_OVERALL_SQL = f"""
SELECT rank::INTEGER AS rank, word, n FROM (
  SELECT word, n, row_number() OVER (ORDER BY n DESC, word) AS rank FROM (
    SELECT word, count(*) AS n FROM (SELECT unnest(tokens) AS word FROM ({TOKENIZE_TITLES_SQL}))
    WHERE word NOT IN (SELECT word FROM stop_words) GROUP BY word))
WHERE rank <= 10
"""
_DOC_LOWER = _LOWER_TITLE.format(p=DELETED_PATTERN).replace("title", "text")
DOCUMENT_TOP_KEYWORDS_SQL = f"""
WITH d AS (SELECT unnest(list_filter([lang, source], lambda c: c IS NOT NULL)) AS category, text FROM documents WHERE text IS NOT NULL),
w AS (SELECT category, unnest(regexp_split_to_array({_DOC_LOWER}, '{_WS}')) AS word FROM d),
c AS (SELECT category, word, count(*) AS n FROM w WHERE word <> '' AND word NOT IN (SELECT word FROM stop_words) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY n DESC, word) AS rank FROM c)
SELECT category, list(word ORDER BY rank) AS words FROM r WHERE rank <= 10 GROUP BY category
"""
GENRE_KEYWORD_LIFT_SQL = f"""
WITH g AS ({GENRE_KEYWORD_COUNTS_SQL}),
c AS (SELECT word, count(*) AS n_catalog FROM (SELECT unnest(tokens) AS word FROM ({TOKENIZE_TITLES_SQL}))
      WHERE word NOT IN (SELECT word FROM stop_words) GROUP BY word)
SELECT t.genre, t.word, t.n, c.n_catalog,
       (t.n / (SELECT sum(n) FROM g WHERE g.genre = t.genre)) / (c.n_catalog / (SELECT sum(n_catalog) FROM c)) AS lift
FROM ({GENRE_TOP_KEYWORDS_WITH_COUNTS_SQL}) t JOIN c USING (word)
"""
MOVIE_QUARANTINE_SQL = """
SELECT movie_id, reason FROM (
  SELECT movie_id, CASE
    WHEN title IS NULL OR regexp_matches(title, '^[\\s\\x{0B}\\x{85}\\p{Z}]*$') THEN 'title_missing'
    WHEN genres IS NULL OR genres = '' THEN 'genres_missing'
    WHEN len(list_filter(string_split(genres, '|'), lambda g: g = '' OR regexp_matches(g, '^[\\s\\x{0B}\\x{85}\\p{Z}]|[\\s\\x{0B}\\x{85}\\p{Z}]$'))) > 0
      THEN 'genre_malformed' END AS reason
  FROM (SELECT DISTINCT movie_id, title, genres FROM movies))
WHERE reason IS NOT NULL
"""
